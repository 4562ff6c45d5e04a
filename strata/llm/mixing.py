"""Mixing a corpus to target domain weights with soft domain membership.

A classifier learned from a labelled table gives each document a probability
for every domain. Document rates are then fitted by projected-gradient least
squares: none is negative, and the expected tokens of each domain match the
target weights.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.token_files import LENGTH, PIECE, SETTLED, WORDS, PieceIds
from strata.llm.words import WORD, WordHashes, kept_table, slices

#: Bits of the bucket that a word is hashed to, and labelled documents that the classifier is fitted on, about twice so many at most.
BITS, TRAINING_DOCS = 16, 15_000
BUCKETS = 1 << BITS
#: Decimals of a posterior, so that documents alike in all domains can be summed before the rates are fitted.
DECIMALS = 3
#: Gradient steps of the rates at most, the distance from every target share at which they stop, and the least change of a share by which they go on.
STEPS, CLOSE, CHANGE = 60, 1e-4, 1e-5


class WordFacts(dict):
    """Bucket of each word (without punctuation around it) in the lower bits, and its number of tokens above."""

    def __init__(self, tokenizer_json: str | None):
        super().__init__()
        self.pieces, self.hashes = PieceIds(tokenizer_json) if tokenizer_json else None, WordHashes(0)

    def __missing__(self, word: str) -> int:
        tokens = sum(map(len, map(self.pieces.__getitem__, PIECE.findall(word.lower())))) // 4 if self.pieces is not None else 1
        facts = tokens << BITS | self.hashes[word.strip(".,;:!?\"'()[]")] & (BUCKETS - 1)
        if len(word) <= LENGTH and len(self) < WORDS:
            self[word] = facts
        return facts

    def of(self, text: str | None) -> tuple[np.ndarray, int]:
        """Buckets of the distinct words of the whole text (A-Z in lower case), and its number of tokens; without a tokenizer, of words."""
        text = text or ""
        lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        settled = SETTLED.fullmatch(text) is not None
        words = lower.split() if settled else WORD.findall(lower)
        facts = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.pieces is None or (settled and "<|" not in text):
            tokens = int((facts >> BITS).sum())
        else:
            tokens = len(self.pieces.encode(text)) // 4
        return np.unique(facts & (BUCKETS - 1)), tokens


@dataclass
class DomainModel:
    """Softmax regression over hashed words."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, buckets: np.ndarray) -> np.ndarray:
        if not self.domains:
            return self.bias
        scores = self.weights[buckets].sum(axis=0) + self.bias
        odds = np.exp(scores - scores.max())
        return np.round(odds / odds.sum(), DECIMALS)


def training_rows(labelled: DataFrame, rows: int = TRAINING_DOCS) -> DataFrame:
    """Rows with a ``domain``, about twice ``rows`` at most, and ``weight``, the number of rows that each stands for.

    From more than ``rows`` each domain gives its share of that number, or an
    equal part where that is more, drawn row by row: a rare domain is learned
    at every size, and no text is drawn for its copies.
    Drawn from a table of labels, they are few enough to look their texts up.
    """
    labelled = labelled.where("domain is not null").withColumn("domain", F.col("domain").cast("string"))
    sizes = {row.domain: row["count"] for row in labelled.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    if total <= rows:
        return labelled.withColumn("weight", F.lit(1.0))
    shares = {d: min(1.0, rows / min(total, len(sizes) * n)) for d, n in sizes.items()}
    weight = F.create_map(*[F.lit(x) for d, share in shares.items() for x in (d, 1 / share)])
    return labelled.sampleBy("domain", shares, seed=7).withColumn("weight", weight[F.col("domain")])


def learn_domains(labelled: DataFrame) -> DomainModel:
    """Fit the classifier on ``(text, domain)`` rows, which reach the driver as word buckets.

    They count by ``weight``; rows without it are drawn by ``training_rows``
    first. Rows without a text or domain are left out; from no rows comes a
    model without domains.
    """
    labelled = labelled.where("text is not null and domain is not null").withColumn("text", F.col("text").cast("string"))
    if "weight" not in labelled.columns:
        labelled = training_rows(labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts = WordFacts(None)
        for batch in slices(batches):
            found = [facts.of(t.as_py())[0].astype(np.int32).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch["domain"], batch["weight"]], ["words", "domain", "weight"])

    sample = labelled.select("text", "domain", "weight").mapInArrow(measure, "words binary, domain string, weight double").toArrow()
    domains, truth = np.unique(np.array(sample["domain"].to_pylist(), str), return_inverse=True)
    if not len(domains):
        return DomainModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    sets = [np.frombuffer(w, np.int32) for w in sample["words"].to_pylist()]
    owner, words = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    share = sample["weight"].to_numpy()[:, None] / sample["weight"].to_numpy().sum()
    wanted = np.eye(len(domains))[truth]
    weights, bias = np.zeros((BUCKETS, len(domains))), np.log((wanted * share).sum(axis=0))
    seen, pace = np.full((BUCKETS, len(domains)), 1e-8), 0.3
    for _ in range(40):
        scores = np.stack([np.bincount(owner, weights[words, k], len(sets)) for k in range(len(domains))], axis=1) + bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - wanted) * share
        slope = np.stack([np.bincount(words, error[owner, k], BUCKETS) for k in range(len(domains))], axis=1) + 1e-4 * weights
        seen += slope**2
        weights -= pace * slope / np.sqrt(seen)
    return DomainModel(domains.tolist(), weights.astype(np.float32), bias)


def score_domains(docs: DataFrame, model: DomainModel, tokenizer_json: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` (of the whole text; its words without a tokenizer) and ``posteriors`` of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts = kept_table(("facts", tokenizer_json), lambda: WordFacts(tokenizer_json))
        for batch in slices(batches):
            buckets, tokens = zip(*[facts.of(t.as_py()) for t in batch["text"]]) if len(batch) else ((), ())
            posteriors = [model.posteriors(b) for b in buckets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(tokens, pa.int64()), pa.array(posteriors, pa.list_(pa.float64()))], ["doc_id", "n_tokens", "posteriors"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, n_tokens long, posteriors array<double>"
    )


def rates_after(posteriors: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """A document's rate depends on its posteriors alone: start at 1, take every step, never go below 0."""
    rates = np.ones(len(posteriors))
    for step in steps:
        rates = np.maximum(0, rates - posteriors @ step)
    return rates


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def domain_totals(scored: DataFrame, width: int, steps: list[np.ndarray]) -> np.ndarray:
    """Expected tokens of each domain at the rates that ``steps`` lead to, summed over all documents."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            shares = _matrix(batch["posteriors"], width)
            total += (rates_after(shares, steps) * batch["n_tokens"].to_numpy()) @ shares
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["tokens"])

    parts = scored.select("n_tokens", "posteriors").mapInArrow(add, "tokens array<double>")
    return np.array(parts.agg(*[F.coalesce(F.sum(F.get("tokens", F.lit(k))), F.lit(0.0)) for k in range(width)]).first())


def fit_rates(scored: DataFrame, domains: list[str], targets: Mapping[str, float], budget: float = 1.0, whole: str | None = None) -> list[np.ndarray]:
    """Gradient steps towards ``targets`` (weights by domain) of ``budget`` times the corpus' tokens.

    ``scored`` has ``n_tokens`` and ``posteriors``, of documents or summed over those with equal posteriors.
    A step is one aggregation of as many numbers as there are domains. Each
    domain's error is measured against its present size, which keeps steps of
    full length stable. A domain without tokens stays below its target; if no
    known domain has a weight, there are no steps and all rates stay 1. Targets
    that no rates meet end where steps no longer change the shares; those reached are logged. The domain
    ``whole`` is aimed at its present share at least; the others share the rest.
    """
    if any(weight < 0 for weight in targets.values()):
        raise ValueError("a domain's weight can't be negative")
    aim = np.array([float(targets.get(d, 0)) for d in domains])
    if not aim.sum():
        return []
    size = domain_totals(scored, len(domains), [])
    aim = aim / aim.sum()
    if whole in domains:
        k = domains.index(whole)
        share = size[k] / max(1, size.sum())
        if aim[k] < share:
            aim *= (1 - share) / (1 - aim[k])
            aim[k] = share
    wanted, steps = aim * budget * size.sum(), []
    now = size
    moved = np.inf
    while len(steps) < STEPS and np.abs(now - wanted).max() > CLOSE * size.sum() and moved > CHANGE * size.sum():
        steps.append((now - wanted) / np.maximum(size, 1))
        before, now = now, domain_totals(scored, len(domains), steps)
        moved = np.abs(now - before).max()
    logging.getLogger(__name__).info("shares after %d steps: %s", len(steps), dict(zip(domains, now / max(1, now.sum()))))
    return steps


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    folder: str,
    *,
    budget: float = 1.0,
    tokenizer_json: str | None = None,
    whole: str | None = None,
) -> DataFrame:
    """The rate at which each document enters the mixture, and its number of copies.

    ``docs`` has ``doc_id`` and ``text``, ``labelled`` has ``text`` and
    ``domain`` (and ``weight``, if they were drawn before); ``targets`` gives each domain's weight, a share of the tokens
    that the tokenizer makes, or of the words without one. Returns ``doc_id``,
    ``n_tokens``, ``domain`` (the most likely one, of equals the first by name), ``posteriors`` by domain,
    ``rate`` and ``copies``: the rate's whole part, and one more with the
    probability of the rest, drawn from a hash of the id. Texts without words, or NULL, are
    scored by the domains' frequencies. Repeated rows get the same rate. No
    document that is most likely of the domain ``whole`` has a rate below 1.
    """
    model = learn_domains(labelled)
    scored = stored(score_domains(docs, model, tokenizer_json), f"{folder}/scored")
    alike = stored(scored.groupBy("posteriors").agg(F.sum("n_tokens").alias("n_tokens")), f"{folder}/alike")
    steps = fit_rates(alike, model.domains, targets, budget, whole)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = rates_after(_matrix(batch["posteriors"], len(model.domains)), steps)
            yield pa.RecordBatch.from_pydict({n: batch[n] for n in ("doc_id", "n_tokens", "posteriors")} | {"rate": pa.array(rates)})

    rated = scored.mapInArrow(rate, "doc_id long, n_tokens long, posteriors array<double>, rate double")
    names = F.array(*[F.lit(d) for d in model.domains]).cast("array<string>")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    rated = rated.withColumn("domain", F.get(names, F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1))
    if whole is not None:
        rated = rated.withColumn("rate", F.when(F.col("domain") == whole, F.greatest("rate", F.lit(1.0))).otherwise(F.col("rate")))
    return rated.select(
        "doc_id",
        "n_tokens",
        "domain",
        F.map_from_arrays(names, "posteriors").alias("posteriors"),
        "rate",
        (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).alias("copies"),
    )
