"""Katz backoff scores of whole texts.

The model is the n-gram model of Katz: a seen n-gram has its count, discounted
after Good and Turing, over that of its context; the mass this frees is spread
over the unseen words in proportion to the next shorter context's model, with
weights that make each context's probabilities sum to 1. Below single words
lies one class of unknown words.

The corpus is held in chunks of about a million tokens. Each chunk sends every
distinct n-gram once to the count table's partition for it, and gets the
corpus' count back; a frequent n-gram costs one entry per chunk, not one per
occurrence. A seen n-gram's own suffix is seen too, so the sums behind all
backoff weights follow from the counts in one more pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: Tokens of a chunk (a longer text is a chunk of its own), and n-grams of a count table's partition, both about.
CHUNK, PARTITION = 1_000_000, 2_000_000
#: Words whose hashes a task remembers: the first it meets, so the frequent ones.
WORDS = 300_000
#: Counts that the discounts are fitted on, from 1 on.
FITTED = 10
#: The end of a text as a token, the history of a text's first token, and that of single words. No word holds a line break.
END, BEGIN, NOTHING = (np.uint64(xxhash.xxh64_intdigest(mark)) for mark in (b"\n", b"\n\n", b"\n\n\n"))

CHUNKS = "chunk long, doc_ids array<long>, learn array<boolean>, sizes array<long>, words binary, tokens binary"
COUNTS = "chunk long, level int, part int, counts binary, spread array<long>"
SCORED = (
    "chunk long, docs array<struct<doc_id:long,n_tokens:long,n_known:long,base_score:double,score:double>>, "
    "sums array<struct<level:int,context:long,total:double,freed:double,lower:double>>, open array<struct<level:int,context:long,at:array<int>,n:array<int>>>"
)


class Hashes(dict):
    """64-bit hash of each word, given in UTF-8."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < WORDS:
            self[word] = value
        return value


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, those of equal weight together."""
    return zstandard.compress(np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def chunks(docs: DataFrame, tokens: int) -> DataFrame:
    """The tokens of ``docs`` (``doc_id``, ``learn``, ``text``) in chunks: A-Z lower-cased, words between ASCII white space, then one end."""

    def packed(number: int, rows: list[tuple]) -> pa.RecordBatch:
        ids, learn, codes = zip(*rows)
        words, at, often = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
        order = np.argsort(-often, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        row = [number, list(ids), list(learn), [len(c) for c in codes], pack(words[order]), pack(place[at])]
        return pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()))],
            ["chunk", "doc_ids", "learn", "sizes", "words", "tokens"],
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number, rows, size = Hashes(), TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc_id, learn, text in zip(batch["doc_id"].to_pylist(), batch["learn"].to_pylist(), batch["text"]):
                words = (text.as_py() or b"").lower().split()
                codes = np.full(len(words) + 1, END)
                codes[:-1] = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                rows.append((doc_id, learn, codes))
                size += len(codes)
                if size >= tokens:
                    yield packed(number, rows)
                    number, rows, size = number + 1, [], 0
        if rows:
            yield packed(number, rows)

    return docs.select("doc_id", "learn", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(gather, CHUNKS)


class Grams:
    """The distinct n-grams of a chunk for one length, in ascending order of their hashes."""

    def __init__(self, histories: np.ndarray, words: np.ndarray):
        mixed = (histories ^ (histories >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.histories, self.keys = histories, mixed ^ (mixed >> np.uint64(32))
        self.distinct, self.first, self.of = np.unique(self.keys, return_index=True, return_inverse=True)


class Chunk:
    """Tokens of a chunk, the document of each, and their n-grams up to a length."""

    def __init__(self, row: dict, order: int):
        self.row = row
        sizes = np.array(row["sizes"])
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.words = unpack(row["words"])[unpack(row["tokens"])]
        self.levels = [Grams(np.full(len(self.words), NOTHING), self.words)]
        for _ in range(1, order):
            self.levels.append(Grams(self.before(self.levels[-1].keys, BEGIN), self.words))

    def before(self, values: np.ndarray, begin) -> np.ndarray:
        """For each token the value of the one before it, and ``begin`` for the first of a text."""
        shifted = np.roll(values, 1)
        shifted[self.begins] = begin
        return shifted


def count_tables(corpus: DataFrame, order: int, parts: int) -> DataFrame:
    """How often each n-gram of each chunk occurs in all texts to learn from.

    One row per chunk, length and partition of the table, in the order of the
    chunk's n-grams. The lowest bit of a count marks the one chunk that answers
    for the n-gram in sums over distinct ones. ``spread`` has, once per
    partition, the n-grams that occur once, twice and so on, then all, and the tokens.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                chunk = Chunk(batch.slice(k, 1).to_pylist()[0], order)
                learned = np.array(chunk.row["learn"], bool)[chunk.doc]
                for level, grams in enumerate(chunk.levels, 1):
                    often = np.bincount(grams.of[learned], minlength=len(grams.distinct))
                    part = ((grams.distinct >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                    cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
                    held = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([chunk.row["chunk"]] * len(held), pa.int64()),
                            pa.array([level] * len(held), pa.int32()),
                            pa.array([p for p, _, _ in held], pa.int32()),
                            pa.array([pack(np.diff(grams.distinct[a:b], prepend=np.uint64(0))) for _, a, b in held], pa.binary()),
                            pa.array([pack(often[a:b]) for _, a, b in held], pa.binary()),
                        ],
                        ["chunk", "level", "part", "grams", "often"],
                    )

    def add(sent: pa.Table) -> pa.Table:
        grams = [np.cumsum(unpack(g.as_py()), dtype=np.uint64) for g in sent["grams"]]
        often = np.concatenate([unpack(n.as_py()) for n in sent["often"]])
        _, first, of = np.unique(np.concatenate(grams), return_index=True, return_inverse=True)
        total = np.bincount(of, often).astype(np.int64)
        answer = 2 * total[of]
        answer[first] += 1
        answers = np.split(answer, np.cumsum([len(g) for g in grams])[:-1])
        spread = [*np.bincount(np.minimum(total, FITTED + 1), minlength=FITTED + 2)[1 : FITTED + 1], np.count_nonzero(total), total.sum()]
        return pa.table(
            {n: sent[n] for n in ("chunk", "level", "part")}
            | {"counts": pa.array(map(pack, answers), pa.binary()), "spread": pa.array([spread] + [None] * (len(grams) - 1), pa.list_(pa.int64()))}
        )

    sent = corpus.mapInArrow(send, "chunk long, level int, part int, grams binary, often binary")
    return sent.groupBy("level", "part").applyInArrow(add, COUNTS)


@dataclass
class Discounts:
    """Figures of the count tables: slopes of the numbers of n-grams by count, tokens and distinct words."""

    slopes: list[float]
    tokens: int
    types: int

    def discounted(self, counts: np.ndarray, level: int) -> np.ndarray:
        """Good and Turing's estimate for each count: r + 1 times the n-grams that occur r + 1 times over those that occur r times.

        Their numbers follow a power of the count, so every count above 0 is lowered.
        """
        counts = counts.astype(float)
        return counts * (1 + 1 / np.maximum(counts, 1)) ** (self.slopes[level - 1] + 1)


def discounts(tables: DataFrame, order: int) -> Discounts:
    """Fit the discounts of each length; only about a dozen numbers per length are read."""
    sums = tables.where("spread is not null").groupBy("level").agg(F.array(*[F.sum(F.get("spread", F.lit(k))) for k in range(FITTED + 2)]).alias("spread"))
    spread = {row.level: row.spread for row in sums.collect()}
    slopes = []
    for level in range(1, order + 1):
        seen = np.array(spread.get(level, [0] * (FITTED + 2))[:FITTED], float)
        at = np.flatnonzero(seen)
        slope = np.polyfit(np.log(at + 1), np.log(seen[at]), 1, w=np.sqrt(seen[at]))[0] if len(at) > 1 else -2.0
        slopes.append(float(np.clip(slope, -5, -1.1)))
    return Discounts(slopes, *map(int, reversed(spread.get(1, [0, 0])[-2:])))


def score_chunks(corpus: DataFrame, tables: DataFrame, found: Discounts, order: int) -> DataFrame:
    """Per chunk: its documents scored as far as no backoff weight is needed, the weights still open, and its share of the sums behind them."""

    def score(corpus_rows: pa.Table, count_rows: pa.Table) -> pa.Table:
        chunk = Chunk(corpus_rows.to_pylist()[0], order)
        docs, size = len(chunk.begins), len(chunk.words)
        rows = sorted(zip(*[count_rows[n].to_pylist() for n in ("level", "part", "counts")]))
        answers = [np.concatenate([unpack(data) for level, _, data in rows if level == n]).astype(np.int64) for n in range(1, order + 1)]
        counts = [(answer >> 1)[grams.of] for answer, grams in zip(answers, chunk.levels)]

        texts = counts[0][chunk.words == END][0]
        totals = [np.full(size, found.tokens)] + [chunk.before(c, texts) for c in counts[:-1]]
        direct = [found.discounted(c, n) / np.maximum(t, 1) for n, (c, t) in enumerate(zip(counts, totals), 1)]

        sums, logs, left, waiting = [], np.zeros(size), np.ones(size, bool), []
        for n in range(order, 0, -1):
            grams, answer = chunk.levels[n - 1], answers[n - 1]
            at = grams.first[(answer % 2 == 1) & (answer > 1)]
            context, of = np.unique(grams.histories[at], return_inverse=True)
            freed = np.bincount(of, counts[n - 1][at] - direct[n - 1][at] * totals[n - 1][at], len(context))
            lower = np.bincount(of, direct[n - 2][at], len(context)) if n > 1 else np.zeros(len(context))
            total = np.zeros(len(context))
            total[of] = totals[n - 1][at]
            sums.append((np.full(len(context), n), context, total, freed, lower))

            seen = left & (counts[n - 1] > 0)
            logs[seen] = np.log10(direct[n - 1][seen])
            left &= ~seen
            back = np.flatnonzero(left & (totals[n - 1] > 0))
            waiting.append((np.full(len(back), n), grams.histories[back], chunk.doc[back]))

        base = np.log10((counts[0] + 0.1) / (found.tokens + 0.1 * (found.types + 1)))
        scored = [
            pa.array(chunk.row["doc_ids"], pa.int64()),
            pa.array(chunk.row["sizes"], pa.int64()),
            pa.array(np.bincount(chunk.doc, counts[0] > 0, docs).astype(np.int64)),
            pa.array(np.bincount(chunk.doc, base, docs), pa.float64()),
            pa.array(np.bincount(chunk.doc, logs, docs), pa.float64()),
        ]
        level, context, total, freed, lower = (np.concatenate(column) for column in zip(*sums))
        shares = [pa.array(level, pa.int32()), pa.array(context.view(np.int64)), *[pa.array(v, pa.float64()) for v in (total, freed, lower)]]
        names = ["doc_id", "n_tokens", "n_known", "base_score", "score"], ["level", "context", "total", "freed", "lower"], ["level", "context", "at", "n"]
        columns = [_one(pa.StructArray.from_arrays(a, n)) for a, n in zip((scored, shares, _open(waiting)), names)]
        return pa.table([pa.array([chunk.row["chunk"]], pa.int64()), *columns], ["chunk", "docs", "sums", "open"])

    return corpus.groupBy("chunk").cogroup(tables.select("chunk", "level", "part", "counts").groupBy("chunk")).applyInArrow(score, SCORED)


def _one(values: pa.Array) -> pa.Array:
    """All values as one list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _open(waiting: list[tuple]) -> list[pa.Array]:
    """The documents that wait for each context's weight, and how often."""
    level, context, doc = (np.concatenate(column) for column in zip(*waiting))
    order = np.lexsort((doc, context, level))
    level, context, doc = level[order], context[order], doc[order]
    new_context = np.ones(len(level), bool)
    new_context[1:] = (level[1:] != level[:-1]) | (context[1:] != context[:-1])
    new = new_context.copy()
    new[1:] |= doc[1:] != doc[:-1]
    at = np.flatnonzero(new)
    often = np.diff(at, append=len(level))
    heads = np.flatnonzero(new_context)
    offsets = pa.array(np.append(np.searchsorted(at, heads), len(at)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (doc[at], often)]
    return [pa.array(level[heads], pa.int32()), pa.array(context[heads].view(np.int64)), *lists]


def score_texts(docs: DataFrame, learn: Column, folder: str, order: int = 2, chunk: int = CHUNK) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``) by a model of those for which ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    that the model has seen), ``train_tokens``, ``base_score`` (log10 of the
    product of the single tokens' frequencies, 0.1 added to each count) and
    ``score`` (log10 probability under the model of n-grams up to ``order``).
    ``chunk`` is about the tokens that a task holds at a time.
    A NULL text is empty: its end alone is scored. Repeated rows are scored,
    and learned from, each; rows without an id too, and a NULL ``learn`` is
    false. With nothing to learn from, every token is unknown and has
    probability 1. Words are told apart by 64-bit hashes.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    corpus = stored(chunks(rows, chunk), f"{folder}/chunks")
    tokens = corpus.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    tables = stored(count_tables(corpus, order, tokens // PARTITION + 1), f"{folder}/counts")
    found = discounts(tables, order)
    scored = stored(score_chunks(corpus, tables, found, order), f"{folder}/scored")

    sums = scored.select(F.inline("sums")).groupBy("level", "context").agg(F.max("total").alias("total"), F.sum("freed").alias("freed"), F.sum("lower").alias("lower"))
    weight = F.log10(F.col("freed") / F.col("total") / F.greatest(1 - F.col("lower"), F.lit(1e-12)))
    waiting = scored.select("chunk", F.inline("open")).join(sums.select("level", "context", weight.alias("weight")), ["level", "context"])
    backoff = waiting.select("chunk", "weight", F.inline(F.arrays_zip("at", "n"))).groupBy("chunk", "at").agg(F.sum(F.col("n") * F.col("weight")).alias("backoff"))
    texts = scored.select("chunk", F.posexplode("docs").alias("at", "doc")).join(backoff, ["chunk", "at"], "left")
    return texts.select(
        "doc.doc_id",
        "doc.n_tokens",
        "doc.n_known",
        F.lit(found.tokens).cast("long").alias("train_tokens"),
        "doc.base_score",
        (F.col("doc.score") + F.coalesce("backoff", F.lit(0.0))).alias("score"),
    )
