"""Language identification by a language-bitmask Bloom filter of character n-grams.

The filter is bit-sliced: each slot holds one bit per language, so one lookup
returns all languages that contain an n-gram. A text's n-grams are counted per
language, the counts are corrected for each language's false positives, and
the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from strata.llm.words import slices

#: Characters in an n-gram; runs of other characters than letters count as one space.
GRAM = 3
#: Labelled documents of each language that a filter is learned from, at most about so many.
TRAINING_DOCS = 20_000
#: An n-gram belongs to a language that uses it at least so often, and not much less than another language does.
LEAST_SHARE, LEAST_OF_MOST = 2e-5, 0.4
#: Returned for texts without any letter.
UNDETERMINED = "und"


def grams(text: str) -> np.ndarray:
    """Hashes of the n-grams of the whole text, with repeats; empty without a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = np.array([chr(c).isalpha() for c in range(128)] + [False])[np.minimum(codes, 128)]
    high = codes >= 128
    if high.any():
        kinds, where = np.unique(codes[high], return_inverse=True)
        letter[high] = np.array([chr(c).isalpha() for c in kinds])[where]
    if not letter.any():
        return np.empty(0, np.uint64)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    codes = codes[letter | np.concatenate([[True], letter[:-1]])]
    codes = np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]])
    mixed = np.zeros(max(1, len(codes) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        mixed = (mixed ^ codes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


@dataclass
class LanguageFilter:
    """``slots`` holds a bit per language, in as many 64-bit words as they need; ``false_hits`` is each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray

    @staticmethod
    def places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        return (hashes & np.uint64(size - 1)).astype(np.int64), (hashes >> np.uint64(40) & np.uint64(size - 1)).astype(np.int64)

    @classmethod
    def build(cls, languages: list[str], hashes: np.ndarray, owners: np.ndarray) -> LanguageFilter:
        """From the n-grams' hashes and, for each, the number of a language that has it."""
        size = 1 << max(10, int(16 * len(hashes)).bit_length())
        slots = np.zeros((size, max(1, -(-len(languages) // 64))), np.uint64)
        bits = np.left_shift(np.uint64(1), owners.astype(np.uint64) % np.uint64(64))
        for at in cls.places(hashes, size):
            np.bitwise_or.at(slots, (at, owners // 64), bits)
        filled = np.array([np.mean(slots[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))])
        return cls(languages, slots, filled**2)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it accounts for; of equals the first by name."""
        found = grams(text or "")
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        one, two = self.places(found, len(self.slots))
        held = []
        for word in self.slots.T:
            masks, counts = np.unique(word[one] & word[two], return_counts=True)
            held.append(counts @ (masks[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(np.int64))
        shares = (np.concatenate(held)[: len(self.languages)] / len(found) - self.false_hits) / (1 - self.false_hits)
        best = int(np.argmax(shares))
        return self.languages[best], float(min(1.0, max(0.0, shares[best])))


def learn_languages(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageFilter:
    """Learn a filter from ``(text, lang)`` rows.

    Of a language with more than ``training_docs`` rows, about so many are drawn
    and read in full; of all others every row is, so none is left unlearned.
    Rows without a text or a language are left out.
    From no rows comes a filter that determines none. Only the n-grams that pass
    ``LEAST_SHARE`` reach the driver, at most ``1 / LEAST_SHARE`` a language.
    """
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    large = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).where(F.col("n") > training_docs).collect()}
    if large:
        chance = F.create_map(*[F.lit(x) for lang, n in large.items() for x in (lang, training_docs / n)])
        labelled = labelled.where(F.rand(7) < F.coalesce(chance[F.col("lang")], F.lit(1.0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            by_language: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                by_language.setdefault(lang, []).append(grams(text))
            for lang, parts in by_language.items():
                found, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n")).persist()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageFilter.build([], np.empty(0, np.uint64), np.empty(0, np.int64))
    total = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(totals[lang]))])
    shares = counts.select("gram", "lang", (F.col("n") / total[F.col("lang")]).alias("share")).where(F.col("share") >= LEAST_SHARE)
    table = shares.toPandas()
    counts.unpersist()
    table = table[table.share >= LEAST_OF_MOST * table.groupby("gram").share.transform("max")]
    return LanguageFilter.build(languages, table.gram.to_numpy(np.int64).view(np.uint64), np.searchsorted(languages, table.lang.to_numpy(str)))


def identify_languages(docs: DataFrame, learned: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the rows of ``docs``, from the whole ``text`` alone.

    Texts that are NULL or hold no letter get ``und`` and 0. The two columns
    replace columns of these names; repeated rows are predicted alike.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [learned.predict(text.as_py()) for text in batch["text"]]
            languages, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_pydict({n: batch[n] for n in kept} | {"lang_pred": languages, "score": scores})

    docs = docs.drop("lang_pred", "score")
    kept = docs.columns
    return docs.mapInArrow(predict, StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
