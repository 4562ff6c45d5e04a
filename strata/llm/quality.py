"""Quality rules by distribution divergence.

Each text's histogram of character classes, and of common words, is compared
with references per language by the Jensen-Shannon divergence; a text should
be near one language in both. Short texts have no stable histogram, so
minimum lengths guard either test. Counts of repeated lines and word windows
give plain base rules. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Character classes of the first histogram: removing what a pattern matches tells how many characters are in its class.
#: Digits don't count, as one phone number would mark a short text.
CLASSES = {"lower": "\\p{Ll}+", "upper": "\\p{Lu}+", "space": "[\\x20\\x09-\\x0D]+", "mark": "[.,;:?'\"()-]+", "symbol": "[#*$%&|<>!]+"}
SYMBOLS = "#*$%&|<>"
#: Common words per language in the second histogram.
COMMON_WORDS = 12
#: Characters and words from which the two histograms are compared.
LEAST_CHARS, LEAST_WORDS = 100, 60
#: Divergences (0 to 1) up to which a text is kept.
MOST_CLASS_DIVERGENCE, MOST_WORD_DIVERGENCE = 0.03, 0.09
#: Words in a window whose repeats count.
WINDOW = 8


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often a lambda inside refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def repeats(rows: Column) -> Column:
            def same(row: Column, other: Column) -> Column:
                return F.coalesce(row["hash"] == F.get(rows, other)["hash"], F.lit(False))

            marked = F.transform(rows, lambda row, k: F.when(same(row, k - 1) | same(row, k + 1), row["at"]))
            return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

        def union(starts: Column) -> Column:
            steps = F.transform(starts, lambda at, k: F.least(F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bound(bound(placed, repeats), union))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    return F.when(F.size(words) >= WINDOW, bound(bound(words, windows), covered)).otherwise(0)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    return bound(F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def class_histogram(text: Column) -> Column:
    """Characters of each class, and others except digits."""

    def counts(t: Column) -> Column:
        found = F.array(*[F.length(t) - F.length(F.regexp_replace(t, pattern, "")) for pattern in CLASSES.values()])
        return bound(found, lambda n: F.concat(n, F.array(F.length(t) - F.aggregate(n, F.lit(0), lambda a, b: a + b))))

    return bound(F.regexp_replace(text, "\\p{N}+", ""), counts)


def word_histogram(words: Column, common: list[str]) -> Column:
    """Occurrences of each common word (lower case), and of all others."""
    found = F.filter(F.transform(words, F.lower), lambda w: w.isin(common))
    counts = bound(found, lambda hits: F.array(*[F.size(hits) - F.size(F.array_remove(hits, w)) for w in common], F.size(words) - F.size(hits)))
    return counts


def shares(counts: Column) -> Column:
    return bound(counts, lambda n: bound(F.aggregate(n, F.lit(0), lambda a, b: a + b), lambda total: F.transform(n, lambda x: x / total)))


def divergence(ours: Column, reference: list[float]) -> Column:
    """Jensen-Shannon divergence in bits, from 0 (equal) to 1 (nothing in common)."""

    def part(p: Column, q: Column) -> Column:
        mean = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / mean)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / mean)).otherwise(0.0)

    terms = F.zip_with(ours, F.array(*[F.lit(float(x)) for x in reference]), part)
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2


@dataclass(frozen=True)
class References:
    """Per language, the shares of character classes and of common words in good texts."""

    common: list[str]
    classes: list[list[float]]
    words: list[list[float]]


def learn_references(good: DataFrame) -> References:
    """Learn the references from good texts (``text``, ``lang``), summed over all of them.

    Rows without a text or language are left out; from no rows come no
    references, and the base rules alone then judge.
    """
    good = good.select("text", "lang").dropna()
    words = good.select("lang", F.explode(words_of(F.col("text"))).alias("word"))
    counts = words.groupBy("lang", F.lower("word").alias("word")).count().persist()
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("count"), F.desc("word")))
    top = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    common = sorted({r.word for r in top.select("word").collect()})
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("count").alias("n")).collect()}
    hits = {(r.lang, r.word): r["count"] for r in counts.where(F.col("word").isin(common)).collect()}
    counts.unpersist()

    sizes = good.select("lang", class_histogram(F.col("text")).alias("classes"))
    sums = F.array(*[F.sum(F.get("classes", F.lit(k))) for k in range(len(CLASSES) + 1)])
    classes = {r.lang: r.classes for r in sizes.groupBy("lang").agg(sums.alias("classes")).orderBy("lang").collect()}
    found = {lang: [hits.get((lang, w), 0) for w in common] for lang in classes}
    histograms = [list(classes.values()), [[*n, totals.get(lang, 0) - sum(n)] for lang, n in found.items()]]
    return References(common, *[[[n / max(1, sum(row)) for n in row] for row in rows] for rows in histograms])


def judge_quality(docs: DataFrame, references: References) -> DataFrame:
    """Counts, divergences and verdict for each whole text of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` is true for fewer than 20 words, or if repeated windows
    hold over 30% of the words. ``kept`` is false then, or if a histogram is
    too far from that of every language. Below the minimum lengths a
    divergence is NULL and does not count. A NULL text has no words; repeated
    rows are judged alike.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text")))
    text, words = F.col("text"), F.col("words")
    counted = rows.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, CLASSES["space"], "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
        F.when(F.length(text) >= LEAST_CHARS, shares(class_histogram(text))).alias("classes"),
        F.when(F.size(words) >= LEAST_WORDS, shares(word_histogram(words, references.common))).alias("common"),
    )

    def nearest(ours: str, known: list[list[float]]) -> Column:
        return F.array_min(F.array(*[divergence(F.col(ours), r) for r in known], F.lit(None).cast("double")))

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counted.withColumns(
        {"class_divergence": nearest("classes", references.classes), "word_divergence": nearest("common", references.words), "base_failed": failed}
    )
    near = (F.coalesce("class_divergence", F.lit(0.0)) <= MOST_CLASS_DIVERGENCE) & (F.coalesce("word_divergence", F.lit(0.0)) <= MOST_WORD_DIVERGENCE)
    return judged.drop("classes", "common").withColumn("kept", ~F.col("base_failed") & near)
