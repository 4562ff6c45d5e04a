"""Near-duplicate groups by chosen-path set similarity join.

Documents are sets of word shingles. Equal sets collapse to one member. A tree
sends each member down by minwise tokens: a node picks one of the signature's
positions (sometimes two, so that a pair at the sought similarity meets once
per level on average), and members go to the child of their token there.
Unlike sets part within a few levels. Nodes of bounded size are compared
exhaustively on the full sets. Deeper trees part more pairs, so the number of
independent trees follows from the depth: a pair at the threshold is missed
with a calculated probability under one in a hundred at every corpus size.

Large groups of near copies stay together down the tree. A first pass compares
them in random blocks, which joins most of each group; later trees then skip
nodes that lie within one component, and split the others further as long as
that saves comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import stored
from strata.llm.words import WordHashes, shingle_hashes, slices
from strata.operators.joins import bounded_broadcast

#: Minwise tokens per document, from which nodes choose.
POSITIONS = 64
#: Trees whose large nodes are compared in random blocks, and all trees at least and at most; the most are enough from 50% on.
FIRST_TREES, TREES, MOST_TREES = 2, 8, 128
#: Highest probability that a pair at the threshold is missed.
MISSED = 0.01
#: Levels before nodes are counted at least, and levels added to nodes that are too large.
LEVELS = 3
#: Times as many documents for which trees get one more level, so that unlike sets meet no more often in a larger corpus.
PER_LEVEL = 8
#: Members compared exhaustively in one task call, and times as many that are compared in pairs of blocks.
NODE_SIZE, PAIRED = 512, 4
#: Shingles that count as one more member, so that a block of very long texts holds fewer of them.
LONG = 8192
#: Times at most that too large nodes are split further, and the share of comparisons that a split may leave to be worth it.
SPLITS, WORTH = 6, 0.75
#: Lowest threshold for which ``MOST_TREES`` are enough.
LOWEST = 50


def minwise_tokens(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest hash of the set under each of the hash functions."""
    low = np.full(len(factors), 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start : start + 2048]
        low = np.minimum(low, (factors[:, None] * (part ^ factors[:, None] >> np.uint64(7))).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def profiles(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set fingerprint and signature of every ``(doc_id, text)`` row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        hashes = WordHashes()
        factors = np.random.default_rng(7).integers(0, 2**64, POSITIONS, np.uint64) | np.uint64(1)
        for batch in slices(batches):
            sets = (shingle_hashes(text.as_py(), width, hashes) for text in batch["text"])
            rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), minwise_tokens(s, factors)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1] for r in rows], pa.binary()),
                    pa.array([r[2] for r in rows], pa.list_(pa.int32())),
                ],
                ["doc_id", "n_shingles", "fingerprint", "signature"],
            )

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, fingerprint binary, signature array<int>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """The full shingle set of every ``(member, text)`` row, as packed 64-bit hashes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            sets = [shingle_hashes(text.as_py(), width, hashes).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["member"], pa.array(sets, pa.binary())], ["member", "shingles"])

    return docs.mapInArrow(pack, "member long, shingles binary")


def descend(nodes: DataFrame, levels: int, percent: int) -> DataFrame:
    """Send the members ``(node, member, length, signature)`` down ``levels`` levels."""

    def draw(k: int, n: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(k)), F.lit(n)).cast("int")

    def child(position: Column) -> Column:
        return F.xxhash64("node", position, F.get("signature", position))

    one, two = child(draw(1, POSITIONS)), child(draw(2, POSITIONS))
    for _ in range(levels):
        children = F.when(draw(3, percent) < 100 - percent, F.array_distinct(F.array(one, two))).otherwise(F.array(one))
        nodes = nodes.select(F.explode(children).alias("node"), "member", "length", "signature")
    return nodes


def missed(percent: int, levels: int, trees: int, repeats: int | None = None) -> float:
    """Probability that two sets with ``percent`` in common never meet at the end of a tree.

    With ``repeats``, every node they meet in is split ``SPLITS`` times, each
    time so often anew; without, no node is. All trees draw from one signature,
    so the number of positions on which the two agree is fixed first.
    """
    two = min(1, (100 - percent) / percent) * (1 - 1 / POSITIONS)
    agree = np.arange(POSITIONS + 1)
    ways = np.array([math.comb(POSITIONS, k) for k in agree], float)
    weight = ways * (percent / 100) ** agree * (1 - percent / 100) ** (POSITIONS - agree)

    def down(apart: np.ndarray, steps: int) -> np.ndarray:
        for _ in range(steps):
            one = 1 - agree / POSITIONS * (1 - apart)
            apart = (1 - two) * one + two * one**2
        return apart

    apart = np.zeros(POSITIONS + 1)
    for _ in range(SPLITS if repeats else 0):
        apart = down(apart, LEVELS) ** repeats
    return float(weight @ down(apart, levels) ** trees)


def repetitions(percent: int, levels: int) -> tuple[int, int]:
    """Trees of so many levels, and repeats of each split, that keep the probability of a miss under ``MISSED``."""
    trees = next((n for n in range(TREES, MOST_TREES) if missed(percent, levels, n) < MISSED / 2), MOST_TREES)
    return trees, next((n for n in range(1, TREES) if missed(percent, levels, trees, n) < MISSED), TREES)


def crowded(nodes: DataFrame) -> DataFrame:
    """The rows ``(node, member, length, component)`` of nodes that hold two components or more, with the node's size.

    The size counts members, and one more for every ``LONG`` shingles they hold.
    """
    size = F.count("*") + F.floor(F.sum("length") / LONG)
    crowd = nodes.groupBy("node").agg(size.alias("size"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    return nodes.join(crowd.where("lo < hi").select("node", "size"), "node")


def comparisons(nodes: DataFrame) -> int:
    """Pairs of members to compare in ``crowded`` nodes, each counted from both ends."""
    return nodes.agg(F.sum("size")).first()[0] or 0


def random_blocks(nodes: DataFrame) -> DataFrame:
    """Deal the members of each node to blocks of about ``NODE_SIZE``."""
    blocks = F.ceil(F.col("size") / NODE_SIZE)
    return nodes.select(F.xxhash64("node", F.pmod(F.xxhash64("member", "node"), blocks)).alias("block"), "member", "component")


def all_pairs(nodes: DataFrame) -> DataFrame:
    """Deal members to blocks so that any two members of a node meet in one; small nodes are one block."""
    halves = F.when(F.col("size") <= NODE_SIZE, 1).otherwise(F.ceil(F.col("size") / (NODE_SIZE // 2))).cast("int")
    dealt = nodes.withColumn("own", F.pmod(F.xxhash64("member", "node"), halves).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), halves - 1))).where((F.col("own") != F.col("other")) | (F.col("size") <= NODE_SIZE))
    return dealt.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "member", "component")


def confirmed_links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare all members of each block on their full sets; link each component in a group found to its smallest."""

    def compare(table: pa.Table) -> pa.Table:
        components = table["component"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for chunk in table["shingles"].chunks for s in chunk]
        sizes = np.array([len(s) for s in sets])
        _, codes, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen[codes] > 1
        owner, codes = np.repeat(np.arange(len(sets)), sizes)[shared], codes[shared]
        order = np.argsort(codes, kind="stable")
        owner, codes = owner[order], np.cumsum(np.diff(codes[order], prepend=-1) > 0) - 1
        overlap = np.zeros((len(sets), len(sets)), np.int64)
        for start in range(0, codes[-1] + 1 if len(codes) else 0, 8192):
            lo, hi = np.searchsorted(codes, [start, start + 8192])
            marks = np.zeros((len(sets), 8192), np.float32)
            marks[owner[lo:hi], codes[lo:hi] - start] = 1
            overlap += (marks @ marks.T).astype(np.int64)
        linked = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
        linked |= components[:, None] == components
        groups, before = components, None
        while not np.array_equal(groups, before):
            before, groups = groups, np.where(linked, groups, np.iinfo(np.int64).max).min(axis=1)
        links = np.unique(np.stack([components, groups], axis=1)[groups != components], axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return blocks.join(sets, "member").groupBy("block").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, folder: str, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union, directly or through others.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (whether the row
    has that id). Texts without words, or NULL, are linked with nothing.
    Rows that share an id count as repeats of one document, so all are kept. Rows without an id are
    kept and have no component. ``folder`` is a fresh shared folder for
    intermediate tables. Thresholds under ``LOWEST`` percent are refused.
    """
    if percent < LOWEST:
        raise ValueError(f"percent must be {LOWEST} or more, not {percent}: below, too many links would be missed")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(profiles(docs, width), f"{folder}/profiles")
    usable = rows.where("doc_id is not null and n_shingles > 0")
    classes = stored(
        usable.groupBy("fingerprint").agg(
            F.min("doc_id").alias("member"), F.first("n_shingles").alias("length"), F.first("signature").alias("signature")
        ),
        f"{folder}/classes",
    )

    levels = max(LEVELS, round(math.log(max(1, classes.count()), PER_LEVEL)) - 2)
    trees, repeats = repetitions(percent, levels)
    planted = classes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    start = planted.withColumn("node", F.xxhash64(F.lit("tree"), "tree"))
    parts = [
        descend(start.where(F.col("tree").isin(part)), levels, percent).select("node", "member", "length", F.lit(k).alias("part"))
        for k, part in enumerate((list(range(FIRST_TREES)), list(range(FIRST_TREES, trees))))
    ]
    nodes = parts[0].unionByName(parts[1]).withColumn("component", F.col("member"))
    nodes = stored(crowded(nodes), f"{folder}/nodes")
    members = nodes.select("member").distinct()
    texts = docs.withColumnRenamed("doc_id", "member").join(bounded_broadcast(members), "member", "left_semi")
    sets = stored(shingle_sets(texts, width).dropDuplicates(["member"]), f"{folder}/sets")

    first = stored(confirmed_links(random_blocks(nodes.where("part = 0")), sets, percent), f"{folder}/links_first")
    groups = connected_components(first, f"{folder}/groups_first")

    def apart(found: DataFrame) -> DataFrame:
        known = found.select("node", "member", "length").join(groups, "member", "left")
        return crowded(known.select("node", "member", "length", F.coalesce("component", "member").alias("component")))

    current = stored(apart(nodes.where((F.col("part") == 1) | (F.col("size") > NODE_SIZE))), f"{folder}/apart0")
    small = F.col("size") <= PAIRED * NODE_SIZE
    blocks = all_pairs(current.where(small))
    for turn in range(1, SPLITS + 1):
        large = current.where(~small)
        before = comparisons(large)
        if not before:
            break
        again = F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("again")
        anew = large.select("node", "member", again).select(F.xxhash64("node", "again").alias("node"), "member")
        deeper = descend(anew.join(classes.drop("fingerprint"), "member"), LEVELS, percent)
        current = stored(apart(deeper), f"{folder}/apart{turn}")
        if comparisons(current) > WORTH * before:
            blocks = blocks.unionByName(all_pairs(large))
            break
        blocks = blocks.unionByName(all_pairs(current.where(small)))
    else:
        blocks = blocks.unionByName(all_pairs(current.where(~small)))
    second = stored(confirmed_links(blocks, sets, percent), f"{folder}/links_second")
    groups = connected_components(first.unionByName(second), f"{folder}/groups")

    named = classes.join(groups, "member", "left").select("fingerprint", F.coalesce("component", "member").alias("found"))
    grouped = rows.drop("signature").join(named, "fingerprint", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("found")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
