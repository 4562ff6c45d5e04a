"""Token ids in ORC files, for stripe-parallel and pruned reads.

Documents lie in ascending id order. ORC packs the ids by integer run-length
encoding; row indexes and Bloom filters on ``doc_id`` let a reader skip the
stripes and row groups that lack a document.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.token_counts import load
from strata.llm.words import kept_table
from strata.operators.joins import bounded_broadcast

COLUMNS = "doc_id long, file_start long, n_tokens long, ids array<int>"
#: Table of the ids before each file, in a folder that readers of the token files pass over.
STARTS = "_starts"
#: Rows per entry of the ORC row index, and bytes of a stripe.
INDEX_ROWS, STRIPE_BYTES = 1_000, 64 << 20
#: Encoded words and pieces that a worker remembers (the first it meets, so the frequent ones), and the length up to which it does.
WORDS, PIECES, LENGTH = 300_000, 100_000, 40
#: Bytes that stand for themselves in the vocabulary, and the characters of all bytes: the others follow from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {b: b for b in PRINTABLE} | {b: 256 + n for n, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}
#: Characters that are their own normal form, have one lower case and never changed class; a text with others is left to the tokenizer.
SETTLED = re.compile("[\t\n\r\x20-\x7e\u00a1-\u012f\u0131-\u017f\u0410-\u044f\u2010-\u2027\u2030-\u205e\u20ac]*+")
#: Letters and numbers among them.
LETTERS, NUMBERS = "a-zA-Z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f\u0410-\u044f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
#: How the tokenizer splits a word.
PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{LETTERS}{NUMBERS}]+")


class WordIds(dict):
    """Ids of a word between white space, put together from its pieces."""

    def __init__(self, pieces: PieceIds):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        ids = b"".join(map(self.pieces.__getitem__, PIECE.findall(word.lower())))
        if len(word) <= LENGTH and len(self) < WORDS:
            self[word] = ids
        return ids


class PieceIds(dict):
    """Ids of a piece of text as little-endian 32-bit integers, remembered for short pieces.

    For tokenizers that lower-case, drop white space and merge within pieces
    only: a text's ids are then those of its pieces, one after another.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer, self.words = load(tokenizer_json), WordIds(self)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        tokens = self.merge(piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTES))
        ids = struct.pack(f"<{len(tokens)}i", *[t.id for t in tokens])
        if len(piece) <= LENGTH and len(self) < PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "<|" not in text and SETTLED.fullmatch(text):
            return b"".join(map(self.words.__getitem__, text.split()))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id``, and write the documents in ascending ``doc_id`` order to ``path``.

    ``path`` is new. The columns are ``doc_id``, ``file_start`` (ids before the document in its
    file), ``n_tokens`` and ``ids``. A NULL text is empty and gives the end id
    alone. Rows without an id come first; repeated rows are all written.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end, start = kept_table(("ids", tokenizer_json), lambda: PieceIds(tokenizer_json)), np.array([end_id], "<i4").tobytes(), 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                packed = [pieces.encode(text or "") + end for text in part["text"].to_pylist()]
                sizes = np.array([len(p) // 4 for p in packed])
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(start + offsets[:-1]), pa.array(sizes), ids], ["doc_id", "file_start", "n_tokens", "ids"])
                start += int(offsets[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, COLUMNS)
    (
        encoded.write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", INDEX_ROWS)
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("maxRecordsPerFile", 0)
        .orc(path)
    )
    rows = docs.sparkSession.read.schema(COLUMNS).orc(path).withColumn("file", F.col("_metadata.file_name"))
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.max(F.col("file_start") + F.col("n_tokens")).alias("size"))
    before = W.orderBy("first").rowsBetween(W.unboundedPreceding, -1)
    files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")).write.parquet(f"{path}/{STARTS}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, as stored under ``path``.

    A filter on ``doc_id`` reaches the files, whose indexes leave out the
    stripes without the document; the files' starts are read from a small table.
    """
    rows = spark.read.schema(COLUMNS).orc(path).withColumn("file", F.col("_metadata.file_name"))
    starts = spark.read.schema("file string, base long").parquet(f"{path}/{STARTS}")
    return rows.join(bounded_broadcast(starts), "file").select("doc_id", (F.col("base") + F.col("file_start")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = batch["ids"].values.to_numpy().astype("<i4", copy=False), batch["ids"].offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch[n] for n in ("doc_id", "start", "n_tokens")] + [pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
