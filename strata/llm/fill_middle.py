"""Fill-in-middle transformation of texts, and its exact inverse.

A text is cut into prefix, middle and suffix at line boundaries. Each part gets
a sentinel, put in at the cuts, and parts are then exchanged within the text's
own bytes: a block is rotated by reversing its two segments and then the whole.
The inverse finds the sentinels, rotates back and takes them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.llm.words import slices

#: What precedes the prefix, the suffix and the middle. A text that holds one of them stays as it is.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def exchange(data: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring segments ``start`` to ``cut`` and ``cut`` to ``end`` in place, by three reversals."""
    view = np.frombuffer(data, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        view[a:b] = view[a:b][::-1].copy()


def line_ends(data: bytes | bytearray) -> np.ndarray:
    """Where each line ends, its line break included; a text that doesn't end with one has a last line without."""
    ends = np.flatnonzero(np.frombuffer(bytes(data), np.uint8) == 10) + 1
    return ends if not len(data) or data.endswith(b"\n") else np.append(ends, len(data))


def rearranged(data: bytearray, cuts: tuple[int, int], suffix_first: bool) -> None:
    """Turn the text into prefix, suffix, middle, or suffix, prefix, middle, each after its sentinel."""
    first, second = cuts
    data[second:second] = SUFFIX
    data[first:first] = MIDDLE
    data[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(data, middle, suffix, len(data))
    if suffix_first:
        exchange(data, 0, middle, middle + len(data) - suffix)


def restored(data: bytearray, form: str) -> None:
    """Undo ``rearranged``, given the form alone."""
    if form == "plain":
        return
    if form == "spm":
        exchange(data, 0, data.index(PREFIX), data.index(MIDDLE))
    suffix, middle = data.index(SUFFIX), data.index(MIDDLE)
    exchange(data, suffix, middle, len(data))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(sentinel)
        del data[at : at + len(sentinel)]


def fill_middle(docs: DataFrame, seed: int, *, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Transform ``percent`` of the texts of ``docs`` (``doc_id``, ``text``), with the suffix first in ``suffix_first_percent`` of them.

    Cuts and forms are drawn from a hash of ``seed`` and ``doc_id``, so repeated
    rows and repeated runs give the same. Returns ``doc_id``, ``n`` (lines),
    ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars``,
    ``middle_chars`` (NULL if plain) and ``output``. A NULL text is empty, and
    plain, like a text that holds a sentinel; a NULL id is drawn for as an empty one.
    """

    def transform(doc_id: int | None, text: bytes | None) -> tuple:
        data = bytearray(text or b"")
        ends = np.concatenate([[0], line_ends(data)])
        n = len(ends) - 1
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        one, two, some, order = (int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4))
        if not data or some % 100 >= percent or any(s in data for s in (PREFIX, SUFFIX, MIDDLE)):
            return doc_id, n, "plain", None, None, bytes(data)
        first, second = sorted((int(ends[one % (n + 1)]), int(ends[two % (n + 1)])))
        lengths = len(data[:first].decode()), len(data[first:second].decode())
        suffix_first = order % 100 < suffix_first_percent
        rearranged(data, (first, second), suffix_first)
        return doc_id, n, "spm" if suffix_first else "psm", *lengths, bytes(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            done = [transform(*row) for row in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in done], kind) for k, kind in enumerate(kinds)], names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(transformed: DataFrame) -> DataFrame:
    """``transformed`` and a column ``restored``: the text rebuilt from ``output`` and ``form``, NULL where one of them is."""

    def restore(output: bytes | None, form: str | None) -> bytes | None:
        if output is None or form is None:
            return None
        data = bytearray(output)
        restored(data, form)
        return bytes(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = map(restore, batch["output"].cast(pa.binary()).to_pylist(), batch["form"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "restored"])

    rows = transformed.drop("restored")
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("restored", StringType())]))
