"""WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress independently; a seek table
at the end of each bundle lists the frames, in the format that seekable
Zstandard readers know. An index table maps each record to its bundle, frame
and offset within the frame, so one record costs one frame.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import opened, stored
from strata.operators.joins import bounded_broadcast

#: Uncompressed bytes from which a frame is closed.
FRAME_BYTES = 1 << 20
#: Payloads from this size on are stored once; later copies are revisit records.
REVISIT_BYTES = 1000
#: Bytes of records read back from which a batch is handed on, far below the 2 GB that a column of a batch holds.
BATCH_BYTES = 16 << 20
#: Bytes of records that a task reads back.
TASK_BYTES = 64 << 20
#: Skippable frame that holds the seek table, and the mark that ends it (seekable Zstandard format).
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id long, bundle string, frame int, offset long, size long"
RECORD = "record_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def planned_records(pages: DataFrame, folder: str) -> DataFrame:
    """Decide for each ``(page_id, url, html)`` row whether it is a response or revisits one.

    Of equal payloads of ``REVISIT_BYTES`` or more, the one with the largest id
    is the response. A NULL payload is empty. Repeated rows with the largest id
    are all responses; rows without an id revisit the response too.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("record_id"), F.col("url").cast("string").alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    large = rows.where((F.octet_length("payload") >= REVISIT_BYTES) & F.col("record_id").isNotNull())
    copies = large.groupBy("digest").agg(F.max("record_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = rows.join(bounded_broadcast(stored(copies, f"{folder}/copies")), "digest", "left")
    return found.select("record_id", "url", "payload", "digest", F.when(~F.col("record_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def record_name(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def warc_record(record_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_name(record_id)}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {target}"] if target else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([] if refers_to is None else ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_name(refers_to)}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORD``; size and digest are those of the payload itself where the record holds it."""
    import hashlib

    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(found) if (found := fields.get(name, "")[len("<urn:record:") : -1]) else None
    kept = fields["WARC-Type"] == "response"
    return {
        "record_id": number("WARC-Record-ID"),
        "payload_bytes": len(payload) if kept else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": hashlib.sha1(payload).hexdigest() if kept else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "url": fields.get("WARC-Target-URI"),
        "payload": payload if kept else None,
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer that lists the compressed and decompressed size of each frame."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Position and compressed size of each frame of an open bundle."""
    size = file.size()
    count, _, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
    if mark != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    sizes = struct.unpack(f"<{2 * count}I", file.read_at(8 * count, size - 9 - 8 * count))[::2]
    return [(sum_before, n) for sum_before, n in zip([0, *_running(sizes)], sizes)]


def _running(sizes: tuple[int, ...]) -> Iterator[int]:
    total = 0
    for n in sizes:
        total += n
        yield total


def write_bundles(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``records`` (see ``planned_records``) under ``folder``, a bundle per task, and return the stored index.

    Each attempt of a task writes a bundle of its own name, and the index names
    only those of the attempts that count; a lost executor leaves at most an
    unlisted file. ``folder`` may lie in any store that Arrow's file systems open.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, base = opened(f"{folder}/bundles")
        store.create_dir(base, recursive=True)
        name, packer, frames = f"{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(level=3), []
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            held, size = [], 0

            def close() -> None:
                packed = packer.compress(b"".join(held))
                out.write(packed)
                frames.append((len(packed), size))

            for batch in batches:
                rows = []
                for values in zip(*(batch[n] for n in ("record_id", "url", "payload", "digest", "refers_to"))):
                    record = warc_record(*(v.as_py() for v in values), date)
                    rows.append((values[0].as_py(), name, len(frames), size, len(record)))
                    held.append(record)
                    size += len(record)
                    if size >= FRAME_BYTES:
                        close()
                        held, size = [], 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))] if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())],
                    ["record_id", "bundle", "frame", "offset", "size"],
                )
            if held:
                close()
            out.write(seek_table(frames))

    return stored(records.mapInArrow(write, INDEX), f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists; each frame is fetched and decompressed once.

    The number of tasks follows from the size of the records, since the index
    itself is too small for Spark to spread it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, base = opened(f"{folder}/bundles")
        bundle, at, frame = None, None, b""
        for batch in batches:
            rows, size = [], 0
            for start in range(0, len(batch), 500):
                for row in batch.slice(start, 500).to_pylist():
                    if bundle != row["bundle"]:
                        bundle, at, file = row["bundle"], None, store.open_input_file(f"{base}/{row['bundle']}")
                        places = read_seek_table(file)
                    if at != row["frame"]:
                        at, (position, packed) = row["frame"], places[row["frame"]]
                        frame = zstandard.ZstdDecompressor().decompress(file.read_at(packed, position))
                    rows.append(parse_record(frame[row["offset"] : row["offset"] + row["size"]]))
                    size += row["size"]
                    if size >= BATCH_BYTES or len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("record_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string())]
        + [("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
    )
    tasks = 1 + (index.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES
    placed = index.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return placed.mapInArrow(read, RECORD)
