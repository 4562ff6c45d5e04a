"""Secrets in texts: keyword prefilter, anchored patterns near hits, checksums.

An Aho-Corasick automaton finds every keyword in one pass over the text. A
kind's pattern is tried only where one of its keywords begins, and tokens with
an embedded checksum count only if it holds.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.words import ASCII_LOWER

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def base62_crc(match: re.Match) -> bool:
    """The last six characters are the CRC-32 of the part between prefix and checksum, in base 62."""
    body, value = match[1][:-6], 0
    for c in match[1][-6:]:
        value = value * 62 + BASE62.index(c)
    return zlib.crc32(body.encode()) == value


def base58_check(match: re.Match) -> bool:
    """The last four bytes are the start of the double SHA-256 of the others."""
    value = 0
    for c in match[0]:
        value = value * 58 + BASE58.index(c)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


@dataclass(frozen=True)
class Kind:
    """``valid`` decides on a match after the scan has moved past it."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


#: Kinds in the order in which spans that start together are listed.
KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[2]) >= 6,
    ),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", (), re.compile(r"[0-9a-f]{24,}"), lambda m: True),
    Kind("git_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), base62_crc),
    Kind("package_token", ("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), base62_crc),
    Kind("wallet_key", ("xprv",), re.compile(rf"xprv[{BASE58}]{{107}}(?![{BASE58}])"), base58_check),
)


class Scanner:
    """Finds the spans of all kinds in a text."""

    def __init__(self) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for at, kind in enumerate(KINDS):
            for word in kind.keywords:
                self.automaton.add_word(word, (at, len(word)))
        self.automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, kind, end)`` in code points, leftmost and without overlaps within a kind, in order."""
        hits: list[list[int]] = [[] for _ in KINDS]
        for last, (at, size) in self.automaton.iter(text.translate(ASCII_LOWER)):
            hits[at].append(last - size + 1)
        found = []
        for at, kind in enumerate(KINDS):
            if kind.keywords:
                free = 0
                for start in sorted(hits[at]):
                    if start >= free and (match := kind.pattern.match(text, start)):
                        free = match.end()
                        if kind.valid(match):
                            found.append((start, at, free))
            else:
                found += [(m.start(), at, m.end()) for m in kind.pattern.finditer(text)]
        return sorted(found)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The spans of secrets in each whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and
    ``end`` (code points, end exclusive) by position. A run of hexadecimal
    digits has no keyword and is searched for directly. A NULL or empty text
    has no secrets; repeated rows are scanned alike.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            found = [[{"kind": KINDS[k].name, "start": a, "end": b} for a, k, b in scanner.scan(text.as_py() or "")] for text in batch["text"]]
            spans = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], spans], ["doc_id", "secrets"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>"
    )
