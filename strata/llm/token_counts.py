"""Token counts by whole-token shortcut.

Which vocabulary strings encode alone as one token is proven once, before the
job: each is encoded by the tokenizer itself. In the texts, pre-tokens among
them count one without any merging; only the rest are merged, once per
distinct pre-token that a task remembers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

#: Pre-tokens of byte-level tokenizers with their standard split.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters on whose classes all Unicode versions agree; a text with others is left to the tokenizer.
SETTLED = re.compile(r"[\t\n\r\x20-\x7e\u00a1-\u024f\u0391-\u03a1\u03a3-\u03ce\u0410-\u044f\u2010-\u2027\u2030-\u205e\u20ac]*+")
#: Merged pre-tokens that a task remembers, and the length up to which it does.
REMEMBERED, LENGTH = 150_000, 40


def load(tokenizer_json: str):
    """The tokenizer, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer_json: str) -> list[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    tokenizer = load(tokenizer_json)
    strings = [s for s in (tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())) if "\ufffd" not in s]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded) if len(e.ids) == 1 and PRE_TOKEN.findall(s) == [s] and SETTLED.fullmatch(s)]


class TokenCounter(dict):
    """Number of tokens of each pre-token."""

    def __init__(self, tokenizer_json: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer = load(tokenizer_json)
        self.merge, self.as_bytes = self.tokenizer.model.tokenize, ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.merged: dict[str, int] = {}
        special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        count = self.merged.get(piece)
        if count is None:
            count = len(self.merge(self.as_bytes(piece)[0][0]))
            if len(piece) <= LENGTH:
                if len(self.merged) >= REMEMBERED:
                    self.merged.clear()
                self.merged[piece] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of the whole text, as the tokenizer itself gives them."""
        if not SETTLED.fullmatch(text) or self.special.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text of ``docs`` (``doc_id``, ``text``).

    The tokenizer is a byte-level one with the standard split. Special strings
    in a text count as the tokenizer's default has it; none are added. A NULL
    text is empty and has no tokens; repeated rows are counted alike.
    """
    whole = whole_tokens(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_json, whole)
        for batch in batches:
            found = [counter.count(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(found, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text", "cast(octet_length(coalesce(cast(text as string), '')) as long) n_bytes")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
