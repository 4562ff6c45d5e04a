"""Chat conversations as marked text with a loss mask.

A finite-state machine over the roles checks the order of turns. A template
says how a turn is marked and whose text is trained on. Control strings inside
texts are escaped reversibly, so the formatted text always parses back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "conv_id long, position long, turn long, segments array<struct<text:string,loss:boolean>>, valid boolean"
#: Text in which a backslash and the character after it belong together, up to the first match of what follows.
ESCAPED = r"((?:[^\\]|\\.)*?)"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: the marks around a turn, which roles' texts are trained on, and which role may follow which.

    ``begin`` holds ``{role}`` with more text after it, ``end`` isn't empty.
    ``names`` gives the marks' names of roles that have another one there.
    ``order`` maps a state to the roles allowed next; the role is the next
    state. The empty string is the state before the first turn.
    """

    begin: str = "<turn {role}>\n"
    end: str = "</turn>\n"
    names: Mapping[str, str] = field(default_factory=dict)
    trained: frozenset[str] = frozenset({"assistant"})
    order: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def __post_init__(self) -> None:
        if not self.begin.partition("{role}")[2] or not self.end:
            raise ValueError("begin needs {role} and text after it, and end some text")

    @cached_property
    def control(self) -> re.Pattern:
        """Where one of the marks begins, white space around it aside."""
        before, _, after = self.begin.partition("{role}")
        marks = filter(None, [before.strip() or after.strip(), self.end.strip(), self.end])
        return re.compile(f"(?={'|'.join(map(re.escape, marks))})")

    @cached_property
    def head(self) -> re.Pattern:
        before, _, after = self.begin.partition("{role}")
        return re.compile(re.escape(before) + ESCAPED + re.escape(after), re.DOTALL)

    def segments(self, role: str | None, text: str | None) -> list[dict]:
        """Opening mark, text and closing mark of a turn, each with its loss flag."""
        before, _, after = self.begin.partition("{role}")
        name = escape(self.names.get(role, role) or "", after, re.compile(f"(?={re.escape(after)})"))
        return [
            {"text": before + name + after, "loss": False},
            {"text": escape(text or "", self.end, self.control), "loss": role in self.trained},
            {"text": self.end, "loss": False},
        ]

    def parse_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        head = self.head.match(formatted)
        return self._role(head[1]), unescape(formatted[head.end() : len(formatted) - len(self.end)])

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of every turn of a whole formatted conversation."""
        turns = re.finditer(self.head.pattern + ESCAPED + re.escape(self.end), formatted, re.DOTALL)
        return [(self._role(turn[1]), unescape(turn[2])) for turn in turns]

    def _role(self, name: str) -> str:
        return next((role for role, known in self.names.items() if known == unescape(name)), unescape(name))


def escape(text: str, end: str, control: re.Pattern) -> str:
    """Put a backslash before every backslash, and before the first two characters of every control string.

    So none is left whole, and none begins in the text that ends in ``end``.
    """
    at = {m.start() for m in re.finditer(r"\\", text)}
    at |= {m.start() + k for m in control.finditer(text + end) for k in (0, 1)}
    cuts = [0, *sorted(k for k in at if k < len(text)), len(text)]
    return "\\".join(text[a:b] for a, b in zip(cuts, cuts[1:])) if len(cuts) > 2 else text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation's rows in one partition, one after another: tasks stream them, however long it is."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_turns(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of every turn of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns a row per turn with its ``position`` in the conversation, the
    ``segments`` with their loss flags, and whether the order of roles was
    ``valid`` up to it. Turns go by number, then role and text, NULL first; repeated rows are
    repeated turns. A NULL text is empty, a NULL role has an empty name,
    and rows without a ``conv_id`` form one conversation.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state, valid = object(), 0, "", True
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    current, position, state, valid = row["conv_id"], 0, "", True
                valid = valid and row["role"] in template.order.get(state, ())
                state = row["role"] or ""
                rows.append(
                    {"conv_id": current, "position": position, "turn": row["turn"], "segments": template.segments(row["role"], row["text"]), "valid": valid}
                )
                position += 1
            yield pa.RecordBatch.from_pylist(rows, schema)

    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("segments", pa.list_(segment)), ("valid", pa.bool_())])
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    )
    return in_order(rows, "turn", "role", "text").mapInArrow(write, SEGMENTS)


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse stored segments back and digest each conversation: its turns, and the text under the loss mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        row, turns, loss = None, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            done = []
            for turn in batch.to_pylist():
                if row is None or turn["conv_id"] != row["conv_id"]:
                    if row is not None:
                        done.append(row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()})
                    row = {"conv_id": turn["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "valid": True}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                whole = "".join(s["text"] for s in turn["segments"])
                role, text = template.parse_turn(whole)
                turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                trained = "".join(unescape(s["text"]) for s in turn["segments"] if s["loss"])
                loss.update(trained.encode("utf-8", "surrogatepass"))
                row["n_turns"] += 1
                row["loss_chars"] += len(trained)
                row["formatted_chars"] += len(whole)
                row["valid"] = turn["valid"]
            yield pa.RecordBatch.from_pylist(done, schema)
        if row is not None:
            yield pa.RecordBatch.from_pylist([row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}], schema)

    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
        + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid", pa.bool_())]
    )
    return in_order(formatted, "position").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"
    )
