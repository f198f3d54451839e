"""Conversations as training text with a loss mask.

A template declares the marks around a turn, which role may follow which and
which roles are learnt.  A finite-state machine over the roles checks the order
of turns and emits text segments, each with its loss flag.  Control strings
inside texts are escaped, so the output reads back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from cardpulse.session import ship_package

SEGMENTS = "conv_id long, turn_no long, part int, segment string, loss boolean, in_order boolean"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, in_order boolean"
)
#: Control strings are <|...|>; a backslash after the bracket makes one text.
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn, learnt roles and the allowed order of roles."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learnt: frozenset = frozenset({"assistant"})
    follows: dict = field(default_factory=lambda: {
        None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"},
    })

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Segments of one turn with their loss flags."""
        head = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        return [(f"{self.start}{head}\n", False), (escape(text), role in self.learnt), (self.end, False)]


def escape(text: str) -> str:
    """Text without control strings; :func:`unescape` undoes it."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role(head: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Segments of every conversation, sorted by conversation within partitions.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn, then role and text, nulls first; repeated rows
    are turns of their own.  Null roles and texts are empty, and rows without a
    conv_id form one conversation.  ``in_order`` is false from the first turn
    that the template does not allow; such turns are formatted all the same.
    Turns stream through, so memory does not grow with a conversation.
    """
    template = template or ChatTemplate()
    ship_package(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turn_no, last, in_order = object(), 0, None, True
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text"))):
                if conv != current:
                    current, turn_no, last, in_order = conv, 0, None, True
                role = role or ""
                in_order = in_order and role in template.follows.get(last, ())
                last = role
                parts = template.turn(role, text or "")
                rows += [(conv, turn_no, i, *part, in_order) for i, part in enumerate(parts)]
                turn_no += 1
            yield _batch(rows, schema)

    schema = pa.schema([
        ("conv_id", pa.int64()), ("turn_no", pa.int64()), ("part", pa.int32()),
        ("segment", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_()),
    ])
    ordered = (
        turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.drop("turn").mapInArrow(run, SEGMENTS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


class _Reader:
    """Reads one conversation back from its formatted text, turn by turn."""

    def __init__(self, template: ChatTemplate):
        self.template, self.pending = template, ""
        self.turns, self.turn_hash = 0, hashlib.sha256()
        self.loss_chars, self.loss_hash, self.chars, self.in_order = 0, hashlib.sha256(), 0, True

    def feed(self, segment: str, loss: bool, in_order: bool) -> None:
        self.chars += len(segment)
        self.in_order = in_order
        if loss:
            learnt = unescape(segment)
            self.loss_chars += len(learnt)
            self.loss_hash.update(learnt.encode())
        self.pending += segment
        if segment == self.template.end and self.pending.startswith(self.template.start):
            head, _, text = self.pending[len(self.template.start):-len(self.template.end)].partition("\n")
            self.turn_hash.update(f"{_role(head)}\n{unescape(text)}\n".encode())
            self.turns, self.pending = self.turns + 1, ""

    def result(self, conv_id: int | None) -> tuple:
        return (conv_id, self.turns, self.turn_hash.hexdigest(), self.loss_chars,
                self.loss_hash.hexdigest(), self.chars, self.in_order)


def read_back(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Turns, learnt text and size of each conversation, read from its
    segments as :func:`format_conversations` leaves them."""
    template = template or ChatTemplate()
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
        ("in_order", pa.bool_()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader = None, None
        for batch in batches:
            done = []
            columns = (batch.column(n).to_pylist() for n in ("conv_id", "segment", "loss", "in_order"))
            for conv, *segment in zip(*columns):
                if reader is None or conv != current:
                    if reader:
                        done.append(reader.result(current))
                    current, reader = conv, _Reader(template)
                reader.feed(*segment)
            yield _batch(done, schema)
        if reader:
            yield _batch([reader.result(current)], schema)

    return segments.mapInArrow(run, DIGESTS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what reads back from the output."""
    return read_back(format_conversations(turns))
