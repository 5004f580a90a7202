"""Conversations as training text with a loss mask.

A template says which role may follow which, how a turn is marked and whose words
carry loss. Turns stream through a finite-state machine in order, which checks each
role against the one before and emits the turn as segments: opening mark, text and
closing mark, each with its own loss flag.

Marks start with ``<|``. Inside a text every ``<|`` gets a backslash between the two
characters (and one more if backslashes are there already), so no text can end its
turn or open another, and reading the text back takes exactly one backslash off.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    """``follows`` maps each role, and "start", to the roles that may come next."""

    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    trained: frozenset[str] = frozenset({"assistant"})
    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    """A role stands on one line of its own."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


SEGMENTS = "conv_id long, turn_index long, segment string, loss boolean, in_order boolean"


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments of all conversations in ``turns`` (``conv_id long, turn long, role
    string, text string``; more columns are ignored).

    Returns ``conv_id, turn_index`` (from 0), ``segment`` (a piece of the formatted
    text), ``loss`` and ``in_order`` (whether the machine allows the turn's role after
    the one before). A conversation's rows follow each other in one partition, in the
    order of its text. Turns go by ``turn``, NULLs last, ties by role, then text. A
    NULL text or role is empty; rows with a NULL conv_id are left out. A turn out of
    order is emitted all the same. Rows stream through with only the last role held,
    so a conversation of any length fits in memory.
    """
    ordered = (turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
               .repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, index = None, START, 0
        for batch in batches:
            rows: list[tuple] = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    current, state, index = conv, START, 0
                role = role or ""
                fits = role in template.follows.get(state, ())
                rows += [(conv, index, f"{template.opening}{_escape_role(role)}\n", False, fits),
                         (conv, index, escape(text or ""), role in template.trained, fits),
                         (conv, index, template.closing, False, fits)]
                state, index = role, index + 1
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()))],
                    names=["conv_id", "turn_index", "segment", "loss", "in_order"])

    return ordered.mapInArrow(emit, SEGMENTS)


class _Reader:
    """Reads one conversation back from its formatted text, turn by turn."""

    def __init__(self, conv_id: int, template: Template):
        self.conv_id, self.template, self.open = conv_id, template, ""
        self.turns = self.loss_chars = self.chars = 0
        self.in_order = True
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, loss: bool, in_order: bool) -> None:
        self.chars += len(segment)
        self.in_order &= in_order
        if loss:
            text = unescape(segment)
            self.loss_chars += len(text)
            self.loss.update(text.encode())
        self.open += segment
        if segment == self.template.closing:
            head, _, text = self.open.removeprefix(self.template.opening).partition("\n")
            text = unescape(text.removesuffix(self.template.closing))
            self.all.update(f"{_unescape_role(head)}\n{text}\n".encode())
            self.turns, self.open = self.turns + 1, ""

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars,
                self.in_order)


SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, in_order boolean")


def summarize_formatted(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back and return one row for each: number of
    turns, a digest of all roles and texts, length and digest of the text under the
    loss mask, formatted length, and whether every turn was in order.

    ``segments`` comes from :func:`format_turns`, whose row order it relies on.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        names = [c.split()[0] for c in SUMMARY.split(", ")]
        for batch in batches:
            done = []
            for conv, segment, loss, fits in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss", "in_order"))):
                if reader is None or conv != reader.conv_id:
                    done += [reader.row()] if reader else []
                    reader = _Reader(conv, template)
                reader.add(segment, loss, fits)
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], names=names)
        if reader:
            yield pa.record_batch([pa.array([v]) for v in reader.row()], names=names)

    return segments.mapInArrow(read, SUMMARY)
