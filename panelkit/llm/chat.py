"""Format conversations for training: a state machine over roles and a declarative template."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around a turn, the roles that are learnt, and the turns that may follow each other.

    ``order`` maps each role to the roles that may come next; the empty string stands for
    the start and, among the next roles, for the end of a conversation.
    """

    start: str = "<s>[ROLE] "
    middle: str = " [/ROLE] "
    end: str = " </s>"
    learnt: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "")}
    )

    def __post_init__(self):
        marks = self._marks()
        if any("\\" in m or len(m) < 2 for m in marks):
            raise ValueError("control strings need two characters and no backslash")
        if any(a.endswith(b[:k]) for a in marks for b in marks for k in range(1, min(len(a), len(b)) + (a != b))):
            raise ValueError("control strings must not overlap")

    def _marks(self) -> tuple[str, ...]:
        """What must not occur in a text: the control strings without the blanks around them."""
        return tuple(m.strip() for m in (self.start, self.middle, self.end))

    def escape(self, text: str) -> str:
        """Double backslashes, and put one inside each control string."""
        text = text.replace("\\", "\\\\")
        for mark in self._marks():
            text = text.replace(mark, f"{mark[0]}\\{mark[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class TurnOrder:
    """The state machine: the state is the last role, and a turn out of order is remembered."""

    def __init__(self, template: ChatTemplate):
        self.order = template.order
        self.role = ""
        self.valid = True

    def step(self, role: str) -> None:
        self.valid = self.valid and role in self.order.get(self.role, ())
        self.role = role


SEGMENTS = "conv_id long, segment long, text string, loss boolean, valid boolean"


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Turn conversations into text segments with a loss flag.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Returns
    conv_id, segment (from 0), text, loss (whether the segment is to be learnt) and valid
    (whether the turns up to here are in an order that the template allows; in the last
    segment, whether the conversation is). The segments of a conversation joined in order
    are its formatted text. Control strings inside roles and texts are escaped reversibly.

    Turns are ordered by number (null first), then role and text; repeated turns stay. A
    null role or text counts as empty, so does a null conversation id as one of its own.
    Conversations out of order are formatted like others and flagged. An empty table gives
    an empty result. Turns stream through a task, so a conversation may have any length.
    """
    template = template or ChatTemplate()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, number = object(), TurnOrder(template), 0
        waiting: tuple | None = None  # the closing segment: it is flagged once the next row shows whether the conversation ends
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                if conv_id != last:
                    if waiting:
                        rows.append((*waiting, False, state.valid and "" in template.order.get(state.role, ())))
                    last, state, number, waiting = conv_id, TurnOrder(template), 0, None
                elif waiting:
                    rows.append((*waiting, False, state.valid))
                state.step(role)
                rows.append((conv_id, number, template.start + template.escape(role) + template.middle, False, state.valid))
                rows.append((conv_id, number + 1, template.escape(text), role in template.learnt, state.valid))
                waiting = (conv_id, number + 2, template.end)
                number += 3
            yield _batch(rows)
        if waiting:
            yield _batch([(*waiting, False, state.valid and "" in template.order.get(state.role, ()))])

    ordered = (
        turns.select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(write, SEGMENTS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_())
    return pa.record_batch([pa.array([r[c] for r in rows], k) for c, k in enumerate(kinds)], ["conv_id", "segment", "text", "loss", "valid"])


class _Reader:
    """Reads turns back from the formatted text of one conversation, segment by segment."""

    def __init__(self, conv_id: int | None, template: ChatTemplate):
        self.conv_id, self.template, self.held = conv_id, template, ""
        self.turns, self.learnt = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.valid = True

    def add(self, text: str, loss: bool, valid: bool) -> None:
        self.chars += len(text)
        self.held += text
        self.valid = valid
        if loss:
            plain = self.template.unescape(text)
            self.loss_chars += len(plain)
            self.learnt.update(plain.encode())
        end = self.template.end
        while (at := self.held.find(end)) >= 0:
            role, _, said = self.held[len(self.template.start) : at].partition(self.template.middle)
            self.turns.update(f"{self.template.unescape(role)}\n{self.template.unescape(said)}\n".encode())
            self.n_turns += 1
            self.held = self.held[at + len(end) :]

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars, self.valid


def read_back(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Parse formatted conversations and summarise them.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (of all text under the loss flag, unescaped), formatted_chars
    and valid.
    """
    template = template or ChatTemplate()
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
            return pa.record_batch([pa.array([r[c] for r in rows], k) for c, k in enumerate(kinds)], [n.split()[0] for n in schema.split(", ")])

        reader = None
        for batch in batches:
            rows = []
            for conv_id, text, loss, valid in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
                if reader is None or conv_id != reader.conv_id:
                    rows += [reader.row()] if reader else []
                    reader = _Reader(conv_id, template)
                reader.add(text, loss, valid)
            yield out(rows)
        if reader:
            yield out([reader.row()])

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return ordered.select("conv_id", "text", "loss", "valid").mapInArrow(read, schema)
