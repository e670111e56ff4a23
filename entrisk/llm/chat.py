"""Formats conversations for training, with a flag for the text that the loss counts.

A template says how each role's turns are marked and which roles may follow
which. A state machine walks a conversation's turns in order, checks each step
and emits text segments. Marks that occur inside a text are broken up by an
escape, so the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "conv_id long, turn_no long, segment_no int, text string, loss boolean, in_order boolean"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


@dataclass(frozen=True)
class Template:
    """``marks``: by role, what stands before and after a turn. ``follows``: by role, the roles that may come next.

    Roles without marks are written with their name between the marks of ``other``.
    """

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str, str]
    follows: dict[str, frozenset[str]]
    start: str = "start"
    learned: frozenset[str] = frozenset({"assistant"})

    @cached_property
    def controls(self) -> re.Pattern:
        marks = {mark for pair in self.marks.values() for mark in pair} | set(self.other)
        return re.compile("|".join(map(re.escape, sorted(marks, key=len, reverse=True))))

    def escape(self, text: str) -> str:
        """Doubles backslashes and puts ``\\.`` behind the first character of each mark in ``text``."""
        return self.controls.sub(lambda m: f"{m[0][0]}\\.{m[0][1:]}", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\([\\.])", lambda m: "\\" if m[1] == "\\" else "", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's text between its marks; what the loss counts is a segment of its own."""
        if role in self.marks:
            before, after = self.marks[role]
        else:
            before, after = self.other[0] + self.escape(role) + self.other[1], self.other[2]
        if role in self.learned:
            return [(before, False), (self.escape(text), True), (after, False)]
        return [(before + self.escape(text) + after, False)]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        first, *between, last = self.controls.finditer(formatted)
        inside = formatted[between[0].end() if between else first.end() : last.start()]
        if first[0] == self.other[0]:
            return self.unescape(formatted[first.end() : between[0].start()]), self.unescape(inside)
        return next(role for role, marks in self.marks.items() if marks[0] == first[0]), self.unescape(inside)


#: Bracketed instructions; an optional system turn, then user and assistant in turns.
INSTRUCTIONS = Template(
    marks={"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
    follows={"start": frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}), "assistant": frozenset({"user"})},
)


def format_chats(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Text segments of all conversations: ``conv_id``, ``turn_no``, ``segment_no``, ``text``, ``loss``, ``in_order``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, equal ones by role and text, nulls first; repeated rows
    are turns of their own. A null role or text counts as empty, and rows without
    conv_id form one conversation. ``in_order`` is false from the first turn that
    the template does not allow on; such turns are formatted all the same. The
    machine holds one turn at a time, so a conversation may have any length. An
    empty table gives an empty result.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, valid, number = object(), template.start, True, 0
        for frame in frames:
            rows = []
            for conv, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
                conv = None if pd.isna(conv) else int(conv)
                if conv != current:
                    current, state, valid, number = conv, template.start, True, 0
                valid = valid and role in template.follows.get(state, ())
                rows += [(conv, number, k, part, loss, valid) for k, (part, loss) in enumerate(template.segments(role, text))]
                state, number = role, number + 1
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in SEGMENTS.split(", ")])

    ordered = (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInPandas(run, SEGMENTS)


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars, self.in_order = conv_id, 0, 0, 0, True
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.in_order


def read_back(segments: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation, read from formatted segments alone.

    ``turns_sha256`` covers role, newline, text and newline of each turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text that the loss
    counts, ``formatted_chars`` all segments.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest, turn, parts = None, None, []

        def end_turn() -> None:
            if parts:
                role, text = template.read_turn("".join(parts))
                digest.all.update(f"{role}\n{text}\n".encode())
                digest.turns += 1
                parts.clear()

        for frame in frames:
            done = []
            for conv, number, part, loss, valid in zip(frame["conv_id"], frame["turn_no"], frame["text"], frame["loss"], frame["in_order"]):
                conv = None if pd.isna(conv) else int(conv)
                if digest is None or conv != digest.conv_id or number != turn:
                    end_turn()
                    turn = number
                if digest is None or conv != digest.conv_id:
                    if digest:
                        done.append(digest.row())
                    digest = _Digest(conv)
                parts.append(part)
                digest.chars += len(part)
                digest.in_order = bool(valid)
                if loss:
                    plain = template.unescape(part)
                    digest.loss_chars += len(plain)
                    digest.loss.update(plain.encode())
            yield pd.DataFrame(done, columns=[x.split()[0] for x in DIGESTS.split(", ")])
        if digest:
            end_turn()
            yield pd.DataFrame([digest.row()], columns=[x.split()[0] for x in DIGESTS.split(", ")])

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no", "segment_no")
    return ordered.mapInPandas(run, DIGESTS)
