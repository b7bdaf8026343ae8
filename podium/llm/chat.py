"""Chat formatting: conversations to training text, with a flag for what the model learns from.

A declarative template gives each role its markers and says whether its text counts towards the
loss, and a finite-state machine over roles says which turn may follow which. A conversation
becomes a list of segments in order; joined, they are the formatted text. Strings in a turn that
look like a marker are escaped with one backslash after their first character, so the formatted
text can be read back exactly. Everything is a column expression, without Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Markers:
    """What stands before and after a turn's text, and whether the text is learned from."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Markers per role, markers for turns of any other role, and the turn order.

    A turn of another role names it between ``other.opening`` and ``other_text``. ``order`` maps a
    state to the roles that may come next; the role is then the new state.
    """

    roles: Mapping[str, Markers] = field(
        default_factory=lambda: {
            "system": Markers("<<SYS>>", "<</SYS>>"),
            "user": Markers("[INST]", "[/INST]"),
            "assistant": Markers("<s>", "</s>", loss=True),
        }
    )
    other: Markers = Markers("<<TURN>>", "<</TURN>>")
    other_text: str = "<<TEXT>>"
    start: str = "start"
    order: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def control_strings(self) -> list[str]:
        """Every marker; none may contain another."""
        pairs = [*self.roles.values(), self.other]
        return [*(m.opening for m in pairs), *(m.closing for m in pairs), self.other_text]


def _inside_markers(template: ChatTemplate, slash: str) -> str:
    """A pattern for the place after a marker's first character, past ``slash``, then any backslashes."""
    return "|".join(
        rf"(?<={re.escape(c[0])}){slash}(?=\\*{re.escape(c[1:])})" for c in dict.fromkeys(template.control_strings())
    )


def escape(text: Column, template: ChatTemplate) -> Column:
    """Break every string that looks like a marker, or like an escaped one, by one more backslash."""
    return F.regexp_replace(text, _inside_markers(template, ""), r"\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _inside_markers(template, r"\\"), "")


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """A turn's segments: markers without loss, its text with the role's flag."""

    def segment(text: Column | str, loss: bool = False) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), F.lit(loss).alias("loss"))

    text, role = escape(turn["text"], template), escape(turn["role"], template)
    out = F.array(
        segment(template.other.opening), segment(role), segment(template.other_text), segment(text), segment(template.other.closing)
    )
    for name, m in template.roles.items():
        known = F.array(segment(m.opening), segment(text, m.loss), segment(m.closing))
        out = F.when(turn["role"] == name, known).otherwise(out)
    return out


def _is_in_order(turns: Column, template: ChatTemplate) -> Column:
    """Run the roles through the state machine; an unexpected role leads to a state without exit."""
    moves = F.create_map(*[F.lit(x) for state, nexts in template.order.items() for r in nexts for x in (f"{state}>{r}", r)])

    def move(state: Column, turn: Column) -> Column:
        return F.coalesce(F.try_element_at(moves, F.concat(state, F.lit(">"), turn["role"])), F.lit("stopped"))

    return F.aggregate(turns, F.lit(template.start), move) != "stopped"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per conversation: its ``segments`` (text, loss), their ``formatted`` text, and ``in_order``.

    Turns are ordered by number, ties by role and text, a NULL number first; repeated rows stay
    repeated turns. A NULL role or text reads as empty. Conversations that break the turn order are
    formatted all the same, with ``in_order`` false. Conversations without an id form one.
    """
    turn = F.struct(
        F.col(turn_column).alias("turn"),
        F.coalesce(role_column, F.lit("")).alias("role"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    grouped = turns.groupBy(F.col(id_column).alias(id_column)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: _segments(t, template)))
    laid_out = grouped.select(id_column, segments.alias("segments"), _is_in_order(F.col("turns"), template).alias("in_order"))
    return laid_out.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    pairs = [*template.roles.items(), ("", template.other)]
    whole = "|".join(f"{re.escape(m.opening)}.*?{re.escape(m.closing)}" for _, m in pairs)

    def read(piece: Column) -> Column:
        def inner(m: Markers) -> Column:
            return F.substring(piece, F.lit(len(m.opening) + 1), F.length(piece) - len(m.opening) - len(m.closing))

        def turn(role: Column, text: Column) -> Column:
            return F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))

        other = inner(template.other)
        out = turn(
            F.substring_index(other, template.other_text, 1),
            F.substring(other, F.instr(other, template.other_text) + len(template.other_text), F.length(other)),
        )
        for name, m in template.roles.items():
            out = F.when(F.startswith(piece, F.lit(m.opening)), turn(F.lit(name), inner(m))).otherwise(out)
        return out

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s){whole}"), F.lit(0)), read)


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, as it was before formatting, nothing between."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"], template)), "")
