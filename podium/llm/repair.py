"""Repair of conversations whose turns do not alternate as they should.

A conversation is an optional system turn followed by rounds of one user and one assistant turn.
Turns that break this are deleted or given another role, and missing ones are put in, at the least
cost. The search is a generalised LR parse of the role grammar: every edit of a turn moves each
stack of the parse on, stacks share their lower parts, and where two edits lead to equal stacks
only the cheaper one is followed.

Turns are dealt by conversation, sorted, and read as a stream. What is kept of a conversation are
its few stacks and the turns whose edits are not settled yet, so its length does not matter.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# Turns of one output batch, and turns after which common edits of all stacks are settled.
OUTPUT_ROWS = 4096
SETTLE_ROWS = 64

# The role grammar:  chat -> system rounds | rounds | nothing;  rounds -> rounds round | round;
# round -> user assistant.  What a stack top can take next, by role initial:
SHIFTS = {"start": "su", "system": "u", "rounds": "u", "user": "a"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}
ACCEPTED = ("start", "rounds")

# A parse stack is its top and the stack below, which other stacks may share.
Stack = tuple[str, "Stack | None"]
START: Stack = ("start", None)


@cache
def parsed(stack: Stack, initial: str) -> Stack | None:
    """The stack after a turn whose role starts with ``initial``, or None where it cannot stand."""
    top, below = stack
    if not initial or initial not in SHIFTS[top]:
        return None
    if initial != "a":
        return (NAMES[initial], stack)
    # An assistant turn completes a round, which joins the rounds before it or is the first.
    return below if below[0] == "rounds" else ("rounds", below)


@cache
def insertions(stack: Stack) -> tuple[tuple[str, int, Stack], ...]:
    """(edits, cost, stack) of putting in no turn, or the turns of up to one round."""
    found, edits = [("", 0, stack)], ""
    for _ in range(2):
        edits += INSERT
        stack = next(s for s in (parsed(stack, "u"), parsed(stack, "a")) if s)
        found.append((edits, len(edits) * INSERT_COST, stack))
    return tuple(found)


@cache
def moves(stack: Stack, initial: str, fault: int) -> tuple[tuple[str, int, Stack], ...]:
    """(edits, cost, stack) of every way to take the next turn."""
    out = [(DELETE, DELETE_COST, stack)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for edits, cost, ready in insertions(stack):
            out += [(edits + KEEP, cost + extra, after) for after in [parsed(ready, initial)] if after]
            out += [(edits + REROLE, cost + extra + REROLE_COST, after) for i in "ua" for after in [parsed(ready, i)] if after]
    return tuple(out)


@dataclass
class Conversation:
    """The state of one conversation while its turns pass by."""

    tops: dict[Stack, tuple[int, str]] = field(default_factory=lambda: {START: (0, "")})
    settled: Stack = START
    waiting: list[tuple[str, str]] = field(default_factory=list)
    audit: list[str] = field(default_factory=list)
    digest: object = field(default_factory=hashlib.sha256)
    steps: int = 0
    kept: int = 0
    rows: int = 0
    turns: int = 0
    first_turn: int | None = None
    last_turn: int | None = None
    last_initial: str | None = None
    illegal: int = 0
    faults: list[int] = field(default_factory=lambda: [0, 0, 0, 0])

    def take(self, turn: int | None, role: str, text: str, fault: int) -> None:
        """Follow every edit of the next turn from every stack; equal stacks keep the least (cost, edits)."""
        after: dict[Stack, tuple[int, str]] = {}
        initial = role[:1]
        for stack, (cost, edits) in self.tops.items():
            for more, price, top in moves(stack, initial, fault):
                way = (cost + price, edits + more)
                if top not in after or way < after[top]:
                    after[top] = way
        self.tops = after
        self.waiting.append((role, text))
        if self.rows and (self.last_initial + initial) not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None and turn != self.last_turn:
            self.turns, self.last_turn = self.turns + 1, turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        self.rows, self.last_initial = self.rows + 1, initial
        self.faults[fault] += 1

    def settle(self) -> Iterator[tuple[str, str | None, str | None]]:
        """(edit, role, text) of the edits that all stacks have in common, which are final, but for the last one."""
        common = os.path.commonprefix([edits for _, edits in self.tops.values()])[:-1]
        self.tops = {s: (cost, edits[len(common):]) for s, (cost, edits) in self.tops.items()}
        yield from self._apply(common)

    def finish(self) -> Iterator[tuple[str, str | None, str | None]]:
        """The edits left on the cheapest way to a whole conversation."""
        ends = [
            (cost + price, edits + more)
            for stack, (cost, edits) in self.tops.items()
            for more, price, top in insertions(stack)
            if top[0] in ACCEPTED
        ]
        self.cost, edits = min(ends)
        yield from self._apply(edits)

    def _apply(self, edits: str) -> Iterator[tuple[str, str | None, str | None]]:
        self.audit.append(edits)
        used = 0
        for edit in edits:
            role, text = ("", "") if edit == INSERT else self.waiting[used]
            used += edit != INSERT
            self.steps += 1
            if edit == DELETE:
                yield edit, None, None
                continue
            if edit != KEEP:
                role = next(NAMES[i] for i in "ua" if parsed(self.settled, i))
            self.settled = parsed(self.settled, role[:1])
            self.digest.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            self.kept += 1
            yield edit, role, text
        del self.waiting[:used]

    def report(self) -> dict:
        """What was found and done, for the conversation's last edit."""
        return {
            "gaps": self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0,
            "blank": self.faults[BLANK], "duplicate": self.faults[DUPLICATE], "truncated": self.faults[TRUNCATED],
            "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest(),
        }


REPORT = (
    "struct<gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string>"
)
_REPORT_TYPE = pa.struct(
    [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _repair(batches: Iterator[pa.RecordBatch], id_column: str) -> Iterator[pa.RecordBatch]:
    """Stream turns sorted by conversation; the last edit of each conversation carries its report."""
    out: list[tuple] = []
    current, chat = None, None

    def batch() -> pa.RecordBatch:
        ids, steps, edits, roles, texts, reports = zip(*out, strict=True)
        columns = [pa.array(steps, pa.int64()), *(pa.array(c, pa.string()) for c in (edits, roles, texts)), pa.array(reports, _REPORT_TYPE)]
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *columns], [id_column, "step", "edit", "role", "text", "report"])

    def close() -> None:
        for edit, role, text in chat.finish():
            out.append((current, chat.steps, edit, role, text, None))
        out[-1] = (*out[-1][:-1], chat.report())

    for rows in batches:
        id_type = rows.column(0).type
        for chat_id, turn, role, text, fault in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            if chat is None or chat_id != current:
                if chat is not None:
                    close()
                current, chat = chat_id, Conversation()
            chat.take(turn, role, text, fault)
            if len(chat.waiting) >= SETTLE_ROWS and chat.rows % SETTLE_ROWS == 0:
                for edit, settled_role, settled_text in chat.settle():
                    out.append((current, chat.steps, edit, settled_role, settled_text, None))
            if len(out) >= OUTPUT_ROWS:
                yield batch()
    if chat is not None:
        close()
    if out:
        yield batch()


def repair_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per edit: id, ``step`` (from 1), ``edit``, ``role``, ``text``, ``report``.

    The rows with a role, in order of ``step``, are the repaired conversation. Edits are K (kept), R
    (given the role user or assistant), D (deleted; no role or text) and I (an empty turn put in).
    Blank turns and turns that repeat an earlier role and text are always deleted. Of equally cheap repairs the
    one whose edits come first in the alphabet is taken. ``report`` is NULL but on a conversation's last edit,
    where it holds counts of faults, the cost, all edits as ``audit`` and a hash of the repaired turns.

    Turns are ordered by number, NULL first, ties by role and text. A NULL role or text reads as
    empty; conversations without an id form one. Other columns are ignored.
    """
    rows = turns.select(
        F.col(id_column).alias(id_column),
        F.col(turn_column).cast("bigint").alias("_turn"),
        F.coalesce(role_column, F.lit("")).alias("_role"),
        F.coalesce(text_column, F.lit("")).alias("_text"),
    )
    # One shuffle by conversation serves both the search for repeats and the parse. Repeats are
    # found by sorting, so no set of earlier texts is held.
    dealt = rows.repartition(id_column)
    same = Window.partitionBy(id_column, "_role", F.sha2("_text", 256)).orderBy("_turn")
    last = F.right(F.rtrim("_text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (
        F.when(last == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED)
        .otherwise(0)
    )
    judged = dealt.select(id_column, "_turn", "_role", "_text", fault.alias("_fault"))
    # Equal rows of one turn: the first of them comes before its repeats.
    ordered = judged.sortWithinPartitions(id_column, "_turn", "_role", "_text", F.col("_fault") == DUPLICATE)
    kind = turns.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, step bigint, edit string, role string, text string, report {REPORT}"
    return ordered.mapInArrow(lambda batches: _repair(batches, id_column), schema)
