"""Repair of chat transcripts by the cheapest edits, found with Knuth's agenda.

A repaired transcript is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted, each at a cost.

An item stands for "the turns from here on can be repaired if this much of the pattern came
before". Every edit deduces an item from one that starts a turn later, or at the same turn
after an insertion. The agenda gives out items from the cheapest on; as each deduction raises
the cost or covers another turn, an item given out is final, and the search ends when the item
for the whole transcript is. Equal costs go to the edits that come first in the alphabet. The
four edits have different initials and each deduces an item from exactly one other, so
comparing the first initial settles a tie of whole edit lists.

A transcript is read in batches, backwards to decide and forwards to edit, so a very long one
needs no more memory than a batch. It stays in one task, as each repair depends on all turns.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
# How much of the pattern came before: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: What a turn of each role initial may follow, and what has come before after it.
FOLLOWS = {"s": ((NOTHING,), SYSTEM), "u": ((NOTHING, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
COMPLETE = (NOTHING, ASSISTANT)
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
NAMES = {"u": "user", "a": "assistant"}
_EDIT_COLUMNS = ["conv_id", "step", "edit", "cost", "role", "text"]


def role_needed(state: int) -> str:
    """The initial of an inserted or changed role: the only one that may follow."""
    return "a" if state == USER else "u"


def lightest_edits(
    turns: Sequence[tuple[str, str | None]], after: dict[int, int], goals: set[int]
) -> tuple[list[dict[int, str]], dict[int, int]]:
    """The edit to begin with at each turn and state, and the costs of the goals.

    ``turns`` are role initials and faults. ``after`` has the cost of repairing what follows
    them, by state. ``goals`` are the states wanted before the first turn. Only items that
    became final before the last goal did have an edit.
    """
    total = len(turns)
    edits: list[dict[int, str]] = [{} for _ in range(total + 1)]
    costs: dict[int, int] = {}
    # Cost, turns covered, initial of the first edit, state.
    agenda = [(cost, 0, "", state) for state, cost in after.items()]
    heapq.heapify(agenda)
    waiting = set(goals)
    while waiting:
        cost, covered, edit, state = heapq.heappop(agenda)
        at = total - covered
        if state in edits[at]:
            continue
        edits[at][state] = edit
        if not at:
            costs[state] = cost
            waiting.discard(state)
        for initial, (before, reached) in FOLLOWS.items():
            if reached == state and initial in NAMES:
                for earlier in before:
                    heapq.heappush(agenda, (cost + COST[INSERT], covered, INSERT, earlier))
        if not at:
            continue
        initial, fault = turns[at - 1]
        heapq.heappush(agenda, (cost + COST[DELETE], covered + 1, DELETE, state))
        if fault in ("blank", "duplicate"):
            continue
        more = TRUNCATED_COST if fault == "truncated" else 0
        for role, (before, reached) in FOLLOWS.items():
            if reached == state:
                for earlier in before:
                    if role == initial:
                        heapq.heappush(agenda, (cost + more, covered + 1, KEEP, earlier))
                    elif role in NAMES:
                        heapq.heappush(agenda, (cost + COST[REROLE] + more, covered + 1, REROLE, earlier))
    return edits[:total], costs


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, turn, role, text, previous, fault`` for each row of ``turns``.

    ``place`` numbers a transcript's rows by turn, null turns first, then by role and text.
    ``previous`` is the role before, null at the first place. ``fault`` is the first that
    applies: ``blank`` (no visible character), ``duplicate`` (role and text seen earlier) or
    ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). A null role or text is one space;
    rows without a transcript id are left out.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    return (
        turns.where(F.col("conv_id").isNotNull())
        .select(
            F.col("conv_id").cast("bigint").alias("conv_id"),
            F.col("turn").cast("bigint").alias("turn"),
            F.coalesce("role", F.lit(" ")).alias("role"),
            F.coalesce("text", F.lit(" ")).alias("text"),
        )
        .withColumns({"place": F.row_number().over(order), "previous": F.lag("role").over(order)})
        .withColumn(
            "fault",
            F.when(last == "", "blank")
            .when(F.row_number().over(copies) > 1, "duplicate")
            .when(~last.isin(".", "!", "?"), "truncated"),
        )
    )


def _transcripts(batch: pd.DataFrame) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The rows of a batch by transcript; neighbouring batches may share one."""
    return groupby(zip(*(batch[c].tolist() for c in batch), strict=True), itemgetter(0))


def _decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``edits``: for each state, the edits from this turn on up to the one that uses it up.

    Reads each transcript from its last turn to its first.
    """
    current, after = None, {}
    for batch in batches:
        column = []
        for conv, rows in _transcripts(batch):
            if conv != current:
                current, after = conv, dict.fromkeys(COMPLETE, 0)
            places, turns = zip(*((place, (role[:1], fault)) for _, place, role, _, fault in rows), strict=True)
            goals = {NOTHING} if places[-1] == 1 else set(STATES)
            edits, after = lightest_edits(turns[::-1], after, goals)
            column += [[_at_turn(found, state) for state in STATES] for found in reversed(edits)]
        yield batch.assign(edits=column)


def _at_turn(found: dict[int, str], state: int) -> str:
    """Insertions before a turn, then the edit of the turn itself."""
    edits = found.get(state, "")
    while edits.endswith(INSERT):
        state = FOLLOWS[role_needed(state)][1]
        edits += found[state]
    return edits


class _Editor:
    """Applies decided edits to one transcript, turn by turn."""

    def __init__(self, conv: int | None = None):
        self.conv, self.state, self.step = conv, NOTHING, 0

    def _row(self, edit: str, cost: int, role: str | None, text: str | None) -> tuple:
        self.step += 1
        if role is not None:
            self.state = FOLLOWS[role[0]][1]
        return self.conv, self.step, edit, COST[edit] + cost, role, text

    def turn(self, role: str, text: str, fault: str | None, edits: list[str]) -> Iterator[tuple]:
        for edit in edits[self.state]:
            needed, more = NAMES[role_needed(self.state)], TRUNCATED_COST if fault == "truncated" else 0
            if edit == INSERT:
                yield self._row(edit, 0, needed, "")
            elif edit == DELETE:
                yield self._row(edit, 0, None, None)
            else:
                yield self._row(edit, more, needed if edit == REROLE else role, text)

    def end(self) -> Iterator[tuple]:
        """Insertions after the last turn."""
        while self.state not in COMPLETE:
            yield self._row(INSERT, 0, NAMES[role_needed(self.state)], "")


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per edit, reading each transcript from its first turn to its last."""
    editor = _Editor()
    for batch in batches:
        out: list[tuple] = []
        for conv, rows in _transcripts(batch):
            if conv != editor.conv:
                out += editor.end()
                editor = _Editor(conv)
            for _, _, role, text, fault, edits in rows:
                out += editor.turn(role, text, fault, edits)
        yield pd.DataFrame(out, columns=_EDIT_COLUMNS)
    yield pd.DataFrame(list(editor.end()), columns=_EDIT_COLUMNS)


def repair_conversations(marked: DataFrame) -> DataFrame:
    """The cheapest repair of each transcript of ``marked_turns``, one row per edit.

    Returns ``conv_id, step, edit, cost, role, text``. ``edit`` is the initial of keep,
    rerole, delete or insert; deleted turns have no role and text, and the others are the
    repaired transcript in the order of ``step``. A transcript's rows follow one another.
    """
    turns = marked.select("conv_id", "place", "role", "text", "fault")
    decided = turns.sortWithinPartitions("conv_id", F.desc("place")).mapInPandas(
        _decide, "conv_id bigint, place int, role string, text string, fault string, edits array<string>"
    )
    return decided.sortWithinPartitions("conv_id", "place").mapInPandas(
        _apply, "conv_id bigint, step bigint, edit string, cost bigint, role string, text string"
    )


class _Digest:
    """Cost, edits and hash of one transcript, fed edit by edit."""

    def __init__(self, conv: int):
        self.conv, self.cost, self.edits, self.hash, self.joint = conv, 0, [], hashlib.sha256(), ""

    def add(self, edit: str, cost: int, role: str | None, text: str | None) -> None:
        self.cost += cost
        self.edits.append(edit)
        if role is not None:
            self.hash.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        return self.conv, self.cost, "".join(self.edits), self.hash.hexdigest()


def repair_digests(repairs: DataFrame) -> DataFrame:
    """``conv_id, cost, audit, repaired_sha256`` for each transcript of ``repair_conversations``.

    ``audit`` lists the edits' initials. The digest is of the repaired turns as ``role:text``,
    joined by line breaks.
    """
    names = ["conv_id", "cost", "audit", "repaired_sha256"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: _Digest | None = None
        for batch in batches:
            out = []
            for conv, rows in _transcripts(batch):
                if current is None or conv != current.conv:
                    out += [current.row()] if current else []
                    current = _Digest(conv)
                for _, _, *edit in rows:
                    current.add(*edit)
            yield pd.DataFrame(out, columns=names)
        yield pd.DataFrame([current.row()] if current else [], columns=names)

    return repairs.mapInPandas(digest, "conv_id bigint, cost bigint, audit string, repaired_sha256 string")


def conversation_faults(marked: DataFrame) -> DataFrame:
    """Counts of what is wrong in each transcript of ``marked_turns``.

    ``gaps`` are turn numbers missing between the first and the last; ``illegal`` are
    neighbouring turns whose roles may not follow each other.
    """
    turn, pair = F.col("turn"), F.concat(F.left("previous", F.lit(1)), F.left("role", F.lit(1)))
    return marked.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"),
    )
