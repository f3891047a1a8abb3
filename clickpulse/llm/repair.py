"""Repair the structure of conversations with as few changes as possible.

A repaired conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Conversations are dealt to tasks and
sorted by turn there; each task then reads its turns as a stream. Per turn,
only the cheapest way to each of four states is carried on, whatever the
conversation's length, and a number is kept that names the step taken. At a
conversation's end the steps are read backwards, which gives the edits.
Turns and steps of a long conversation wait in a scratch file of the task,
which goes with it.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpulse.llm.common import SPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# What was written so far: nothing, the system turn, or up to a user or assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT_ROLE = {_NOTHING: "user", _SYSTEM: "user", _USER: "assistant", _ASSISTANT: "user"}
_AFTER = {"user": _USER, "assistant": _ASSISTANT}

_EDITS = "conv_id string, turn string, was string, fault string, edit string, role string, text string"
_REPORTS = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)

# Turns kept in memory per conversation before they go to the scratch file, and rows handed on at once.
HELD_TURNS = 20_000
HELD_CHARS = 16_000_000
BATCH = 10_000


def fault(text: Column, earlier: Column) -> Column:
    """The first fault of a turn: ``blank``, ``duplicate`` of an earlier one, ``truncated``, or null."""
    ended = text.rlike(rf"[.!?][{SPACE}]*\z")
    return F.when(~text.rlike(rf"[^{SPACE}]"), "blank").when(earlier, "duplicate").when(~ended, "truncated")


def _moves(state: int, initial: str, fault: str | None) -> Iterator[tuple[int, str, int]]:
    """Ways on from ``state`` over one turn: cost, edits, new state. Turns are inserted before kept ones only."""
    yield COST[DELETE], DELETE, state
    if fault in ("blank", "duplicate"):
        return
    more = TRUNCATED_COST if fault == "truncated" else 0
    if initial == "s" and state == _NOTHING:
        yield more + COST[KEEP], KEEP, _SYSTEM
    for inserted in ("", INSERT):
        role = _NEXT_ROLE[state]
        cost = more + (COST[INSERT] if inserted else 0)
        if inserted:
            role = _NEXT_ROLE[_AFTER[role]]
        if initial == role[0]:
            yield cost + COST[KEEP], inserted + KEEP, _AFTER[role]
        yield cost + COST[REROLE], inserted + REROLE, _AFTER[role]


# A front: per state, the least cost above the cheapest, and the place of its edits in ASCII order; None: no way.
Front = tuple[tuple[int, int] | None, ...]
START: Front = ((0, 0), None, None, None)


@cache
def _step(front: Front, initial: str, fault: str | None) -> tuple[Front, tuple[tuple[int, str] | None, ...]]:
    """The front after one turn, and per state the state before it and the edits between.

    Edits up to a turn always end with that turn's own, so none is the start
    of another, and comparing the places of two beginnings, then the new
    edits, compares the whole.
    """
    best: list = [None] * 4
    for before, way in enumerate(front):
        if way:
            for cost, edits, state in _moves(before, initial, fault):
                best[state] = min(filter(None, [best[state], (way[0] + cost, way[1], edits, before)]))
    least = min(b[0] for b in best if b)
    # Whatever follows costs at most one deletion more after an assistant turn than after
    # nothing, and never more than after a system turn. Dearer ways are lost, so fronts are few.
    for state, saved in ((_NOTHING, COST[DELETE]), (_SYSTEM, 0)):
        if best[state] and best[_ASSISTANT] and best[state][0] > best[_ASSISTANT][0] + saved:
            best[state] = None
    places = sorted(b[1:3] for b in best if b)
    ways = tuple((b[0] - least, places.index(b[1:3])) if b else None for b in best)
    return ways, tuple((b[3], b[2]) if b else None for b in best)


def _last(front: Front) -> tuple[int, str]:
    """The state to end in, and the edits that complete it."""
    ends = [(_NOTHING, 0, ""), (_USER, COST[INSERT], INSERT), (_ASSISTANT, 0, "")]
    *_, more, state = min((front[s][0] + cost, front[s][1], more, s) for s, cost, more in ends if front[s])
    return state, more


class Held:
    """A list of blocks that keeps the last one in memory and the others in a scratch file."""

    def __init__(self) -> None:
        self.file, self.places, self.last = None, [], None

    def add(self, block) -> None:
        if self.last is not None:
            self.file = self.file or tempfile.TemporaryFile()
            self.places.append(self.file.seek(0, 2))
            pickle.dump(self.last, self.file)
        self.last = block

    def __len__(self) -> int:
        return len(self.places) + (self.last is not None)

    def __getitem__(self, at: int):
        if at == len(self.places):
            return self.last
        self.file.seek(self.places[at])
        return pickle.load(self.file)

    def close(self) -> None:
        if self.file:
            self.file.close()


class _Conversation:
    """One conversation while its turns arrive: what was read, and the steps taken."""

    def __init__(self, conv_id: str | None) -> None:
        self.conv_id, self.front = conv_id, START
        self.turns, self.steps, self.read, self.taken, self.chars = Held(), Held(), [], array("L"), 0

    def add(self, turn, role, text, fault, known: dict, steps: list) -> None:
        """``known`` numbers the different steps, which ``steps`` lists; there are few."""
        self.front, back = _step(self.front, role[:1] if role[:1] in ("s", "u", "a") else "", fault)
        number = known.setdefault(back, len(known))
        if number == len(steps):
            steps.append(back)
        self.read.append((turn, role, text, fault))
        self.taken.append(number)
        self.chars += len(text)
        if len(self.read) >= HELD_TURNS or self.chars >= HELD_CHARS:
            self._put_by()

    def _put_by(self) -> None:
        self.turns.add(self.read)
        self.steps.add(self.taken)
        self.read, self.taken, self.chars = [], array("L"), 0

    def edited(self, steps: list) -> Iterator[tuple]:
        """All turns in order with their edits, as rows of ``_EDITS``."""
        self._put_by()
        state, closing = _last(self.front)
        chosen = Held()
        for at in reversed(range(len(self.steps))):
            edits = []
            for number in reversed(self.steps[at]):
                state, done = steps[number][state]
                edits.append(done)
            chosen.add(edits[::-1])
        written = _NOTHING
        for at in range(len(self.turns)):
            for (turn, role, text, fault), edits in zip(self.turns[at], chosen[len(self.turns) - 1 - at]):
                if edits[0] == INSERT:
                    new = _NEXT_ROLE[written]
                    written = _AFTER[new]
                    yield self.conv_id, None, None, None, INSERT, new, ""
                edit, new = edits[-1], role
                if edit == REROLE:
                    new = _NEXT_ROLE[written]
                if edit != DELETE:
                    written = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}[new[0]]
                yield self.conv_id, turn, role, fault, edit, new, text
        if closing:
            yield self.conv_id, None, None, None, INSERT, _NEXT_ROLE[written], ""
        for held in (self.turns, self.steps, chosen):
            held.close()


def _batched(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Rows as data frames of bounded size."""
    names, held, chars = [c.split()[0] for c in schema.split(", ")], [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1])
        if len(held) >= BATCH or chars >= HELD_CHARS:
            yield pd.DataFrame(held, columns=names, dtype=object)
            held, chars = [], 0
    yield pd.DataFrame(held, columns=names, dtype=object)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        known, steps, now = {}, [], None
        for batch in batches:
            for conv_id, turn, role, text, fault in batch.itertuples(index=False, name=None):
                if now is None or conv_id != now.conv_id:
                    if now:
                        yield from now.edited(steps)
                    now = _Conversation(conv_id)
                now.add(turn, role, text, fault, known, steps)
        if now:
            yield from now.edited(steps)

    return _batched(rows(), _EDITS)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its fault and edit, and the turns that were inserted.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    take no part. Turns are read by ``turn``, null first; equal ones by role
    and text. A null role or text counts as empty, and turns without a
    ``conv_id`` form one conversation. Keeping a turn costs 0, a new role 1,
    deleting it 2, inserting an empty one 5; a truncated turn that stays
    costs 5 more. Blank and repeated turns always go. Of equally cheap
    repairs, the one whose edits come first in ASCII order is taken.

    Returns ``conv_id``, ``turn``, ``was`` (the role before), ``fault``,
    ``edit`` (K, R, D or I), ``role`` and ``text``. Each conversation's rows
    stand together in order; those without D are the repaired conversation.
    """
    kinds = {c: turns.schema[c].dataType for c in ("conv_id", "turn")}
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    dealt = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    # Both orders are sorts inside the tasks that hold the conversations: one shuffle serves all.
    same = W.partitionBy("conv_id", "role", "text").orderBy("turn")
    dealt = dealt.withColumn("_earlier", F.row_number().over(same) > 1)
    ordered = dealt.sortWithinPartitions("conv_id", "turn", "role", "text", "_earlier").select(
        F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", fault(F.col("text"), F.col("_earlier")).alias("fault")
    )
    edits = ordered.mapInPandas(_repair, _EDITS)
    return edits.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items()})


class _Report:
    """What is said of one conversation, kept up turn by turn."""

    def __init__(self, conv_id: str | None) -> None:
        self.conv_id, self.faults = conv_id, {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.hash, self.empty = [], hashlib.sha256(), True

    def add(self, turn, was, fault, edit, role, text) -> None:
        self.audit.append(edit)
        self.cost += COST[edit]
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if self.role is not None:
                self.illegal += self.role + was[:1] not in ("su", "ua", "au")
            self.role = was[:1]
            if fault:
                self.faults[fault] += 1
        if edit != DELETE:
            self.cost += TRUNCATED_COST if fault == "truncated" else 0
            self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        now = None
        for batch in batches:
            for conv_id, *turn in batch.itertuples(index=False, name=None):
                if now is None or conv_id != now.conv_id:
                    if now:
                        yield now.row()
                    now = _Report(conv_id)
                now.add(*turn)
        if now:
            yield now.row()

    return _batched(rows(), _REPORTS)


def repair_reports(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation in ``ids`` on its faults and its repair; see ``repair_turns``.

    ``gaps`` counts the numbers missing between its first and last ``turn``,
    ``illegal`` the neighbours whose roles can't follow each other, ``cost``
    and ``audit`` the edits; ``repaired_sha256`` is the digest of its repaired
    lines ``role:text``. A conversation without turns has an empty report.
    """
    edits = repair_turns(turns).withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")})
    reports = edits.mapInPandas(_report, _REPORTS)
    ids = ids.select("conv_id").distinct()
    key = F.col("conv_id").cast("string")
    found = ids.join(reports.withColumnRenamed("conv_id", "_key"), key.eqNullSafe(F.col("_key")), "left").drop("_key")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return found.fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).fillna(empty)
