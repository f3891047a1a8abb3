"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from clickpulse.llm import repair

TURNS = "conv_id long, turn long, role string, text string, fault string"


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        kind = None
        if not text.strip():
            kind = "blank"
        elif (role, text) in seen:
            kind = "duplicate"
        elif text.rstrip()[-1] not in ".!?":
            kind = "truncated"
        seen.add((role, text))
        found.append(kind)
    return found


def cheapest(turns):
    """Search all edits by cost, then by ASCII order: the first complete one is the answer."""
    kinds, tried = faults(turns), set()
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, audit, at, roles, done = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(done)
        if (audit, at, roles) in tried or not re.fullmatch("s?(ua)*u?", roles):
            continue
        tried.add((audit, at, roles))
        if len(roles) <= len(turns) + 1:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role[0], (*done, f"{role}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, done))
            if kinds[at] in (None, "truncated"):
                more = 5 if kinds[at] else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + (role[:1] or "?"), (*done, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, roles + new[0], (*done, f"{new}:{text}")))


def made_up(rng, length):
    """Invented turns with every fault."""
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool"]
    texts = ["Yes.", "No!", "Why?", "cut", "", " \t", "Well. \n"]
    turns = [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.") for _ in range(length)]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


def test_repairs_as_by_full_search(spark):
    rng = random.Random(8)
    talks = {i: made_up(rng, i % 7) for i in range(150)} | {None: made_up(rng, 4)}
    rows = [(i, *t, "extra") for i, turns in talks.items() for t in turns]
    frame = spark.createDataFrame(rows, TURNS).repartition(3)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_reports(frame, ids).collect()}
    assert set(found) == set(talks)
    for i, turns in talks.items():
        cost, audit, lines = cheapest(turns)
        kinds, numbers = faults(turns), {t[0] for t in turns} - {None}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert tuple(found[i])[1:] == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs),
            cost,
            audit,
            hashlib.sha256(lines.encode()).hexdigest(),
        ), turns


def test_a_giant_conversation_waits_in_the_scratch_file(spark):
    size = 3 * repair.HELD_TURNS + 5
    frame = spark.range(size).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    edits = repair.repair_turns(frame.filter("turn <> 1000")).groupBy("edit").count()
    assert dict(edits.collect()) == {"K": size - 3, "D": 2}
    long = spark.createDataFrame([(1, 0, "user", "word " * 1_000_000 + "?", ""), (1, 1, "assistant", "Yes.", "")], TURNS)
    assert [len(r.text) for r in repair.repair_turns(long).collect()] == [5_000_001, 4]


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair.repair_reports(none, none).collect() == []
    (row,) = repair.repair_reports(none, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert (row.conv_id, row.cost, row.audit, row.repaired_sha256) == (3, 0, "", hashlib.sha256().hexdigest())
