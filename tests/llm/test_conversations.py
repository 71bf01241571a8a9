"""Repair of conversations made up for the test, against a search over all edits."""

import hashlib
import heapq
import random

from docintake.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(roles, faults):
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(roles) and last in ("", "a"):
            return cost, letters
        steps = [(3, "I", i, q) for q in "ua" if q in FOLLOWS[last]]
        if i < len(roles):
            steps.append((4, "D", i + 1, last))
            if faults[i] not in "bd":
                extra = 3 * (faults[i] == "t")
                steps += [(extra, "K", i + 1, roles[i])] * (roles[i] in FOLLOWS[last])
                steps += [(3 + extra, "R", i + 1, q) for q in "ua" if q in FOLLOWS[last]]
        for more, letter, at, role in steps:
            heapq.heappush(heap, (cost + more, letters + letter, at, role))


def test_cheapest_edits_are_those_of_a_full_search():
    rng = random.Random(3)
    for _ in range(1500):
        n = rng.randint(0, 10)
        roles, faults = ("".join(rng.choice(letters) for _ in range(n)) for letters in ("suuaa-", "---bdt"))
        cost, audit = conversations.cheapest_edits(roles, faults)
        assert (cost, audit) == cheapest(roles, faults)
        places = conversations.repaired_roles(roles, audit)
        assert len(places) == n
        out = "".join((r.lstrip("+") or roles[i])[0] for i, place in enumerate(places) for r in place)
        assert out in ("", *(s + "ua" * k for s in ("", "s") for k in range(1, 9)))


def test_repaired_turns(spark, monkeypatch):
    # Short talks made up for the test; the long one fills several blocks.
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 16)
    long = [(9, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(101)]
    rows = [(1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (2, 0, "assistant", "Late."), (3, 0, "user", " "),
            (4, None, "system", "Rules."), (4, 5, "user", "Go on"), (4, 5, "user", "Go on"), (5, 0, None, None), *long]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, at string")
    repairs, repaired = conversations.repair_conversations(turns.repartition(5))
    got = {r.conv_id: r for r in repairs.collect()}
    assert {c: (r.cost, r.audit) for c, r in got.items() if c != 9} == {
        1: (0, "KK"), 2: (3, "IK"), 3: (4, "D"), 4: (10, "KKDI"), 5: (4, "D")}
    assert (got[4].gaps, got[4].duplicate, got[4].truncated, got[4].illegal) == (0, 1, 1, 1)
    assert (got[9].cost, got[9].audit) == (3, "K" * 101 + "I")
    lines = {}
    for r in repaired.orderBy("conv_id", "at", "part").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[2] == ["user:", "assistant:Late."] and lines[4] == ["system:Rules.", "user:Go on", "assistant:"]
    assert lines[9] == [f"{r[2]}:{r[3]}" for r in long] + ["assistant:"] and 3 not in lines
    report = {r.conv_id: r for r in conversations.repair_report(turns, turns.select("conv_id").union(
        spark.createDataFrame([(77,)], "conv_id long"))).collect()}
    for conv in (1, 2, 3, 4, 5, 9, 77):
        assert report[conv].repaired_sha256 == hashlib.sha256("\n".join(lines.get(conv, [])).encode()).hexdigest()
    assert (report[77].cost, report[77].audit) == (0, "")


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(none, none).collect() == []
