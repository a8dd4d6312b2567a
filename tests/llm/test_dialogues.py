"""Conversation repair against a plain cheapest-first search."""

import hashlib
import heapq
import random
from collections import Counter

import pytest

from lathe.llm import dialogues

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(turns):
    """Cost and edits, by visiting all edits in the order of cost and initials."""
    done, queue = set(), [(0, "", 0, "")]
    while True:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        new = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 3, edits + "I", at, new))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last))
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                heapq.heappush(queue, (cost + 3 + extra, edits + "R", at + 1, new))
                if (last, role) in FOLLOWS:
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, role))


def test_edits_and_joined_stretches_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(500):
        turns = [(rng.choice("sua "), rng.choice([None] * 5 + ["blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 14))]
        assert dialogues.cheapest_edits(turns, dialogues.EMPTY, dialogues.ACCEPTED) == cheapest(turns)
        size = rng.randint(1, 5)
        ways = [[{"before": before, "after": after, "cost": way[0], "edits": way[1]} for before in range(4) for after in range(4)
                 if (way := dialogues.cheapest_edits(turns[i:i + size], before, after))] for i in range(0, len(turns) or 1, size)]
        assert "".join(dialogues.join_ways(ways)[1]) == cheapest(turns)[1]


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_conversations_with_odd_turns(spark, partitions):
    """Made-up turns: long and split conversations, null ids, numbers, roles and texts,
    repeated rows, columns named like helpers."""
    rng, rows = random.Random(2), []
    for conversation in [None, *range(30)]:
        for turn in range(300 if conversation == 7 else rng.randint(1, 9)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.2 else ["user", "assistant"][turn % 2]
            text = rng.choice([f"Well {turn}.", f"Yes {turn}! \n", "Same.", f"It is {turn}", " \t", "", None])
            rows.append((conversation, turn if rng.random() < 0.9 else None, rng.choice([role] * 9 + ["system", None]), text, 1, "x"))
    rows += rows[:5]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, copy int, conversation string")
        got = dialogues.repair_summary(dialogues.repair_dialogues(turns)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = []
    for conversation in {r[0] for r in rows}:
        ours = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conversation))
        faults, seen = [], set()
        for turn in ours:
            end = turn[3].strip()[-1:]
            faults.append("blank" if not end else "duplicate" if turn[2:] in seen else None if end in ".!?" else "truncated")
            seen.add(turn[2:])
        initials = [t[2][:1] for t in ours]
        cost, edits = cheapest(list(zip(initials, faults, strict=True)))
        repaired, left = [], iter(ours)
        for edit in edits:
            new = "assistant" if repaired and repaired[-1][0] == "u" else "user"
            turn = (0, 0, new, "") if edit == "I" else next(left)
            if edit != "D":
                repaired.append(f"{new if edit == 'R' else turn[2]}:{turn[3]}")
        numbers, count = {t[1] for t in ours if t[0]}, Counter(faults)
        want.append((conversation, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                     count["blank"], count["duplicate"], count["truncated"],
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
                     cost, edits, hashlib.sha256("\n".join(repaired).encode()).hexdigest()))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert dialogues.repair_summary(dialogues.repair_dialogues(turns)).collect() == []
