"""Conversation repair against a search over all edits, on chat turns made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from retailake.llm.conversations import conversation_report, repair, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, piece string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Dijkstra's search over all edits of a conversation; equal costs by the edits' initials."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    faults, seen = [], set()
    for _, role, text in turns:
        end = (text or "").strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else
                      "" if end in ".!?" else "truncated")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(waiting)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        for letter in set(FOLLOWS[last]) & set("ua"):
            heapq.heappush(waiting, (cost + 3, audit + "I", i, letter, out + (NAMES[letter] + ":",)))
        if i == len(turns):
            continue
        _, role, text = turns[i]
        heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, last, out))
        if faults[i] in ("", "truncated"):
            here = cost + 3 * (faults[i] == "truncated")
            for letter in FOLLOWS[last]:
                if (role or " ")[0] == letter:
                    heapq.heappush(waiting, (here, audit + "K", i + 1, letter, out + (f"{role}:{text}",)))
                elif letter in NAMES:
                    heapq.heappush(waiting, (here + 3, audit + "R", i + 1, letter, out + (f"{NAMES[letter]}:{text}",)))
    known = [t for t, *_ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    pairs = [(a[1] or " ")[0] + (b[1] or " ")[0] for a, b in zip(turns, turns[1:])]
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up_turns():
    pick = random.Random(5)
    for conv, size in [(0, 500), (1, 60), (2, 1), (None, 40)] + [(3 + i, pick.randint(1, 9)) for i in range(80)]:
        for i in range(size):
            role = pick.choice(["user", "assistant", "assistant", "system", "tool", None] if i < 300 else ["tool", "user"])
            text = pick.choice(["Yes.", "cut off", None, " \n", f"What is {i}?", f"It is {i}.", f"so {i}"])
            yield conv, 7 if conv == 1 else pick.choice([i, i, i + pick.randint(0, 3), None]), role, text, "clash"


@pytest.mark.parametrize("piece_turns", [4096, 3])
def test_repairs_equal_a_full_search(spark, piece_turns):
    rows = list(made_up_turns())
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn, role, text))
    report = conversation_report(repair(spark.createDataFrame(rows, SCHEMA), piece_turns)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in report} == {conv: cheapest(own) for conv, own in turns.items()}


def test_repaired_turns_and_empty_table(spark):
    rows = [(1, 0, "user", "Hello.", None), (1, 1, "user", "Hello.", None), (1, 2, "system", "Hi!", None)]
    found = repaired_turns(repair(spark.createDataFrame(rows, SCHEMA))).orderBy("piece", "position").collect()
    assert [(r.role, r.text) for r in found] == [("user", "Hello."), ("assistant", "Hi!")]
    assert conversation_report(repair(spark.createDataFrame([], SCHEMA))).count() == 0
