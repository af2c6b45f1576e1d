"""Conversation repair against a search through all repairs by cost and then by text."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np

from caresight.llm import conversation_repair

# Whether roles so far may go on: nothing yet, a system message, a user's, an assistant's.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, str]:
    """Best-first search over (cost, edits); the first finished repair is the answer."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(out)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        supplied = [r for r in ("user", "assistant") if r[0] in NEXT[last]]
        for role in supplied:
            heapq.heappush(heap, (cost + 2, audit + "I", at, role[0], (*out, f"{role}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, out))
            if fault in ("", "truncated"):
                cut = fault == "truncated"
                if role[:1] and role[0] in NEXT[last]:
                    heapq.heappush(heap, (cost + cut, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))
                for new in supplied:
                    heapq.heappush(heap, (cost + 2 + cut, audit + "R", at + 1, new[0], (*out, f"{new}:{text}")))


def _expected(messages: list[tuple]) -> tuple:
    seen, rows = set(), []
    for _, role, text in messages:
        role, text = role or "", text or ""
        ends = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not ends else "duplicate" if (role, text) in seen else "" if ends[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    turns = {t for t, _, _ in messages if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    faults = [f for _, _, f in rows]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, text = _cheapest(rows)
    counts = gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost
    return *counts, audit, hashlib.sha256(text.encode()).hexdigest()


def test_repairs_match_a_search(spark):
    # Conversations made up for the test, with turns missing and each turn used once.
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why", "Wait \n", "", " \t", None, "É ok?", "…", "Sure. "]
    roles = ["user", "assistant", "user", "assistant", "system", "User", "", None, "tool"]
    talks = defaultdict(list)
    for name in [None, *range(400)]:
        turns = rng.sample(range(-3, 12), rng.randint(1, 9)) + [None] * (rng.random() < 0.2)
        for turn in sorted(turns, key=lambda t: (t is not None, t)):
            talks[name].append((turn, rng.choice(roles), rng.choice(texts)))
    talks[900] = [(i, ["user", "assistant"][i % 2], f"{i}.") for i in range(30_000)]
    talks[901] = [(2, "user", "Hi."), (2, "user", "Hi."), (3, "assistant", "Hi.")]
    rows = [(name, *message, "clash") for name, messages in talks.items() for message in messages]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, known string")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repaired(frame).collect()}
    long = found.pop(900)
    assert long[:6] == (0,) * 6 and long[6] == "K" * 30_000
    assert found == {name: _expected(messages) for name, messages in talks.items() if name != 900}
    assert conversation_repair.repaired(frame.limit(0)).count() == 0


def test_equal_costs_give_the_least_edits():
    # One assistant message: deleting it costs 3, inserting a user's before it only 2.
    cost, audit = conversation_repair.repairs(np.array([2, 1, 1, 0]), np.array([0, 3, 0, 1]), np.array([1, 1, 2]))
    # A deletion comes before an insertion of the same cost.
    assert (cost.tolist(), audit) == ([2, 3, 5], ["IK", "D", "KDI"])
