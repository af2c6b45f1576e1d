"""Cheapest repairs of conversations whose turns are missing, blank, repeated or cut off.

A repaired conversation is empty, or an optional system message and then user and
assistant messages in turn. Messages can be kept, given another role, deleted, or
inserted with an empty text. A first pass sees no texts, only each message's role and
faults: it finds the least cost from every point of a conversation to its end, links each
point to the next one on a cheapest way, and ranks the ways by their first 1, 2, 4, 8, ...
edits, doubling the links each time. The second pass reads the texts in order and hashes
the repaired conversation as it goes.

One task sees a conversation's messages one after another, since its hash depends on
their order. It holds a few numbers a message, but never the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
# What a message is, by its role's first letter, and its faults.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Points between messages: a system, a first user, an assistant or a further user message
# is due, or all messages are deleted. NOWHERE stands for a step that isn't allowed.
DUE_SYSTEM, DUE_USER, DUE_ASSISTANT, COMPLETE, EMPTY, NOWHERE = range(6)
STARTS = np.array([DUE_SYSTEM, DUE_USER, EMPTY])
KEPT = np.full((4, 6), NOWHERE)
KEPT[SYSTEM, DUE_SYSTEM] = DUE_USER
KEPT[USER, [DUE_USER, COMPLETE]] = DUE_ASSISTANT
KEPT[ASSISTANT, DUE_ASSISTANT] = COMPLETE
# After a message of whichever of user and assistant is due.
SUPPLIED = np.array([NOWHERE, DUE_ASSISTANT, COMPLETE, DUE_ASSISTANT, NOWHERE, NOWHERE])
DELETE, INSERT, REROLE, CUT = 3, 2, 2, 1
FAR = 1 << 40
EDITS = np.frombuffer(b"\0DIKR", dtype=np.uint8)

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _inserted(cost: np.ndarray) -> np.ndarray:
    """Lowers the costs of points from which inserting messages first is cheaper."""
    for _ in range(3):
        cost = np.minimum(cost, INSERT + cost[:, SUPPLIED])
    return cost


def _costs(kinds: np.ndarray, faults: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The least cost from each point to the end of its conversation.

    Points lie before each message and at each end. All conversations are worked through
    together, from their ends.
    """
    cost = np.full((len(kinds) + len(sizes), 6), FAR)
    last = np.full((len(sizes), 6), FAR)
    last[:, [COMPLETE, EMPTY]] = 0
    cost[ends] = _inserted(last)
    order = np.argsort(-sizes, kind="stable")
    ends, sizes, conversation = ends[order], sizes[order], order
    for back in range(1, int(sizes.max(initial=0)) + 1):
        n = np.searchsorted(-sizes, -back, side="right")
        point = ends[:n] - back
        message = point - conversation[:n]
        cost[point] = _inserted(np.minimum.reduce([
            after + step for after, step, _ in _steps(cost[point + 1], kinds[message], faults[message])
        ]))
    return np.minimum(cost, FAR)


def _steps(after: np.ndarray, kinds: np.ndarray, faults: np.ndarray) -> list[tuple]:
    """Costs after, and of, deleting, keeping and re-roling messages, with the states that follow."""
    usable = (faults == SOUND) | (faults == TRUNCATED)
    cut = np.where(usable, CUT * (faults == TRUNCATED), FAR)[:, None]
    kept = KEPT[kinds]
    supplied = np.broadcast_to(SUPPLIED, kept.shape)
    same = np.broadcast_to(np.arange(6), kept.shape)
    return [
        (after, DELETE, same),
        (np.take_along_axis(after, kept, 1), cut, kept),
        (after[:, SUPPLIED], REROLE + cut, supplied),
    ]


def repairs(kinds: np.ndarray, faults: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Each conversation's least cost, and the initials of its edits (Delete, Insert, Keep,
    Rerole) in order: of all cheapest ways, the one that comes first as text."""
    n = len(sizes)
    first = np.cumsum(sizes) - sizes + np.arange(n)
    ends = first + sizes
    cost = _costs(kinds, faults, ends, sizes)
    before = np.ones(len(cost), dtype=bool)
    before[ends] = False
    points = np.flatnonzero(before)
    # From a state, each edit leads to one other, so of the steps on cheapest ways the one
    # with the least initial is taken; D, I, K and R are tried from the last to the first.
    edit = np.zeros(cost.shape, dtype=np.int64)
    link = np.arange(cost.size).reshape(cost.shape)
    deleted, kept, reroled = _steps(cost[points + 1], kinds, faults)

    def take(number: int, rows: np.ndarray, costs: np.ndarray, heads: np.ndarray) -> None:
        best = (costs == cost[rows]) & (cost[rows] < FAR)
        edit[rows] = np.where(best, number, edit[rows])
        link[rows] = np.where(best, heads, link[rows])

    for number, (after, step, state) in ((4, reroled), (3, kept)):
        take(number, points, after + step, (points + 1)[:, None] * 6 + state)
    everywhere = np.arange(len(cost))
    take(2, everywhere, INSERT + cost[:, SUPPLIED], everywhere[:, None] * 6 + SUPPLIED)
    take(1, points, deleted[0] + deleted[1], (points + 1)[:, None] * 6 + deleted[2])

    edit, link = edit.ravel(), link.ravel()
    # Ranks by the first edit, then by the first 2, 4, 8, ... until every way has ended.
    rank, ahead = edit, link
    while True:
        pairs = rank * (int(rank.max(initial=0)) + 1) + rank[ahead]
        rank = np.unique(pairs, return_inverse=True)[1]
        ahead = ahead[ahead]
        if not edit[ahead].any():
            break
    starts = first[:, None] * 6 + STARTS
    least = cost.ravel()[starts]
    total = least.min(axis=1)
    chosen = np.where(least == total[:, None], rank[starts], len(rank)).argmin(axis=1)

    # The way from each start, read by the same doubled links.
    way, whose, place, ahead, length = starts[np.arange(n), chosen], np.arange(n), np.zeros(n, dtype=np.int64), link, 1
    live = edit[way] > 0
    way, whose, place = way[live], whose[live], place[live]
    while True:
        further = ahead[way]
        live = edit[further] > 0
        if not live.any():
            break
        way = np.concatenate([way, further[live]])
        whose, place = np.concatenate([whose, whose[live]]), np.concatenate([place, place[live] + length])
        ahead, length = ahead[ahead], 2 * length
    letters = EDITS[edit[way[np.lexsort((place, whose))]]].tobytes().decode()
    edges = np.concatenate([[0], np.cumsum(np.bincount(whose, minlength=n))]).tolist()
    return total, [letters[a:b] for a, b in zip(edges[:-1], edges[1:])]


def _whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames that hold all of a conversation; its rows come together."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        name = batch["known"].iloc[-1], batch["conv_id"].iloc[-1]
        last = (batch["known"] == name[0]) & (batch["conv_id"] == name[1])
        start = int(len(batch) - last.sum())
        if held and (start or (held[-1]["known"].iloc[-1], held[-1]["conv_id"].iloc[-1]) != name):
            yield pd.concat([*held, batch[:start]])
            held = []
        elif start:
            yield batch[:start]
        held.append(batch[start:])
    if held:
        yield pd.concat(held)


def _planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _whole(batches):
        known, name = rows["known"].to_numpy(), rows["conv_id"].to_numpy()
        kinds, faults = rows["kind"].to_numpy(np.int64), rows["fault"].to_numpy(np.int64)
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (known[1:] != known[:-1]) | (name[1:] != name[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(rows)))
        cost, audit = repairs(kinds, faults, sizes)
        turn, dated = rows["turn"].to_numpy(), rows["dated"].to_numpy()
        # Turns ascend after those that are missing.
        fresh = dated & (new | ~np.roll(dated, 1) | (turn != np.roll(turn, 1)))
        least = np.minimum.reduceat(np.where(dated, turn, np.iinfo(np.int64).max), first)
        most = turn[first + sizes - 1]
        missing = most - least + 1 - np.add.reduceat(fresh.astype(np.int64), first)
        pair = 4 * np.roll(kinds, 1) + kinds
        legal = np.isin(pair, [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
        found = {
            "gaps": np.where(dated[first + sizes - 1], missing, 0),
            "blank": np.add.reduceat((faults == BLANK).astype(np.int64), first),
            "duplicate": np.add.reduceat((faults == DUPLICATE).astype(np.int64), first),
            "truncated": np.add.reduceat((faults == TRUNCATED).astype(np.int64), first),
            "illegal": np.add.reduceat((~new & ~legal).astype(np.int64), first),
            "cost": cost,
        }
        yield pd.DataFrame({
            "known": known[first], "conv_id": name[first], "text": audit,
            "counts": list(np.stack([found[c] for c in COUNTS], axis=1)),
        })


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follows each conversation's edits (its first row) through its texts."""
    plan, digest, role, at = None, None, "", 0

    def add(now: str, text: str) -> None:
        nonlocal role
        line = f"{now}:{text}"
        digest.update((f"\n{line}" if role else line).encode())
        role = now

    def due() -> str:
        return "assistant" if role.startswith("u") else "user"

    def insert() -> None:
        nonlocal at
        while plan.text[at : at + 1] == "I":
            add(due(), "")
            at += 1

    def result() -> tuple:
        insert()
        return plan.known, plan.conv_id, plan.counts, plan.text, digest.hexdigest()

    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.counts is not None:
                if plan:
                    done.append(result())
                plan, digest, role, at = row, hashlib.sha256(), "", 0
                continue
            insert()
            if (edit := plan.text[at]) != "D":
                add(row.role if edit == "K" else due(), row.text)
            at += 1
        yield pd.DataFrame(done, columns=["known", "conv_id", "counts", "audit", "repaired_sha256"])
    if plan:
        yield pd.DataFrame([result()], columns=["known", "conv_id", "counts", "audit", "repaired_sha256"])


def repaired(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id and turn bigint, role, text).

    Messages are taken by turn, a missing one first; those of the same turn by role and then
    in a fixed order of their texts. NULL roles and texts count as empty, and rows without
    conv_id form one conversation. A message is blank if it holds only white space, else a
    duplicate if an earlier one has its role and text, else truncated if it doesn't end
    with a full stop, an exclamation mark or a question mark; ``illegal`` counts
    neighbours whose roles may not follow each other, and ``gaps`` the turns missing between
    the first and the last. ``cost`` is 3 for each deleted message (blank ones and
    duplicates must go), 2 for each changed role or inserted message and 1 for each truncated
    one that stays; ``audit`` has the initials of the edits, and ``repaired_sha256`` covers
    the lines "role:text" that result. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    said = messages.select(
        F.col("conv_id").isNotNull().alias("known"), F.coalesce("conv_id", F.lit(0)).alias("conv_id"),
        F.col("turn").isNotNull().alias("dated"), F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.xxhash64(text).alias("hash_a"), F.xxhash64(F.lit(1), text).alias("hash_b"),
    )
    conversation, order = ["known", "conv_id"], ["dated", "turn", "role", "hash_a", "hash_b"]
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    ending = F.rtrim("text", F.lit(WHITE))
    marks = said.select(
        *conversation, *order, (ending == "").alias("blank"), F.right(ending, F.lit(1)).isin(".", "!", "?").alias("closed"),
        kind.alias("kind"),
    )
    same = Window.partitionBy(*conversation, "role", "hash_a", "hash_b").orderBy("dated", "turn")
    fault = (
        F.when(F.col("blank"), BLANK).when(F.col("earlier") > 1, DUPLICATE).when(~F.col("closed"), TRUNCATED).otherwise(SOUND)
    )
    plans = (
        marks.repartition(*conversation)
        .withColumn("earlier", F.row_number().over(same))
        .withColumn("fault", fault)
        .sortWithinPartitions(*conversation, *order, "earlier")
        .select(*conversation, "dated", "turn", "kind", "fault")
        .mapInPandas(_planned, "known boolean, conv_id bigint, text string, counts array<bigint>")
    )
    # A conversation's plan sorts before its messages.
    rows = said.withColumn("message", F.lit(True)).unionByName(
        plans.withColumn("message", F.lit(False)), allowMissingColumns=True
    )
    found = (
        rows.repartition(*conversation)
        .sortWithinPartitions(*conversation, "message", *order)
        .select(*conversation, "role", "text", "counts")
        .mapInPandas(_hashed, "known boolean, conv_id bigint, counts array<bigint>, audit string, repaired_sha256 string")
    )
    return found.select(
        F.when(F.col("known"), F.col("conv_id")).alias("conv_id"),
        *[F.col("counts")[i].alias(name) for i, name in enumerate(COUNTS)], "audit", "repaired_sha256",
    )
