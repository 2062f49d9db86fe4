"""Repair the turn structure of damaged conversations at the least cost.

Each message can be kept, given the other role, or deleted, and empty messages can be inserted, so
that the roles read: an optional system message, then user and assistant in turn. All ways to do so
form a lattice of (messages read, last role written), searched by Dijkstra's method from both ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_SHORT = 5
# What may follow each state, as (initial, next state); 0: nothing written yet, 1 to 3: system, user, assistant.
FOLLOWERS = ((("s", 1), ("u", 2)), (("u", 2),), (("a", 3),), (("u", 2),))
COMPLETE = (0, 3)
NAMES = {2: "user", 3: "assistant"}
FOLLOWED_BY = {"su", "ua", "au"}
FILLED = re.compile(r"[^\x20\x09-\x0D]")
SPACE = " \t\n\v\f\r"

Node = tuple[int, int]
Edit = tuple[str, int, Node]


def _edits(codes: str, node: Node) -> Iterator[Edit]:
    """The edits possible after ``node`` as (letter, cost, next node), letters in ascending order."""
    at, state = node
    code = codes[at] if at < len(codes) else ""
    if code:
        yield "D", COSTS["D"], (at + 1, state)
    written = next(after for initial, after in FOLLOWERS[state] if initial != "s")
    yield "I", COSTS["I"], (at, written)
    if code and code != "-":
        late = CUT_SHORT if code.isupper() else 0
        for initial, after in FOLLOWERS[state]:
            if initial == code.lower():
                yield "K", COSTS["K"] + late, (at + 1, after)
        yield "R", COSTS["R"] + late, (at + 1, written)


def _edits_before(codes: str, node: Node) -> Iterator[tuple[int, Node]]:
    """The edits that lead to ``node``, as (cost, node before)."""
    at, state = node
    for before in ((at, s) for s in range(4)):
        yield from ((cost, before) for _, cost, after in _edits(codes, before) if after == node)
    if at:
        for before in ((at - 1, s) for s in range(4)):
            yield from ((cost, before) for _, cost, after in _edits(codes, before) if after == node)


@lru_cache(1 << 14)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost and, of all ways at that cost, the alphabetically first string of edit letters.

    ``codes`` has one letter for each message: its role's initial (``o`` for an unknown role), a
    capital if its text breaks off, or ``-`` if it must go.

    The search goes on from both ends until no unfinished node can be part of a way as cheap as the
    best one. Every node of such a way is then finished from at least one side, so all of them are
    among the finished nodes, and the first letters are picked by walking along them.
    """
    ahead: dict[Node, int] = {(0, 0): 0}
    goals = [(len(codes), state) for state in COMPLETE]
    behind: dict[Node, int] = dict.fromkeys(goals, 0)
    heaps = [(0, (0, 0))], [(0, node) for node in goals]
    done: tuple[dict[Node, int], dict[Node, int]] = ({}, {})
    best = min((ahead[n] + behind[n] for n in ahead.keys() & behind.keys()), default=inf)
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        reached, other = (behind, ahead) if side else (ahead, behind)
        cost, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = cost
        steps = _edits_before(codes, node) if side else ((c, after) for _, c, after in _edits(codes, node))
        for step, after in steps:
            if cost + step < reached.get(after, inf):
                reached[after] = cost + step
                heappush(heaps[side], (cost + step, after))
                best = min(best, cost + step + other.get(after, inf))
    forward, backward = done
    on_best = set()

    def leads_on(cost: int, after: Node) -> bool:
        return cost + backward.get(after, inf) == best or (after in on_best and forward[after] == cost)

    for node, cost in reversed(forward.items()):
        ends = cost == best and node in goals
        if ends or any(leads_on(cost + step, after) for _, step, after in _edits(codes, node)):
            on_best.add(node)
    node, cost, letters = (0, 0), 0, []
    while node not in goals:
        letter, step, node = next(e for e in _edits(codes, node) if leads_on(cost + e[1], e[2]))
        cost += step
        letters.append(letter)
    return int(best), "".join(letters)


def apply_edits(messages: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The (role, text) messages after the edits."""
    left, state, out = iter(messages), 0, []
    for letter in letters:
        role, text = next(left) if letter != "I" else ("", "")
        if letter == "D":
            continue
        state = 1 if letter == "K" and role[:1] == "s" else 3 if state == 2 else 2
        out.append((role if letter == "K" else NAMES[state], text))
    return out


def repair(turns: list[int | None], messages: list[tuple[str, str]]) -> dict[str, object]:
    """Faults of one conversation in reading order, and its cheapest repair."""
    known = {t for t in turns if t is not None}
    faults, codes, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for role, text in messages:
        fault = ("blank" if not FILLED.search(text) else "duplicate" if (role, text) in seen
                 else "truncated" if text.rstrip(SPACE)[-1] not in ".!?" else None)
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes.append(initial.upper() if fault == "truncated" else "-" if fault else initial)
        if fault:
            faults[fault] += 1
    cost, audit = cheapest_edits("".join(codes))
    pairs = zip(messages, messages[1:])
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0, **faults,
            "illegal": sum(a[:1] + b[:1] not in FOLLOWED_BY for (a, _), (b, _) in pairs), "cost": cost, "audit": audit,
            "repaired": [{"role": role, "text": text} for role, text in apply_edits(messages, audit)]}


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
MESSAGES = ArrayType(StructType().add("role", "string").add("text", "string"))


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    message = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = [(name, pa.int64()) for name in COUNTS] + [("audit", pa.string()), ("repaired", pa.list_(message))]
    for batch in batches:
        rows = [repair([m["turn"] for m in found], [(m["role"], m["text"]) for m in found])
                for found in batch.column("messages").to_pylist()]
        columns = [pa.array([row[name] for row in rows], kind) for name, kind in schema]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", *(name for name, _ in schema)])


def repair_conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: (``conv_col``, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired).

    Messages are read by turn, null turns first, those of one turn by role and text. ``gaps`` counts
    the missing turn numbers. Each message counts for its first fault: ``blank`` has no text,
    ``duplicate`` repeats an earlier role and text, ``truncated`` does not end in ``.``, ``!`` or ``?``.
    ``illegal`` counts neighbours whose roles may not follow each other. ``audit`` has one letter for
    each edit (Keep, Rerole, Delete, Insert) and ``repaired`` the messages after them. Blank and
    duplicate messages are always deleted; keeping a truncated one costs extra.

    A null role or text reads as empty. A row with neither only names a conversation, which may have
    no message left: its counts are zero and its repair is empty. Null ids form one conversation;
    other columns are ignored. A conversation is one training sample and so has to fit in one row.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    message = F.when(F.col(role_col).isNotNull() | F.col(text_col).isNotNull(), F.struct(
        F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text")))
    whole = messages.select(F.col(conv_col).alias("id"), message.alias("message")).groupBy("id").agg(
        F.sort_array(F.collect_list("message")).alias("messages"))
    schema = whole.select("id").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    found = whole.mapInArrow(_repaired, schema.add("audit", "string").add("repaired", MESSAGES))
    return found.withColumnRenamed("id", conv_col)


def repair_digests(messages: DataFrame) -> DataFrame:
    """Faults and edits of each conversation, with a digest of its repaired messages."""
    listed = F.array_join(F.transform("repaired", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    return repair_conversations(messages).withColumn("repaired_sha256", F.sha2(listed, 256)).drop("repaired")
