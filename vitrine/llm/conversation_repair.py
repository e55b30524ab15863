"""Cheapest repair of conversations by an auction on shortest paths.

A conversation is a lattice: a node is a position between its turns together
with the role written last, an arc keeps, re-roles, deletes or inserts one turn.
A path that ends in a complete exchange is a repair, its length the cost.

The auction gives every node a price that never exceeds the cheapest way to the
end.  A path grows along the arc that explains the price of its last node; where
none does, that price rises to the best offer and the path draws back.  Once it
reaches a node with a final price, all its prices are final.  Starting positions
are taken from the last to the first, so a path meets final prices within a
step or two and the work grows in proportion to the turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3

#: The role written last; a repair may stop after nothing or after an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
AFTER = {
    "s": {NOTHING: SYSTEM},
    "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
ORDERLY = {"su", "ua", "au"}

Node = tuple[int, int]


def first_fault(role: str, text: str, seen: set[tuple[str, str]]) -> str | None:
    """The first of blank, duplicate and truncated that holds for a turn; `seen` has the turns before it."""
    words = text.strip(WHITE_SPACE)
    if not words:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if words.endswith(SENTENCE_ENDS) else "truncated"


def arcs(turns: list[tuple[str, str | None]], node: Node) -> list[tuple[str, int, Node]]:
    """(edit, cost, node reached) for each edit possible at a node, by the edit's letter.

    `turns` has the initial of each turn's role and its fault.
    """
    at, last = node
    answer = ASSISTANT if last == USER else USER
    insert = ("I", INSERT, (at, answer))
    if at == len(turns):
        return [insert]
    initial, fault = turns[at]
    out = [("D", DELETE, (at + 1, last)), insert]
    if fault in ("blank", "duplicate"):
        return out
    extra = UNFINISHED if fault else 0
    kept = AFTER.get(initial, {}).get(last)
    if kept is not None:
        out.append(("K", extra, (at + 1, kept)))
    out.append(("R", REROLE + extra, (at + 1, answer)))
    return out


def auction_prices(turns: list[tuple[str, str | None]]) -> list[list[int]]:
    """For each position and last role the cost of the cheapest repair of what follows."""
    end = len(turns)
    prices = [[0] * 4 for _ in range(end + 1)]
    final = {(end, last) for last in COMPLETE}
    for at in range(end, -1, -1):
        if at < end:
            # No way on from here is cheaper than the cheapest from the next position.
            prices[at] = [min(prices[at + 1])] * 4
        for last in range(4):
            path = [(at, last)]
            while path[-1] not in final:
                place, role = path[-1]
                offer, onward = min((cost + prices[to[0]][to[1]], to) for _, cost, to in arcs(turns, path[-1]))
                if prices[place][role] == offer:
                    path.append(onward)
                    continue
                prices[place][role] = offer
                if len(path) > 1:
                    path.pop()
            final.update(path)
    return prices


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits (D, I, K, R) of the cheapest repair; of several the first in alphabetical order.

    An arc is on a cheapest path exactly when it accounts for the difference of
    the prices at its ends, and each letter leads to one node only.
    """
    prices = auction_prices(turns)
    node, edits = (0, NOTHING), []
    while node[0] < len(turns) or node[1] not in COMPLETE:
        for edit, cost, to in arcs(turns, node):
            if prices[node[0]][node[1]] == cost + prices[to[0]][to[1]]:
                edits.append(edit)
                node = to
                break
    return prices[0][NOTHING], "".join(edits)


def edited(rows: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns after the edits."""
    out, at = [], 0
    for edit in edits:
        answer = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit == "I":
            out.append((answer, ""))
            continue
        role, text = rows[at]
        at += 1
        if edit != "D":
            out.append((role if edit == "K" else answer, text))
    return out


REPORT = pa.schema(
    [
        ("conv_id", pa.int64()),
        *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()),
        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ]
)


def report(conv_id: int | None, said: list[dict]) -> dict:
    """Faults, cost, edits and repaired turns of one conversation, whose turns are in order."""
    rows = [(" " if t["role"] is None else t["role"], " " if t["text"] is None else t["text"]) for t in said]
    seen: set[tuple[str, str]] = set()
    turns = []
    for row in rows:
        turns.append((row[0][:1], first_fault(*row, seen)))
        seen.add(row)
    faults = [fault for _, fault in turns]
    pairs = (a[0] + b[0] for a, b in zip(turns, turns[1:], strict=False))
    numbers = {t["turn"] for t in said} - {None}
    cost, audit = cheapest_edits(turns)
    return {
        "conv_id": conv_id,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in ORDERLY for pair in pairs),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in edited(rows, audit)],
    }


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text), cheapest repair included.

    A repaired conversation may open with a system turn, then user and assistant
    take turns, the assistant last.  Columns: conv_id; gaps (turn numbers that
    are missing); turns that are blank, duplicate or truncated, by the first that
    holds; illegal (neighbours whose roles can't follow each other); cost; audit
    (one letter per edit: Keep, Rerole, Delete, Insert); repaired (role, text).

    Turns are in order of their number, null first; equal numbers by role, then
    text.  A null role or text counts as one space, a null conv_id is a
    conversation like others, other columns are ignored.  `conversations` (conv_id)
    may name conversations to report even if no turn is left: they have zeros and
    no edits.  A task holds the turns of one conversation at a time.
    """
    fields = [F.col(name).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"))]
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(*fields).alias("said"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(named.withColumn("said", F.lit(None).cast(rows.schema["said"].dataType)))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        out = []
        for conv_id, group in groupby(flat, key=itemgetter(0)):
            out.append(report(conv_id, [turn for _, turn in group if turn is not None]))
            if len(out) == 500:
                yield pa.RecordBatch.from_pylist(out, REPORT)
                out = []
        yield pa.RecordBatch.from_pylist(out, REPORT)

    schema = (
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired array<struct<role: string, text: string>>"
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "said").mapInArrow(repair, schema)
