"""Cheapest repairs equal a search through all edits; all turns are made up for the tests."""

from __future__ import annotations

import random
import re

from vitrine.llm.conversation_repair import cheapest_edits, repaired_conversations

WANTED = re.compile("s?(ua)+|")


def all_repairs(turns: list[tuple[str, str | None]], inserts: int) -> list[tuple[int, str]]:
    """(cost, edits) of every repair with at most so many inserted turns."""
    out = []

    def go(at: int, left: int, cost: int, edits: str, roles: str) -> None:
        if at == len(turns):
            if WANTED.fullmatch(roles):
                out.append((cost, edits))
        else:
            role, fault = turns[at]
            go(at + 1, left, cost + 4, edits + "D", roles)
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                go(at + 1, left, cost + more, edits + "K", roles + role)
                for new in "ua":
                    go(at + 1, left, cost + 3 + more, edits + "R", roles + new)
        if left:
            for new in "ua":
                go(at, left - 1, cost + 3, edits + "I", roles + new)

    go(0, inserts, 0, "", "")
    return out


def test_equals_a_search_through_all_edits():
    rng = random.Random(3)
    for _ in range(150):
        turns = [(rng.choice("suax"), rng.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 4))]
        assert cheapest_edits(turns) == min(all_repairs(turns, 3)), turns


def test_long_conversations_take_time_in_proportion():
    cost, edits = cheapest_edits([("u", None), ("u", "truncated")] * 20_000)
    assert edits == "KDRD" * 10_000 and cost == 110_000


def test_reports_faults_and_repaired_turns(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 0, "user", "Hello there."), (1, 3, "user", "Hello there."), (1, 3, "assistant", "Hi"),
        (2, 5, None, None), (None, 0, "user", "Why?"), (None, 1, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    named = spark.createDataFrame([(1,), (7,), (7,)], "conv_id long")
    got = {r.conv_id: r for r in repaired_conversations(turns, named).collect()}
    assert set(got) == {1, 2, 7, None}
    # Turn 3 has two rows; the assistant's comes first, so the repeated question is last.
    assert tuple(got[1])[1:8] == (2, 0, 1, 1, 0, 7, "KKKD")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hello there."), ("assistant", "Hi")]
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 0, 4, "D", [])
    assert tuple(got[7])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert got[None].audit == "KK"


def test_empty_table_has_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repaired_conversations(empty).collect() == []
