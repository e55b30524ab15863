"""Near copies that share boilerplate with many other documents are found without pairing all of them."""

from __future__ import annotations

import random

import numpy as np

from vitrine.llm import near_duplicates
from vitrine.llm.near_duplicates import leading_shingles, near_duplicate_groups


def test_alike_sets_share_a_leading_shingle():
    draw = np.random.default_rng(3)
    for _ in range(300):
        pivot = np.unique(draw.integers(0, 400, 150).astype(np.uint64))
        one = np.unique(draw.integers(0, 400, draw.integers(1, 200)).astype(np.uint64))
        other = np.union1d(one[draw.random(len(one)) > 0.1], draw.integers(0, 400, 5).astype(np.uint64))
        if 100 * len(np.intersect1d(one, other)) >= 80 * len(np.union1d(one, other)):
            assert np.intersect1d(leading_shingles(one, pivot, 80), leading_shingles(other, pivot, 80)).size


def test_groups_among_common_boilerplate(spark):
    """Made-up pages: two notices shared by all or half of them, with 40 words of their own; each tenth is copied with one word changed."""
    draw = random.Random(5)

    def words(count: int) -> list[str]:
        return ["".join(draw.choice("abdeilmnorstu") for _ in range(7)) for _ in range(count)]

    common, second = words(60), words(40)
    rows, expected = [], {}
    for page in range(0, 1200, 2):
        text = common + (second if page % 4 else []) + words(40)
        rows.append((page, " ".join(text)))
        expected[page] = page
        if page % 20 == 0:
            text[-5] = "changed"
            rows.append((page + 1, " ".join(text)))
            expected[page + 1] = page
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_remote_copies_of_one_text_are_compared_once(spark, monkeypatch):
    """A made-up text of 400 words in 80 near copies and 20 more remote ones, which share most of it with all others."""
    compared, beside = [], near_duplicates._beside_others

    def counted(*args):
        pairs = beside(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_beside_others", counted)
    draw = random.Random(8)
    text = [f"word{k}" for k in range(400)]
    rows = [(0, " ".join(text))]
    for copy in range(1, 101):
        changed = set(draw.sample(range(400), 4 if copy <= 80 else 18))
        rows.append((copy, " ".join(f"copy{copy}at{k}" if k in changed else w for k, w in enumerate(text))))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()

    def shingles(value: str) -> set[tuple]:
        words = value.split()
        return {tuple(words[k : k + 4]) for k in range(len(words) - 3)}

    sets = [shingles(value) for _, value in rows]
    linked = [[j for j, other in enumerate(sets) if 100 * len(own & other) >= 80 * len(own | other)] for own in sets]
    least = list(range(len(rows)))
    for _ in rows:
        least = [min(least[j] for j in near) for near in linked]
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(least))
    assert 0 < sum(compared) <= len(rows) ** 2


def test_copies_just_beyond_the_threshold_are_not_paired_with_all_others(spark, monkeypatch):
    """Made-up copies of one text: 120 with one word changed, 120 with six, which are near no other but share most of it with all."""
    compared, beside = [], near_duplicates._beside_others

    def counted(*args):
        pairs = beside(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_beside_others", counted)
    draw = random.Random(4)
    text = [f"word{k}" for k in range(150)]
    rows, expected = [(0, " ".join(text))], {0: 0}
    for copy in range(1, 241):
        changed = draw.sample(range(4, 146, 8), 1 if copy <= 120 else 6)
        rows.append((copy, " ".join(f"copy{copy}at{k}" if k in changed else w for k, w in enumerate(text))))
        expected[copy] = 0 if copy <= 120 else copy
    # One word less than the original: near the original's copies without any word of its own.
    rows.append((241, " ".join(text[:-1])))
    expected[241] = 0
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    assert {r.doc_id: r.component_id for r in found.collect()} == expected
    assert sum(compared) < 10 * len(rows)


def test_larger_copies_meet_smaller_ones_through_the_pivots_own_shingles(spark):
    """Made-up chain: shortened copies of a text link it with longer ones that are not near the text itself."""
    text = [f"word{k}" for k in range(200)]
    rows = [(k, " ".join(text[: 200 - 5 * k])) for k in range(30)]
    rows += [(100 + k, " ".join(text + [f"more{j}" for j in range(20 * k)])) for k in range(1, 6)]
    sets = {i: {tuple(t.split()[k : k + 4]) for k in range(len(t.split()) - 3)} for i, t in rows}
    least = {i: i for i in sets}
    for _ in rows:
        least = {i: min(least[j] for j in sets if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])) for i in sets}
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    assert {r.doc_id: r.component_id for r in found.collect()} == least
