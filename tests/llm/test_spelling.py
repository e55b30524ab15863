"""Spelling variants equal a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from vitrine.llm.spelling_variants import spelling_variants, with_roots


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain(texts: list[str | None], length: int, count: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in n.items() if len(w) >= length and c >= count}
    forms, near_words = {}, {w: [x for x in n if near(w, x)] for w in n}
    for word, others in near_words.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        if best and n[best] >= 5 * n[word]:
            forms[word] = best
    out = []
    for word in n:
        root = word
        while root in forms:
            root = forms[root]
        out.append((word, forms.get(word), root, n[word], len(near_words[word]), n.get(forms.get(word))))
    return sorted(out, key=str)


def made_up_texts() -> list[str | None]:
    """Random words over few letters, so that most have several near words; made up for the test."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aabÉ", k=rng.randint(2, 6))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) ** 2 for k in range(150)], k=rng.randint(0, 400))) for _ in range(30)]
    return [*texts, None, "", "× ab’ab–abab 12ab_AB", texts[0]]


def test_equals_comparing_all_words(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, word long")
    got = spelling_variants(docs, least_length=2, least_count=1)
    want = plain(texts, 2, 1)
    assert sum(r[1] is not None for r in want) > 20
    assert sorted((tuple(r) for r in got.collect()), key=str) == want


def test_roots_follow_long_ways(spark):
    forms = spark.createDataFrame([(f"w{k:02}", f"w{k + 1:02}") for k in range(11)], "word string, form string")
    assert {r.root for r in with_roots(forms).collect()} == {"w11"}


def test_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
