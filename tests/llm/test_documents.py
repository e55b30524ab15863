"""The document operators against plain Python, on small rows with odd cases.

All texts, credentials among them, are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import (
    benchmark_overlap,
    byte_shards,
    licence_scan,
    near_duplicates,
    quality_rules,
    secret_links,
    source_mixture,
    token_counts,
    token_files,
)
from vitrine.llm.jobs import tokenizer_file, tokenizer_model
from vitrine.llm.licence_texts import LICENCES
from vitrine.llm.words import slices

SCHEMA = "doc_id long, text string, lang string, source string, row string, shard string, size string, n_tokens string, hashes string"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies")


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(words)]


def documents() -> list[tuple[int | None, str | None]]:
    base = prose(1, 120)
    near = [*base]
    near[60] = "changed"
    far = [w if k % 9 else "other" for k, w in enumerate(base)]
    return [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(far)), (4, " ".join(base).upper()), (5, None), (6, ""),
        (7, " \n\t "), (8, "two words"), (9, "Two  words"), (10, "x" * 50_000), (11, " ".join(prose(2, 3000))),
        (12, " ".join(prose(3, 40)) * 6), (13, "é ünï 漢字 \x00 nul"), (None, " ".join(base)), (None, None),
        (14, " ".join(prose(4, 50))), (14, " ".join(prose(4, 50))),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns named like those the operators use inside."""
    rows = [(i, t, "en" if n % 3 else None, "a" if n % 2 else None, *"wxyzv") for n, (i, t) in enumerate(documents())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None, n: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicate_groups_equal_all_pairs(docs, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, 4).collect() if r.doc_id}
    sets = {i: shingle_set(t, 4) for i, t in documents() if i}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_distinct_documents_keep_columns_and_unrelated_texts(spark, docs):
    kept = near_duplicates.distinct_documents(docs, 4)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    # Of the rows without an id, one is a copy of document 1 and the other has no text.
    assert ids[None] == 1 and ids[1] == 1 and ids[14] == 1 and not ids[2] and not ids[4] and not ids[9] and ids[5] == 1
    one, two, three = (" ".join(prose(k, 60)) for k in (31, 32, 33))
    rows = [(1, one), (1, two), (2, two), (None, three), (None, three + " end"), (None, one)]
    kept = near_duplicates.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert sorted((r.doc_id or 0, r.text.removesuffix(" end")) for r in kept) == sorted([(1, one), (1, two), (0, three)])


def test_packed_bits_estimate_similarity(spark):
    draw = np.random.default_rng(5)
    shared = draw.integers(0, 2**63, 800, dtype=np.uint64)
    a, b = (np.concatenate([shared, draw.integers(0, 2**63, 100, dtype=np.uint64)]) for _ in range(2))
    rows = [(near_duplicates.packed_bits(near_duplicates.signature(a)).tolist(), near_duplicates.packed_bits(near_duplicates.signature(b)).tolist())]
    frame = spark.createDataFrame(rows, "a array<long>, b array<long>")
    estimate = frame.select(near_duplicates.estimated_similarity(frame.a, frame.b)).first()[0]
    assert abs(estimate - 0.8) < 0.15 and near_duplicates.least_estimate(0.8) < estimate


def test_benchmark_items_found_whole_and_in_part(spark, docs, empty):
    item = prose(11, 30)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, " ".join(prose(12, 30)))], "item_id long, text string")
    inside = " ".join([*prose(13, 2000), *item, *prose(14, 2000)])
    part = " ".join([*prose(15, 20), *item[:15], *prose(16, 20)])
    rows = [(100, inside), (101, part), (102, ", ".join(item).upper()), (102, ", ".join(item).upper()), (None, inside)]
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = benchmark_overlap.contained_items(more, items)
    assert sorted((r.doc_id or 0, r.item_id, r.containment) for r in found.collect()) == [(0, 1, 1.0), (100, 1, 1.0), (102, 1, 1.0)]
    assert benchmark_overlap.without_benchmark(more, items).count() == more.count() - 4
    assert benchmark_overlap.without_benchmark(docs, items.limit(0)).columns == docs.columns
    assert benchmark_overlap.contained_items(empty, items).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    items = spark.createDataFrame([(1, "Blue whale?"), (2, "42"), (3, "one two three four"), (4, "")], "item_id long, text string")
    rows = [(1, "a blue, WHALE and 42 more"), (2, "whale blue 421"), (3, "one two three four five"), (4, "one two three"), (1, "a blue, WHALE and 42 more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_overlap.contained_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(1, 1, 1.0), (1, 2, 1.0), (3, 3, 1.0)]
    assert benchmark_overlap.without_benchmark(docs, items).count() == len(rows)


def test_shards_hold_all_rows_in_gapless_near_equal_parts(spark, docs, empty):
    rows = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', concat('text', id)) as text", "'x' as slot")
    placed = byte_shards.shard_by_bytes(rows, F.lit(10), F.col("text"), F.col("doc_id"), shards=7).collect()
    slots: dict[int, list[int]] = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len({r.doc_id for r in placed}) == 3000 and sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 4
    assert byte_shards.shard_by_bytes(docs, F.lit(1), F.col("text"), F.col("doc_id"), shards=4).count() == len(documents())
    assert byte_shards.shard_by_bytes(empty, F.lit(1), F.col("text"), F.col("doc_id")).count() == 0


def test_weak_secrets_need_their_counterparts(spark, docs, empty):
    key = "aB3" * 12
    far = " word" * 100
    rows = [
        (1, f"é client_id=reader7 then {key} at https://api.example.com/v1"),
        (2, f"only {key} here"),
        (3, f"client_id=reader7{far} {key}"),
        (4, "secret=token: abcdefgh"),
        (5, "AKIA" + "Q7" * 8 + " and password = 'long-enough'"),
    ]
    found = {r.doc_id: [(s["name"], s["start"], s["end"]) for s in r.spans] for r in secret_links.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [name for name, _, _ in found[1]] == ["identifier", "secret", "endpoint"]
    text, (_, start, end) = rows[0][1], found[1][1]
    assert text[start:end] == key
    assert found[2] == found[3] == found[4] == []
    assert [name for name, _, _ in found[5]] == ["access", "assign"]
    assert secret_links.secret_spans(docs).count() == len(documents())
    assert secret_links.secret_spans(empty).count() == 0


def test_licences_found_by_phrase_and_by_wording(spark, docs, empty):
    mit = LICENCES["mit"].split()
    rows = [
        (1, "x Under the MIT license. Cc by-NC"),
        (2, " ".join(["intro", *mit[:70], "inserted", *mit[70:]])),
        (3, " ".join(mit[:20])),
        (4, "under the mit"), (5, "license"),
    ]
    found = {r.doc_id: r for r in licence_scan.licence_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 1, 5, "cc-by-nc,mit")
    assert found[2].labels == "mit" and found[2].base_labels == "" and found[2].score > 0.9
    assert found[3].labels == "" and 0 < found[3].score < 0.5 and found[4].n_base == 0
    assert licence_scan.licence_labels(docs).count() == len(documents()) and licence_scan.licence_labels(empty).count() == 0


def test_related_licences_are_told_apart(spark):
    cc = "This work is licensed under the Creative Commons {} License. To view a copy of this license, visit http://creativecommons.org/licenses/{}/ or send a letter to Creative Commons."
    gnu = (
        "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software "
        "Foundation; either version {2} of the License, or (at your option) any later version. This {0} is distributed in the hope that it will be "
        "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details."
    )
    texts = {
        "cc-by": cc.format("Attribution 4.0 International", "by/4.0"),
        "cc-by-sa": cc.format("Attribution-ShareAlike 4.0 International", "by-sa/4.0"),
        "cc-by-nd": cc.format("Attribution-NoDerivs 3.0 Unported", "by-nd/3.0"),
        "cc-by-nc": cc.format("Attribution-NonCommercial 4.0 International", "by-nc/4.0"),
        "cc-by-nc-sa": cc.format("Attribution-NonCommercial-ShareAlike 3.0 Unported", "by-nc-sa/3.0"),
        "cc-by-nc-nd": cc.format("Attribution-NonCommercial-NoDerivatives 4.0 International", "by-nc-nd/4.0"),
        "gpl": gnu.format("program", "General Public License", "2"),
        "lgpl": gnu.format("library", "Lesser General Public License", "2.1"),
        "agpl": gnu.format("program", "Affero General Public License", "3"),
    }
    texts |= {"cc-by,cc-by-nc": f"{texts['cc-by-nc']} {texts['cc-by']}", "gpl,lgpl": f"{texts['gpl']} {texts['lgpl']}", "isc,mit": LICENCES["mit"] + LICENCES["isc"]}
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licence_scan.licence_labels(rows).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts)


def test_automaton_gives_the_longest_runs():
    draw = random.Random(3)
    sequences = [[draw.randint(0, 3) for _ in range(40)] for _ in range(3)]
    text = [draw.randint(0, 4) for _ in range(300)]
    held = {tuple(s[a:b]) for s in sequences for a in range(41) for b in range(a + 1, 41)}
    longest = [max((k for k in range(1, end + 2) if tuple(text[end + 1 - k : end + 1]) in held), default=0) for end in range(300)]
    runs = {end: size for end, size, _ in licence_scan.SuffixAutomaton(sequences).long_runs(text, 4)}
    assert runs == {e: n for e, n in enumerate(longest) if n >= 4 and (e == 299 or longest[e + 1] != n + 1)}


def test_piece_counts_equal_greedy_matching():
    draw = random.Random(4)
    pieces = {bytes(draw.choice(b"abc") for _ in range(draw.randint(2, 6))) for _ in range(40)} | {b"a", b"b"}
    counter = token_counts.PieceCounter(tuple(pieces))

    def greedy(word: bytes) -> int:
        count = 0
        while word:
            size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
            if not size:
                return 1
            word, count = word[size:], count + 1
        return count

    words = [bytes(draw.choice(b"abc") for _ in range(draw.randint(0, 12))) for _ in range(3000)]
    assert [counter.count(w) for w in words] == [greedy(w) for w in words]


@needs_tokenizers
def test_token_counts_of_odd_rows(docs, empty):
    pieces = token_counts.read_pieces(tokenizer_file("byte_bpe_50k.tiktoken"))
    found = token_counts.token_counts(docs, pieces)
    assert found.count() == len(documents()) and found.where("doc_id in (5, 6, 7) and n_tokens > 0").count() == 0
    assert token_counts.token_counts(empty, pieces).count() == 0


@needs_tokenizers
def test_token_files_read_back(docs, empty, scratch):
    model = tokenizer_model()
    found = token_files.write_token_files(docs, model, scratch + "/new", key=5).collect()
    assert sorted(r.slot for r in found) == list(range(len(documents())))
    tokens = token_files.read_records(found[0].path).reshape(-1)
    texts = dict(documents())
    for r in found:
        ids = tokens[r.start : r.start + r.n_tokens].tolist()
        assert ids[-1] == token_files.END_ID
        if r.doc_id:
            assert ids[:-1] == token_files.tokenizer(model).encode(texts[r.doc_id] or "")
    assert token_files.write_token_files(empty, model, scratch + "/none").count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(size):
    slots = token_files.permuted(np.arange(size), size, key=9)
    assert sorted(slots) == list(range(size))
    assert token_files.permuted(slots, size, key=9, backwards=True).tolist() == list(range(size))


@needs_tokenizers
def test_quality_counts_and_verdicts(spark, docs, empty):
    lines = "a line with a word\n\n \na line with a word\n# $5 <b>"
    rows = [(1, lines, "en"), (2, " ".join(["one two three four five six seven eight nine ten"] * 3), "en"), (3, " ".join(prose(5, 100)), "en")]
    found = {r.doc_id: r for r in quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_model()).collect()}
    assert (found[1].n_words, found[1].n_dup_lines, found[1].n_symbols, found[1].n_repeat_words) == (13, 1, 4, 0)
    assert found[2].n_repeat_words == 30 and found[2].base_failed and not found[2].kept
    assert found[3].kept and found[3].word_chars == sum(map(len, prose(5, 100)))
    good = quality_rules.good_documents(docs, tokenizer_model())
    assert good.columns == docs.columns and {1, 11, 14} <= {r.doc_id for r in good.collect()}
    assert quality_rules.good_documents(empty, tokenizer_model()).count() == 0


@needs_tokenizers
def test_copies_of_a_text_do_not_set_what_is_usual(spark):
    # Made-up junk, copied until it fills most of its language.
    junk = " ".join(f"{k:x}\u2603{k * k:x}" for k in range(60))
    rows = [(k, " ".join(prose(100 + k, 100)), "fr") for k in range(30)] + [(100 + k, junk, "fr") for k in range(70)]
    found = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_model())
    assert {r.doc_id for r in found.where("kept").collect()} == set(range(30))


def test_mixture_meets_its_weights(spark, docs, empty):
    rows = spark.range(4000).selectExpr("id as doc_id", "'one two three' as text", "if(id < 3600, 'large', concat('s', id % 4)) as source")
    weights = source_mixture.source_weights({"large": 10_800, "s0": 300, "s1": 300, "s2": 300, "s3": 300}, 0.9, 3.0)
    assert max(w / n for w, n in ((weights["s0"], 300), (weights["large"], 10_800))) <= 3.001 * weights["large"] / 10_800
    read = Counter(r.source for r in source_mixture.mixed(rows, 0.9, 3.0).collect())
    assert read["large"] == 3600 and all(abs(read[f"s{k}"] / sum(read.values()) - weights["s0"]) < 0.01 for k in range(4))
    assert source_mixture.mixed(docs).drop("epoch", "mix_position").columns == docs.columns
    assert source_mixture.mixed(docs).where("epoch = 0").count() == len(documents())
    assert source_mixture.mixed(empty).count() == 0


def test_shards_cut_a_group_that_holds_most_rows(spark, monkeypatch):
    monkeypatch.setattr(byte_shards, "PART_BYTES", 4000)
    rows = [(k, "hot" if k % 3 else f"t{k}", 10 + k % 5) for k in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, bytes long")
    placed = byte_shards.shard_by_bytes(table, F.col("bytes"), F.col("text"), F.col("doc_id"), shards=5)
    parts = placed.collect()
    assert sorted(r.doc_id for r in parts) == list(range(6000))
    for shard in range(5):
        own = sorted((r.slot, r.text) for r in parts if r.shard == shard)
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert abs(sum(r.bytes for r in parts if r.shard == shard) - 12 * 1200) < 100
        hot = [slot for slot, text in own if text == "hot"]
        assert hot == list(range(hot[0], hot[0] + len(hot))) if hot else True


def test_long_secrets_are_judged_whole(spark):
    # Credentials made up for the test; the only capital letter and digit stand at the end.
    token = "a" * 150 + "B7"
    docs = spark.createDataFrame([(1, f"login: someone {token}")], "doc_id long, text string")
    assert {s.name for s in secret_links.secret_spans(docs).first().spans} >= {"identifier", "secret"}


def test_insertions_and_repeats_keep_a_licence_covered():
    words = LICENCES["mit"].split()
    for middle in (prose(7, 400), words[:12], words[:12] + prose(8, 50) + words[40:60]):
        text = [*words[:80], *middle, *words[80:]]
        found = licence_cover(" ".join(text))
        assert found["mit"] > 0.97, (middle[:3], found)
    apart = licence_cover(" ".join([*LICENCES["lgpl"].split(), *prose(9, 90), *LICENCES["gpl"].split()]))
    assert apart["gpl"] > 0.9 and apart["lgpl"] > 0.9


def licence_cover(text: str) -> dict[str, float]:
    number, automaton, names, lengths = licence_scan.templates()
    coded = np.array([number.get(w, -1) for w in text.encode().translate(licence_scan.WORDS).decode().split()])
    cover = licence_scan._covers(coded, np.zeros(len(coded), int), automaton, lengths)[0]
    return {names[which]: share for which, share in sorted(cover.items(), key=lambda c: c[1])}


def test_texts_are_handled_a_megabyte_at_a_time():
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 20_000] * 40})
    parts = list(slices(batch, "text"))
    assert sum(part.num_rows for part in parts) == 40 and max(part.num_rows for part in parts) == 10
