"""Language identification: sums over segmentations, held-out accuracy and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from vitrine.llm import jobs
from vitrine.llm.language_id import Pieces, cut_words, expected_pieces, learned_pieces, read_vocabulary, text_chances, text_languages, word_chances
from vitrine.session import read_table

FEW = [bytes([c]) for c in range(256)] + [b" a", b"ab", b"aba", b"b ", b"ba", b" ab"]


def segmentations(word: bytes) -> list[list[bytes]]:
    if not word:
        return [[]]
    return [[p, *rest] for p in FEW if word.startswith(p) for rest in segmentations(word[len(p) :])]


def test_sums_all_segmentations():
    rng = np.random.default_rng(1)
    chances = rng.dirichlet(np.ones(len(FEW)), 2).T
    words = [b" abab", b" ba", b" ", b" caba", b" abab"]
    want = [[sum(np.prod([chances[FEW.index(p), k] for p in cut]) for cut in segmentations(w)) for k in (0, 1)] for w in words]
    assert np.allclose(np.exp(word_chances(words, Pieces(FEW), chances)), want)
    found = expected_pieces(words[:1], np.ones((1, 2)), Pieces(FEW), chances)
    cuts = segmentations(words[0])
    share = np.array([np.prod([chances[FEW.index(p), 0] for p in cut]) for cut in cuts])
    expected = sum(s * cut.count(b"ab") for s, cut in zip(share / share.sum(), cuts, strict=True))
    assert np.isclose(found[FEW.index(b"ab"), 0], expected)


def test_long_words_are_cut_and_kept_whole():
    texts = pa.array(["x" * 70 + " Ab", None, "12 -", "é" * 40])
    codes, starts, parts = cut_words(texts)
    assert starts.tolist() == [0, 4, 4, 4, 7]
    assert b"".join(parts[k] for k in codes[:4]) == b" " + b"x" * 70 + b" ab"
    assert b"".join(parts[k] for k in codes[4:]).decode() == " " + "é" * 40
    assert np.isfinite(text_chances(texts, Pieces(FEW), np.full((len(FEW), 1), 1e-8))).all()


def test_accuracy_on_texts_held_out(spark, sf):
    got = jobs.document_languages(spark, sf).join(read_table(spark, sf, "documents").select("doc_id", "lang"), "doc_id")
    right, n, low, high = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert n > 100 and right > 0.97 and 0 <= low <= high <= 1


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_odd_texts(spark, vocabulary):
    known = spark.createDataFrame([("the old house", "en"), ("das alte haus", "de"), ("x", None), (None, "fr")], "text string, lang string")
    languages, chances = learned_pieces(spark, known, vocabulary)
    assert languages == ["de", "en"]
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3 …"), (None, "THE house"), (4, "das " * 3000), (4, "das")], "doc_id long, text string")
    got = [tuple(r) for r in text_languages(docs, vocabulary, languages, chances).collect()]
    assert [r[:2] for r in got] == [(1, "und"), (2, "und"), (3, "und"), (None, "en"), (4, "de"), (4, "de")]
    assert [r[2] for r in got[:3]] == [0, 0, 0] and got[4][2] == 1


def test_nothing_learned(spark, vocabulary):
    none = spark.createDataFrame([], "text string, lang string")
    languages, chances = learned_pieces(spark, none, vocabulary)
    docs = spark.createDataFrame([(1, "the house")], "doc_id long, text string")
    assert [tuple(r) for r in text_languages(docs, vocabulary, languages, chances).collect()] == [(1, "und", 0.0)]


def test_runs_over_odd_rows(spark):
    assert jobs.document_languages(spark, tables("odd")).count() == read_table(spark, tables("odd"), "documents").count()
