"""Rows are dropped by their keys, and only those that may have to go are moved."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrine.llm import near_duplicates, rows


@pytest.mark.parametrize("marks", [1 << 26, 8])
def test_without_rows_drops_just_the_rejected(spark, monkeypatch, marks):
    monkeypatch.setattr(rows, "MARKS", marks)
    made = [(k % 150, f"text {k % 170}") for k in range(300)] + [(None, "text"), (None, None), (7, None), (7, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    gone = docs.where("doc_id % 10 = 3 or doc_id is null and text is null")
    left = rows.without_rows(docs, gone.select(*rows.row_keys(gone)))
    expected = Counter(r for r in made if not (r[0] is not None and r[0] % 10 == 3 or r == (None, None)))
    assert left.columns == docs.columns
    assert Counter(tuple(r) for r in left.collect()) == expected


def test_only_rows_that_may_be_rejected_are_marked(spark):
    docs = spark.range(20_000).select(F.col("id").alias("_id"), F.lit(1).cast("long").alias("_text_hash"))
    found = rows.marked(docs, docs.where("_id % 100 = 0"), rows.ROW_KEYS).where("marked")
    assert found.where("_id % 100 = 0").count() == 200
    assert found.count() < 210


@pytest.mark.parametrize("marks", [1 << 26, 8])
def test_distinct_documents_keep_one_row_of_each_group(spark, monkeypatch, marks):
    """Made-up texts of 30 words: each fifth has a repeated row and a copy under another id."""
    monkeypatch.setattr(rows, "MARKS", marks)
    made = []
    for k in range(60):
        text = " ".join(f"word{k}at{j}" for j in range(30))
        made += [(k, text)] * (2 if k % 5 == 0 else 1) + [(100 + k, text)] * (k % 5 == 0)
    kept = near_duplicates.distinct_documents(spark.createDataFrame(made, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
