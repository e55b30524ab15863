"""Invariants: results do not depend on partitioning or input order; repairs are idempotent; counts reconcile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vitrine.operators import catalogue as Q
from vitrine.operators import cleaning as C
from vitrine.operators import dedupe as D
from vitrine.operators import payloads as P
from vitrine.operators import reports as R
from vitrine.plans.catalogue_jobs import consolidated_export


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(seed=n))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_results_survive_repartitioning(spark, scale):
    tables = f"{data_root()}/{scale}"
    pages = spark.read.parquet(f"{tables}/product_pages.parquet")
    reviews = spark.read.parquet(f"{tables}/product_reviews.parquet")
    flat = spark.read.parquet(f"{tables}/warehouse_products.parquet")
    jobs = [
        (pages, lambda df: D.consolidate_feeds(df, ["shop", "product_id", "page_row_id", "feed"])),
        (pages, D.dedupe_latest),
        (pages, D.dedupe_with_categories),
        (pages, lambda df: Q.source_summary(Q.catalogue(df))),
        (pages, lambda df: C.clean_catalog(consolidated_export(df))),
        (reviews, lambda df: P.enrich_reviews(df).drop("latest")),
        (flat, R.price_range),
        (flat, R.category_winner),
    ]
    for source, job in jobs:
        assert _rows(job(_shuffled(source, 1))) == _rows(job(_shuffled(source, 13)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaning_counts_reconcile(spark, scale):
    pages = spark.read.parquet(f"{data_root()}/{scale}/product_pages.parquet")
    export = consolidated_export(pages)
    audit = {r["action"]: r["n"] for r in C.cleaning_audit(export).collect()}
    dropped = sum(v for k, v in audit.items() if k.startswith("dropped_"))
    assert audit["input_rows"] == export.count()
    assert audit["output_rows"] + dropped + audit["duplicate_rows_removed"] == audit["input_rows"]
    assert audit["output_rows"] == C.clean_catalog(export).count()
