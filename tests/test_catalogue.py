"""Catalogue, dedupe and ingest jobs over landed product rows, checked against SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from vitrine.plans import catalogue_jobs as J
from vitrine.sources.product_store import stored_rows

CASES = [
    ("source_summary", J.source_summary, J.SOURCE_SUMMARY_SQL, False),
    ("top_brands", J.top_brands, J.TOP_BRANDS_SQL, True),
    ("source_totals", J.source_totals, J.SOURCE_TOTALS_SQL, False),
    ("top_sellers", J.top_sellers, J.TOP_SELLERS_SQL, True),
    ("brand_summary", J.brand_summary, J.BRAND_SUMMARY_SQL, False),
    ("deep_discounts", J.deep_discounts, J.DEEP_DISCOUNTS_SQL, False),
    ("dedupe_latest", J.dedupe_latest, J.DEDUPE_LATEST_SQL, False),
    ("dedupe_with_categories", J.dedupe_with_categories, J.DEDUPE_WITH_CATEGORIES_SQL, False),
    ("validate_clean", J.validate_clean, J.VALIDATE_CLEAN_SQL, False),
    ("field_coverage", J.field_coverage_job, J.FIELD_COVERAGE_SQL, False),
    ("table_counts", J.table_counts, J.TABLE_COUNTS_SQL, False),
    ("price_history", J.price_history, J.PRICE_HISTORY_SQL, False),
    ("review_star_trend", J.review_star_trend, J.REVIEW_STAR_TREND_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES)
def test_job_matches_sql(spark, scale, name, job, sql, ordered):
    tables = f"{data_root()}/{scale}"
    assert_same(job(spark, tables), tables, sql, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_consolidate_feeds(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    assert_same(J.consolidate_feeds(spark, tables, out_dir=scratch), tables, J.CONSOLIDATE_FEEDS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_export_round_trip(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    back = J.catalog_export(spark, tables, out_dir=scratch)
    assert_same(back, tables, J.CATALOG_EXPORT_SQL)
    json_back = spark.read.schema(J.EXPORT_RECORD_SCHEMA).json(scratch + "/jsonl")
    assert_same(json_back, tables, J.CATALOG_EXPORT_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_ingest_batches_and_rerun(spark, scale, scratch):
    from pyspark.sql import functions as F

    tables = f"{data_root()}/{scale}"
    pages = spark.read.parquet(f"{tables}/product_pages.parquet").select(*J.INGEST_COLUMNS)
    store = scratch + "/store"
    cuts = pages.approxQuantile("page_row_id", [0.3, 0.7], 0.0)
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = pages
        if lo is not None:
            part = part.where(F.col("page_row_id") > lo)
        if hi is not None:
            part = part.where(F.col("page_row_id") <= hi)
        J.ingest(part, store)
    assert J.ingest(pages, store) == 0
    assert_same(stored_rows(spark, store, pages.schema), tables, J.INCREMENTAL_INGEST_SQL)
    whole = J.incremental_ingest(spark, tables, store_path=scratch + "/one")
    assert_same(whole, tables, J.INCREMENTAL_INGEST_SQL)
