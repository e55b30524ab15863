"""Unified records of both shops and the end-to-end refresh."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same, duck
from vitrine.operators import unified as U
from vitrine.operators.unified import UNIFIED_FIELDS
from vitrine.plans import landing_jobs as J
from vitrine.plans import payload_jobs as PJ
from vitrine.plans.sql_text import CONSOLIDATED

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_shop_a_records(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    got = J.land_shop_a_catalog(spark, tables, store=scratch)
    assert got.columns == ["page_row_id", "feed", *UNIFIED_FIELDS]
    n = duck(tables, "SELECT count(*) AS n FROM product_pages WHERE shop = 'shop_a'")["n"][0]
    assert got.count() == n and got.select("page_row_id").distinct().count() == n
    listing = got.select(
        "page_row_id", "product_id", "name", "brand", "price", "market_price", "discount_percent", "has_voucher",
        "price_min", "price_max", "sold_count", "stock_quantity",
        F.when(F.col("feed") == "a_listing", F.col("images")).alias("images"),
    ).where(F.col("feed") == "a_listing")
    sql = PJ.MAP_LISTING_SQL + " WHERE page_row_id IN (SELECT page_row_id FROM product_pages WHERE feed = 'a_listing')"
    assert_same(listing, tables, sql)
    assert J.land_records(spark, got.drop(), scratch) == 0


@pytest.mark.parametrize("scale", SCALES)
def test_shop_b_records(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    got = J.land_shop_b_catalog(spark, tables, store=scratch)
    n = duck(tables, "SELECT count(*) AS n FROM product_pages WHERE shop = 'shop_b'")["n"][0]
    assert got.count() == n
    prices = got.select("page_row_id", "price", "market_price", "discount_percent", "price_min", "price_max", "stock_quantity")
    sql = f"""SELECT p.page_row_id, v.price, v.market_price, v.discount_percent, v.price_min, v.price_max,
                     CAST(coalesce(v.stock_quantity, 0) AS BIGINT) AS stock_quantity
              FROM product_pages p LEFT JOIN ({PJ.VARIANT_ROLLUP_SQL}) v ON p.page_row_id = v.page_row_id
              WHERE p.shop = 'shop_b'"""
    assert_same(prices, tables, sql)


def test_catalogue_refresh_runs_end_to_end(spark, scratch):
    tables = f"{data_root()}/sf0.01"
    counts = {r["output"]: r["rows"] for r in J.catalogue_refresh(spark, tables, out_dir=scratch).collect()}
    assert counts["clean_catalog"] == counts["products"] == counts["flat_products"]
    assert counts["ingested"] == duck(tables, "SELECT count(*) AS n FROM (SELECT DISTINCT shop, product_id FROM product_pages)")["n"][0]
    assert counts["oos_rate"] > 0 and counts["price_range"] > 0


@pytest.mark.parametrize("scale", SCALES)
def test_enriched_catalogue_carries_reviews_comments_and_variants(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    got = J.enriched_catalogue(spark, tables, out_dir=scratch + "/out")
    reviews = f"({PJ.ENRICH_REVIEWS_SQL})"
    sql = f"""
      SELECT k.shop, k.product_id, k.page_row_id,
             CASE WHEN k.shop = 'shop_b' THEN v.price WHEN k.feed = 'a_deep' THEN d.price ELSE l.price END AS price,
             CASE WHEN k.shop = 'shop_b' THEN v.price_min ELSE l.price_min END AS price_min,
             CASE WHEN k.shop = 'shop_b' THEN v.discount_percent ELSE l.discount_percent END AS discount_percent,
             CASE WHEN k.shop = 'shop_b' THEN NULL WHEN k.feed = 'a_deep' THEN coalesce(r.review_count, d.review_count)
                  ELSE k.rating_total END AS review_count,
             CASE WHEN k.feed = 'a_deep' THEN r.with_image END AS comment_with_image_count,
             CASE WHEN k.feed = 'a_deep' THEN coalesce(c.n, d.comment_count) END AS comment_count
      FROM ({CONSOLIDATED}) k
      LEFT JOIN ({PJ.MAP_LISTING_SQL}) l USING (page_row_id)
      LEFT JOIN ({PJ.ENRICH_DETAIL_SQL}) d USING (page_row_id)
      LEFT JOIN ({PJ.VARIANT_ROLLUP_SQL}) v USING (page_row_id)
      LEFT JOIN {reviews} r ON r.product_id = k.product_id
      LEFT JOIN (SELECT product_id, count(*) AS n FROM product_comments GROUP BY 1) c ON c.product_id = k.product_id"""
    columns = ["shop", "product_id", "page_row_id", "price", "price_min", "discount_percent", "review_count", "comment_with_image_count", "comment_count"]
    assert_same(got.select(*columns), tables, sql)
    copy = spark.read.parquet(scratch + "/out/keyed_copy")
    assert copy.columns == [*U.EXPORT_COLUMNS, *(f"{c}_json" for c in U.EXPORT_JSON)]
    assert copy.count() == got.count() and copy.where("source = 'shop_a' and variants_json is null").count() == 0


def _bytes_below(folder: str) -> int:
    return sum(f.stat().st_size for f in Path(folder).rglob("*") if f.is_file())


def test_landed_records_are_compressed(spark, scratch):
    # Made-up records with much repeated text, as landed reviews have.
    records = spark.range(500).select(F.col("id").alias("page_row_id"), F.repeat(F.lit("kem duong da "), 200).alias("name"))
    assert J.land_records(spark, records, f"{scratch}/store") == 500
    assert _bytes_below(f"{scratch}/store") < 500 * 200 * 13 / 10
    assert J.read_landed(spark, f"{scratch}/store", records.schema).exceptAll(records).count() == 0


def test_enriched_records_are_compressed(spark, scratch):
    kept = J.enriched_catalogue(spark, f"{data_root()}/sf0.001", f"{scratch}/out").count()
    lines = spark.read.text(f"{scratch}/out/records").agg(F.count("value"), F.sum(F.length("value"))).first()
    assert lines[0] == kept
    assert _bytes_below(f"{scratch}/out/records") < lines[1] / 2
