"""Reports over the flat product table, checked against SQL run in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from vitrine.plans import report_jobs as J

REPORTS = [
    ("oos_rate", J.OOS_RATE_SQL, False),
    ("price_elasticity", J.PRICE_ELASTICITY_SQL, True),
    ("category_count", J.CATEGORY_COUNT_SQL, False),
    ("category_price", J.CATEGORY_PRICE_SQL, False),
    ("brand_price_compare", J.BRAND_PRICE_COMPARE_SQL, False),
    ("price_gap", J.PRICE_GAP_SQL, True),
    ("discount_bucket", J.DISCOUNT_BUCKET_SQL, False),
    ("category_scale", J.CATEGORY_SCALE_SQL, True),
    ("price_range", J.PRICE_RANGE_SQL, True),
    ("category_winner", J.CATEGORY_WINNER_SQL, False),
    ("image_impact", J.IMAGE_IMPACT_SQL, False),
    ("bcg_matrix", J.BCG_MATRIX_SQL, False),
    ("top_out_of_stock", J.TOP_OUT_OF_STOCK_SQL, True),
    ("inventory_capital", J.INVENTORY_CAPITAL_SQL, False),
    ("brand_revenue", J.BRAND_REVENUE_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", REPORTS)
def test_report_matches_sql(spark, sf, scratch, name, sql, ordered):
    result = getattr(J, name)(spark, sf, out_dir=scratch + "/out")
    assert_same(result, sf, sql, ordered=ordered, rel=1e-6)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("oos_alerts", J.OOS_ALERTS_SQL),
        ("category_share", J.CATEGORY_SHARE_SQL),
        ("top_shared_brands", J.TOP_SHARED_BRANDS_SQL),
        ("cross_shop_category_compare", J.CROSS_SHOP_CATEGORY_COMPARE_SQL),
    ],
)
def test_dashboard_matches_sql(spark, sf, name, sql):
    assert_same(getattr(J, name)(spark, sf), sf, sql)


def test_reports_on_odd_rows(spark, scratch):
    from tests.conftest import data_root

    odd = data_root() + "/odd"
    for name, sql, ordered in REPORTS:
        result = getattr(J, name)(spark, odd, out_dir=f"{scratch}/{name}")
        assert_same(result, odd, sql, ordered=ordered, rel=1e-6)


def test_band_edges(spark):
    from vitrine.operators import reports as R

    rows = [(p, 1) for p in (99_999.0, 100_000.0, 300_000.0, 500_000.0, 1_000_000.0, 1_000_001.0)]
    flat = spark.createDataFrame(rows, "price double, sold_count bigint")
    got = [(r.price_bucket, r.total_sold_volume) for r in R.price_elasticity(flat).collect()]
    assert got == [("<100k", 1), ("100k-300k", 2), ("300k-500k", 1), ("500k-1M", 1), (">1M", 1)]


def test_discount_band_edges(spark):
    from vitrine.functions.pricing import discount_band

    df = spark.createDataFrame([(10.0,), (10.01,), (50.0,), (50.01,), (None,)], "d double")
    got = [r[0] for r in df.select(discount_band("d")).collect()]
    assert got == ["00-10%", "11-20%", "31-50%", "tren-50%", None]


def test_brand_compare_needs_both_shops(spark):
    from vitrine.operators import reports as R

    flat = spark.createDataFrame(
        [
            ("shop_a", "Solo", 100.0, 1),
            ("shop_a", "No Brand", 100.0, 1),
            ("shop_b", "no brand", 100.0, 1),
            ("shop_a", "Both", 100.0, 2),
            (" SHOP_B ", "Both ", 200.0, 3),
        ],
        "source_name string, brand_name string, price double, sold_count bigint",
    )
    got = [tuple(r) for r in R.brand_price_compare(flat).collect()]
    assert got == [("Both", 100.0, 200.0, 5)]


def test_price_gap_rounds_half_up(spark):
    from vitrine.operators import reports as R

    flat = spark.createDataFrame(
        [
            ("shop_a", "c", 850000.0, 990000.0),
            ("shop_a", "c", 520000.0, 650000.0),
            ("shop_a", "d", 1.0, 0.0),
            ("shop_a", "d", 2.0, 0.0),
        ],
        "source_name string, category_name string, price double, market_price double",
    )
    got = {r.category_name: r.avg_price_gap for r in R.price_gap(flat).collect()}
    assert got == {"c": 135000, "d": -1}
    assert R.price_gap(flat).where(F.col("category_name") == "c").count() == 1
