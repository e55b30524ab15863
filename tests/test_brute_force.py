"""Queries without a SQL statement, checked against plain-Python versions over whole tables."""

from __future__ import annotations

import math
import re
import unicodedata

import pytest

from tests.conftest import data_root
from tests.oracle import duck
from vitrine.plans import report_jobs as RJ

SCALES = ["sf0.01", "odd"]
WS = re.compile(r"[\s\u0085   -     　]+")


def _collapse(text):
    return WS.sub(" ", text or "").strip(" ")


def _fold(text):
    folded = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))
    return folded.replace("đ", "d")


def _slug(text):
    return re.sub(r"[^a-z0-9]+", "-", _fold(text)).strip("-")


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_within_rank_error(spark, scale):
    tables = f"{data_root()}/{scale}"
    raw = duck(tables, "SELECT category_name, price FROM warehouse_products WHERE price IS NOT NULL")
    groups = {}
    for _, r in raw.iterrows():
        groups.setdefault(r["category_name"], []).append(float(r["price"]))
    got = {r["category_name"]: r for r in RJ.approx_price_quantiles(spark, tables).collect()}
    assert set(got) == set(groups)
    for cat, prices in groups.items():
        prices.sort()
        n = len(prices)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == got[cat][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (cat, q)


def test_richest_record_wins(spark):
    from vitrine.operators.dedupe import dedupe_richest

    # Made-up landed rows for the test.
    rows = [
        ("shop_a", "1", 1, "short"),
        ("shop_a", "1", 2, "a much longer description of the same product" * 3),
        ("shop_a", "2", 7, "a long description"),
        ("shop_a", "2", 8, "a little less"),
        ("shop_a", "1", 3, "tiny"),
        ("shop_b", "", 4, "same"),
        ("shop_b", "", 5, "same"),
        ("shop_b", "9", 6, None),
    ]
    df = spark.createDataFrame(rows, "shop string, product_id string, page_row_id bigint, text string")
    got = {(r.shop, r.product_id): r.page_row_id for r in dedupe_richest(df).collect()}
    assert got == {("shop_a", "1"): 2, ("shop_a", "2"): 8, ("shop_b", ""): 5, ("shop_b", "9"): 6}
