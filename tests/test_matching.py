"""Price index, price periods and name matches against plain Python and SQL."""

from __future__ import annotations

import math
import random
import time

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duck
from tests.test_analysis import _slug
from vitrine.operators import reports as R
from vitrine.plans import catalogue_jobs as C
from vitrine.plans import report_jobs

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_product_history(spark, scale):
    tables = f"{data_root()}/{scale}"
    assert_same(C.product_history(spark, tables), tables, C.PRODUCT_HISTORY_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shop_price_index(spark, scale):
    tables = f"{data_root()}/{scale}"
    rows = duck(tables, "SELECT source_name, category_name, name, price::DOUBLE AS price, coalesce(sold_count, 0) AS sold FROM warehouse_products WHERE price > 0")
    products = {}
    for r in rows.itertuples():
        key = _slug(r.name if isinstance(r.name, str) else "")
        if key and r.source_name in ("shop_a", "shop_b"):
            category = r.category_name if isinstance(r.category_name, str) else None
            p = products.setdefault((category, key), {"shop_a": [], "shop_b": [], "sold": 0})
            p[r.source_name].append(r.price)
            p["sold"] += max(0, int(r.sold))
    want = {}
    for (category, _), p in products.items():
        if p["shop_a"] and p["shop_b"]:
            t = want.setdefault(category, [0, 0, 0.0, 0.0])
            a, b = (sum(p[s]) / len(p[s]) for s in ("shop_a", "shop_b"))
            t[0], t[1], t[2], t[3] = t[0] + 1, t[1] + p["sold"], t[2] + p["sold"] * a, t[3] + p["sold"] * b
    got = {r.category_name: r for r in report_jobs.shop_price_index(spark, tables).collect()}
    assert got.keys() == want.keys()
    for category, (n, units, a, b) in want.items():
        r = got[category]
        assert (r.matched_products, r.units_sold) == (n, units)
        assert math.isclose(r.price_index, 100 * a / b, rel_tol=1e-9) if units else r.price_index is None


def test_price_index_of_swapped_shops_is_inverse(spark):
    flat = spark.createDataFrame(
        [("shop_a", "c", "Són", 100.0, 3), ("shop_b", "c", "son", 80.0, None), ("shop_b", "c", "SON", 120.0, -5), ("shop_a", "d", "x", 5.0, 0), ("shop_b", "d", "x", 5.0, 0)],
        "source_name string, category_name string, name string, price double, sold_count long",
    )
    got = {r.category_name: tuple(r)[1:] for r in R.shop_price_index(flat, "shop_b", "shop_a").collect()}
    assert got == {"c": (1, 3, 100.0), "d": (1, 0, None)}
