"""The refresh on full records against SQL over the enriched records."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_root
from tests.oracle import duck
from vitrine.operators.warehouse import DIMENSIONS
from vitrine.plans import landing_jobs as L


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exported_rows_follow_the_records(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    got = {(r.source_name, r.name): r for r in L.refresh_full_records(spark, tables, scratch).collect()}
    records = L.enriched_catalogue(spark, tables).toPandas().astype(object)
    times = duck(tables, "SELECT page_row_id, scraped_at, brand FROM product_pages").set_index("page_row_id")
    services = {"Dịch Vụ Phòng Khám", "Triệt Lông Diode Laser", "Thư Giãn & Chăm Sóc"}
    names = {}
    for r in records.where(records.notna(), None).itertuples():
        market = r.price if r.market_price is None else r.market_price
        root = " ".join((r.category_path or "").split()).split("/")[0].strip()
        if r.price in (None, 0, 1) or r.price > market or (r.shop == "shop_a" and root in services):
            continue
        names.setdefault((r.shop, r.name or "Unknown"), []).append((r.price, market, r.page_row_id))
    assert set(got) <= set(names) and len(got) > 0.95 * len(names)
    for key, row in got.items():
        fits = [(p, m) for p, m, k in names[key] if times.scraped_at[k].strip() == row.scraped_at or not row.scraped_at]
        assert (row.price, row.market_price) in fits
        amount = max(row.market_price - row.price, 0)
        assert row.discount_amount == amount and row.has_discount == (amount > 0)
        assert math.isclose(row.discount_percent, amount / row.market_price * 100, abs_tol=0.0051)
    assert spark.table(f"{L.FULL_RECORDS}.products").count() == len(got)
    assert all(spark.table(f"{L.FULL_RECORDS}.{table}").count() for table in DIMENSIONS)
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch}/clean_catalog").count() == len(got)
