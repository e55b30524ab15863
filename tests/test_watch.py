"""Jobs that watch the shops over time, against SQL in DuckDB, plain Python and small made-up tables."""

from __future__ import annotations

import unicodedata

import pytest
import regex
from vitrine.streaming.offers import current_offers, merge_offers


def test_late_and_replayed_batches_leave_the_newest_offer(spark, scratch):
    def batch(*rows):
        table = [(k, "shop_a", p, t, "2026-01-01", price, None, "5") for k, p, t, price in rows]
        names = "page_row_id long, shop string, product_id string, scraped_at string, day string, price string, market_price string, stock_quantity string"
        return spark.createDataFrame(table, names).selectExpr("*", "cast(day as timestamp) as fetched_at")

    # Rows made up for the test: the second batch lands late with an older time.
    merge_offers(batch((1, "x", "2026-05-02T00:00:00Z", "200"), (2, "y", "N/A", "7")), scratch, 0)
    merge_offers(batch((3, "x", "2026-05-01T00:00:00Z", "100"), (4, "z", "N/A", None)), scratch, 1)
    merge_offers(batch((9, "x", "2027-05-01T00:00:00Z", "1")), scratch, 1)
    assert {r.product_id: r.price for r in current_offers(spark, scratch).collect()} == {"x": 200, "y": 7, "z": None}
