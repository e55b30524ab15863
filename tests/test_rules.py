"""Column rules on small hand-built rows, including odd ones (padding, no-break spaces, signs, sentinels)."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.functions.numbers import digits_number, lenient_number, round_binary_half_even, round_half_up
from vitrine.functions.pricing import has_voucher, offer_discount
from vitrine.functions.text import cleaner_text, fold, scraper_text, slug


def _col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_number_readers(spark):
    values = ["3.000 ₫", "3.000", "-5", "369000.00", " 369,000 ", "nan", "NONE", "", None, "1-2", "369.000 ₫"]
    assert _col(spark, values, digits_number) == [3000, 3000, 5, 36900000, 369000, None, None, None, None, 12, 369000]
    assert _col(spark, values, lenient_number) == [3000, 3, -5, 369000, 369000, None, None, None, None, None, 369000]


def test_rounding(spark):
    assert _col(spark, [2.5, -2.5, 0.125], lambda c: round_half_up(c, 0), "double") == [3, -2, 0]
    values = [2.675, 25.268817204301076, 0.125, 0.375, -2.675, 1.005, 0.0, 33.333333333333336]
    assert _col(spark, values, lambda c: round_binary_half_even(c, 2), "double") == [round(v, 2) for v in values]


def test_offer_discount(spark):
    rows = [(490000, 369000), (200, 175), (100, 120), (0, 5), (None, 5), (-10, -20)]
    df = spark.createDataFrame(rows, "m bigint, p bigint")
    got = [tuple(r) for r in df.select(offer_discount("m", "p"), has_voucher("m", "p")).collect()]
    assert got == [(25, True), (12, True), (0, False), (None, False), (None, None), (None, False)]


def test_text_forms(spark):
    # Made-up product names for the test: padding, tabs, no-break spaces and decomposed accents.
    names = ["  Kem\tnền  Zavi ", "", None, "x" * 130]
    assert _col(spark, names, scraper_text) == ["Kem nền Zavi", None, None, "x" * 120 + "…"]
    assert _col(spark, names, cleaner_text) == ["Kem nền Zavi", "", "", "x" * 130]
    composed = "Nước hoa Đẹp"
    decomposed = "Nước hoa Đẹp"
    assert _col(spark, [composed, decomposed, " NƯỚC  HOA đẹp "], fold) == ["nuoc hoa dep", "nuoc hoa dep", " nuoc  hoa dep "]
    assert _col(spark, [composed, decomposed, "--Sữa  rửa mặt!!"], slug) == ["nuoc-hoa-dep", "nuoc-hoa-dep", "sua-rua-mat"]


def test_price_rules_and_repairs(spark):
    from vitrine.operators.cleaning import price_filter, repair_values

    rows = [
        (1, "", "10"), (2, "0", "10"), (3, "1", "10"), (4, "20", "10"), (5, "-5", "10"), (6, "7", None),
    ]
    pages = spark.createDataFrame(rows, "page_row_id bigint, price string, market_price string")
    got = {r.page_row_id: (r.reject_reason, r.market_price_out) for r in price_filter(pages).collect()}
    assert got == {
        1: ("missing_price", 10), 2: ("price_zero", 10), 3: ("price_one", 10),
        4: ("price_above_market", 10), 5: (None, 10), 6: (None, 7),
    }
    stock = spark.createDataFrame(
        [(1, "-1", "-3", None, "Unknown"), (2, "99999998", "4", ["a"], " no brand"), (3, "99999999", None, [], None)],
        "page_row_id bigint, stock_quantity string, sold_count string, images array<string>, brand string",
    )
    got = [tuple(r) for r in repair_values(stock).orderBy("page_row_id").collect()]
    assert got == [(1, "Không rõ", 0, 0, 0), (2, "no brand", 99999998, 4, 1), (3, "Không rõ", 0, 0, 0)]


def test_derived_discount(spark):
    from vitrine.operators.cleaning import derive_discount

    pages = spark.createDataFrame(
        [(1, "417000", "558000"), (2, "5", None), (3, "0", "0"), (4, "120", "100"), (5, "959", "1120")],
        "page_row_id bigint, price string, market_price string",
    )
    got = {r.page_row_id: (r.discount_amount, r.discount_percent, r.has_discount) for r in derive_discount(pages).collect()}
    assert got == {1: (141000, 25.27, 1), 2: (0, 0.0, 0), 3: (0, 0.0, 0), 4: (0, 0.0, 0), 5: (161, 14.37, 1)}


def test_dedupe_latest_prefers_newest_then_cheapest(spark):
    from vitrine.operators.dedupe import dedupe_latest

    rows = [
        (1, "shop_a", " Kem  A", "200", "1", "1", "2026-05-01T10:00:00+07:00"),
        (2, "shop_a", "Kem A", "100", "1", "1", "2026-05-01T10:00:00+07:00"),
        (3, "shop_a", "Kem A", "50", "1", "1", "N/A"),
        (4, "shop_a", "Kem B", "50", "1", "1", "2026-05-01 10:00:00"),
        (5, "shop_a", "Kem B", "60", "1", "1", "2026-04-01T00:00:00Z"),
        (6, "shop_a", "Kem C", None, "1", "1", "2026-04-01T00:00:00Z"),
    ]
    pages = spark.createDataFrame(
        rows, "page_row_id bigint, shop string, name string, price string, stock_quantity string, sold_count string, scraped_at string"
    )
    got = {r.name: (r.page_row_id, r.rows) for r in dedupe_latest(pages).collect()}
    assert got == {"Kem A": (2, 3), "Kem B": (5, 2)}


def test_variant_rollup_example(spark):
    from vitrine.operators.payloads import variant_rollup

    rows = [
        (11, 1, "p", 1, 3000.0, 6000.0, 7331), (12, 1, "p", 2, 144000.0, 180000.0, 48),
        (13, 1, "p", 3, 219000.0, 250000.0, 58), (13, 1, "p", 3, 219000.0, 250000.0, 58),
        (21, 2, "q", 1, 0.0, 0.0, None), (22, 2, "q", 2, None, 5.0, -2),
    ]
    variants = spark.createDataFrame(
        rows, "variant_id bigint, page_row_id bigint, product_id string, position int, price double, "
        "compare_at_price double, inventory_quantity bigint",
    )
    got = {r.page_row_id: tuple(r)[1:] for r in variant_rollup(variants).collect()}
    assert got[1] == (3000, 6000, 50, 3000, 219000, 7437)
    assert got[2] == (0, None, 0, None, None, -2)


def test_jsonl_reader_tolerates_damage_and_missing_paths(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from vitrine.sources.text_files import read_jsonl

    schema = StructType([StructField("page_row_id", LongType()), StructField("name", StringType())])
    folder = scratch + "/landed"
    # Made-up damaged landing file for the test: a blank line and a record cut off mid-way.
    lines = ['{"page_row_id": 1, "name": "a"}', "", '{"page_row_id": 2, "na', '{"page_row_id": 3, "name": null}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    got = read_jsonl(spark, [folder, scratch + "/missing"], schema)
    assert sorted((r.page_row_id, r.name) for r in got.collect()) == [(1, "a"), (3, None)]
    assert read_jsonl(spark, scratch + "/missing", schema).count() == 0
