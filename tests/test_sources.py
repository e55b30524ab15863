"""Lake sinks: keyed upserts, partition-replacing publishes, external tables and row counts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vitrine.sources import lake, text_files


def test_upsert_replaces_rows_with_equal_keys(spark, scratch):
    current = spark.createDataFrame(
        [("shop_a", "1", "old"), ("shop_a", "2", "keep"), ("shop_b", "", "old blank")],
        "shop string, product_id string, name string",
    )
    updates = spark.createDataFrame(
        [("shop_a", "1", "new"), ("shop_b", "", "new blank"), ("shop_b", "3", "added")],
        "shop string, product_id string, name string",
    )
    lake.upsert_keyed(current, updates, ["shop", "product_id"], scratch + "/v2")
    got = {(r.shop, r.product_id): r.name for r in spark.read.parquet(scratch + "/v2").collect()}
    assert got == {
        ("shop_a", "1"): "new", ("shop_a", "2"): "keep", ("shop_b", ""): "new blank", ("shop_b", "3"): "added",
    }
    assert lake.duplicate_keys(spark.read.parquet(scratch + "/v2"), ["shop", "product_id"]).count() == 0


def test_external_tables_and_counts(spark, scratch):
    df = spark.range(0, 30).select(F.col("id"), (F.col("id") % 3).alias("category_id"))
    lake.write_parquet(df, scratch + "/t", partition_by="category_id")
    listings = lake.register_external(spark, "vitrine_test", {"t": (scratch + "/t", "category_id")})
    assert sorted(r[0] for r in listings["t"].collect()) == ["category_id=0", "category_id=1", "category_id=2"]
    counts = {r.table_name: r.total_rows for r in lake.table_counts({"t": spark.table("vitrine_test.t"), "d": df}).collect()}
    assert counts == {"t": 30, "d": 30}


def test_exports_can_be_compressed(spark, scratch):
    rows = spark.createDataFrame([(1, "two\nlines"), (2, "")], "id int, name string")
    text_files.write_csv(rows, scratch + "/csv", compression="gzip")
    lake.write_parquet(rows, scratch + "/table")
    assert list(Path(scratch, "csv").glob("*.csv.gz")) and list(Path(scratch, "table").glob("*.zstd.parquet"))
    assert sorted(text_files.read_csv(spark, scratch + "/csv", rows.schema).collect()) == sorted(rows.collect())


def test_line_breaks_survive_delimited_text(spark, scratch):
    name = "two\nlines\r\nand a\ttab, \"quoted\""
    row = [None] * len(text_files.FLAT_COLUMNS)
    row[0], row[1], row[4] = 7, name, ""
    flat = spark.createDataFrame([tuple(row)], text_files.FLAT_SCHEMA)
    text_files.write_flat_tsv(flat, scratch + "/tsv")
    assert [tuple(r) for r in text_files.read_flat_tsv(spark, scratch + "/tsv").collect()] == [tuple(row)]
    report = spark.createDataFrame([(name, 3)], "name string, n long")
    text_files.write_report(report, scratch + "/report", header=False)
    assert text_files.read_report(spark, scratch + "/report", ["name", "n"], {"n": "bigint"}).collect() == report.collect()


def test_replaced_tables_hold_only_the_newest_rows(spark, scratch):
    one = spark.createDataFrame([(1, "a", 10), (2, None, None)], "id int, name string, category_id bigint")
    two = spark.createDataFrame([(3, "c", 10)], "id int, name string, category_id bigint")
    parts = {"t": "category_id"}
    first = lake.replace_tables(spark, "vitrine_replaced", {"t": one, "u": one}, scratch, parts)["t"]
    assert first.schema["category_id"].dataType.simpleString() == "bigint"
    lake.replace_tables(spark, "vitrine_replaced", {"t": two, "u": two.drop("name")}, scratch, parts)
    assert [tuple(r) for r in spark.table("vitrine_replaced.t").collect()] == [(3, "c", 10)]
    assert spark.table("vitrine_replaced.u").columns == ["id", "category_id"]
    assert {r.id for r in first.collect()} == {1, 2}


def test_failed_refresh_keeps_every_table(spark, scratch):
    good = spark.createDataFrame([(1,)], "id int")
    lake.replace_tables(spark, "vitrine_kept", {"a": good, "b": good}, scratch)
    broken = good.selectExpr("raise_error('made up for the test') AS id")
    with pytest.raises(Exception, match="made up for the test"):
        lake.replace_tables(spark, "vitrine_kept", {"a": good.selectExpr("id + 1 AS id"), "b": broken}, scratch)
    assert spark.table("vitrine_kept.a").first().id == 1
