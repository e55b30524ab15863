"""Warehouse jobs: star load, lake export, catalog publishing, legacy layouts, search, database export."""

from __future__ import annotations

import unicodedata
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same, duck
from vitrine.operators import warehouse as W
from vitrine.plans import catalogue_jobs as CJ
from vitrine.plans import warehouse_jobs as J
from vitrine.sources.mysql_script import literal, table_definitions

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_export_lake_round_trip(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    flat = J.export_lake(spark, tables, out_dir=scratch)
    assert_same(flat, tables, J.EXPORT_LAKE_SQL)
    assert_same(spark.read.parquet(scratch + "/flat_products").select(*W.FLAT_17), tables, J.EXPORT_LAKE_SQL)
    from vitrine.sources.text_files import read_flat_tsv

    assert_same(read_flat_tsv(spark, scratch + "/flat_products_tsv"), tables, J.EXPORT_LAKE_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_publish_tables_is_idempotent(spark, scale):
    tables = f"{data_root()}/{scale}"
    table = f"flat_{scale.replace('.', '_')}"
    first = J.publish_tables(spark, tables, table=table)
    assert_same(first, tables, J.PUBLISH_TABLES_SQL)
    again = J.publish_tables(spark, tables, table=table)
    assert_same(again, tables, J.PUBLISH_TABLES_SQL)


def test_publish_tables_keeps_other_partitions(spark):
    tables = f"{data_root()}/sf0.01"
    table = "flat_partial"
    J.publish_tables(spark, tables, table=table)
    flat = spark.read.parquet(f"{tables}/warehouse_products.parquet").select(*J.PUBLISH_COLUMNS)
    one = flat.agg(F.min("category_id")).first()[0]
    changed = flat.where(F.col("category_id") == one).limit(1).withColumn("name", F.lit("renamed"))
    from vitrine.sources import lake

    lake.publish_partitioned(spark, changed, J.DATABASE, table, "category_id")
    content = spark.table(f"{J.DATABASE}.{table}")
    assert content.where(F.col("category_id") == one).count() == 1
    assert content.where(F.col("category_id") != one).count() == flat.where(F.col("category_id") != one).count()


@pytest.mark.parametrize("scale", SCALES)
def test_legacy_layouts(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    assert_same(J.legacy_flat_layouts(spark, tables, out_dir=scratch), tables, J.LEGACY_FLAT_LAYOUTS_SQL)
    # A rerun under the same names replaces both tables.
    assert_same(J.legacy_flat_layouts(spark, tables, out_dir=scratch), tables, J.LEGACY_FLAT_LAYOUTS_SQL)
    assert_same(spark.table(f"{J.LEGACY}.flat_8"), tables, J.LEGACY_FLAT_LAYOUTS_SQL)
    wide = spark.table(f"{J.LEGACY}.flat_11")
    assert wide.columns == W.FLAT_11
    assert_same(wide.select(*W.FLAT_8), tables, J.LEGACY_FLAT_LAYOUTS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_search_table(spark, scale):
    tables = f"{data_root()}/{scale}"
    assert_same(J.search_table(spark, tables), tables, J.SEARCH_TABLE_SQL)
    everything = J.search_table(spark, tables, term="  ")
    assert everything.count() == duck(tables, "SELECT count(*) AS n FROM warehouse_products")["n"][0]


@pytest.mark.parametrize("scale", SCALES)
def test_load_warehouse_keeps_staged_rows(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    J.load_warehouse(spark, tables, out_dir=scratch)
    fact = J.load_warehouse(spark, tables, out_dir=scratch)
    staged = duck(tables, "SELECT count(*) AS n FROM warehouse_products WHERE trim(source_name) <> '' "
                  "AND trim(category_name) <> '' AND trim(brand_name) <> ''")["n"][0]
    assert fact.count() == staged
    assert fact.select("id").distinct().count() == fact.count()
    dims = {t: spark.table(f"{J.WAREHOUSE}.{t}") for t in W.DIMENSIONS}
    flat = W.flatten_star(fact, dims)
    assert flat.count() == staged


@pytest.mark.parametrize("scale", SCALES)
def test_build_dimensions(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    dims = J.build_dimensions(spark, tables, out_dir=scratch)
    sql = """SELECT 'sources' AS dimension, source_name AS name FROM warehouse_products
             UNION SELECT 'categories', category_name FROM warehouse_products
             UNION SELECT 'brands', brand_name FROM warehouse_products"""
    assert_same(dims.drop("id"), tables, sql)
    per = dims.groupBy("dimension").agg(F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"))
    for row in per.collect():
        assert row["ids"] == row["n"] and row["lo"] >= 1
    again = J.build_dimensions(spark, tables, out_dir=scratch)
    assert again.count() == dims.count()
    assert sum(spark.table(f"{J.DIMENSIONS}.{t}").count() for t in W.DIMENSIONS) == dims.count()


def test_sequence_ids_are_consecutive(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    got = W.with_sequence_ids(df, ["k"], start=5)
    rows = sorted((r["k"], r["id"]) for r in got.collect())
    assert [i for _, i in rows] == list(range(5, 1005))


@pytest.mark.parametrize("scale", SCALES)
def test_jdbc_export_round_trip(spark, scale):
    tables = f"{data_root()}/{scale}"
    assert_same(CJ.jdbc_export(spark, tables), tables, CJ.JDBC_EXPORT_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_load_merged_names(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    names = J.load_merged_names(spark, tables, out_dir=scratch)
    assert_same(names.drop("id"), tables, J.MERGED_NAMES_SQL)
    assert names.where("id < 1").count() == 0 and names.select("dimension", "id").distinct().count() == names.count()


def test_names_that_differ_in_case_or_accents_get_one_id(spark):
    decomposed = unicodedata.normalize("NFD", "Lụa")
    names = ["Lụa", "LUA", decomposed, "Lụa", "lua ", "Đá", "da"]
    staged = spark.createDataFrame([("s", "c", n) for n in names], "source_name string, category_name string, brand_name string")
    got = {r.brand_name: r for r in W.merged_names(staged)["brands"].collect()}
    assert got["LUA"].id == got["Lụa"].id == got[decomposed].id != got["lua "].id
    assert got["LUA"].name == "Lụa" and got["Lụa"].spellings == 3 and got["Đá"].name == "da"
    assert W.build_dimensions(staged)["brands"].count() == 6


@pytest.mark.parametrize("scale", SCALES)
def test_mysql_script(spark, scale, scratch):
    tables = f"{data_root()}/{scale}"
    statements = J.mysql_script(spark, tables, out_dir=scratch)
    assert_same(statements, tables, J.MYSQL_SCRIPT_SQL)
    lines = []
    for part in sorted(Path(f"{scratch}/script").glob("part-*")):
        lines += part.read_text(encoding="utf-8").split("\n")[:-1]
    kinds = [line.split(" VALUES")[0] for line in lines if line.startswith("INSERT")]
    assert lines[: -len(kinds)] == table_definitions() and len(kinds) == statements.count()
    assert list(dict.fromkeys(kinds)) == [f"INSERT INTO {t}" for t in ("sources", "categories", "brands", "products")]


def test_numbers_and_texts_as_mysql_literals(spark):
    numbers = [369000.0, 25.27, 0.1 + 0.2, 1e-7, 1.5e22, -0.5, 0.0, 123456789.125, 5e-324, float("nan"), float("inf"), None]
    rows = spark.createDataFrame([(n,) for n in numbers], "v double")
    got = [r[0] for r in rows.select(literal(rows, "v")).collect()]
    assert got[:8] == ["369000", "25.27", "0.30000000000000004", "0.0000001", "15000000000000000000000", "-0.5", "0", "123456789.125"]
    assert float(got[8]) == 5e-324 and got[9:] == ["NULL"] * 3
    text = spark.createDataFrame([("a\\b'c\nd\re\t",)], "v string")
    assert text.select(literal(text, "v")).first()[0] == "'a\\\\b''c\\nd\\re\t'"
