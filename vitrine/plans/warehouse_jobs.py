"""Warehouse jobs: load the star, export the lake, publish catalog tables, legacy layouts, search.

Each job takes a Spark session and the folder of landed tables; jobs that
write take an optional output folder (default: a new folder under the
session's output root).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import cleaning as C
from vitrine.operators import warehouse as W
from vitrine.plans.sql_text import folded, strip
from vitrine.session import materialize, read_table, run_dir, stored
from vitrine.sources import lake
from vitrine.sources.mysql_script import insert_statements, write_script
from vitrine.sources.text_files import write_flat_tsv

FLAT = "warehouse_products"
DATABASE = "vitrine"
#: Catalog databases whose tables a rerun replaces.
WAREHOUSE = "vitrine_warehouse"
DIMENSIONS = "vitrine_dimensions"
LEGACY = "vitrine_legacy"
MERGED = "vitrine_merged"


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLAT)


def write_star(star: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Write the star as Parquet (fact partitioned by category_id) in new folders below `out`."""
    paths = {}
    for table, df in star.items():
        paths[table] = f"{out}/{table}"
        lake.write_parquet(df, paths[table], partition_by="category_id" if table == "products" else None)
    return paths


def load_warehouse(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, database: str = WAREHOUSE
) -> DataFrame:
    """Stage the clean catalogue and fully refresh the star: dimensions with new ids, then the fact.

    The tables sources, categories, brands and products of `database` are replaced.
    """
    out = out_dir or run_dir(spark, "load_warehouse")
    staged = stored(C.staging_defaults(_flat(spark, tables_dir)), "staged-products")
    dims = {t: materialize(d) for t, d in W.build_dimensions(staged).items()}
    star = {**dims, "products": W.build_fact(staged, dims)}
    return lake.replace_tables(spark, database, star, out, {"products": "category_id"})["products"]


def load_merged_names(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, database: str = MERGED
) -> DataFrame:
    """Load the star with names that differ only in case or accents merged into one.

    The tables sources, categories, brands and products of `database` are
    replaced.  Returns each merged name with its spellings and fact rows.
    """
    out = out_dir or run_dir(spark, "load_merged_names")
    staged = stored(C.staging_defaults(_flat(spark, tables_dir).drop("source_id", "category_id", "brand_id")), "staged-products")
    names = {table: stored(df, f"merged-{table}") for table, df in W.merged_names(staged).items()}
    star = {table: df.select("id", F.col("name").alias(W.DIMENSIONS[table][1]), "spellings").distinct() for table, df in names.items()}
    loaded = lake.replace_tables(
        spark, database, {**star, "products": W.build_fact(staged, names)}, out, {"products": "category_id"}
    )
    parts = []
    for table, (id_col, name_col) in W.DIMENSIONS.items():
        used = loaded["products"].groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("products"))
        parts.append(
            loaded[table].join(used, "id", "left").select(
                F.lit(table).alias("dimension"), F.col(name_col).alias("name"), "id", "spellings", F.coalesce("products", F.lit(0)).cast("long").alias("products")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _merged_sql(table: str, name: str) -> str:
    return f"""
SELECT '{table}' AS dimension, arg_min(name, (-n, name)) AS name, count(*) AS spellings, sum(n)::BIGINT AS products
FROM (SELECT {name} AS name, count(*) AS n FROM staged GROUP BY 1) GROUP BY {folded('name')}"""


_STAGED_NAMES = ", ".join(f"""{strip(f"coalesce({c}, 'Unknown')")} AS {c}""" for _, c in W.DIMENSIONS.values())
#: The merged names without their ids, which are free.
MERGED_NAMES_SQL = f"""
WITH staged AS (
  SELECT * FROM (SELECT {_STAGED_NAMES} FROM warehouse_products)
  WHERE source_name <> '' AND category_name <> '' AND brand_name <> '')
{' UNION ALL '.join(_merged_sql(table, name) for table, (_, name) in W.DIMENSIONS.items())}
"""


def mysql_script(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the star schema as a MySQL script that recreates and fills its four tables.

    Returns one statement per table row.
    """
    out = out_dir or run_dir(spark, "mysql_script")
    statements = stored(insert_statements(W.split_star(_flat(spark, tables_dir))), "insert-statements")
    write_script(statements, f"{out}/script")
    return statements.drop("place")


def _value_sql(column: str) -> str:
    if column in ("name", "scraped_at"):
        text = column
        for plain, escaped in ((r"'\'", r"'\\'"), ("chr(39)", "chr(39) || chr(39)"), ("chr(10)", r"'\n'"), ("chr(13)", r"'\r'")):
            text = f"replace({text}, {plain}, {escaped})"
        return f"coalesce(chr(39) || {text} || chr(39), 'NULL')"
    return f"coalesce(CASE WHEN isfinite({column}::DOUBLE) THEN regexp_replace({column}::VARCHAR, '[.]0$', '') END, 'NULL')"


def _inserts_sql(table: str, columns: list[str], rows: str) -> str:
    values = " || ', ' || ".join(_value_sql(c) for c in columns)
    return f"SELECT '{table}' AS table_name, id, 'INSERT INTO {table} VALUES (' || {values} || ');' AS statement FROM {rows}"


MYSQL_SCRIPT_SQL = " UNION ALL ".join(
    [_inserts_sql("products", W.FACT_COLUMNS, "warehouse_products")]
    + [
        _inserts_sql(table, ["id", "name"], f"(SELECT {id_col} AS id, min({name_col}) AS name FROM warehouse_products GROUP BY 1)")
        for table, (id_col, name_col) in W.DIMENSIONS.items()
    ]
)


def build_dimensions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, database: str = DIMENSIONS
) -> DataFrame:
    """Replace the three dimension tables of `database` with the distinct names and new surrogate ids."""
    out = out_dir or run_dir(spark, "build_dimensions")
    staged = _flat(spark, tables_dir).select("source_name", "category_name", "brand_name")
    dims = lake.replace_tables(spark, database, W.build_dimensions(staged), out)
    sources, categories, brands = (
        dims[table].select(F.lit(table).alias("dimension"), F.col(name_col).alias("name"), "id")
        for table, (_, name_col) in W.DIMENSIONS.items()
    )
    return sources.unionByName(categories).unionByName(brands)


def export_lake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the star into the 17-column product table and publish it to the lake.

    Writes the star and the flat table as Parquet (fact and flat partitioned by
    category_id) and the flat table as headerless tab text, registers external
    tables with their partitions and prints the row count of every table.
    """
    out = out_dir or run_dir(spark, "export_lake")
    star = W.split_star(_flat(spark, tables_dir))
    paths = write_star(star, f"{out}/star")
    written = {t: spark.read.parquet(p) for t, p in paths.items()}
    flat = stored(W.flatten_star(written["products"], written), "flat-products")
    lake.write_parquet(flat, f"{out}/flat_products", partition_by="category_id")
    write_flat_tsv(flat, f"{out}/flat_products_tsv")
    tables = {t: (p, "category_id" if t == "products" else None) for t, p in paths.items()}
    tables["flat_products"] = (f"{out}/flat_products", "category_id")
    lake.register_external(spark, DATABASE, tables)
    counts = lake.table_counts({t: spark.table(f"{DATABASE}.{t}") for t in tables})
    for row in counts.collect():
        print(f"{row['table_name']}: {row['total_rows']} rows")
    return flat


EXPORT_LAKE_SQL = f"SELECT {', '.join(W.FLAT_17)} FROM warehouse_products"

PUBLISH_COLUMNS = [
    "id", "name", "source_name", "category_name", "brand_name", "price", "sold_count", "stock_quantity", "category_id",
]


def publish_tables(spark: SparkSession, tables_dir: str, table: str = "published_products") -> DataFrame:
    """Publish the flat table as a managed table partitioned by category_id.

    Only the partitions present in the new data are replaced; the partition
    listing is printed.  Returns the table's content.
    """
    new = _flat(spark, tables_dir).select(*PUBLISH_COLUMNS)
    lake.ensure_database(spark, DATABASE, f"{run_dir(spark, 'catalog')}/{DATABASE}.db")
    listing = lake.publish_partitioned(spark, new, DATABASE, table, "category_id")
    print(f"{DATABASE}.{table}: {listing.count()} partitions")
    return spark.table(f"{DATABASE}.{table}").select(*PUBLISH_COLUMNS)


PUBLISH_TABLES_SQL = f"SELECT {', '.join(PUBLISH_COLUMNS)} FROM warehouse_products"


def legacy_flat_layouts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, database: str = LEGACY
) -> DataFrame:
    """Replace the older 8-column flat table and the 11-column one beside it; return the 8 columns."""
    out = out_dir or run_dir(spark, "legacy_flat_layouts")
    star = W.split_star(_flat(spark, tables_dir))
    wide = stored(W.flatten_star(star["products"], star, layout=11), "flat-products")
    return lake.replace_tables(spark, database, {"flat_11": wide, "flat_8": wide.select(*W.FLAT_8)}, out)["flat_8"]


LEGACY_FLAT_LAYOUTS_SQL = f"SELECT {', '.join(W.FLAT_8)} FROM warehouse_products"


def search_table(spark: SparkSession, tables_dir: str, column: str = "brand_name", term: str = "lu") -> DataFrame:
    """Case-insensitive literal substring search over one column of the product table."""
    found = W.search_table(_flat(spark, tables_dir), column, term)
    return found.select("id", "name", "brand_name", "category_name")


SEARCH_TABLE_SQL = """
SELECT id, name, brand_name, category_name FROM warehouse_products
WHERE contains(lower(CAST(brand_name AS VARCHAR)), 'lu')
"""
