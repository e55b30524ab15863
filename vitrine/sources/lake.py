"""Lake sinks and catalog registration: Parquet tables, keyed copies, managed and external tables.

Sinks write into new folders and refuse existing ones: a refresh writes a
complete new snapshot next to the old one instead of deleting it, and catalog
names are moved to the new snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import run_dir


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a Parquet table into a new folder, optionally one sub-folder per value of `partition_by`.

    Rows of one value are brought together first, large values over several
    tasks, so the number of files follows the data and not tasks times values.
    """
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).option("compression", "zstd").parquet(path)
    else:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def replace_tables(
    spark: SparkSession, database: str, tables: dict[str, DataFrame], root: str, partition_by: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """Replace the content of catalog tables that are always read as a whole; returns the new content.

    Every table is written as a complete snapshot in a new folder below `root`.
    Once all are written, each name in `database` (a view of its newest
    snapshot) is moved, so a failed refresh leaves all names as they were and
    running queries keep the snapshot they began with.  `partition_by` maps a
    table to its partition column, which must hold numbers.
    """
    run = uuid.uuid4().hex
    for name, df in tables.items():
        write_parquet(df, f"{root}/{name}/{run}", (partition_by or {}).get(name))
    ensure_database(spark, database)
    for name, df in tables.items():
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{root}/{name}/{run}`")
    return {name: spark.table(f"`{database}`.`{name}`") for name in tables}


def upsert_keyed(current: DataFrame | None, updates: DataFrame, keys: list[str], out_path: str) -> None:
    """Write a new snapshot of a keyed table: rows of `updates` replace rows with the same key.

    `updates` must hold one row per key.  The snapshot goes to `out_path`,
    never over the folder `current` was read from.
    """
    merged = updates
    if current is not None:
        kept = current.join(updates.select(*keys), on=keys, how="left_anti")
        merged = kept.unionByName(updates, allowMissingColumns=True)
    merged.write.mode("errorifexists").option("compression", "zstd").parquet(out_path)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row (an empty result means the key is unique)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the catalog database if missing, with its managed tables under `location`."""
    where = location or f"{run_dir(spark, 'catalog')}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")


def publish_partitioned(
    spark: SparkSession, df: DataFrame, database: str, table: str, partition_by: str
) -> DataFrame:
    """Insert into a managed table partitioned by `partition_by`, replacing only the partitions present.

    Partitions of other values already in the table are kept (dynamic
    partition overwrite), so rerunning with the same data is idempotent.
    Returns the table's partition listing after the write.
    """
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    cols = [c for c in df.columns if c != partition_by] + [partition_by]
    ordered = df.select(*cols)
    if not spark.catalog.tableExists(table, database):
        ordered.limit(0).write.partitionBy(partition_by).format("parquet").saveAsTable(name)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ordered.write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.sql(f"SHOW PARTITIONS {name}")


def register_external(
    spark: SparkSession, database: str, tables: dict[str, tuple[str, str | None]]
) -> dict[str, DataFrame]:
    """(Re)register Parquet folders as external tables and discover their partitions.

    `tables` maps a table name to (path, partition column or None).  Returns the
    partition listing of each partitioned table.
    """
    ensure_database(spark, database)
    listings = {}
    for table, (path, partition) in tables.items():
        name = f"`{database}`.`{table}`"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
        if partition:
            spark.sql(f"MSCK REPAIR TABLE {name}")
            listings[table] = spark.sql(f"SHOW PARTITIONS {name}")
    return listings


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, total_rows) for each table; one global count per table, unioned."""
    parts = [df.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(n).alias("table_name"), "total_rows") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
