"""Delimited-text and JSON sources and sinks.

Readers always take an explicit schema: inferring one means an extra pass over
the data and types that drift between files.  Writers produce part files
(one per task), never a single file funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Column order of the flat product table when written as headerless tab text.
FLAT_COLUMNS = [
    ("id", LongType()),
    ("name", StringType()),
    ("source_id", LongType()),
    ("brand_id", LongType()),
    ("source_name", StringType()),
    ("category_name", StringType()),
    ("brand_name", StringType()),
    ("num_images", LongType()),
    ("price", DoubleType()),
    ("market_price", DoubleType()),
    ("discount_amount", DoubleType()),
    ("discount_percent", DoubleType()),
    ("has_discount", IntegerType()),
    ("sold_count", LongType()),
    ("stock_quantity", LongType()),
    ("scraped_at", StringType()),
    ("category_id", LongType()),
]
FLAT_SCHEMA = StructType([StructField(n, t, True) for n, t in FLAT_COLUMNS])

# Read-side null marker that never occurs in data: unquoted empty fields read as null,
# quoted empty fields ("") read as ''.
_NULL_MARKER = "\u0001null\u0001"

# Line breaks and the control characters that stand for them in delimited text,
# so that every row is one line and files can be split between tasks.
_BREAKS, _MARKS = "\n\r", "\u001e\u001d"


def _translated(df: DataFrame, old: str, new: str) -> DataFrame:
    """The rows with characters of all text columns replaced one by one."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*(F.translate(F.col(c), old, new).alias(c) if c in texts else F.col(c) for c in df.columns))


def write_report(
    df: DataFrame,
    path: str,
    header: bool,
    sep: str = ",",
    partition_by: str | None = None,
) -> None:
    """Write a report as delimited text into a new folder (an existing one is refused, never replaced).

    Fields holding the separator or quotes are quoted, and line breaks are
    marked, so the text reads back unchanged with `read_report`.  `partition_by` writes one sub-folder per value.
    """
    writer = _translated(df, _BREAKS, _MARKS).write.mode("errorifexists").option("header", header).option("sep", sep)
    writer = writer.option("escape", '"').option("ignoreLeadingWhiteSpace", False)
    writer = writer.option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_report(
    spark: SparkSession,
    path: str,
    names: list[str],
    types: dict[str, str] | None = None,
    sep: str = ",",
    dir_column: str | None = None,
) -> DataFrame:
    """Read a report folder back into typed rows.

    Fields are named by position; lines whose first field is empty or equal to
    the first name (a header) are dropped; measures in `types` are cast with
    `try_cast`, so an unparsable value becomes null.  Files in sub-folders are
    read too, and `dir_column` exposes the name of the folder holding each file.
    """
    schema = StructType([StructField(n, StringType(), True) for n in names])
    raw = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    first = names[0]
    rows = raw.where(F.col(first).isNotNull() & (F.col(first) != first))
    cols = [F.col(n).try_cast(types[n]).alias(n) if types and n in types else F.col(n) for n in names]
    if dir_column:
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        cols.append(F.regexp_replace(folder, r"^[^=]*=", "").alias(dir_column))
    return _translated(rows.select(*cols), _MARKS, _BREAKS)


def write_flat_tsv(flat: DataFrame, path: str) -> None:
    """Write the flat product table as headerless tab text in its fixed 17-column order, line breaks marked."""
    writer = _translated(flat.select(*[n for n, _ in FLAT_COLUMNS]), _BREAKS, _MARKS).write.mode("errorifexists").option("sep", "\t")
    writer = writer.option("header", False).option("ignoreLeadingWhiteSpace", False)
    writer.option("ignoreTrailingWhiteSpace", False).csv(path)


def read_flat_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless 17-column tab text; a bad number or a missing field becomes null.

    A quoted empty field reads as '', an unquoted one as null; marked line
    breaks are restored.
    """
    rows = (
        spark.read.schema(FLAT_SCHEMA)
        .option("nullValue", _NULL_MARKER)
        .option("sep", "\t")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return _translated(rows, _MARKS, _BREAKS)


def write_csv(df: DataFrame, path: str, bom: bool = False, compression: str = "none") -> None:
    """Write CSV with a header, quoting with doubled quotes, UTF-8.

    With `bom`, each part file starts with a UTF-8 byte-order mark, which is
    what spreadsheet tools expect; the mark is added to the first header field.
    """
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, "﻿" + first)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("compression", compression)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType, keep_empty: bool = True) -> DataFrame:
    """Read UTF-8 CSV with a header, doubled-quote escaping and multi-line fields.

    A byte-order mark at the start of a file is never part of the data: the
    header line it prefixes is skipped.  With `keep_empty`, a quoted empty
    field reads as '' and only an unquoted empty field as null, so text
    written by `write_csv` reads back unchanged.
    """
    reader = spark.read
    if keep_empty:
        reader = reader.option("nullValue", _NULL_MARKER)
    return (
        reader.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_jsonl(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write JSON lines into a new folder, one record per line, nulls omitted."""
    df.write.mode("errorifexists").option("compression", compression).json(path)


def read_jsonl(spark: SparkSession, paths, schema: StructType) -> DataFrame:
    """Read JSON-lines files with a fixed schema.

    Blank and malformed lines are skipped and missing paths are ignored; the
    name of the file each row came from is kept as `file_name`.
    """
    paths = _existing(spark, [paths] if isinstance(paths, str) else list(paths))
    if not paths:
        empty = StructType([*schema.fields, StructField("file_name", StringType(), True)])
        return spark.createDataFrame([], empty)
    return (
        spark.read.schema(schema)
        .option("mode", "DROPMALFORMED")
        .option("ignoreMissingFiles", True)
        .json(paths)
        .withColumn("file_name", F.col("_metadata.file_name"))
    )


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each hold one JSON array of records; each element is a row."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    """Keep the paths (or glob patterns) that match at least one file, checked through Hadoop."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    kept = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        matches = fs.globStatus(hp)
        if matches is not None and len(matches) > 0:
            kept.append(p)
    return kept
