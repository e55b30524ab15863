"""Telling rows of a table apart by content, so that verdicts find their rows again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import stored

#: The _id of rows without a doc_id.
NO_ID = -(2**63)
#: The columns that `row_keys` makes.
ROW_KEYS = ["_id", "_text_hash"]
#: Bits that tell whether a key may be in a set; the rows of all other keys stay where they are.
MARKS = 1 << 26


def row_keys(docs: DataFrame) -> list[Column]:
    """Two never-null columns, _id and _text_hash, equal only for rows that repeat each other's id and text."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"),
        F.xxhash64(F.col("text").cast("string")).alias("_text_hash"),
    ]


def marked(rows: DataFrame, among: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with a column `marked`: true where the keys are `among` those given, and for few others.

    No row moves.  Sent to the tasks is one bit per hash of a key, MARKS at most, however many keys there are.
    """
    cell = F.pmod(F.xxhash64(*keys), F.lit(MARKS))
    part, place = F.bitmap_bucket_number(cell).alias("part"), F.bitmap_bit_position(cell)
    marks = among.groupBy(part).agg(F.bitmap_construct_agg(place).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.select("*", part).join(F.broadcast(marks), "part", "left")
    return found.select(*rows.columns, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)).alias("marked"))


def without_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of `docs`, columns as they are, whose keys are not among the rejected.

    Only rows that may be rejected are moved to find out.
    """
    keys = stored(rejected.select(*ROW_KEYS).distinct().withColumn("rejected", F.lit(True)), "rejected")
    rows = marked(docs.select(F.struct("*").alias("row"), *row_keys(docs)), keys, ROW_KEYS)
    # Not an anti join, which Spark would move before the marks and deal out all rows for.
    doubtful = rows.where("marked").join(keys, ROW_KEYS, "left").where("rejected is null")
    return rows.where("not marked").select("row").union(doubtful.select("row")).select("row.*")
