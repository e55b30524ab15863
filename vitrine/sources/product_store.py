"""Append-only store of landed rows that holds one row per key.

Each append is a batch folder, committed as a whole, whose rows lie in one
sub-folder per bucket of keys.  Finding out which keys of a batch are new only
reads the buckets that the batch has keys in, so a small batch doesn't read a
large store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators.dedupe import KEY, unseen_first_rows
from vitrine.session import committed_batches, materialize, write_once
from vitrine.sources.lake import write_parquet

BUCKET = "key_bucket"
#: Buckets of keys; a store must always be used with the number it began with.
BUCKETS = 128


def key_bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def bucket_folders(spark: SparkSession, store: str, buckets: list[int] | None) -> list[str]:
    """The folders of these buckets, or of all, in every committed batch."""
    batches = set(committed_batches(spark, store).values())
    jvm = spark.sparkContext._jvm
    wanted = "*" if buckets is None else f"{{{','.join(map(str, buckets))}}}"
    some = jvm.org.apache.hadoop.fs.Path(f"{store}/*/attempt-*/{BUCKET}={wanted}")
    found = some.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(some)
    folders = sorted(str(status.getPath()) for status in found or [])
    return [folder for folder in folders if folder.rsplit("/", 1)[0] in batches]


def stored_rows(spark: SparkSession, store: str, schema: StructType, buckets: list[int] | None = None) -> DataFrame:
    """The rows of all committed batches, or of the given buckets alone; none if nothing is stored yet."""
    if buckets is None:
        folders = list(committed_batches(spark, store).values())
    else:
        folders = bucket_folders(spark, store, buckets) if buckets else []
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)


def append_unseen(
    batch: DataFrame, store: str, name: str, keys: list[str] = KEY, seq: str = "page_row_id", buckets: int = BUCKETS
) -> int:
    """Append the first row of each key that the store does not hold yet; returns how many.

    `name` tells batches apart: one that is committed already is not looked at
    again, and what an interrupted append left is never read.
    """
    spark = batch.sparkSession
    if name in committed_batches(spark, store):
        return 0
    firsts = materialize(unseen_first_rows(batch, None, keys, seq).withColumn(BUCKET, key_bucket(keys, buckets)))
    touched = sorted(row[BUCKET] for row in firsts.select(BUCKET).distinct().collect())
    new = materialize(unseen_first_rows(firsts, stored_rows(spark, store, batch.schema, touched), keys, seq))
    count = new.count()
    if count:
        write_once(spark, store, name, lambda folder: write_parquet(new, folder, BUCKET))
    return count
