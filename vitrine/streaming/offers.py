"""The newest price and stock of every product, kept up to date as rows stream in.

Offers lie in buckets of products.  A micro-batch reads the buckets it has
products in, and writes them anew with its newer offers; the last written copy
of a bucket is the current one.  What a batch doesn't touch isn't read or
written, a replayed batch finds itself committed, and offers never expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.numbers import lenient_number
from vitrine.operators.dedupe import KEY, scraped_time
from vitrine.session import committed_batches, materialize, write_once
from vitrine.sources.lake import write_parquet
from vitrine.sources.product_store import BUCKET, BUCKETS, bucket_folders, key_bucket

OFFER = "shop string, product_id string, page_row_id long, crawl_time timestamp, price long, market_price long, stock_quantity long"


def newest_offers(offers: DataFrame) -> DataFrame:
    """Per shop and product the offer with the latest crawl time, of several the last landed."""
    order = ["crawl_time", "page_row_id"]
    rest = [c for c in offers.columns if c not in (*KEY, *order)]
    newest = offers.groupBy(*KEY).agg(F.max(F.struct(*order, *rest)).alias("offer"))
    return newest.select(*KEY, "offer.*").select(*offers.columns)


def landed_offers(pages: DataFrame) -> DataFrame:
    """The offer of every landed row; crawl time is the landing time where the crawl's own has no offset."""
    return pages.select(
        *KEY,
        "page_row_id",
        F.coalesce(scraped_time("scraped_at"), F.col("fetched_at")).alias("crawl_time"),
        *[lenient_number(c).alias(c) for c in ("price", "market_price", "stock_quantity")],
    )


def current_offers(spark: SparkSession, store: str, buckets: list[int] | None = None) -> DataFrame:
    """The current offers, or those of the given buckets alone."""
    folders: dict[str, tuple[int, str]] = {}
    for folder in bucket_folders(spark, store, buckets):
        batch, _, bucket = folder.rsplit("/", 3)[1:]
        folders[bucket] = max(folders.get(bucket, (-1, "")), (int(batch.removeprefix("batch-")), folder))
    if not folders:
        return spark.createDataFrame([], OFFER)
    return spark.read.schema(OFFER).parquet(*(folder for _, folder in folders.values()))


def merge_offers(pages: DataFrame, store: str, number: int, buckets: int = BUCKETS) -> None:
    """Bring the stored offers up to date with one micro-batch of landed rows."""
    spark, name = pages.sparkSession, f"batch-{number}"
    if name in committed_batches(spark, store):
        return
    new = materialize(newest_offers(landed_offers(pages)).withColumn(BUCKET, key_bucket(KEY, buckets)))
    touched = [row[BUCKET] for row in new.select(BUCKET).distinct().collect()]
    if touched:
        merged = newest_offers(current_offers(spark, store, touched).unionByName(new.drop(BUCKET)))
        merged = merged.withColumn(BUCKET, key_bucket(KEY, buckets))
        write_once(spark, store, name, lambda folder: write_parquet(merged, folder, BUCKET))


def run_current_offers(
    spark: SparkSession, landing_dir: str, schema: StructType, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in every landed file not seen yet, then stop; returns the current offers."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(lambda df, number: merge_offers(df, store, number))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_offers(spark, store)
