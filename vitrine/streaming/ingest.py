"""Resumable product ingest as a Structured Streaming query.

Landed row files are read as a stream; each micro-batch appends the first row
of every (shop, product_id) key that the product store does not hold yet.
Batches are stored under their number: one replayed after a crash finds itself
committed and adds nothing.  Progress lives in the checkpoint location, so a
restarted query resumes where it stopped.  Keys never expire: they are looked up
in the store, not in watermark state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.sources.product_store import append_unseen, stored_rows


def run_catalog_ingest(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    store_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landed file not yet ingested, then stop; returns the store content.

    Files are taken oldest first.  Rows of one key must land in sequence order
    across files taken in different micro-batches, so by default each run takes
    everything that has landed in one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, number: append_unseen(df, store_path, f"batch-{number}"))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_rows(spark, store_path, schema)
