"""Endpoint profile maintained continuously as capture exports arrive.

A streaming aggregation keeps, per URL template, the record count, the total
body length and the method, status and type of the lowest capture id in the
state store; after every micro-batch the complete profile is written as a new
snapshot, and the latest snapshot is the current profile.  Nothing expires, so
late records count like the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.urls import url_template
from vitrine.operators.captures import endpoint_aggregates, endpoint_summary
from vitrine.session import committed_batches, write_once

def publish_profile(agg: DataFrame, batch_id: int, result_path: str) -> None:
    """Write the complete profile after one micro-batch as its own snapshot folder."""
    write_once(agg.sparkSession, result_path, f"batch-{batch_id}", endpoint_summary(agg).write.parquet)


def latest_profile(spark: SparkSession, result_path: str) -> DataFrame:
    """The committed profile snapshot of the latest micro-batch."""
    batches = committed_batches(spark, result_path)
    return spark.read.parquet(batches[max(batches, key=lambda name: int(name.removeprefix("batch-")))])


def run_endpoint_profile(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    result_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold every capture file not yet seen into the profile, then stop; returns the result table.

    By default each run folds everything that has landed in one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = (
        reader.parquet(landing_dir)
        .select(
            url_template("url").alias("template"),
            "capture_id",
            F.coalesce(F.length("response_body"), F.lit(0)).alias("body_len"),
            "method",
            "status",
            "content_type",
        )
    )
    agg = rows.groupBy("template").agg(*endpoint_aggregates())
    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: publish_profile(df, bid, result_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_profile(spark, result_path)
