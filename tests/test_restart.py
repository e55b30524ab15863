"""Writes that were interrupted, then run again."""

from __future__ import annotations

from vitrine.operators.graph import connected_components
from vitrine.plans.catalogue_jobs import ingest
from vitrine.session import committed_batches
from vitrine.sources.product_store import append_unseen, stored_rows

SCHEMA = "page_row_id long, shop string, product_id string"


def rows(spark, *ids):
    return spark.createDataFrame([(i, "shop_a", str(i % 100)) for i in ids], SCHEMA)


def test_half_written_batch_is_not_read_or_repeated(spark, scratch):
    store = scratch + "/store"
    # What a stopped task leaves: data files without the mark of a committed write.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    rows(spark, 1, 2, 3).write.parquet(f"{store}/batch-0/attempt-0")
    spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert not committed_batches(spark, store)
    for _ in range(2):
        append_unseen(rows(spark, 1, 2, 3, 101), store, "batch-0")
        append_unseen(rows(spark, 3, 4), store, "batch-1")
        assert sorted(r.page_row_id for r in stored_rows(spark, store, rows(spark, 1).schema).collect()) == [1, 2, 3, 4]


def test_empty_store_folder_is_an_empty_store(spark, scratch):
    assert ingest(rows(spark, 1, 2), scratch) == 2
    assert ingest(rows(spark, 1, 2), scratch) == 0


def test_long_chain_is_one_component(spark):
    found = connected_components(spark.range(600).selectExpr("id", "id + 1"))
    assert found.count() == 601 and found.where("component != 0").count() == 0


def test_small_batch_reads_only_its_own_buckets(spark, scratch):
    ingest(rows(spark, *range(100)), scratch)
    few = stored_rows(spark, scratch, rows(spark, 1).schema, [3, 5, 7])
    read = {f.split("key_bucket=")[1].split("/")[0] for f in few.inputFiles()}
    assert read and read <= {"3", "5", "7"}
    assert stored_rows(spark, scratch, rows(spark, 1).schema).count() == 100
