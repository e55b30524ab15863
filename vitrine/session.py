"""Session-level helpers: where jobs write and how they read the landed tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.vitrine.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The setting is read from the session.  Only a local session without one
    gets a fresh private folder, because a machine-local folder is useless to
    executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="vitrine-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Base folder for job outputs: `spark.vitrine.outputDir`, else under the checkpoint folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if base:
        return base.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/vitrine-output"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job; never reused, so reruns never clash."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, checked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp))


def committed_batches(spark: SparkSession, root: str) -> dict[str, str]:
    """Batch name to the folder of its committed attempt, for the batches written below `root`.

    Folders that an interrupted write left without a commit mark are not listed.
    """
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{root}/*/attempt-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    folders = sorted(str(status.getPath().getParent()) for status in found or [])
    return {folder.split("/")[-2]: folder for folder in reversed(folders)}


def write_once(spark: SparkSession, root: str, batch: str, write) -> bool:
    """Run `write(folder)` for a batch unless it is committed already; returns whether it wrote.

    Every attempt gets a folder of its own, so what an interrupted one left is
    neither read nor added to.
    """
    if batch in committed_batches(spark, root):
        return False
    write(f"{root}/{batch}/attempt-{uuid.uuid4().hex}")
    return True


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once into the checkpoint folder and cut its lineage.

    Used where one result feeds several sinks, so the upstream plan is not
    recomputed per sink and a lost executor does not replay the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once as Parquet in a new shared folder and read it back.

    Cuts the lineage like `materialize`, for large tables: columns are
    compressed and later readers scan only those they use.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
