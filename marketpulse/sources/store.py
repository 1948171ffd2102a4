"""Where jobs write their tables, and how they publish them.

Jobs write under the shared folder that the cluster names in
`spark.checkpoint.dir`, so that every executor sees the files and a lost
executor never loses written output. Each run takes a fresh sub-folder, so
runs never overwrite each other.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs need a shared folder for their tables"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point DataFrame.checkpoint() at the shared folder if it is not set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/marketpulse/{job}/{uuid.uuid4().hex}"


def publish_table(df: DataFrame, path: str, partition_by=(), *, mode: str = "overwrite") -> str:
    """Store a table as Parquet for BI tools, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write a table once and return it read back, with the input's columns.

    Reading the written files back means later actions reuse the stored
    result instead of recomputing the plan.
    """
    publish_table(df, path, partition_by)
    return spark.read.parquet(path).select(*df.columns)


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest complete version under `base`, or None; half-written ones don't count."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/version=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(str(x.getPath().getParent()) for x in fs.globStatus(pattern) or [])
    return found[-1] if found else None


def publish_version(spark: SparkSession, df: DataFrame, base: str, partition_by=()) -> DataFrame:
    """Write `df` as a new version under `base` and return it read back.

    Earlier versions stay as they are, so a reader that opened one can finish, and no
    reader finds a missing or mixed table: a version counts once its success marker
    is written.
    """
    name = f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return publish_and_read(spark, df, f"{base}/{name}", partition_by)


def read_latest(spark: SparkSession, base: str) -> DataFrame:
    """The newest complete version under `base`."""
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete version of a table under {base}")
    return spark.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created in the same run.

    Only for folders a job made itself under its own run folder; never for a
    path that came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
