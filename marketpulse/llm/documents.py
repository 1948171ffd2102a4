"""Reading the documents table, and staging tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.sources.shipping import ship_package
from marketpulse.sources.store import new_run_dir, publish_and_read


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """`df` written once to a fresh folder that all executors share, and read back."""
    return publish_and_read(df.sparkSession, df, new_run_dir(df.sparkSession, job))


def computed(df: DataFrame) -> DataFrame:
    """`df` with its columns worked out once, before any later filter.

    Spark moves filters below the projections that they depend on, and then works out
    an array anew wherever the condition uses it. It leaves filters above a projection
    that isn't deterministic.
    """
    return df.withColumn("_number", F.monotonically_increasing_id()).filter("_number >= 0").drop("_number")


def own_columns(docs: DataFrame) -> list[Column]:
    """All columns of `docs`, whatever characters their names have."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]


def remainder_of_id(doc_id: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo `divisor`: a split that never changes."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """`df` with each Arrow batch replaced by what `step` makes of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield step(batch)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)
