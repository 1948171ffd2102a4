"""Documents packed into chunks, and totals of hashed keys over all chunks.

A chunk is one row that holds some thousand documents. Its keys are reduced to
distinct ones before they are shuffled, so a key that occurs in every document
is sent once for each chunk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.sources.shipping import ship_package
from marketpulse.sources.store import new_run_dir

#: Bytes of documents in a chunk; a larger document makes a chunk of its own.
CHUNK_BYTES = 8 << 20
#: Buckets of keys for each shuffle partition, so that partitions come out even.
BUCKETS_PER_PARTITION = 4


def pack(docs: DataFrame, job: str, size_limit: int = CHUNK_BYTES) -> DataFrame:
    """All rows of `docs` in chunks of about `size_limit` bytes, stored: `chunk`, a unique number, and `rows`.

    The files are bucketed by chunk, so that joins on it never shuffle the documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(pa.Table.from_batches(parts).combine_chunks())
            return pa.RecordBatch.from_pydict({"rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        held, size = [], 0
        for batch in batches:
            at = 0
            while at < len(batch):
                rows = len(batch) - at
                while rows > 1 and batch.slice(at, rows).nbytes > size_limit // 4:
                    rows = (rows + 1) // 2
                part = batch.slice(at, rows)
                if held and size + part.nbytes > size_limit:
                    yield packed(held)
                    held, size = [], 0
                held.append(part)
                size += part.nbytes
                at += rows
        if held:
            yield packed(held)

    spark, name = docs.sparkSession, f"{job}_{uuid.uuid4().hex}"
    ship_package(spark)
    chunks = docs.mapInArrow(run, "rows binary").withColumn("chunk", F.monotonically_increasing_id())
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks.write.bucketBy(count, "chunk").option("path", new_run_dir(spark, job)).saveAsTable(name)
    stored = spark.table(name).select("chunk", "rows")
    spark.sql(f"DROP TABLE {name}")  # only the name: the files stay, and so does what was read of their layout
    return stored


def with_answers(chunks: DataFrame, answers: DataFrame, *columns: str) -> DataFrame:
    """`chunks` with `found`, an array of the rows that `answers` has for each."""
    found = answers.groupBy("chunk").agg(F.collect_list(F.struct(*columns)).alias("found"))
    return chunks.join(found, "chunk", "left").withColumn(
        "found", F.coalesce("found", F.array().cast(found.schema["found"].dataType)))


def unpack(rows: pa.Scalar) -> pa.Table:
    """The documents of one chunk."""
    return pa.ipc.open_stream(rows.as_buffer()).read_all()


def buckets(docs: DataFrame) -> int:
    return BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_edges(keys: np.ndarray, count: int) -> np.ndarray:
    """Where each of `count` equal ranges of hashes starts and ends in sorted keys."""
    limits = (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])
