"""The language of documents by their nearest centroid.

A text becomes a vector of hashed three-byte sequences, weighted by TF-IDF and
scaled to length one. The vectors of each language's labelled texts are clustered
around a few centroids, and a text gets the language of the centroid with the
largest cosine. A text further from its centroid than nearly all labelled texts
of that language are from theirs is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.documents import read_documents, remainder_of_id
from marketpulse.llm.words import text_blocks
from marketpulse.sources.shipping import ship_package

#: Length of the vectors.
DIMENSIONS = 4096
#: Labelled texts of each language to which centroids are fitted: a sample if there are more.
FITTED_TEXTS = 2000
CENTROIDS = 4
ROUNDS = 10
#: Part of a language's fitted texts that lies within the distance that is accepted.
ACCEPTED = 0.995
UNDETERMINED = "und"
#: Texts whose vectors are in memory at once.
ROWS = 256

#: Bytes with A to Z in lower case, white space as a space, and other ASCII characters as 0.
_SIMPLE = np.arange(256, dtype=np.uint32)
_SIMPLE[:128] = [ord(c.lower()) if c.isalpha() else 32 * c.isspace() for c in map(chr, range(128))]


def sequence_counts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """How often each hashed three-byte sequence of letters and spaces occurs in every row of a block."""
    low = _SIMPLE[data]
    hashes = np.zeros(len(data), np.uint32)
    hashes[:-2] = low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA77) + low[2:] * np.uint32(0xC2B2AE3D)
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
    used = low > 0
    used[:-2] &= used[1:-1] & used[2:]
    counts = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        if end - start > 2:
            counts[row] = np.bincount(hashes[start:end - 2][used[start:end - 2]], minlength=DIMENSIONS)
    return counts


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without any sequence gives zeros."""
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def row_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, sequence counts) for at most ROWS texts at a time."""
    for start in range(0, len(texts), ROWS):
        for first, offsets, data in text_blocks(texts.slice(start, ROWS)):
            yield start + first, sequence_counts(offsets, data)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF weight of each dimension, from all rows of `texts` (one column)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found = 0, np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for _, counts in row_blocks(batch.column(0)):
                rows += len(counts)
                found += (counts > 0).sum(axis=0)
        kept = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"dimension": np.append(kept, -1), "texts": np.append(found[kept], rows)})

    totals = dict(texts.mapInArrow(count, "dimension long, texts long").groupBy("dimension").sum("texts").collect())
    found = np.array([totals.get(i, 0) for i in range(DIMENSIONS)], np.float32)
    return np.log((1 + totals.get(-1, 0)) / (1 + found)).astype(np.float32) + 1


def cluster(points: np.ndarray, centroids: int = CENTROIDS, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Centroids of length one, and the smallest cosine that is accepted."""
    centers = points[np.linspace(0, len(points) - 1, min(centroids, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = (points @ centers.T).argmax(axis=1)
        sums = np.stack([points[nearest == i].sum(axis=0) for i in range(len(centers))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centers)
    return centers.astype(np.float32), float(np.quantile((points @ centers.T).max(axis=1), 1 - ACCEPTED))


def fit(labelled: DataFrame) -> dict:
    """Centroids of all languages in `labelled`, which has the columns text and lang.

    IDF weights come from all its rows. Centroids are fitted to at most
    FITTED_TEXTS different texts of each language or so, picked by their hash, and
    only the vectors of these meet in one task. Copies change neither the number of
    texts nor their choice.
    """
    ship_package(labelled.sparkSession)
    idf = inverse_frequencies(labelled.select("text"))
    totals = dict(labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect())
    if not totals:
        return {"idf": idf, "langs": [], "centers": np.zeros((0, DIMENSIONS), np.float32), "least": np.zeros(0)}
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, 1e6 * FITTED_TEXTS / n)])
    sample = labelled.select("lang", "text").filter(draw < F.element_at(share, F.col("lang"))).distinct()

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in row_blocks(batch.column(1)):
                own = [point.tobytes() for point in vectors(counts, idf).astype("<f4")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(own)), pa.array(own, pa.binary())], ["lang", "point"])

    def cluster_language(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, as a repeated task has to give the same centroids.
        centers, least = cluster(np.frombuffer(b"".join(sorted(rows["point"])), "<f4").reshape(-1, DIMENSIONS))
        return pd.DataFrame({"lang": key[0], "center": list(centers), "least": least})

    rows = sample.mapInArrow(points, "lang string, point binary").groupBy("lang").applyInPandas(
        cluster_language, "lang string, center array<float>, least double").orderBy("lang").collect()
    return {
        "idf": idf, "langs": [r["lang"] for r in rows], "least": np.array([r["least"] for r in rows]),
        "centers": np.array([r["center"] for r in rows], np.float32).reshape(-1, DIMENSIONS),
    }


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every row of `docs`.

    score is the cosine with the nearest centroid. A text that is NULL or has no
    letter, and every text if no language was learned, is undetermined with score
    0. Repeated rows stay; of equally near centroids the first language counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own["langs"], UNDETERMINED], object)
        for batch in batches:
            texts, letters = batch.column(1), batch.column(2)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if len(names) > 1:
                for first, counts in row_blocks(texts):
                    cosines = vectors(counts, own["idf"]) @ own["centers"].T
                    best[first:first + len(counts)] = cosines.argmax(axis=1)
                    score[first:first + len(counts)] = cosines.max(axis=1)
            blank = ~letters.to_numpy(zero_copy_only=False)
            best[blank], score[blank] = len(names) - 1, 0
            far = score < np.append(own["least"], 2)[best]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score.clip(0, 1)), pa.array(far)],
                ["doc_id", "lang_pred", "score", "rejected"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, folder)
    held_out = remainder_of_id("doc_id", 4) == 2
    model = fit(docs.filter(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang"))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
