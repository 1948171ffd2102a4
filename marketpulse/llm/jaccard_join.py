"""Groups of near-duplicate documents: a join on the Jaccard similarity of word shingles.

Small and large sets are joined in two ways. Two small sets are similar if they share
a subset of a size that follows from theirs, so each lists its subsets and equal ones
meet. Large sets meet in inverted lists: similar sets share one of their rarest
shingles, so only those are listed. The boundary between small and large is where the
estimated cost of both together is least.

A large set goes to its longest list, where all sets are compared at once, and visits
other lists only if a set that it could be similar to is at home there. Very long
lists are compared in blocks. No pair of documents is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.chunks import bucket_edges, buckets, pack, unpack, with_answers
from marketpulse.llm.components import components
from marketpulse.llm.documents import read_documents, staged
from marketpulse.llm.words import run_hashes, text_blocks, word_hashes
from marketpulse.sources.shipping import ship_package

SHINGLE_WORDS = 5
#: Similar sets have at least this percentage of their union in common.
SIMILAR = 80
#: Largest set whose subsets are ever listed.
SMALL = 16
#: Sets of a list that are compared at once.
BLOCK_SETS = 1000
#: Shingles that are compared at once.
BLOCK_SHINGLES = 4096


def shingle_sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; one of all words if there are fewer than a shingle has."""
    found = []
    for part in texts.chunks:
        for _, offsets, data in text_blocks(part):
            hashes, _, _, per_row = word_hashes(offsets, data)
            runs, counts = run_hashes(hashes, per_row, SHINGLE_WORDS)
            found += [np.unique(x) for x in np.split(runs, np.cumsum(counts)[:-1])]
    return found


def common_needed(one: int, other: int) -> int:
    """Elements that two sets of these sizes have in common at least if they are similar."""
    return -(-SIMILAR * (one + other) // (100 + SIMILAR))


def partner_sizes(size: int) -> range:
    return range(-(-SIMILAR * size // 100), 100 * size // SIMILAR + 1)


def boundary(sizes: dict[int, int]) -> int:
    """The largest size that counts as small, from how many sets there are of each size.

    Listing subsets costs one key for each; scanning lists costs the rarest shingles
    and sending the set to where it is compared.
    """
    def cost(small: int) -> int:
        total = 0
        for size, sets in sizes.items():
            listed = sum(comb(size, common_needed(size, x)) for x in partner_sizes(size) if min(x, size) <= small)
            scanned = (size - ceil(size * SIMILAR / 100) + 1 + size) if size > small else 0
            total += sets * (listed + scanned)
        return total

    return min(range(SMALL * SIMILAR // 100 + 1), key=cost)


def _asked(chunks: DataFrame, count: int) -> DataFrame:
    """For every chunk and hash range the shingles, by five bytes of each, and how many texts have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                sets = shingle_sets(unpack(rows)["text"])
                keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
                edges, short = bucket_edges(keys, count), keys.view(np.uint8).reshape(-1, 8)[:, 2:7]
                full = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(full, pa.int32()), "chunk": pa.array([chunk] * len(full), pa.int64()),
                    "keys": pa.array([short[edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary()),
                    "counts": pa.array([counts[edges[i]:edges[i + 1]].astype("<u4").tobytes() for i in full], pa.binary()),
                })

    return chunks.select("chunk", "rows").mapInArrow(run, "bucket int, chunk long, keys binary, counts binary")


def _totals(asked: pa.Table) -> pa.Table:
    """In how many texts of all chunks each shingle of a hash range is, in the order in which chunks asked."""
    sizes = [len(x.as_buffer()) // 5 for x in asked["keys"]]
    keys = np.zeros((sum(sizes), 8), np.uint8)
    keys[:, :5] = np.frombuffer(b"".join(asked["keys"].to_pylist()), np.uint8).reshape(-1, 5)
    distinct, places = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    sums = np.bincount(places, np.frombuffer(b"".join(asked["counts"].to_pylist()), "<u4"), len(distinct)).astype("<u4")
    answers = [x.tobytes() for x in np.split(sums[places], np.cumsum(sizes)[:-1])]
    return pa.table({"chunk": asked["chunk"], "bucket": asked["bucket"], "totals": pa.array(answers, pa.binary())})


def _sets(chunks: DataFrame, answers: DataFrame, id_type: str) -> DataFrame:
    """A row for each text: doc_id, chunk, place in the chunk, n, set_id, and what the joins need of the first text with a set in a chunk.

    shingles has all of a small set, else those that other texts have as well; listed has
    the rarest of the set as far as others have them, and home the most frequent of these.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows, found in zip(batch.column(0), batch.column(1), batch.column(2)):
                table, found = unpack(rows), found.as_py()
                sets = shingle_sets(table["text"])
                keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]))
                frequency = np.frombuffer(b"".join(x for _, x in sorted((x["bucket"], x["totals"]) for x in found)), "<u4")
                out, seen = [], set()
                for shingles in sets:
                    name = blake2b(shingles.tobytes(), digest_size=16).digest()
                    row = {"n": len(shingles), "set_id": name, "shingles": None, "listed": None, "home": None}
                    out.append(row)
                    if name in seen or not len(shingles):
                        continue
                    seen.add(name)
                    often = frequency[np.searchsorted(keys, shingles)]
                    order = np.lexsort((shingles, often))[:len(shingles) - ceil(len(shingles) * SIMILAR / 100) + 1]
                    order = order[often[order] > 1]
                    if len(order):
                        row["listed"] = shingles[order].view(np.int64)
                        row["home"] = int(row["listed"][-1])
                    if len(order) or len(shingles) <= SMALL:
                        row["shingles"] = (shingles if len(shingles) <= SMALL else shingles[often > 1]).tobytes()
                yield pa.RecordBatch.from_arrays([
                    table["doc_id"].combine_chunks(), pa.array([chunk.as_py()] * len(out), pa.int64()), pa.array(range(len(out)), pa.int32()), *(
                        pa.array([row[name] for row in out], kind) for name, kind in (
                            ("n", pa.int64()), ("set_id", pa.binary()), ("shingles", pa.binary()),
                            ("listed", pa.list_(pa.int64())), ("home", pa.int64())))
                ], ["doc_id", "chunk", "place", "n", "set_id", "shingles", "listed", "home"])

    return with_answers(chunks, answers, "bucket", "totals").select("chunk", "rows", "found").mapInArrow(
        run, f"doc_id {id_type}, chunk long, place int, n long, set_id binary, shingles binary, listed array<long>, home long")


def _small_links(sets: DataFrame, small: int) -> DataFrame:
    """Links of sets of which at least one has up to `small` elements, by equal subsets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                size, shingles = row["n"], np.frombuffer(row["shingles"], np.uint64)
                for other in partner_sizes(size):
                    if min(size, other) <= small:
                        pair = bytes(sorted((size, other)))
                        out += [
                            {"subset": blake2b(pair + np.array(x).tobytes(), digest_size=16).digest(),
                             "set_id": row["set_id"], "lesser": size <= other}
                            for x in combinations(shingles, common_needed(size, other))]
            yield pa.RecordBatch.from_pylist(
                out, pa.schema([("subset", pa.binary()), ("set_id", pa.binary()), ("lesser", pa.bool_())]))

    keys = sets.filter((F.col("n") > 0) & (F.col("n") <= small * 100 // SIMILAR)).select("n", "set_id", "shingles").mapInArrow(
        run, "subset binary, set_id binary, lesser boolean")
    # All lesser sets with a subset are similar to each other and to every larger set with it.
    least = keys.filter("lesser").groupBy("subset").agg(F.min("set_id").alias("b"))
    return keys.join(least, "subset").select(F.col("set_id").alias("a"), "b")


def _similar(cell: pa.Table) -> pa.Table:
    """Links that join all similar sets of one cell, at most one for each set."""
    names, sizes = cell["set_id"].to_pylist(), cell["n"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in cell["shingles"]]
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    columns, owners = (np.cumsum(shared) - 1)[columns[shared[columns]]], owners[shared[columns]]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), BLOCK_SHINGLES):
        start, end = np.searchsorted(columns, [first, first + BLOCK_SHINGLES])
        has = np.zeros((len(sets), min(BLOCK_SHINGLES, int(shared.sum()) - first)), np.float32)
        has[owners[start:end], columns[start:end] - first] = 1
        common += has @ has.T
    linked = 100 * common >= SIMILAR * (sizes[:, None] + sizes[None, :] - common)
    reached = np.zeros(len(sets), bool)
    links = []
    for root in range(len(sets)):
        if reached[root]:
            continue
        reached[root], front = True, np.array([root])
        while len(front):
            new = np.flatnonzero(linked[front].any(axis=0) & ~reached)
            reached[new] = True
            links += [(names[i], names[root]) for i in new]
            front = new
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def _large_links(sets: DataFrame) -> DataFrame:
    """Links of large sets that share one of their rarest shingles."""
    listed = sets.select("set_id", "home", F.explode("listed").alias("shingle"))
    homes = listed.groupBy("shingle").agg(F.min("home").alias("least"), F.max("home").alias("most"))
    split = listed.join(homes.filter("least <> most").select("shingle"), "shingle")
    others = split.select("shingle", F.col("home").alias("_other")).distinct()
    visits = split.join(others, "shingle").filter("_other < home").select("set_id", F.col("_other").alias("home"))
    places = sets.select("set_id", "home").unionByName(visits).distinct()
    sizes = places.groupBy("home").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1").withColumn(
        "blocks", F.ceil(F.col("sets") / BLOCK_SETS).cast("int"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    cells = (
        places.join(sizes, "home").withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("set_id", "home", F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"))
    )
    return cells.join(sets.select("set_id", "n", "shingles"), "set_id").groupBy("home", "i", "j").applyInArrow(
        _similar, "a binary, b binary")


def _grouped(chunks: DataFrame, id_type: str) -> DataFrame:
    """doc_id, chunk, place, n and `_root`, which similar texts share, for every text of packed documents."""
    answers = staged(_asked(chunks, buckets(chunks)).groupBy("bucket").applyInArrow(
        _totals, "chunk long, bucket int, totals binary"), "shingle_totals")
    rows = staged(_sets(chunks, answers, id_type), "shingle_sets")
    sizes = dict(rows.filter(F.col("n").between(1, SMALL)).groupBy("n").count().collect())
    small = boundary(sizes)
    sets = rows.filter("shingles IS NOT NULL").dropDuplicates(["set_id"])
    large = sets.filter((F.col("n") > small) & F.col("home").isNotNull())
    roots = components(_small_links(sets, small).unionByName(_large_links(large)))
    return rows.select("doc_id", "chunk", "place", "n", "set_id").join(
        roots, F.col("set_id") == F.col("node"), "left").withColumn("_root", F.coalesce("root", "set_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs` (doc_id, text).

    component_id is the smallest doc_id that a document reaches over links between
    similar sets, itself included. NULL texts and those without words have no
    shingles and no links. Rows with equal sets are always linked, repeated rows too.
    """
    ship_package(docs.sparkSession)
    joined = _grouped(pack(docs.select("doc_id", "text"), "joined_texts"), docs.schema["doc_id"].dataType.simpleString())
    least = joined.filter("n > 0").groupBy("_root").agg(F.min("doc_id").alias("_least"))
    return joined.join(least, "_root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("_least")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, with its columns unchanged: the one with the smallest doc_id.

    Of rows that share it one stays, and rows without a doc_id come last. Documents
    without words all stay. Other rows are dropped from the packed documents, so their
    texts are neither stored a second time nor shuffled.
    """
    ship_package(docs.sparkSession)
    names = [f"c{i}" for i in range(len(docs.columns))]
    for name in ("doc_id", "text"):
        names[docs.columns.index(name)] = name
    plain = docs.toDF(*names)
    chunks = pack(plain, "joined_texts")
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "chunk", "place")
    joined = _grouped(chunks, docs.schema["doc_id"].dataType.simpleString()).filter("n > 0").select(
        "_root", "chunk", "place", row.alias("row"))
    least = joined.groupBy("_root").agg(F.min("row").alias("_least"))
    others = joined.join(least, "_root").filter("row <> _least").select("chunk", "place")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in zip(batch.column(0), batch.column(1)):
                table = unpack(rows)
                keep = np.ones(len(table), bool)
                keep[found.values.field("place").to_numpy()] = False
                yield from table.filter(pa.array(keep)).to_batches()

    return with_answers(chunks, others, "place").select("rows", "found").mapInArrow(kept, plain.schema).toDF(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_documents(spark, folder))
