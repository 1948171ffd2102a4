"""Removal of passages that an earlier document already has, by sampled text order.

Two equal passages of 50 bytes need not start at sampled positions, but a difference
cover of the positions makes sure that a sample lies equally deep in both. So the
order of a few sampled positions tells where repeats can be:

1. Each sample is named by a triple of machine words, 20 bytes of text. The names are
   sorted by hash range, and equal neighbours mark samples that documents share.
2. Names of names are sorted for the shared samples: 80 bytes that an earlier document
   has as well settle all 31 passages inside them.
3. The other positions around shared samples are merged in: their prefixes of 50 bytes
   are sorted, and equal neighbours are compared by document.

Prefixes are ordered by 64-bit hashes, not by alphabet, since only equality counts.
Two different ones are taken as equal with a chance of about 1 in 10**19 each pair.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.chunks import bucket_edges, buckets, pack, unpack, with_answers
from marketpulse.llm.documents import read_documents, staged
from marketpulse.llm.words import mix

#: Bytes of the shortest passage that counts as repeated.
PASSAGE = 50
#: Offsets modulo PERIOD that are sampled. Each difference modulo PERIOD occurs between two of them.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
#: Where the words of a name start, and the names of a name of names and of a passage.
WORDS = (0, 6, 12)
NAME = 20
LONG = (0, 20, 40, 60)
SHORT = (0, 15, 30)
ROUNDS = 3

_LAST = np.iinfo(np.int64).max
Keys = tuple[np.ndarray, np.ndarray]


def _runs(first: np.ndarray, last: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges (both ends included, in order) joined where they touch within the same part; ends are exclusive."""
    if not len(first):
        return first, last
    cut = np.flatnonzero((first[1:] > last[:-1] + 1) | (part[1:] != part[:-1])) + 1
    return first[np.append(0, cut)], last[np.append(cut - 1, len(last) - 1)] + 1


def _inside(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of ranges that don't overlap."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Texts:
    """The texts of a chunk by doc_id, as one array of bytes."""

    def __init__(self, table: pa.Table):
        self.table = table = table.sort_by("doc_id").combine_chunks()
        self.ids = table["doc_id"].cast(pa.int64()).fill_null(_LAST).to_numpy()
        raw = table["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.edges = np.concatenate([[0], np.cumsum([len(x) for x in raw], dtype=np.int64)])
        self.data = np.frombuffer(b"".join([*raw, bytes(8)]), np.uint8)
        self.words = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def rows(self, at: np.ndarray) -> np.ndarray:
        """The row of each position; positions are in order."""
        return np.repeat(np.arange(len(self.ids)), np.diff(np.searchsorted(at, self.edges)))

    def samples(self) -> np.ndarray:
        sizes = np.diff(self.edges)
        offsets = (np.arange(0, sizes.max(initial=0), PERIOD)[:, None] + COVER).ravel()
        counts = np.where(sizes < PASSAGE, 0, np.searchsorted(offsets, sizes - NAME, "right"))
        return np.concatenate([np.zeros(0, np.int64), *(offsets[:n] + at for at, n in zip(self.edges, counts))])

    def names(self, at: np.ndarray) -> np.ndarray:
        found = np.full(len(at), 0x9E3779B97F4A7C15, np.uint64)
        for step in WORDS:
            found = mix(found ^ self.words[at + step])
        return found

    def names_of_names(self, at: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
        found = np.full(len(at), steps[-1], np.uint64)
        for step in steps:
            found = mix(found ^ self.names(at + step))
        return found


def repeated(texts: Texts) -> Generator[Keys, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """The starts and ends of what earlier documents have too.

    Yields the distinct keys of each round with the first doc_id that has each, and
    is sent whether other chunks have them: any, or for the later rounds an earlier document.
    """
    def told(keys: np.ndarray, at: np.ndarray, ordered: bool = True):
        ids = texts.ids[texts.rows(at)]
        distinct, index, places = np.unique(keys, return_index=True, return_inverse=True)
        first = ids[index]
        elsewhere = yield distinct, first
        later = ids > first[places]
        if not ordered:
            several = np.zeros(len(distinct), bool)
            several[places[later]] = True
            later = several[places]
        return later | elsewhere[places]

    samples = texts.samples()
    shared = samples[(yield from told(texts.names(samples), samples, ordered=False))]
    rows = texts.rows(shared)
    starts, ends = texts.edges[rows], texts.edges[rows + 1]

    long = shared[shared + LONG[-1] + NAME <= ends]
    settled = long[(yield from told(texts.names_of_names(long, LONG), long))]
    settled = _inside(*_runs(settled, settled + PERIOD - 1, settled * 0))

    near, last = np.maximum(shared - PERIOD + 1, starts), np.minimum(shared, ends - PASSAGE)
    near, last = near[near <= last], last[near <= last]
    open_starts = np.zeros(len(texts.data), bool)
    open_starts[_inside(*_runs(near, last, near * 0))] = True
    open_starts[settled] = False
    near = np.flatnonzero(open_starts)
    found = near[(yield from told(texts.names_of_names(near, SHORT), near))]

    found = np.sort(np.concatenate([settled, found]))
    return _runs(found, found + PASSAGE - 1, texts.rows(found))


def _planes(keys: np.ndarray, width: int) -> bytes:
    """`width` bytes of each key, the equal ones side by side so that they compress."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:].T.tobytes()


def _from_planes(data: bytes, count: int) -> np.ndarray:
    width = len(data) // count
    keys = np.zeros((count, 8), np.uint8)
    keys[:, 8 - width:] = np.frombuffer(data, np.uint8).reshape(width, count).T
    return keys.view(">u8").ravel().astype(np.uint64)


def _replayed(rows: pa.Scalar, found: list[dict], answered: int) -> tuple[Texts, Keys | None, tuple | None]:
    """A chunk's texts with the keys of the next round, or with the runs if all rounds are answered."""
    texts = Texts(unpack(rows))
    rounds = repeated(texts)
    keys = next(rounds)
    try:
        for of in range(answered):
            parts = sorted((x["bucket"], x["n"], x["bits"]) for x in found if x["round"] == of)
            bits = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for _, n, bits in parts]
            keys = rounds.send(np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool))
    except StopIteration as done:
        return texts, None, done.value
    return texts, keys, None


def _asked(chunks: DataFrame, answered: int, count: int) -> DataFrame:
    """The keys of the next round of all chunks by hash range, after the first round with the first doc_id of each."""
    ordered = answered > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows, found in zip(batch["chunk"].to_pylist(), batch["rows"], batch["found"].to_pylist()):
                _, (keys, first), _ = _replayed(rows, found, answered)
                edges = bucket_edges(keys, count)
                least = int(first.min(initial=_LAST))
                first = first - least
                first = first.astype(np.min_scalar_type(int(first.max(initial=0))))
                for i in np.flatnonzero(np.diff(edges)):
                    part = slice(edges[i], edges[i + 1])
                    # A shared sample only says where to look, so four bytes of its name within the range will do.
                    keys_sent = _planes(keys[part], 8) if ordered else _planes(keys[part] >> np.uint64(24), 4)
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array([i], pa.int32()), "chunk": pa.array([chunk], pa.int64()),
                        "n": pa.array([part.stop - part.start], pa.int64()), "keys": pa.array([keys_sent], pa.binary()),
                        "least": pa.array([least], pa.int64()),
                        "first": pa.array([first[part].tobytes() if ordered else b""], pa.binary()),
                    })

    return chunks.mapInArrow(
        run, "bucket int, chunk long, n long, keys binary, least long, first binary")


def _elsewhere(asked: pa.Table) -> pa.Table:
    """For each key of a hash range whether another chunk has it, in an earlier document if documents are given."""
    sizes = asked["n"].to_pylist()
    keys = np.concatenate([_from_planes(x, n) for x, n in zip(asked["keys"].to_pylist(), sizes)])
    _, places, counts = np.unique(keys, return_inverse=True, return_counts=True)
    parts = asked["first"].to_pylist()
    if any(parts):
        ids = np.concatenate([
            np.frombuffer(x, f"u{len(x) // n}").astype(np.int64) + least
            for x, n, least in zip(parts, sizes, asked["least"].to_pylist())])
        first = np.full(len(counts), _LAST)
        np.minimum.at(first, places, ids)
        found = ids > first[places]
    else:
        found = counts[places] > 1
    answers = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum(sizes)[:-1])]
    return pa.table({"chunk": asked["chunk"], "bucket": asked["bucket"], "n": asked["n"], "bits": pa.array(answers, pa.binary())})


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, spans and kept for every row of `docs` (doc_id, text).

    spans are the longest stretches of the UTF-8 text, as start and end byte, that
    consist of passages which also occur in a document with a smaller doc_id; kept is
    the rest. Passages are judged on the texts as given, never across documents. NULL
    texts count as empty. Rows with the same doc_id are one document's and don't take
    from each other; a NULL doc_id comes last.
    """
    chunks = pack(docs.select("doc_id", "text"), "repeated_passages")
    answers = docs.sparkSession.createDataFrame([], "chunk long, bucket int, n long, bits binary, round int")
    for answered in range(ROUNDS):
        asked = _asked(with_answers(chunks, answers, "round", "bucket", "n", "bits"), answered, buckets(docs))
        answers = answers.unionByName(staged(asked.groupBy("bucket").applyInArrow(
            _elsewhere, "chunk long, bucket int, n long, bits binary"), "passage_answers").withColumn("round", F.lit(answered)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in zip(batch["rows"], batch["found"].to_pylist()):
                texts, _, (starts, ends) = _replayed(rows, found, ROUNDS)
                edges, raw = texts.edges, texts.data.tobytes()
                first = np.searchsorted(starts, edges)
                spans, kept = [], []
                for begin, end, i, j in zip(edges.tolist(), edges[1:].tolist(), first, first[1:]):
                    own = list(zip(starts[i:j].tolist(), ends[i:j].tolist()))
                    spans.append([{"start": a - begin, "end": b - begin} for a, b in own])
                    cuts = [begin, *(x for span in own for x in span), end]
                    kept.append(b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                yield pa.RecordBatch.from_arrays([
                    texts.table["doc_id"].combine_chunks(), pa.array(np.diff(edges)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return with_answers(chunks, answers, "round", "bucket", "n", "bits").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it earlier documents have, and a digest of the rest."""
    return without_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
