"""Log-probabilities of documents under a backoff model of the whole corpus.

The model is a weighted automaton. Its states are the words of the training
documents, and one for the start of a text. An arc leads from a word to each word
that followed it, weighted with the smoothed probability of that pair. Any other
word is reached by the failure arc: it carries the state's backoff weight to the
root, which has an arc for each word. A text is read once from left to right, the
state being the word just read, and the weights of the arcs taken are added up.

The automaton is never held whole. Chunks of documents ask for the arcs that their
texts can take, and counts are added up by hash range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.chunks import bucket_edges, buckets, pack, unpack, with_answers
from marketpulse.llm.documents import read_documents, remainder_of_id, staged
from marketpulse.llm.words import mix, text_blocks, word_hashes

#: Pseudo-counts with which a state's pairs are smoothed towards single words.
STRENGTH = 200.0
#: Pseudo-count of a single word.
WORD_COUNT = 0.5
#: Bytes of documents whose arcs are worked out at once; each token takes about 150 bytes meanwhile.
SCORED_BYTES = 2 << 20

_START, _END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)


@dataclass
class Tokens:
    """The tokens of a chunk: the row of each, and distinct keys of words and pairs with the way back."""

    rows: np.ndarray
    keys: tuple[np.ndarray, np.ndarray]
    places: tuple[np.ndarray, np.ndarray]
    states: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> Tokens:
        found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in texts.chunks:
            for _, offsets, data in text_blocks(part):
                hashes, _, _, per_row = word_hashes(offsets, data)
                found.append(np.insert(hashes, np.cumsum(per_row), _END))
                sizes.append(per_row + 1)
        words, sizes = np.concatenate(found), np.concatenate(sizes)
        before = np.roll(words, 1)
        before[np.cumsum(sizes) - sizes] = _START
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + words)
        word_keys, word_places = np.unique(words, return_inverse=True)
        pair_keys, pair_places = np.unique(pairs, return_inverse=True)
        states = np.roll(word_places, 1)
        states[np.cumsum(sizes) - sizes] = -1
        return cls(np.repeat(np.arange(len(sizes)), sizes), (word_keys, pair_keys), (word_places, pair_places), states)


def _asked(chunks: DataFrame, count: int) -> DataFrame:
    """For every chunk and hash range its words and pairs, with how often its training rows have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                table = unpack(rows)
                tokens = Tokens.of(table["text"])
                learned = table["_learn"].to_numpy()[tokens.rows]
                for pairs, (keys, places) in enumerate(zip(tokens.keys, tokens.places)):
                    counts = np.bincount(places[learned], minlength=len(keys)).astype("<u4")
                    edges = bucket_edges(keys, count)
                    full = np.flatnonzero(np.diff(edges))
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array(full, pa.int32()), "pairs": pa.array([bool(pairs)] * len(full)),
                        "chunk": pa.array([chunk] * len(full), pa.int64()),
                        "keys": pa.array([keys[edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary()),
                        "counts": pa.array([counts[edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary()),
                    })

    return chunks.select("chunk", "rows").mapInArrow(
        run, "bucket int, pairs boolean, chunk long, keys binary, counts binary")


def _totals(asked: pa.Table) -> pa.Table:
    """The counts of one hash range added up over all chunks, in the order in which each chunk asked."""
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in asked["keys"]]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in asked["counts"]])
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(places, counts, len(distinct))
    ends = np.cumsum([len(x) for x in keys])
    wide = bool(sums.max(initial=0) >= 2**32)
    answers = [x.tobytes() for x in np.split(sums.astype("<u8" if wide else "<u4")[places], ends[:-1])]
    words = not asked["pairs"][0].as_py()
    once = [words] + [False] * (len(keys) - 1)
    return pa.table({
        "chunk": asked["chunk"], "bucket": asked["bucket"], "pairs": asked["pairs"], "totals": pa.array(answers, pa.binary()),
        "wide": pa.array([wide] * len(keys)),
        "tokens": pa.array([int(sums.sum()) * x for x in once], pa.int64()),
        "words": pa.array([int((sums > 0).sum()) * x for x in once], pa.int64()),
    })


def _counts(found: pa.StructArray, pairs: bool) -> np.ndarray:
    """The totals of a chunk's words or pairs, in the order of their keys."""
    parts = sorted((x["bucket"].as_py(), i) for i, x in enumerate(found) if x["pairs"].as_py() == pairs)
    totals, wide = found.field("totals"), found.field("wide")
    return np.concatenate([np.zeros(0), *(
        np.frombuffer(totals[i].as_buffer(), "<u8" if wide[i].as_py() else "<u4") for _, i in parts)])


def score_texts(docs: DataFrame, learn: F.Column | None = None, strength: float = STRENGTH) -> DataFrame:
    """Scores of every row of `docs` (doc_id, text) under a model of those where `learn` is true.

    One row per row: doc_id, n_tokens, n_known (tokens that were learned),
    train_tokens, base_score (each token on its own) and score (the automaton's
    log10 probability of the text). Tokens are words with A to Z in lower case, and
    one for the end; NULL and empty texts have that one alone. `learn` defaults to
    all rows. Repeated rows stay, and each counts.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("_learn"))
    chunks = pack(rows, "scored_texts", SCORED_BYTES)
    answers = staged(
        _asked(chunks, buckets(docs)).groupBy("bucket", "pairs").applyInArrow(
            _totals, "chunk long, bucket int, pairs boolean, totals binary, wide boolean, tokens long, words long"), "word_totals")
    size = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    n_tokens, n_words = int(size[0]), int(size[1])
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in zip(batch.column(0), batch.column(1)):
                table = unpack(rows)
                tokens = Tokens.of(table["text"])
                words, pairs = (_counts(found.values, k) for k in (False, True))
                known = words[tokens.places[0]]
                alone = (known + WORD_COUNT) / (n_tokens + WORD_COUNT * (n_words + 1))
                # A text starts in a state that was left once for each text learned, as the end was reached.
                ends = words[np.searchsorted(tokens.keys[0], _END)] if len(words) else 0.0
                left = np.where(tokens.states < 0, ends, words[tokens.states])
                followed = pairs[tokens.places[1]]
                backoff = strength / (left + strength) * alone
                weights = np.log10(np.where(followed > 0, followed / (left + strength) + backoff, backoff))
                total = lambda x: np.bincount(tokens.rows, x, len(table))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": table["doc_id"].combine_chunks(),
                    "n_tokens": total(None).astype(np.int64), "n_known": total(known > 0).astype(np.int64),
                    "train_tokens": np.full(len(table), n_tokens), "base_score": total(np.log10(alone)), "score": total(weights),
                })

    return with_answers(chunks, answers, "pairs", "bucket", "totals", "wide").select("rows", "found").mapInArrow(
        run, f"doc_id {kind.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of all documents, learned from four fifths of them."""
    held_out = remainder_of_id("doc_id", 5) == 1
    scores = score_texts(read_documents(spark, folder), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
