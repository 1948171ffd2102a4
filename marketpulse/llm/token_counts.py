"""Token counts of texts of any length.

A text of ordinary length is encoded whole. A huge one is cut into overlapping
chunks that different tasks encode. Neighbouring chunks are spliced at the first
place in their overlap where every encoding must start a token: a space after
another character, which no piece of the vocabulary spans. Both encodings have to
show a token that starts there. If an overlap has no such place, the text is
chunked again with wider overlaps, up to the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.documents import map_batches, read_documents, staged
from marketpulse.sources.shipping import ship_package

#: Characters up to which a text is encoded whole, and of each chunk beyond that.
CHUNK = 20_000
OVERLAP = 200
#: Each further try makes the overlap so many times wider.
WIDEN = 10
#: Tokens of a training window.
WINDOW_TOKENS = 4096

MODEL_FILE = "piece_bpe_32k.model"
#: Start of a token in every encoding of a text around it.
STABLE = re.compile("(?<=[^ ▁]) ")
_LOADED: dict[bytes, sentencepiece.SentencePieceProcessor] = {}


def library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """This worker's processor for `model`, if its pieces never span the places where texts are spliced."""
    if model not in _LOADED:
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        if any(re.search("[^▁]▁", loaded.id_to_piece(i)) for i in range(loaded.get_piece_size())):
            raise ValueError("pieces span white space, so chunks can't be spliced there")
        _LOADED.clear()
        _LOADED[model] = loaded
    return _LOADED[model]


def chunks_of(text: str, chunk: int, overlap: int) -> list[tuple[str, bool, bool]]:
    """Overlapping chunks of a text, each with whether it is the first and the last."""
    starts = range(0, len(text), chunk)
    return [
        (text[at:at + chunk + overlap], at == 0, at + chunk >= len(text))
        for at in starts
    ]


def tokens_between_splices(model: sentencepiece.SentencePieceProcessor, text: str, chunk: int, overlap: int,
                           first: bool, last: bool) -> int | None:
    """Tokens of a chunk from its splice with the one before to that with the next; None if one is missing."""
    starts = np.array([p.begin for p in model.encode(text, return_type="proto").pieces], np.int64)

    def splice(at: int) -> int | None:
        found = STABLE.search(text, at + 1, at + overlap)
        place = len(text[:found.start()].encode()) if found else None
        return place if place is not None and (starts == place).any() else None

    begin = 0 if first else splice(0)
    end = len(text.encode()) + 1 if last else splice(chunk)
    return None if begin is None or end is None else int(((starts >= begin) & (starts < end)).sum())


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens for every row of `docs`, as the library counts them.

    No begin, end or other special token is added. NULL and empty texts have no
    tokens. Repeated rows are counted each on its own.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn(
        "n_bytes", F.octet_length("_text").cast("long"))

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        loaded = library(model.value)
        counts = [len(loaded.encode(value.as_py())) for value in batch.column("_text")]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = map_batches(
        texts.filter(F.length("_text") <= chunk), whole, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    left = texts.filter(F.length("_text") > chunk).withColumn("_row", F.monotonically_increasing_id())
    left = staged(left, "long_texts")
    while not left.isEmpty():
        tried = staged(_chunked_counts(left, model, chunk, overlap), "chunk_counts")
        counted = counted.unionByName(tried.filter("n_tokens IS NOT NULL").drop("_row"))
        left = left.join(tried.filter("n_tokens IS NULL").select("_row"), "_row", "left_semi")
        overlap *= WIDEN
    return counted


def _chunked_counts(texts: DataFrame, model, chunk: int, overlap: int) -> DataFrame:
    """Per row of `texts` its tokens, or NULL if two of its chunks have no common place to splice them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in zip(batch.column(0), batch.column(1)):
                for part, first, last in chunks_of(value.as_py(), max(chunk, overlap), overlap):
                    yield pa.RecordBatch.from_pylist([{"_row": row.as_py(), "part": part, "first": first, "last": last}])

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        loaded = library(model.value)
        counts = [
            tokens_between_splices(loaded, row["part"], max(chunk, overlap), overlap, row["first"], row["last"])
            for row in batch.to_pylist()
        ]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["_row", "tokens"])

    ship_package(texts.sparkSession)
    parts = texts.select("_row", "_text").mapInArrow(cut, "_row bigint, part string, first boolean, last boolean")
    parts = parts.repartition(F.xxhash64("_row", "part"))
    sums = map_batches(parts, count, "_row bigint, tokens bigint").groupBy("_row").agg(
        F.when(F.count("tokens") == F.count(F.lit(1)), F.sum("tokens")).alias("n_tokens"))
    return texts.select("doc_id", "n_bytes", "_row").join(sums, "_row")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: its bytes and tokens, and whether it is longer than a training window."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(read_documents(spark, folder), model).withColumn(
        "over_limit", F.col("n_tokens") > WINDOW_TOKENS)
