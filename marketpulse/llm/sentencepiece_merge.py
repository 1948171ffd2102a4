"""Encoding and decoding with a SentencePiece vocabulary of the merge type.

A text is cut where no piece of the vocabulary can span: before white space that
follows other characters, and around line breaks. Within such a part, an agenda
of adjacent symbol pairs is kept in order of score, and the best pair is merged
until none is left. Parts recur, so each worker remembers their ids. The new parts
of each block of texts are also encoded with the sentencepiece library in one call,
and a job stops if the two differ.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.documents import read_documents
from marketpulse.sources.shipping import ship_package

#: The character that stands for a space inside pieces.
SPACE = "▁"
#: Characters of the parts whose ids a worker remembers.
REMEMBERED_CHARS = 10_000_000
#: Characters of the texts that are split at once.
BLOCK_CHARS = 500_000

MODEL_FILE = "piece_bpe_32k.model"
_LOADED: dict[bytes, MergeEncoder] = {}


class MergeEncoder(dict):
    """The ids of text parts, as little-endian 32-bit integers."""

    def __init__(self, model: bytes):
        super().__init__()
        self.chars = 0
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.pieces = {library.id_to_piece(i): (-library.get_score(i), i) for i in plain}
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary has no piece for every byte")
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece) for piece in self.pieces):
            raise ValueError("pieces span white space, so texts can't be cut there")
        self.parts = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*").findall
        self.begin, self.end = (array("I", [i]).tobytes() for i in (library.bos_id(), library.eos_id()))

    def merged(self, part: str) -> list[int]:
        """Merge the best-scored adjacent pair, leftmost first, until no pair is a piece."""
        find = self.pieces.get
        symbols = list(part)
        end = len(symbols)
        before, after = list(range(-1, end)), list(range(1, end + 1))
        pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
        agenda = [(found[0], left, pair) for left, pair in pairs if (found := find(pair))]
        heapq.heapify(agenda)
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right == end or symbols[left] + symbols[right] != piece:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = piece, ""
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                if found := find(pair := piece + symbols[right]):
                    heapq.heappush(agenda, (found[0], left, pair))
            if (left := before[left]) >= 0 and (found := find(pair := symbols[left] + piece)):
                heapq.heappush(agenda, (found[0], left, pair))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            found = self.pieces.get(symbol)
            ids += [found[1]] if found else [self.bytes[b] for b in symbol.encode()]
        return ids

    def learn(self, parts: list[str]) -> None:
        """Work out the ids of parts, and stop if the library gives others.

        A part is what follows a space, or it starts with a line break.
        """
        for part, theirs in zip(parts, self.library.encode(parts, num_threads=1)):
            if part[:1] == "\n":
                own, theirs = [self.bytes[10], *self.merged(part[1:])], theirs[1:]
            else:
                own = self.merged(SPACE + part.replace(" ", SPACE))
                theirs = theirs or own  # the library gives no ids for an empty text
            if own != theirs:
                raise ValueError(f"the sentencepiece library encodes {part[:100]!r} differently")
            self[part] = array("I", own).tobytes()
            self.chars += len(part)

    def split(self, text: str) -> list[str]:
        if not text:
            return []
        if SPACE in text or "  " in text or text[0] == " ":
            spaced = self.parts(SPACE + text.replace(" ", SPACE))
            return [x[1:].replace(SPACE, " ") if x[0] == SPACE else x for x in spaced]
        return text.replace("\n", " \n").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, with begin and end, as little-endian 32-bit integers."""
        if self.chars > REMEMBERED_CHARS:
            self.clear()
            self.chars = 0
        split = [self.split(text) for text in texts]
        self.learn([part for part in set().union(*split) if part not in self])
        return [b"".join([self.begin, *map(self.__getitem__, parts), self.end]) for parts in split]


def encoder(model: bytes) -> MergeEncoder:
    """The encoder of this worker for `model`."""
    if model not in _LOADED:
        _LOADED.clear()
        _LOADED[model] = MergeEncoder(model)
    return _LOADED[model]


def text_blocks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about BLOCK_CHARS together; a longer text comes alone."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """doc_id, token_ids and decoded for every row of `docs`.

    token_ids holds the ids, begin and end ids included, as little-endian unsigned
    32-bit integers; decoded is the text that they give back. NULL texts count as
    empty and give the begin and end ids alone. Repeated rows stay. The model file
    is read once, where the job is started.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model.value)
        for batch in batches:
            at = 0
            for block in text_blocks([value or "" for value in batch.column(1).to_pylist()]):
                encoded = own.encode(block)
                decoded = own.library.decode([np.frombuffer(ids, "<u4").tolist() for ids in encoded], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:at + len(block)], pa.array(encoded, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "token_ids", "decoded"])
                at += len(block)

    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(run, f"doc_id {kind}, token_ids binary, decoded string")


def encoding_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text decoded from them."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_texts(read_documents(spark, folder), model).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
