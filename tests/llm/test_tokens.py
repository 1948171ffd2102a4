"""Token ids, decoded texts and token counts against the sentencepiece library."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece

from marketpulse.llm.sentencepiece_merge import MODEL_FILE, MergeEncoder, encode_texts
from marketpulse.llm.token_counts import count_tokens
from tests.llm.corpus import documents, odd_texts, prose, with_odd_columns

TEXTS = odd_texts() + [
    " leading", "trailing ", "two  spaces", "tab\tand\nbreak", "\n", "\n\n x", " \n ", "▁ and▁x", "▁", "é ﬁ ½", "<s> </s> <unk>",
    "\r\n", "   ", "x　y z", "0123456789" * 30, "ab\x00cd", "​zero", "word " * 3000,
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_ids_and_texts_equal_the_library(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = encode_texts(with_odd_columns(documents(spark, TEXTS)), model_path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_the_merged_ids_are_stored_and_a_difference_stops_the_job(model_path):
    with open(model_path, "rb") as file:
        own = MergeEncoder(file.read())
    own.encode([x or "" for x in TEXTS] + [prose(i, 50) for i in range(20)] + ["Ordinary words, merged one by one."])
    own.merged = lambda part: [5]
    with pytest.raises(ValueError, match="differently"):
        own.encode(["unseenword"])


def test_counts_equal_the_library_however_texts_are_cut(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = {i: (len((x or "").encode()), len(library.encode(x or ""))) for i, x in enumerate(TEXTS)}
    docs = with_odd_columns(documents(spark, TEXTS))
    for chunk, overlap in ((20_000, 200), (50, 8)):
        rows = count_tokens(docs, model_path, chunk=chunk, overlap=overlap).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == expected and len(rows) == len(TEXTS)


def test_no_rows(spark, model_path):
    empty = documents(spark, [])
    assert encode_texts(empty, model_path).count() == count_tokens(empty, model_path).count() == 0
