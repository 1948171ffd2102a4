"""Scores of the backoff automaton against a plain version, and what the context gains on held-out texts."""

from __future__ import annotations

import re
from collections import Counter
from math import isclose, log10

from pyspark.sql import functions as F

from marketpulse.llm.language_model import STRENGTH, document_scores, score_texts
from tests.llm.corpus import documents, odd_texts, prose, with_odd_columns

END = object()


def tokens(text: str | None) -> list:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), END]


def plain(texts: list[str | None], learned: set[int]) -> dict[int, tuple]:
    words, pairs = Counter(), Counter()
    for i in learned:
        own = tokens(texts[i])
        words.update(own)
        pairs.update(zip([None, *own], own))
    n, v = sum(words.values()), len(words)
    words[None] = len(learned)
    out = {}
    for i, text in enumerate(texts):
        base = score = known = 0
        state = None
        for word in tokens(text):
            alone = (words[word] + 0.5) / (n + 0.5 * (v + 1))
            base += log10(alone)
            score += log10((pairs[state, word] + STRENGTH * alone) / (words[state] + STRENGTH))
            known += words[word] > 0
            state = word
        out[i] = (len(tokens(text)), known, n, base, score)
    return out


def test_scores_match_a_plain_version(spark):
    texts = odd_texts() + [prose(i, 40, vocabulary=20) for i in range(20)] + ["Unseen words only"]
    docs = with_odd_columns(documents(spark, texts))
    rows = score_texts(docs, F.col("doc_id") % 3 != 1).collect()
    expected = plain(texts, {i for i in range(len(texts)) if i % 3 != 1})
    assert sorted(r.doc_id for r in rows) == sorted(expected)
    for row in rows:
        n_tokens, known, n, base, score = expected[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (n_tokens, known, n)
        assert isclose(row.base_score, base, rel_tol=1e-9) and isclose(row.score, score, rel_tol=1e-9)


def test_context_helps_on_held_out_texts(spark, data_dir):
    held_out = document_scores(spark, f"{data_dir}/sf0.01").filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert held_out[1] > held_out[0]


def test_nothing_learned_and_no_rows(spark):
    row = score_texts(documents(spark, ["a b"]), F.lit(False)).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0)
    assert score_texts(documents(spark, [])).count() == 0
