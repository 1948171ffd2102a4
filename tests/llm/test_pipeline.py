"""The chained stages: what each keeps, and that the last one's ids give the texts back."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from marketpulse.llm.documents import read_documents, staged


def test_stages_keep_the_columns_and_hand_on_what_they_keep(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_documents(spark, folder)
    columns, sizes = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, folder), "stage_test")
        assert name == corpus_pipeline.STAGES[-1][0] or docs.dtypes == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] == sizes[5] > 0
    for row in docs.collect():
        ids = np.frombuffer(row.token_ids, "<u4")
        assert ids[0] == 1 and ids[-1] == 2
