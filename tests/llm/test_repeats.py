"""Passages that earlier documents have, against a byte-by-byte search."""

from __future__ import annotations

from marketpulse.llm.repeats import COVER, PASSAGE, PERIOD, without_repeats
from tests.llm.corpus import documents, odd_texts, prose, with_odd_columns


def removed(texts: dict[int, list[bytes]]) -> dict[tuple[int, int], bytes]:
    seen, out = {}, {}
    for doc_id in sorted(texts):
        for number, text in enumerate(texts[doc_id]):
            covered = bytearray(len(text))
            for i in range(len(text) - PASSAGE + 1):
                if seen.setdefault(text[i:i + PASSAGE], doc_id) < doc_id:
                    covered[i:i + PASSAGE] = b"\1" * PASSAGE
            out[doc_id, number] = bytes(c for c, gone in zip(text, covered) if not gone)
    return out


def check(docs) -> None:
    texts: dict[int, list[bytes]] = {}
    for row in docs.collect():
        texts.setdefault(row.doc_id, []).append((row.text or "").encode())
    found = without_repeats(docs).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted((k[0], v) for k, v in removed(texts).items())
    for row in found:
        assert row.n_bytes == len(row.kept) + sum(s.end - s.start for s in row.spans)
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_passages_of_all_lengths_and_offsets(spark):
    shared = prose(5, 60)
    texts = [shared] + ["#" * (n % 37) + shared[n:n + 40 + n] + "!" for n in range(0, 60)]
    check(documents(spark, texts, ids=[900 - 7 * i for i in range(len(texts))]))


def test_odd_rows_and_copies(spark):
    check(with_odd_columns(documents(spark, odd_texts() + [prose(3, 50)] * 5 + [prose(3, 50) + " end"])))


def test_rows_with_one_id_keep_what_they_share(spark):
    check(documents(spark, [prose(4, 40)] * 3, ids=[1, 1, 2]))


def test_no_rows(spark):
    assert without_repeats(documents(spark, [])).count() == 0
