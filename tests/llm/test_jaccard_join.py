"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from marketpulse.llm.jaccard_join import boundary, near_duplicates, one_of_each
from tests.llm.corpus import documents, odd_texts, prose, with_odd_columns


def shingles(text: str | None) -> set:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = [shingles(x) for x in texts]
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(one), find(i)) for i, one in enumerate(sets)}


def edited(text: str, seed: int, edits: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(99)}"
    return " ".join(words)


def check(spark, texts: list[str | None]) -> None:
    rows = near_duplicates(with_odd_columns(documents(spark, texts))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups(texts)


def test_small_and_large_sets(spark):
    texts = odd_texts()
    for seed in range(40):
        text = prose(seed, 5 + 4 * seed)
        texts += [text.upper(), text, edited(text, seed, 1), edited(text, seed + 1, 2), text + " tail", "head " + text]
    check(spark, texts)


def test_chains_of_one_large_group(spark):
    words = prose(11, 400).split()
    check(spark, [" ".join(words[i:i + 90]) for i in range(0, 300, 4)])


def test_very_small_sets(spark):
    words = prose(12, 60).split()
    check(spark, [" ".join(words[i:i + n]) for n in range(1, 16) for i in range(0, 6)])


def test_boundary_weighs_both_ways():
    assert boundary({}) == 0 and boundary({5: 100}) >= 5 > boundary({16: 100}) or boundary({16: 100}) <= 12


def test_one_document_of_each_group_stays(spark):
    docs = with_odd_columns(documents(spark, [prose(1, 50), prose(1, 50), None, "", prose(2, 50)]))
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_one_row_stays_of_repeated_rows_and_missing_ids(spark):
    one, two, three, four = (prose(seed, 50) for seed in range(20, 24))
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (None, three), (3, three), (4, one), (4, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, one_of_each(docs).collect()), key=str) == sorted(
        [(1, one), (None, two), (3, three), (4, four)], key=str)
