"""Planted benchmark passages, whole, in part and with replaced words, among clean documents."""

from __future__ import annotations

import random
from itertools import combinations
from math import ceil

import pytest

from marketpulse.llm.decontamination import find_leaks, without_leaks
from tests.llm.corpus import documents, odd_texts, prose, with_odd_columns


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [prose(100 + i, 20 + i, vocabulary=5000) for i in range(30)]
    rows = [(i, text) for i, text in enumerate(items)] + [(90, None), (91, ""), (92, "short item")]
    return spark.createDataFrame(rows, "item_id long, text string"), items


def test_planted_passages_are_found_and_clean_texts_left(spark, benchmark):
    table, items = benchmark
    draw, texts, planted = random.Random(1), odd_texts(), {}
    for i, item in enumerate(items):
        words = item.split()
        if i % 3 == 1:
            for at in range(draw.randrange(6), len(words), 7):
                words[at] = "replaced"
        elif i % 3 == 2:
            words = words[2:18]
        planted[len(texts)] = i
        texts.append(f"{prose(i, 50)} {' '.join(words).upper()}, {prose(i + 1, 300)}")
    texts += [prose(500 + i, 400, vocabulary=5000) for i in range(20)]
    found = find_leaks(with_odd_columns(documents(spark, texts)), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == set(planted.items())
    assert all(r.n_equal <= r.n_words for r in found)


def test_every_allowed_replacement_is_found(spark):
    items = {n: prose(700 + n, n, vocabulary=5000) for n in range(8, 13)}
    texts, planted = [], []
    for n, item in items.items():
        for places in combinations(range(n), n - ceil(n * 0.75)):
            words = ["other" if i in places else word for i, word in enumerate(item.split())]
            planted.append((len(texts), n))
            texts.append(f"before it {' '.join(words)} after it")
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = find_leaks(documents(spark, texts), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == planted


def test_short_items_are_found_as_whole_runs(spark):
    items = ["你好世界今天天气很好", "two words", "one two three four five six seven", "你好，世界，今天"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"前面，{items[0]}。后面", "Has TWO words", "two other words", f"zero {items[2]}", "one two three four five six eight",
             "two", items[3], "words two", items[0]]
    found = find_leaks(documents(spark, texts), table).collect()
    assert sorted((r.doc_id, r.item_id, r.doc_word, r.n_equal, r.n_words) for r in found) == [
        (0, 0, 1, 1, 1), (1, 1, 1, 2, 2), (3, 2, 1, 7, 7), (6, 3, 0, 3, 3), (8, 0, 0, 1, 1)]


def test_filter_drops_only_leaks(spark, benchmark):
    table, items = benchmark
    docs = with_odd_columns(documents(spark, [items[3], prose(1, 90), None, prose(1, 90)]))
    kept = without_leaks(docs, table)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_filter_tells_rows_apart_without_ids(spark, benchmark):
    table, items = benchmark
    rows = [(None, items[3]), (None, "clean"), (7, items[4]), (7, "also clean"), (7, "also clean"), (None, None)]
    kept = without_leaks(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([rows[1], *rows[3:]], key=repr)


def test_no_rows(spark, benchmark):
    table, _ = benchmark
    assert find_leaks(documents(spark, []), table).count() == 0
    assert find_leaks(documents(spark, [prose(1, 50)]), table.limit(0)).count() == 0
