"""Licenses of texts against a plain search, and license expressions by their rules."""

from __future__ import annotations

import re

import pytest

from marketpulse.llm.licenses import NOTICES, TERMS, document_licenses, evaluate, scan
from tests.llm.corpus import documents, odd_texts, prose, with_odd_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_scan(text: str | None) -> tuple:
    words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    places = [
        (i, label) for phrase, label in NOTICES.items() for i in range(len(words))
        if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_notices_equal_a_plain_search(spark):
    texts = odd_texts() + [
        "Released under the MIT License.", "under-the\nMIT (license)", "cc by nc by nc cc by nc cc by nc",
        "Licensed under CC BY-NC 4.0. " * 50, "éunder the mit license", "the mit licenseé", "under the mit licenses",
        "Apache License, Version 2.0, or under the MIT license", prose(3, 50) + " Apache License Version 2",
    ]
    found = {row.doc_id: row for row in document_licenses(with_odd_columns(documents(spark, texts))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain_scan(text)
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} and 0 <= row.score <= 1


@pytest.mark.parametrize("expression, labels, terms", [
    ("MIT", ["mit"], "permissive"),
    ("MIT OR GPL-3.0-only", ["mit", "gpl-3"], "permissive"),
    ("MIT AND GPL-3.0-or-later", ["mit", "gpl-3"], "strong copyleft"),
    ("MIT AND GPL-2.0 OR AGPL-3.0", ["mit", "gpl-2", "agpl-3"], "strong copyleft"),
    ("MIT AND (GPL-2.0 OR Apache-2.0)", ["mit", "gpl-2", "apache-2"], "permissive"),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", ["gpl-2", "mit"], "weak copyleft"),
    ("CC-BY-NC-4.0 */ int main", ["cc-by-nc"], "non-commercial"),
    ("LicenseRef-Shop.", ["licenseref-shop"], "unknown"),
])
def test_expressions(expression, labels, terms):
    found = evaluate(expression.lower().encode())
    assert (found[0], TERMS[found[1]]) == (labels, terms)


@pytest.mark.parametrize("expression", ["", "or mit", "mit and", "(mit or isc", ")", "mit with"])
def test_broken_expressions_count_as_none(expression):
    assert evaluate(expression.encode()) is None


def test_tags_add_labels():
    found = scan("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x; // under the MIT license")
    assert (found["labels"], found["base_labels"], found["score"]) == ("apache-2,mit", "mit", 1.0)
    assert found["expressions"] == ["(mit or apache-2.0)"]


def test_deeply_nested_and_repeated_tags_end_soon():
    tag = "spdx-license-identifier: "
    assert scan(tag + "(" * 100_000 + "mit" + ")" * 100_000)["labels"] == "mit"
    assert scan(tag * 20_000)["labels"] == "spdx-license-identifier"


def test_empty_table(spark):
    assert document_licenses(documents(spark, [None]).limit(0)).count() == 0
