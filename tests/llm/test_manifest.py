"""Roots and proofs against a hash tree that is built level by level."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from marketpulse.llm.manifest import folded_root, manifest, proof_digest
from tests.llm.corpus import SCHEMA, odd_texts, with_odd_columns


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the siblings of its path."""
    siblings, above = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, i in zip(siblings, above):
            first = i // 8 * 8
            path += leaves[first:i] + leaves[i + 1:first + 8]
        leaves = [digest(*leaves[i:i + 8]) for i in range(0, len(leaves), 8)]
        above = [i // 8 for i in above]
    return leaves[0], siblings


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    def leaf(row: tuple) -> str:
        doc_id, text, lang, source, n_chars = row
        values = [None if x is None else str(x) for x in (doc_id, source, lang, n_chars, text)]
        return digest(*("-" if x is None else f"{len(x.encode())}:{x}" for x in values))

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: plain_tree([x[2] for x in sorted(groups[name])]) for name in names}
    root, upper = plain_tree([trees[name][0] for name in names])
    return sorted(
        (doc_id if known else -1, found, trees[name][0], root, digest(*path, *upper[i]))
        for i, name in enumerate(names)
        for (known, doc_id, found), path in zip(sorted(groups[name]), trees[name][1]))


def check(spark, rows: list[tuple]) -> None:
    docs = with_odd_columns(spark.createDataFrame(rows, SCHEMA)).withColumn("changed", F.upper("text"))
    found = manifest(docs, "changed").select(
        F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", proof_digest(F.col("proof")),
        folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
        folded_root(F.col("delivered_leaf"), F.col("proof")).alias("refolded"), "delivered_leaf").collect()
    assert sorted(tuple(row[:5]) for row in found) == plain_manifest(rows)
    for row in found:
        assert row.folded == row.root
        assert (row.refolded == row.root) == (row.delivered_leaf == row.leaf)


def test_roots_and_proofs_equal_a_plain_tree(spark):
    sizes = {None: 1, "": 8, "de": 9, "en": 520, "es": 64, "fr": 65, "ü": 513, "zz": 2}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    check(spark, [(i * 7 % len(langs), f"text {i}", lang, "web", i) for i, lang in enumerate(langs)])


def test_many_languages_and_odd_rows(spark):
    rows = [(i, text, None, None, None) for i, text in enumerate(odd_texts())]
    rows += [(None, "a", "en", "", 1), (None, None, "en", None, 1), (3, "b", "en", "x", 1), (3, "b", "en", "x", 1), (3, "c", "en", "x", 1)]
    check(spark, rows + [(i, "x", f"lang{i}", None, 1) for i in range(600)])


def test_single_row_and_empty_table(spark):
    check(spark, [(5, "only", "en", None, 4)])
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
