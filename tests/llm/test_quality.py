"""Counts of the quality rules against a plain version, and verdicts that don't depend on the rules' order."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from marketpulse.llm import quality
from tests.llm.corpus import documents, odd_texts, prose, with_odd_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = odd_texts() + [
    prose(7, 60) + "\n" + prose(7, 60), "a b c " * 40, "# $ % & | <x> " * 20 + prose(8, 60), "a b a b a b c", "\x0b\x0c word \r\nword\r\n",
    "same line here\n" * 6 + prose(9, 70), "a\x85b c　d e",
]


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, repeated = Counter(triples), set()
    for i, triple in enumerate(triples):
        if often[triple] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_match_a_plain_version(spark):
    rows = quality.quality_report(with_odd_columns(documents(spark, TEXTS))).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {i: counts(text) for i, text in enumerate(TEXTS)}
    assert not any(r.kept and r.base_failed for r in rows)


def test_order_of_rules_does_not_change_verdicts(spark):
    rows = quality.measured(documents(spark, TEXTS))
    one, other = quality.default_rules(), quality.default_rules()[::-1]
    assert rows.filter(quality.cascade(one) != quality.cascade(other)).count() == 0


def test_rules_are_ordered_by_what_they_reject_for_their_cost(spark):
    # The second rule rejects most, but all of that is left to it only if the third hasn't been there.
    rejects = [(False, True, True)] * 6 + [(True, False, False)] * 2 + [(False, True, False)]
    assert quality.by_rejections_per_cost(rejects, [1, 7, 2]) == [2, 0, 1]
    assert quality.by_rejections_per_cost(rejects, [1, 1, 2]) == [1, 0, 2]
    assert quality.by_rejections_per_cost([], [3, 1, 2]) == [1, 2, 0]

    rules = quality.default_rules()
    symbols = " ".join(f"#{i} ${i} |{i}" for i in range(40))
    docs = documents(spark, ["", "a b c " * 40] * 9 + [f"{symbols} {prose(i, 60)}" for i in range(9)] + [prose(i, 60) for i in range(9)])
    costs = {rule.name: i + 1 for i, rule in enumerate(reversed(rules))}
    found = quality.ordered(rules, docs, cost=lambda rule, sample: costs[rule.name])
    # Few letters costs less than many symbols and rejects the same texts; all other rules reject none that reach them.
    assert [r.name for r in found] == ["few letters", "much markup", "odd word length", "repeated lines", "many symbols"]
    slow = quality.Rule("slow", F.length(F.regexp_replace(F.repeat("_text", F.lit(50)), "[aeiou]+x", "")) < 0)
    sample = quality.measured(docs).cache()
    assert quality.seconds(slow, sample) > quality.seconds(quality.Rule("fast", F.col("_n_symbols") < 0), sample)


def test_filter_keeps_clean_rows_with_their_columns(spark):
    docs = with_odd_columns(documents(spark, [prose(1, 80), None, "a b c " * 40, prose(1, 80)]))
    kept = quality.kept_documents(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3]
    assert quality.kept_documents(documents(spark, [])).count() == 0
