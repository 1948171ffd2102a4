"""Quality rules for documents, checked as a short-circuit cascade.

Each rule's cost and the documents it rejects are estimated on a sample. The rule with
the most rejections per cost comes first, then the one with the most among the documents
that are left, and so on. A document that one rule rejects is not tested by the rules after it.
The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.documents import computed, own_columns, read_documents

#: Rows at most on which costs and rejections are estimated.
SAMPLE_ROWS = 2000
#: How often a rule is evaluated on each of them, so that its own cost outweighs that of running a job.
REPEATS = 10
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_GAP = "[ \\t\\n\\u000B\\f\\r]+"


@dataclass(frozen=True)
class Rule:
    """Rejects a document when `fails`, over the columns of `measured`, is true."""

    name: str
    fails: Column


def _base_failed() -> Column:
    words = F.col("_n_words")
    return (words < MIN_WORDS) | (F.col("_n_repeat_words") * 100 > words * MAX_REPEATED_PERCENT)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _GAP), lambda w: w != "")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the counts that the rules use, in columns named _n_words and so on.

    A NULL text counts as empty. Repeated words are those inside a window of three
    words that occurs at least twice in the same text.
    """
    rows = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    rows = rows.withColumn("_hashes", F.transform(_words(F.col("_text")), lambda w: F.xxhash64(w)))
    rows = rows.withColumn("_n_words", F.size("_hashes").cast("long"))
    # Lambdas don't look anything up in other columns: Spark might compute those for each element.
    left = F.greatest(F.size("_hashes") - 2, F.lit(0))
    triples = F.when(F.col("_n_words") >= 3, F.transform(
        F.arrays_zip(*[F.slice("_hashes", F.lit(i), left).alias(f"h{i}") for i in (1, 2, 3)]),
        lambda t, i: F.struct(F.xxhash64(t).alias("h"), i.alias("i"))))
    rows = rows.withColumn("_sorted", F.sort_array(triples))
    n = F.size("_sorted")
    pairs = F.zip_with(
        F.slice("_sorted", F.lit(1), F.greatest(n - 1, F.lit(0))), F.slice("_sorted", 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    rows = rows.withColumn(
        "_repeats", F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))
    steps = F.zip_with(
        "_repeats", F.slice("_repeats", 2, F.greatest(F.size("_repeats"), F.lit(1))),
        lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)),
    )
    rows = rows.withColumn(
        "_n_repeat_words", F.coalesce(F.aggregate(steps, F.lit(0), lambda x, y: x + y), F.lit(0)).cast("long"))
    rows = rows.withColumn(
        "_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike("[^ \\t\\n\\u000B\\f\\r]")))
    rows = rows.withColumn("_n_lines", F.size("_lines").cast("long"))
    return rows.withColumns({
        "_n_dup_lines": F.col("_n_lines") - F.size(F.array_distinct("_lines")),
        "_word_chars": F.length(F.translate("_text", " \t\n\u000b\f\r", "")).cast("long"),
        "_n_symbols": F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("long"),
    }).drop("_hashes", "_sorted", "_repeats", "_lines")


def default_rules() -> list[Rule]:
    """Rules that plain prose in any of the corpus's languages passes."""
    text, words = F.col("_text"), F.col("_n_words")
    letters = F.length(F.regexp_replace(text, "[^\\p{L}]+", ""))
    return [
        Rule("many symbols", F.col("_n_symbols") * 10 > words * 3),
        Rule("repeated lines", F.col("_n_dup_lines") * 10 > F.col("_n_lines") * 4),
        Rule("odd word length", (F.col("_word_chars") < words * 2) | (F.col("_word_chars") > words * 15)),
        Rule("few letters", letters * 10 < F.col("_word_chars") * 6),
        Rule("much markup", F.length(F.regexp_replace(text, "<[^<>]{1,200}>", "")) * 2 < F.length(text)),
    ]


def by_rejections_per_cost(rejects: Sequence[Sequence[bool]], costs: Sequence[float]) -> list[int]:
    """The order of rules, given which of them reject each sampled row.

    A rule's rejections are counted on the rows that reach it. Ties go to the cheaper rule.
    """
    order: list[int] = []
    while len(order) < len(costs):
        left = [i for i in range(len(costs)) if i not in order]
        order.append(max(left, key=lambda i: (sum(row[i] for row in rejects) / costs[i], -costs[i])))
        rejects = [row for row in rejects if not row[order[-1]]]
    return order


def seconds(rule: Rule, sample: DataFrame) -> float:
    """The time that `rule` takes on `sample`, beyond that of reading it."""
    repeated = sample.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def taken(fails: Column) -> float:
        started = time.perf_counter()
        repeated.agg(F.count("_text"), F.count_if(fails)).collect()
        return time.perf_counter() - started

    return max(taken(rule.fails) - taken(F.col("_n_words") < 0), 1e-3)


def ordered(rules: Sequence[Rule], docs: DataFrame, sample_rows: int = SAMPLE_ROWS,
            cost: Callable[[Rule, DataFrame], float] = seconds) -> list[Rule]:
    """The rules in the order that rejects most for the least cost on a sample of `docs`.

    The sample is drawn from all partitions and holds at most `sample_rows` rows. Those
    that fail before any rule don't count.
    """
    total = docs.count()
    if not total:
        return list(rules)
    drawn = docs.select("text").sample(min(1.0, sample_rows / total), seed=1).limit(sample_rows)
    sample = computed(measured(drawn)).filter(~_base_failed()).cache()
    rejects = sample.select(*(F.coalesce(rule.fails, F.lit(False)).alias(f"r{i}") for i, rule in enumerate(rules))).collect()
    costs = [cost(rule, sample) for rule in rules]
    sample.unpersist()
    return [rules[i] for i in by_rejections_per_cost(rejects, costs)]


def cascade(rules: Sequence[Rule]) -> Column:
    """True if no rule rejects; a rule is evaluated only if those before it pass."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.fails, False).otherwise(verdict)
    return verdict


def judged(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """`docs` with its counts and the columns _base_failed and _kept.

    Texts under MIN_WORDS words, and texts of which more than
    MAX_REPEATED_PERCENT percent of the words are repeated, fail before any rule.
    """
    rules = ordered(default_rules() if rules is None else rules, docs)
    rows = measured(docs).withColumn("_base_failed", _base_failed())
    return rows.withColumn("_kept", F.when(F.col("_base_failed"), False).otherwise(cascade(rules)))


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns unchanged.

    NULL, empty and very short texts fail. Repeated rows are judged alike, so all stay or none. No rows give no rows.
    """
    rows = docs.select(F.struct(own_columns(docs)).alias("_row"), F.col("text"))
    return computed(judged(rows)).filter("_kept").select("_row.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: its counts and the verdict. A NULL text has counts of 0 and fails."""
    return judged(docs.select("doc_id", "text")).select(
        "doc_id", F.col("_n_words").alias("n_words"), F.col("_word_chars").alias("word_chars"),
        F.col("_n_symbols").alias("n_symbols"), F.col("_n_dup_lines").cast("long").alias("n_dup_lines"),
        F.col("_n_repeat_words").alias("n_repeat_words"),
        F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report of all documents."""
    return quality_report(read_documents(spark, folder))
