"""Small made-up documents for the tests of the corpus jobs."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], ids: list[int] | None = None) -> DataFrame:
    rows = [(i, text, None, None, len(text or "")) for i, text in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    numbers = (draw.randrange(vocabulary) for _ in range(words))
    return " ".join("w" + "".join(chr(97 + n // 26**i % 26) for i in range(3)) for n in numbers)


def odd_texts() -> list[str | None]:
    """NULL, empty and blank texts, odd characters, repeated rows and one very long text."""
    return [
        None, "", " ", "\n\t ", "x", "é\U0001f600   café", prose(1, 30), prose(1, 30), "a" * 3000,
        "\x00\x01 zero", "line\nline\n\nline", prose(2, 30_000), "你好 世界",
    ]


def with_odd_columns(docs: DataFrame) -> DataFrame:
    """Extra columns whose names the jobs might use for themselves."""
    return docs.selectExpr(
        "*", "1 AS rows", "2 AS chunk", "3 AS _text", "4 AS _words", "5 AS shard", "6 AS n", "7 AS bucket", "8 AS _row",
        "9 AS `a.b`", "CAST(NULL AS string) AS _kept", "10 AS item_id")
