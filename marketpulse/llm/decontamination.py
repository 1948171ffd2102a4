"""Benchmark passages in training documents, also with some words replaced.

Every place of a text gives one hash per mask, over the words at the mask's
positions; the others are ignored, so a replaced word there does not matter. The
hashes of the benchmark and of the documents are joined. Each pair of places that
share a hash puts a benchmark item beside a document, and the words around it are
then compared one by one. Items too short for that are found as exact runs of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketpulse.llm.documents import computed, own_columns, read_documents

#: Word positions that count, for each mask. Of the pairs of words that make up a stretch, enough stay whole for two of
#: them to be at most six words apart, however the words that may differ are spread.
MASKS = ((0, 1, 2, 3), (0, 1, 4, 5), (0, 1, 6, 7))
#: Items with fewer words are only found as they are.
SPAN = 8
#: A leak has a stretch of so many words, or the whole item if it is shorter, with at least this part equal.
STRETCH = 12
EQUAL = 0.75
#: Numbers of 64 bits in the table of the benchmark's word pairs.
PAIR_TABLE = 4096
#: Rows of benchmark hashes up to which they are sent to every executor.
BROADCAST_ROWS = 200_000


def _hashed(rows: DataFrame, text: str) -> DataFrame:
    """`rows` with _words, a hash of each word of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return rows.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))


def _word(at: Column) -> Column:
    return F.get(F.col("_words"), at)


def _places() -> Column:
    """The position of each word."""
    return F.when(F.size("_words") > 0, F.sequence(F.lit(0), F.size("_words") - 1)).otherwise(
        F.array().cast("array<int>"))


def _pair(at: Column) -> Column:
    """A hash of the two words that all masks use."""
    return _word(at).bitwiseXOR(F.shiftleft(_word(at + 1), 1))


def _slot(pair: Column) -> Column:
    return pair.bitwiseAND(F.lit(PAIR_TABLE - 1))


def _bit(pair: Column) -> Column:
    return F.shiftright(pair, 20).bitwiseAND(F.lit(63)).cast("int")


def _seeds(rows: DataFrame, places: Column, masks: dict[int, tuple[int, ...]], *keep: str) -> DataFrame:
    """A row for every mask at each of `places` where it doesn't reach over the end: `keep`, at and seed."""
    rows = rows.select(*keep, "_words", places.alias("_places"))
    seeds = F.flatten(F.transform("_places", lambda at: F.array(*[
        F.when(at + mask[-1] < F.size("_words"), F.struct(
            at.alias("at"), F.xxhash64(F.lit(number), *[_word(at + i) for i in mask]).alias("seed")))
        for number, mask in masks.items()
    ])))
    return rows.select(*keep, F.explode(F.filter(seeds, lambda x: x.isNotNull())).alias("_found")).select(
        *keep, "_found.at", "_found.seed")


def _pair_table(items: DataFrame) -> Column:
    """How the benchmark's masks can begin, as bits of an array of fixed length; its rows tell which bits are set.

    That is with any pair of words, or with the only word of an item.
    """
    begins = F.when(F.size("_words") == 1, F.col("_words")).otherwise(F.transform(_places(), _pair))
    pairs = items.select(F.explode(begins).alias("pair")).filter("pair IS NOT NULL")
    slots = pairs.groupBy(_slot(F.col("pair")).cast("int").alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shiftright(pair, 20) & 63 AS int))")).alias("bits"))
    filled = dict(slots.collect())
    return F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(PAIR_TABLE))), ",").cast("array<bigint>")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, doc_word, n_equal and n_words: the benchmark items that documents contain.

    `docs` has doc_id and text, `benchmark` item_id and text. A row says that the
    item's n_words words, put beside the document from word number doc_word on (which
    can lie before its start), have n_equal words in common with it there, STRETCH of
    them close together but for replaced ones. Items under SPAN words are found where
    all their words stand in a row. NULL texts contain nothing. Repeated rows give one.
    """
    items = _hashed(benchmark.select("item_id", "text"), "text").select("item_id", "_words")
    table = _pair_table(items)
    short = [n for n, in items.filter(F.size("_words").between(1, SPAN - 1)).select(F.size("_words")).distinct().collect()]
    masks, runs = dict(enumerate(MASKS)), {len(MASKS) + n: tuple(range(n)) for n in short}
    known = _seeds(items.filter(F.size("_words") >= SPAN), _places(), masks, "item_id")
    for number, run in runs.items():
        known = known.unionByName(_seeds(
            items.filter(F.size("_words") == len(run)), F.array(F.lit(0)), {number: run}, "item_id"))
    known = known.select("item_id", F.col("at").alias("item_at"), "seed").distinct()
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)

    def begins(first: Column) -> Column:
        return F.getbit(F.get(table, _slot(first).cast("int")), _bit(first)) == 1

    likely = F.filter(_places(), lambda at: begins(_pair(at)) | begins(_word(at)) if 1 in short else begins(_pair(at)))
    hits = _seeds(_hashed(docs.select("doc_id", "text"), "text"), likely, masks | runs, "doc_id").join(known, "seed").select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("doc_word")).distinct()
    beside = (
        docs.select("doc_id", "text").join(hits, "doc_id").transform(_hashed, "text")
        .select("doc_id", "item_id", "doc_word", F.col("_words").alias("_text"))
        .join(items, "item_id")
    )
    equal = F.transform("_words", lambda word, i: F.when(
        F.col("doc_word") + i >= 0, F.coalesce((F.get("_text", F.greatest(F.col("doc_word") + i, F.lit(0))) == word).cast("int"), F.lit(0))
    ).otherwise(0))
    beside = beside.withColumn("_equal", equal).withColumn("_length", F.least(F.size("_words"), F.lit(STRETCH)))
    sums = F.transform(
        F.sequence(F.lit(1), F.size("_words") - F.col("_length") + 1),
        lambda at: F.aggregate(F.slice("_equal", at, F.col("_length")), F.lit(0), lambda x, y: x + y))
    best = F.row_number().over(Window.partitionBy("doc_id", "item_id").orderBy(F.desc("n_equal"), "doc_word"))
    return (
        computed(beside).filter(F.array_max(sums) >= F.ceil(F.col("_length") * EQUAL))
        .select("doc_id", "item_id", "doc_word", F.aggregate("_equal", F.lit(0), lambda x, y: x + y).alias("n_equal"),
                F.size("_words").alias("n_words"))
        .withColumn("_best", best).filter("_best = 1").drop("_best")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` whose text contains no benchmark item, with their columns unchanged.

    Rows are told apart by their texts, so it doesn't matter whether doc_id is NULL or
    repeated. NULL and empty texts stay, and so do all copies of a clean row.
    """
    text = F.sha2("text", 256)
    leaks = find_leaks(docs.select(text.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, text == leaks["_leak"], "left_anti").select(own_columns(docs))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which items of the benchmark."""
    return find_leaks(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
