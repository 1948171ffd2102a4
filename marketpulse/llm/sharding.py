"""Placement of documents on training shards by a weighted hash tree.

The tree has three levels: regions, their racks, and their shards. At each level
a document draws one number per child from a hash of its key and the child's
name, scaled by the child's weight, and descends into the smallest. When the
weights in one subtree change, the draws of all other nodes stay the same, so
documents move only into, out of or within that subtree. Capacity that is added
as a region of its own takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketpulse.llm.documents import read_documents


#: Bytes of a stored document besides its text.
HEADER_BYTES = 16


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Shards numbered from 0, `shards` to a rack and `racks` to a region."""
    return [
        Shard((r * racks + k) * shards + s, f"region{r}", f"rack{k}")
        for r in range(regions) for k in range(racks) for s in range(shards)
    ]


def with_new_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"added{number}", "rack0", weight)]


def _tree_literal(tree: Sequence[Shard]) -> Column:
    """Regions with their racks with their shards, each with its path and weight."""
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with a positive weight")

    def node(path: str, members: list[Shard], inner: Column) -> Column:
        weight = float(sum(s.weight for s in members))
        return F.struct(F.lit(path).alias("path"), F.lit(weight).alias("weight"), inner.alias("inner"))

    regions = []
    for region in dict.fromkeys(s.region for s in live):
        in_region = [s for s in live if s.region == region]
        racks = []
        for rack in dict.fromkeys(s.rack for s in in_region):
            in_rack = [s for s in in_region if s.rack == rack]
            shards = [node(f"{region}/{rack}/{s.number}", [s], F.lit(s.number)) for s in in_rack]
            racks.append(node(f"{region}/{rack}", in_rack, F.array(*shards)))
        regions.append(node(region, in_region, F.array(*racks)))
    return F.array(*regions)


def _descend(children: Column, key: Column) -> Column:
    """What lies below the child with the smallest draw.

    -ln(u) / weight is exponential with the child's weight as its rate, so each
    child wins with a chance in proportion to its weight.
    """
    def draw(child: Column, i: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), i.alias("i"))

    return F.get(children, F.array_min(F.transform(children, draw))["i"])["inner"]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that a key descends to.

    Equal keys share a shard; NULL counts as one key. Shards of weight 0 get none.
    """
    key = F.coalesce(key.cast("string"), F.lit(""))
    return _descend(_descend(_descend(_tree_literal(tree), key), key), key)


def with_slots(placed: DataFrame, shard: str, order: str, slot: str = "slot", pieces: int | None = None) -> DataFrame:
    """`placed` with a number for each row within its shard, from 0 without gaps.

    A shard is numbered in `pieces` parts (as many as shuffle partitions unless
    given), so no task holds a whole shard: parts are counted first, and each
    row's number starts at the total of the parts before its own. Rows that tie
    in `order` get different numbers in any order.
    """
    spark = placed.sparkSession
    pieces = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rest = [c for c in placed.columns if c != shard]
    rows = placed.withColumn("_part", F.pmod(F.xxhash64(*rest), F.lit(pieces)).cast("int"))
    sizes = rows.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(shard).alias("_shard"), F.col("_part").alias("_of"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_part").orderBy(order)
    numbered = rows.withColumn("_row", F.row_number().over(within))
    return (
        numbered.join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_part") == F.col("_of")))
        .withColumn(slot, F.col("_start") + F.col("_row") - 1)
        .drop("_part", "_row", "_shard", "_of", "_start")
    )


def place_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Where every document lies under `tree`, and where it would lie under `grown`.

    One row per document with doc_id, the size in bytes that it takes on disk
    (its UTF-8 text and a header of 16 bytes), the text's checksum, its shard, its
    slot there and its shard in the grown tree. A NULL text counts as empty; other
    columns of `docs` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return with_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 40 equal shards, and on 41 after adding one."""
    tree = even_tree(regions=5, racks=4, shards=2)
    return place_documents(read_documents(spark, folder), tree, with_new_region(tree))
