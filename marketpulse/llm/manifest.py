"""A manifest of a dataset: one root digest for all rows, and a proof for each.

The rows of a language are the leaves of a hash tree, and the roots of all languages the leaves of a last
tree. A leaf's rank, written with a digit for each level, says where it lies, so a
tree is built by grouping the last digit away, then the next, which nests the nodes as
structs in their parents. One block of leaves is nested at a time. The roots of the blocks are the leaves of the
next, smaller tree. On the way back, blocks meet the path above them, and their nested nodes are
turned into one proof for each leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.documents import staged

#: Nodes that are hashed together.
ARITY = 8
#: Levels that are nested at once; a block has up to ARITY ** LEVELS leaves.
LEVELS = 3
BLOCK = ARITY**LEVELS

_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(text: Column) -> Column:
    """The digest of a row of documents with this text: each value is written with its length, so none can run into the next."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(F.col(name)) for name in ("doc_id", "source", "lang", "n_chars")), field(text)), 256)


def ranked(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """`rows` with `rank`, the place of each in its `tree`, from 0 without gaps, and `total`, how many rows the tree has.

    No task holds a whole tree: rows are sorted into ranges, and each range starts
    where those before it end.
    """
    spark = rows.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, as the ranges could be cut elsewhere when they are worked out a second time.
    placed = staged(
        rows.repartitionByRange(count, tree, *order).sortWithinPartitions(tree, *order).withColumn(
            "_place", F.monotonically_increasing_id()), "ranked_nodes")
    piece = F.shiftright("_place", 33)
    sizes = placed.groupBy(F.col(tree).alias("_tree"), piece.alias("_piece")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    pieces = sizes.groupBy("_tree").agg(F.sum("_rows").alias("total"), F.array_sort(
        F.collect_list(F.struct("_piece", "_first", "_rows"))).alias("_pieces"))
    starts = pieces.select("_tree", "total", F.posexplode("_pieces").alias("_i", "_piece"), "_pieces").select(
        "_tree", "total", "_piece.*",
        F.aggregate(F.slice("_pieces", 1, F.col("_i")), F.lit(0).cast("long"), lambda n, x: n + x["_rows"]).alias("_start"))
    return placed.join(starts, F.col(tree).eqNullSafe(F.col("_tree")) & (piece == F.col("_piece"))).withColumn(
        "rank", F.col("_start") + F.col("_place") - F.col("_first")).select(*rows.columns, "rank", "total")


def _nested(nodes: DataFrame) -> DataFrame:
    """The blocks of all trees: tree, total, block, the block's digest, and its `children` with all nodes below them."""
    digits = [F.floor(F.col("rank") / ARITY**level) % ARITY for level in range(LEVELS)]
    rows = nodes.select(
        "tree", "total", F.floor(F.col("rank") / BLOCK).alias("block"),
        *(digit.alias(f"digit{level}") for level, digit in enumerate(digits)), F.struct("digest", "data").alias("node"),
    ).repartition("tree", "block")
    for level in range(LEVELS):
        keys = ["tree", "total", "block", *(f"digit{i}" for i in range(level + 1, LEVELS))]
        run = F.array_sort(F.collect_list(F.struct(f"digit{level}", "node")))
        rows = rows.groupBy(*keys).agg(F.transform(run, lambda x: x["node"]).alias("children"))
        joined = F.sha2(F.array_join(F.transform("children", lambda x: x["digest"]), ""), 256)
        # A tree ends at the level that has one node.
        digest = F.when(F.col("total") > ARITY**level, joined).otherwise(F.col("children")[0]["digest"])
        rows = rows.withColumn("node", F.struct(digest.alias("digest"), "children"))
    return rows.select("tree", "total", "block", "node.digest", "children")


def _leaves(children: Column, level: int, path: Column) -> Column:
    """All leaves below `children`, nodes of this level, each with its path from the leaf up."""
    digests = F.transform(children, lambda x: x["digest"])

    def below(child: Column, i: Column) -> Column:
        step = F.struct(
            F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
            F.array_join(F.slice(digests, i + 2, F.lit(ARITY)), "").alias("after"))
        longer = F.when(F.col("total") > ARITY**level, F.concat(F.array(step), path)).otherwise(path)
        if level:
            return _leaves(child["children"], level - 1, longer)
        return F.struct(child["digest"].alias("digest"), child["data"].alias("data"), longer.alias("proof"))

    found = F.transform(children, below)
    return F.flatten(found) if level else found


def _forest(nodes: DataFrame) -> list[DataFrame]:
    """The stored blocks of all levels; each tree is a single block in the last one."""
    levels = [staged(_nested(nodes), "manifest_blocks")]
    while (levels[-1].agg(F.max("total")).first()[0] or 0) > BLOCK:
        levels.append(staged(_nested(levels[-1].select(
            "tree", F.col("block").alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"), "digest",
            F.struct("tree", "block").alias("data"))), "manifest_blocks"))
    return levels


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """digest, data, proof, subroot and root for every leaf of `levels`.

    `above` has the path from each tree's top block to the root: tree, block, proof,
    subroot, root. A block and its path meet by grouping, like the nodes below them.
    """
    for blocks in reversed(levels):
        both = blocks.select("tree", "block", "total", "children").unionByName(above, allowMissingColumns=True)
        opened = both.groupBy("tree", "block").agg(*(
            F.first(name, ignorenulls=True).alias(name) for name in ("total", "children", "proof", "subroot", "root")))
        leaves = opened.select(
            F.explode(_leaves(F.col("children"), LEVELS - 1, F.col("proof"))).alias("leaf"), "subroot", "root"
        ).select("leaf.*", "subroot", "root")
        above = leaves.select("data.*", "proof", "subroot", "root") if blocks is not levels[0] else leaves
    return above


def manifest(docs: DataFrame, delivered: str = "text") -> DataFrame:
    """One row for each row of `docs`: doc_id, leaf, subroot, root, proof, delivered_leaf.

    `docs` has the columns doc_id, source, lang, n_chars and text. leaf is the digest of the row, subroot that
    of its language and root that of all rows. proof holds, for each level from the leaf up, the joined digests
    of the nodes before and after it. delivered_leaf is the leaf with the text of the column `delivered`, for
    `verified` to check.

    NULL is a value like any other and differs from empty text; NULL languages form
    one group. Rows are in order of doc_id, missing ones first, then of their digests, so repeated
    rows are leaves of their own and their order changes nothing. An empty table has
    no rows.
    """
    rows = docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("id"), leaf_digest(F.col("text")).alias("digest"),
        leaf_digest(F.col(delivered)).alias("delivered"))
    leaves = ranked(rows, "tree", "id", "digest").select(
        "tree", "rank", "total", "digest", F.struct("id", "delivered").alias("data"))
    languages = _forest(leaves)
    tops = languages[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("lang"), "digest")
    whole = _forest(ranked(tops, "tree", "lang").select("tree", "rank", "total", "digest", F.struct("lang").alias("data")))
    root = whole[-1].select("tree", "block", F.array().cast(_PATH).alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    subroots = _proofs(whole, root).select(
        F.col("data.lang").alias("tree"), F.lit(0).cast("long").alias("block"), "proof", F.col("digest").alias("subroot"), "root")
    return _proofs(languages, subroots).select(
        F.col("data.id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        F.col("data.delivered").alias("delivered_leaf"))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with its proof."""
    return F.aggregate(proof, leaf, lambda below, x: F.sha2(F.concat(x["before"], below, x["after"]), 256))
