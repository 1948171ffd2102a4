"""What conversations share from their start: a trie of their turns.

Each node is a sequence of turns with which at least one conversation starts. The
conversations are sorted by their turns and cut into shards, so what lies below most
nodes lies in one shard. Each shard packs its part of the trie into a double array and
walks it once for every conversation. A node that a shard shares with its neighbours
lies on the path of the last conversation before it or the first one after it. Only the totals of these
nodes are merged across shards, and every total is a sum, as a shard leaves out
what a neighbour counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.documents import staged
from marketpulse.sources.shipping import ship_package

#: Turns of a shard, about. One conversation always lies in one shard.
SHARD_TURNS = 50_000
#: Conversation ids of a node that shards share, for each row that carries them.
PIECE_IDS = 500

_FREE = -1
_NONE = sha256(b"").hexdigest()

NODES = (
    "key binary, parent_key binary, shard int, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends array<string>, ends_sha256 string"
)


class DoubleArray:
    """A trie over dense ids: the child of slot s by id c is slot base[s] + c, if check of that slot is s.

    Slot 0 is the root. `levels` holds the slots of each depth.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.base, self.check, self.lowest = np.zeros(1024, np.int64), np.full(1024, _FREE), 1
        self.check[0] = 0
        self.levels = [np.zeros(1, np.int64)]
        span = int(ids.max(initial=0)) + 1
        at, rows = np.zeros(len(starts), np.int64), np.flatnonzero(lengths > 0)
        while len(rows):
            step = ids[starts[rows] + len(self.levels) - 1]
            arcs = np.unique(at[rows] * span + step)
            self.levels.append(self._place(arcs // span, arcs % span))
            at[rows] = self.base[at[rows]] + step
            rows = rows[lengths[rows] >= len(self.levels)]

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, _FREE)])

    def _fit(self, steps: np.ndarray) -> int:
        """The first slot from which all `steps` lead to free slots."""
        first, window = self.lowest, max(1, min(256, (1 << 20) // len(steps)))
        while True:
            self._reserve(first + window + int(steps[-1]) + 1)
            tries = first + np.flatnonzero(self.check[first:first + window] == _FREE)
            fits = tries[(self.check[tries[:, None] + steps] == _FREE).all(axis=1)]
            if len(fits):
                return int(fits[0])
            first += window

    def _free_slots(self, count: int) -> np.ndarray:
        size = count
        while True:
            self._reserve(self.lowest + size)
            free = self.lowest + np.flatnonzero(self.check[self.lowest:self.lowest + size] == _FREE)
            if len(free) >= count:
                return free[:count]
            size *= 2

    def _place(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Give every parent a base at which all its children fit; the slots of the children."""
        firsts = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(firsts, append=len(parents))
        for first, count in zip(firsts[counts > 1], counts[counts > 1]):
            parent, children = parents[first], ids[first:first + count]
            base = self._fit(children - children[0]) - children[0]
            self.base[parent], self.check[base + children] = base, parent
        alone = firsts[counts == 1]
        slots = self._free_slots(len(alone))
        self.base[parents[alone]], self.check[slots] = slots - ids[alone], parents[alone]
        while self.lowest < len(self.check) and self.check[self.lowest] != _FREE:
            self.lowest += 1
        return self.base[parents] + ids

    def walk(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The slot that each turn leads to, or -1 from the first turn on that isn't in the trie."""
        slots = np.full(len(ids), -1)
        at, rows, depth = np.zeros(len(starts), np.int64), np.flatnonzero(lengths > 0), 0
        while len(rows):
            turn = starts[rows] + depth
            to = self.base[at[rows]] + ids[turn]
            known = (ids[turn] >= 0) & (to > 0) & (to < len(self.check))
            known[known] = self.check[to[known]] == at[rows][known]
            rows, depth = rows[known], depth + 1
            slots[turn[known]] = at[rows] = to[known]
            rows = rows[lengths[rows] > depth]
        return slots


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """`conv_id` and `turns`, a digest and the number of words of each turn in order.

    `conversations` has a row for each turn: conv_id, turn, role, text. A NULL turn comes first, equal
    turns follow by role and text, and a NULL role or text counts as empty. Repeated
    rows are turns of their own. Rows without a conv_id belong to no conversation and are left out. A
    conversation takes about 30 bytes a turn in one row.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"),
        F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    placed = rows.select("conv_id", F.struct(F.row_number().over(order).alias("place"), "digest", "words").alias("turn"))
    turns = F.array_sort(F.collect_list("turn"))
    return placed.groupBy("conv_id").agg(F.transform(turns, lambda x: F.struct(
        x["digest"].alias("digest"), F.coalesce(x["words"], F.lit(0)).alias("words"))).alias("turns"))


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard; those that it shares with its neighbours have a key and partial totals."""
    rows = rows.sort_by("conv_id").combine_chunks()
    turns = rows["turns"].combine_chunks()
    lengths = pc.list_value_length(turns).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    digests, words = (turns.flatten().field(i) for i in range(2))
    side = rows["side"].to_numpy()
    own = np.flatnonzero(side == 0)
    of_own = np.repeat(side == 0, lengths)
    known = digests.filter(pa.array(of_own)).unique()
    ids = pc.fill_null(pc.index_in(digests, value_set=known), -1).to_numpy().astype(np.int64)

    trie = DoubleArray(ids, starts[own], lengths[own])
    slots = trie.walk(ids, starts, lengths)
    size, parent = len(trie.check), trie.check
    conv_ids = rows["conv_id"].to_numpy()
    visited = slots[of_own]
    members = np.bincount(visited, minlength=size)
    members[0] = len(own)
    least = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(least, visited, np.repeat(conv_ids[own], lengths[own]))
    least[0] = conv_ids[own].min()
    tokens = np.zeros(size, np.int64)
    tokens[visited] = words.to_numpy(zero_copy_only=False)[of_own]

    shared, keys = {-1: np.zeros(size, bool), 1: np.zeros(size, bool)}, {}
    for row in np.flatnonzero(side != 0):
        path = slots[starts[row]:starts[row] + lengths[row]]
        prefix, path = blake2b(digest_size=16), [0, *path[path > 0]]
        for depth, slot in enumerate(path):
            if depth:
                prefix.update(digests[int(starts[row]) + depth - 1].as_py())
            keys[int(slot)] = prefix.digest()
        shared[int(side[row])][path] = True
    before, after = shared[-1], shared[1]

    nodes = np.concatenate(trie.levels)
    below = nodes[1:]
    children = np.bincount(parent[below], ~before[below], size).astype(np.int64)
    leaves = ((np.bincount(parent[below], minlength=size) == 0) & ~after).astype(np.int64)
    saved = (members - ~before) * tokens
    for level in reversed(trie.levels[1:]):
        np.add.at(saved, parent[level], saved[level])
        np.add.at(leaves, parent[level], leaves[level])

    last = np.zeros(len(rows), np.int64)
    last[lengths > 0] = slots[(starts + lengths - 1)[lengths > 0]]
    order = own[np.argsort(last[own], kind="stable")]
    ending, firsts = np.unique(last[order], return_index=True)
    ends = {int(slot): [str(x) for x in part] for slot, part in zip(ending, np.split(conv_ids[order], firsts[1:]))}

    def pieces(slot: int) -> list[str]:
        found = ends.get(slot, [])
        return [",".join(found[i:i + PIECE_IDS]) for i in range(0, len(found), PIECE_IDS)]

    above = [int(x) for x in parent[nodes]]
    shard, depths = rows["shard"][0].as_py(), np.repeat(np.arange(len(trie.levels)), [len(x) for x in trie.levels])
    names = [int(x) for x in nodes]
    return pa.table({
        "key": pa.array([keys.get(x) for x in names], pa.binary()),
        "parent_key": pa.array([keys.get(x) if i else None for i, x in enumerate(above)], pa.binary()),
        "shard": pa.array([shard] * len(nodes), pa.int32()),
        "conv_id": least[nodes], "depth": depths.astype(np.int64),
        "parent_conv_id": pa.array(least[above], mask=depths == 0),
        "n_convs": members[nodes], "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "ends": pa.array([pieces(x) if x in keys else None for x in names], pa.list_(pa.string())),
        "ends_sha256": pa.array([
            None if x in keys else sha256(",".join(ends[x]).encode()).hexdigest() if x in ends else _NONE
            for x in names], pa.string()),
    })


def _digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key over its consecutive pieces, however many there are."""
    key, digest = None, sha256()
    for batch in batches:
        done = []
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = name, sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield pa.RecordBatch.from_pydict({
            "key": pa.array([x for x, _ in done], pa.binary()), "ends_sha256": pa.array([x for _, x in done], pa.string())})
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def _merged(shared: DataFrame) -> DataFrame:
    """The nodes that several shards have parts of, whole."""
    pieces = shared.select("key", "shard", F.posexplode("ends").alias("place", "piece"))
    ends = pieces.repartition("key").sortWithinPartitions("key", "shard", "place").select("key", "piece").mapInArrow(
        _digests_of_ends, "key binary, ends_sha256 string")
    totals = shared.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    return totals.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NONE)))


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row for each distinct start of the conversations in `sequences` (conv_id, turns).

    conv_id is the smallest conversation that starts so, depth the number of turns and parent_conv_id the
    conv_id of the start that is one turn shorter. n_convs counts the conversations, n_children the starts that
    are one turn longer, and n_leaves those in the subtree that nothing follows. saved_tokens are the words that a
    shared copy of each turn saves in the subtree. ends_sha256 is the digest of the ids, in order, of the
    conversations that end here.

    Conversations without turns end at the root. An empty table has no nodes.
    """
    sequences = staged(sequences.select("conv_id", "turns"), "conversation_turns")
    turns = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    placed = staged(
        sequences.repartitionByRange(turns // SHARD_TURNS + 1, "turns", "conv_id").withColumn("shard", F.spark_partition_id()),
        "conversation_shards")
    row = F.struct("turns", "conv_id")
    # One row for each shard, so a single task can hold them.
    order = Window.orderBy("shard")
    edges = placed.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    near = edges.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    rows = placed.withColumn("side", F.lit(0))
    for name, side in ("before", -1), ("after", 1):
        rows = rows.unionByName(near.filter(F.col(name).isNotNull()).select("shard", f"{name}.*", F.lit(side).alias("side")))
    ship_package(sequences.sparkSession)
    nodes = staged(rows.groupBy("shard").applyInArrow(_shard_nodes, NODES), "trie_nodes")

    merged = staged(_merged(nodes.filter("key IS NOT NULL")), "shared_trie_nodes")
    columns = ["parent_key", *(x for x in merged.columns if x not in ("key", "parent_key"))]
    found = nodes.filter("key IS NULL").select(*columns).unionByName(merged.select(*columns))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    return (
        found.filter("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent"))
        .select(*columns).unionByName(found.filter("parent_key IS NULL")).drop("parent_key"))
