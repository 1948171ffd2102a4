"""The trie of conversation starts against a plain count of all prefixes."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from marketpulse.llm import conversation_trie
from marketpulse.llm.conversation_trie import DoubleArray, prefix_nodes, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_nodes(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(found)) for c, found in turns.items()}
    members = defaultdict(list)
    for c in sorted(paths):
        for depth in range(len(paths[c]) + 1):
            members[paths[c][:depth]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((
        found[0], len(node), members[node[:-1]][0] if node else None, len(found), children[node], leaves[node],
        saved[node], sha256(",".join(str(c) for c in found if paths[c] == node).encode()).hexdigest(),
    ) for node, found in members.items())


def nodes_of(spark, rows: list[tuple]) -> list[tuple]:
    found = prefix_nodes(turn_sequences(spark.createDataFrame(rows, SCHEMA)))
    return sorted(tuple(row) for row in found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect())


def chats(seed: int, count: int) -> list[tuple]:
    """Chats made up for the test; few different turns, so that many starts are shared."""
    draw, rows = random.Random(seed), []
    for conv_id in range(count):
        if conv_id % 3 == 0:  # a third of all chats are the same one
            rows += [(conv_id, i, "user", f"same words {i}") for i in range(3)]
        else:
            rows += [(conv_id, i, draw.choice(["user", None]), draw.choice(["a b", "c", "", None, "d e f"]))
                     for i in range(draw.randrange(1, 6))]
    return rows


@pytest.mark.parametrize("shard_turns", [40, 50_000])
def test_nodes_equal_a_plain_count(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rows = chats(1, 150)
    assert nodes_of(spark, rows) == plain_nodes(rows)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", 20)
    rows = [
        (1, None, "user", "first of all"), (1, 0, "user", "hello"), (1, 0, "user", "hello"), (1, 0, None, None),
        (2, 0, "us", "erhello"), (2, 5, "user", "x" * 10_000), (3, 0, "user", "hello"),
        *((4, i, "user", "again") for i in range(300)), *((5, i, "user", "again") for i in range(299)),
    ]
    assert nodes_of(spark, rows + [(None, 1, "user", "nobody")]) == plain_nodes(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    sequences = turn_sequences(spark.createDataFrame([(7, 0, "user", "hello")], SCHEMA))
    empty = sequences.selectExpr("conv_id + 1 AS conv_id", "slice(turns, 1, 0) AS turns")
    root = prefix_nodes(sequences.unionByName(empty)).filter("depth = 0").first()
    assert (root.conv_id, root.n_convs, root.ends_sha256) == (7, 2, sha256(b"8").hexdigest())
    assert [row.n_leaves for row in prefix_nodes(empty).collect()] == [1]


def test_empty_table(spark):
    assert nodes_of(spark, []) == []


def test_double_array_holds_exactly_its_sequences():
    draw = np.random.default_rng(5)
    ids = draw.integers(0, 3000, 9000)
    starts, lengths = np.arange(0, 9000, 3), np.full(3000, 3)
    trie = DoubleArray(ids, starts, lengths)
    slots = trie.walk(ids, starts, lengths)
    prefixes = {tuple(ids[i:i + n]) for i in starts for n in (1, 2, 3)}
    assert (slots > 0).all() and len(np.unique(slots)) == len(prefixes) == sum(len(x) for x in trie.levels) - 1
    others = draw.integers(-1, 3000, 3000)
    found = trie.walk(others, np.arange(3000), np.ones(3000, np.int64))
    assert ((found > 0) == np.isin(others, ids[starts])).all()
