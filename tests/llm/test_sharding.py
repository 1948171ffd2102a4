"""Placement of documents: one law, gapless slots, and what moves when the tree changes."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from marketpulse.llm.sharding import Shard, even_tree, place_documents, shard_of, with_new_region
from tests.llm.corpus import documents, odd_texts, with_odd_columns

TREE = even_tree(regions=2, racks=2, shards=2)


def test_one_row_each_with_gapless_slots(spark):
    texts = odd_texts() * 20
    rows = place_documents(with_odd_columns(documents(spark, texts)), TREE, with_new_region(TREE)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots: dict[int, list[int]] = {}
    for row in rows:
        raw = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        assert row.grown_shard in (row.shard, len(TREE))
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_shares_follow_weights_and_moves_stay_in_their_subtree(spark):
    def placed(tree: list[Shard]) -> list[int]:
        return [r[0] for r in spark.range(20_000).select(shard_of(F.col("id"), tree)).collect()]

    before = placed(TREE)
    changed = [Shard(s.number, s.region, s.rack, 3.0 if s.number == 0 else 1.0) for s in TREE]
    after = placed(changed)
    assert all(abs(n - 2500) < 250 for n in Counter(before).values())
    assert abs(Counter(after)[0] - 6000) < 400
    assert all(0 in (a, b) or a // 4 == 0 or a == b for a, b in zip(after, before))


def test_no_rows_and_repeated_ids(spark):
    assert place_documents(documents(spark, []), TREE, TREE).count() == 0
    rows = place_documents(documents(spark, ["a", "a", "b"], ids=[1, 1, 1]), TREE, TREE).collect()
    assert sorted(r.slot for r in rows) == [0, 1, 2] and len({r.shard for r in rows}) == 1
