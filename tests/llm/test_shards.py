"""Shards are contiguous, balanced and gapless."""

from __future__ import annotations

import random
import zlib

from inboxlens.llm import shards

SCHEMA = "doc_id bigint, text string, size string"


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(6)
    docs = [(i, "é" * rng.choice([0, 1, 50, 400])) for i in range(3000)] + [(None, None), (None, "x"), (5, None)] + [(7, "hot")] * 1500
    rng.shuffle(docs)
    got = shards.balanced_shards(spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA).repartition(5), 40).collect()
    crc = lambda t: zlib.crc32((t or "").encode())
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in got) == sorted(
        (str(d), len((t or "").encode()) + 16, crc(t)) for d, t in docs
    )
    by_shard: dict = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r)
    assert set(by_shard) == set(range(40))
    target = sum(r["size"] for r in got) / 40
    last = -1
    for shard in range(40):
        rows = sorted(by_shard[shard], key=lambda r: r.slot)
        assert [r.slot for r in rows] == list(range(len(rows)))
        assert abs(sum(r["size"] for r in rows) - target) <= 816
        ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]


def test_no_documents(spark):
    assert shards.balanced_shards(spark.createDataFrame([], SCHEMA), 40).count() == 0
