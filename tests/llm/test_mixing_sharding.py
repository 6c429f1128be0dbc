"""Mixing and sharding against plain loops over small rows."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.llm import mixing, sharding

SCHEMA = "doc_id long, text string, source string, size long, name string"


def rows():
    out = [(i, "w " * (i % 40 + 1), f"s{i % 7}" if i % 5 else "s0", -1, "x") for i in range(600)]
    out += [(600 + i, "same text here", None, None, None) for i in range(200)]
    return out + [(None, None, "s1", 0, "y"), (None, "", "empty", 0, "y"), (5, "a\tb\nc", "s2", 3, "y"), (5, "a\tb\nc", "s2", 3, "y")]


def targets(sizes: dict, weights, share, most) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    got, rest, free = {}, share * sum(sizes.values()), set(names)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if rest * weight[s] / total > most * sizes[s]}
        if not over:
            return got | {s: rest * weight[s] / total for s in free}
        got |= {s: most * sizes[s] for s in over}
        rest -= sum(got[s] for s in over)
        free -= over
    return got


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    out = mixing.plan_copies(docs, mixing.count_words("text"), (5, 2, 1), 1.5, 2.0).select("row.*", F.col("size").alias("words"), "source_size", "target", "copies").collect()
    assert len(out) == len(rows())
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in out:
        assert r[5] == len((r.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] += r[5]
        taken[r.source] += r[5] * r.copies
    want = targets(sizes, (5, 2, 1), 1.5, 2.0)
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 3 * 40


def test_mix_is_the_same_for_any_partitions(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    one, two = (sorted(map(tuple, mixing.plan_copies(d, mixing.count_words("text"), (1, 3), 0.7).select("row.doc_id", "row.text", "copies").collect()), key=str)
                for d in (docs.repartition(1), docs.repartition(9)))
    assert one == two
    assert mixing.mix_sources(docs, mixing.count_words("text"), (1, 3), 0.7).count() == sum(r[2] for r in one)


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), mixing.count_words("text")).count() == 0


def fits(sizes, shards, capacity) -> bool:
    used, room = 0, 0
    for s in sizes:
        if s > capacity:
            return False
        if s > room:
            used, room = used + 1, capacity
        room -= s
    return used <= shards


def test_smallest_capacity_is_smallest():
    rng = np.random.default_rng(1)
    for shards in (1, 2, 5, 24):
        sizes = rng.integers(1, 200, 60)
        capacity = sharding.smallest_capacity(sizes, shards)
        assert fits(sizes, shards, capacity) and not fits(sizes, shards, capacity - 1)
        shard = sharding.cut(sizes, shards)
        assert (np.diff(shard) >= 0).all() and np.bincount(shard, sizes).max() <= capacity and shard.max() < shards


def test_shards_keep_copies_and_number_rows(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(4)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    out = sharding.shard_documents(docs, 6, size).select("row.doc_id", "row.text", F.col("size").alias("bytes"), "shard", "slot").collect()
    assert len(out) == len(rows())
    of_text, slots, total = {}, defaultdict(list), defaultdict(int)
    for r in out:
        assert of_text.setdefault(zlib.crc32((r.text or "").encode()), r.shard) == r.shard
        slots[r.shard].append(r.slot)
        total[r.shard] += r.bytes
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(6))
    assert max(total.values()) < 1.5 * sum(total.values()) / 6
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA), 6, size).count() == 0
