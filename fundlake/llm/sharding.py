"""Cutting a corpus into shards of near equal bytes that keep equal texts together.

Texts are ordered by a hash and bundled by its leading bits, so a bundle holds all copies of its
texts. A bundle is never cut. The smallest capacity with which the ordered bundles fit into the
shards is found by binary search; each step fills the shards greedily. The bundles are then cut
there, each shard as close to an even share of what is left as that capacity allows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bundles that texts are dealt into; what is collected has one row for each at most.
BUNDLES = 1 << 17
#: Rows of a bundle beyond this part of all rows are numbered in several tasks.
PARTS = 1 << 12


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``sizes`` fit, in order and uncut, into ``shards``."""
    ends = np.cumsum(sizes)
    low, high = int(max(sizes.max(initial=0), -(-int(ends[-1]) // shards))), int(ends[-1])
    while low < high:
        middle, used, at = (low + high) // 2, 0, 0
        while at < len(ends) and used <= shards:
            at = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + middle, side="right"))
            used += 1
        low, high = (low, middle) if used <= shards else (middle + 1, high)
    return low


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each of ``sizes``: contiguous runs, none larger than the smallest capacity."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    capacity, ends = smallest_capacity(sizes, shards), np.cumsum(sizes)
    starts = ends - sizes
    earliest = [len(sizes)]  # where the rest still fits into the shards that follow
    for _ in range(shards - 1):
        at = earliest[-1]
        earliest.append(int(np.searchsorted(starts, (ends[at - 1] if at else 0) - capacity, side="left")))
    shard, at = np.zeros(len(sizes), np.int64), 0
    for i in range(shards):
        done = ends[at - 1] if at else 0
        even = done + (ends[-1] - done) / (shards - i)
        to = int(np.searchsorted(ends, even))  # the size that crosses the even share goes where it lies closer
        to += to < len(ends) and ends[to] - even < even - (ends[to - 1] if to else 0)
        most = int(np.searchsorted(ends, done + capacity, side="right"))
        to = min(max(to, earliest[shards - 1 - i]), most)
        shard[at:to], at = i, to
    return shard


def assign(sizes: np.ndarray, shards: int) -> np.ndarray:
    """As ``cut``, but sizes of at least an even share of what is left get shards of their own first."""
    shard, rest, alone = np.zeros(len(sizes), np.int64), np.ones(len(sizes), bool), 0
    for i in np.argsort(-sizes, kind="stable")[: shards - 1]:
        if sizes[i] * (shards - alone) < sizes[rest].sum():
            break
        shard[i], rest[i], alone = alone, False, alone + 1
    shard[rest] = alone + cut(sizes[rest], shards - alone)
    return shard


def shard_documents(docs: DataFrame, shards: int, size: Column, text_hash: Column | None = None) -> DataFrame:
    """(row, size, shard, slot) for each of ``docs``, all of whose columns ``row`` holds.

    Shards hold near equal sums of ``size``; rows with equal ``text_hash`` (of the column text, unless
    given) share a shard, null counting as empty. Slots number a shard's rows from 0 without gaps.
    One group of copies larger than an even share gets a shard of its own.

    Only sums by bundle are collected. Slots come from counts of bundles and, where one bundle has
    very many rows, of parts of it, so that no shard is sorted in one task."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit(""))) if text_hash is None else text_hash
    keyed = docs.select(F.struct(*docs.columns).alias("row"), size.alias("size"), F.xxhash64(*docs.columns).alias("order"),
                        F.shiftrightunsigned(text_hash, 64 - BUNDLES.bit_length() + 1).alias("bundle"))
    table = keyed.groupBy("bundle").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toArrow().sort_by("bundle")
    bundle, sizes, rows = (table[c].to_numpy() for c in ("bundle", "size", "n"))
    plan = pa.table({"bundle": bundle, "shard": assign(sizes, shards), "parts": 1 + rows * PARTS // max(1, int(rows.sum()))})
    placed = keyed.join(F.broadcast(docs.sparkSession.createDataFrame(plan)), "bundle").withColumn("part", F.pmod(F.xxhash64("order"), F.col("parts")))
    counts = placed.groupBy("shard", "bundle", "part").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("shard").orderBy("bundle", "part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = counts.select("bundle", "part", before.alias("begin"))
    number = F.row_number().over(Window.partitionBy("bundle", "part").orderBy("order"))
    return placed.join(begins, ["bundle", "part"]).select("row", "size", F.col("shard").cast("int"), (F.col("begin") + number - 1).alias("slot"))
