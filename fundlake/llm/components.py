"""Connected components of links between 64-bit nodes, inside a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import checkpoint_dir


def to_stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links that join the same nodes: each node to the smallest of its component."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if np.array_equal(label, before):
            break
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b, long) but the roots; a root is
    the smallest node of its component.

    Alternates two steps until nothing changes: every node links its larger neighbours to the
    smallest node it knows, then its smaller ones. Both are a grouped minimum, which Spark
    combines before the shuffle, and a join, which Spark may split where a node is very common.
    Each turn is checkpointed, so that a lost executor costs one turn and plans stay short."""
    checkpoint_dir(links.sparkSession)
    kept = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        now = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return kept.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = kept.unionByName(kept.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("l")).select("l.a", "l.b").where("a != b")
        kept = small.distinct().checkpoint()
