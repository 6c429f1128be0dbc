"""Cross-selling: schemes that clients with the same holdings hold, and this client doesn't."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAME = 1e-9  # scores closer than this are equal
TABLE_SCHEMES = 3000  # up to this many held schemes, tasks get their shares as one table (72 MB at most)
CELLS = 2_000_000  # scores that a task holds at a time


def held_schemes(snapshot: DataFrame) -> DataFrame:
    """(client_id, held): the sorted schemes in which each client has units."""
    return snapshot.filter(F.col("client_id").isNotNull() & F.col("scheme_id").isNotNull() & (F.col("units_held") > 0.0001)).groupBy(
        "client_id").agg(F.sort_array(F.collect_set("scheme_id")).alias("held"))


def holding_shares(held: DataFrame) -> DataFrame:
    """(has, other, share): the part of a scheme's holders who also hold the other, for schemes held together.
    Pairs are counted before they are shuffled, so there are at most schemes times schemes of them a task."""
    pairs = held.select(F.explode("held").alias("has"), "held").select("has", F.explode("held").alias("other"))
    both = pairs.groupBy("has", "other").agg(F.count("*").alias("clients"))
    alone = both.filter(F.col("has") == F.col("other")).select("has", F.col("clients").alias("holders"))
    return both.join(alone, "has").select("has", "other", (F.col("clients") / F.col("holders")).alias("share"))


def cross_sell_offers(held: DataFrame, n: int = 5, table_schemes: int = TABLE_SCHEMES) -> DataFrame:
    """The ``n`` best offers of every client in ``held``: (client_id, rank, scheme_id, score).

    The score is the mean share over the schemes that a client holds; equal scores go by scheme id. ``held`` is
    read several times, so store it first. The table of shares is sent to the tasks only if few enough
    schemes are held, which is counted; beyond that, shares are joined to holdings."""
    shares = holding_shares(held)
    ids = [r[0] for r in held.select(F.explode("held").alias("s")).distinct().orderBy("s").limit(table_schemes + 1).collect()]
    if len(ids) > table_schemes:
        return _joined_offers(held, shares, n)
    schemes = np.array(ids, dtype="int64")
    table = np.zeros((len(ids), len(ids)))
    known = shares.toPandas()
    table[np.searchsorted(schemes, known["has"]), np.searchsorted(schemes, known["other"])] = known["share"]
    sent = held.sparkSession.sparkContext.broadcast(table)

    def offers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, CELLS // max(1, len(schemes)))
        for batch in batches:
            for at in range(0, len(batch), step):
                rows = batch.iloc[at:at + step]
                sizes = rows["held"].str.len().to_numpy()
                columns = np.searchsorted(schemes, np.concatenate(rows["held"].to_numpy()))
                scores = np.add.reduceat(sent.value[columns], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
                scores[np.repeat(np.arange(len(rows)), sizes), columns] = 0
                yield best(rows["client_id"].to_numpy(), scores)

    def best(clients: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
        order = np.argsort(-scores, axis=1, kind="stable")
        sorted_scores = np.take_along_axis(scores, order, axis=1)
        level = np.zeros(order.shape, dtype="int64")
        np.cumsum(sorted_scores[:, :-1] - sorted_scores[:, 1:] >= SAME, axis=1, out=level[:, 1:])
        order = np.take_along_axis(order, np.argsort(level * order.shape[1] + order, axis=1), axis=1)[:, :n]
        top = np.take_along_axis(scores, order, axis=1)
        row, rank = np.nonzero(top > 0)
        return pd.DataFrame({"client_id": clients[row], "rank": (rank + 1).astype("int32"), "scheme_id": schemes[order[row, rank]], "score": top[row, rank]})

    return held.mapInPandas(offers, "client_id long, rank int, scheme_id long, score double")


def _joined_offers(held: DataFrame, shares: DataFrame, n: int) -> DataFrame:
    scored = (
        held.select("client_id", F.size("held").alias("size"), F.explode("held").alias("has")).join(shares, "has")
        .groupBy("client_id", F.col("other").alias("scheme_id")).agg((F.sum("share") / F.first("size")).alias("score"))
        .join(held.select("client_id", F.explode("held").alias("scheme_id")), ["client_id", "scheme_id"], "left_anti")
    )
    falling = Window.partitionBy("client_id").orderBy(F.desc("score"), "scheme_id")
    drop = F.coalesce((F.lag("score").over(falling) - F.col("score") >= SAME).cast("int"), F.lit(0))
    level = F.sum("drop").over(falling.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rank = F.row_number().over(Window.partitionBy("client_id").orderBy("level", "scheme_id"))
    return scored.withColumn("drop", drop).withColumn("level", level).withColumn("rank", rank).filter(F.col("rank") <= n).select(
        "client_id", "rank", "scheme_id", "score")
