"""Numbering rows 1..n without sending a table to a single task.

``row_number()`` over an unpartitioned window sorts the whole table in one task. Here Spark deals the
rows into ranges of about equal size, from a sample of the values, so that neither an extreme id nor a
hot group fills a task; each range is numbered alone and shifted by the size of those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import checkpoint_dir


def number_rows(df: DataFrame, group: Sequence[str], order_by: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 1..n within each group, by ``order_by``, for groups of any size.

    Rows are dealt by ranges of (group, order), so that one group may fill many tasks. Each range counts
    its rows, and numbers start after those of earlier ranges. The ranges are checkpointed, as
    numbering must see the same ones as counting."""
    checkpoint_dir(df.sparkSession)
    by = [*group, *order_by]
    placed = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumns(
        {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).checkpoint()
    # One row per range, and one more for each group: small enough for every task.
    starts = placed.groupBy(*group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.select(*group, "_range", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(F.broadcast(starts), [*group, "_range"]).withColumn(name, F.col("_row") + F.col("_shift")).drop("_range", "_row", "_shift")


def dense_key(df: DataFrame, order_by: Sequence[str], name: str, dense: bool = True) -> DataFrame:
    """Add ``name``: 1..n in ascending ``order_by`` order, no gaps.

    The order columns must be non-null and identify a row. Only they are sorted and stored; the keys are
    then joined to the rows.

    With ``dense=False`` the key is the last order column itself: a key that joins
    and groups exactly like the dense one, for plans (such as the marts) that never
    show surrogate keys and so need not pay for numbering.
    """
    if not dense:
        return df.withColumn(name, F.col(order_by[-1]).cast("long"))
    return df.join(number_rows(df.select(*order_by), [], order_by, name), list(order_by))
