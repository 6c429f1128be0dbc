"""Upsert of newly received trade rows into a silver table, the latest copy winning.

The stored table keeps, per key, the copy with the latest arrival time and a
``_live`` flag: a key whose latest copy fails validation stays as a dead row (a
tombstone) so that an older copy arriving afterwards cannot bring it back. Rows are
stored by ``_part``: the trade's month and, within it, a hash of the key. New trades
fall into few months, so a merge rewrites little, and late ones only parts of theirs.

Merging is idempotent: the stored copy wins a tie on arrival time, so merging
the same rows again changes nothing, and a replayed micro-batch of a restarted
stream is harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import trim_strings
from fundlake.operators.clean import positive

DEFAULT_BUCKETS = 4
STORAGE_COLUMNS = ("_live", "_part")


def purchase_is_valid() -> Column:
    return positive("amount", "units", "nav")


def part_of(key: str, day: str, buckets: int) -> Column:
    month = F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))
    return F.concat(month, F.lit("-"), F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("string"))


def latest_copies(batch: DataFrame, key: str, arrival: str) -> DataFrame:
    """Trimmed batch rows, one per non-null key: the latest arrival, ties broken by the
    other columns so the pick is repeatable."""
    b = trim_strings(batch).filter(F.col(key).isNotNull())
    others = [c for c in b.columns if c not in (key, arrival)]
    w = Window.partitionBy(key).orderBy(F.col(arrival).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in others])
    return b.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def stored_rows(rows: DataFrame, key: str, day: str, buckets: int, valid: Callable[[], Column] = purchase_is_valid) -> DataFrame:
    """Rows in stored form: with their ``_live`` flag and ``_part``."""
    return rows.withColumn("_live", valid()).withColumn("_part", part_of(key, day, buckets))


def touched_parts(stored: DataFrame, batch: DataFrame, key: str) -> list[str]:
    """The parts that hold a key of the batch or will: a correction may move a trade to another month."""
    held = stored.select(key, "_part").join(batch.select(key), key, "left_semi").select("_part")
    return [r[0] for r in held.union(batch.select("_part")).distinct().collect()]


def merge_rows(old: DataFrame, batch: DataFrame, key: str = "transaction_id", arrival: str = "received_at") -> DataFrame:
    """The rows of all touched parts after the merge: ``old`` has their stored rows and ``batch`` one new
    row per key, both in stored form. Keys outside the batch keep their row."""
    w = Window.partitionBy(key).orderBy(F.col(arrival).desc_nulls_last(), F.col("_new").asc())
    both = old.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
    return both.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "_new")


def live(stored: DataFrame) -> DataFrame:
    """The table as readers see it: live rows without the storage columns."""
    return stored.filter(F.col("_live")).drop(*STORAGE_COLUMNS)
