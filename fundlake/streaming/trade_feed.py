"""Ingest the purchase feed into silver purchases, as a batch merge or a stream.

Both paths merge by :mod:`fundlake.operators.merge` and write only the parts that a batch
touches, as a new version of the table: a merge that stops half-way leaves the old one.

The stream reads new purchase files with no watermark, so rows arriving late by
any amount are merged; its checkpoint records which files each micro-batch
took, and a micro-batch replayed after a restart merges to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators import merge
from fundlake.schemas import RAW_SCHEMAS
from fundlake.session import checkpoint_dir
from fundlake.sources.versions import VersionedTable


def create_table(spark: SparkSession, path: str, rows: DataFrame, key: str = "transaction_id", day: str = "transaction_date",
                 buckets: int = merge.DEFAULT_BUCKETS) -> None:
    """Start (or replace) a stored table from rows already in silver form. The number of buckets stays with the table."""
    table = VersionedTable(spark, path)
    table.replace(merge.stored_rows(rows, key, day, buckets), table.parts, {"buckets": buckets})


def upsert(spark: SparkSession, path: str, batch: DataFrame, key: str = "transaction_id", day: str = "transaction_date",
           arrival: str = "received_at", buckets: int = merge.DEFAULT_BUCKETS) -> None:
    """Merge ``batch`` into the stored table at ``path``; ``buckets`` counts only where it creates the table."""
    checkpoint_dir(spark)
    table = VersionedTable(spark, path)
    settings = table.settings or {"buckets": buckets}
    new = merge.stored_rows(merge.latest_copies(batch, key, arrival), key, day, settings["buckets"])
    if not table.version:
        return table.replace(new, (), settings)
    new = new.checkpoint()
    parts = merge.touched_parts(table.read(), new, key)
    table.replace(merge.merge_rows(table.read(parts), new, key, arrival), parts)


def read_live(spark: SparkSession, path: str) -> DataFrame:
    return merge.live(VersionedTable(spark, path).read())


def start_purchase_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    buckets: int = merge.DEFAULT_BUCKETS, files_per_batch: int | None = None, available_now: bool = True,
):
    """Start the stream from ``source``, a folder of purchase Parquet files or a single file,
    into the stored table; returns the StreamingQuery."""
    reader = spark.readStream.schema(RAW_SCHEMAS["purchases"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parent, _, name = source.rstrip("/").rpartition("/")
    stream = reader.parquet(f"{parent}/{{{name}}}")  # as a pattern, since a plain path may not be a file

    def merge_batch(df: DataFrame, batch_id: int) -> None:
        upsert(df.sparkSession, table_path, df, buckets=buckets)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
