"""Dense keys under any partitioning, and the latest-copy merge against a one-shot clean."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundlake.operators import clean, merge
from fundlake.operators.keys import dense_key
from fundlake.session import work_dir
from fundlake.sources.raw import read_raw
from fundlake.sources.versions import VersionedTable
from fundlake.streaming import trade_feed


def test_dense_key_is_one_to_n_in_order(spark):
    ids = [7, 3, 10**15, 42, 5, 999999, 2**40 + 1, 8]
    for parts in (1, 3, 8):
        df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(parts)
        got = sorted((r.id, r.k) for r in dense_key(df, ["id"], "k").collect())
        assert got == [(i, n + 1) for n, i in enumerate(sorted(ids))]


def test_dense_key_with_prefix_column(spark):
    rows = [("TRAIL", 5), ("BROKERAGE", 9), ("BROKERAGE", 1), ("TRAIL", 2)]
    df = spark.createDataFrame(rows, "t string, id bigint")
    got = sorted((r.t, r.id, r.k) for r in dense_key(df, ["t", "id"], "k").collect())
    assert got == [("BROKERAGE", 1, 1), ("BROKERAGE", 9, 2), ("TRAIL", 2, 3), ("TRAIL", 5, 4)]


def test_dedupe_keeps_latest_then_validates(spark):
    ts = dt.datetime
    # made-up feed rows: a valid purchase later cancelled (amount 0), and one corrected
    rows = [
        (1, 10, 5, dt.date(2024, 1, 1), " PURCHASE ", 100.0, 10.0, 10.0, ts(2024, 1, 1)),
        (1, 10, 5, dt.date(2024, 1, 1), "PURCHASE", 0.0, 0.0, 10.0, ts(2024, 2, 1)),
        (2, 10, 5, dt.date(2024, 1, 2), "PURCHASE", 50.0, 5.0, 10.0, ts(2024, 1, 2)),
        (2, 10, 5, dt.date(2024, 1, 2), "PURCHASE", 70.0, 7.0, 10.0, ts(2024, 3, 2)),
        (None, 10, 5, dt.date(2024, 1, 2), "PURCHASE", 70.0, 7.0, 10.0, ts(2024, 3, 2)),
    ]
    schema = ("transaction_id bigint, folio_id bigint, scheme_id bigint, transaction_date date, transaction_type string, "
              "amount double, units double, nav double, received_at timestamp_ntz")
    out = clean.clean_purchases(spark.createDataFrame(rows, schema)).collect()
    assert [(r.transaction_id, r.amount) for r in out] == [(2, 70.0)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_equals_one_shot_clean_whatever_the_cutoff(spark, small_dir):
    purchases = read_raw(spark, small_dir, "purchases")
    want = _rows(clean.clean_purchases(purchases))
    for cutoff in (dt.datetime(2024, 6, 1), dt.datetime(2026, 1, 1)):
        table = os.path.join(work_dir(spark, "merge-test"), "t")
        before = purchases.filter(F.col("received_at") < F.lit(cutoff))
        after = purchases.filter(F.col("received_at") >= F.lit(cutoff))
        trade_feed.create_table(spark, table, clean.clean_purchases(before), buckets=4)
        trade_feed.upsert(spark, table, after, buckets=9)  # the table keeps its own number
        assert _rows(trade_feed.read_live(spark, table).select(*purchases.columns)) == want
        # merging the same batch again changes nothing
        trade_feed.upsert(spark, table, after, buckets=4)
        assert _rows(trade_feed.read_live(spark, table).select(*purchases.columns)) == want


def test_out_of_order_copy_cannot_revive_a_cancelled_key(spark):
    ts = dt.datetime
    schema = ("transaction_id bigint, folio_id bigint, scheme_id bigint, transaction_date date, transaction_type string, "
              "amount double, units double, nav double, received_at timestamp_ntz")
    # made-up rows: the cancellation arrives in the stream before the older original
    cancel = spark.createDataFrame([(1, 1, 1, dt.date(2024, 1, 1), "PURCHASE", 0.0, 0.0, 10.0, ts(2024, 2, 1))], schema)
    original = spark.createDataFrame([(1, 1, 1, dt.date(2024, 1, 1), "PURCHASE", 100.0, 10.0, 10.0, ts(2024, 1, 1))], schema)
    table = os.path.join(work_dir(spark, "merge-test"), "t")
    trade_feed.upsert(spark, table, cancel, buckets=2)
    trade_feed.upsert(spark, table, original, buckets=2)
    assert trade_feed.read_live(spark, table).count() == 0
    assert VersionedTable(spark, table).read().filter(~F.col("_live")).count() == 1


TRADES = "transaction_id bigint, transaction_date date, amount double, units double, nav double, received_at timestamp_ntz"


def test_a_stop_before_the_switch_loses_nothing(spark, monkeypatch):
    day, ts = dt.date, dt.datetime
    table = os.path.join(work_dir(spark, "merge-test"), "t")
    trade_feed.upsert(spark, table, spark.createDataFrame([(i, day(2024, 1 + i % 3, 1), 5.0, 1.0, 5.0, ts(2024, 5, 1)) for i in range(30)], TRADES), buckets=2)
    before = _rows(trade_feed.read_live(spark, table))
    # a correction moves trade 3 to another month, and trade 4 is cancelled
    batch = spark.createDataFrame([(3, day(2024, 9, 1), 7.0, 1.0, 7.0, ts(2024, 6, 1)), (4, day(2024, 2, 1), 0.0, 0.0, 5.0, ts(2024, 6, 1))], TRADES)
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "switch", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            trade_feed.upsert(spark, table, batch)
    assert _rows(trade_feed.read_live(spark, table)) == before
    old = VersionedTable(spark, table)
    trade_feed.upsert(spark, table, batch)
    after = _rows(trade_feed.read_live(spark, table))
    assert [r[:2] for r in after if r[0] in (3, 4)] == [(3, day(2024, 9, 1))] and len(after) == 29
    kept = VersionedTable(spark, table).parts
    assert sum(kept.get(p) == f for p, f in old.parts.items()) >= len(old.parts) - 2  # other parts were not rewritten
    with pytest.raises(RuntimeError):
        old.switch({})


def test_keys_with_an_extreme_id_come_from_even_ranges(spark):
    ids = spark.range(40_000).selectExpr("if(id = 77, 9000000000000000000, id) as id").repartition(8)
    rows = dense_key(ids, ["id"], "k").orderBy("id").collect()
    assert [r.k for r in rows] == list(range(1, 40_001))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = [len(p) for p in ids.repartitionByRange("id").rdd.glom().collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(sizes) <= 2 * 40_000 / len(sizes)


def test_stream_ends_with_clean_purchases(spark, small_dir):
    base = work_dir(spark, "stream-test")
    q = trade_feed.start_purchase_stream(spark, f"{small_dir}/purchases.parquet", f"{base}/t", f"{base}/ckpt")
    q.awaitTermination()
    purchases = read_raw(spark, small_dir, "purchases")
    got = _rows(trade_feed.read_live(spark, f"{base}/t").select(*purchases.columns))
    assert got == _rows(clean.clean_purchases(purchases))
    # a restart from the same checkpoint finds nothing new and changes nothing
    q2 = trade_feed.start_purchase_stream(spark, f"{small_dir}/purchases.parquet", f"{base}/t", f"{base}/ckpt")
    q2.awaitTermination()
    assert _rows(trade_feed.read_live(spark, f"{base}/t").select(*purchases.columns)) == got


def test_stored_rows_are_bucketed(spark):
    df = spark.createDataFrame([(i, 1.0, 1.0, 1.0) for i in range(20)], "transaction_id bigint, amount double, units double, nav double").withColumn("day", F.lit(dt.date(2024, 2, 9)))
    parts = {r._part for r in merge.stored_rows(df, "transaction_id", "day", 4).collect()}
    assert 1 < len(parts) and parts <= {f"2024-02-{i}" for i in range(4)}


def test_stream_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/purchases.parquet")
    rows.repartition(3).write.parquet(f"{tmp_path}/purchases.parquet")
    query = trade_feed.start_purchase_stream(spark, f"{tmp_path}/purchases.parquet", f"{tmp_path}/t", f"{tmp_path}/ckpt")
    query.awaitTermination()
    from fundlake.operators.clean import clean_purchases
    assert trade_feed.read_live(spark, f"{tmp_path}/t").count() == clean_purchases(rows).count() > 0
