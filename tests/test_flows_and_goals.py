"""Goals, scheme flows, brokerage, benchmarks and quarantine on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlake.operators import benchmarks, clean, flows, goals
from fundlake.plans import jobs

D, T = dt.date, dt.datetime


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_revised_goals_and_withdrawn_money_count_once(spark):
    goal = "goal_id long, client_id long, goal_name string, target_amount double, target_date date, received_at timestamp_ntz"
    g = spark.createDataFrame([
        (1, 7, " House", 100.0, D(2030, 1, 1), T(2026, 1, 1)), (1, 7, "House ", 200.0, D(2031, 1, 1), T(2026, 2, 1)), (2, 8, "Car", None, D(2030, 1, 1), T(2026, 1, 1)),
        (3, 9, "Trip", 0.0, D(2030, 1, 1), T(2026, 1, 1)), (None, 9, "Lost", 5.0, D(2030, 1, 1), T(2026, 1, 1)), (4, 9, "Boat", 10.0, D(2030, 1, 1), T(2026, 1, 1))], goal)
    money = "goal_investment_id long, goal_id long, folio_id long, allocated_amount double, received_at timestamp_ntz"
    i = spark.createDataFrame([
        (1, 1, 50, 30.0, T(2026, 1, 1)), (2, 1, 50, 20.0, T(2026, 1, 1)), (3, 1, 51, 40.0, T(2026, 1, 1)), (3, 1, 51, 0.0, T(2026, 3, 1)),
        (4, 4, 52, 25.0, T(2026, 1, 1)), (5, None, 52, 99.0, T(2026, 1, 1)), (6, 77, 52, 99.0, T(2026, 1, 1)), (None, 1, 53, 99.0, T(2026, 1, 1)), (7, 2, 54, None, T(2026, 1, 1))], money)
    cleaned = clean.clean_table(g, "goals")
    assert rows(goals.dim_goal(cleaned).select("goal_key", "goal_id", "goal_name", "target_amount")) == [(1, 1, "House", 200.0), (2, 2, "Car", None), (3, 3, "Trip", 0.0), (4, 4, "Boat", 10.0)]
    out = goals.goal_funding(cleaned, clean.clean_table(i, "goal_investments"))
    assert rows(out.drop("client_id", "goal_name", "target_date")) == [
        (1, 200.0, 50.0, 1, 150.0, 25.0), (2, None, 0.0, 0, None, None), (3, 0.0, 0.0, 0, 0.0, None), (4, 10.0, 25.0, 1, 0.0, 250.0)]


def test_switches_cancel_out(spark, odd_dir):
    out = jobs.scheme_monthly_flows(spark, odd_dir)
    for r in out.groupBy("month").agg(F.sum("switched_in").alias("a"), F.sum("switched_out").alias("b")).collect():
        assert r.a == pytest.approx(r.b)
    assert out.agg(F.sum("switched_in")).first()[0] > 0


def test_brokerage_against_trades(spark):
    trades = spark.createDataFrame([(1, 10, 100.0), (2, 10, 200.0), (3, 11, 300.0), (4, 12, 400.0), (5, None, 500.0)], "transaction_id long, folio_id long, amount double")
    paid = spark.createDataFrame([
        (1, 7, 1.0, "BROKERAGE"), (1, None, -0.5, " BROKERAGE "), (2, 7, 2.0, "BROKERAGE"), (2, 8, 1.0, "BROKERAGE"), (3, 7, 3.0, "TRAIL"), (4, 9, 4.0, "BROKERAGE"),
        (5, 9, 5.0, "BROKERAGE"), (6, 9, 6.0, "BROKERAGE"), (None, 9, 7.0, "BROKERAGE"), (None, 9, 8.0, "BROKERAGE"), (None, 9, 8.0, "TRAIL")],
        "transaction_id long, advisor_id long, commission_amount double, commission_type string")
    folios = spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "folio_id long, client_id long")
    clients = spark.createDataFrame([(1, 7), (2, None)], "client_id long, advisor_id long")
    assert rows(flows.brokerage_reconciliation(trades, paid, folios, clients)) == [
        (1, 100.0, 0.5, 7, "paid"), (2, 200.0, 3.0, 7, "other_advisor"), (3, 300.0, None, 7, "unpaid"), (4, 400.0, 4.0, None, "paid"), (5, 500.0, 5.0, None, "paid"),
        (6, None, 6.0, None, "no_purchase"), (None, None, 15.0, None, "no_purchase")]


def test_returns_over_common_days(spark):
    nav = spark.createDataFrame([(1, D(2026, 1, d), float(v)) for d, v in ((1, 10), (2, 12), (3, 99), (4, 18), (5, 9), (5, 9))] + [(1, D(2026, 1, 6), None), (2, D(2026, 1, 1), 5.0), (3, D(2026, 1, 1), 5.0), (3, D(2026, 1, 2), 5.0)],
                                "scheme_id long, nav_date date, nav double")
    index = spark.createDataFrame([(" A", D(2026, 1, d), v) for d, v in ((1, 100.0), (2, 110.0), (4, 220.0), (5, 198.0), (6, 1.0))] + [("A", D(2026, 1, 3), 0.0), ("B", D(2026, 1, 9), 1.0)],
                                  "benchmark_name string, return_date date, index_value double")
    out = {r.scheme_id: r for r in benchmarks.scheme_benchmark_returns(nav, index).collect()}
    assert set(out) == {1, 3} and out[1].day_count == 4 and out[1].first_day == D(2026, 1, 1) and out[1].last_day == D(2026, 1, 5)
    assert out[1].scheme_return == pytest.approx(-10) and out[1].benchmark_return == pytest.approx(98) and out[1].excess_return == pytest.approx(-108)
    x, y = (0.2, 0.5, -0.5), (0.1, 1.0, -0.1)
    mx, my = sum(x) / 3, sum(y) / 3
    want = sum((a - mx) * (b - my) for a, b in zip(x, y)) / (sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y)) ** 0.5
    assert out[1].correlation == pytest.approx(want) and out[3].correlation is None


def test_reasons(spark):
    # made-up trades
    df = spark.createDataFrame([
        (None, 1.0, 1), (None, 0.0, 2), (1, 0.0, 3), (1, 5.0, 2), (1, 5.0, 2), (2, 0.0, 1), (3, 5.0, 9), (3, 0.0, 1)], "transaction_id long, amount double, day int").select(
        "transaction_id", "amount", F.lit(1.0).alias("units"), F.lit(1.0).alias("nav"), F.make_timestamp_ntz(F.lit(2026), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)).alias("received_at"))
    out = clean.rejected_rows(df, "purchases").select("transaction_id", "amount", "reason")
    assert rows(out) == sorted([(None, 1.0, "null_key"), (None, 0.0, "null_key"), (1, 0.0, "invalid"), (1, 5.0, "repeated"), (1, 5.0, "repeated"), (2, 0.0, "invalid"), (3, 0.0, "repeated")], key=str)
