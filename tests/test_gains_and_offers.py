"""Capital gains, yearly returns and offers against brute-force versions, and month histories by hand."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.operators import annual_returns, month_history, offers, realized_gains, sip_gaps
from fundlake.plans import jobs

D, T = dt.date, dt.datetime
LEDGER = "event_type string, source_id long, folio_id long, scheme_id long, event_date date, units_delta double, cost_delta double"


def fifo(ledger):
    """Every sale takes units lot by lot, one folio and scheme at a time."""
    out = {}
    for place in {r[2:4] for r in ledger}:
        here = [r for r in ledger if r[2:4] == place]
        lots = [[r, r[5]] for r in sorted((r for r in here if r[0] != "REDEMPTION"), key=lambda r: (r[4], r[0], r[1]))]
        for sale in sorted((r for r in here if r[0] == "REDEMPTION"), key=lambda r: (r[4], r[1])):
            need = -sale[5]
            for lot in lots if None not in place else []:
                take = min(need, lot[1]) if lot[0][4] <= sale[4] else 0
                if take >= 0.00005:
                    out[sale[1], lot[0][0], lot[0][1]] = (take, take * lot[0][6] / lot[0][5], take * sale[6] / sale[5], (sale[4] - lot[0][4]).days)
                    lot[1] -= take
                    need -= take
            if need >= 0.00005:
                out[sale[1], None, None] = (need, None, need * sale[6] / sale[5], None)
    return out


def same_gains(df, ledger):
    got = {(r.redemption_id, r.lot_type, r.lot_id): r for r in df.collect()}
    want = fifo(ledger)
    assert got.keys() == want.keys()
    for key, (units, cost, proceeds, days) in want.items():
        r = got[key]
        assert r.units == pytest.approx(units, abs=1e-5) and r.proceeds == pytest.approx(proceeds, abs=1e-3) and r.days_held == days
        assert (r.cost, r.gain) == (None, None) if cost is None else (r.cost, r.gain) == (pytest.approx(cost, abs=1e-3), pytest.approx(proceeds - cost, abs=1e-3))


def test_sales_use_up_the_oldest_lots(spark):
    rng, rows = random.Random(5), []
    for i in range(1500):  # few days and equal sizes make ties, sales beyond the units held, and exact fits
        kind = rng.choice(["PURCHASE", "SIP", "REDEMPTION", "REDEMPTION"])
        units = rng.choice([0.0001, 1.0, 2.5, 3.3333, 10.0]) * (-1 if kind == "REDEMPTION" else 1)
        rows.append((kind, i, rng.choice([1, 2, 3, 3, 3, None]), rng.choice([7, 8, None]), D(2025, 1, 1) + dt.timedelta(rng.randrange(60)), units, units * rng.choice([9.0, 11.5])))
    same_gains(realized_gains.realized_gains(spark.createDataFrame(rows, LEDGER)), rows)
    assert realized_gains.realized_gains(spark.createDataFrame([], LEDGER)).count() == 0


def test_gains_of_whole_tables(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        same_gains(jobs.realized_gains(spark, folder), [tuple(r) for r in jobs.holding_ledger(spark, folder).collect()])


def test_rates():
    rate = lambda amounts, days, value: annual_returns.nearest_rate(np.array(amounts, float), np.array(days) / 365, value)
    assert rate([100], [365], 110) == pytest.approx(0.1) and rate([100], [730], 81) == pytest.approx(-0.1)
    assert rate([100, -50], [730, 365], 66) == pytest.approx(0.1)  # 121 - 55
    assert rate([60, 40], [365, 365], 110) == rate([100], [365], 110) == pytest.approx(rate([1], [365], 1.1))
    assert rate([100], [365], 1201) is None and rate([100], [365], 0.5) is None and rate([100], [0], 110) is None and rate([], [], 1) is None
    assert rate([100], [365], 100) == pytest.approx(0)
    # (x - 1.1)(x - 1.3) and (x - 0.95)(x - 1.2) have two solutions each, x * x + 1 has none
    assert rate([1, -2.4], [730, 365], -1.43) == pytest.approx(0.1) and rate([1, -2.15], [730, 365], -1.14) == pytest.approx(-0.05)
    assert rate([1], [730], -1) is None


def test_rates_against_a_fine_grid():
    rng, grid = np.random.default_rng(3), np.concatenate([np.linspace(-0.99, 10, 200_001)])
    for _ in range(60):
        n = int(rng.integers(1, 8))
        amounts, years, value = rng.normal(20, 100, n), rng.integers(0, 1500, n) / 365, float(rng.normal(100, 200))
        sums = sum(a * (1 + grid) ** y for a, y in zip(amounts, years)) - value
        crossed = grid[:-1][np.sign(sums[:-1]) != np.sign(sums[1:])]
        got = annual_returns.nearest_rate(amounts, years, value)
        if not (years > 0).any() or not len(crossed):
            assert got is None
        else:
            assert abs(got) == pytest.approx(np.abs(crossed).min(), abs=2e-4)


def test_returns_of_clients(spark):
    flows = spark.createDataFrame([
        (1, 7, D(2025, 1, 1), 60.0), (1, 8, D(2025, 1, 1), 40.0), (1, 9, D(2025, 1, 1), 1e6), (1, 7, D(2026, 1, 2), 5.0), (2, 7, D(2026, 1, 1), 10.0), (None, 7, D(2025, 1, 1), 1.0), (3, 7, D(2026, 5, 1), 1.0)],
        "client_id long, scheme_id long, event_date date, cost_delta double")
    held = spark.createDataFrame([(1, 7, 70.0), (1, 8, 50.0), (1, 9, None), (2, 7, 11.0), (None, 7, 0.0), (3, 7, 0.0)], "client_id long, scheme_id long, market_value double")
    day = spark.createDataFrame([(D(2026, 1, 1),)], "snapshot_date date")
    got = {r.client_id: tuple(r)[1:] for r in annual_returns.client_annual_returns(flows, held, day).collect()}
    assert got == {1: (D(2025, 1, 1), 100.0, 120.0, pytest.approx(20, abs=1e-3)), 2: (D(2026, 1, 1), 10.0, 11.0, None)}


def brute_offers(held):
    holders = {}
    for c, schemes in held.items():
        for s in schemes:
            holders.setdefault(s, set()).add(c)
    out = {}
    for c, mine in held.items():
        scores = {s: sum(len(holders[h] & holders[s]) / len(holders[h]) for h in mine) / len(mine) for s in holders if s not in mine}
        best = sorted((s for s in scores if scores[s] > 0), key=lambda s: (-round(scores[s], 9), s))[:5]
        out |= {(c, i + 1): (s, pytest.approx(scores[s])) for i, s in enumerate(best)}
    return out


@pytest.mark.parametrize("table_schemes", [offers.TABLE_SCHEMES, 3])
def test_offers(spark, table_schemes):
    rng = random.Random(2)
    held = {c: set(rng.sample(range(100, 112), rng.randint(1, 5))) for c in range(60)} | {90: {500}}  # nobody shares the last one
    snapshot = spark.createDataFrame([(c, s, 1.0) for c, ss in held.items() for s in ss] + [(1, 900, 0.0), (None, 100, 5.0), (2, None, 5.0)], "client_id long, scheme_id long, units_held double")
    df = offers.cross_sell_offers(offers.held_schemes(snapshot), table_schemes=table_schemes)
    assert {(r.client_id, r["rank"]): (r.scheme_id, r.score) for r in df.collect()} == brute_offers(held)
    assert offers.cross_sell_offers(offers.held_schemes(snapshot.limit(0)), table_schemes=table_schemes).count() == 0


def test_corrections_restate_closed_months(spark):
    rows = [  # made-up trades: booked in January, corrected in March, cancelled in June; another one arrives in March
        (1, D(2026, 1, 5), 100.1, T(2026, 1, 6)), (1, D(2026, 1, 5), 70.0, T(2026, 3, 1)), (1, D(2026, 1, 5), 0.0, T(2026, 6, 1)),
        (2, D(2026, 1, 9), 5.2, T(2026, 3, 2)), (2, D(2026, 2, 9), 5.2, T(2026, 3, 3)), (None, D(2026, 1, 1), 9.0, T(2026, 4, 1))]
    feed = spark.createDataFrame(rows, "transaction_id long, transaction_date date, amount double, received_at timestamp_ntz").withColumns({"units": F.lit(1.0), "nav": F.lit(1.0)})
    got = sorted(tuple(r)[1:] for r in month_history.restated_months({"purchases": feed}).collect())
    jan, feb, mar, apr, jun = (D(2026, m, 1) for m in (1, 2, 3, 4, 6))
    assert got == [(jan, jan, 1, 100.1, 100.1), (jan, mar, 1, 70.0, -30.1), (jan, apr, 1, 70.0, 0.0), (jan, jun, 0, 0.0, -70.0),
                   (feb, mar, 1, 5.2, 5.2), (feb, apr, 1, 5.2, 0.0), (feb, jun, 1, 5.2, 0.0)]


def test_unpaid_installments(spark):
    plans = spark.createDataFrame([(1, 10, "ACTIVE", 500, D(2026, 1, 1)), (2, 10, "Stopped", 100, D(2026, 1, 1)), (3, None, "ACTIVE", 100, D(2027, 1, 1))],
                                  "sip_id long, folio_id long, status string, sip_amount long, start_date date")
    day = lambda k: D(2026, 1, 1) + dt.timedelta(30 * k)
    paid = spark.createDataFrame([(1, day(0)), (1, day(3)), (1, day(3)), (1, D(2026, 1, 2)), (None, day(1))], "sip_id long, installment_date date")
    got = sorted(tuple(r) for r in sip_gaps.sip_payment_gaps(plans, paid, n=5).collect())
    assert got == [(1, 10, "ACTIVE", 5, 2, 2, day(4), 1500), (2, 10, "Stopped", 5, 0, 5, day(0), 500)]
