"""Money-weighted yearly returns: the constant yearly rate at which a client's payments would have
grown to what they are worth today."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

LOWEST, HIGHEST = -0.99, 10.0  # yearly rates that are searched


def nearest_rate(amounts: np.ndarray, years: np.ndarray, value: float) -> float | None:
    """The rate r nearest 0 with sum(amounts * (1 + r) ** years) = value; None if there is none in range.

    With s = log(1 + r), the terms that add and those that subtract both grow with s. Their values at the ends
    of an interval therefore bound the sum and its slope inside it: intervals that can't hold a solution
    are skipped, those with a one-way slope are halved to the solution, and others are split."""
    if not len(years) or not np.any(years > 0):
        return None
    amounts, years = np.append(amounts, -value), np.append(years, 0.0)
    terms = np.stack([np.maximum(amounts, 0), np.maximum(-amounts, 0)])
    terms = np.concatenate([terms, terms * years])

    def at(s: float) -> np.ndarray:  # added, subtracted, and the slopes of both
        return terms @ np.exp(years * s)

    def search(near: float, far: float, a: np.ndarray, b: np.ndarray) -> float | None:
        low, high = (a, b) if near < far else (b, a)
        if low[0] > high[1] or high[0] < low[1]:
            return None
        if a[0] == a[1]:
            return near
        if low[2] >= high[3] or high[2] <= low[3]:
            if (a[0] > a[1]) == (b[0] > b[1]) and b[0] != b[1]:
                return None
            above = a[0] > a[1]
            while abs(far - near) > 1e-10:
                middle = (near + far) / 2
                m = at(middle)
                near, far = (middle, far) if (m[0] > m[1]) == above else (near, middle)
            return near
        if abs(far - near) < 1e-7:  # two solutions that close are one
            return near
        middle = (near + far) / 2
        m = at(middle)
        found = search(near, middle, a, m)
        return search(middle, far, m, b) if found is None else found

    start = at(0.0)
    found = [search(0.0, end, start, at(end)) for end in (math.log1p(LOWEST), math.log1p(HIGHEST))]
    rates = [math.expm1(s) for s in found if s is not None]
    return min(rates, key=abs) if rates else None


@F.pandas_udf(DoubleType())
def _yearly_percent(amounts: pd.Series, days: pd.Series, value: pd.Series) -> pd.Series:
    rates = [nearest_rate(np.asarray(a, float), np.asarray(d, float) / 365, v) for a, d, v in zip(amounts, days, value)]
    return pd.Series([None if r is None else 100 * r for r in rates], dtype="float64")


def client_annual_returns(flows: DataFrame, snapshot: DataFrame, day: DataFrame) -> DataFrame:
    """Per client: first payment, net investment, value on the snapshot day and yearly return in percent.

    ``flows`` are daily net flows, ``snapshot`` the holdings on the day that ``day`` (snapshot_date) names. Only schemes
    with a value on that day count, with their payments up to it. The return is null if no rate from -99 to
    1000 percent fits or if all payments fall on the day itself. Payments are summed per client and day
    first, so that a client's list is never longer than the calendar."""
    valued = snapshot.filter(F.col("client_id").isNotNull() & F.col("market_value").isNotNull())
    worth = valued.groupBy("client_id").agg(F.sum("market_value").alias("current_value"))
    paid = (
        flows.crossJoin(F.broadcast(day)).filter(F.col("event_date") <= F.col("snapshot_date"))
        .join(valued.select("client_id", "scheme_id"), ["client_id", "scheme_id"], "left_semi")
        .groupBy("client_id", "event_date", "snapshot_date").agg(F.sum("cost_delta").alias("amount"))
        .groupBy("client_id").agg(
            F.min("event_date").alias("first_flow"), F.sum("amount").alias("net_investment"),
            F.collect_list(F.struct("amount", F.date_diff("snapshot_date", "event_date").alias("days"))).alias("payments"))
    )
    rate = _yearly_percent(F.col("payments.amount"), F.col("payments.days"), F.col("current_value"))
    return paid.join(worth, "client_id").select("client_id", "first_flow", "net_investment", "current_value", rate.alias("annual_return"))
