"""Month by month: what changed an advisor's assets, and how booked months changed afterwards.

Both results carry values forward over a list of months. The list is one row, as long as the calendar
of the data, and each value is repeated only inside the task that holds it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators import clean
from fundlake.schemas import TABLE_SPECS

# Feed -> the day and the amount that a row books.
BOOKED = {
    "purchases": ("transaction_date", "amount"),
    "sip_installments": ("installment_date", "installment_amount"),
    "redemptions": ("redemption_date", "redeemed_amount"),
    "commissions": ("commission_date", "commission_amount"),
}


def months_of(df: DataFrame, day: str) -> DataFrame:
    """One row: the sorted calendar months in which ``day`` falls."""
    return df.agg(F.sort_array(F.collect_set(F.trunc(day, "month"))).alias("months"))


def carry_forward(df: DataFrame, keys: Sequence[str], calendar: DataFrame) -> DataFrame:
    """Repeat each row (one per key and ``month``) for the listed months up to its key's next row.
    ``since`` keeps the month from which the row holds."""
    until = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    held = df.withColumn("until", until).withColumnRenamed("month", "since").crossJoin(F.broadcast(calendar))
    covered = F.filter("months", lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return held.withColumn("month", F.explode(covered)).drop("months", "until")


def aum_bridge(flows: DataFrame, investors: DataFrame, nav: DataFrame) -> DataFrame:
    """Per advisor and month: opening value + money moved + market change = closing value.

    ``flows`` are daily net flows; clients without an advisor form one null group. Flows without a client, or
    in a scheme that never has a price, take no part. Units count nothing before their scheme's first
    price. Flows are summed per advisor, scheme and month before anything is valued, so that the
    busiest advisor has no more rows than schemes times months."""
    priced = nav.filter(F.col("nav").isNotNull() & F.col("scheme_id").isNotNull())
    calendar = months_of(priced, "nav_date")
    month_end = priced.groupBy("scheme_id", F.trunc("nav_date", "month").alias("month")).agg(F.max_by("nav", "nav_date").alias("price"))
    prices = carry_forward(month_end, ["scheme_id"], calendar).drop("since")

    owner = investors.select("client_id", "advisor_id")
    booked_in = F.array_min(F.filter("months", lambda m: m >= F.trunc("event_date", "month")))
    moved = (
        flows.filter(F.col("client_id").isNotNull()).join(month_end.select("scheme_id").distinct(), "scheme_id", "left_semi")
        .join(owner, "client_id", "left").crossJoin(F.broadcast(calendar)).withColumn("month", booked_in).filter(F.col("month").isNotNull())
        .groupBy("advisor_id", "scheme_id", "month").agg(F.sum("units_delta").alias("units"), F.sum("cost_delta").alias("cost"))
    )
    running = Window.partitionBy("advisor_id", "scheme_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = carry_forward(moved.withColumn("units", F.sum("units").over(running)), ["advisor_id", "scheme_id"], calendar)
    closing = held.join(prices, ["scheme_id", "month"], "left").groupBy("advisor_id", "month").agg(
        F.sum(F.col("units") * F.coalesce("price", F.lit(0.0))).alias("closing_value"),
        F.sum(F.when(F.col("month") == F.col("since"), F.col("cost")).otherwise(0.0)).alias("net_flow"))
    before = F.lag("closing_value", 1, 0.0).over(Window.partitionBy("advisor_id").orderBy("month"))
    return closing.withColumn("opening_value", before).select(
        "advisor_id", "month", "opening_value", "net_flow",
        (F.col("closing_value") - F.col("opening_value") - F.col("net_flow")).alias("market_change"), "closing_value")


def _restated(df: DataFrame, feed: str) -> DataFrame:
    spec, (day, amount) = TABLE_SPECS[feed], BOOKED[feed]
    arrived = df.filter(F.col(spec.arrival).isNotNull())
    order = Window.partitionBy(*spec.keys).orderBy(*clean.copy_order(df, spec.keys, spec.arrival))
    copies = (
        clean.drop_null_keys(arrived, spec.keys).withColumn("known", F.trunc(spec.arrival, "month"))
        .withColumn("replaced", F.lag("known").over(order))
        .filter((F.col("replaced").isNull() | (F.col("replaced") > F.col("known"))) & clean.passes_rules(feed))
    )
    # a copy counts from the month it arrived in until the month a later copy arrives in; cents stay exact
    value = F.coalesce(F.col(amount).try_cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
    entry = lambda month, sign: F.struct(F.col(month).alias("month"), F.lit(sign).alias("rows"), (value * sign).cast("decimal(28,6)").alias("value"))
    changes = (
        copies.select(F.trunc(day, "month").alias("trade_month"), F.inline(F.array(entry("known", 1), entry("replaced", -1))))
        .filter(F.col("month").isNotNull()).groupBy("trade_month", "month").agg(F.sum("rows").alias("rows"), F.sum("value").alias("value"))
    )
    w = Window.partitionBy("trade_month").orderBy("month")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    booked = changes.withColumn("row_count", F.sum("rows").over(so_far)).withColumn("total", F.sum("value").over(so_far))
    return carry_forward(booked, ["trade_month"], months_of(arrived, spec.arrival)).select(
        F.lit(feed).alias("feed"), "trade_month", F.col("month").alias("known_month"), "row_count", F.col("total").cast("double").alias("amount"),
        F.when(F.col("month") == F.col("since"), F.col("value")).otherwise(0).cast("double").alias("change"))


def restated_months(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """What each trade month's business amounted to, as known at the end of every month since.

    ``feeds`` maps names of ``BOOKED`` to raw tables. A month's figures are those of the cleaned feed, had it ended
    with that month: the latest copy of each key received by then counts, if it is valid. The feed is
    read once: a copy adds to the month it arrives in and is taken back when a later one replaces it.
    Rows without a key count nowhere, but the month they arrive in is listed."""
    out = None
    for feed, df in feeds.items():
        part = _restated(df, feed)
        out = part if out is None else out.unionByName(part)
    return out
