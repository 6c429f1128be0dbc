"""Standing purchase plans that stopped paying or skipped installments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sip_payment_gaps(plans: DataFrame, installments: DataFrame, n: int = 36, step_days: int = 30, end_date: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Per plan with a scheduled date: dates due and paid, the longest run of unpaid dates, the day since
    which nothing was paid, and the money missed.

    Takes cleaned tables. Only an installment on exactly the scheduled day pays it, and several count once.
    A plan's schedule stays an array of at most ``n`` days, so that one join by plan is all it takes."""
    paid = installments.filter(F.col("sip_id").isNotNull()).groupBy("sip_id").agg(F.collect_set("installment_date").alias("days"))
    due = F.filter(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.date_add("start_date", k * step_days)), lambda d: d <= F.lit(end_date))
    met = F.array_intersect("due", F.coalesce("days", F.array().cast("array<date>")))
    zero = F.lit(0).cast("long")
    gaps = F.aggregate(
        "due", F.struct(zero.alias("run"), zero.alias("longest")),
        lambda g, d: F.when(F.array_contains("met", d), F.struct(zero.alias("run"), g["longest"].alias("longest"))).otherwise(
            F.struct((g["run"] + 1).alias("run"), F.greatest(g["longest"], g["run"] + 1).alias("longest"))),
        lambda g: g["longest"])
    after_last = F.filter("due", lambda d: F.array_max("met").isNull() | (d > F.array_max("met")))
    return (
        plans.withColumn("due", due).filter(F.size("due") > 0).join(paid, "sip_id", "left").withColumn("met", met)
        .select("sip_id", "folio_id", "status", F.size("due").cast("long").alias("scheduled_count"), F.size("met").cast("long").alias("paid_count"),
                gaps.alias("longest_gap"), F.array_min(after_last).alias("unpaid_since"), ((F.size("due") - F.size("met")) * F.col("sip_amount")).alias("missed_amount"))
    )
