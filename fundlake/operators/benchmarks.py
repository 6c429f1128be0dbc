"""Schemes against market benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import trim_strings
from fundlake.operators.clean import dedupe_by_key


def daily_prices(df: DataFrame, key: str, day: str, price: str) -> DataFrame:
    """One positive price per key and day; of copies that differ, the lowest."""
    return dedupe_by_key(trim_strings(df).filter(F.col(key).isNotNull() & F.col(day).isNotNull() & (F.col(price) > 0)), [key, day])


def scheme_benchmark_returns(nav: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Both returns, their difference and their correlation per scheme and benchmark, over the days on
    which both have a price; pairs with a single common day are left out.

    Returns run from one common day to the next. The correlation comes from sums that Spark merges across
    tasks; it is null with fewer than two returns or if either series never varies."""
    s = daily_prices(nav, "scheme_id", "nav_date", "nav").select("scheme_id", F.col("nav_date").alias("day"), "nav")
    b = daily_prices(benchmarks, "benchmark_name", "return_date", "index_value").select(
        "benchmark_name", F.col("return_date").alias("day"), "index_value")
    pair = ["scheme_id", "benchmark_name"]
    w = Window.partitionBy(*pair).orderBy("day")
    days = s.join(b, "day").select(*pair, "day", "nav", "index_value", (F.col("nav") / F.lag("nav").over(w) - 1).alias("x"),
                                   (F.col("index_value") / F.lag("index_value").over(w) - 1).alias("y"))
    spread = F.stddev_pop("x") * F.stddev_pop("y")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y")) & (spread > 0)
    sums = days.groupBy(*pair).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("day").alias("day_count"),
        *[((F.max_by(c, "day") / F.min_by(c, "day") - 1) * 100).alias(f"{n}_return") for n, c in (("scheme", "nav"), ("benchmark", "index_value"))],
        F.when(varies, F.covar_pop("x", "y") / spread).alias("correlation"))
    return sums.filter("day_count > 1").select(*pair, "first_day", "last_day", "day_count", "scheme_return", "benchmark_return",
                                               (F.col("scheme_return") - F.col("benchmark_return")).alias("excess_return"), "correlation")
