"""The dashboard queries over the marts: KPI tiles, rankings, tables and trends.

Rankings are ``orderBy(...).limit(n)``, which Spark runs as a per-partition
top-n followed by one small merge; ties are broken by name so repeated runs
show the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import date_key


def top(df: DataFrame, by: str, n: int, cols: list[str], ascending: bool = False, tie: str | None = None) -> DataFrame:
    order = [F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()]
    if tie:
        order.append(F.col(tie).asc_nulls_last())
    return df.orderBy(*order).limit(n).select(*cols)


# executive page
def kpi_counters(executive: DataFrame) -> DataFrame:
    return executive


def kpi_comparison(executive: DataFrame) -> DataFrame:
    """Four (metric, value) rows for a bar chart, in a fixed order."""
    pairs = [
        ("Total AUM", "total_aum"), ("Total Investment", "total_investment"),
        ("Total Redemption", "total_redemption"), ("Total Revenue", "total_revenue"),
    ]
    rows = F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(label).alias("metric"), F.col(col).cast("double").alias("value"))
        for i, (label, col) in enumerate(pairs)
    ])
    return executive.select(F.inline(rows)).orderBy("_pos").select("metric", "value")


def kpi_activity(executive: DataFrame) -> DataFrame:
    return executive.select("active_sips", "active_schemes")


# client page
def top_clients_by_value(summary: DataFrame, n: int = 10) -> DataFrame:
    return top(summary, "current_value", n, ["client_name", "current_value"], tie="client_id")


def top_clients_by_gain(summary: DataFrame, n: int = 10) -> DataFrame:
    return top(summary.filter(F.col("total_investment") > 0), "gain_percent", n, ["client_name", "gain_percent"], tie="client_id")


def bottom_clients_by_gain(summary: DataFrame, n: int = 10) -> DataFrame:
    return top(
        summary.filter(F.col("total_investment") > 0), "gain_percent", n, ["client_name", "gain_percent"],
        ascending=True, tie="client_id",
    )


def gain_distribution(summary: DataFrame) -> DataFrame:
    return summary.select("gain_percent")


def gain_histogram(summary: DataFrame, low: float = -100.0, high: float = 100.0, bins: int = 20) -> DataFrame:
    """Binned counts of gain percent (values outside [low, high) fall in the end bins; nulls in none)."""
    b = F.width_bucket(F.col("gain_percent"), F.lit(low), F.lit(high), F.lit(bins))
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    width = (high - low) / bins
    return (
        summary.filter(F.col("gain_percent").isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("client_count"))
        .select("bin", (F.lit(low) + (F.col("bin") - 1) * width).alias("lower"),
                (F.lit(low) + F.col("bin") * width).alias("upper"), "client_count")
        .orderBy("bin")
    )


def client_table(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.col("current_value").desc_nulls_last(), F.col("client_id").asc_nulls_last())


def client_diversification(summary: DataFrame) -> DataFrame:
    return (
        summary.groupBy("active_scheme_count").agg(F.count(F.lit(1)).alias("client_count"))
        .orderBy(F.col("active_scheme_count").asc_nulls_first())
    )


# advisor page
def top_advisors_by_aum(perf: DataFrame, n: int = 10) -> DataFrame:
    return top(perf, "total_aum", n, ["advisor_name", "total_aum"], tie="advisor_id")


def top_advisors_by_revenue(perf: DataFrame, n: int = 10) -> DataFrame:
    return top(perf, "total_revenue", n, ["advisor_name", "total_revenue"], tie="advisor_id")


def advisor_load(perf: DataFrame) -> DataFrame:
    return perf.select("advisor_name", "total_clients", "average_client_aum")


def top_advisors_by_sips(perf: DataFrame, n: int = 10) -> DataFrame:
    return top(perf, "active_sip_count", n, ["advisor_name", "active_sip_count"], tie="advisor_id")


def advisor_table(perf: DataFrame) -> DataFrame:
    return perf.orderBy(F.col("total_aum").desc_nulls_last(), F.col("advisor_id").asc_nulls_last())


# scheme and fund-house page
def aum_by_category(schemes: DataFrame) -> DataFrame:
    return (
        schemes.groupBy("category_name").agg(F.sum("total_aum").alias("category_aum"))
        .orderBy(F.col("category_aum").desc_nulls_last(), F.col("category_name").asc_nulls_last())
    )


def top_schemes_by_aum(schemes: DataFrame, n: int = 10) -> DataFrame:
    return top(schemes, "total_aum", n, ["scheme_name", "total_aum"], tie="scheme_id")


def top_schemes_by_return(schemes: DataFrame, n: int = 10) -> DataFrame:
    return top(schemes, "average_return", n, ["scheme_name", "average_return"], tie="scheme_id")


def bottom_schemes_by_return(schemes: DataFrame, n: int = 10) -> DataFrame:
    return top(schemes, "average_return", n, ["scheme_name", "average_return"], ascending=True, tie="scheme_id")


def aum_by_amc(amcs: DataFrame) -> DataFrame:
    return amcs.orderBy(F.col("total_aum").desc_nulls_last(), F.col("amc_id").asc_nulls_last()).select(
        "amc_name", "total_aum", "investor_count", "scheme_count", "average_return"
    )


def amc_breadth(amcs: DataFrame) -> DataFrame:
    return amcs.select("amc_name", "scheme_count", "investor_count")


def scheme_table(schemes: DataFrame) -> DataFrame:
    return schemes.orderBy(F.col("total_aum").desc_nulls_last(), F.col("scheme_id").asc_nulls_last())


# revenue, SIP and redemption page
def monthly_revenue(revenue: DataFrame) -> DataFrame:
    return (
        revenue.groupBy("year", "month").agg(
            F.sum("brokerage_amount").alias("brokerage_amount"),
            F.sum("trail_commission").alias("trail_commission"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


def top_revenue_earners(revenue: DataFrame, n: int = 10) -> DataFrame:
    g = revenue.groupBy("advisor_name").agg(F.sum("total_revenue").alias("total_revenue"))
    return top(g, "total_revenue", n, ["advisor_name", "total_revenue"], tie="advisor_name")


def top_schemes_by_sip(sips: DataFrame, n: int = 10) -> DataFrame:
    g = sips.groupBy("scheme_name").agg(
        F.sum("total_sip_amount").alias("total_sip_amount"), F.sum("installment_count").alias("installment_count")
    )
    return top(g, "total_sip_amount", n, ["scheme_name", "total_sip_amount", "installment_count"], tie="scheme_name")


def sip_value_by_client(sips: DataFrame, n: int = 15) -> DataFrame:
    g = sips.groupBy("client_name").agg(
        F.sum("total_sip_amount").alias("invested"), F.sum("current_value").alias("current_value")
    )
    return top(g, "current_value", n, ["client_name", "invested", "current_value"], tie="client_name")


def monthly_redemptions(redemptions: DataFrame) -> DataFrame:
    return (
        redemptions.groupBy("redemption_year", "redemption_month").agg(
            F.sum("redeemed_amount").alias("total_redeemed"),
            F.sum("redemption_count").alias("redemption_events"),
        )
        .orderBy(F.col("redemption_year").asc_nulls_last(), F.col("redemption_month").asc_nulls_last())
    )


def top_schemes_by_redemption(redemptions: DataFrame, n: int = 10) -> DataFrame:
    g = redemptions.groupBy("scheme_name").agg(F.sum("redeemed_amount").alias("total_redeemed"))
    return top(g, "total_redeemed", n, ["scheme_name", "total_redeemed"], tie="scheme_name")


def monthly_net_flow(installments: DataFrame, redemptions: DataFrame) -> DataFrame:
    """SIP inflow (installments inside the calendar) minus redemption outflow per month;
    a month present on one side only counts 0 on the other. Lump sums are excluded.
    Redemptions outside the calendar form one row without a month."""
    from fundlake.operators.marts import calendar_part

    def monthly(rows: DataFrame, day: str, amount: str, name: str) -> DataFrame:
        key = date_key(F.col(day))
        return rows.groupBy(calendar_part(key, "year").alias("year"), calendar_part(key, "month").alias("month")).agg(
            F.sum(amount).cast("double").alias(name))

    inflow = monthly(installments, "installment_date", "installment_amount", "sip_inflow").filter(F.col("year").isNotNull())
    outflow = monthly(redemptions, "redemption_date", "redeemed_amount", "redemption_outflow")
    j = inflow.join(outflow, ["year", "month"], "full_outer")
    sip = F.coalesce(F.col("sip_inflow"), F.lit(0.0))
    red = F.coalesce(F.col("redemption_outflow"), F.lit(0.0))
    return j.select(
        "year", "month", sip.alias("sip_inflow"), red.alias("redemption_outflow"), (sip - red).alias("net_flow")
    ).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
