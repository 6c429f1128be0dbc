"""Star-schema dimensions: calendar, client, advisor, fund house, scheme, and the
client-to-advisor lookup used to key every fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.columns import date_key, date_lit
from fundlake.operators.keys import dense_key

# The calendar the warehouse covers by default: 2023-01-01 to 2026-12-31 inclusive.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def dim_time(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day: date key, day, month, month name, quarter, year and the
    April-to-March financial year such as '2024-2025'."""
    days = spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end), F.expr("interval 1 day"))).alias("full_date")
    )
    fy_start = F.when(F.month("full_date") >= 4, F.year("full_date")).otherwise(F.year("full_date") - 1)
    return days.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        F.concat_ws("-", fy_start.cast("string"), (fy_start + 1).cast("string")).alias("financial_year"),
    )


def dim_client(clean_investors: DataFrame, dense: bool = True) -> DataFrame:
    """Cleaned investors keyed 1..n by client_id, with address city/state and risk profile."""
    keyed = dense_key(clean_investors, ["client_id"], "client_key", dense=dense)
    return keyed.select(
        "client_key", "client_id", "client_name", "dob", "pan", "mobile", "email",
        F.col("address.city").alias("city"), F.col("address.state").alias("state"),
        "advisor_id",
        F.col("risk_profile.risk_category").alias("risk_category"),
        F.col("risk_profile.risk_score").alias("risk_score"),
        "onboarding_date",
    )


def dim_advisor(clean_advisors: DataFrame, clean_branches: DataFrame, dense: bool = True) -> DataFrame:
    """Advisor -> branch -> region. Branch and region columns come from the matched
    branch row, so they are all null for an unknown branch; zone repeats the region."""
    b = clean_branches.select(
        F.col("branch_id").alias("_b_id"), F.col("branch_id").alias("b_branch_id"),
        "branch_name", "city", "region_id", "region_name",
    )
    joined = clean_advisors.join(b, clean_advisors["branch_id"] == b["_b_id"], "left")
    keyed = dense_key(joined, ["advisor_id"], "advisor_key", dense=dense)
    return keyed.select(
        "advisor_key", "advisor_id", "advisor_name",
        F.col("b_branch_id").alias("branch_id"), "branch_name", "city", "region_id", "region_name",
        F.col("region_name").alias("zone"), "joining_date", "status",
    )


def dim_amc(clean_schemes: DataFrame, dense: bool = True) -> DataFrame:
    """Fund houses that have at least one cleaned scheme, keyed 1..n by amc_id."""
    amcs = (
        clean_schemes.filter(F.col("amc_id").isNotNull())
        .groupBy("amc_id").agg(F.min("amc_name").alias("amc_name"))
    )
    return dense_key(amcs, ["amc_id"], "amc_key", dense=dense).select("amc_key", "amc_id", "amc_name")


def dim_scheme(clean_schemes: DataFrame, dense: bool = True) -> DataFrame:
    keyed = dense_key(clean_schemes, ["scheme_id"], "scheme_key", dense=dense)
    return keyed.select(
        "scheme_key", "scheme_id", "scheme_name", "amc_id", "amc_name", "category_id",
        "category_name", "asset_class", "risk_level", "expense_ratio",
    )


def client_advisor_lookup(dim_client_df: DataFrame, dim_advisor_df: DataFrame) -> DataFrame:
    """client_id -> client_key and the key of the client's current advisor."""
    adv = dim_advisor_df.select(F.col("advisor_id").alias("_adv_id"), "advisor_key")
    return dim_client_df.join(adv, dim_client_df["advisor_id"] == adv["_adv_id"], "left").select(
        "client_id", "client_key", "advisor_key"
    )
