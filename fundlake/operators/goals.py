"""Client goals: the goal dimension, and the money set aside against each target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.keys import dense_key


def dim_goal(clean_goals: DataFrame, dense: bool = True) -> DataFrame:
    return dense_key(clean_goals, ["goal_id"], "goal_key", dense=dense).select(
        "goal_key", "goal_id", "goal_name", "target_amount", "target_date")


def goal_funding(clean_goals: DataFrame, clean_investments: DataFrame) -> DataFrame:
    """Per goal: the money set aside, the folios that hold some, what is missing and the percent reached.

    Both tables hold the latest copy of each row, so that a revised target or a withdrawn amount counts
    once. Money for unknown goals counts nowhere."""
    per_folio = clean_investments.filter(F.col("goal_id").isNotNull()).groupBy("goal_id", "folio_id").agg(
        F.sum("allocated_amount").alias("amount"), F.max("allocated_amount").alias("most"))
    funded = per_folio.groupBy("goal_id").agg(
        F.sum("amount").alias("set_aside"), F.count(F.when(F.col("most") > 0, F.col("folio_id"))).alias("folios"))
    allocated = F.coalesce("set_aside", F.lit(0.0))
    return clean_goals.join(funded, "goal_id", "left").select(
        "goal_id", "client_id", "goal_name", "target_amount", "target_date", allocated.alias("allocated_amount"),
        F.coalesce("folios", F.lit(0)).alias("folio_count"),
        F.when(F.col("target_amount").isNotNull(), F.greatest(F.col("target_amount") - allocated, F.lit(0.0))).alias("shortfall"),
        F.when(F.col("target_amount") > 0, allocated / F.col("target_amount") * 100).alias("funded_percent"))
