"""Money flows per scheme, and brokerage against the trades it was paid for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.facts import resolve_registrations

FLOWS = ("purchased", "sip_invested", "redeemed", "switched_in", "switched_out")


def scheme_monthly_flows(purchases: DataFrame, installments: DataFrame, registrations: DataFrame, redemptions: DataFrame, switches: DataFrame) -> DataFrame:
    """Money into and out of every scheme per calendar month, from cleaned tables.

    A switch is one event with two sides: it leaves one scheme and enters another, so that over all
    schemes a month's switches cancel out. Installments without a registration have no scheme."""

    def events(df: DataFrame, flow: str, scheme: str, day: str, amount: str) -> DataFrame:
        amounts = [(F.col(amount).cast("double") if f == flow else F.lit(0.0)).alias(f) for f in FLOWS]
        return df.select(F.col(scheme).alias("scheme_id"), F.trunc(day, "month").alias("month"), *amounts)

    ledger = events(purchases, "purchased", "scheme_id", "transaction_date", "amount")
    for part in (
        events(resolve_registrations(installments, registrations), "sip_invested", "scheme_id", "installment_date", "installment_amount"),
        events(redemptions, "redeemed", "scheme_id", "redemption_date", "redeemed_amount"),
        events(switches, "switched_in", "to_scheme_id", "switch_date", "amount"),
        events(switches, "switched_out", "from_scheme_id", "switch_date", "amount"),
    ):
        ledger = ledger.unionByName(part)
    net = F.col("purchased") + F.col("sip_invested") + F.col("switched_in") - F.col("redeemed") - F.col("switched_out")
    return ledger.groupBy("scheme_id", "month").agg(*[F.sum(f).alias(f) for f in FLOWS]).withColumn("net_flow", net)


def brokerage_reconciliation(purchases: DataFrame, commissions: DataFrame, folios: DataFrame, investors: DataFrame) -> DataFrame:
    """Every trade of either feed once, with its amount, the brokerage paid and what is wrong with it.

    status: no_purchase (brokerage without a cleaned purchase), unpaid (no brokerage), other_advisor
    (some of it went to another than the client's advisor) or paid. Brokerage rows are summed per trade
    before the join; those without a trade id are one row. Takes cleaned tables."""
    paid = commissions.filter(F.trim("commission_type") == "BROKERAGE").groupBy("transaction_id").agg(
        F.sum("commission_amount").alias("brokerage"), F.min("advisor_id").alias("low"), F.max("advisor_id").alias("high"), F.lit(True).alias("has_rows"))
    owner = folios.select("folio_id", "client_id").join(investors.select("client_id", F.col("advisor_id").alias("client_advisor_id")), "client_id").drop("client_id")
    trades = purchases.select("transaction_id", "folio_id", "amount", F.lit(True).alias("bought")).join(owner, "folio_id", "left").drop("folio_id")
    differs: Column = (F.col("low") != F.col("client_advisor_id")) | (F.col("high") != F.col("client_advisor_id"))
    status = F.when(F.col("bought").isNull(), "no_purchase").when(F.col("has_rows").isNull(), "unpaid").when(differs, "other_advisor").otherwise("paid")
    return trades.join(paid, "transaction_id", "full").select("transaction_id", "amount", "brokerage", "client_advisor_id", status.alias("status"))
