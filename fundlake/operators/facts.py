"""Event facts: purchases, SIP installments, redemptions and commissions.

Every fact keeps all of its cleaned rows, numbered before any join; links that do not resolve stay as
null keys. Look-ups are plain left joins: Spark broadcasts the fixed-size
scheme dimension by its size estimate and shuffles the growing ones, with
adaptive execution splitting any skewed key (such as a run of null folios).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import date_key
from fundlake.operators.keys import dense_key


def _client_keys(df: DataFrame, folios: DataFrame, lookup: DataFrame) -> DataFrame:
    """folio_id -> client_id -> (client_key, advisor_key)."""
    f = folios.select(F.col("folio_id").alias("_f_id"), F.col("client_id").alias("_client_id"))
    lk = lookup.select(F.col("client_id").alias("_lk_id"), "client_key", "advisor_key")
    return (
        df.join(f, df["folio_id"] == f["_f_id"], "left")
        .join(lk, F.col("_client_id") == lk["_lk_id"], "left")
        .drop("_f_id", "_lk_id")
    )


def _scheme_key(df: DataFrame, dim_scheme: DataFrame, col: str = "scheme_id") -> DataFrame:
    s = dim_scheme.select(F.col("scheme_id").alias("_s_id"), "scheme_key")
    return df.join(s, df[col] == s["_s_id"], "left").drop("_s_id")


def fact_transactions(purchases: DataFrame, folios: DataFrame, lookup: DataFrame, dim_scheme: DataFrame,
                      dense: bool = True) -> DataFrame:
    keyed = dense_key(purchases, ["transaction_id"], "transaction_key", dense=dense)
    df = _scheme_key(_client_keys(keyed, folios, lookup), dim_scheme)
    return df.select(
        "transaction_key", "transaction_id", "client_key", "advisor_key", "scheme_key",
        date_key(F.col("transaction_date")).alias("date_key"),
        "folio_id", "transaction_type", "amount", "units", "nav",
    )


def resolve_registrations(installments: DataFrame, registrations: DataFrame) -> DataFrame:
    """Attach the registration's folio and scheme to each installment (null when unknown)."""
    r = registrations.select(
        F.col("sip_id").alias("_r_sip"), F.col("folio_id"), F.col("scheme_id")
    )
    return installments.join(r, installments["sip_id"] == r["_r_sip"], "left").drop("_r_sip")


def fact_sip_installments(
    installments: DataFrame, registrations: DataFrame, folios: DataFrame,
    lookup: DataFrame, dim_scheme: DataFrame, dense: bool = True,
) -> DataFrame:
    keyed = dense_key(installments, ["sip_installment_id"], "sip_installment_key", dense=dense)
    df = _scheme_key(_client_keys(resolve_registrations(keyed, registrations), folios, lookup), dim_scheme)
    return df.select(
        "sip_installment_key", "sip_id", "client_key", "advisor_key", "scheme_key",
        date_key(F.col("installment_date")).alias("date_key"),
        "installment_amount", "units", "nav",
    )


def fact_redemptions(redemptions: DataFrame, folios: DataFrame, lookup: DataFrame, dim_scheme: DataFrame,
                     dense: bool = True) -> DataFrame:
    keyed = dense_key(redemptions, ["redemption_id"], "redemption_key", dense=dense)
    df = _scheme_key(_client_keys(keyed, folios, lookup), dim_scheme)
    return df.select(
        "redemption_key", "redemption_id", "client_key", "advisor_key", "scheme_key",
        date_key(F.col("redemption_date")).alias("date_key"),
        "redeemed_amount", "redeemed_units", "nav",
    )


def fact_commissions(commissions: DataFrame, dim_advisor: DataFrame, dim_scheme: DataFrame,
                     dense: bool = True) -> DataFrame:
    """Brokerage and trail rows credited to the advisor named on the row (not the
    client's advisor). Keys run in (commission_type, commission_id) order."""
    a = dim_advisor.select(F.col("advisor_id").alias("_a_id"), "advisor_key")
    keyed = dense_key(commissions, ["commission_type", "commission_id"], "commission_key", dense=dense)
    df = _scheme_key(keyed.join(a, keyed["advisor_id"] == a["_a_id"], "left").drop("_a_id"), dim_scheme)
    return df.select(
        "commission_key", "advisor_key", "scheme_key",
        date_key(F.col("commission_date")).alias("date_key"),
        "commission_type", "commission_amount",
    )
