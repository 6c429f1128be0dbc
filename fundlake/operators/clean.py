"""Silver cleaning: trim, drop null keys, keep one row per key, then validate.

De-duplication always comes before validation, so the latest received copy of
a key decides whether the key survives: a later cancellation (amount 0)
removes a trade even though an earlier copy was valid.

The copy kept per key is chosen by a total order (arrival time descending,
then every remaining column) so that a recomputed partition after a lost
executor picks the very same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions.columns import trim_strings
from fundlake.schemas import AUDIT_COLUMNS, TABLE_SPECS


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(keys))


def copy_order(df: DataFrame, keys: Sequence[str], latest: str | None) -> list[Column]:
    """The total order by which one copy of a key is chosen: the latest received, then by every other
    trimmed column, so that a copy with values wins over one with nulls."""
    fields = [f for f in df.schema.fields if f.name not in (*keys, latest, *AUDIT_COLUMNS) and not isinstance(f.dataType, T.MapType)]
    values = [F.trim(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in fields]
    return [*([F.col(latest).desc_nulls_last()] if latest else []), *[v.asc_nulls_last() for v in values]]


def dedupe_by_key(df: DataFrame, keys: Sequence[str], latest: str | None = None) -> DataFrame:
    """One row per key: the copy with the greatest ``latest`` value, ties broken by the
    other columns so the choice is repeatable. Without ``latest`` any copy is fine, and
    the same total order is used, so a copy with values wins over one with nulls.

    ``row_number() ... = 1`` lets Spark insert a partial group limit before the shuffle,
    so resent copies are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*copy_order(df, keys, latest))
    return df.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def positive(*cols: str) -> Column:
    """All columns > 0; a null never passes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
    return cond


def passes_rules(name: str) -> Column:
    """Whether the chosen copy of a key is valid; a null never passes a test."""
    if name == "investors":
        return F.coalesce(F.length(F.upper(F.trim("pan"))) == 10, F.lit(False))
    if name == "schemes":
        return F.coalesce((F.col("expense_ratio") > 0) & (F.col("expense_ratio") < 10), F.lit(False))
    if name == "purchases":
        return positive("amount", "units", "nav")
    if name == "sip_installments":
        return positive("installment_amount", "units")
    if name == "redemptions":
        return positive("redeemed_units", "redeemed_amount")
    if name == "switch_transactions":
        return positive("amount")
    return F.lit(True)


def apply_rules(df: DataFrame, name: str) -> DataFrame:
    """The per-table validity rules and letter cases applied after de-duplication."""
    kept = df.filter(passes_rules(name))
    if name == "investors":
        return kept.withColumn("email", F.lower("email")).withColumn("pan", F.upper("pan"))
    if name == "advisors":
        return kept.withColumn("status", F.upper("status"))
    return kept


def rejected_rows(df: DataFrame, name: str) -> DataFrame:
    """Every row that cleaning a table keeps out, whole and unchanged, with its one reason.

    null_key: a part of its key is null. repeated: another copy of its key was chosen, valid or not.
    invalid: it was the chosen copy and fails the table's rules. Rows with null keys never reach the
    shuffle, so that they can't pile up in one task."""
    spec = TABLE_SPECS[name]
    no_key = F.lit(False)
    for k in spec.keys:
        no_key = no_key | F.col(k).isNull()
    order = copy_order(df, spec.keys, spec.arrival if spec.arrival in df.columns else None)
    copies = df.filter(~no_key).withColumn("_copy", F.row_number().over(Window.partitionBy(*spec.keys).orderBy(*order)))
    reason = F.when(F.col("_copy") > 1, "repeated").when(~passes_rules(name), "invalid")
    judged = copies.withColumn("reason", reason).drop("_copy").filter(F.col("reason").isNotNull())
    return df.filter(no_key).withColumn("reason", F.lit("null_key")).unionByName(judged)


def clean_table(df: DataFrame, name: str) -> DataFrame:
    """Trim -> drop audit columns -> drop null keys -> latest copy per key -> rules."""
    spec = TABLE_SPECS[name]
    out = trim_strings(df)
    out = out.drop(*[c for c in AUDIT_COLUMNS if c in out.columns])
    out = drop_null_keys(out, spec.keys)
    out = dedupe_by_key(out, spec.keys, spec.arrival if spec.arrival in out.columns else None)
    return apply_rules(out, name)


def clean_investors(investors: DataFrame) -> DataFrame:
    return clean_table(investors, "investors")


def clean_advisors(advisors: DataFrame) -> DataFrame:
    return clean_table(advisors, "advisors")


def clean_schemes(schemes: DataFrame) -> DataFrame:
    return clean_table(schemes, "schemes")


def clean_purchases(purchases: DataFrame) -> DataFrame:
    return clean_table(purchases, "purchases")


def clean_sip_installments(installments: DataFrame) -> DataFrame:
    return clean_table(installments, "sip_installments")


def clean_redemptions(redemptions: DataFrame) -> DataFrame:
    return clean_table(redemptions, "redemptions")
