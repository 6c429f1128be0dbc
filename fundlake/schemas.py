"""Declared schemas and per-table rules of the raw source tables.

Raw files are always read under these schemas, never inferred, so that a
changed upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DateType()
F64 = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ADDRESS = _schema(("address_line", S), ("city", S), ("state", S), ("pincode", S))
RISK_PROFILE = _schema(("risk_profile_id", L), ("risk_category", S), ("risk_score", L))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "branches": _schema(
        ("branch_id", L), ("branch_name", S), ("city", S), ("region_id", L), ("region_name", S)
    ),
    "advisors": _schema(
        ("advisor_id", L), ("advisor_name", S), ("branch_id", L), ("joining_date", D), ("status", S)
    ),
    "investors": _schema(
        ("client_id", L), ("client_name", S), ("dob", D), ("pan", S), ("mobile", S),
        ("email", S), ("advisor_id", L), ("onboarding_date", D), ("address", ADDRESS),
        ("risk_profile", RISK_PROFILE),
    ),
    "schemes": _schema(
        ("scheme_id", L), ("scheme_name", S), ("amc_id", L), ("amc_name", S), ("category_id", L),
        ("category_name", S), ("fund_manager_id", L), ("risk_level", S), ("expense_ratio", F64),
        ("asset_class", S),
    ),
    "folios": _schema(("folio_id", L), ("client_id", L), ("amc_id", L), ("opened_date", D)),
    "purchases": _schema(
        ("transaction_id", L), ("folio_id", L), ("scheme_id", L), ("transaction_date", D),
        ("transaction_type", S), ("amount", F64), ("units", F64), ("nav", F64), ("received_at", TS),
    ),
    "redemptions": _schema(
        ("redemption_id", L), ("folio_id", L), ("scheme_id", L), ("redemption_date", D),
        ("redeemed_units", F64), ("nav", F64), ("redeemed_amount", F64), ("received_at", TS),
    ),
    "sip_registrations": _schema(
        ("sip_id", L), ("folio_id", L), ("scheme_id", L), ("sip_amount", L), ("start_date", D),
        ("frequency", S), ("status", S),
    ),
    "sip_installments": _schema(
        ("sip_installment_id", L), ("sip_id", L), ("installment_date", D),
        ("installment_amount", L), ("units", F64), ("nav", F64), ("received_at", TS),
    ),
    "nav_history": _schema(("scheme_id", L), ("nav_date", D), ("nav", F64)),
    "commissions": _schema(
        ("commission_id", L), ("commission_type", S), ("transaction_id", L), ("advisor_id", L),
        ("scheme_id", L), ("commission_date", D), ("commission_amount", F64), ("received_at", TS),
    ),
    "question_log": _schema(("question_id", L), ("asked_at", TS), ("text", S)),
    "switch_transactions": _schema(
        ("switch_id", L), ("folio_id", L), ("from_scheme_id", L), ("to_scheme_id", L),
        ("switch_date", D), ("amount", F64), ("received_at", TS),
    ),
    "goals": _schema(
        ("goal_id", L), ("client_id", L), ("goal_name", S), ("target_amount", F64), ("target_date", D), ("received_at", TS),
    ),
    "goal_investments": _schema(
        ("goal_investment_id", L), ("goal_id", L), ("folio_id", L), ("allocated_amount", F64), ("received_at", TS),
    ),
    "benchmark_returns": _schema(("benchmark_name", S), ("return_date", D), ("index_value", F64)),
}

# The tables that the nightly refresh lands, stamps and cleans.
RAW_TABLES: tuple[str, ...] = (
    "branches", "advisors", "investors", "schemes", "folios", "purchases", "redemptions", "sip_registrations",
    "sip_installments", "nav_history", "commissions", "question_log",
)

# Source system of each raw table, stamped on bronze rows as _source_system.
SOURCE_SYSTEMS: dict[str, str] = {
    "branches": "advisor_management",
    "advisors": "advisor_management",
    "investors": "client_management",
    "schemes": "scheme_management",
    "folios": "transaction_management",
    "purchases": "transaction_management",
    "redemptions": "transaction_management",
    "sip_registrations": "sip_management",
    "sip_installments": "sip_management",
    "nav_history": "revenue_management",
    "commissions": "revenue_management",
    "question_log": "assistant_management",
}

AUDIT_COLUMNS = ("_ingested_at", "_source_system")


@dataclass(frozen=True)
class TableSpec:
    """How silver cleans one table: its key and, if any, its arrival-time column."""

    name: str
    keys: tuple[str, ...]
    arrival: str | None = None


TABLE_SPECS: dict[str, TableSpec] = {
    "branches": TableSpec("branches", ("branch_id",)),
    "advisors": TableSpec("advisors", ("advisor_id",)),
    "investors": TableSpec("investors", ("client_id",)),
    "schemes": TableSpec("schemes", ("scheme_id",)),
    "folios": TableSpec("folios", ("folio_id",)),
    "purchases": TableSpec("purchases", ("transaction_id",), "received_at"),
    "redemptions": TableSpec("redemptions", ("redemption_id",), "received_at"),
    "sip_registrations": TableSpec("sip_registrations", ("sip_id",)),
    "sip_installments": TableSpec("sip_installments", ("sip_installment_id",), "received_at"),
    "nav_history": TableSpec("nav_history", ("scheme_id", "nav_date")),
    "commissions": TableSpec("commissions", ("commission_id",), "received_at"),
    "question_log": TableSpec("question_log", ("question_id",)),
    "switch_transactions": TableSpec("switch_transactions", ("switch_id",), "received_at"),
    "goals": TableSpec("goals", ("goal_id",), "received_at"),
    "goal_investments": TableSpec("goal_investments", ("goal_investment_id",), "received_at"),
    "benchmark_returns": TableSpec("benchmark_returns", ("benchmark_name", "return_date")),
}


def same_shape(actual: T.DataType, declared: T.DataType) -> bool:
    """True when two types have the same names and types, nullability ignored."""
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType) or len(actual.fields) != len(declared.fields):
            return False
        return all(
            a.name == d.name and same_shape(a.dataType, d.dataType)
            for a, d in zip(actual.fields, declared.fields)
        )
    if isinstance(declared, T.ArrayType):
        return isinstance(actual, T.ArrayType) and same_shape(actual.elementType, declared.elementType)
    return type(actual) is type(declared)
