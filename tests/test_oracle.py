"""Each warehouse query against its DuckDB statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from fundlake.plans import jobs
from fundlake.plans.warehouse_sql import oracle_queries
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows

ORACLES = oracle_queries()

# Queries whose order is part of the result.
ORDERED = {"kpi_comparison", "monthly_revenue", "monthly_redemptions", "monthly_net_flow", "client_diversification"}
# Full tables ordered by one measure: the order of that measure is checked, the rows as a multiset.
TABLES = {"advisor_table": "total_aum", "scheme_table": "total_aum", "client_table": "current_value", "aum_by_amc": "total_aum"}
# Rankings: ties at the cut may pick different rows, so only the ranked values are compared.
RANKINGS = {
    "top_revenue_earners", "top_schemes_by_redemption", "top_schemes_by_sip", "top_advisors_by_aum",
    "top_schemes_by_aum", "top_clients_by_value", "advisor_aum_check", "aum_by_category",
    "top_clients_by_gain", "bottom_clients_by_gain", "top_advisors_by_revenue", "top_advisors_by_sips",
    "top_schemes_by_return", "bottom_schemes_by_return", "sip_value_by_client", "rank_entities",
}


# The dirty tables (nulls, repeats, corrections) run through the core chain.
CORE = {
    "clean_investors", "clean_advisors", "clean_schemes", "clean_purchases", "clean_sip_installments",
    "clean_redemptions", "dim_client", "dim_advisor", "fact_commissions", "daily_holdings_exact",
    "latest_snapshot", "client_portfolio_summary", "advisor_performance", "scheme_performance",
    "revenue_by_advisor_month", "sip_analytics", "redemption_analytics", "amc_business", "executive_dashboard",
    "monthly_net_flow", "dim_goal", "goal_funding", "scheme_monthly_flows", "brokerage_reconciliation", "scheme_benchmark_returns",
    "aum_bridge", "restated_months", "sip_payment_gaps",
}
CASES = [(n, "small_dir") for n in sorted(ORACLES)] + [(n, "odd_dir") for n in sorted(CORE)]


@pytest.mark.parametrize(("name", "which"), CASES)
def test_matches_duckdb(spark, request, which, name):
    folder = request.getfixturevalue(which)
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duck(duck(folder), ORACLES[name])
    if name in TABLES:
        df = getattr(jobs, name)(spark, folder)
        col = df.columns.index(TABLES[name])
        values = [r[col] for r in got]
        assert values == sorted(values, key=lambda v: (v is None, -(v or 0.0)))
        ok, why = same_rows(got, want)
    elif name in RANKINGS:
        got = [(r[-1],) for r in got]
        want = [(r[-1],) for r in want]
        ok, why = same_rows(got, want, ordered=True)
    else:
        ok, why = same_rows(got, want, ordered=name in ORDERED)
    assert ok, f"{name} on {which}: {why}"
