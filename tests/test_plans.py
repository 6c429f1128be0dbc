"""Plan shape: the marts and facts stay JVM-side, without Cartesian products, and
scans read only the columns a plan uses."""

from __future__ import annotations

import pytest

from fundlake.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "client_portfolio_summary", "advisor_performance", "scheme_performance", "executive_dashboard",
    "daily_holdings_asof", "fact_transactions", "monthly_net_flow",
])
def test_no_python_or_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in plan, f"{name} plans {node}"


def test_tagging_reads_only_the_question_columns(spark, small_dir):
    plan = _plan(jobs.tag_question_mart(spark, small_dir))
    assert "asked_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_snapshot_needs_no_history_windows(spark, small_dir):
    """Purchases are read for the day and for the sums; the only windows pick the latest copy of a row."""
    plan = jobs.latest_snapshot(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "event_date ASC" not in plan and "cum_units" not in plan
