"""Mart JSON export: reading a folder back under the mart's schema gives the same rows,
nulls included."""

from __future__ import annotations

from fundlake.plans import jobs, publish
from fundlake.plans.model import Model
from fundlake.session import work_dir
from tests.compare import rows_of_spark, same_rows


def test_mart_json_round_trip(spark, odd_dir):
    m = Model.from_folder(spark, odd_dir, dense_keys=False)
    marts = {"client": m.client_portfolio_summary, "revenue": m.revenue_by_advisor_month}
    folder = work_dir(spark, "json-test")
    summary = {r.mart_name: (r.rows_written, r.rows_read) for r in publish.mart_json_export(spark, marts, folder).collect()}
    for short, df in marts.items():
        name = publish.MART_NAMES[short]
        back = publish.read_mart_json(spark, folder, name, df.schema)
        ok, why = same_rows(rows_of_spark(back), rows_of_spark(df))
        assert ok, f"{name}: {why}"
        assert summary[name][0] == summary[name][1] == back.count()
    assert any(r.client_id is None for r in publish.read_mart_json(spark, folder, "client_portfolio_summary",
                                                                   m.client_portfolio_summary.schema).collect())


def test_export_computes_the_snapshot_once(spark, small_dir, monkeypatch):
    plans, export = [], publish.mart_json_export

    def watched(spark, marts, folder):
        plans.append(marts["client"]._jdf.queryExecution().optimizedPlan().toString())
        return export(spark, {"executive": marts["executive"]}, folder)

    monkeypatch.setattr(publish, "mart_json_export", watched)
    assert jobs.mart_json_export(spark, small_dir).first().rows_written == 1
    assert "transaction_id" not in plans[0]
