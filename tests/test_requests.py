"""Report requests: resolving names through pieces, and the pages of matched requests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from fundlake.plans import jobs, publish
from fundlake.session import work_dir


def test_every_matched_request_has_its_page(spark, small_dir):
    m = jobs._report_marts(spark, small_dir)
    bundles, folder = jobs._all_bundles(m), work_dir(spark, "test-statements")
    out = publish.requested_statements(jobs._resolved(spark, small_dir, m), bundles, folder).collect()
    pages = spark.read.parquet(folder)
    files = {r.file_name for r in pages.filter("part = 1").collect()}
    assert {r.file_name for r in out if r.file_name} == files and all((r.file_name is None) == (r.status != "matched") for r in out)
    assert len(out) == len({r.question_id for r in out}) == jobs.report_targets(spark, small_dir).count()
    assert pages.filter(F.col("html").isNull()).count() == 0
    assert files | {"executive_executive_report.html"} <= {r.file_name for r in publish.reports.report_statements(bundles).select("file_name").collect()}


def test_every_question_gets_an_answer(spark, small_dir):
    out = jobs.question_answer_batch(spark, small_dir).cache()
    routes = {r.question_id: r.route for r in jobs.question_routes(spark, small_dir).collect()}
    assert {r.question_id for r in out.select("question_id").collect()} == set(routes)
    unanswered = out.filter("value is null and text is null and name is null").groupBy("route").count().collect()
    assert {r.route for r in unanswered} <= {"report", "client", "comparison", "ranking"}
    count = out.filter("route = 'count' and mart = 'client'").select("value").distinct().collect()
    clients = jobs.client_portfolio_summary(spark, small_dir).filter("client_name != ''").select("client_name").distinct().count()
    assert [r.value for r in count] == [clients]
    limit = jobs.question_ranking_terms(spark, small_dir).join(out.filter("route = 'threshold'"), "question_id").filter("operator = 'gt'").first()
    assert limit.value == jobs.client_portfolio_summary(spark, small_dir).filter(F.col("gain_percent") > limit.threshold).count()
    prompts = jobs.grounded_prompts(spark, small_dir).collect()
    assert {r.question_id for r in prompts} == {i for i, route in routes.items() if route == "retrieval"} and all(r.prompt or r.answer for r in prompts)
