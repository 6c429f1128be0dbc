"""Routes of logged questions and their computed answers, on made-up questions and figures."""

from __future__ import annotations

import pytest

from fundlake.operators import analytics, keys

ROUTES = [
    ("Generate  report for client 5", "report", "client"), ("hello", "retrieval", None), ("What is the current value of client 12?", "client", "client"),
    ("compare top client 5 and 6", "comparison", "client"), ("Compare Acme vs Zenith", "comparison", None), ("compare  ", "retrieval", None), ("show executive summary", "executive", "executive"),
    ("how many brokers", "count", "advisor"), ("count of revenue", "ranking", "revenue"), ("clients with gain more than 44 percent", "threshold", "client"),
    ("clients with more than 3 schemes listed", "threshold", "scheme"), ("which advisor has the best success", "scorecard", "advisor"), ("what is up", "retrieval", None),
    ("total company value", "retrieval", "executive"), ("total brokerage", "total", "revenue"), ("top sips by total amount", "ranking", "sip"), ("avg client value", "average", "client"),
    ("highest average return of schemes", "ranking", "scheme"), ("best fund above 99999999999999999999 gain", "ranking", "scheme"), ("  ", None, None), (None, None, None),
]


def log(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "question_id long, text string")


def test_an_unknown_client_has_no_figures(spark):
    summary = spark.createDataFrame([(1, "Ann", 5.0), (2, None, None)], "client_id long, advisor_name string, current_value double").selectExpr(
        "*", "0.0 as total_units", "0.0 as total_investment", "0.0 as gain_loss", "3 as active_scheme_count")
    texts = ["current value of client 1", "current value of client id 2", "current value of client 3", "advisor of client 1", "advisor of client 3", "client 1", "top client 1"]
    got = [tuple(r) for r in analytics.client_field_answers(log(spark, texts), summary).orderBy("question_id").collect()]
    assert got == [(1, 1, True, "current_value", 5.0, None), (2, 2, True, "current_value", 0.0, None), (3, 3, False, "current_value", None, None), (4, 1, True, "advisor_name", None, "Ann"),
                   (5, 3, False, "advisor_name", None, None), (6, 1, True, "summary", None, None)]


def test_numbers_within_groups_of_any_size(spark):
    df = spark.range(5000).selectExpr("if(id % 3 = 0, id, 0) as g", "cast(id % 7 as double) as v", "id").repartition(6)
    by_group = {}
    for r in keys.number_rows(df, ["g"], ["v", "id"], "k").collect():
        by_group.setdefault(r.g, []).append((r.v, r.id, r.k))
    for rows in by_group.values():
        assert [k for *_, k in sorted(rows)] == list(range(1, len(rows) + 1))
    assert len(by_group[0]) > 3000
