"""Named jobs: each function takes a session and a folder of raw Parquet files and
returns the DataFrame of one result. They are what a scheduler or a notebook calls;
every one reads the whole raw tables of the folder.

Jobs that write (the refresh stages, exports, the stream) write into a new folder
below the session's checkpoint folder, so they never touch anything they did not
create in the same call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import (
    analytics, annual_returns, answers, benchmarks, checks, clean, dashboards, derive, documents, flows, goals, holdings, lookups, month_history, offers,
    questions, realized_gains as gains, reports, resolve, retrieval, sip_gaps,
)
from fundlake.operators.dimensions import CALENDAR_END
from fundlake.plans import publish, refresh
from fundlake.plans.model import Model
from fundlake.schemas import RAW_SCHEMAS
from fundlake.session import checkpoint_dir, work_dir
from fundlake.sources.lake import Lake
from fundlake.sources.raw import raw_path, read_raw
from fundlake.streaming import trade_feed


def model(spark: SparkSession, folder: str, fill: str = "asof") -> Model:
    """The model keyed by natural ids: for results that never show surrogate keys."""
    return Model.from_folder(spark, folder, fill=fill, dense_keys=False)


def keyed_model(spark: SparkSession, folder: str, fill: str = "asof") -> Model:
    """The model with dense 1..n surrogate keys, for dimensions and facts."""
    return Model.from_folder(spark, folder, fill=fill, dense_keys=True)


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_raw(spark, folder, name)


# cleaning
def clean_investors(spark, folder):
    return clean.clean_investors(_raw(spark, folder, "investors"))


def clean_advisors(spark, folder):
    return clean.clean_advisors(_raw(spark, folder, "advisors"))


def clean_schemes(spark, folder):
    return clean.clean_schemes(_raw(spark, folder, "schemes"))


def clean_purchases(spark, folder):
    return clean.clean_purchases(_raw(spark, folder, "purchases"))


def clean_sip_installments(spark, folder):
    return clean.clean_sip_installments(_raw(spark, folder, "sip_installments"))


def clean_redemptions(spark, folder):
    return clean.clean_redemptions(_raw(spark, folder, "redemptions"))


# derivations
def assign_asset_class(spark, folder):
    return derive.assign_asset_class(_raw(spark, folder, "schemes"))


def reprice_trades(spark, folder):
    return derive.reprice_trades(_raw(spark, folder, "purchases"), _raw(spark, folder, "redemptions"))


def expand_sip_schedule(spark, folder):
    plans = clean.clean_table(_raw(spark, folder, "sip_registrations"), "sip_registrations")
    return derive.expand_schedule(plans, n=36, step_days=30, end_date=dt.date(2026, 6, 30))


def accrue_brokerage(spark, folder):
    return derive.accrue_brokerage(clean.clean_purchases(_raw(spark, folder, "purchases")), rate=0.01)


# dimensions and facts
def dim_time(spark, folder):
    return keyed_model(spark, folder).dim_time


def dim_client(spark, folder):
    return keyed_model(spark, folder).dim_client


def dim_advisor(spark, folder):
    return keyed_model(spark, folder).dim_advisor


def dim_amc(spark, folder):
    return keyed_model(spark, folder).dim_amc


def dim_scheme(spark, folder):
    return keyed_model(spark, folder).dim_scheme


def dim_goal(spark, folder):
    return keyed_model(spark, folder).dim_goal


def client_advisor_lookup(spark, folder):
    return keyed_model(spark, folder).client_advisor_lookup


def fact_transactions(spark, folder):
    return keyed_model(spark, folder).fact_transactions


def fact_sip_installments(spark, folder):
    return keyed_model(spark, folder).fact_sip_installments


def fact_redemptions(spark, folder):
    return keyed_model(spark, folder).fact_redemptions


def fact_commissions(spark, folder):
    return keyed_model(spark, folder).fact_commissions


# goals, flows and benchmarks
def goal_funding(spark, folder):
    m = model(spark, folder)
    return goals.goal_funding(m.silver("goals"), m.silver("goal_investments"))


def scheme_monthly_flows(spark, folder):
    m = model(spark, folder)
    return flows.scheme_monthly_flows(*[m.silver(t) for t in ("purchases", "sip_installments", "sip_registrations", "redemptions", "switch_transactions")])


def brokerage_reconciliation(spark, folder):
    m = model(spark, folder)
    return flows.brokerage_reconciliation(*[m.silver(t) for t in ("purchases", "commissions", "folios", "investors")])


def scheme_benchmark_returns(spark, folder):
    return benchmarks.scheme_benchmark_returns(_raw(spark, folder, "nav_history"), _raw(spark, folder, "benchmark_returns"))


def sip_payment_gaps(spark, folder):
    m = model(spark, folder)
    return sip_gaps.sip_payment_gaps(m.silver("sip_registrations"), m.silver("sip_installments"))


def restated_months(spark, folder):
    return month_history.restated_months({feed: _raw(spark, folder, feed) for feed in month_history.BOOKED})


# holdings
def holding_ledger(spark, folder):
    return model(spark, folder).holding_ledger


def daily_net_flows(spark, folder):
    return model(spark, folder).daily_net_flows


def running_positions(spark, folder):
    return model(spark, folder).running_positions


def daily_holdings_asof(spark, folder):
    return keyed_model(spark, folder, "asof").fact_portfolio_aum.select(*holdings.HOLDING_COLUMNS)


def daily_holdings_exact(spark, folder):
    return keyed_model(spark, folder, "exact").fact_portfolio_aum.select(*holdings.HOLDING_COLUMNS)


def latest_snapshot(spark, folder):
    return keyed_model(spark, folder).latest_snapshot.select(*holdings.HOLDING_COLUMNS)


def realized_gains(spark, folder):
    return gains.realized_gains(model(spark, folder).holding_ledger)


def aum_bridge(spark, folder):
    m = model(spark, folder)
    return month_history.aum_bridge(m.daily_net_flows, m.silver("investors"), m.nav)


def client_annual_returns(spark, folder):
    m = model(spark, folder)
    return annual_returns.client_annual_returns(m.daily_net_flows, m.latest_snapshot, m.snapshot_date)


def cross_sell_offers(spark, folder):
    checkpoint_dir(spark)
    return offers.cross_sell_offers(offers.held_schemes(model(spark, folder).latest_snapshot).checkpoint())


def advisor_aum_check(spark, folder):
    """The check reads the holdings fact on one day only: the latest NAV day within
    the calendar, which is the latest calendar date the fact holds."""
    m = model(spark, folder)
    in_calendar = m.nav.filter(F.col("nav_date") <= F.lit(CALENDAR_END))
    rows = m.snapshot_on(holdings.snapshot_date(m.holding_ledger, in_calendar))
    return checks.advisor_aum_check(rows, m.dim_advisor, m.dim_time)


# marts
def client_portfolio_summary(spark, folder):
    return model(spark, folder).client_portfolio_summary


def active_sips_by_advisor(spark, folder):
    return model(spark, folder).active_sips_by_advisor


def advisor_performance(spark, folder):
    return model(spark, folder).advisor_performance


def scheme_performance(spark, folder):
    return model(spark, folder).scheme_performance


def revenue_by_advisor_month(spark, folder):
    return model(spark, folder).revenue_by_advisor_month


def sip_analytics(spark, folder):
    return model(spark, folder).sip_analytics


def redemption_analytics(spark, folder):
    return model(spark, folder).redemption_analytics


def amc_business(spark, folder):
    return model(spark, folder).amc_business


def executive_dashboard(spark, folder):
    return model(spark, folder).executive_dashboard


# dashboards
def kpi_counters(spark, folder):
    return dashboards.kpi_counters(model(spark, folder).executive_dashboard)


def kpi_comparison(spark, folder):
    return dashboards.kpi_comparison(model(spark, folder).executive_dashboard)


def kpi_activity(spark, folder):
    return dashboards.kpi_activity(model(spark, folder).executive_dashboard)


def top_clients_by_value(spark, folder):
    return dashboards.top_clients_by_value(model(spark, folder).client_portfolio_summary)


def top_clients_by_gain(spark, folder):
    return dashboards.top_clients_by_gain(model(spark, folder).client_portfolio_summary)


def bottom_clients_by_gain(spark, folder):
    return dashboards.bottom_clients_by_gain(model(spark, folder).client_portfolio_summary)


def gain_distribution(spark, folder):
    return dashboards.gain_distribution(model(spark, folder).client_portfolio_summary)


def gain_histogram(spark, folder):
    return dashboards.gain_histogram(model(spark, folder).client_portfolio_summary)


def client_table(spark, folder):
    return dashboards.client_table(model(spark, folder).client_portfolio_summary)


def client_diversification(spark, folder):
    return dashboards.client_diversification(model(spark, folder).client_portfolio_summary)


def top_advisors_by_aum(spark, folder):
    return dashboards.top_advisors_by_aum(model(spark, folder).advisor_performance)


def top_advisors_by_revenue(spark, folder):
    return dashboards.top_advisors_by_revenue(model(spark, folder).advisor_performance)


def advisor_load(spark, folder):
    return dashboards.advisor_load(model(spark, folder).advisor_performance)


def top_advisors_by_sips(spark, folder):
    return dashboards.top_advisors_by_sips(model(spark, folder).advisor_performance)


def advisor_table(spark, folder):
    return dashboards.advisor_table(model(spark, folder).advisor_performance)


def aum_by_category(spark, folder):
    return dashboards.aum_by_category(model(spark, folder).scheme_performance)


def top_schemes_by_aum(spark, folder):
    return dashboards.top_schemes_by_aum(model(spark, folder).scheme_performance)


def top_schemes_by_return(spark, folder):
    return dashboards.top_schemes_by_return(model(spark, folder).scheme_performance)


def bottom_schemes_by_return(spark, folder):
    return dashboards.bottom_schemes_by_return(model(spark, folder).scheme_performance)


def aum_by_amc(spark, folder):
    return dashboards.aum_by_amc(model(spark, folder).amc_business)


def amc_breadth(spark, folder):
    return dashboards.amc_breadth(model(spark, folder).amc_business)


def scheme_table(spark, folder):
    return dashboards.scheme_table(model(spark, folder).scheme_performance)


def monthly_revenue(spark, folder):
    return dashboards.monthly_revenue(model(spark, folder).revenue_by_advisor_month)


def top_revenue_earners(spark, folder):
    return dashboards.top_revenue_earners(model(spark, folder).revenue_by_advisor_month)


def top_schemes_by_sip(spark, folder):
    return dashboards.top_schemes_by_sip(model(spark, folder).sip_analytics)


def sip_value_by_client(spark, folder):
    return dashboards.sip_value_by_client(model(spark, folder).sip_analytics)


def monthly_redemptions(spark, folder):
    return dashboards.monthly_redemptions(model(spark, folder).redemption_analytics)


def top_schemes_by_redemption(spark, folder):
    return dashboards.top_schemes_by_redemption(model(spark, folder).redemption_analytics)


def monthly_net_flow(spark, folder):
    m = model(spark, folder)
    return dashboards.monthly_net_flow(m.silver("sip_installments"), m.silver("redemptions"))


# look-ups and analytics
def search_advisors(spark, folder):
    return lookups.search_advisors(model(spark, folder).advisor_performance, "Ka")


def top_n_by_metric(spark, folder):
    m = model(spark, folder)
    return lookups.top_n_by_metric(
        {"advisor": m.advisor_performance, "client": m.client_portfolio_summary,
         "scheme": m.scheme_performance, "amc": m.amc_business}, n=5,
    )


def sum_by_name(spark, folder):
    return analytics.sum_by_name(model(spark, folder).client_portfolio_summary, "client_name", "current_value")


def rank_entities(spark, folder):
    return analytics.rank_entities(sum_by_name(spark, folder), n=5, order="desc")


def metric_total(spark, folder):
    return analytics.metric_total(sum_by_name(spark, folder))


def metric_average(spark, folder):
    return analytics.metric_average(sum_by_name(spark, folder))


def count_entities(spark, folder):
    return analytics.count_entities(model(spark, folder).marts())


def filter_by_threshold(spark, folder):
    return analytics.filter_by_threshold(model(spark, folder).client_portfolio_summary, "gain_percent", 10, "gt")


def advisor_scorecard(spark, folder):
    m = model(spark, folder)
    return analytics.advisor_scorecard(m.client_portfolio_summary, m.advisor_performance)


def rank_scorecard(spark, folder):
    return analytics.rank_scorecard(advisor_scorecard(spark, folder), by="total_profit", n=10)


def advisor_for_best_client(spark, folder):
    m = model(spark, folder)
    return analytics.advisor_for_best_client(m.client_portfolio_summary, m.advisor_performance)


def top_revenue_advisor(spark, folder):
    return analytics.top_revenue_advisor(model(spark, folder).advisor_performance)


def client_field_answers(spark, folder):
    m = model(spark, folder)
    return analytics.client_field_answers(_raw(spark, folder, "question_log"), m.client_portfolio_summary)


def client_profile_text(spark, folder):
    m = model(spark, folder)
    return analytics.client_profile_text(m.client_portfolio_summary, m.sip_analytics, m.redemption_analytics)


def executive_summary_text(spark, folder):
    return analytics.executive_summary_text(model(spark, folder).executive_dashboard)


# questions
def tag_question_mart(spark, folder):
    return questions.tag_question_mart(_raw(spark, folder, "question_log"))


def tag_question_kind(spark, folder):
    return questions.tag_question_kind(_raw(spark, folder, "question_log"))


def question_ranking_terms(spark, folder):
    return questions.question_ranking_terms(_raw(spark, folder, "question_log"))


def question_routes(spark, folder):
    return questions.question_routes(_raw(spark, folder, "question_log"))


def metric_answers(spark, folder):
    return answers.metric_answers(_raw(spark, folder, "question_log"), model(spark, folder).marts())


def comparison_answers(spark, folder):
    m = model(spark, folder)
    return answers.comparison_answers(_raw(spark, folder, "question_log"), m.advisor_performance, m.scheme_performance, m.amc_business)


def question_metric(spark, folder):
    return questions.question_metric(_raw(spark, folder, "question_log"))


def report_targets(spark, folder):
    return questions.report_targets(_raw(spark, folder, "question_log"))


def _resolved(spark: SparkSession, folder: str, m: Model) -> DataFrame:
    return resolve.resolve_entities(
        questions.report_targets(_raw(spark, folder, "question_log")),
        m.client_portfolio_summary, m.advisor_performance, m.scheme_performance, m.amc_business,
    )


def resolve_entities(spark, folder):
    return _resolved(spark, folder, model(spark, folder))


# documents and retrieval
def chunk_ids(spark, folder):
    marts = model(spark, folder).marts()
    parts = [documents.chunk_ids(df, short) for short, df in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chunk_metadata(spark, folder):
    marts = model(spark, folder).marts()
    parts = [documents.chunk_metadata(df, short) for short, df in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nearest_documents(spark, folder):
    return retrieval.nearest_documents(_embeddings(spark, folder))


def approx_nearest_documents(spark, folder):
    return retrieval.approx_nearest_documents(_embeddings(spark, folder))


def _embeddings(spark, folder):
    return spark.read.parquet(raw_path(folder, "embeddings"))


def grounded_prompts(spark, folder):
    m = _stored_marts(spark, folder)
    log = _raw(spark, folder, "question_log")
    asked = log.join(questions.question_routes(log).filter("route = 'retrieval'"), "question_id")
    return publish.retrieved_prompts(asked, m.marts())


def question_answer_batch(spark, folder):
    return publish.question_answer_batch(_raw(spark, folder, "question_log"), _stored_marts(spark, folder).marts())


# reports
def client_bundles(spark, folder):
    m = model(spark, folder)
    return reports.client_bundles(m.client_portfolio_summary, m.sip_analytics, m.redemption_analytics)


def _stored_snapshot(spark: SparkSession, folder: str) -> Model:
    """A model whose snapshot is stored, as most marts are summed up from it."""
    checkpoint_dir(spark)
    m = model(spark, folder)
    for name in ("snapshot_date", "latest_snapshot"):
        m.use(name, getattr(m, name).checkpoint())
    return m


def _stored_marts(spark: SparkSession, folder: str, without: tuple[str, ...] = ()) -> Model:
    """A model whose snapshot and marts are stored, for results that read each of them several times."""
    m = _stored_snapshot(spark, folder)
    for name in (v for k, v in Model.MARTS.items() if k not in without):
        m.use(name, getattr(m, name).checkpoint())
    return m


def _report_marts(spark: SparkSession, folder: str) -> Model:
    return _stored_marts(spark, folder, without=("revenue",))


def _entity_bundles(m: Model) -> DataFrame:
    return reports.entity_bundles(
        m.client_portfolio_summary, m.advisor_performance, m.scheme_performance, m.amc_business, m.sip_analytics,
        m.redemption_analytics,
    )


def _bundles(spark: SparkSession, folder: str) -> DataFrame:
    return _all_bundles(_report_marts(spark, folder))


def _all_bundles(m: Model) -> DataFrame:
    return _entity_bundles(m).unionByName(reports.executive_uniform(m.executive_dashboard, m.advisor_performance, m.scheme_performance))


def entity_bundles(spark, folder):
    return _entity_bundles(_report_marts(spark, folder)).filter(F.col("mart") != "client")


def executive_bundle(spark, folder):
    m = model(spark, folder)
    return reports.executive_bundle(m.executive_dashboard, m.advisor_performance, m.scheme_performance)


def report_kpis(spark, folder):
    return reports.report_kpis(_bundles(spark, folder))


def related_previews(spark, folder):
    return reports.related_previews(_bundles(spark, folder))


def chart_series(spark, folder):
    return reports.chart_series(_bundles(spark, folder))


def report_prompts(spark, folder):
    return reports.report_prompts(_bundles(spark, folder))


def report_statement_batch(spark, folder):
    m = _report_marts(spark, folder)
    return publish.report_statement_batch(
        m.client_portfolio_summary, m.advisor_performance, m.scheme_performance, m.amc_business,
        m.sip_analytics, m.redemption_analytics, m.executive_dashboard,
    )


def requested_statements(spark, folder):
    m = _report_marts(spark, folder)
    return publish.requested_statements(_resolved(spark, folder, m), _all_bundles(m), work_dir(spark, "statements"))


# refresh stages and publishing (each call writes a new lake)
def _lake(spark) -> Lake:
    return Lake(spark, work_dir(spark, "lake"))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def land_raw_tables(spark, folder):
    return refresh.land_raw_tables(spark, folder, _lake(spark))


def bronze_stamp_tables(spark, folder):
    lake = _lake(spark)
    refresh.land_raw_tables(spark, folder, lake)
    return refresh.bronze_stamp_tables(spark, lake, _now())


def silver_clean_tables(spark, folder):
    lake = _lake(spark)
    refresh.land_raw_tables(spark, folder, lake)
    refresh.bronze_stamp_tables(spark, lake, _now())
    return refresh.silver_clean_tables(spark, lake)


def quarantine_rejects(spark, folder):
    lake = _lake(spark)
    refresh.land_raw_tables(spark, folder, lake)
    refresh.bronze_stamp_tables(spark, lake, _now())
    return refresh.quarantine_rejects(spark, lake)


def _through_silver(spark, folder) -> Lake:
    lake = _lake(spark)
    refresh.land_raw_tables(spark, folder, lake)
    refresh.bronze_stamp_tables(spark, lake, _now())
    refresh.silver_clean_tables(spark, lake)
    return lake


def warehouse_build(spark, folder):
    return refresh.warehouse_build(spark, _through_silver(spark, folder))


def _warehouse_tables(spark, lake: Lake) -> dict[str, DataFrame | None]:
    return {
        name: (lake.read("warehouse", name) if lake.exists("warehouse", name) else None)
        for name in checks.WAREHOUSE_TABLES
    }


def warehouse_checklist(spark, folder):
    lake = _through_silver(spark, folder)
    refresh.warehouse_build(spark, lake)
    return checks.warehouse_checklist(checks.table_counts(spark, _warehouse_tables(spark, lake)))


def table_row_counts(spark, folder):
    lake = _through_silver(spark, folder)
    refresh.warehouse_build(spark, lake)
    return checks.table_row_counts(checks.table_counts(spark, _warehouse_tables(spark, lake)))


def mart_refresh(spark, folder):
    lake = _through_silver(spark, folder)
    refresh.warehouse_build(spark, lake)
    return refresh.mart_refresh(spark, lake)


def nightly_refresh(spark, folder):
    return refresh.nightly_refresh(spark, folder, _lake(spark), run_id="nightly", ingested_at=_now())


def mart_json_export(spark, folder):
    return publish.mart_json_export(spark, _stored_snapshot(spark, folder).marts(), work_dir(spark, "mart-json"))


def document_corpus_build(spark, folder):
    target = work_dir(spark, "corpus")
    corpus = publish.document_corpus_build(_stored_snapshot(spark, folder).marts(), target)
    return spark.read.schema(corpus.drop("mart").schema).json(target).select("chunk_id", "mart", "text", "metadata")


def vector_index_build(spark, folder):
    target = work_dir(spark, "vectors")
    publish.vector_index_build(documents.document_corpus(_stored_snapshot(spark, folder).marts()), target)
    return spark.read.parquet(target).select("chunk_id", "mart", "text", "metadata", "embedding")


def trade_feed_stream(spark, folder):
    base = work_dir(spark, "trade-feed")
    table = f"{base}/silver_purchases"
    query = trade_feed.start_purchase_stream(spark, raw_path(folder, "purchases"), table, f"{base}/_checkpoint")
    query.awaitTermination()
    return trade_feed.read_live(spark, table).select(*[f.name for f in RAW_SCHEMAS["purchases"].fields])
