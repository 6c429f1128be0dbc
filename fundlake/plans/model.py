"""The lazy warehouse model: every layer of the star schema and the marts as
DataFrames over one set of raw tables.

Nothing here runs a Spark job; each property builds (once) the logical plan of
one table from the plans below it. ``Model.from_folder`` reads the raw Parquet
files of a folder; ``Model(tables)`` accepts any mapping of raw table name to
DataFrame, such as the silver tables of a refresh.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators import clean, dimensions, facts, goals, holdings, marts
from fundlake.sources.raw import RawFolder


class Model:
    def __init__(
        self,
        spark: SparkSession,
        raw: Callable[[str], DataFrame] | Mapping[str, DataFrame],
        fill: str = "asof",
        run_date: dt.date | None = None,
        cleaned: bool = False,
        dense_keys: bool = True,
    ):
        """``raw`` gives the raw (or, with ``cleaned=True``, already silver) tables.

        ``dense_keys=False`` keys dimensions and facts by their natural ids instead of
        1..n surrogates; the marts give the same rows either way and plan far fewer
        stages, so mart-only work uses it."""
        if fill not in holdings.FILL_MODES:
            raise ValueError(f"fill must be one of {holdings.FILL_MODES}")
        self.spark = spark
        self._raw = raw if callable(raw) else raw.__getitem__
        self.fill = fill
        self.run_date = run_date
        self.cleaned = cleaned
        self.dense = dense_keys
        self._silver: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> Model:
        return cls(spark, RawFolder(spark, folder), **kwargs)

    def use(self, name: str, df: DataFrame) -> None:
        """Replace one layer of the model, e.g. with a table read back after a write,
        so that later plans start from the stored table instead of recomputing it."""
        self.__dict__[name] = df

    # raw and silver
    def raw(self, name: str) -> DataFrame:
        return self._raw(name)

    def silver(self, name: str) -> DataFrame:
        if name not in self._silver:
            df = self.raw(name)
            self._silver[name] = df if self.cleaned else clean.clean_table(df, name)
        return self._silver[name]

    # dimensions
    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.dim_time(self.spark)

    @cached_property
    def dim_client(self) -> DataFrame:
        return dimensions.dim_client(self.silver("investors"), self.dense)

    @cached_property
    def dim_advisor(self) -> DataFrame:
        return dimensions.dim_advisor(self.silver("advisors"), self.silver("branches"), self.dense)

    @cached_property
    def dim_amc(self) -> DataFrame:
        return dimensions.dim_amc(self.silver("schemes"), self.dense)

    @cached_property
    def dim_scheme(self) -> DataFrame:
        return dimensions.dim_scheme(self.silver("schemes"), self.dense)

    @cached_property
    def client_advisor_lookup(self) -> DataFrame:
        return dimensions.client_advisor_lookup(self.dim_client, self.dim_advisor)

    @cached_property
    def dim_goal(self) -> DataFrame:
        return goals.dim_goal(self.silver("goals"), self.dense)

    # event facts
    @cached_property
    def fact_transactions(self) -> DataFrame:
        return facts.fact_transactions(
            self.silver("purchases"), self.silver("folios"), self.client_advisor_lookup, self.dim_scheme, self.dense
        )

    @cached_property
    def fact_sip_installments(self) -> DataFrame:
        return facts.fact_sip_installments(
            self.silver("sip_installments"), self.silver("sip_registrations"), self.silver("folios"),
            self.client_advisor_lookup, self.dim_scheme, self.dense,
        )

    @cached_property
    def fact_redemptions(self) -> DataFrame:
        return facts.fact_redemptions(
            self.silver("redemptions"), self.silver("folios"), self.client_advisor_lookup, self.dim_scheme, self.dense
        )

    @cached_property
    def fact_commissions(self) -> DataFrame:
        return facts.fact_commissions(self.silver("commissions"), self.dim_advisor, self.dim_scheme, self.dense)

    # holdings
    @cached_property
    def holding_ledger(self) -> DataFrame:
        return holdings.holding_ledger(
            self.silver("purchases"), self.silver("sip_installments"),
            self.silver("sip_registrations"), self.silver("redemptions"),
        )

    @cached_property
    def daily_net_flows(self) -> DataFrame:
        return holdings.daily_net_flows(self.holding_ledger, self.silver("folios"))

    @cached_property
    def running_positions(self) -> DataFrame:
        return holdings.running_positions(self.daily_net_flows)

    @property
    def nav(self) -> DataFrame:
        return self.silver("nav_history")

    @cached_property
    def intervals(self) -> DataFrame:
        positions = self.running_positions
        if self.fill == "exact":
            positions = holdings.running_positions(holdings.mark_nav_days(self.daily_net_flows, self.nav))
        iv = holdings.position_intervals(positions, self.nav, self.fill)
        return holdings.key_intervals(iv, self.client_advisor_lookup, self.dim_scheme)

    @cached_property
    def fact_portfolio_aum(self) -> DataFrame:
        return holdings.daily_holdings(self.intervals, self.nav)

    @cached_property
    def snapshot_date(self) -> DataFrame:
        return holdings.snapshot_date(self.holding_ledger, self.nav)

    @cached_property
    def latest_snapshot(self) -> DataFrame:
        return self.snapshot_on(self.snapshot_date)

    def snapshot_on(self, day: DataFrame) -> DataFrame:
        """Holdings valued on the one NAV day that ``day`` (snapshot_date) holds."""
        if self.fill == "exact":
            return holdings.latest_snapshot(self.intervals, self.nav, day)
        held = holdings.positions_on(self.holding_ledger, self.silver("folios"), day)
        return holdings.latest_snapshot(
            holdings.key_intervals(held, self.client_advisor_lookup, self.dim_scheme), self.nav, day)

    # marts
    @cached_property
    def client_portfolio_summary(self) -> DataFrame:
        return marts.client_portfolio_summary(
            self.latest_snapshot, self.dim_client, self.dim_advisor
        )

    @cached_property
    def active_sips_by_advisor(self) -> DataFrame:
        return marts.active_sips_by_advisor(
            self.silver("sip_registrations"), self.silver("folios"), self.dim_client, self.dim_advisor
        )

    @cached_property
    def advisor_performance(self) -> DataFrame:
        return marts.advisor_performance(
            self.dim_advisor, self.latest_snapshot, self.fact_commissions,
            self.active_sips_by_advisor, self.snapshot_date,
        )

    @cached_property
    def scheme_performance(self) -> DataFrame:
        return marts.scheme_performance(self.dim_scheme, self.latest_snapshot, self.snapshot_date)

    @cached_property
    def revenue_by_advisor_month(self) -> DataFrame:
        return marts.revenue_by_advisor_month(self.fact_commissions, self.dim_advisor)

    @cached_property
    def sip_analytics(self) -> DataFrame:
        return marts.sip_analytics(self.fact_sip_installments, self.dim_client, self.dim_scheme, self.nav, self.snapshot_date)

    @cached_property
    def redemption_analytics(self) -> DataFrame:
        return marts.redemption_analytics(self.fact_redemptions, self.dim_client, self.dim_scheme)

    @cached_property
    def amc_business(self) -> DataFrame:
        return marts.amc_business(self.dim_amc, self.dim_scheme, self.latest_snapshot)

    @cached_property
    def executive_dashboard(self) -> DataFrame:
        return marts.executive_dashboard(
            self.dim_client, self.dim_advisor, self.latest_snapshot, self.silver("purchases"),
            self.silver("redemptions"), self.silver("commissions"), self.silver("sip_registrations"),
            self.snapshot_date, self.run_date,
        )

    # short mart names, as documents and reports use them
    MARTS = {
        "client": "client_portfolio_summary",
        "advisor": "advisor_performance",
        "scheme": "scheme_performance",
        "revenue": "revenue_by_advisor_month",
        "sip": "sip_analytics",
        "redemption": "redemption_analytics",
        "amc": "amc_business",
        "executive": "executive_dashboard",
    }

    def mart(self, short: str) -> DataFrame:
        return getattr(self, self.MARTS[short])

    def marts(self) -> dict[str, DataFrame]:
        return {short: self.mart(short) for short in self.MARTS}
