"""The eight business marts built from the warehouse.

Marts that read holdings read the one snapshot (the latest NAV day), and each
measure is reduced to the mart's grain before joining dimension names, so no
join fans out fact rows. Distinct counts are taken as two-level aggregates,
which Spark combines map-side, instead of a distinct-aggregate expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import date_lit, ratio_percent, zero_if_null
from fundlake.operators.dimensions import CALENDAR_END, CALENDAR_START


def _snap_day(snapshot_date: DataFrame) -> DataFrame:
    return F.broadcast(snapshot_date.select(F.col("snapshot_date").alias("last_updated_date")))


def client_portfolio_summary(
    snapshot: DataFrame, dim_client: DataFrame, dim_advisor: DataFrame
) -> DataFrame:
    """Per client on the snapshot date. All rows with a null client_key form one group."""
    per_scheme = snapshot.groupBy("client_key", "scheme_key").agg(
        F.sum("cost_value").alias("_cost"), F.sum("market_value").alias("_mv"),
        F.sum("units_held").alias("_units"), F.max("advisor_key").alias("_adv"),
        F.max(F.when(F.col("units_held") > 0, F.lit(1)).otherwise(F.lit(0))).alias("_held"),
        F.max("nav_date").alias("_day"),
    )
    per_client = per_scheme.groupBy("client_key").agg(
        F.sum("_cost").alias("total_investment"),
        F.sum("_mv").alias("current_value"),
        F.sum("_units").alias("total_units"),
        F.max("_adv").alias("_adv"), F.max("_day").alias("last_updated_date"),
        F.count(F.when((F.col("_held") == 1) & F.col("scheme_key").isNotNull(), F.lit(1))).alias("active_scheme_count"),
    )
    c = dim_client.select(F.col("client_key").alias("_ck"), "client_id", "client_name")
    a = dim_advisor.select(F.col("advisor_key").alias("_ak"), "advisor_name")
    out = (
        per_client.join(c, per_client["client_key"] == c["_ck"], "left")
        .join(a, per_client["_adv"] == a["_ak"], "left")
    )
    gain = F.col("current_value") - F.col("total_investment")
    return out.select(
        "client_id", "client_name", "advisor_name",
        "total_investment", "current_value",
        gain.alias("gain_loss"),
        ratio_percent(gain, F.col("total_investment")).alias("gain_percent"),
        F.col("active_scheme_count").cast("long").alias("active_scheme_count"),
        "total_units", "last_updated_date",
    )


def active_sips_by_advisor(
    registrations: DataFrame, folios: DataFrame, dim_client: DataFrame, dim_advisor: DataFrame
) -> DataFrame:
    """Distinct ACTIVE registrations per advisor, through folio -> client -> advisor;
    unresolved registrations count under a null advisor_id."""
    active = registrations.filter(F.col("status") == "ACTIVE").select("sip_id", "folio_id")
    f = folios.select(F.col("folio_id").alias("_f_id"), F.col("client_id").alias("_cid"))
    c = dim_client.select(F.col("client_id").alias("_c_id"), F.col("advisor_id").alias("_adv_id"))
    a = dim_advisor.select(F.col("advisor_id").alias("_a_id"))
    return (
        active.join(f, active["folio_id"] == f["_f_id"], "left")
        .join(c, F.col("_cid") == c["_c_id"], "left")
        .join(a, F.col("_adv_id") == a["_a_id"], "left")
        .groupBy(F.col("_a_id").alias("advisor_id"))
        .agg(F.count_distinct("sip_id").alias("active_sip_count"))
    )


def advisor_performance(
    dim_advisor: DataFrame, snapshot: DataFrame, fact_commissions: DataFrame,
    active_sips: DataFrame, snapshot_date: DataFrame,
) -> DataFrame:
    """Every advisor: clients and AUM from the snapshot, all-time commission credited
    by the commission row's advisor, and active SIPs."""
    per_client = snapshot.filter(F.col("advisor_key").isNotNull()).groupBy("advisor_key", "client_key").agg(
        F.sum("market_value").alias("_mv")
    )
    book = per_client.groupBy("advisor_key").agg(
        F.count("client_key").alias("_clients"), F.sum("_mv").alias("_aum")
    ).withColumnRenamed("advisor_key", "_bk")
    comm = (
        fact_commissions.filter(F.col("advisor_key").isNotNull())
        .groupBy(F.col("advisor_key").alias("_ck"))
        .agg(F.sum("commission_amount").alias("_comm"))
    )
    sips = active_sips.filter(F.col("advisor_id").isNotNull()).select(
        F.col("advisor_id").alias("_sid"), F.col("active_sip_count").alias("_sips")
    )
    out = (
        dim_advisor.select("advisor_key", "advisor_id", "advisor_name")
        .join(book, F.col("advisor_key") == book["_bk"], "left")
        .join(comm, F.col("advisor_key") == comm["_ck"], "left")
        .join(sips, F.col("advisor_id") == sips["_sid"], "left")
        .crossJoin(_snap_day(snapshot_date))
    )
    clients = zero_if_null(F.col("_clients")).cast("long")
    aum = F.coalesce(F.col("_aum"), F.lit(0.0))
    commission = F.coalesce(F.col("_comm"), F.lit(0.0))
    return out.select(
        "advisor_id", "advisor_name",
        clients.alias("total_clients"), aum.alias("total_aum"),
        commission.alias("total_commission"), commission.alias("total_revenue"),
        F.when(clients > 0, F.round(aum / clients, 2)).otherwise(F.lit(0.0)).alias("average_client_aum"),
        zero_if_null(F.col("_sips")).cast("long").alias("active_sip_count"),
        "last_updated_date",
    )


def _scheme_measures(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(F.col("scheme_key").isNotNull()).groupBy("scheme_key").agg(
        F.count(F.when((F.col("units_held") > 0) & F.col("client_key").isNotNull(), F.lit(1))).alias("_investors"),
        F.sum("market_value").alias("_aum"), F.sum("cost_value").alias("_cost"),
        F.sum("units_held").alias("_units"), F.max("latest_nav").alias("_nav"),
    )


def scheme_nav(nav: DataFrame, dim_scheme: DataFrame, snapshot_date: DataFrame) -> DataFrame:
    """The greatest NAV on the snapshot day per scheme_key."""
    day = nav.join(F.broadcast(snapshot_date), nav["nav_date"] == snapshot_date["snapshot_date"])
    return day.join(dim_scheme.select("scheme_id", "scheme_key"), "scheme_id").groupBy("scheme_key").agg(
        F.max("nav").alias("latest_nav")
    )


def scheme_performance(dim_scheme: DataFrame, snapshot: DataFrame, snapshot_date: DataFrame) -> DataFrame:
    """Every scheme; within one scheme each non-null client_key occurs once, so the
    investor count needs no distinct step."""
    m = _scheme_measures(snapshot).withColumnRenamed("scheme_key", "_sk")
    out = dim_scheme.join(m, dim_scheme["scheme_key"] == m["_sk"], "left").crossJoin(_snap_day(snapshot_date))
    aum = F.coalesce(F.col("_aum"), F.lit(0.0))
    ret = F.coalesce(ratio_percent(F.col("_aum") - F.col("_cost"), F.col("_cost")), F.lit(0.0))
    return out.select(
        "scheme_id", "scheme_name", "amc_name", "category_name",
        zero_if_null(F.col("_investors")).cast("long").alias("investor_count"),
        aum.alias("total_aum"), ret.alias("average_return"),
        F.coalesce(F.col("_units"), F.lit(0.0)).alias("units_held"),
        F.col("_nav").alias("latest_nav"), "last_updated_date",
    )


def calendar_part(date_key_col, part: str, start=CALENDAR_START, end=CALENDAR_END):
    """Month or year of a yyyyMMdd key, null when the day is outside the calendar."""
    lo = start.year * 10000 + start.month * 100 + start.day
    hi = end.year * 10000 + end.month * 100 + end.day
    value = F.floor(date_key_col / 100) % 100 if part == "month" else F.floor(date_key_col / 10000)
    return F.when(date_key_col.between(lo, hi), value).cast("int")


def revenue_by_advisor_month(fact_commissions: DataFrame, dim_advisor: DataFrame) -> DataFrame:
    """Summed by key and month before the names are joined, so that a busy advisor is one row a month there."""
    amt = F.col("commission_amount")
    sums = fact_commissions.groupBy(
        "advisor_key", calendar_part(F.col("date_key"), "month").alias("month"), calendar_part(F.col("date_key"), "year").alias("year"),
    ).agg(
        F.sum(F.when(F.col("commission_type") == "BROKERAGE", amt).otherwise(F.lit(0.0))).alias("brokerage_amount"),
        F.sum(F.when(F.col("commission_type") == "TRAIL", amt).otherwise(F.lit(0.0))).alias("trail_commission"),
        F.sum(amt).alias("total_revenue"),
    )
    return sums.join(dim_advisor.select("advisor_key", "advisor_id", "advisor_name"), "advisor_key", "left").select(
        "advisor_id", "advisor_name", "month", "year", "brokerage_amount", "trail_commission", "total_revenue")


def sip_analytics(
    fact_sips: DataFrame, dim_client: DataFrame, dim_scheme: DataFrame, nav: DataFrame, snapshot_date: DataFrame
) -> DataFrame:
    """Per (client_key, scheme_key) of the installments, with the scheme's snapshot NAV."""
    g = fact_sips.groupBy("client_key", "scheme_key").agg(
        F.count(F.lit(1)).alias("installment_count"),
        F.sum("installment_amount").alias("total_sip_amount"),
        F.sum("units").alias("total_units"),
    )
    c = dim_client.select(F.col("client_key").alias("_ck"), "client_id", "client_name")
    s = dim_scheme.select(F.col("scheme_key").alias("_sk"), "scheme_name")
    n = scheme_nav(nav, dim_scheme, snapshot_date).withColumnRenamed("scheme_key", "_nk")
    out = (
        g.join(c, g["client_key"] == c["_ck"], "left")
        .join(s, g["scheme_key"] == s["_sk"], "left")
        .join(n, g["scheme_key"] == n["_nk"], "left")
    )
    return out.select(
        "client_id", "client_name", "scheme_name",
        "installment_count", "total_sip_amount", "total_units", "latest_nav",
        F.round(F.col("total_units") * F.col("latest_nav"), 2).alias("current_value"),
    )


def redemption_analytics(fact_redemptions: DataFrame, dim_client: DataFrame, dim_scheme: DataFrame) -> DataFrame:
    """Summed by keys and month before the names are joined; schemes that share a name are added up after."""
    month = ["redemption_month", "redemption_year"]
    sums = fact_redemptions.groupBy(
        "client_key", "scheme_key", *[calendar_part(F.col("date_key"), m.split("_")[1]).alias(m) for m in month],
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("redeemed_amount").alias("amount"), F.sum("redeemed_units").alias("units"))
    named = sums.join(dim_client.select("client_key", "client_id", "client_name"), "client_key", "left").join(
        dim_scheme.select("scheme_key", "scheme_name"), "scheme_key", "left")
    return named.groupBy("client_id", "client_name", "scheme_name", *month).agg(
        F.sum("n").alias("redemption_count"), F.sum("amount").alias("redeemed_amount"), F.sum("units").alias("redeemed_units"),
    ).select("client_id", "client_name", "scheme_name", "redemption_count", "redeemed_amount", "redeemed_units", *month)


def amc_business(dim_amc: DataFrame, dim_scheme: DataFrame, snapshot: DataFrame) -> DataFrame:
    s = dim_scheme.select(F.col("scheme_key").alias("_sk"), F.col("amc_id").alias("_amc"))
    rows = snapshot.join(s, snapshot["scheme_key"] == s["_sk"], "inner")
    per_client = rows.groupBy("_amc", "client_key").agg(
        F.sum("market_value").alias("_mv"), F.sum("cost_value").alias("_cost"),
        F.max(F.when(F.col("units_held") > 0, F.lit(1)).otherwise(F.lit(0))).alias("_held"),
    )
    per_amc = per_client.groupBy("_amc").agg(
        F.sum("_mv").alias("_aum"), F.sum("_cost").alias("_cost"),
        F.count(F.when((F.col("_held") == 1) & F.col("client_key").isNotNull(), F.lit(1))).alias("_investors"),
    )
    schemes = dim_scheme.groupBy(F.col("amc_id").alias("_s_amc")).agg(F.count(F.lit(1)).alias("_schemes"))
    out = (
        dim_amc.join(per_amc, dim_amc["amc_id"] == per_amc["_amc"], "left")
        .join(schemes, dim_amc["amc_id"] == schemes["_s_amc"], "left")
    )
    return out.select(
        "amc_id", "amc_name",
        F.coalesce(F.col("_aum"), F.lit(0.0)).alias("total_aum"),
        zero_if_null(F.col("_investors")).cast("long").alias("investor_count"),
        zero_if_null(F.col("_schemes")).cast("long").alias("scheme_count"),
        F.coalesce(ratio_percent(F.col("_aum") - F.col("_cost"), F.col("_cost")), F.lit(0.0)).alias("average_return"),
    )


def executive_dashboard(
    dim_client: DataFrame, dim_advisor: DataFrame, snapshot: DataFrame,
    purchases: DataFrame, redemptions: DataFrame, commissions: DataFrame,
    registrations: DataFrame, snapshot_date: DataFrame, run_date=None,
) -> DataFrame:
    """One row of company-wide figures; each part is a global aggregate, so the
    cross joins below combine one-row frames only. ``run_date`` defaults to the
    snapshot date, so a rerun over the same data gives the same row."""
    parts = [
        dim_client.agg(F.count_distinct("client_id").alias("total_clients")),
        dim_advisor.filter(F.col("status") == "ACTIVE").agg(F.count_distinct("advisor_id").alias("total_advisors")),
        snapshot.agg(
            F.sum("market_value").alias("total_aum"),
            F.count_distinct(F.when((F.col("units_held") > 0), F.col("scheme_key"))).alias("active_schemes"),
        ),
        purchases.agg(F.sum("amount").alias("total_investment")),
        redemptions.agg(F.sum("redeemed_amount").alias("total_redemption")),
        commissions.agg(F.sum("commission_amount").alias("total_revenue")),
        registrations.filter(F.col("status") == "ACTIVE").agg(F.count_distinct("sip_id").alias("active_sips")),
        snapshot_date.select(F.col("snapshot_date").alias("_snap")),
    ]
    row = parts[0]
    for p in parts[1:]:
        row = row.crossJoin(p)
    return row.select(
        F.col("total_clients").cast("long"), F.col("total_advisors").cast("long"),
        F.coalesce("total_aum", F.lit(0.0)).alias("total_aum"),
        F.coalesce("total_investment", F.lit(0.0)).alias("total_investment"),
        F.coalesce("total_redemption", F.lit(0.0)).alias("total_redemption"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.col("active_sips").cast("long"), F.col("active_schemes").cast("long"),
        (F.col("_snap") if run_date is None else date_lit(run_date)).alias("dashboard_date"),
    )
