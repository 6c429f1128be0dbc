"""Ad-hoc analytics over the marts: sums and rankings by name, counts, threshold
filters, the advisor scorecard, comparisons and formatted answers.

Each function is one Spark plan over whole marts; rankings use ``limit`` (a
distributed top-n) and lists are ordered inside ``sort_array`` rather than on
the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import count_text, money_text
from fundlake.operators import questions as qtags


def sum_by_name(mart: DataFrame, name_field: str, metric: str) -> DataFrame:
    """Sum of a metric per exact name; null names and null or non-numeric values are skipped."""
    value = F.expr(f"try_cast(`{metric}` as double)")
    return (
        mart.select(F.col(name_field).alias("name"), value.alias("_v"))
        .filter(F.col("name").isNotNull() & F.col("_v").isNotNull())
        .groupBy("name").agg(F.sum("_v").alias("total"))
    )


def rank_entities(sums: DataFrame, n: int = 10, order: str = "desc") -> DataFrame:
    """Top (or, ascending, bottom) n names by total, ranked 1..n."""
    asc = order == "asc"
    o = F.col("total").asc_nulls_last() if asc else F.col("total").desc_nulls_last()
    top = sums.orderBy(o, F.col("name").asc()).limit(n)
    w = Window.orderBy(o, F.col("name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "total")


def metric_total(sums: DataFrame) -> DataFrame:
    return sums.agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"))


def metric_average(sums: DataFrame) -> DataFrame:
    return sums.agg(F.coalesce(F.avg("total"), F.lit(0.0)).alias("average"))


def count_entities(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-empty names per mart; SIP rows are counted as rows."""
    def distinct_names(short: str, col: str) -> DataFrame:
        c = F.col(col)
        return marts[short].agg(
            F.count_distinct(F.when(c.isNotNull() & (c != ""), c)).cast("long").alias("entity_count")
        ).select(F.lit(short).alias("mart"), "entity_count")

    parts = [
        distinct_names("advisor", "advisor_name"),
        distinct_names("client", "client_name"),
        distinct_names("scheme", "scheme_name"),
        distinct_names("amc", "amc_name"),
        marts["sip"].agg(F.count(F.lit(1)).cast("long").alias("entity_count")).select(F.lit("sip").alias("mart"), "entity_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COMPARATORS = {"gt": "__gt__", "gte": "__ge__", "lt": "__lt__", "lte": "__le__"}


def filter_by_threshold(df: DataFrame, field: str, threshold: float, op: str = "gt", id_col: str = "client_id",
                        name_col: str = "client_name") -> DataFrame:
    """Rows whose field compares true against the threshold; nulls drop; no row limit."""
    if op not in COMPARATORS:
        raise ValueError(f"operator must be one of {sorted(COMPARATORS)}")
    cond = getattr(F.col(field), COMPARATORS[op])(F.lit(threshold))
    return df.filter(cond).select(id_col, name_col, F.col(field).cast("double").alias("value"))


def first_by_name(perf: DataFrame, name_col: str, id_col: str, cols: list[str]) -> DataFrame:
    """Per exact name, the row with the lowest id (namesakes resolve to it)."""
    w = Window.partitionBy(name_col).orderBy(F.col(id_col).asc())
    return (
        perf.filter(F.col(name_col).isNotNull())
        .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
        .select(name_col, id_col, *cols)
    )


def advisor_scorecard(summary: DataFrame, perf: DataFrame) -> DataFrame:
    """Per advisor name over clients with a non-zero gain: profit, winners, success
    percent, mean profit and assets; plus the advisor's revenue, commission and SIPs."""
    name = F.col("advisor_name")
    counted = F.col("gain_loss").isNotNull() & (F.col("gain_loss") != 0)
    g = (
        summary.filter(name.isNotNull() & (name != ""))
        .groupBy("advisor_name")
        .agg(
            F.sum(F.when(counted, F.col("gain_loss")).otherwise(F.lit(0.0))).alias("total_profit"),
            F.count(F.when(counted, F.lit(1))).alias("total_clients"),
            F.count(F.when(counted & (F.col("gain_loss") > 0), F.lit(1))).alias("positive_clients"),
            F.sum(F.when(counted, F.coalesce(F.col("current_value"), F.lit(0.0))).otherwise(F.lit(0.0))).alias("total_aum"),
        )
    )
    first = first_by_name(perf, "advisor_name", "advisor_id", ["total_revenue", "total_commission", "active_sip_count"])
    first = first.withColumnRenamed("advisor_name", "_an")
    j = g.join(first, g["advisor_name"] == first["_an"], "left")
    n = F.col("total_clients")
    return j.select(
        "advisor_name", "total_profit", n.cast("long").alias("total_clients"),
        F.col("positive_clients").cast("long").alias("positive_clients"),
        F.when(n > 0, F.col("positive_clients") / n * 100.0).otherwise(F.lit(0.0)).alias("success_ratio"),
        F.when(n > 0, F.col("total_profit") / n).otherwise(F.lit(0.0)).alias("avg_profit"),
        "total_aum",
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("total_commission"), F.lit(0.0)).alias("commission"),
        F.coalesce(F.col("active_sip_count"), F.lit(0)).cast("long").alias("active_sips"),
    )


SCORECARD_RANKS = ("total_profit", "success_ratio", "total_clients")


def rank_scorecard(scorecard: DataFrame, by: str = "total_profit", n: int = 10) -> DataFrame:
    if by not in SCORECARD_RANKS:
        raise ValueError(f"by must be one of {SCORECARD_RANKS}")
    o = [F.col(by).desc_nulls_last(), F.col("advisor_name").asc()]
    top = scorecard.orderBy(*o).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*o)).cast("int").alias("rank"), "advisor_name",
        F.col(by).cast("double").alias("value"),
    )


def advisor_for_best_client(summary: DataFrame, perf: DataFrame) -> DataFrame:
    """The client with the largest money gain (null as 0, ties to the lowest id) and
    their advisor's measures; empty when that client has no advisor name."""
    best = summary.orderBy(
        F.coalesce(F.col("gain_loss"), F.lit(0.0)).desc(), F.col("client_id").asc_nulls_last()
    ).limit(1)
    best = best.filter(F.col("advisor_name").isNotNull() & (F.col("advisor_name") != ""))
    first = first_by_name(
        perf, "advisor_name", "advisor_id",
        ["total_aum", "total_clients", "total_revenue", "total_commission", "active_sip_count"],
    ).withColumnRenamed("advisor_name", "_an")
    j = best.join(first, best["advisor_name"] == first["_an"], "left")
    return j.select(
        "client_id", "client_name", "gain_loss", "gain_percent", "advisor_name",
        "total_aum", "total_clients", "total_revenue", "total_commission", "active_sip_count",
    )


def top_revenue_advisor(perf: DataFrame) -> DataFrame:
    return perf.orderBy(
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).desc(), F.col("advisor_id").asc_nulls_last()
    ).limit(1)


def _side_by_side(rows: DataFrame, metrics: list[str], keep: list[str]) -> DataFrame:
    """Unpivot a_<metric> and b_<metric> columns into one row per metric."""
    cells = F.array(*[
        F.struct(
            F.lit(i).alias("_pos"), F.lit(m).alias("metric"),
            F.coalesce(F.col(f"a_{m}").cast("double"), F.lit(0.0)).alias("value_a"),
            F.coalesce(F.col(f"b_{m}").cast("double"), F.lit(0.0)).alias("value_b"),
        )
        for i, m in enumerate(metrics)
    ])
    return rows.select(*keep, F.inline(cells))


def _compare_exact(mart: DataFrame, pairs: DataFrame, name_col: str, id_col: str, metrics: list[str]) -> DataFrame:
    first = first_by_name(mart, name_col, id_col, metrics)
    a = first.select(F.col(name_col).alias("_na"), *[F.col(m).alias(f"a_{m}") for m in metrics])
    b = first.select(F.col(name_col).alias("_nb"), *[F.col(m).alias(f"b_{m}") for m in metrics])
    j = pairs.join(a, pairs["name_a"] == a["_na"], "inner").join(b, pairs["name_b"] == b["_nb"], "inner")
    out = _side_by_side(j, metrics, ["name_a", "name_b"])
    return out.orderBy("name_a", "name_b", "_pos").select("metric", "name_a", "name_b", "value_a", "value_b")


ADVISOR_COMPARED = ["total_aum", "total_revenue", "total_clients", "total_commission", "active_sip_count"]
SCHEME_COMPARED = ["total_aum", "average_return", "investor_count", "latest_nav"]
AMC_COMPARED = ["total_aum", "investor_count", "scheme_count", "average_return"]


def compare_advisors(perf: DataFrame, pairs: DataFrame) -> DataFrame:
    """Side-by-side measures of exactly named advisor pairs (name_a, name_b)."""
    return _compare_exact(perf, pairs, "advisor_name", "advisor_id", ADVISOR_COMPARED)


def compare_schemes(schemes: DataFrame, pairs: DataFrame) -> DataFrame:
    return _compare_exact(schemes, pairs, "scheme_name", "scheme_id", SCHEME_COMPARED)


def compare_amcs(amcs: DataFrame, requests: DataFrame) -> DataFrame:
    """For (a, b) name fragments, the lowest-id fund house whose name contains each
    (ignoring case), compared side by side. The fragment-to-house match is a
    containment join between two tables bounded by the number of fund houses."""
    frags = requests.select(F.col("a").alias("frag")).union(requests.select(F.col("b").alias("frag"))).distinct()
    houses = amcs.select("amc_id", "amc_name", *AMC_COMPARED)
    cand = frags.join(
        houses, F.lower(houses["amc_name"]).contains(F.lower(frags["frag"])), "inner"
    )
    w = Window.partitionBy("frag").orderBy(F.col("amc_id").asc())
    chosen = cand.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    a = chosen.select(F.col("frag").alias("_fa"), F.col("amc_name").alias("amc_a"), *[F.col(m).alias(f"a_{m}") for m in AMC_COMPARED])
    b = chosen.select(F.col("frag").alias("_fb"), F.col("amc_name").alias("amc_b"), *[F.col(m).alias(f"b_{m}") for m in AMC_COMPARED])
    j = requests.join(a, requests["a"] == a["_fa"], "inner").join(b, requests["b"] == b["_fb"], "inner")
    return _side_by_side(j, AMC_COMPARED, ["a", "b", "amc_a", "amc_b"]).select(
        "a", "b", "amc_a", "amc_b", "metric", "value_a", "value_b"
    )


def _field_rule(q: Column) -> Column:
    return (
        F.when(q.rlike("summar|including|full detail|everything about"), "summary")
        .when(q.contains("unit"), "total_units")
        .when(q.contains("current value") | (q.contains("value") & q.contains("current")), "current_value")
        .when(q.contains("investment") | q.contains("invested"), "total_investment")
        .when(q.rlike("gain|loss|profit"), "gain_loss")
        .when(q.contains("advisor"), "advisor_name")
        .when((q.contains("scheme") & q.contains("how many")) | q.contains("scheme count"), "active_scheme_count")
        .otherwise("summary")
    )


NUMERIC_FIELDS = ["total_units", "current_value", "total_investment", "gain_loss", "active_scheme_count"]


def client_field_answers(questions: DataFrame, summary: DataFrame) -> DataFrame:
    """Answers to logged questions naming a client id, with the one field they ask for.
    An unknown client has no figures."""
    q = qtags.normalized(F.col("text"))
    asked = (
        questions.filter(F.col("text").isNotNull())
        .withColumn("_q", q)
        .filter(qtags.asks_client_field(F.col("_q")))
        .withColumn("client_id", F.expr(r"try_cast(regexp_extract(_q, 'client\\s*(?:id\\s*)?(\\d+)', 1) as bigint)"))
        .withColumn("field", _field_rule(F.col("_q")))
    )
    s = summary.filter(F.col("client_id").isNotNull()).select(
        F.col("client_id").alias("_s_id"), "advisor_name", *NUMERIC_FIELDS
    )
    j = asked.join(s, asked["client_id"] == s["_s_id"], "left")
    number = None
    for f in NUMERIC_FIELDS:
        cond = (F.col("field") == f) & F.col("_s_id").isNotNull()
        v = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        number = F.when(cond, v) if number is None else number.when(cond, v)
    return j.select(
        "question_id", "client_id", F.col("_s_id").isNotNull().alias("found"), "field",
        number.alias("number"),
        F.when(F.col("field") == "advisor_name", F.col("advisor_name")).alias("name"),
    )


def client_profile_text(summary: DataFrame, sips: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Per client: the summary lines, then one line per SIP row and per redemption row
    (sorted), with empty sections left out."""
    s = summary.filter(F.col("client_id").isNotNull())
    sip_lines = sips.filter(F.col("client_id").isNotNull()).groupBy(F.col("client_id").alias("_sc")).agg(
        F.sort_array(F.collect_list(F.struct(
            F.coalesce(F.col("scheme_name"), F.lit("")).alias("k"),
            F.format_string(
                "  - %s: %d installments, Rs.%s invested, value Rs.%s",
                F.coalesce(F.col("scheme_name"), F.lit("Unknown scheme")), F.col("installment_count"),
                money_text(F.col("total_sip_amount")), money_text(F.col("current_value")),
            ).alias("line"),
        ))).alias("_sips")
    )
    red_lines = redemptions.filter(F.col("client_id").isNotNull()).groupBy(F.col("client_id").alias("_rc")).agg(
        F.sort_array(F.collect_list(F.struct(
            F.coalesce(F.col("redemption_year"), F.lit(0)).alias("y"),
            F.coalesce(F.col("redemption_month"), F.lit(0)).alias("m"),
            F.coalesce(F.col("scheme_name"), F.lit("")).alias("k"),
            F.format_string(
                "  - %s %s/%s: %d redemptions, Rs.%s",
                F.coalesce(F.col("scheme_name"), F.lit("Unknown scheme")),
                F.coalesce(F.col("redemption_month").cast("string"), F.lit("?")),
                F.coalesce(F.col("redemption_year").cast("string"), F.lit("?")),
                F.col("redemption_count"), money_text(F.col("redeemed_amount")),
            ).alias("line"),
        ))).alias("_reds")
    )
    j = s.join(sip_lines, s["client_id"] == sip_lines["_sc"], "left").join(
        red_lines, s["client_id"] == red_lines["_rc"], "left"
    )
    head = F.concat_ws(
        "\n",
        F.concat(F.lit("Client: "), F.coalesce(F.col("client_name"), F.lit("")), F.lit(" (ID "), F.col("client_id").cast("string"), F.lit(")")),
        F.concat(F.lit("Advisor: "), F.coalesce(F.col("advisor_name"), F.lit("None"))),
        F.concat(F.lit("Total Investment: Rs."), money_text(F.col("total_investment"))),
        F.concat(F.lit("Current Value: Rs."), money_text(F.col("current_value"))),
        F.concat(F.lit("Gain/Loss: Rs."), money_text(F.col("gain_loss")), F.lit(" ("), F.col("gain_percent").cast("string"), F.lit("%)")),
        F.concat(F.lit("Active Schemes: "), F.col("active_scheme_count").cast("string")),
        F.concat(F.lit("Total Units: "), F.format_number(F.coalesce(F.col("total_units"), F.lit(0.0)), 4)),
    )
    sip_block = F.when(
        F.size(F.coalesce(F.col("_sips"), F.array())) > 0,
        F.concat(F.lit("\nSIPs:\n"), F.array_join(F.transform("_sips", lambda x: x["line"]), "\n")),
    ).otherwise(F.lit(""))
    red_block = F.when(
        F.size(F.coalesce(F.col("_reds"), F.array())) > 0,
        F.concat(F.lit("\nRedemptions:\n"), F.array_join(F.transform("_reds", lambda x: x["line"]), "\n")),
    ).otherwise(F.lit(""))
    return j.select("client_id", F.concat(head, sip_block, red_block).alias("text"))


def executive_summary_text(executive: DataFrame) -> DataFrame:
    lines = [
        F.lit("EXECUTIVE SUMMARY"),
        F.lit("=" * 60),
        F.concat(F.lit("Total Clients: "), count_text(F.col("total_clients"))),
        F.concat(F.lit("Active Advisors: "), count_text(F.col("total_advisors"))),
        F.concat(F.lit("Total AUM: Rs."), money_text(F.col("total_aum"))),
        F.concat(F.lit("Total Investment: Rs."), money_text(F.col("total_investment"))),
        F.concat(F.lit("Total Redemption: Rs."), money_text(F.col("total_redemption"))),
        F.concat(F.lit("Total Revenue: Rs."), money_text(F.col("total_revenue"))),
        F.concat(F.lit("Active SIPs: "), count_text(F.col("active_sips"))),
        F.concat(F.lit("Active Schemes: "), count_text(F.col("active_schemes"))),
        F.concat(F.lit("Dashboard Date: "), F.coalesce(F.date_format("dashboard_date", "yyyy-MM-dd"), F.lit(""))),
    ]
    return executive.select(F.concat_ws("\n", *lines).alias("text"))
