"""Parameterised look-ups over the marts, served for whole tables of requests at once.

Each look-up takes its requests as a DataFrame and answers all of them in one
join, instead of one query per request.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_FIELDS = [
    "client_name", "advisor_name", "total_investment", "current_value", "gain_loss", "gain_percent",
    "active_scheme_count", "total_units", "last_updated_date",
]


def client_by_id(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per requested client_id with a found flag and the summary fields
    (all null when the client has no summary row)."""
    req = requests.select("client_id").filter(F.col("client_id").isNotNull()).distinct()
    s = summary.filter(F.col("client_id").isNotNull()).select(
        F.col("client_id").alias("_s_id"), *SUMMARY_FIELDS
    )
    j = req.join(s, req["client_id"] == s["_s_id"], "left")
    return j.select("client_id", F.col("_s_id").isNotNull().alias("found"), *SUMMARY_FIELDS)


def like_contains(text: str) -> str:
    """A LIKE pattern matching names that contain ``text``, where only % and _ are
    wildcards; a backslash in the text stands for itself."""
    return "%" + text.replace("\\", "\\\\") + "%"


def search_advisors(perf: DataFrame, text: str) -> DataFrame:
    """Advisor rows whose name contains ``text`` (case-sensitive, SQL LIKE wildcards)."""
    return perf.filter(F.col("advisor_name").like(like_contains(text)))


def rows_for_clients(mart: DataFrame, requests: DataFrame) -> DataFrame:
    """Every mart row whose client_id is requested; null ids never match."""
    req = requests.select("client_id").filter(F.col("client_id").isNotNull()).distinct()
    return mart.join(req, "client_id", "left_semi")


def client_sips(sips: DataFrame, requests: DataFrame) -> DataFrame:
    return rows_for_clients(sips, requests)


def client_redemptions(redemptions: DataFrame, requests: DataFrame) -> DataFrame:
    return rows_for_clients(redemptions, requests)


# The name column and numeric metrics the ranking route accepts per mart; any other
# metric is rejected instead of being spliced into a query.
RANKABLE: dict[str, tuple[str, tuple[str, ...]]] = {
    "advisor": ("advisor_name", (
        "total_clients", "total_aum", "total_commission", "total_revenue", "average_client_aum", "active_sip_count",
    )),
    "client": ("client_name", (
        "total_investment", "current_value", "gain_loss", "gain_percent", "active_scheme_count", "total_units",
    )),
    "scheme": ("scheme_name", ("investor_count", "total_aum", "average_return", "units_held", "latest_nav")),
    "amc": ("amc_name", ("total_aum", "investor_count", "scheme_count", "average_return")),
}


def top_n_by_metric(
    marts: Mapping[str, DataFrame], requests: Iterable[tuple[str, str]] | None = None, n: int = 5
) -> DataFrame:
    """Top n (name, value) rows per (mart, metric) request, descending, nulls last.

    All requests of one mart are answered from one scan: the metrics are unpivoted
    and ranked in a window whose ``rank <= n`` filter Spark pushes below the shuffle
    as a per-partition group limit."""
    wanted: dict[str, list[str]] = {}
    pairs = requests if requests is not None else [(m, x) for m, (_, xs) in RANKABLE.items() for x in xs]
    for mart, metric in pairs:
        if mart not in RANKABLE or metric not in RANKABLE[mart][1]:
            raise ValueError(f"metric {metric!r} is not rankable for mart {mart!r}")
        wanted.setdefault(mart, [])
        if metric not in wanted[mart]:
            wanted[mart].append(metric)
    parts = []
    for mart, metrics in wanted.items():
        name_col, _ = RANKABLE[mart]
        cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        parts.append(
            marts[mart].select(F.lit(mart).alias("mart"), F.col(name_col).alias("name"), F.inline(cells))
        )
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    w = Window.partitionBy("mart", "metric").orderBy(F.col("value").desc_nulls_last(), F.col("name").asc_nulls_last())
    return (
        long.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("mart", "metric", F.col("rank").cast("int"), "name", "value")
    )


def names_index(perf: DataFrame, schemes: DataFrame) -> DataFrame:
    """(mart, name, entity_id = lowest id with that exact name, matches)."""
    a = perf.filter(F.col("advisor_name").isNotNull()).groupBy(F.col("advisor_name").alias("name")).agg(
        F.min("advisor_id").alias("entity_id"), F.count(F.lit(1)).alias("matches")
    ).withColumn("mart", F.lit("advisor"))
    s = schemes.filter(F.col("scheme_name").isNotNull()).groupBy(F.col("scheme_name").alias("name")).agg(
        F.min("scheme_id").alias("entity_id"), F.count(F.lit(1)).alias("matches")
    ).withColumn("mart", F.lit("scheme"))
    return a.unionByName(s)


def entity_by_name(perf: DataFrame, schemes: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve (mart, name) requests to the lowest id carrying exactly that name."""
    idx = names_index(perf, schemes).withColumnRenamed("mart", "_m").withColumnRenamed("name", "_n")
    req = requests.select("mart", "name").distinct()
    j = req.join(idx, (req["mart"] == idx["_m"]) & (req["name"] == idx["_n"]), "left")
    return j.select("mart", "name", "entity_id", F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"))
