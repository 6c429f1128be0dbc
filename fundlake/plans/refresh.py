"""The layered refresh: land raw files, stamp bronze, clean silver, build the
warehouse, build the marts; and the nightly entry point that runs them in order
and resumes a stopped run.

Every stage writes whole tables into a :class:`fundlake.sources.lake.Lake` and
reports one summary row per table. Later stages read the stored tables back, so
each stage's plan starts from storage rather than from the raw files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.operators import clean
from fundlake.plans.model import Model
from fundlake.schemas import RAW_TABLES, SOURCE_SYSTEMS
from fundlake.sources.lake import Lake
from fundlake.sources.raw import check_schema, raw_path, read_raw

DIMENSIONS = ("dim_time", "dim_client", "dim_advisor", "dim_amc", "dim_scheme")
LOOKUPS = ("client_advisor_lookup",)
FACTS = ("fact_transactions", "fact_sip_installments", "fact_redemptions", "fact_commissions")
HOLDINGS_FACT = "fact_portfolio_aum"

# Mart tables written by the mart stage, under their stored names.
MART_TABLES = {
    "client_portfolio_summary": "client_portfolio_summary",
    "advisor_performance": "advisor_performance",
    "scheme_performance": "scheme_performance",
    "revenue": "revenue_by_advisor_month",
    "sip_analytics": "sip_analytics",
    "redemption_analytics": "redemption_analytics",
    "amc_business": "amc_business",
    "executive_dashboard": "executive_dashboard",
}
AS_OF_MARTS = ("client_portfolio_summary", "advisor_performance", "scheme_performance")


def _rows(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def land_raw_tables(spark: SparkSession, folder: str, lake: Lake, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Land each raw file as it is under its declared schema; a file whose schema
    differs fails the job with the table's name before anything of it is written."""
    lake.create_layers()
    for name in tables:
        check_schema(spark, raw_path(folder, name), name)
    out = []
    for name in tables:
        out.append((name, lake.write(read_raw(spark, folder, name), "raw", name)))
    return _rows(spark, "table_name string, row_count bigint", out)


def bronze_stamp_tables(spark: SparkSession, lake: Lake, ingested_at: dt.datetime,
                        tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Copy each raw table to bronze with _ingested_at and its _source_system."""
    out = []
    for name in tables:
        df = lake.read("raw", name).withColumns({
            "_ingested_at": F.lit(ingested_at).cast(T.TimestampType()),
            "_source_system": F.lit(SOURCE_SYSTEMS[name]),
        })
        out.append((name, SOURCE_SYSTEMS[name], lake.write(df, "bronze", name)))
    return _rows(spark, "table_name string, source_system string, row_count bigint", out)


def silver_clean_tables(spark: SparkSession, lake: Lake, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Clean each bronze table into silver; counts in and out come from one job each."""
    out = []
    for name in tables:
        obs = Observation(f"bronze_in_{name}")
        bronze = lake.read("bronze", name).observe(obs, F.count(F.lit(1)).alias("rows"))
        rows_out = lake.write(clean.clean_table(bronze, name), "silver", name)
        out.append((name, int(obs.get["rows"]), rows_out))
    return _rows(spark, "table_name string, rows_in bigint, rows_out bigint", out)


def quarantine_rejects(spark: SparkSession, lake: Lake, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Write every bronze row that cleaning keeps out of silver, whole and with its reason, to a
    quarantine table per source table, in place of the last run's. Gives the rows per table and reason."""
    counts = None
    for name in tables:
        lake.write(clean.rejected_rows(lake.read("bronze", name), name), "quarantine", name)
        found = lake.read("quarantine", name).groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))
        found = found.select(F.lit(name).alias("table_name"), "reason", "row_count")
        counts = found if counts is None else counts.unionByName(found)
    return counts


def silver_model(spark: SparkSession, lake: Lake, fill: str = "asof", run_date: dt.date | None = None) -> Model:
    return Model(spark, lambda name: lake.read("silver", name), fill=fill, run_date=run_date, cleaned=True)


def warehouse_build(spark: SparkSession, lake: Lake, fill: str = "asof") -> DataFrame:
    """Write the calendar, four dimensions, the lookup, four event facts and the daily
    holdings fact (stored by month of nav_date). Each table is read back before the
    tables that use it are built."""
    m = silver_model(spark, lake, fill)
    out = []
    for name in DIMENSIONS + LOOKUPS + FACTS:
        kind = "dimension" if name.startswith("dim_") else ("lookup" if name in LOOKUPS else "fact")
        out.append((name, kind, lake.write(getattr(m, name), "warehouse", name)))
        m.use(name, lake.read("warehouse", name))
    daily = m.fact_portfolio_aum.withColumn("nav_month", F.date_format("nav_date", "yyyy-MM"))
    rows = lake.write(daily, "warehouse", HOLDINGS_FACT, partition_by=["nav_month"], varied=["market_value", "gain_loss"])
    out.append((HOLDINGS_FACT, "fact", rows))
    return _rows(spark, "table_name string, table_type string, row_count bigint", out)


def warehouse_model(spark: SparkSession, lake: Lake, run_date: dt.date | None = None) -> Model:
    """A model whose dimensions, facts and snapshot come from the stored warehouse.
    The snapshot is the holdings fact on its latest nav_date (one shared date)."""
    m = silver_model(spark, lake, run_date=run_date)
    for name in DIMENSIONS + LOOKUPS + FACTS:
        m.use(name, lake.read("warehouse", name))
    stored = lake.read("warehouse", HOLDINGS_FACT)
    # Only the latest month's partition is read: the month is a scalar subquery over
    # the partition column, which Spark applies as a partition filter at run time.
    fact = stored.filter(F.col("nav_month") == stored.select(F.max("nav_month")).scalar())
    last = fact.agg(F.max("nav_date").alias("snapshot_date"))
    m.use("snapshot_date", last)
    snap = fact.join(F.broadcast(last), fact["nav_date"] == last["snapshot_date"]).drop("snapshot_date", "nav_month")
    m.use("latest_snapshot", snap)
    return m


def mart_refresh(spark: SparkSession, lake: Lake, run_date: dt.date | None = None) -> DataFrame:
    """Write the eight marts from the warehouse, all as of the latest holdings date."""
    m = warehouse_model(spark, lake, run_date)
    m.use("latest_snapshot", m.latest_snapshot.cache())
    snap_date = m.snapshot_date.first()["snapshot_date"]
    out = []
    for table, attr in MART_TABLES.items():
        out.append((table, lake.write(getattr(m, attr), "mart", table), snap_date if table in AS_OF_MARTS else None))
    m.latest_snapshot.unpersist()
    return _rows(spark, "mart_name string, row_count bigint, as_of_date date", out)


def read_marts(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The stored marts by short name (client, advisor, ...); a missing mart is None."""
    short = {
        "client": "client_portfolio_summary", "advisor": "advisor_performance", "scheme": "scheme_performance",
        "revenue": "revenue", "sip": "sip_analytics", "redemption": "redemption_analytics",
        "amc": "amc_business", "executive": "executive_dashboard",
    }
    return {k: (lake.read("mart", v) if lake.exists("mart", v) else None) for k, v in short.items()}


STAGES = ("land_raw_tables", "bronze_stamp_tables", "silver_clean_tables", "warehouse_build", "mart_refresh")
STAGE_TABLES = {
    "land_raw_tables": len(RAW_TABLES), "bronze_stamp_tables": len(RAW_TABLES), "silver_clean_tables": len(RAW_TABLES),
    "warehouse_build": len(DIMENSIONS + LOOKUPS + FACTS) + 1, "mart_refresh": len(MART_TABLES),
}


def nightly_refresh(
    spark: SparkSession, folder: str, lake: Lake, run_id: str, ingested_at: dt.datetime,
    run_date: dt.date | None = None, fill: str = "asof", stop_after: str | None = None,
) -> DataFrame:
    """Run the five stages in order for ``run_id``. A stage that completed in an
    earlier attempt of the same run is skipped (its marker exists); a stage's marker
    is written only after all its tables. ``stop_after`` ends the attempt early,
    as an interrupted run would."""
    out = []
    for stage in STAGES:
        marker_folder = f"_runs/{run_id}"
        if lake.marker_exists(marker_folder, stage):
            out.append((stage, STAGE_TABLES[stage], "skipped"))
        else:
            if stage == "land_raw_tables":
                land_raw_tables(spark, folder, lake)
            elif stage == "bronze_stamp_tables":
                bronze_stamp_tables(spark, lake, ingested_at)
            elif stage == "silver_clean_tables":
                silver_clean_tables(spark, lake)
            elif stage == "warehouse_build":
                warehouse_build(spark, lake, fill)
            else:
                mart_refresh(spark, lake, run_date)
            lake.write_marker(marker_folder, stage, {"run_id": run_id, "stage": stage})
            out.append((stage, STAGE_TABLES[stage], "done"))
        if stop_after == stage:
            break
    return _rows(spark, "stage string, tables_written bigint, status string", out)
