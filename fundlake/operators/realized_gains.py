"""Capital gains: every sale matched with the purchases it used up, first in, first out.

Within a folio and scheme, lots and sales lie on one axis of units bought so far. A lot covers the
stretch that it added; a sale covers the stretch after all earlier sales, cut where the units bought
by its day end. Cutting the axis at every start of a lot or a sale gives the matches, so the work is
two sorts of a folio's trades and never a comparison of all its sales with all its lots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Units are counted in whole millionths, so that running sums are exact and equal ends meet.
PARTS = 1_000_000
SMALLEST = 50  # parts of a unit; smaller matches are rounding and left out


def realized_gains(ledger: DataFrame) -> DataFrame:
    """One row per sale and lot it used, with units, cost, proceeds, gain and days held.

    ``ledger`` is the holding ledger. A sale takes the oldest lots bought on or before its day. What finds
    no lot is one row per sale without lot, cost and gain, and lots bought later never fill it. Sales
    without a folio or scheme are wholly such rows; they skip the sort, so they can't pile up in one task.
    Repeated events are separate trades. An empty ledger gives no rows."""
    placed = F.col("folio_id").isNotNull() & F.col("scheme_id").isNotNull()
    sold = F.col("event_type") == "REDEMPTION"
    parts = F.round(F.abs("units_delta") * PARTS).cast("long")
    event = F.struct("event_type", "source_id", F.col("event_date").alias("day"), (F.col("cost_delta") / F.col("units_delta")).alias("price"))
    trades = ledger.withColumn("is_sale", sold).withColumn("parts", parts).withColumn("event", event)

    group = Window.partitionBy("folio_id", "scheme_id")
    in_time = group.orderBy("event_date", "is_sale", "event_type", "source_id")  # a day's lots come before its sales
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda sale: F.sum(F.when(F.col("is_sale") == sale, F.col("parts")).otherwise(0)).over(so_far)
    placed_trades = (
        trades.filter(placed).select("folio_id", "scheme_id", "event_date", "event_type", "source_id", "is_sale", "parts", "event")
        .withColumn("bought", total(False)).withColumn("asked", total(True))
        # units asked for beyond those bought by the day of some sale are lost for good
        .withColumn("lost", F.greatest(F.lit(0), F.max(F.when(F.col("is_sale"), F.col("asked") - F.col("bought"))).over(so_far)))
        .withColumn("end", F.when(F.col("is_sale"), F.col("asked") - F.col("lost")).otherwise(F.col("bought")))
        .withColumn("unfilled", F.when(F.col("is_sale"), F.col("lost") - F.coalesce(F.lag("lost").over(in_time), F.lit(0))))
        .withColumn("start", F.col("end") - F.col("parts") + F.coalesce("unfilled", F.lit(0)))
    )
    on_axis = group.orderBy("start", "event_date", "is_sale", "event_type", "source_id")
    latest = lambda sale: F.last(F.when(F.col("is_sale") == sale, F.struct("end", "event")), ignorenulls=True).over(
        on_axis.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = placed_trades.withColumn("lot", latest(False)).withColumn("sale", latest(True)).withColumn("next", F.lead("start").over(on_axis))
    stretch = F.least("next", "lot.end", "sale.end") - F.col("start")
    no_lot = F.lit(None).cast(cut.schema["event"].dataType)
    piece = lambda lot, sale, size: F.struct(lot.alias("lot"), sale.alias("sale"), size.alias("parts"))
    pieces = F.array(piece(F.col("lot.event"), F.col("sale.event"), F.when(F.col("lot").isNotNull() & F.col("sale").isNotNull(), stretch)),
                     piece(no_lot, F.col("event"), F.col("unfilled")))
    matched = cut.select("folio_id", "scheme_id", F.inline(pieces))
    unplaced = trades.filter(sold & ~placed).select("folio_id", "scheme_id", no_lot.alias("lot"), F.col("event").alias("sale"), "parts")

    units = F.col("parts") / PARTS
    cost, proceeds = units * F.col("lot.price"), units * F.col("sale.price")
    return matched.unionByName(unplaced).filter(F.col("parts") >= SMALLEST).select(
        F.col("sale.source_id").alias("redemption_id"), F.col("lot.event_type").alias("lot_type"), F.col("lot.source_id").alias("lot_id"),
        "folio_id", "scheme_id", F.col("lot.day").alias("bought_on"), F.col("sale.day").alias("sold_on"), units.alias("units"),
        cost.alias("cost"), proceeds.alias("proceeds"), (proceeds - cost).alias("gain"), F.date_diff("sale.day", "lot.day").alias("days_held"))
