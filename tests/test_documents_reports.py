"""Document ids and metadata, name resolution, statements and formatted text."""

from __future__ import annotations

import datetime as dt

from fundlake.operators import analytics


PERF = ("advisor_id bigint, advisor_name string, total_clients bigint, total_aum double, total_commission double, "
        "total_revenue double, average_client_aum double, active_sip_count bigint, last_updated_date date")
SUMMARY = ("client_id bigint, client_name string, advisor_name string, total_investment double, current_value double, "
           "gain_loss double, gain_percent double, active_scheme_count bigint, total_units double, last_updated_date date")
SCHEMES = ("scheme_id bigint, scheme_name string, amc_name string, category_name string, investor_count bigint, "
           "total_aum double, average_return double, units_held double, latest_nav double")
AMCS = "amc_id bigint, amc_name string, total_aum double, investor_count bigint, scheme_count bigint, average_return double"
SIPS = ("client_id bigint, client_name string, scheme_name string, installment_count bigint, total_sip_amount bigint, "
        "total_units double, latest_nav double, current_value double")
REDEMPTIONS = ("client_id bigint, client_name string, scheme_name string, redemption_count bigint, redeemed_amount double, "
               "redeemed_units double, redemption_month int, redemption_year int")
DAY = dt.date(2026, 6, 30)


def test_threshold_operators(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (2, "b", 10.0), (3, "c", None)], "client_id bigint, client_name string, gain_percent double")
    def ids(op):
        return sorted(r.client_id for r in analytics.filter_by_threshold(df, "gain_percent", 10, op).collect())
    assert ids("gt") == [] and ids("gte") == [2] and ids("lt") == [1] and ids("lte") == [1, 2]
