"""DuckDB SQL that states what the warehouse queries return, written independently
of the Spark plans (holdings use DuckDB's ASOF JOIN instead of intervals) and
used by the tests to check them. The raw tables are views under their names."""

from __future__ import annotations

from fundlake.schemas import RAW_SCHEMAS, TABLE_SPECS
from pyspark.sql import types as T


def _clean_cte(name: str) -> str:
    """Trim spaces from top-level strings, drop null keys, keep the latest copy per key
    with the same total order as the Spark job, then the table's rules."""
    spec = TABLE_SPECS[name]
    fields = RAW_SCHEMAS[name].fields
    cols = []
    for f in fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(f"trim({f.name}, ' ') AS {f.name}")
        else:
            cols.append(f.name)
    order = []
    if spec.arrival:
        order.append(f"{spec.arrival} DESC NULLS LAST")
    order += [
        f"{f.name} ASC NULLS LAST" for f in fields
        if f.name not in spec.keys and f.name != spec.arrival and not isinstance(f.dataType, T.StructType)
    ]
    keys = ", ".join(spec.keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in spec.keys)
    names = ", ".join(f.name for f in fields)
    deduped = (
        f"SELECT {names} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {', '.join(order)}) AS _rn "
        f"FROM (SELECT {', '.join(cols)} FROM {name} WHERE {not_null})) WHERE _rn = 1"
    )
    rules = {
        "investors": (
            "SELECT client_id, client_name, dob, upper(pan) AS pan, mobile, lower(email) AS email, advisor_id, "
            "onboarding_date, address, risk_profile FROM d WHERE length(upper(pan)) = 10"
        ),
        "advisors": "SELECT advisor_id, advisor_name, branch_id, joining_date, upper(status) AS status FROM d",
        "schemes": "SELECT * FROM d WHERE expense_ratio > 0 AND expense_ratio < 10",
        "purchases": "SELECT * FROM d WHERE amount > 0 AND units > 0 AND nav > 0",
        "sip_installments": "SELECT * FROM d WHERE installment_amount > 0 AND units > 0",
        "redemptions": "SELECT * FROM d WHERE redeemed_units > 0 AND redeemed_amount > 0",
        "switch_transactions": "SELECT * FROM d WHERE amount > 0",
    }
    rule = rules.get(name, "SELECT * FROM d")
    return f"s_{name} AS (WITH d AS ({deduped}) {rule})"


CLEAN_CTES = ",\n".join(_clean_cte(n) for n in RAW_SCHEMAS)

# Warehouse, holdings and marts, over the cleaned tables above.
WAREHOUSE_CTES = """
dim_client AS (
  SELECT row_number() OVER (ORDER BY client_id) AS client_key, client_id, client_name, dob, pan, mobile, email,
         address.city AS city, address.state AS state, advisor_id,
         risk_profile.risk_category AS risk_category, risk_profile.risk_score AS risk_score, onboarding_date
  FROM s_investors),
dim_advisor AS (
  SELECT row_number() OVER (ORDER BY a.advisor_id) AS advisor_key, a.advisor_id, a.advisor_name,
         b.branch_id, b.branch_name, b.city, b.region_id, b.region_name, b.region_name AS zone, a.joining_date, a.status
  FROM s_advisors a LEFT JOIN s_branches b ON a.branch_id = b.branch_id),
dim_amc AS (
  SELECT row_number() OVER (ORDER BY amc_id) AS amc_key, amc_id, amc_name
  FROM (SELECT amc_id, min(amc_name) AS amc_name FROM s_schemes WHERE amc_id IS NOT NULL GROUP BY amc_id)),
dim_scheme AS (
  SELECT row_number() OVER (ORDER BY scheme_id) AS scheme_key, scheme_id, scheme_name, amc_id, amc_name,
         category_id, category_name, asset_class, risk_level, expense_ratio
  FROM s_schemes),
client_advisor_lookup AS (
  SELECT c.client_id, c.client_key, a.advisor_key
  FROM dim_client c LEFT JOIN dim_advisor a ON c.advisor_id = a.advisor_id),
fact_transactions AS (
  SELECT row_number() OVER (ORDER BY p.transaction_id) AS transaction_key, p.transaction_id, l.client_key, l.advisor_key,
         s.scheme_key, CAST(strftime(p.transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
         p.folio_id, p.transaction_type, p.amount, p.units, p.nav
  FROM s_purchases p LEFT JOIN s_folios f ON p.folio_id = f.folio_id
  LEFT JOIN client_advisor_lookup l ON f.client_id = l.client_id
  LEFT JOIN dim_scheme s ON p.scheme_id = s.scheme_id),
fact_sip_installments AS (
  SELECT row_number() OVER (ORDER BY i.sip_installment_id) AS sip_installment_key, i.sip_id, l.client_key, l.advisor_key,
         s.scheme_key, CAST(strftime(i.installment_date, '%Y%m%d') AS INTEGER) AS date_key,
         i.installment_amount, i.units, i.nav
  FROM s_sip_installments i LEFT JOIN s_sip_registrations r ON i.sip_id = r.sip_id
  LEFT JOIN s_folios f ON r.folio_id = f.folio_id
  LEFT JOIN client_advisor_lookup l ON f.client_id = l.client_id
  LEFT JOIN dim_scheme s ON r.scheme_id = s.scheme_id),
fact_redemptions AS (
  SELECT row_number() OVER (ORDER BY r.redemption_id) AS redemption_key, r.redemption_id, l.client_key, l.advisor_key,
         s.scheme_key, CAST(strftime(r.redemption_date, '%Y%m%d') AS INTEGER) AS date_key,
         r.redeemed_amount, r.redeemed_units, r.nav
  FROM s_redemptions r LEFT JOIN s_folios f ON r.folio_id = f.folio_id
  LEFT JOIN client_advisor_lookup l ON f.client_id = l.client_id
  LEFT JOIN dim_scheme s ON r.scheme_id = s.scheme_id),
fact_commissions AS (
  SELECT row_number() OVER (ORDER BY c.commission_type, c.commission_id) AS commission_key, a.advisor_key, s.scheme_key,
         CAST(strftime(c.commission_date, '%Y%m%d') AS INTEGER) AS date_key, c.commission_type, c.commission_amount
  FROM s_commissions c LEFT JOIN dim_advisor a ON c.advisor_id = a.advisor_id
  LEFT JOIN dim_scheme s ON c.scheme_id = s.scheme_id),
holding_ledger AS (
  SELECT 'PURCHASE' AS event_type, transaction_id AS source_id, folio_id, scheme_id, transaction_date AS event_date,
         units AS units_delta, amount AS cost_delta FROM s_purchases
  UNION ALL
  SELECT 'SIP', i.sip_installment_id, r.folio_id, r.scheme_id, i.installment_date, i.units,
         CAST(i.installment_amount AS DOUBLE) FROM s_sip_installments i LEFT JOIN s_sip_registrations r ON i.sip_id = r.sip_id
  UNION ALL
  SELECT 'REDEMPTION', redemption_id, folio_id, scheme_id, redemption_date, -redeemed_units, -redeemed_amount
  FROM s_redemptions),
daily_net_flows AS (
  SELECT f.client_id, l.scheme_id, l.event_date, sum(l.units_delta) AS units_delta, sum(l.cost_delta) AS cost_delta
  FROM holding_ledger l LEFT JOIN s_folios f ON l.folio_id = f.folio_id
  GROUP BY ALL),
running_positions AS (
  SELECT client_id, scheme_id, event_date AS as_of_date, units_delta, cost_delta,
         sum(units_delta) OVER w AS cum_units, sum(cost_delta) OVER w AS cum_cost
  FROM daily_net_flows
  WINDOW w AS (PARTITION BY client_id, scheme_id ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
nav AS (SELECT scheme_id, nav_date, nav FROM s_nav_history),
pairs AS (SELECT DISTINCT client_id, scheme_id FROM running_positions WHERE scheme_id IS NOT NULL),
scaffold AS (SELECT p.client_id, p.scheme_id, n.nav_date, n.nav FROM pairs p JOIN nav n ON p.scheme_id = n.scheme_id),
exact_positions AS (
  SELECT r.* FROM running_positions r SEMI JOIN nav n ON r.scheme_id = n.scheme_id AND r.as_of_date = n.nav_date),
valued_asof AS (
  SELECT s.client_id, s.scheme_id, s.nav_date, s.nav, coalesce(r.cum_units, 0.0) AS units, coalesce(r.cum_cost, 0.0) AS cost
  FROM scaffold s ASOF LEFT JOIN running_positions r
    ON s.client_id = r.client_id AND s.scheme_id = r.scheme_id AND s.nav_date >= r.as_of_date),
valued_exact AS (
  SELECT s.client_id, s.scheme_id, s.nav_date, s.nav, coalesce(r.cum_units, 0.0) AS units, coalesce(r.cum_cost, 0.0) AS cost
  FROM scaffold s ASOF LEFT JOIN exact_positions r
    ON s.client_id = r.client_id AND s.scheme_id = r.scheme_id AND s.nav_date >= r.as_of_date),
holdings_asof AS (
  SELECT v.client_id, v.scheme_id, v.nav_date, l.client_key, l.advisor_key, d.scheme_key,
         CAST(strftime(v.nav_date, '%Y%m%d') AS INTEGER) AS date_key, v.units AS units_held, v.nav AS latest_nav,
         v.units * v.nav AS market_value, v.cost AS cost_value, v.units * v.nav - v.cost AS gain_loss
  FROM valued_asof v LEFT JOIN client_advisor_lookup l ON v.client_id = l.client_id
  LEFT JOIN dim_scheme d ON v.scheme_id = d.scheme_id),
holdings_exact AS (
  SELECT v.client_id, v.scheme_id, v.nav_date, l.client_key, l.advisor_key, d.scheme_key,
         CAST(strftime(v.nav_date, '%Y%m%d') AS INTEGER) AS date_key, v.units AS units_held, v.nav AS latest_nav,
         v.units * v.nav AS market_value, v.cost AS cost_value, v.units * v.nav - v.cost AS gain_loss
  FROM valued_exact v LEFT JOIN client_advisor_lookup l ON v.client_id = l.client_id
  LEFT JOIN dim_scheme d ON v.scheme_id = d.scheme_id),
snap_day AS (SELECT max(nav_date) AS d FROM holdings_asof),
snapshot AS (SELECT h.* FROM holdings_asof h, snap_day WHERE h.nav_date = snap_day.d),
client_portfolio_summary AS (
  SELECT c.client_id, c.client_name, a.advisor_name,
         g.total_investment, g.current_value, g.current_value - g.total_investment AS gain_loss,
         CASE WHEN g.total_investment > 0 THEN round((g.current_value - g.total_investment) / g.total_investment * 100, 2)
              ELSE 0.0 END AS gain_percent,
         g.active_scheme_count, g.total_units, (SELECT d FROM snap_day) AS last_updated_date
  FROM (SELECT client_key, sum(cost_value) AS total_investment, sum(market_value) AS current_value,
               sum(units_held) AS total_units, max(advisor_key) AS advisor_key,
               CAST(count(DISTINCT CASE WHEN units_held > 0 THEN scheme_key END) AS BIGINT) AS active_scheme_count
        FROM snapshot GROUP BY client_key) g
  LEFT JOIN dim_client c ON g.client_key = c.client_key
  LEFT JOIN dim_advisor a ON g.advisor_key = a.advisor_key),
active_sips_by_advisor AS (
  SELECT a.advisor_id, CAST(count(DISTINCT r.sip_id) AS BIGINT) AS active_sip_count
  FROM s_sip_registrations r LEFT JOIN s_folios f ON r.folio_id = f.folio_id
  LEFT JOIN dim_client c ON f.client_id = c.client_id
  LEFT JOIN dim_advisor a ON c.advisor_id = a.advisor_id
  WHERE r.status = 'ACTIVE' GROUP BY a.advisor_id),
advisor_performance AS (
  SELECT a.advisor_id, a.advisor_name, CAST(coalesce(b.clients, 0) AS BIGINT) AS total_clients,
         coalesce(b.aum, 0.0) AS total_aum, coalesce(c.comm, 0.0) AS total_commission, coalesce(c.comm, 0.0) AS total_revenue,
         CASE WHEN coalesce(b.clients, 0) > 0 THEN round(coalesce(b.aum, 0.0) / b.clients, 2) ELSE 0.0 END AS average_client_aum,
         CAST(coalesce(s.active_sip_count, 0) AS BIGINT) AS active_sip_count, (SELECT d FROM snap_day) AS last_updated_date
  FROM dim_advisor a
  LEFT JOIN (SELECT advisor_key, count(DISTINCT client_key) AS clients, sum(market_value) AS aum
             FROM snapshot WHERE advisor_key IS NOT NULL GROUP BY advisor_key) b ON a.advisor_key = b.advisor_key
  LEFT JOIN (SELECT advisor_key, sum(commission_amount) AS comm FROM fact_commissions GROUP BY advisor_key) c
         ON a.advisor_key = c.advisor_key
  LEFT JOIN active_sips_by_advisor s ON a.advisor_id = s.advisor_id),
scheme_performance AS (
  SELECT d.scheme_id, d.scheme_name, d.amc_name, d.category_name,
         CAST(coalesce(m.investors, 0) AS BIGINT) AS investor_count, coalesce(m.aum, 0.0) AS total_aum,
         coalesce(CASE WHEN m.cost > 0 THEN round((m.aum - m.cost) / m.cost * 100, 2) ELSE 0.0 END, 0.0) AS average_return,
         coalesce(m.units, 0.0) AS units_held, m.nav AS latest_nav, (SELECT d FROM snap_day) AS last_updated_date
  FROM dim_scheme d LEFT JOIN (
    SELECT scheme_key, count(DISTINCT CASE WHEN units_held > 0 THEN client_key END) AS investors,
           sum(market_value) AS aum, sum(cost_value) AS cost, sum(units_held) AS units, max(latest_nav) AS nav
    FROM snapshot GROUP BY scheme_key) m ON d.scheme_key = m.scheme_key),
revenue_by_advisor_month AS (
  SELECT a.advisor_id, a.advisor_name,
         CAST(CASE WHEN f.date_key BETWEEN 20230101 AND 20261231 THEN (f.date_key // 100) % 100 END AS INTEGER) AS month,
         CAST(CASE WHEN f.date_key BETWEEN 20230101 AND 20261231 THEN f.date_key // 10000 END AS INTEGER) AS year,
         sum(CASE WHEN f.commission_type = 'BROKERAGE' THEN f.commission_amount ELSE 0.0 END) AS brokerage_amount,
         sum(CASE WHEN f.commission_type = 'TRAIL' THEN f.commission_amount ELSE 0.0 END) AS trail_commission,
         sum(f.commission_amount) AS total_revenue
  FROM fact_commissions f LEFT JOIN dim_advisor a ON f.advisor_key = a.advisor_key
  GROUP BY ALL),
sip_analytics AS (
  SELECT c.client_id, c.client_name, s.scheme_name, g.installment_count, g.total_sip_amount, g.total_units,
         n.nav AS latest_nav, round(g.total_units * n.nav, 2) AS current_value
  FROM (SELECT client_key, scheme_key, CAST(count(*) AS BIGINT) AS installment_count,
               CAST(sum(installment_amount) AS BIGINT) AS total_sip_amount, sum(units) AS total_units
        FROM fact_sip_installments GROUP BY ALL) g
  LEFT JOIN dim_client c ON g.client_key = c.client_key
  LEFT JOIN dim_scheme s ON g.scheme_key = s.scheme_key
  LEFT JOIN (SELECT scheme_key, max(latest_nav) AS nav FROM snapshot GROUP BY scheme_key) n ON g.scheme_key = n.scheme_key),
redemption_analytics AS (
  SELECT c.client_id, c.client_name, s.scheme_name, CAST(count(*) AS BIGINT) AS redemption_count,
         sum(f.redeemed_amount) AS redeemed_amount, sum(f.redeemed_units) AS redeemed_units,
         CAST(CASE WHEN f.date_key BETWEEN 20230101 AND 20261231 THEN (f.date_key // 100) % 100 END AS INTEGER) AS redemption_month,
         CAST(CASE WHEN f.date_key BETWEEN 20230101 AND 20261231 THEN f.date_key // 10000 END AS INTEGER) AS redemption_year
  FROM fact_redemptions f LEFT JOIN dim_client c ON f.client_key = c.client_key
  LEFT JOIN dim_scheme s ON f.scheme_key = s.scheme_key
  GROUP BY c.client_id, c.client_name, s.scheme_name, redemption_month, redemption_year),
amc_business AS (
  SELECT a.amc_id, a.amc_name, coalesce(m.aum, 0.0) AS total_aum, CAST(coalesce(m.investors, 0) AS BIGINT) AS investor_count,
         CAST(coalesce(k.schemes, 0) AS BIGINT) AS scheme_count,
         coalesce(CASE WHEN m.cost > 0 THEN round((m.aum - m.cost) / m.cost * 100, 2) ELSE 0.0 END, 0.0) AS average_return
  FROM dim_amc a
  LEFT JOIN (SELECT d.amc_id, sum(s.market_value) AS aum, sum(s.cost_value) AS cost,
                    count(DISTINCT CASE WHEN s.units_held > 0 THEN s.client_key END) AS investors
             FROM snapshot s JOIN dim_scheme d ON s.scheme_key = d.scheme_key GROUP BY d.amc_id) m ON a.amc_id = m.amc_id
  LEFT JOIN (SELECT amc_id, count(*) AS schemes FROM dim_scheme GROUP BY amc_id) k ON a.amc_id = k.amc_id),
executive_dashboard AS (
  SELECT (SELECT CAST(count(DISTINCT client_id) AS BIGINT) FROM dim_client) AS total_clients,
         (SELECT CAST(count(DISTINCT advisor_id) AS BIGINT) FROM dim_advisor WHERE status = 'ACTIVE') AS total_advisors,
         (SELECT coalesce(sum(market_value), 0.0) FROM snapshot) AS total_aum,
         (SELECT coalesce(sum(amount), 0.0) FROM fact_transactions) AS total_investment,
         (SELECT coalesce(sum(redeemed_amount), 0.0) FROM fact_redemptions) AS total_redemption,
         (SELECT coalesce(sum(commission_amount), 0.0) FROM fact_commissions) AS total_revenue,
         (SELECT CAST(count(DISTINCT sip_id) AS BIGINT) FROM s_sip_registrations WHERE status = 'ACTIVE') AS active_sips,
         (SELECT CAST(count(DISTINCT scheme_key) AS BIGINT) FROM snapshot WHERE units_held > 0) AS active_schemes,
         (SELECT d FROM snap_day) AS dashboard_date)
"""

CHAIN = "WITH " + CLEAN_CTES + ",\n" + WAREHOUSE_CTES

# The SELECT of each query over the chain above.
SELECTS: dict[str, str] = {
    "clean_investors": "SELECT * FROM s_investors",
    "clean_advisors": "SELECT * FROM s_advisors",
    "clean_schemes": "SELECT * FROM s_schemes",
    "clean_purchases": "SELECT * FROM s_purchases",
    "clean_sip_installments": "SELECT * FROM s_sip_installments",
    "clean_redemptions": "SELECT * FROM s_redemptions",
    "dim_client": "SELECT * FROM dim_client",
    "dim_advisor": "SELECT * FROM dim_advisor",
    "dim_amc": "SELECT * FROM dim_amc",
    "dim_scheme": "SELECT * FROM dim_scheme",
    "client_advisor_lookup": "SELECT * FROM client_advisor_lookup",
    "fact_transactions": "SELECT * FROM fact_transactions",
    "fact_sip_installments": "SELECT * FROM fact_sip_installments",
    "fact_redemptions": "SELECT * FROM fact_redemptions",
    "fact_commissions": "SELECT * FROM fact_commissions",
    "holding_ledger": "SELECT * FROM holding_ledger",
    "daily_net_flows": "SELECT * FROM daily_net_flows",
    "running_positions": "SELECT * FROM running_positions",
    "daily_holdings_asof": "SELECT * FROM holdings_asof",
    "daily_holdings_exact": "SELECT * FROM holdings_exact",
    "latest_snapshot": "SELECT * FROM snapshot",
    "client_portfolio_summary": "SELECT * FROM client_portfolio_summary",
    "active_sips_by_advisor": "SELECT * FROM active_sips_by_advisor",
    "advisor_performance": "SELECT * FROM advisor_performance",
    "scheme_performance": "SELECT * FROM scheme_performance",
    "revenue_by_advisor_month": "SELECT * FROM revenue_by_advisor_month",
    "sip_analytics": "SELECT * FROM sip_analytics",
    "redemption_analytics": "SELECT * FROM redemption_analytics",
    "amc_business": "SELECT * FROM amc_business",
    "executive_dashboard": "SELECT * FROM executive_dashboard",
    "kpi_counters": "SELECT * FROM executive_dashboard",
    "kpi_comparison": (
        "SELECT metric, value FROM (SELECT 1 AS p, 'Total AUM' AS metric, total_aum AS value FROM executive_dashboard "
        "UNION ALL SELECT 2, 'Total Investment', total_investment FROM executive_dashboard "
        "UNION ALL SELECT 3, 'Total Redemption', total_redemption FROM executive_dashboard "
        "UNION ALL SELECT 4, 'Total Revenue', total_revenue FROM executive_dashboard) ORDER BY p"
    ),
    "kpi_activity": "SELECT active_sips, active_schemes FROM executive_dashboard",
    "gain_distribution": "SELECT gain_percent FROM client_portfolio_summary",
    "client_diversification": (
        "SELECT active_scheme_count, CAST(count(*) AS BIGINT) AS client_count FROM client_portfolio_summary "
        "GROUP BY 1 ORDER BY 1"
    ),
    "advisor_load": "SELECT advisor_name, total_clients, average_client_aum FROM advisor_performance",
    "amc_breadth": "SELECT amc_name, scheme_count, investor_count FROM amc_business",
    "aum_by_category": (
        "SELECT category_name, sum(total_aum) AS category_aum FROM scheme_performance GROUP BY 1 ORDER BY 2 DESC"
    ),
    "monthly_revenue": (
        "SELECT year, month, sum(brokerage_amount) AS brokerage_amount, sum(trail_commission) AS trail_commission, "
        "sum(total_revenue) AS total_revenue FROM revenue_by_advisor_month GROUP BY 1, 2 ORDER BY 1, 2"
    ),
    "monthly_redemptions": (
        "SELECT redemption_year, redemption_month, sum(redeemed_amount) AS total_redeemed, "
        "CAST(sum(redemption_count) AS BIGINT) AS redemption_events FROM redemption_analytics GROUP BY 1, 2 ORDER BY 1, 2"
    ),
    "monthly_net_flow": (
        "SELECT coalesce(i.year, o.year) AS year, coalesce(i.month, o.month) AS month, coalesce(sip_inflow, 0.0) AS sip_inflow, "
        "coalesce(redemption_outflow, 0.0) AS redemption_outflow, coalesce(sip_inflow, 0.0) - coalesce(redemption_outflow, 0.0) "
        "AS net_flow FROM (SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100) % 100 AS INTEGER) AS month, "
        "CAST(sum(installment_amount) AS DOUBLE) AS sip_inflow FROM fact_sip_installments "
        "WHERE date_key BETWEEN 20230101 AND 20261231 GROUP BY 1, 2) i FULL OUTER JOIN "
        "(SELECT redemption_year AS year, redemption_month AS month, sum(redeemed_amount) AS redemption_outflow "
        "FROM redemption_analytics GROUP BY 1, 2) o ON i.year = o.year AND i.month = o.month ORDER BY 1, 2"
    ),
    "top_revenue_earners": (
        "SELECT advisor_name, sum(total_revenue) AS total_revenue FROM revenue_by_advisor_month GROUP BY 1 "
        "ORDER BY 2 DESC NULLS LAST LIMIT 10"
    ),
    "top_schemes_by_redemption": (
        "SELECT scheme_name, sum(redeemed_amount) AS total_redeemed FROM redemption_analytics GROUP BY 1 "
        "ORDER BY 2 DESC NULLS LAST LIMIT 10"
    ),
    "top_schemes_by_sip": (
        "SELECT scheme_name, CAST(sum(total_sip_amount) AS BIGINT) AS total_sip_amount, "
        "CAST(sum(installment_count) AS BIGINT) AS installment_count FROM sip_analytics GROUP BY 1 "
        "ORDER BY 2 DESC NULLS LAST LIMIT 10"
    ),
    "top_advisors_by_aum": "SELECT advisor_name, total_aum FROM advisor_performance ORDER BY total_aum DESC LIMIT 10",
    "top_schemes_by_aum": "SELECT scheme_name, total_aum FROM scheme_performance ORDER BY total_aum DESC LIMIT 10",
    "top_clients_by_value": (
        "SELECT client_name, current_value FROM client_portfolio_summary ORDER BY current_value DESC NULLS LAST LIMIT 10"
    ),
    "sum_by_name": (
        "SELECT client_name AS name, sum(current_value) AS total FROM client_portfolio_summary "
        "WHERE client_name IS NOT NULL AND current_value IS NOT NULL GROUP BY 1"
    ),
    "metric_total": (
        "SELECT coalesce(sum(current_value), 0.0) AS total FROM client_portfolio_summary "
        "WHERE client_name IS NOT NULL AND current_value IS NOT NULL"
    ),
    "filter_by_threshold": (
        "SELECT client_id, client_name, gain_percent AS value FROM client_portfolio_summary WHERE gain_percent > 10"
    ),
    "advisor_aum_check": (
        "SELECT a.advisor_name, round(sum(h.market_value), 2) AS total_aum FROM holdings_asof h "
        "JOIN dim_advisor a ON h.advisor_key = a.advisor_key "
        "WHERE h.date_key = (SELECT max(date_key) FROM holdings_asof WHERE date_key BETWEEN 20230101 AND 20261231) "
        "GROUP BY 1 ORDER BY 2 DESC LIMIT 10"
    ),
}

# Rankings and tables over the marts.
SELECTS.update({
    "top_clients_by_gain": (
        "SELECT client_name, gain_percent FROM client_portfolio_summary WHERE total_investment > 0 "
        "ORDER BY gain_percent DESC NULLS LAST LIMIT 10"
    ),
    "bottom_clients_by_gain": (
        "SELECT client_name, gain_percent FROM client_portfolio_summary WHERE total_investment > 0 "
        "ORDER BY gain_percent ASC NULLS LAST LIMIT 10"
    ),
    "top_advisors_by_revenue": "SELECT advisor_name, total_revenue FROM advisor_performance ORDER BY total_revenue DESC LIMIT 10",
    "top_advisors_by_sips": "SELECT advisor_name, active_sip_count FROM advisor_performance ORDER BY active_sip_count DESC LIMIT 10",
    "top_schemes_by_return": "SELECT scheme_name, average_return FROM scheme_performance ORDER BY average_return DESC LIMIT 10",
    "bottom_schemes_by_return": "SELECT scheme_name, average_return FROM scheme_performance ORDER BY average_return ASC LIMIT 10",
    "aum_by_amc": (
        "SELECT amc_name, total_aum, investor_count, scheme_count, average_return FROM amc_business ORDER BY total_aum DESC"
    ),
    "advisor_table": "SELECT * FROM advisor_performance ORDER BY total_aum DESC",
    "scheme_table": "SELECT * FROM scheme_performance ORDER BY total_aum DESC",
    "client_table": "SELECT * FROM client_portfolio_summary ORDER BY current_value DESC NULLS LAST",
    "sip_value_by_client": (
        "SELECT client_name, CAST(sum(total_sip_amount) AS BIGINT) AS invested, sum(current_value) AS current_value "
        "FROM sip_analytics GROUP BY 1 ORDER BY 3 DESC NULLS LAST LIMIT 15"
    ),
    "metric_average": (
        "SELECT coalesce(avg(total), 0.0) AS average FROM (SELECT client_name, sum(current_value) AS total "
        "FROM client_portfolio_summary WHERE client_name IS NOT NULL AND current_value IS NOT NULL GROUP BY 1)"
    ),
    "rank_entities": (
        "SELECT CAST(row_number() OVER (ORDER BY total DESC) AS INTEGER) AS rank, name, total FROM ("
        "SELECT client_name AS name, sum(current_value) AS total FROM client_portfolio_summary "
        "WHERE client_name IS NOT NULL AND current_value IS NOT NULL GROUP BY 1) ORDER BY total DESC LIMIT 5"
    ),
    "count_entities": (
        "SELECT 'advisor' AS mart, CAST(count(DISTINCT advisor_name) FILTER (WHERE advisor_name <> '') AS BIGINT) AS entity_count "
        "FROM advisor_performance UNION ALL "
        "SELECT 'client', CAST(count(DISTINCT client_name) FILTER (WHERE client_name <> '') AS BIGINT) FROM client_portfolio_summary "
        "UNION ALL SELECT 'scheme', CAST(count(DISTINCT scheme_name) FILTER (WHERE scheme_name <> '') AS BIGINT) FROM scheme_performance "
        "UNION ALL SELECT 'amc', CAST(count(DISTINCT amc_name) FILTER (WHERE amc_name <> '') AS BIGINT) FROM amc_business "
        "UNION ALL SELECT 'sip', CAST(count(*) AS BIGINT) FROM sip_analytics"
    ),
    "search_advisors": "SELECT * FROM advisor_performance WHERE advisor_name LIKE '%Ka%'",
    "top_revenue_advisor": (
        "SELECT * FROM advisor_performance ORDER BY coalesce(total_revenue, 0.0) DESC, advisor_id ASC LIMIT 1"
    ),
    "expand_sip_schedule": (
        "SELECT sip_id, CAST(k AS INTEGER) AS k, CAST(start_date + to_days(CAST(30 * k AS INTEGER)) AS DATE) AS scheduled_date "
        "FROM s_sip_registrations, range(36) t(k) WHERE start_date + to_days(CAST(30 * k AS INTEGER)) <= DATE '2026-06-30'"
    ),
})

# Derivations over the raw and cleaned rows.
SELECTS.update({
    "assign_asset_class": (
        "SELECT scheme_id, trim(category_name, ' ') AS category_name, CASE trim(category_name, ' ') "
        "WHEN 'Equity' THEN 'Equity' WHEN 'ELSS' THEN 'Equity' WHEN 'Index' THEN 'Equity' WHEN 'Debt' THEN 'Debt' "
        "WHEN 'Liquid' THEN 'Debt' WHEN 'Hybrid' THEN 'Hybrid' END AS asset_class FROM schemes"
    ),
    "reprice_trades": (
        "SELECT 'purchase' AS source, transaction_id AS row_id, CASE WHEN nav <> 0 THEN round(amount / nav, 4) END AS expected, "
        "units AS stated, CASE WHEN nav <> 0 THEN abs(round(amount / nav, 4) - units) < 0.00015 END AS matches FROM purchases "
        "UNION ALL SELECT 'redemption', redemption_id, CASE WHEN nav <> 0 THEN round(redeemed_units * nav, 2) END, redeemed_amount, "
        "CASE WHEN nav <> 0 THEN abs(round(redeemed_units * nav, 2) - redeemed_amount) < 0.015 END FROM redemptions"
    ),
    "accrue_brokerage": (
        "SELECT transaction_id, scheme_id, transaction_date AS commission_date, "
        "CAST(round(CAST(amount AS DECIMAL(20, 2)) * 0.01, 2) AS DOUBLE) AS commission_amount FROM s_purchases"
    ),
})


# Goals, flows per scheme, brokerage against trades, and benchmarks.
SELECTS.update({
    "dim_goal": (
        "SELECT row_number() OVER (ORDER BY goal_id) AS goal_key, goal_id, goal_name, target_amount, target_date FROM s_goals"
    ),
    "goal_funding": (
        "SELECT g.goal_id, g.client_id, g.goal_name, g.target_amount, g.target_date, coalesce(sum(i.allocated_amount), 0.0) AS allocated, "
        "count(DISTINCT i.folio_id) FILTER (WHERE i.allocated_amount > 0) AS folio_count, "
        "CASE WHEN g.target_amount IS NOT NULL THEN greatest(g.target_amount - coalesce(sum(i.allocated_amount), 0.0), 0.0) END AS shortfall, "
        "CASE WHEN g.target_amount > 0 THEN coalesce(sum(i.allocated_amount), 0.0) / g.target_amount * 100 END AS funded_percent "
        "FROM s_goals g LEFT JOIN s_goal_investments i ON g.goal_id = i.goal_id GROUP BY 1, 2, 3, 4, 5"
    ),
    "scheme_monthly_flows": (
        "SELECT scheme_id, CAST(date_trunc('month', day) AS DATE) AS month, coalesce(sum(amount) FILTER (WHERE kind = 'p'), 0.0) AS purchased, "
        "coalesce(sum(amount) FILTER (WHERE kind = 's'), 0.0) AS sip_invested, coalesce(sum(amount) FILTER (WHERE kind = 'r'), 0.0) AS redeemed, "
        "coalesce(sum(amount) FILTER (WHERE kind = 'i'), 0.0) AS switched_in, coalesce(sum(amount) FILTER (WHERE kind = 'o'), 0.0) AS switched_out, "
        "sum(CASE WHEN kind IN ('r', 'o') THEN -amount ELSE amount END) AS net_flow FROM ("
        "SELECT 'p' AS kind, scheme_id, transaction_date AS day, amount FROM s_purchases UNION ALL "
        "SELECT 's', r.scheme_id, i.installment_date, CAST(i.installment_amount AS DOUBLE) FROM s_sip_installments i LEFT JOIN s_sip_registrations r "
        "ON i.sip_id = r.sip_id UNION ALL SELECT 'r', scheme_id, redemption_date, redeemed_amount FROM s_redemptions UNION ALL "
        "SELECT 'i', to_scheme_id, switch_date, amount FROM s_switch_transactions UNION ALL "
        "SELECT 'o', from_scheme_id, switch_date, amount FROM s_switch_transactions) GROUP BY 1, 2"
    ),
    "brokerage_reconciliation": (
        "SELECT coalesce(p.transaction_id, b.transaction_id) AS transaction_id, p.amount, b.brokerage, p.advisor_id AS client_advisor_id, "
        "CASE WHEN p.transaction_id IS NULL THEN 'no_purchase' WHEN b.n IS NULL THEN 'unpaid' "
        "WHEN len(list_filter(b.advisors, lambda x: x <> p.advisor_id)) > 0 THEN 'other_advisor' ELSE 'paid' END AS status FROM "
        "(SELECT s.transaction_id, s.amount, c.advisor_id FROM s_purchases s LEFT JOIN s_folios f ON s.folio_id = f.folio_id "
        "LEFT JOIN s_investors c ON f.client_id = c.client_id) p FULL JOIN "
        "(SELECT transaction_id, sum(commission_amount) AS brokerage, count(*) AS n, list(DISTINCT advisor_id) AS advisors FROM s_commissions "
        "WHERE commission_type = 'BROKERAGE' GROUP BY 1) b ON p.transaction_id = b.transaction_id"
    ),
    "scheme_benchmark_returns": (
        "SELECT scheme_id, benchmark_name, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count, "
        "(arg_max(nav, day) / arg_min(nav, day) - 1) * 100 AS scheme_return, (arg_max(level, day) / arg_min(level, day) - 1) * 100 AS benchmark_return, "
        "(arg_max(nav, day) / arg_min(nav, day) - arg_max(level, day) / arg_min(level, day)) * 100 AS excess_return, "
        "CASE WHEN count(x) > 1 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation FROM ("
        "SELECT *, nav / lag(nav) OVER w - 1 AS x, level / lag(level) OVER w - 1 AS y FROM "
        "(SELECT scheme_id, nav_date AS day, min(nav) AS nav FROM nav_history WHERE scheme_id IS NOT NULL AND nav > 0 GROUP BY 1, 2) s JOIN "
        "(SELECT trim(benchmark_name, ' ') AS benchmark_name, return_date AS day, min(index_value) AS level FROM benchmark_returns "
        "WHERE index_value > 0 GROUP BY 1, 2) b USING (day) WINDOW w AS (PARTITION BY scheme_id, benchmark_name ORDER BY day)) "
        "GROUP BY 1, 2 HAVING count(*) > 1"
    ),
})


def _known_at_month_ends(feed: str, key: str, day: str, amount: str) -> str:
    """The whole feed cleaned again for every month in which it received a row."""
    fields = [f.name for f in RAW_SCHEMAS[feed].fields if f.name not in (key, "received_at")]
    order = ", ".join(["received_at DESC", *[f"{f} ASC NULLS LAST" for f in fields]])
    valid = {"purchases": "amount > 0 AND units > 0 AND nav > 0", "sip_installments": "installment_amount > 0 AND units > 0",
             "redemptions": "redeemed_units > 0 AND redeemed_amount > 0"}.get(feed, "true")
    return (
        f"SELECT '{feed}' AS feed, trade_month, known, count(*) FILTER (WHERE good) AS n, coalesce(sum(amount) FILTER (WHERE good), 0.0) AS amount FROM ("
        f"SELECT m.known, CAST(date_trunc('month', {day}) AS DATE) AS trade_month, CAST({amount} AS DOUBLE) AS amount, {valid} AS good, "
        f"row_number() OVER (PARTITION BY m.known, {key} ORDER BY {order}) AS copy FROM {feed} JOIN "
        f"(SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS known FROM {feed}) m ON received_at < m.known + INTERVAL 1 MONTH "
        f"WHERE {key} IS NOT NULL) WHERE copy = 1 GROUP BY ALL"
    )


# Histories by month, and payments against their schedule.
SELECTS.update({
    "aum_bridge": (
        "SELECT advisor_id, month, coalesce(lag(closing) OVER w, 0.0) AS opening_value, cost - coalesce(lag(cost) OVER w, 0.0) AS net_flow, "
        "closing - coalesce(lag(closing) OVER w, 0.0) - cost + coalesce(lag(cost) OVER w, 0.0) AS market_change, closing AS closing_value FROM ("
        "SELECT c.advisor_id, m.month, sum(f.units_delta * coalesce(p.price, 0.0)) AS closing, sum(f.cost_delta) AS cost FROM daily_net_flows f "
        "JOIN (SELECT DISTINCT CAST(date_trunc('month', nav_date) AS DATE) AS month FROM nav_history WHERE nav IS NOT NULL) m ON f.event_date < m.month + INTERVAL 1 MONTH "
        "LEFT JOIN s_investors c ON f.client_id = c.client_id LEFT JOIN ("
        "SELECT month, scheme_id, arg_max(nav, nav_date) AS price FROM nav_history JOIN (SELECT DISTINCT date_trunc('month', nav_date) AS month FROM nav_history) "
        "ON nav_date < month + INTERVAL 1 MONTH WHERE nav IS NOT NULL GROUP BY ALL) p ON p.month = m.month AND p.scheme_id = f.scheme_id "
        "WHERE f.client_id IS NOT NULL AND f.scheme_id IN (SELECT scheme_id FROM nav_history WHERE nav IS NOT NULL AND scheme_id IS NOT NULL) "
        "GROUP BY ALL) WINDOW w AS (PARTITION BY advisor_id ORDER BY month)"
    ),
    "restated_months": (
        "SELECT feed, trade_month, known, rows_then, amount, amount - coalesce(lag(amount) OVER (PARTITION BY feed, trade_month ORDER BY known), 0.0) FROM ("
        "SELECT f.feed, f.trade_month, k.known, coalesce(b.n, 0) AS rows_then, coalesce(b.amount, 0.0) AS amount FROM "
        "(SELECT feed, trade_month, min(known) AS first FROM booked WHERE n > 0 GROUP BY ALL) f "
        "JOIN known_months k ON k.feed = f.feed AND k.known >= f.first "
        "LEFT JOIN booked b ON b.feed = f.feed AND b.known = k.known AND b.trade_month IS NOT DISTINCT FROM f.trade_month)"
    ),
    "sip_payment_gaps": (
        "SELECT sip_id, any_value(folio_id), any_value(status), count(*), sum(paid), max(gap), "
        "min(due) FILTER (WHERE due > last_paid OR last_paid IS NULL), (count(*) - sum(paid)) * any_value(sip_amount) FROM ("
        "SELECT *, sum(1 - paid) OVER (PARTITION BY sip_id, island) AS gap, max(due) FILTER (WHERE paid = 1) OVER (PARTITION BY sip_id) AS last_paid FROM ("
        "SELECT *, sum(paid) OVER (PARTITION BY sip_id ORDER BY due) AS island FROM ("
        "SELECT r.*, CAST(r.start_date + 30 * k AS DATE) AS due, CAST(EXISTS (SELECT 1 FROM s_sip_installments i WHERE i.sip_id = r.sip_id "
        "AND i.installment_date = CAST(r.start_date + 30 * k AS DATE)) AS INT) AS paid "
        "FROM s_sip_registrations r, (SELECT CAST(unnest(range(36)) AS INT) AS k)) WHERE due <= DATE '2026-06-30')) GROUP BY sip_id"
    ),
})
BOOKED_CTES = ",\nbooked AS (" + " UNION ALL ".join([
    _known_at_month_ends("purchases", "transaction_id", "transaction_date", "amount"),
    _known_at_month_ends("sip_installments", "sip_installment_id", "installment_date", "installment_amount"),
    _known_at_month_ends("redemptions", "redemption_id", "redemption_date", "redeemed_amount"),
    _known_at_month_ends("commissions", "commission_id", "commission_date", "commission_amount"),
]) + "),\nknown_months AS (" + " UNION ".join(
    f"SELECT '{feed}' AS feed, CAST(date_trunc('month', received_at) AS DATE) AS known FROM {feed}"
    for feed in ("purchases", "sip_installments", "redemptions", "commissions")) + ")\n"


def oracle_queries() -> dict[str, str]:
    return {name: CHAIN + (BOOKED_CTES if name == "restated_months" else "") + select for name, select in SELECTS.items()}
