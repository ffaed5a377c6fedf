"""Entry points for order, customer, channel and data-quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import channels, customers, quality, staging
from tillstar.operators.orders import current_orders, distinct_lines, latest_versions, resolve_channel
from tillstar.plans.common import CURRENT_ORDERS_SQL, DISTINCT_LINES_SQL, RESOLVED_ORDERS_SQL
from tillstar.sources.tables import Sources

RFM_AS_OF = dt.date(2026, 1, 1)
LATE_MARK = dt.datetime(2025, 6, 30, 23, 59, 59)


def _resolved_orders(s: Sources, *columns: str) -> DataFrame:
    return resolve_channel(current_orders(s.order_headers(), columns=["channel", *columns]), s.channels())


def _orders(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return current_orders(Sources(spark, source_dir).order_headers(), columns=columns)


# ---- orders and customers -------------------------------------------------------------

def current_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of every order header."""
    return latest_versions(Sources(spark, source_dir).order_headers())


def order_lines_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with repeated copies removed."""
    return distinct_lines(Sources(spark, source_dir).order_lines())


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, completed orders, revenue and first and last order day per customer."""
    return customers.order_summary(_orders(spark, source_dir, "customer_id", "status", "final_amount"))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    summary = customers.order_summary(_orders(spark, source_dir, "customer_id", "status", "final_amount"))
    return customers.rfm_scores(summary, RFM_AS_OF)


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts and the share ordering again in later months."""
    return customers.cohort_retention(_orders(spark, source_dir, "customer_id"))


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-time against returning customers per day."""
    return customers.new_vs_returning(_orders(spark, source_dir, "customer_id"))


def order_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per day and normalised current status."""
    return channels.order_status_daily(_orders(spark, source_dir, "status", "final_amount"))


def cancellation_rate_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cancellation and return rates per channel."""
    return channels.cancellation_rates(_resolved_orders(Sources(spark, source_dir), "status"))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders per payment method within each channel."""
    return channels.payment_method_mix(_resolved_orders(Sources(spark, source_dir), "payment_method"))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per channel by number of lines."""
    s = Sources(spark, source_dir)
    return channels.basket_sizes(_resolved_orders(s), s.order_lines())


# ---- channel series ---------------------------------------------------------------------

def _performance(s: Sources) -> DataFrame:
    return staging.channel_performance(s.order_headers(), s.channels())


def channel_revenue_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date header revenue per channel, day by day."""
    return channels.revenue_ytd(_performance(Sources(spark, source_dir)))


def rolling_7day_channel_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day header revenue per channel."""
    return channels.rolling_7day(_performance(Sources(spark, source_dir)))


def channel_week_over_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly header revenue per channel with the previous week's and the growth."""
    return channels.week_over_week(_performance(Sources(spark, source_dir)))


def channel_revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel days more than three standard deviations from the previous 28 days."""
    return channels.revenue_anomalies(_performance(Sources(spark, source_dir)))


def channel_monthly_net_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly channel profitability after channel costs."""
    s = Sources(spark, source_dir)
    return channels.monthly_net_margin(staging.channel_costs(s.order_headers(), s.order_lines(), s.channels()))


def channel_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-to-day changes in the daily channel snapshots."""
    return channels.snapshot_changes(Sources(spark, source_dir).channel_snapshots())


# ---- data quality --------------------------------------------------------------------------

def line_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order line keys that repeat or have a NULL part."""
    return quality.line_key_violations(Sources(spark, source_dir).order_lines())


def header_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose charged amount differs from the net sum of their lines."""
    s = Sources(spark, source_dir)
    return quality.header_line_mismatches(current_orders(s.order_headers(), columns=["final_amount"]), s.order_lines())


def empty_and_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without lines and line order ids without a header."""
    s = Sources(spark, source_dir)
    return quality.empty_and_orphan_orders(current_orders(s.order_headers(), columns=[]), s.order_lines())


def source_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw header and line rows staging cannot use in full, with the reasons."""
    s = Sources(spark, source_dir)
    headers = s.order_headers()
    return quality.quarantine(current_orders(headers, columns=["final_amount", "channel"]), headers, s.order_lines())


def late_rows_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days touched by header rows written after the last run's high-water mark."""
    return quality.late_days(Sources(spark, source_dir).order_headers(), LATE_MARK)


def price_deviation_from_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how far charged prices depart from the list price, per product."""
    s = Sources(spark, source_dir)
    return quality.price_deviation(s.order_lines(), s.products())


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each month's orders and revenue moved after the month was closed."""
    s = Sources(spark, source_dir)
    return channels.month_close_restatement(s.order_headers(), s.channels())


def channel_target_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders and revenue per channel against their targets."""
    s = Sources(spark, source_dir)
    return channels.target_attainment(_resolved_orders(s, "final_amount"), s.channel_targets(), s.channels())


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

_CUR = f"({CURRENT_ORDERS_SQL})"
_RES = f"({RESOLVED_ORDERS_SQL})"
_LINES = f"({DISTINCT_LINES_SQL})"
_YM = "CAST(year(order_date) * 100 + month(order_date) AS INTEGER)"


def _sum(col: str) -> str:
    return f"CAST(COALESCE(sum({col}), 0) AS DECIMAL(28,2))"


CURRENT_ORDER_HEADERS_SQL = f"SELECT * FROM {_CUR}"

ORDER_LINES_DEDUP_SQL = DISTINCT_LINES_SQL

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) AS orders,
  count(DISTINCT order_id) FILTER (WHERE lower(trim(status)) = 'completed') AS completed_orders,
  {_sum("final_amount")} AS revenue, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM {_CUR} WHERE customer_id IS NOT NULL GROUP BY 1
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (SELECT customer_id, CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS recency_days,
             orders AS frequency, revenue AS monetary FROM ({CUSTOMER_ORDER_SUMMARY_SQL})),
n AS (SELECT count(*) AS n FROM c),
s AS (SELECT c.*,
  (SELECT count(*) FROM c c2 WHERE c2.recency_days > c.recency_days) AS sr,
  (SELECT count(*) FROM c c2 WHERE c2.frequency < c.frequency) AS sf,
  (SELECT count(*) FROM c c2 WHERE c2.monetary < c.monetary) AS sm FROM c)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * sr / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * sf / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * sm / n) AS INTEGER) AS m_score,
  CAST((1 + floor(5 * sr / n)) * 100 + (1 + floor(5 * sf / n)) * 10 + 1 + floor(5 * sm / n) AS INTEGER) AS rfm
FROM s, n
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT customer_id, year(order_date) * 12 + month(order_date) AS m FROM {_CUR}
           WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM o GROUP BY 1),
sz AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(((f.c - 1) // 12) * 100 + (f.c - 1) % 12 + 1 AS INTEGER) AS cohort, CAST(o.m - f.c AS INTEGER)
    AS months_since,
  sz.cohort_size, count(DISTINCT o.customer_id) AS active,
  CAST(count(DISTINCT o.customer_id) AS DOUBLE) / sz.cohort_size AS retention
FROM o JOIN f USING (customer_id) JOIN sz ON sz.c = f.c GROUP BY f.c, o.m - f.c, sz.cohort_size
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH o AS (SELECT * FROM {_CUR}),
f AS (SELECT customer_id, min(order_date) AS first_day FROM o WHERE customer_id IS NOT NULL GROUP BY 1),
d AS (SELECT o.order_date, count(DISTINCT o.customer_id) AS customers,
        count(DISTINCT o.customer_id) FILTER (WHERE o.order_date = f.first_day) AS new_customers
      FROM o JOIN f USING (customer_id) GROUP BY 1),
g AS (SELECT order_date, count(DISTINCT order_id) AS guest_orders FROM o WHERE customer_id IS NULL GROUP BY 1)
SELECT d.order_date, customers, new_customers, customers - new_customers AS returning_customers,
  COALESCE(guest_orders, 0) AS guest_orders
FROM d LEFT JOIN g USING (order_date)
"""

ORDER_STATUS_DAILY_SQL = f"""
SELECT order_date, lower(trim(status)) AS status, count(DISTINCT order_id) AS orders,
  {_sum("final_amount")} AS amount FROM {_CUR} GROUP BY 1, 2
"""

CANCELLATION_RATE_BY_CHANNEL_SQL = f"""
SELECT *, CAST(cancelled AS DOUBLE) / orders AS cancel_rate, CAST(returned AS DOUBLE) / orders AS return_rate
FROM (SELECT {_YM} AS year_month, channel_id, count(DISTINCT order_id) AS orders,
        count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled,
        count(*) FILTER (WHERE lower(trim(status)) = 'returned') AS returned
      FROM {_RES} GROUP BY 1, 2)
"""

# White space as the normaliser sees it: every Unicode white-space character.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

PAYMENT_METHOD_MIX_SQL = f"""
WITH o AS (SELECT channel_id, order_id,
             lower(trim(regexp_replace(payment_method, '{_WS}', ' ', 'g'))) AS m FROM {_RES}),
p AS (SELECT channel_id, CASE WHEN m IS NULL OR m = '' THEN 'unknown' ELSE m END AS method,
        count(DISTINCT order_id) AS orders FROM o GROUP BY 1, 2)
SELECT channel_id, method, orders, CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY channel_id) AS share
FROM p
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH b AS (SELECT o.channel_id, o.order_id, CAST(count(DISTINCT l.item_id) AS INTEGER) AS basket
           FROM {_RES} o JOIN {_LINES} l ON l.order_id = o.order_id GROUP BY 1, 2),
p AS (SELECT channel_id, basket, count(*) AS orders FROM b GROUP BY 1, 2)
SELECT channel_id, basket, orders, CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY channel_id) AS share
FROM p
"""


def _perf_sql() -> str:
    from tillstar.plans.staging import STG_CHANNEL_PERFORMANCE_SQL
    return f"({STG_CHANNEL_PERFORMANCE_SQL})"


CHANNEL_REVENUE_YTD_SQL = f"""
SELECT a.order_date, a.channel_id, a.revenue, CAST(sum(b.revenue) AS DECIMAL(28,2)) AS ytd_revenue
FROM {_perf_sql()} a JOIN {_perf_sql()} b ON b.channel_id = a.channel_id
  AND b.order_date BETWEEN make_date(year(a.order_date), 1, 1) AND a.order_date
GROUP BY 1, 2, 3
"""

ROLLING_7DAY_CHANNEL_REVENUE_SQL = f"""
SELECT a.order_date, a.channel_id, CAST(sum(b.revenue) AS DECIMAL(28,2)) AS revenue_7d,
  CAST(sum(b.revenue) AS DOUBLE) / 7 AS avg_7d, CAST(count(*) AS INTEGER) AS active_days
FROM {_perf_sql()} a JOIN {_perf_sql()} b ON b.channel_id = a.channel_id
  AND b.order_date BETWEEN a.order_date - 6 AND a.order_date
GROUP BY 1, 2
"""

CHANNEL_WEEK_OVER_WEEK_SQL = f"""
WITH w AS (SELECT CAST(order_date - CAST((dayofweek(order_date) + 6) % 7 AS INTEGER) AS DATE) AS week_start,
             channel_id, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue FROM {_perf_sql()} GROUP BY 1, 2)
SELECT a.week_start, a.channel_id, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
       ELSE CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM w a LEFT JOIN w b ON b.channel_id = a.channel_id AND b.week_start = CAST(a.week_start - 7 AS DATE)
"""

CHANNEL_REVENUE_ANOMALIES_SQL = f"""
WITH p AS (SELECT order_date, channel_id, revenue, CAST(revenue * 100 AS HUGEINT) AS c FROM {_perf_sql()}),
f AS (SELECT channel_id, min(order_date) AS first_day FROM p GROUP BY 1),
s AS (SELECT a.order_date, a.channel_id, a.revenue, a.c,
        (SELECT COALESCE(sum(b.c), 0) FROM p b WHERE b.channel_id = a.channel_id
           AND b.order_date BETWEEN a.order_date - 28 AND a.order_date - 1) AS s1,
        (SELECT COALESCE(sum(b.c * b.c), 0) FROM p b WHERE b.channel_id = a.channel_id
           AND b.order_date BETWEEN a.order_date - 28 AND a.order_date - 1) AS s2
      FROM p a JOIN f USING (channel_id) WHERE a.order_date - 28 >= f.first_day)
SELECT order_date, channel_id, revenue, CAST(s1 AS DOUBLE) / 2800 AS mean,
  sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE)) / 2800 AS sd,
  (CAST(revenue AS DOUBLE) - CAST(s1 AS DOUBLE) / 2800) / (sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE)) / 2800) AS z
FROM s WHERE 28 * s2 - s1 * s1 > 0 AND (28 * c - s1) * (28 * c - s1) > 9 * (28 * s2 - s1 * s1)
"""


def _costs_sql() -> str:
    from tillstar.plans.staging import CHANNEL_COSTS_SQL
    return f"({CHANNEL_COSTS_SQL})"


def _strict(col: str) -> str:
    return f"CASE WHEN count(*) FILTER (WHERE {col} IS NULL) > 0 THEN NULL ELSE CAST(sum({col}) AS DECIMAL(28,2)) END"


CHANNEL_MONTHLY_NET_MARGIN_SQL = f"""
SELECT {_YM} AS year_month, channel_id, count(*) AS days, CAST(sum(order_count) AS BIGINT) AS order_count,
  {", ".join(f"{_strict(c)} AS {c}" for c in ("gross_revenue", "commission_cost", "cac_cost", "fixed_cost_alloc",
                                                "total_cost", "net_revenue"))}
FROM {_costs_sql()} GROUP BY 1, 2
"""

_SNAP_COLS = ("channel_name", "type", "commission_rate", "monthly_fixed_cost", "avg_acquisition_cost")

CHANNEL_SNAPSHOT_CHANGES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM channel_snapshots),
days AS (SELECT DISTINCT snapshot_date AS d FROM s WHERE snapshot_date > (SELECT min(snapshot_date) FROM s)),
pairs AS (
  SELECT days.d, ch.channel_id, c.channel_id IS NOT NULL AS has_c, p.channel_id IS NOT NULL AS has_p,
    {", ".join(f"c.{x} AS c_{x}, p.{x} AS p_{x}" for x in _SNAP_COLS)}
  FROM days CROSS JOIN (SELECT DISTINCT channel_id FROM s) ch
  LEFT JOIN s c ON c.snapshot_date = days.d AND c.channel_id = ch.channel_id
  LEFT JOIN s p ON p.snapshot_date = days.d - 1 AND p.channel_id = ch.channel_id
  WHERE c.channel_id IS NOT NULL OR p.channel_id IS NOT NULL)
SELECT d AS snapshot_date, channel_id, 'appeared' AS change FROM pairs WHERE has_c AND NOT has_p
UNION ALL SELECT d, channel_id, 'disappeared' FROM pairs WHERE has_p AND NOT has_c
{" ".join(f"UNION ALL SELECT d, channel_id, '{x}' FROM pairs WHERE has_c AND has_p AND c_{x} IS DISTINCT FROM p_{x}"
          for x in _SNAP_COLS)}
"""

LINE_KEY_VIOLATIONS_SQL = """
SELECT order_id, item_id, count(*) AS copies FROM order_lines GROUP BY 1, 2
HAVING count(*) > 1 OR order_id IS NULL OR item_id IS NULL
"""

HEADER_LINE_RECONCILIATION_SQL = f"""
WITH n AS (SELECT order_id, sum(quantity * unit_price - COALESCE(discount, 0)) AS net FROM {_LINES} GROUP BY 1)
SELECT o.order_id, o.order_date, o.final_amount, CAST(n.net AS DECIMAL(18,2)) AS lines_net,
  CAST(o.final_amount - n.net AS DECIMAL(18,2)) AS difference
FROM {_CUR} o JOIN n ON n.order_id = o.order_id
WHERE o.final_amount IS NOT NULL AND n.net IS NOT NULL AND o.final_amount <> n.net
"""

EMPTY_AND_ORPHAN_ORDERS_SQL = f"""
SELECT order_id, 'no_lines' AS issue, order_date, CAST(0 AS BIGINT) AS lines FROM {_CUR}
WHERE order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)
UNION ALL
SELECT order_id, 'no_header', CAST(NULL AS DATE), count(DISTINCT item_id) FROM order_lines
WHERE order_id NOT IN (SELECT order_id FROM order_headers) GROUP BY 1
"""

SOURCE_QUARANTINE_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'order_headers' AS source, order_id AS record_id, 'missing_final_amount' AS reason FROM {_CUR}
    WHERE final_amount IS NULL
  UNION ALL SELECT 'order_headers', order_id, 'missing_channel' FROM {_CUR} WHERE channel IS NULL
  UNION ALL SELECT 'order_lines', item_id, 'orphan_line' FROM order_lines
    WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_headers)
  UNION ALL SELECT 'order_lines', item_id, 'missing_quantity' FROM order_lines WHERE quantity IS NULL
  UNION ALL SELECT 'order_lines', item_id, 'missing_unit_price' FROM order_lines WHERE unit_price IS NULL
  UNION ALL SELECT 'order_lines', item_id, 'missing_product' FROM order_lines WHERE product_id IS NULL)
"""

LATE_ROWS_RELOAD_SQL = """
SELECT order_date, count(DISTINCT order_id) AS late_orders, (SELECT max(updated_at) FROM order_headers) AS new_mark
FROM order_headers WHERE updated_at > TIMESTAMP '2025-06-30 23:59:59' AND order_date <= DATE '2025-06-30'
GROUP BY 1
"""

PRICE_DEVIATION_FROM_LIST_SQL = f"""
SELECT l.product_id, p.selling_price, count(*) AS lines,
  count(*) FILTER (WHERE l.unit_price < p.selling_price) AS below_list,
  count(*) FILTER (WHERE l.unit_price > p.selling_price) AS above_list,
  avg(CAST(l.unit_price AS DOUBLE) / CAST(p.selling_price AS DOUBLE)) AS mean_ratio
FROM {_LINES} l JOIN products p ON p.product_id = l.product_id
WHERE p.selling_price > 0 AND l.unit_price IS NOT NULL GROUP BY 1, 2
"""

_CLOSE = "CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH AS TIMESTAMP)"
_VIEW = f"""SELECT {_YM} AS year_month, COALESCE(c.channel_id, 0) AS channel_id, count(*) AS orders,
  count(*) FILTER (lower(trim(status)) = 'completed') AS completed, {_sum("final_amount")} AS revenue"""
# At close: for every month an order was ever dated in, its newest version before that month's end.
MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH months AS (SELECT DISTINCT order_id, {_CLOSE} AS close FROM order_headers),
closed AS (
  SELECT h.*, m.close FROM months m JOIN order_headers h ON h.order_id = m.order_id AND h.updated_at < m.close
  QUALIFY row_number() OVER (PARTITION BY m.order_id, m.close ORDER BY h.updated_at DESC) = 1),
a AS ({_VIEW} FROM closed o LEFT JOIN channels c ON c.channel_id = o.channel WHERE {_CLOSE} = close GROUP BY 1, 2),
n AS ({_VIEW} FROM {_CUR} o LEFT JOIN channels c ON c.channel_id = o.channel GROUP BY 1, 2)
SELECT year_month, channel_id, COALESCE(a.orders, 0), COALESCE(n.orders, 0), COALESCE(a.completed, 0),
  COALESCE(n.completed, 0), COALESCE(a.revenue, 0), COALESCE(n.revenue, 0), COALESCE(n.revenue, 0) - COALESCE(a.revenue, 0)
FROM a FULL JOIN n USING (year_month, channel_id)
"""

CHANNEL_TARGET_ATTAINMENT_SQL = f"""
WITH a AS (SELECT {_YM} AS year_month, channel_id, count(*) AS orders, {_sum("final_amount")} AS revenue FROM {_RES} GROUP BY 1, 2),
t AS (SELECT CAST(year * 100 + m.nr AS INTEGER) AS year_month, COALESCE(c.channel_id, 0) AS channel_id,
        sum(target_orders) AS target_orders, sum(target_revenue) AS target_revenue
      FROM channel_targets t
      JOIN (SELECT i AS nr, lower(strftime(make_date(2024, CAST(i AS INTEGER), 1), '%B')) AS name FROM range(1, 13) r(i)) m
        ON m.name = lower(trim(t.month))
      LEFT JOIN channels c ON c.channel_id = t.channel GROUP BY 1, 2)
SELECT year_month, channel_id, COALESCE(orders, 0) AS orders, COALESCE(revenue, 0) AS revenue,
  target_orders, target_revenue, CAST(COALESCE(orders, 0) AS DOUBLE) / NULLIF(target_orders, 0),
  CAST(COALESCE(revenue, 0) AS DOUBLE) / CAST(NULLIF(target_revenue, 0) AS DOUBLE)
FROM a FULL JOIN t USING (year_month, channel_id)
"""
