"""Staging entry points: staged sales lines, channel performance, channel costs.

Each ``*(spark, source_dir)`` function reads the extract in ``source_dir`` and
returns the transform over the whole span with a fixed audit timestamp; the
``load_*`` jobs in ``tillstar.plans.warehouse`` store the same frames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import staging
from tillstar.operators.joins import likely_among
from tillstar.operators.orders import current_lines
from tillstar.plans.common import (
    CURRENT_ORDERS_SQL,
    DEFAULT_LOAD_TS,
    DISTINCT_LINES_SQL,
    RESOLVED_ORDERS_SQL,
    STAGED_COLUMNS,
    STAGED_LINES_SQL,
    staged_lines_sql,
)
from tillstar.sources.tables import Sources


def stg_sales_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sales lines with net amount, cost at sale and profit, whole span."""
    s = Sources(spark, source_dir)
    return staging.sales_transactions(s.order_headers(), s.order_lines(), s.products(), s.channels(),
                                      load_ts=DEFAULT_LOAD_TS)


LINE_COLUMNS = ("order_date", "order_id", "order_item_id", "channel_id", "product_id", "qty", "unit_price",
                "discount_amount", "subtotal", "cost_at_sale", "profit_amount", "status")
FEED_FROM = dt.datetime(2025, 6, 30, 23, 59, 59)
FEED_TO = dt.datetime(2025, 7, 31, 23, 59, 59)


def lines_to_compare(s: Sources, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """The order lines that can be staged differently at the two times, and few others; some come twice.

    These are the lines of orders with a header version written in between, and all
    lines with later versions. Others are dropped before any shuffle.
    """
    first, last = sorted((since, until))
    orders = s.order_headers().where((F.col("updated_at") > F.lit(first)) & (F.col("updated_at") <= F.lit(last))).select("order_id")
    lines, changes = s.order_lines(), s.order_line_changes()
    return likely_among(lines, orders, "order_id", orders.count()).unionByName(
        likely_among(lines, changes, "item_id", changes.count()))


def _staged_at(s: Sources, time: dt.datetime | None, lines: DataFrame | None = None) -> DataFrame:
    """Staged lines from the headers and line versions written up to ``time`` (None: all).

    ``lines`` stand in for all order lines.
    """
    headers, changes = s.order_headers(), s.order_line_changes()
    if time is not None:
        headers, changes = (df.where(F.col("updated_at") <= F.lit(time)) for df in (headers, changes))
    return staging.sales_transactions(headers, current_lines(s.order_lines() if lines is None else lines, changes), s.products(), s.channels(),
                                      load_ts=DEFAULT_LOAD_TS).select(*LINE_COLUMNS)


def staged_current_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sales lines after all corrections and retractions of order lines."""
    return _staged_at(Sources(spark, source_dir), None)


def sales_change_feed(spark: SparkSession, source_dir: str, since: dt.datetime = FEED_FROM,
                      until: dt.datetime = FEED_TO) -> DataFrame:
    """Staged lines added, changed or removed between two times, for consumers that keep a copy."""
    s = Sources(spark, source_dir)
    lines = lines_to_compare(s, since, until)
    changes = staging.changed_rows(_staged_at(s, since, lines), _staged_at(s, until, lines), ("order_id", "order_item_id"))
    return changes.select("change", *LINE_COLUMNS)


def stg_channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and header revenue per business day and channel, whole span."""
    s = Sources(spark, source_dir)
    return staging.channel_performance(s.order_headers(), s.channels(), load_ts=DEFAULT_LOAD_TS)


def channel_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily channel cost model: commission, acquisition and fixed-cost share."""
    s = Sources(spark, source_dir)
    return staging.channel_costs(s.order_headers(), s.order_lines(), s.channels())


STG_SALES_TRANSACTIONS_SQL = f"SELECT {STAGED_COLUMNS} FROM ({STAGED_LINES_SQL})"

_LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)


def _staged_at_sql(time: str) -> str:
    lines = f"""
SELECT * FROM (
  SELECT * FROM (SELECT *, 0 AS is_deleted, TIMESTAMP '0001-01-01' AS updated_at FROM order_lines
                 UNION ALL SELECT * FROM order_line_changes WHERE updated_at <= {time})
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) = 1) WHERE is_deleted = 0
"""
    orders = CURRENT_ORDERS_SQL.replace("FROM order_headers", f"FROM order_headers WHERE updated_at <= {time}")
    return f"SELECT {_LINE_COLUMNS_SQL} FROM ({staged_lines_sql(orders, lines)})"


STAGED_CURRENT_LINES_SQL = _staged_at_sql("TIMESTAMP '9999-01-01'")

_BEFORE, _AFTER = (_staged_at_sql(f"TIMESTAMP '{time}'") for time in (FEED_FROM, FEED_TO))
SALES_CHANGE_FEED_SQL = f"""
WITH old AS ({_BEFORE}), new AS ({_AFTER}),
gone AS (SELECT * FROM old EXCEPT SELECT * FROM new), come AS (SELECT * FROM new EXCEPT SELECT * FROM old)
SELECT CASE WHEN o.order_id IS NULL THEN 'added' ELSE 'changed' END AS change, c.*
FROM come c LEFT JOIN gone o ON o.order_id = c.order_id AND o.order_item_id = c.order_item_id
UNION ALL
SELECT 'removed', o.* FROM gone o ANTI JOIN come c ON o.order_id = c.order_id AND o.order_item_id = c.order_item_id
"""

STG_CHANNEL_PERFORMANCE_SQL = f"""
SELECT g.order_date AS run_date, g.channel_id, g.order_date,
  COALESCE(c.channel_name, 'UNKNOWN') AS channel_name, COALESCE(c.type, 'UNKNOWN') AS channel_type,
  CAST(COALESCE(c.commission_rate, 0) AS DECIMAL(6,4)) AS commission_rate,
  CAST(COALESCE(c.monthly_fixed_cost, 0) AS DECIMAL(18,2)) AS monthly_fixed_cost,
  CAST(COALESCE(c.avg_acquisition_cost, 0) AS DECIMAL(18,2)) AS customer_acquisition_cost,
  CAST(g.order_count AS INTEGER) AS order_count, CAST(g.revenue AS DECIMAL(18,2)) AS revenue,
  TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM (SELECT order_date, channel_id, count(DISTINCT order_id) AS order_count,
             COALESCE(sum(final_amount), 0) AS revenue
      FROM ({RESOLVED_ORDERS_SQL}) GROUP BY 1, 2) g
LEFT JOIN channels c ON c.channel_id = g.channel_id
"""

# Cost parts in integer cents, rounded half away from zero, so the reference
# never relies on floating-point division.
CHANNEL_COSTS_SQL = f"""
WITH g AS (
  SELECT o.order_date, o.channel_id, count(DISTINCT o.order_id) AS order_count,
         sum(n.lines) AS items, sum(o.final_amount) AS gross_revenue
  FROM ({RESOLVED_ORDERS_SQL}) o
  LEFT JOIN (SELECT order_id, count(*) AS lines FROM ({DISTINCT_LINES_SQL}) GROUP BY 1) n
    ON n.order_id = o.order_id
  GROUP BY 1, 2),
p AS (
  SELECT g.*, c.avg_acquisition_cost AS cac,
    round(g.gross_revenue * COALESCE(c.commission_rate, 0), 2) AS commission_cost,
    round(g.order_count * c.avg_acquisition_cost, 2) AS cac_cost,
    CAST(COALESCE(c.monthly_fixed_cost, 0) * 100 AS HUGEINT) AS fixed_cents,
    CAST(day(last_day(g.order_date)) AS HUGEINT) AS mdays
  FROM g LEFT JOIN channels c ON c.channel_id = g.channel_id),
q AS (
  SELECT *, CAST(((fixed_cents * 2 + mdays) // (2 * mdays)) AS DECIMAL(38,0)) / 100 AS fixed_cost_alloc FROM p)
SELECT order_date, channel_id, CAST(order_count AS INTEGER) AS order_count, CAST(items AS BIGINT) AS items,
  CAST(gross_revenue AS DECIMAL(18,2)) AS gross_revenue,
  CAST(commission_cost AS DECIMAL(18,2)) AS commission_cost,
  CAST(cac_cost AS DECIMAL(18,2)) AS cac_cost,
  CAST(fixed_cost_alloc AS DECIMAL(18,2)) AS fixed_cost_alloc,
  CAST(commission_cost + cac_cost + fixed_cost_alloc AS DECIMAL(18,2)) AS total_cost,
  CAST(gross_revenue - (commission_cost + cac_cost + fixed_cost_alloc) AS DECIMAL(18,2)) AS net_revenue
FROM q
"""

__all__ = [
    "CHANNEL_COSTS_SQL", "CURRENT_ORDERS_SQL", "STG_CHANNEL_PERFORMANCE_SQL", "STG_SALES_TRANSACTIONS_SQL",
    "channel_costs", "stg_channel_performance", "stg_sales_transactions",
]
