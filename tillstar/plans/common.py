"""Defaults shared by the job entry points."""

from __future__ import annotations

import datetime as dt

# Audit timestamp used by the entry points, so that reruns give identical rows.
DEFAULT_LOAD_TS = dt.datetime(2026, 1, 1, 0, 0, 0)

# Calendar covered by the date dimension when no range is given.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)

# Business day used by the single-day entry points.
DEFAULT_DAY = dt.date(2025, 11, 28)

# Reference SQL fragments (DuckDB dialect) shared by several queries: the
# current version of every order and the distinct order lines.
CURRENT_ORDERS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS _rn
  FROM order_headers) WHERE _rn = 1
"""

DISTINCT_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

def resolved_orders_sql(orders: str) -> str:
    """``orders`` (one row per order) with the channel each one counts in."""
    return f"""
SELECT o.*, COALESCE(c.channel_id, 0) AS channel_id
FROM ({orders}) o LEFT JOIN channels c ON c.channel_id = o.channel
"""


def staged_lines_sql(orders: str = CURRENT_ORDERS_SQL, lines: str = DISTINCT_LINES_SQL) -> str:
    """Staged sales lines of the given orders and lines, with a fixed audit timestamp."""
    return f"""
SELECT o.order_date AS run_date, o.order_date, o.order_id, l.item_id AS order_item_id,
  o.customer_id, o.store_id, o.employee_id, o.channel_id,
  COALESCE(l.product_id, '0') AS product_id, l.quantity AS qty, l.unit_price,
  CAST(COALESCE(l.discount, 0) AS DECIMAL(18,2)) AS discount_amount,
  CAST(l.quantity * l.unit_price - COALESCE(l.discount, 0) AS DECIMAL(18,2)) AS subtotal,
  CAST(l.quantity * COALESCE(p.cost_price, 0) AS DECIMAL(18,2)) AS cost_at_sale,
  CAST(l.quantity * l.unit_price - COALESCE(l.discount, 0) - l.quantity * COALESCE(p.cost_price, 0)
       AS DECIMAL(18,2)) AS profit_amount,
  o.status, o.payment_method,
  TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at,
  l.product_id AS source_product_id, p.product_id IS NOT NULL AS product_known
FROM ({resolved_orders_sql(orders)}) o
JOIN ({lines}) l ON l.order_id = o.order_id
LEFT JOIN products p ON p.product_id = l.product_id
"""


RESOLVED_ORDERS_SQL = resolved_orders_sql(CURRENT_ORDERS_SQL)

# Over the whole span.
STAGED_LINES_SQL = staged_lines_sql()

STAGED_COLUMNS = ("run_date, order_date, order_id, order_item_id, customer_id, store_id, employee_id, "
                  "channel_id, product_id, qty, unit_price, discount_amount, subtotal, cost_at_sale, "
                  "profit_amount, status, payment_method, created_at, updated_at")
