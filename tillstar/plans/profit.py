"""Profit report entry points over the whole span."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import profit
from tillstar.operators.orders import current_orders
from tillstar.plans.common import CURRENT_ORDERS_SQL, STAGED_LINES_SQL
from tillstar.plans.reports import staged_frame
from tillstar.sources.tables import Sources

BEFORE = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
AFTER = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def channel_profit_and_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly profit and loss per channel, at the terms valid on each day."""
    s = Sources(spark, source_dir)
    orders = current_orders(s.order_headers(), columns=["channel", "final_amount"])
    return profit.channel_profit_and_loss(orders, s.order_lines(), s.products(), s.channel_snapshots())


def charged_line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """What customers were charged for each line, vouchers and other differences included."""
    s, staged = staged_frame(spark, source_dir)
    return profit.charged_lines(staged, current_orders(s.order_headers(), columns=["final_amount"]))


def profit_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """What moved each category's profit from 2024 to 2025."""
    s, staged = staged_frame(spark, source_dir)
    return profit.profit_bridge(staged, s.products(), BEFORE, AFTER)


# ---- reference SQL (DuckDB) --------------------------------------------------------------

CHANNEL_PROFIT_AND_LOSS_SQL = f"""
WITH snaps AS (SELECT DISTINCT * FROM channel_snapshots),
goods AS (SELECT order_id, sum(cost_at_sale) AS goods FROM ({STAGED_LINES_SQL}) GROUP BY 1),
daily AS (
  SELECT o.order_date AS day, CASE WHEN o.channel IN (SELECT channel_id FROM snaps) THEN o.channel ELSE 0 END AS ch,
    count(*) AS orders, COALESCE(sum(o.final_amount), 0) AS revenue, COALESCE(sum(g.goods), 0) AS goods
  FROM ({CURRENT_ORDERS_SQL}) o LEFT JOIN goods g ON g.order_id = o.order_id GROUP BY 1, 2),
sold AS (
  SELECT d.*, round(revenue * COALESCE(s.commission_rate, 0), 2) AS commission,
    round(orders * s.avg_acquisition_cost, 2) AS acquisition, 0 AS fixed_cost
  FROM daily d ASOF LEFT JOIN snaps s ON s.channel_id = d.ch AND d.day >= s.snapshot_date),
fixed AS (
  SELECT snapshot_date AS day, channel_id AS ch, 0 AS orders, 0 AS revenue, 0 AS goods, 0 AS commission,
    0 AS acquisition,
    CAST((CAST(COALESCE(monthly_fixed_cost, 0) * 200 AS HUGEINT) + day(last_day(snapshot_date)))
         // (2 * day(last_day(snapshot_date))) AS DECIMAL(28,0)) / 100 AS fixed_cost
  FROM snaps),
months AS (
  SELECT CAST(year(day) * 100 + month(day) AS INTEGER) AS year_month, ch AS channel_id,
    CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
    CAST(sum(goods) AS DECIMAL(28,2)) AS goods_cost, CAST(sum(commission) AS DECIMAL(28,2)) AS commission,
    CASE WHEN count(*) = count(acquisition) THEN CAST(sum(acquisition) AS DECIMAL(28,2)) END AS acquisition,
    CAST(sum(CAST(fixed_cost AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS fixed_cost
  FROM (SELECT * FROM sold UNION ALL SELECT * FROM fixed) GROUP BY 1, 2)
SELECT *, CAST(revenue - goods_cost - commission - acquisition - fixed_cost AS DECIMAL(28,2)) AS profit FROM months
"""

CHARGED_LINE_REVENUE_SQL = f"""
WITH l AS (
  SELECT s.*, CAST(COALESCE(s.subtotal, 0) * 100 AS HUGEINT) AS c, CAST(o.final_amount * 100 AS HUGEINT) AS charge
  FROM ({STAGED_LINES_SQL}) s JOIN ({CURRENT_ORDERS_SQL}) o ON o.order_id = s.order_id),
t AS (
  SELECT order_id, any_value(charge) - sum(c) AS gap, sum(abs(c)) AS sizes, count(*) AS n FROM l GROUP BY 1),
w AS (
  SELECT l.*, CAST(t.gap AS HUGEINT) AS gap, CAST(CASE WHEN sizes = 0 THEN n ELSE sizes END AS HUGEINT) AS whole,
    CAST(abs(gap) * CASE WHEN sizes = 0 THEN 1 ELSE abs(c) END AS HUGEINT) AS part
  FROM l JOIN t ON t.order_id = l.order_id),
r AS (
  SELECT *, abs(gap) - sum(part // whole) OVER (PARTITION BY order_id) AS left_over,
    row_number() OVER (PARTITION BY order_id ORDER BY part % whole DESC, order_item_id) AS place FROM w),
a AS (
  SELECT *, CAST(CAST(c + sign(gap) * (part // whole + CASE WHEN place <= left_over THEN 1 ELSE 0 END)
                      AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS charged_amount FROM r)
SELECT order_date, order_id, order_item_id, channel_id, product_id, subtotal, charged_amount,
  CAST(charged_amount - cost_at_sale AS DECIMAL(18,2)) AS charged_profit
FROM a
"""

PROFIT_BRIDGE_SQL = f"""
WITH s AS (
  SELECT *, year(order_date) = 2025 AS later FROM ({STAGED_LINES_SQL})
  WHERE profit_amount IS NOT NULL AND year(order_date) IN (2024, 2025)),
p AS (
  SELECT COALESCE((SELECT lower(trim(p.category)) FROM products p WHERE p.product_id = s.product_id), 'unknown')
      AS category, product_id,
    {", ".join(f"CAST(COALESCE(sum({value}) FILTER ({'' if i == 2 else 'NOT '}later), 0) AS DECIMAL(28,2)) AS {name}{i}"
               for name, value in (("q", "qty"), ("g", "qty * unit_price"), ("d", "discount_amount"),
                                   ("p", "profit_amount")) for i in (1, 2))}
  FROM s GROUP BY 1, 2),
e AS (SELECT *, q1 > 0 AND q2 > 0 AS both_periods, CAST(q2 AS DOUBLE) / CASE WHEN q1 > 0 THEN q1 END AS growth FROM p)
SELECT category, CAST(sum(p1) AS DECIMAL(28,2)) AS profit_before, CAST(sum(p2) AS DECIMAL(28,2)) AS profit_after,
  round(COALESCE(sum(growth * p1 - p1) FILTER (both_periods), 0), 2) AS volume_effect,
  round(COALESCE(sum(g2 - growth * g1) FILTER (both_periods), 0), 2) AS price_effect,
  round(COALESCE(sum(growth * d1 - d2) FILTER (both_periods), 0), 2) AS discount_effect,
  CAST(COALESCE(sum(p2 - p1) FILTER (NOT both_periods), 0) AS DOUBLE) AS assortment_effect
FROM e GROUP BY 1
"""
