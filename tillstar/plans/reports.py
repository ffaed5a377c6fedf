"""Sales report entry points over the staged lines of the whole span."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import dimensions, reports, staging
from tillstar.plans.common import CALENDAR_END, CALENDAR_START, DEFAULT_LOAD_TS, STAGED_LINES_SQL
from tillstar.sources.tables import Sources


def staged_frame(spark: SparkSession, source_dir: str) -> tuple[Sources, DataFrame]:
    s = Sources(spark, source_dir)
    return s, staging.sales_transactions(s.order_headers(), s.order_lines(), s.products(), s.channels(),
                                         load_ts=DEFAULT_LOAD_TS)


def daily_channel_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units, net amount, cost and profit per day and channel."""
    return reports.daily_channel_profit(staged_frame(spark, source_dir)[1])


def store_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, net sales and profit per day and store."""
    return reports.store_daily_sales(staged_frame(spark, source_dir)[1])


def employee_monthly_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees ranked by net sales within each month."""
    return reports.employee_monthly_ranking(staged_frame(spark, source_dir)[1])


def monthly_category_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount, cost, profit and margin per month and category."""
    s, staged = staged_frame(spark, source_dir)
    return reports.monthly_category_profit(staged, s.products())


def top_products_by_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most profitable products per month and category."""
    s, staged = staged_frame(spark, source_dir)
    return reports.top_products_by_profit(staged, s.products())


def discount_depth_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross sales, discounts and discount depth per month and channel."""
    return reports.discount_depth_by_channel(staged_frame(spark, source_dir)[1])


def negative_margin_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines sold below cost with the list price."""
    s, staged = staged_frame(spark, source_dir)
    return reports.negative_margin_lines(staged, s.products())


def returns_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold and returned per product."""
    return reports.returns_by_product(staged_frame(spark, source_dir)[1])


def product_sales_lifespan(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last sale, selling days and units per product."""
    s, staged = staged_frame(spark, source_dir)
    return reports.product_sales_lifespan(staged, s.products())


def calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per month, quarter, year and overall."""
    return reports.calendar_rollup(staged_frame(spark, source_dir)[1])


def category_channel_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales for every category and channel combination with subtotals."""
    s, staged = staged_frame(spark, source_dir)
    return reports.category_channel_cube(staged, s.products())


def product_channel_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per product, one column per channel."""
    return reports.product_channel_pivot(staged_frame(spark, source_dir)[1])


def _span(staged: DataFrame):
    row = staged.agg(F.min("order_date"), F.max("order_date")).collect()[0]
    return row[0], row[1]


def weekend_weekday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average daily net sales on weekend days and weekdays per year."""
    _, staged = staged_frame(spark, source_dir)
    start, end = _span(staged)
    cal = dimensions.date_dimension(spark, CALENDAR_START, CALENDAR_END)
    return reports.weekend_weekday_sales(staged, cal, start, end)


def dim_week_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per year and ISO week of the date dimension."""
    _, staged = staged_frame(spark, source_dir)
    return reports.dim_week_sales(staged, dimensions.date_dimension(spark, CALENDAR_START, CALENDAR_END))


def unknown_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, staged lines that fell back to unknown products or channels."""
    s = Sources(spark, source_dir)
    lines = staging.sales_lines(s.order_headers(), s.order_lines(), s.products(), s.channels())
    return reports.unknown_reference_report(lines)


# ---- reference SQL (DuckDB) --------------------------------------------------------------

_S = f"({STAGED_LINES_SQL})"
_CAT = ("COALESCE((SELECT lower(trim(p.category)) FROM products p WHERE p.product_id = s.product_id), "
        "'unknown')")
_YM = "CAST(year(order_date) * 100 + month(order_date) AS INTEGER)"


def _sum(col: str) -> str:
    return f"CAST(COALESCE(sum({col}), 0) AS DECIMAL(28,2))"


DAILY_CHANNEL_PROFIT_SQL = f"""
SELECT order_date, channel_id, count(*) AS lines, CAST(COALESCE(sum(qty), 0) AS BIGINT) AS units,
  {_sum("subtotal")} AS amount, {_sum("cost_at_sale")} AS cost, {_sum("profit_amount")} AS profit
FROM {_S} GROUP BY 1, 2
"""

STORE_DAILY_SALES_SQL = f"""
SELECT order_date, store_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
  {_sum("subtotal")} AS amount, {_sum("profit_amount")} AS profit
FROM {_S} WHERE store_id IS NOT NULL GROUP BY 1, 2
"""

EMPLOYEE_MONTHLY_RANKING_SQL = f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY year_month ORDER BY amount DESC) AS INTEGER) AS rank FROM (
  SELECT {_YM} AS year_month, employee_id, count(DISTINCT order_id) AS orders, {_sum("subtotal")} AS amount
  FROM {_S} WHERE employee_id IS NOT NULL GROUP BY 1, 2)
"""

MONTHLY_CATEGORY_PROFIT_SQL = f"""
SELECT *, CASE WHEN amount = 0 THEN NULL ELSE CAST(profit AS DOUBLE) / CAST(amount AS DOUBLE) END AS margin
FROM (SELECT {_YM} AS year_month, {_CAT} AS category, {_sum("subtotal")} AS amount,
        {_sum("cost_at_sale")} AS cost, {_sum("profit_amount")} AS profit
      FROM {_S} s GROUP BY 1, 2)
"""

TOP_PRODUCTS_BY_PROFIT_SQL = f"""
SELECT year_month, category, rank, product_id, profit FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year_month, category ORDER BY profit DESC, product_id) AS INTEGER)
    AS rank
  FROM (SELECT {_YM} AS year_month, {_CAT} AS category, product_id, {_sum("profit_amount")} AS profit
        FROM {_S} s WHERE product_id <> '0' GROUP BY 1, 2, 3))
WHERE rank <= 5
"""

DISCOUNT_DEPTH_BY_CHANNEL_SQL = f"""
SELECT *, CASE WHEN gross = 0 THEN NULL ELSE CAST(discounts AS DOUBLE) / CAST(gross AS DOUBLE) END AS depth
FROM (SELECT {_YM} AS year_month, channel_id, {_sum("qty * unit_price")} AS gross,
        {_sum("discount_amount")} AS discounts, count(*) FILTER (WHERE discount_amount > 0) AS discounted_lines
      FROM {_S} WHERE qty IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1, 2)
"""

NEGATIVE_MARGIN_LINES_SQL = f"""
SELECT s.order_id, s.order_item_id, s.order_date, s.channel_id, s.product_id, s.qty, s.unit_price,
  s.profit_amount, p.selling_price AS list_price
FROM {_S} s LEFT JOIN products p ON p.product_id = s.product_id WHERE s.profit_amount < 0
"""

RETURNS_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS lines,
  CAST(COALESCE(sum(qty) FILTER (WHERE qty > 0), 0) AS BIGINT) AS units_sold,
  CAST(COALESCE(sum(-qty) FILTER (WHERE qty < 0), 0) AS BIGINT) AS units_returned,
  count(*) FILTER (WHERE lower(trim(status)) = 'returned') AS returned_order_lines,
  CAST(count(*) FILTER (WHERE lower(trim(status)) = 'returned') AS DOUBLE) / count(*) AS return_share
FROM {_S} GROUP BY 1
"""

PRODUCT_SALES_LIFESPAN_SQL = f"""
SELECT product_id, min(order_date) AS first_sale, max(order_date) AS last_sale,
  count(DISTINCT order_date) AS selling_days, CAST(COALESCE(sum(qty), 0) AS BIGINT) AS units,
  CAST(max(CASE WHEN product_known THEN 1 ELSE 0 END) AS INTEGER) AS in_catalogue
FROM {_S} WHERE product_id <> '0' GROUP BY 1
"""

CALENDAR_ROLLUP_SQL = f"""
SELECT CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
    AS level,
  CAST(y AS INTEGER) AS year, CAST(q AS INTEGER) AS quarter, CAST(m AS INTEGER) AS month, count(*) AS lines,
  {_sum("subtotal")} AS amount, {_sum("profit_amount")} AS profit
FROM (SELECT year(order_date) AS y, quarter(order_date) AS q, month(order_date) AS m, * FROM {_S})
GROUP BY ROLLUP (y, q, m)
"""

CATEGORY_CHANNEL_CUBE_SQL = f"""
SELECT CASE grouping(category, channel_id) WHEN 0 THEN 'both' WHEN 1 THEN 'category' WHEN 2 THEN 'channel'
    ELSE 'all' END AS grouping,
  category, channel_id, count(*) AS lines, {_sum("subtotal")} AS amount
FROM (SELECT {_CAT} AS category, s.* FROM {_S} s) GROUP BY CUBE (category, channel_id)
"""

PRODUCT_CHANNEL_PIVOT_SQL = "SELECT product_id, " + ", ".join(
    f"CAST(COALESCE(sum(subtotal) FILTER (WHERE channel_id = {c}), 0) AS DECIMAL(28,2)) AS ch_{c}"
    for c in range(7)) + f", {_sum('subtotal')} AS total FROM {_S} GROUP BY 1"

WEEKEND_WEEKDAY_SALES_SQL = f"""
WITH s AS (SELECT * FROM {_S}),
days AS (SELECT CAST(d AS DATE) AS full_date FROM generate_series(
           (SELECT min(order_date) FROM s), (SELECT max(order_date) FROM s), INTERVAL 1 DAY) t(d)),
daily AS (SELECT order_date, sum(subtotal) AS amount FROM s GROUP BY 1)
SELECT CAST(year(full_date) AS INTEGER) AS year,
  CASE WHEN dayofweek(full_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  count(*) AS days, {_sum("amount")} AS amount, CAST({_sum("amount")} AS DOUBLE) / count(*) AS avg_daily
FROM days LEFT JOIN daily ON daily.order_date = days.full_date GROUP BY 1, 2
"""

DIM_WEEK_SALES_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(weekofyear(order_date) AS INTEGER) AS week_of_year,
  count(DISTINCT order_date) AS days, {_sum("subtotal")} AS amount
FROM {_S} GROUP BY 1, 2
"""

UNKNOWN_REFERENCE_REPORT_SQL = f"""
SELECT order_date, count(*) AS lines,
  count(*) FILTER (WHERE source_product_id IS NOT NULL AND NOT product_known) AS unknown_product_lines,
  count(*) FILTER (WHERE source_product_id IS NULL) AS null_product_lines,
  count(DISTINCT order_id) FILTER (WHERE channel_id = 0) AS unknown_channel_orders,
  count(*) FILTER (WHERE cost_at_sale = 0) AS zero_cost_lines
FROM {_S} GROUP BY 1
"""
