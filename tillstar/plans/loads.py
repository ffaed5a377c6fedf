"""Entry points for the dimensions, the fact and the stored warehouse loads.

Functions that store tables build a fresh warehouse folder under the shared
checkpoint location (``spark.checkpoint.dir``), run the load there and return
what was stored, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.keys import ZERO_UUID
from tillstar.operators import dimensions, facts, staging
from tillstar.operators.joins import bounded_broadcast
from tillstar.plans.common import CURRENT_ORDERS_SQL, DEFAULT_DAY, DEFAULT_LOAD_TS
from tillstar.plans.retention import erase_expired_customers, load_current_orders
from tillstar.plans.warehouse import (
    Warehouse,
    control_totals,
    day_range,
    facts_with_dimensions,
    load_range,
    load_staging,
    merge_day,
)
from tillstar.session import scratch_root
from tillstar.sources.tables import Sources

MERGE_DAY = dt.date(2024, 1, 1)
BACKFILL_START = dt.date(2024, 1, 1)
BACKFILL_END = dt.date(2024, 3, 31)


def _span(df: DataFrame, column: str) -> tuple[dt.date, dt.date]:
    row = df.agg(F.min(column), F.max(column)).collect()[0]
    return row[0], row[1]


# ---- dimensions ----------------------------------------------------------------------

def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension with keys that depend only on the product id."""
    return dimensions.product_dimension(Sources(spark, source_dir).products())


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar over the years the order headers cover."""
    start, end = _span(Sources(spark, source_dir).order_headers(), "order_date")
    return dimensions.date_dimension(spark, dt.date(start.year, 1, 1), dt.date(end.year, 12, 31))


def day_headers(s: Sources, day: dt.date) -> DataFrame:
    """The header versions of the orders dated ``day``, checkpointed for the day's several folds."""
    from tillstar.operators.orders import in_range, order_versions
    from tillstar.session import checkpoint_dir
    checkpoint_dir(s.spark)
    return order_versions(s.order_headers(), in_range(day, day))


def merged_channel_dimension(s: Sources, day: dt.date, headers: DataFrame | None = None) -> DataFrame:
    """The stored channel versions merged with the channels that sold on ``day``."""
    headers = s.order_headers() if headers is None else headers
    perf = staging.channel_performance(headers, s.channels(), day, day)
    incoming = dimensions.channel_days_from_performance(perf).drop("day")
    stored = schemas.conform(s.channel_versions(), schemas.DIM_CHANNEL)
    return dimensions.scd2_merge(stored, incoming, day)


def dim_channel_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One day's merge of the selling channels into the stored type 2 dimension."""
    return merged_channel_dimension(Sources(spark, source_dir), MERGE_DAY)


def dim_channel_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history from the daily channel snapshots over their whole span."""
    s = Sources(spark, source_dir)
    snaps = s.channel_snapshots()
    start, end = _span(snaps, "snapshot_date")
    stored = schemas.conform(s.channel_versions(), schemas.DIM_CHANNEL)
    return dimensions.scd2_history(stored, dimensions.channel_days_from_snapshots(snaps), start, end)


def dim_channel_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken type 2 history in the channel dimension built from the snapshots."""
    return dimensions.scd2_violations(dim_channel_history(spark, source_dir))


# ---- facts ---------------------------------------------------------------------------

def day_fact(s: Sources, day: dt.date, dim_channel: DataFrame,
             headers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Staged lines of ``day`` and their fact rows against ``dim_channel``."""
    headers = s.order_headers() if headers is None else headers
    staged = staging.sales_transactions(headers, s.order_lines(), s.products(), s.channels(),
                                        day, day, DEFAULT_LOAD_TS)
    dim_product = dimensions.product_dimension(s.products())
    return staged, facts.sales_fact(staged, dim_channel, dim_product)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One day of the sales fact against the dimensions as loaded for that day."""
    s = Sources(spark, source_dir)
    headers = day_headers(s, DEFAULT_DAY)
    _, fact = day_fact(s, DEFAULT_DAY, merged_channel_dimension(s, DEFAULT_DAY, headers), headers)
    return fact


def fact_distinct_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct channel, order, product and order line ids of one day's fact input."""
    s = Sources(spark, source_dir)
    staged = staging.sales_transactions(s.order_headers(), s.order_lines(), s.products(), s.channels(),
                                        DEFAULT_DAY, DEFAULT_DAY, DEFAULT_LOAD_TS)
    return facts.distinct_ids(staged)


# ---- stored loads --------------------------------------------------------------------

def daily_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole daily load for one day; return its facts joined to the dimensions."""
    wh = Warehouse(spark, scratch_root(spark, "warehouse"))
    load_range(spark, source_dir, wh.root, DEFAULT_DAY, DEFAULT_DAY, load_ts=DEFAULT_LOAD_TS, reload=True)
    joined = facts_with_dimensions(wh, DEFAULT_DAY, DEFAULT_DAY)
    cal = wh.dim_date().select(F.col("date_key").alias("_dk"), "year", "week_of_year")
    out = joined.join(bounded_broadcast(cal, estimate=True), joined["date_key"] == F.col("_dk"), "left")
    return out.select("order_id", "order_item_id", "channel_id", "channel_from_date", "product_id",
                      "year", "week_of_year", "amount", "profit_amount")


def backfilled(spark: SparkSession, source_dir: str, start: dt.date = BACKFILL_START,
               end: dt.date = BACKFILL_END) -> Warehouse:
    wh = Warehouse(spark, scratch_root(spark, "warehouse"))
    load_range(spark, source_dir, wh.root, start, end, load_ts=DEFAULT_LOAD_TS)
    return wh


def backfill_rows(wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    return facts_with_dimensions(wh, start, end).select(
        "order_date", "order_id", "order_item_id", "channel_id", "channel_from_date", "product_id", "amount")


def backfill_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a range of days in one pass; return the stored fact rows with their ids."""
    wh = backfilled(spark, source_dir)
    return backfill_rows(wh, BACKFILL_START, BACKFILL_END)


def load_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of a backfill: staged and fact row counts and amounts, and whether they agree.

    The load itself publishes nothing when a day differs; this is its record.
    """
    return control_totals(backfilled(spark, source_dir), day_range(BACKFILL_START, BACKFILL_END))


def fact_totals_by_version(wh: Warehouse) -> DataFrame:
    """Fact rows and their amount per published version and day; ``is_current`` marks the newest version."""
    numbers = wh.store.published()
    if not numbers:
        raise ValueError(f"{wh.root} has no published version")
    parts = [wh.at(n).fact_sales().groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
        .select(F.lit(n).alias("version"), "order_date", "lines", "amount", F.lit(int(n == numbers[-1])).alias("is_current"))
        for n in numbers]
    return reduce(DataFrame.union, parts)


def revenue_by_channel_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales of a backfill attributed to the channel version valid on each sale's day."""
    wh = backfilled(spark, source_dir)
    fact = wh.fact_sales(day_range(BACKFILL_START, BACKFILL_END))
    per_key = fact.groupBy("channel_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    dim, _ = wh.dim_channel()
    return (per_key.join(dim.select("channel_key", "channel_id", "from_date", "to_date"), "channel_key")
            .select("channel_id", "from_date", "to_date", "lines", "amount"))


RETENTION_CUTOFF = dt.date(2024, 12, 31)


def customer_retention_erasure(spark: SparkSession, source_dir: str, cutoff: dt.date = RETENTION_CUTOFF) -> DataFrame:
    """Staged sales of the whole span after the ids of customers inactive since ``cutoff`` were erased."""
    sources = Sources(spark, source_dir)
    wh = Warehouse(spark, scratch_root(spark, "warehouse"))
    start, end = _span(sources.order_headers(), "order_date")
    with wh.draft() as draft:
        load_staging(sources, draft, day_range(start, end), DEFAULT_LOAD_TS)
        load_current_orders(sources, draft)
    erase_expired_customers(spark, source_dir, wh.root, cutoff)
    return wh.sales_transactions().select("order_date", "order_id", "order_item_id", "customer_id", "channel_id",
                                          "product_id", "subtotal")


# ---- reference SQL (DuckDB) ------------------------------------------------------------

def _uuid_sql(namespace: str, *exprs: str) -> str:
    """The surrogate key rule in SQL: MD5 of the namespace and the parts, as UUID text."""
    parts = ", ".join([f"'{namespace}'"] + [f"COALESCE(CAST({e} AS VARCHAR), chr(0))" for e in exprs])
    h = f"md5(concat_ws(chr(31), {parts}))"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


_TRACKED = ("channel_name", "channel_type", "commission_rate", "monthly_fixed_cost",
            "customer_acquisition_cost")
_DIM_COLS = ("channel_key, channel_id, channel_name, channel_type, commission_rate, monthly_fixed_cost, "
             "customer_acquisition_cost, is_active, is_digital, from_date, to_date")


def _same_sql(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in _TRACKED)


def history_sql(daily_sql: str, start: str, end: str) -> str:
    """Type 2 history over ``start``..``end`` (SQL date expressions) from daily channel rows.

    ``daily_sql`` yields (day, channel_id, tracked columns); the stored
    versions are ``channel_versions``.
    """
    changed = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in _TRACKED)
    return f"""
WITH d AS (SELECT * FROM ({daily_sql}) WHERE day BETWEEN {start} AND {end}),
m AS (SELECT d.*, CASE WHEN lag(day) OVER w IS NULL OR day - lag(day) OVER w <> 1 OR {changed}
                  THEN 1 ELSE 0 END AS st
      FROM d WINDOW w AS (PARTITION BY channel_id ORDER BY day)),
r AS (SELECT *, sum(st) OVER (PARTITION BY channel_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS run FROM m),
runs AS (SELECT channel_id, run, min(day) AS from_date, max(day) AS last_day,
           {", ".join(f"any_value({c}) AS {c}" for c in _TRACKED)}
         FROM r GROUP BY channel_id, run),
open_s AS (SELECT * FROM channel_versions WHERE to_date IS NULL),
cont AS (SELECT runs.channel_id, o.channel_key, o.from_date AS old_from
         FROM runs JOIN open_s o ON o.channel_id = runs.channel_id AND runs.from_date = {start}
           AND {_same_sql("runs", "o")} AND o.is_active = 1 AND o.is_digital = 1)
SELECT COALESCE(cont.channel_key, {_uuid_sql("channel", "runs.channel_id", "runs.from_date")}) AS channel_key,
  runs.channel_id, {", ".join(f"runs.{c}" for c in _TRACKED)}, 1 AS is_active, 1 AS is_digital,
  COALESCE(cont.old_from, runs.from_date) AS from_date,
  CASE WHEN runs.last_day >= {end} THEN NULL ELSE runs.last_day END AS to_date
FROM runs LEFT JOIN cont ON cont.channel_id = runs.channel_id AND runs.from_date = {start}
UNION ALL
SELECT channel_key, channel_id, {", ".join(_TRACKED)}, is_active, is_digital, from_date,
  CAST({start} - 1 AS DATE) AS to_date
FROM open_s WHERE channel_key NOT IN (SELECT channel_key FROM cont)
UNION ALL
SELECT {_DIM_COLS} FROM channel_versions WHERE to_date IS NOT NULL
"""


_SNAPSHOT_DAYS_SQL = """
SELECT DISTINCT snapshot_date AS day, channel_id, channel_name, type AS channel_type, commission_rate,
  monthly_fixed_cost, avg_acquisition_cost AS customer_acquisition_cost FROM channel_snapshots
"""


def _perf_days_sql() -> str:
    from tillstar.plans.staging import STG_CHANNEL_PERFORMANCE_SQL
    return (f"SELECT order_date AS day, channel_id, {', '.join(_TRACKED)} "
            f"FROM ({STG_CHANNEL_PERFORMANCE_SQL})")


DIM_CHANNEL_HISTORY_SQL = history_sql(
    _SNAPSHOT_DAYS_SQL, "(SELECT min(snapshot_date) FROM channel_snapshots)",
    "(SELECT max(snapshot_date) FROM channel_snapshots)")

DIM_CHANNEL_MERGE_SQL = history_sql(_perf_days_sql(), "DATE '2024-01-01'", "DATE '2024-01-01'")

DIM_PRODUCT_SQL = f"""
SELECT {_uuid_sql("product", "product_id")} AS product_key, product_id, name AS product_name, category, brand,
  cost_price, selling_price, CAST(NULL AS INTEGER) AS is_new, CAST(NULL AS DATE) AS update_date
FROM products
"""


def _staged_day_sql(day: str) -> str:
    from tillstar.plans.common import STAGED_LINES_SQL
    return f"SELECT * FROM ({STAGED_LINES_SQL}) WHERE order_date = {day}"


def _fact_keys_sql(day: str) -> str:
    """Staged lines of ``day`` with the channel key of the merged dimension and the product key."""
    merged = history_sql(_perf_days_sql(), day, day)
    return f"""
WITH dim AS ({merged}),
open_v AS (SELECT channel_id, channel_key FROM dim WHERE to_date IS NULL),
s AS ({_staged_day_sql(day)})
SELECT s.*, COALESCE(o.channel_key, (SELECT channel_key FROM open_v WHERE channel_id = 0),
                     '{ZERO_UUID}') AS channel_key,
  CASE WHEN s.product_known THEN {_uuid_sql("product", "s.product_id")} ELSE '{ZERO_UUID}' END AS product_key
FROM s LEFT JOIN open_v o ON o.channel_id = s.channel_id
"""


FACT_SALES_SQL = f"""
SELECT order_date, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key, channel_key, product_key,
  order_id, order_item_id, qty, unit_price, discount_amount AS discount, subtotal AS amount,
  cost_at_sale AS cost_amount, profit_amount
FROM ({_fact_keys_sql("DATE '2025-11-28'")})
"""

DAILY_WAREHOUSE_LOAD_SQL = f"""
WITH f AS ({_fact_keys_sql("DATE '2025-11-28'")}),
dim AS ({history_sql(_perf_days_sql(), "DATE '2025-11-28'", "DATE '2025-11-28'")})
SELECT f.order_id, f.order_item_id, d.channel_id, d.from_date AS channel_from_date,
  CASE WHEN f.product_known THEN f.product_id END AS product_id,
  CAST(year(f.order_date) AS INTEGER) AS year, CAST(weekofyear(f.order_date) AS INTEGER) AS week_of_year,
  f.subtotal AS amount, f.profit_amount
FROM f LEFT JOIN dim d ON d.channel_key = f.channel_key
"""

FACT_DISTINCT_IDS_SQL = f"""
SELECT DISTINCT id_kind, id FROM (
  SELECT 'channel' AS id_kind, CAST(channel_id AS VARCHAR) AS id FROM ({_staged_day_sql("DATE '2025-11-28'")})
  UNION ALL SELECT 'order', order_id FROM ({_staged_day_sql("DATE '2025-11-28'")})
  UNION ALL SELECT 'product', product_id FROM ({_staged_day_sql("DATE '2025-11-28'")})
  UNION ALL SELECT 'order_item', order_item_id FROM ({_staged_day_sql("DATE '2025-11-28'")}))
"""


def _backfill_sql(start: str, end: str) -> str:
    """Fact rows of a backfill with the version valid on each order date."""
    from tillstar.plans.common import STAGED_LINES_SQL
    dim = history_sql(_perf_days_sql(), start, end)
    return f"""
WITH dim AS ({dim}),
s AS (SELECT * FROM ({STAGED_LINES_SQL}) WHERE order_date BETWEEN {start} AND {end}),
k AS (SELECT s.*, d.channel_key, d.channel_id AS v_channel_id, d.from_date AS v_from
      FROM s LEFT JOIN dim d ON d.channel_id = s.channel_id AND s.order_date >= d.from_date
        AND (d.to_date IS NULL OR s.order_date <= d.to_date))
SELECT order_date, order_id, order_item_id, v_channel_id AS channel_id, v_from AS channel_from_date,
  CASE WHEN product_known THEN product_id END AS product_id, subtotal AS amount FROM k
"""


BACKFILL_RANGE_SQL = _backfill_sql("DATE '2024-01-01'", "DATE '2024-03-31'")

LOAD_CONTROL_TOTALS_SQL = f"""
SELECT order_date, count(*) AS staged_rows, count(*) AS fact_rows,
  CAST(COALESCE(sum(amount), 0) AS DECIMAL(28,2)) AS staged_subtotal,
  CAST(COALESCE(sum(amount), 0) AS DECIMAL(28,2)) AS fact_amount, 1 AS matches
FROM ({BACKFILL_RANGE_SQL}) GROUP BY order_date
"""

REVENUE_BY_CHANNEL_VERSION_SQL = f"""
WITH dim AS ({history_sql(_perf_days_sql(), "DATE '2024-01-01'", "DATE '2024-03-31'")}),
b AS ({BACKFILL_RANGE_SQL})
SELECT b.channel_id, b.channel_from_date AS from_date, d.to_date, count(*) AS lines,
  CAST(COALESCE(sum(b.amount), 0) AS DECIMAL(28,2)) AS amount
FROM b JOIN dim d ON d.channel_id = b.channel_id AND d.from_date = b.channel_from_date
GROUP BY 1, 2, 3
"""


# ---- stored dimension maintenance and layout -------------------------------------------------

RERUN_FIRST = dt.date(2024, 1, 1)
RERUN_LAST = dt.date(2024, 1, 7)
LAYOUT_START = dt.date(2025, 1, 1)
LAYOUT_END = dt.date(2025, 3, 31)


def dim_channel_rerun_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """A week of stored daily channel merges with the last day run twice, read back."""
    wh = Warehouse(spark, scratch_root(spark, "warehouse"))
    day = RERUN_FIRST
    while day <= RERUN_LAST:
        merge_day(spark, source_dir, wh.root, day)
        day += dt.timedelta(days=1)
    merge_day(spark, source_dir, wh.root, RERUN_LAST)
    dim, _ = wh.dim_channel()
    return dim.select("channel_key", "channel_id", "channel_name", "channel_type", "commission_rate",
                      "monthly_fixed_cost", "customer_acquisition_cost", "from_date", "to_date")


def fact_layout_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per stored (month, day) partition of a quarter of loaded facts."""
    wh = backfilled(spark, source_dir, LAYOUT_START, LAYOUT_END)
    return (wh.fact_sales(day_range(LAYOUT_START, LAYOUT_END), with_month=True)
            .groupBy("order_month", "order_date").agg(F.count(F.lit(1)).alias("rows")))


def _merges_sql(last: str) -> str:
    return history_sql(_perf_days_sql(), "DATE '2024-01-01'", last)


# Seven daily merges give the history of the seven days from the channels that sold each day.
DIM_CHANNEL_RERUN_LATEST_SQL = f"""
SELECT channel_key, channel_id, channel_name, channel_type, commission_rate, monthly_fixed_cost,
  customer_acquisition_cost, from_date, to_date
FROM ({_merges_sql("DATE '2024-01-07'")})
"""

FACT_LAYOUT_BY_MONTH_SQL = f"""
SELECT CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS order_month, order_date, count(*) AS rows
FROM ({_staged_day_sql("order_date")}) WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
GROUP BY 1, 2
"""

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name,
  CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month,
  strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
  CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT CAST(g AS DATE) AS d FROM generate_series(
  make_date(year((SELECT min(order_date) FROM order_headers)), 1, 1),
  make_date(year((SELECT max(order_date) FROM order_headers)), 12, 31), INTERVAL 1 DAY) t(g))
"""

# A correct history has no violations; the checks restated in SQL.
DIM_CHANNEL_INTEGRITY_SQL = f"""
WITH d AS ({DIM_CHANNEL_HISTORY_SQL})
SELECT DISTINCT * FROM (
  SELECT 'many_open' AS "check", channel_id, max(from_date) AS from_date FROM d WHERE to_date IS NULL
    GROUP BY channel_id HAVING count(*) > 1
  UNION ALL SELECT 'inverted', channel_id, from_date FROM d WHERE to_date < from_date
  UNION ALL SELECT 'overlap', a.channel_id, a.from_date FROM d a JOIN d b ON a.channel_id = b.channel_id
    AND (b.from_date < a.from_date OR (b.from_date = a.from_date AND b.channel_key < a.channel_key))
    AND COALESCE(b.to_date, DATE '9999-12-31') >= a.from_date
  UNION ALL SELECT 'dup_key', channel_id, from_date FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_key ORDER BY from_date, channel_id) AS r FROM d)
    WHERE r > 1)
"""

CUSTOMER_RETENTION_ERASURE_SQL = f"""
WITH s AS ({_staged_day_sql("order_date")}),
expired AS (SELECT customer_id FROM ({CURRENT_ORDERS_SQL}) GROUP BY 1 HAVING max(order_date) <= DATE '2024-12-31')
SELECT order_date, order_id, order_item_id,
  CASE WHEN customer_id NOT IN (SELECT customer_id FROM expired WHERE customer_id IS NOT NULL) THEN customer_id END AS customer_id,
  channel_id, product_id, subtotal FROM s
"""
