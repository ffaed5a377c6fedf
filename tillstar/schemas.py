"""Table contracts: the declared schema of every source, staging and warehouse table.

``conform`` turns a frame with the right columns in any order (and possibly
some missing) into exactly the contract's columns and types. ``key_violations``
finds repeated or NULL primary keys before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(6, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---- sources, as the daily extract delivers them -------------------------------

ORDER_HEADERS = _schema(
    ("order_id", StringType()), ("order_date", DateType()), ("customer_id", StringType()),
    ("store_id", StringType()), ("employee_id", StringType()), ("channel", IntegerType()),
    ("total_amount", MONEY), ("discount_amount", MONEY), ("final_amount", MONEY),
    ("payment_method", StringType()), ("status", StringType()), ("updated_at", TimestampType()),
)

ORDER_LINES = _schema(
    ("item_id", StringType()), ("order_id", StringType()), ("product_id", StringType()),
    ("quantity", IntegerType()), ("unit_price", MONEY), ("subtotal", MONEY), ("discount", MONEY),
)

# Later versions of order lines; a retracted line has is_deleted = 1 and no values.
ORDER_LINE_CHANGES = StructType([*ORDER_LINES.fields, StructField("is_deleted", IntegerType(), True),
                                 StructField("updated_at", TimestampType(), True)])

PRODUCTS = _schema(
    ("product_id", StringType()), ("name", StringType()), ("category", StringType()),
    ("brand", StringType()), ("cost_price", MONEY), ("selling_price", MONEY),
    ("stock", IntegerType()), ("supplier", StringType()),
)

CHANNELS = _schema(
    ("channel_id", IntegerType()), ("channel_name", StringType()), ("type", StringType()),
    ("commission_rate", RATE), ("monthly_fixed_cost", MONEY), ("avg_acquisition_cost", MONEY),
)

CHANNEL_TARGETS = _schema(
    ("target_id", StringType()), ("month", StringType()), ("year", IntegerType()), ("channel", IntegerType()),
    ("target_revenue", MONEY), ("target_orders", IntegerType()), ("target_conversion_rate", RATE),
    ("target_roi", RATE), ("target_avg_order", MONEY),
)

CHANNEL_SNAPSHOTS = StructType([StructField("snapshot_date", DateType(), True)] + CHANNELS.fields)

DIM_CHANNEL = _schema(
    ("channel_key", StringType()), ("channel_id", IntegerType()), ("channel_name", StringType()),
    ("channel_type", StringType()), ("commission_rate", RATE), ("monthly_fixed_cost", MONEY),
    ("customer_acquisition_cost", MONEY), ("is_active", IntegerType()), ("is_digital", IntegerType()),
    ("from_date", DateType()), ("to_date", DateType()),
)

# The stored channel dimension before the first load has the dimension's shape.
CHANNEL_VERSIONS = DIM_CHANNEL

SOURCES = {
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "channels": CHANNELS,
    "channel_snapshots": CHANNEL_SNAPSHOTS,
    "channel_versions": CHANNEL_VERSIONS,
    "order_line_changes": ORDER_LINE_CHANGES,
    "channel_targets": CHANNEL_TARGETS,
}

# ---- staging ---------------------------------------------------------------------

STG_SALES_TRANSACTIONS = _schema(
    ("run_date", DateType()), ("order_date", DateType()), ("order_id", StringType()),
    ("order_item_id", StringType()), ("customer_id", StringType()), ("store_id", StringType()),
    ("employee_id", StringType()), ("channel_id", IntegerType()), ("product_id", StringType()),
    ("qty", IntegerType()), ("unit_price", MONEY), ("discount_amount", MONEY), ("subtotal", MONEY),
    ("cost_at_sale", MONEY), ("profit_amount", MONEY), ("status", StringType()),
    ("payment_method", StringType()), ("created_at", TimestampType()), ("updated_at", TimestampType()),
)

STG_CHANNEL_PERFORMANCE = _schema(
    ("run_date", DateType()), ("channel_id", IntegerType()), ("order_date", DateType()),
    ("channel_name", StringType()), ("channel_type", StringType()), ("commission_rate", RATE),
    ("monthly_fixed_cost", MONEY), ("customer_acquisition_cost", MONEY), ("order_count", IntegerType()),
    ("revenue", MONEY), ("created_at", TimestampType()), ("updated_at", TimestampType()),
)

CHANNEL_COSTS = _schema(
    ("order_date", DateType()), ("channel_id", IntegerType()), ("order_count", IntegerType()),
    ("items", LongType()), ("gross_revenue", MONEY), ("commission_cost", MONEY), ("cac_cost", MONEY),
    ("fixed_cost_alloc", MONEY), ("total_cost", MONEY), ("net_revenue", MONEY),
)

# ---- warehouse -------------------------------------------------------------------

DIM_PRODUCT = _schema(
    ("product_key", StringType()), ("product_id", StringType()), ("product_name", StringType()),
    ("category", StringType()), ("brand", StringType()), ("cost_price", MONEY),
    ("selling_price", MONEY), ("is_new", IntegerType()), ("update_date", DateType()),
)

DIM_DATE = _schema(
    ("date_key", IntegerType()), ("full_date", DateType()), ("day_of_week", IntegerType()),
    ("day_name", StringType()), ("week_of_year", IntegerType()), ("month", IntegerType()),
    ("month_name", StringType()), ("quarter", IntegerType()), ("year", IntegerType()),
    ("is_weekend", IntegerType()),
)

FACT_SALES = _schema(
    ("order_date", DateType()), ("date_key", IntegerType()), ("channel_key", StringType()),
    ("product_key", StringType()), ("order_id", StringType()), ("order_item_id", StringType()),
    ("qty", IntegerType()), ("unit_price", MONEY), ("discount", MONEY), ("amount", MONEY),
    ("cost_amount", MONEY), ("profit_amount", MONEY),
)

KEYS = {
    "stg_sales_transactions": ("order_id", "order_item_id"),
    "stg_channel_performance": ("order_date", "channel_id"),
    "dim_channel": ("channel_id", "from_date"),
    "dim_product": ("product_id",),
    "dim_date": ("full_date",),
    "fact_sales": ("order_id", "order_item_id"),
}


def conform(df: DataFrame, contract: StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Select the contract's columns by name, cast to its types, fill missing ones.

    Columns absent from ``df`` take the value in ``defaults`` or NULL; extra
    columns are dropped. The result has exactly the contract's order.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in contract.fields:
        if field.name in present:
            expr = F.col(field.name)
        else:
            expr = defaults.get(field.name, F.lit(None))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def key_violations(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Key values that repeat or have a NULL part, with their number of rows.

    One aggregation on the key columns only; Spark combines counts on the map
    side before the shuffle, so the check costs a fraction of the data size.
    """
    keys = list(keys)
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return (df.select(*keys)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where((F.col("copies") > 1) | any_null))


class KeyViolationError(ValueError):
    """Raised when a batch would store repeated or NULL primary keys."""


def require_unique_keys(df: DataFrame, keys: tuple[str, ...] | list[str], what: str) -> None:
    """Refuse a batch with repeated or NULL keys; stored data stays untouched."""
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        sample = ", ".join(str(tuple(r)) for r in bad)
        raise KeyViolationError(f"{what}: repeated or NULL key {tuple(keys)}: {sample}")
