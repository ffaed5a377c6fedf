"""Staging transforms: sales lines with profit, and daily channel performance.

All inputs are raw source frames; the transforms apply the cleaning rules
(latest order version, distinct lines, channel resolution) themselves so that
every caller gets the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.calendar import days_in_month
from tillstar.functions.money import MONEY, round_cents
from tillstar.operators.joins import likely_among
from tillstar.operators.orders import (
    UNKNOWN_CHANNEL_ID,
    UNKNOWN_LABEL,
    UNKNOWN_PRODUCT_ID,
    current_orders,
    distinct_lines,
    lines_per_order,
    resolve_channel,
)
from tillstar.sources.tables import day_slice


def _load_ts(load_ts: dt.datetime | None) -> Column:
    return F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")


def sales_lines(headers: DataFrame, lines: DataFrame, products: DataFrame, channels: DataFrame,
                start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Order lines of the current orders dated in range, with resolved channel and product cost.

    Keeps the source ``product_id`` (as ``source_product_id``) next to the
    staged one, for data-quality reports.
    """
    orders = resolve_channel(
        current_orders(headers, start, end, columns=[
            "customer_id", "store_id", "employee_id", "channel", "payment_method", "status"]).select(
            "order_id", "order_date", "customer_id", "store_id", "employee_id", "channel",
            "payment_method", "status"),
        channels)
    if start is not None or end is not None:
        # Only lines of orders with a version dated in range can qualify. If these
        # are a small part, most others are dropped before any shuffle; the join
        # with the orders drops the rest.
        ids = day_slice(headers, "order_date", start, end).select("order_id")
        count = ids.count()
        if 4 * count < lines.count():
            lines = likely_among(lines, ids, "order_id", count)
    # Copies are dropped before the join: the distinct folds them on the map
    # side and shuffles by the whole row, so neither a line repeated many
    # times nor an order with very many lines lands in one task; the join on
    # the order id that follows can still be split by adaptive execution.
    items = distinct_lines(lines, ["item_id", "order_id", "product_id", "quantity", "unit_price", "discount"])
    return _lines_of_orders(orders, items, products)


def _lines_of_orders(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines joined with their current orders, whose channel is resolved, and with the products' costs."""
    costs = products.select(F.col("product_id").alias("_p_id"), F.col("cost_price").alias("_p_cost"))
    joined = orders.join(items, "order_id", "inner")
    joined = joined.join(costs, joined["product_id"] == costs["_p_id"], "left")
    return joined.select(
        "order_date", "order_id", F.col("item_id").alias("order_item_id"), "customer_id", "store_id",
        "employee_id", "channel_id",
        F.coalesce(F.col("product_id"), F.lit(UNKNOWN_PRODUCT_ID)).alias("product_id"),
        F.col("product_id").alias("source_product_id"),
        F.col("_p_id").isNotNull().alias("product_known"),
        F.col("quantity").alias("qty"), "unit_price", "discount",
        F.coalesce(F.col("_p_cost"), F.lit(0).cast(MONEY)).alias("unit_cost"),
        "status", "payment_method",
    )


def sales_transactions(headers: DataFrame, lines: DataFrame, products: DataFrame, channels: DataFrame,
                       start: dt.date | None = None, end: dt.date | None = None,
                       load_ts: dt.datetime | None = None, by_day: bool = False) -> DataFrame:
    """One staged row per line of the orders dated in range.

    subtotal = qty * unit_price - discount (NULL discount is 0);
    cost_at_sale = qty * product cost (0 for unknown products or NULL cost);
    profit_amount = subtotal - cost_at_sale, from the unrounded terms.

    With ``by_day`` the rows are dealt out by ``order_date``, ready to be written so,
    before the amounts are added, as fewer columns are shuffled then.
    """
    base = sales_lines(headers, lines, products, channels, start, end)
    if by_day:
        base = base.drop("source_product_id", "product_known").hint("rebalance", "order_date")
    return _with_profit(base, load_ts)


def current_transactions(orders: DataFrame, lines: DataFrame, products: DataFrame, channels: DataFrame,
                         load_ts: dt.datetime | None = None) -> DataFrame:
    """``sales_transactions`` of orders and lines that are already cleaned: one row per order id and item id."""
    return _with_profit(_lines_of_orders(resolve_channel(orders, channels), lines, products), load_ts)


def _with_profit(base: DataFrame, load_ts: dt.datetime | None) -> DataFrame:
    discount = F.coalesce(F.col("discount"), F.lit(0).cast(MONEY))
    net = F.col("qty") * F.col("unit_price") - discount
    cost = F.col("qty") * F.col("unit_cost")
    ts = _load_ts(load_ts)
    staged = base.select(
        F.col("order_date").alias("run_date"), "order_date", "order_id", "order_item_id",
        "customer_id", "store_id", "employee_id", "channel_id", "product_id", "qty", "unit_price",
        discount.cast(MONEY).alias("discount_amount"),
        net.cast(MONEY).alias("subtotal"),
        cost.cast(MONEY).alias("cost_at_sale"),
        (net - cost).cast(MONEY).alias("profit_amount"),
        "status", "payment_method",
        ts.alias("created_at"), ts.alias("updated_at"),
    )
    return schemas.conform(staged, schemas.STG_SALES_TRANSACTIONS)


def changed_rows(before: DataFrame, after: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows that were added, changed or removed between two states of a table with unique ``keys``.

    ``change`` names which; the other columns are as in ``after``, for removed rows as
    in ``before``. NULL equals NULL.
    """
    values = [c for c in before.columns if c not in keys]
    sides = [frame.select(*keys, F.struct(*values).alias(name)) for frame, name in ((before, "old"), (after, "new"))]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    row = F.coalesce("new", "old")
    return (sides[0].join(sides[1], list(keys), "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(change.alias("change"), *[F.col(c) if c in keys else row.getField(c).alias(c) for c in before.columns]))


def _order_groups(headers: DataFrame, channels: DataFrame, start: dt.date | None,
                  end: dt.date | None) -> DataFrame:
    """Current orders in range with their channel resolved before any grouping."""
    orders = current_orders(headers, start, end, columns=["channel", "final_amount"]).select(
        "order_id", "order_date", "channel", "final_amount")
    return resolve_channel(orders, channels)


def _with_channel_attributes(df: DataFrame, channels: DataFrame) -> DataFrame:
    from tillstar.operators.orders import channel_lookup
    lookup = channel_lookup(channels)
    return df.join(lookup, df["channel_id"] == lookup["_ch_id"], "left")


def channel_performance(headers: DataFrame, channels: DataFrame, start: dt.date | None = None,
                        end: dt.date | None = None, load_ts: dt.datetime | None = None) -> DataFrame:
    """One row per business day and resolved channel with orders."""
    orders = _order_groups(headers, channels, start, end)
    daily = orders.groupBy("order_date", "channel_id").agg(
        F.count("order_id").cast("int").alias("order_count"),
        F.coalesce(F.sum("final_amount"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    enriched = _with_channel_attributes(daily, channels)
    ts = _load_ts(load_ts)
    zero = F.lit(0)
    out = enriched.select(
        F.col("order_date").alias("run_date"), "channel_id", "order_date",
        F.coalesce(F.col("_ch_name"), F.lit(UNKNOWN_LABEL)).alias("channel_name"),
        F.coalesce(F.col("_ch_type"), F.lit(UNKNOWN_LABEL)).alias("channel_type"),
        F.coalesce(F.col("_ch_rate"), zero.cast(schemas.RATE)).alias("commission_rate"),
        F.coalesce(F.col("_ch_fixed"), zero.cast(MONEY)).alias("monthly_fixed_cost"),
        F.coalesce(F.col("_ch_cac"), zero.cast(MONEY)).alias("customer_acquisition_cost"),
        "order_count", "revenue", ts.alias("created_at"), ts.alias("updated_at"),
    )
    return schemas.conform(out, schemas.STG_CHANNEL_PERFORMANCE)


def channel_costs(headers: DataFrame, lines: DataFrame, channels: DataFrame,
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per day and channel: line count and the channel cost model.

    commission_cost = revenue * rate; cac_cost = orders * acquisition cost
    (NULL when that cost is NULL or the channel unknown); fixed_cost_alloc =
    monthly fixed cost / days in the month. Each part is rounded to cents
    before total_cost and net_revenue are summed from them.
    """
    orders = _order_groups(headers, channels, start, end)
    # Lines are counted per order before meeting the headers, so the join
    # never multiplies header revenue and the shuffle carries one row per order.
    per_order = lines_per_order(lines)
    orders = orders.join(per_order, "order_id", "left")
    daily = orders.groupBy("order_date", "channel_id").agg(
        F.count("order_id").cast("int").alias("order_count"),
        F.sum("_lines").cast("long").alias("items"),
        F.sum("final_amount").alias("gross_revenue"),
    )
    enriched = _with_channel_attributes(daily, channels)
    rate = F.coalesce(F.col("_ch_rate"), F.lit(0).cast(schemas.RATE))
    fixed = F.coalesce(F.col("_ch_fixed"), F.lit(0).cast(MONEY))
    commission = round_cents(F.col("gross_revenue") * rate)
    cac = round_cents(F.col("order_count").cast("decimal(10,0)") * F.col("_ch_cac"))
    alloc = round_cents(fixed / days_in_month("order_date").cast("decimal(2,0)"))
    out = enriched.select(
        "order_date", "channel_id", "order_count", "items",
        F.col("gross_revenue").cast(MONEY).alias("gross_revenue"),
        commission.alias("commission_cost"), cac.alias("cac_cost"), alloc.alias("fixed_cost_alloc"),
    )
    total = (F.col("commission_cost") + F.col("cac_cost") + F.col("fixed_cost_alloc"))
    out = out.withColumn("total_cost", total.cast(MONEY))
    out = out.withColumn("net_revenue", (F.col("gross_revenue") - F.col("total_cost")).cast(MONEY))
    return schemas.conform(out, schemas.CHANNEL_COSTS)


__all__ = [
    "UNKNOWN_CHANNEL_ID", "channel_costs", "channel_performance", "sales_lines", "sales_transactions",
]
