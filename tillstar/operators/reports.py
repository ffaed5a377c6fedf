"""Sales reports over staged lines: per day, channel, store, product, category, calendar.

Every report is a grouped aggregate that Spark evaluates partially on the
map side, so a shuffle carries one row per group and input partition, not
one per line. Sums of money are reported as ``decimal(28,2)`` and are 0 when a
group has only NULL values, unless a report says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import month_key
from tillstar.functions.money import WIDE_MONEY, sum_or_zero
from tillstar.functions.text import trim_lower
from tillstar.operators.orders import UNKNOWN_PRODUCT_ID

UNKNOWN_CATEGORY = "unknown"


def _count() -> F.Column:
    return F.count(F.lit(1))


def daily_channel_profit(staged: DataFrame) -> DataFrame:
    """Lines, units, net amount, cost and profit per business day and channel."""
    return staged.groupBy("order_date", "channel_id").agg(
        _count().alias("lines"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("units"),
        sum_or_zero("subtotal").alias("amount"),
        sum_or_zero("cost_at_sale").alias("cost"),
        sum_or_zero("profit_amount").alias("profit"),
    )


def store_daily_sales(staged: DataFrame) -> DataFrame:
    """Orders, lines, net sales and profit per day and store, for lines with a store."""
    return staged.where(F.col("store_id").isNotNull()).groupBy("order_date", "store_id").agg(
        F.countDistinct("order_id").alias("orders"),
        _count().alias("lines"),
        sum_or_zero("subtotal").alias("amount"),
        sum_or_zero("profit_amount").alias("profit"),
    )


def employee_monthly_ranking(staged: DataFrame) -> DataFrame:
    """Net sales per employee and month, densely ranked within the month."""
    monthly = (staged.where(F.col("employee_id").isNotNull())
               .groupBy(month_key("order_date").alias("year_month"), "employee_id")
               .agg(F.countDistinct("order_id").alias("orders"), sum_or_zero("subtotal").alias("amount")))
    # One partition per month holds one row per employee of that month.
    w = Window.partitionBy("year_month").orderBy(F.col("amount").desc())
    return monthly.withColumn("rank", F.dense_rank().over(w).cast("int")).select(
        "year_month", "employee_id", "orders", "amount", "rank")


def category_of(products: DataFrame) -> DataFrame:
    """Product id to normalised category (outer spaces removed, lower case)."""
    return products.select(F.col("product_id").alias("_cat_pid"),
                           trim_lower("category").alias("_cat"))


def with_category(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category``: the product's normalised category, 'unknown' when missing."""
    cats = category_of(products)
    out = staged.join(cats, staged["product_id"] == cats["_cat_pid"], "left")
    return out.withColumn("category", F.coalesce(F.col("_cat"), F.lit(UNKNOWN_CATEGORY))).drop("_cat_pid", "_cat")


def monthly_category_profit(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Net amount, cost, profit and margin per month and normalised category."""
    out = with_category(staged, products).groupBy(month_key("order_date").alias("year_month"), "category").agg(
        sum_or_zero("subtotal").alias("amount"),
        sum_or_zero("cost_at_sale").alias("cost"),
        sum_or_zero("profit_amount").alias("profit"),
    )
    margin = F.when(F.col("amount") == 0, F.lit(None)).otherwise(
        F.col("profit").cast("double") / F.col("amount").cast("double"))
    return out.withColumn("margin", margin)


def top_products_by_profit(staged: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most profitable products per month and category (ties by product id)."""
    per_product = (with_category(staged.where(F.col("product_id") != UNKNOWN_PRODUCT_ID), products)
                   .groupBy(month_key("order_date").alias("year_month"), "category", "product_id")
                   .agg(sum_or_zero("profit_amount").alias("profit")))
    w = Window.partitionBy("year_month", "category").orderBy(F.col("profit").desc(), F.col("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("year_month", "category", "rank", "product_id", "profit")


def discount_depth_by_channel(staged: DataFrame) -> DataFrame:
    """Gross sales, line discounts and discount depth per month and channel."""
    priced = staged.where(F.col("qty").isNotNull() & F.col("unit_price").isNotNull())
    out = priced.groupBy(month_key("order_date").alias("year_month"), "channel_id").agg(
        sum_or_zero(F.col("qty") * F.col("unit_price")).alias("gross"),
        sum_or_zero("discount_amount").alias("discounts"),
        F.count(F.when(F.col("discount_amount") > 0, 1)).alias("discounted_lines"),
    )
    depth = F.when(F.col("gross") == 0, F.lit(None)).otherwise(
        F.col("discounts").cast("double") / F.col("gross").cast("double"))
    return out.withColumn("depth", depth)


def negative_margin_lines(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Staged lines sold below cost, with the product's list price."""
    prices = products.select(F.col("product_id").alias("_lp_id"), F.col("selling_price").alias("list_price"))
    losses = staged.where(F.col("profit_amount") < 0)
    out = losses.join(prices, losses["product_id"] == prices["_lp_id"], "left")
    return out.select("order_id", "order_item_id", "order_date", "channel_id", "product_id", "qty",
                      "unit_price", "profit_amount", "list_price")


def returns_by_product(staged: DataFrame) -> DataFrame:
    """Units sold and returned per product, and lines of orders now returned."""
    returned = trim_lower("status") == "returned"
    out = staged.groupBy("product_id").agg(
        _count().alias("lines"),
        F.coalesce(F.sum(F.when(F.col("qty") > 0, F.col("qty"))), F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(F.sum(F.when(F.col("qty") < 0, -F.col("qty"))), F.lit(0)).cast("long").alias("units_returned"),
        F.count(F.when(returned, 1)).alias("returned_order_lines"),
    )
    return out.withColumn("return_share", F.col("returned_order_lines") / F.col("lines"))


def product_sales_lifespan(staged: DataFrame, products: DataFrame) -> DataFrame:
    """First and last sale, selling days and units per product, and whether it is catalogued."""
    per = (staged.where(F.col("product_id") != UNKNOWN_PRODUCT_ID).groupBy("product_id").agg(
        F.min("order_date").alias("first_sale"), F.max("order_date").alias("last_sale"),
        F.countDistinct("order_date").alias("selling_days"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("units")))
    known = products.select(F.col("product_id").alias("_k_id"))
    out = per.join(known, per["product_id"] == known["_k_id"], "left")
    return out.select("product_id", "first_sale", "last_sale", "selling_days", "units",
                      F.col("_k_id").isNotNull().cast("int").alias("in_catalogue"))


def calendar_rollup(staged: DataFrame) -> DataFrame:
    """Lines, net amount and profit per month, quarter, year and overall in one result."""
    d = F.col("order_date")
    out = staged.rollup(F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month")).agg(
        F.grouping_id().alias("_g"), _count().alias("lines"),
        sum_or_zero("subtotal").alias("amount"), sum_or_zero("profit_amount").alias("profit"))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("all"))
    return out.select(level.alias("level"), F.col("year").cast("int"), F.col("quarter").cast("int"),
                      F.col("month").cast("int"), "lines", "amount", "profit")


def category_channel_cube(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and net amount for every category and channel combination, with subtotals."""
    out = with_category(staged, products).cube("category", "channel_id").agg(
        F.grouping_id().alias("_g"), _count().alias("lines"), sum_or_zero("subtotal").alias("amount"))
    grouping = (F.when(F.col("_g") == 0, "both").when(F.col("_g") == 1, "category")
                .when(F.col("_g") == 2, "channel").otherwise("all"))
    return out.select(grouping.alias("grouping"), "category", "channel_id", "lines", "amount")


def product_channel_pivot(staged: DataFrame, channel_ids: tuple[int, ...] = (0, 1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Net sales per product with one column per channel (``ch_<id>``) and a total."""
    pivoted = staged.groupBy("product_id").pivot("channel_id", list(channel_ids)).agg(F.sum("subtotal"))
    cols = [F.coalesce(F.col(str(c)), F.lit(0)).cast(WIDE_MONEY).alias(f"ch_{c}") for c in channel_ids]
    out = pivoted.select("product_id", *cols)
    total = None
    for c in channel_ids:
        total = F.col(f"ch_{c}") if total is None else total + F.col(f"ch_{c}")
    return out.withColumn("total", total.cast(WIDE_MONEY))


def weekend_weekday_sales(staged: DataFrame, dim_date: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Average daily net sales on weekend days and weekdays, per calendar year of the span."""
    daily = staged.groupBy("order_date").agg(F.sum("subtotal").alias("_amount"))
    days = dim_date.where((F.col("full_date") >= F.lit(start)) & (F.col("full_date") <= F.lit(end)))
    out = days.join(daily, days["full_date"] == daily["order_date"], "left").groupBy("year", "is_weekend").agg(
        _count().alias("days"), sum_or_zero("_amount").alias("amount"))
    return out.withColumn("avg_daily", F.col("amount").cast("double") / F.col("days"))


def dim_week_sales(staged: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net sales per year and ISO week as the date dimension defines them."""
    daily = staged.groupBy("order_date").agg(F.sum("subtotal").alias("_amount"))
    cal = dim_date.select("full_date", "year", "week_of_year")
    out = daily.join(cal, daily["order_date"] == cal["full_date"], "inner")
    return out.groupBy("year", "week_of_year").agg(
        _count().alias("days"), sum_or_zero("_amount").alias("amount"))


def unknown_reference_report(lines: DataFrame) -> DataFrame:
    """Per day: staged lines and those that fell back to unknown products or channels.

    ``lines`` are staged lines with the source product id and whether it
    matched the catalogue (``staging.sales_lines``).
    """
    cost = (F.col("qty") * F.col("unit_cost")).cast("decimal(18,2)")
    return lines.groupBy("order_date").agg(
        _count().alias("lines"),
        F.count(F.when(F.col("source_product_id").isNotNull() & ~F.col("product_known"), 1))
        .alias("unknown_product_lines"),
        F.count(F.when(F.col("source_product_id").isNull(), 1)).alias("null_product_lines"),
        F.countDistinct(F.when(F.col("channel_id") == 0, F.col("order_id"))).alias("unknown_channel_orders"),
        F.count(F.when(cost == 0, 1)).alias("zero_cost_lines"),
    )
