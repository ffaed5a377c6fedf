"""Profit reports: channel profit and loss, charged line revenue, and the bridge between two periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import days_in_month, month_key
from tillstar.functions.money import MONEY, WIDE_MONEY, sum_or_zero, sum_strict
from tillstar.operators.joins import bounded_broadcast
from tillstar.operators.orders import UNKNOWN_CHANNEL_ID, distinct_lines
from tillstar.operators.reports import with_category
from tillstar.sources.tables import day_slice

CENTS = "decimal(18,0)"


def _zero(col: Column | str) -> Column:
    return F.coalesce(col, F.lit(0))


def channel_profit_and_loss(orders: DataFrame, lines: DataFrame, products: DataFrame,
                            snapshots: DataFrame) -> DataFrame:
    """Revenue, cost of goods, channel costs and profit per month and channel.

    ``orders`` are current orders. A channel's terms on a day are those of its latest
    snapshot up to that day; channels without any snapshot count as channel 0. The
    fixed cost falls due on every day with a snapshot, also without orders. Where
    orders came in at an unknown acquisition cost, the month's acquisition cost and
    profit are unknown, too.
    """
    costs = products.select("product_id", "cost_price")
    # As staged, the cost of a line is rounded before lines add up.
    goods = (distinct_lines(lines, ["item_id", "order_id", "product_id", "quantity"])
             .join(costs, "product_id", "left")
             .groupBy("order_id").agg(F.sum((F.col("quantity") * F.col("cost_price")).cast(MONEY)).alias("goods")))
    # Orders are summed by the channel they name before it is looked up, so a
    # channel with most of the orders meets the snapshots as one row a day.
    named = orders.join(goods, "order_id", "left").groupBy("order_date", "channel").agg(
        F.count(F.lit(1)).alias("orders"), sum_or_zero("final_amount").alias("revenue"),
        sum_or_zero("goods").alias("goods_cost"))
    terms = snapshots.select(
        F.col("snapshot_date").alias("order_date"), "channel_id",
        F.struct("commission_rate", "monthly_fixed_cost", "avg_acquisition_cost").alias("snapshot")).distinct()
    known = bounded_broadcast(terms.select("channel_id").distinct(), estimate=True)
    daily = (named.join(known, named["channel"] == known["channel_id"], "left")
             .groupBy("order_date", _zero("channel_id").cast("int").alias("channel_id"))
             .agg(*[F.sum(c).alias(c) for c in ("orders", "revenue", "goods_cost")]))

    # At most one row per day and channel, so a window holds the days of the span.
    so_far = Window.partitionBy("channel_id").orderBy("order_date")
    days = daily.join(terms, ["order_date", "channel_id"], "full").withColumn(
        "terms", F.last("snapshot", ignorenulls=True).over(so_far))
    fixed = F.when(F.col("snapshot").isNotNull(),
                   _zero("snapshot.monthly_fixed_cost") / days_in_month("order_date").cast("decimal(2,0)"))
    acquisition = F.when(F.col("orders") > 0, F.col("orders").cast("decimal(12,0)") * F.col("terms.avg_acquisition_cost")
                         ).otherwise(0)
    months = days.select(
        month_key("order_date").alias("year_month"), "channel_id", "orders", "revenue", "goods_cost",
        F.round(_zero("revenue").cast("decimal(24,2)") * _zero("terms.commission_rate"), 2).alias("commission"),
        F.round(acquisition, 2).alias("acquisition"), F.round(fixed, 2).alias("fixed_cost"),
    ).groupBy("year_month", "channel_id").agg(
        _zero(F.sum("orders")).cast("long").alias("orders"), sum_or_zero("revenue").alias("revenue"),
        sum_or_zero("goods_cost").alias("goods_cost"), sum_or_zero("commission").alias("commission"),
        sum_strict("acquisition").alias("acquisition"), sum_or_zero("fixed_cost").alias("fixed_cost"))
    profit = F.expr("revenue - goods_cost - commission - acquisition - fixed_cost")
    return months.withColumn("profit", profit.cast(WIDE_MONEY))


def charged_lines(staged: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged lines with the amount customers were charged for each.

    The gap between an order's ``final_amount`` and its lines' subtotals is spread over
    the lines in proportion to their size, equally if all are 0. Shares are whole
    cents: the cents that rounding down leaves over go to the lines that lost most
    by it, then by line id, so an order's lines add up to exactly its charge. Without
    a charge the amounts are NULL. The lines of one order are ranked in one task,
    which sorts on disk when they don't fit in memory.
    """
    order = Window.partitionBy("order_id")
    charges = orders.select("order_id", (F.col("final_amount") * 100).cast(CENTS).alias("charge"))
    cents = (_zero("subtotal") * 100).cast(CENTS)
    sized = staged.join(charges, "order_id").withColumn("cents", cents).withColumns({
        "gap": (F.col("charge") - F.sum("cents").over(order)).cast(CENTS),
        "even": F.max(F.abs("cents")).over(order) == 0})
    weighed = sized.withColumn("weight", F.when(F.col("even"), 1).otherwise(F.abs("cents")).cast(CENTS)).withColumns({
        "part": F.abs("gap") * F.col("weight"), "whole": F.sum("weight").over(order)})
    cut = weighed.withColumns({"share": F.expr("part div whole"), "lost": F.expr("part % whole")})
    # What the lines of an order lost adds up to a whole number of cents.
    placed = cut.withColumns({
        "left_over": F.round(F.sum("lost").over(order) / F.col("whole")),
        "place": F.row_number().over(order.orderBy(F.desc("lost"), "order_item_id"))})
    share = F.col("share") + F.when(F.col("place") <= F.col("left_over"), 1).otherwise(0)
    charged = F.when(F.col("charge").isNotNull(), (F.col("cents") + F.signum("gap").cast("int") * share) / 100)
    return placed.withColumn("charged_amount", charged.cast(MONEY)).select(
        "order_date", "order_id", "order_item_id", "channel_id", "product_id", "subtotal", "charged_amount",
        (F.col("charged_amount") - F.col("cost_at_sale")).cast(MONEY).alias("charged_profit"))


def profit_bridge(staged: DataFrame, products: DataFrame, before: tuple[dt.date, dt.date],
                  after: tuple[dt.date, dt.date]) -> DataFrame:
    """Why each category's profit changed between two periods of days.

    For products sold in both, the change is split into what came from volume, from
    prices and from discounts; the rest is products gained and lost.
    """
    lines = staged.where("profit_amount IS NOT NULL")
    measures = {"q": F.col("qty"), "g": F.col("qty") * F.col("unit_price"), "d": F.col("discount_amount"),
                "p": F.col("profit_amount")}
    periods = [day_slice(lines, "order_date", *days).withColumn("period", F.lit(i))
               for i, days in enumerate((before, after), 1)]
    per_product = periods[0].unionByName(periods[1]).groupBy("product_id").agg(
        *[sum_or_zero(F.when(F.col("period") == i, value)).alias(f"{name}{i}")
          for name, value in measures.items() for i in (1, 2)])
    # As doubles: a quotient of wide decimals would lose digits.
    effects = {"volume_effect": "(q2 - q1) * p1 / q1", "price_effect": "g2 - q2 * g1 / q1",
               "discount_effect": "q2 * d1 / q1 - d2"}
    numbers = with_category(per_product, products).select(
        "category", F.col("p1").alias("before"), F.col("p2").alias("after"),
        F.expr("q1 > 0 AND q2 > 0").alias("comparable"),
        *[F.col(f"{name}{i}").cast("double").alias(f"{name}{i}") for name in measures for i in (1, 2)])
    return numbers.groupBy("category").agg(
        F.sum("before").cast(WIDE_MONEY).alias("profit_before"), F.sum("after").cast(WIDE_MONEY).alias("profit_after"),
        *[F.round(_zero(F.sum(F.when(F.col("comparable"), F.expr(effect)))), 2).alias(name)
          for name, effect in effects.items()],
        sum_or_zero(F.when(~F.col("comparable"), F.col("after") - F.col("before"))).cast("double")
        .alias("assortment_effect"))
