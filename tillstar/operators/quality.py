"""Data-quality checks on the raw extract: rows staging drops, repeats, mismatches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import MONEY
from tillstar.operators.orders import distinct_lines, lines_per_order
from tillstar.schemas import key_violations


def line_key_violations(lines: DataFrame) -> DataFrame:
    """Raw line keys (order_id, item_id) that repeat or have a NULL part, with their copies."""
    return key_violations(lines, ("order_id", "item_id"))


def header_line_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose charged amount differs from the net sum of their lines."""
    net = F.col("quantity") * F.col("unit_price") - F.coalesce(F.col("discount"), F.lit(0).cast(MONEY))
    # Copies are folded before the shuffle and the per-order sums are partial,
    # so an order with very many lines never lands whole in one task.
    per_order = (distinct_lines(lines, ["item_id", "order_id", "quantity", "unit_price", "discount"])
                 .groupBy("order_id").agg(F.sum(net).alias("_net")))
    out = orders.select("order_id", "order_date", "final_amount").join(per_order, "order_id")
    out = out.where(F.col("final_amount").isNotNull() & F.col("_net").isNotNull()
                    & (F.col("final_amount") != F.col("_net")))
    return out.select("order_id", "order_date", "final_amount", F.col("_net").cast(MONEY).alias("lines_net"),
                      (F.col("final_amount") - F.col("_net")).cast(MONEY).alias("difference"))


def empty_and_orphan_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order ids found in only one of headers and lines: orders without lines, lines without header."""
    heads = orders.select("order_id", F.col("order_date").alias("_d"), F.lit(True).alias("_h"))
    per_order = lines_per_order(lines).withColumnRenamed("_lines", "_n")
    both = heads.join(per_order, "order_id", "full_outer")
    no_lines = both.where(F.col("_n").isNull()).select(
        "order_id", F.lit("no_lines").alias("issue"), F.col("_d").alias("order_date"), F.lit(0).cast("long").alias("lines"))
    no_header = both.where(F.col("_h").isNull()).select(
        "order_id", F.lit("no_header").alias("issue"), F.lit(None).cast("date").alias("order_date"),
        F.col("_n").cast("long").alias("lines"))
    return no_lines.unionByName(no_header)


def quarantine(orders: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every raw row staging cannot use in full, with its reasons (one row per reason).

    ``orders`` are the current order versions (judged for headers);
    ``headers`` are all raw header rows (any version makes a line not orphan).
    """
    head_reasons = orders.select(
        F.lit("order_headers").alias("source"), F.col("order_id").alias("record_id"),
        F.explode(F.array(
            F.when(F.col("final_amount").isNull(), F.lit("missing_final_amount")),
            F.when(F.col("channel").isNull(), F.lit("missing_channel")),
        )).alias("reason"))
    known = headers.select(F.col("order_id").alias("_hid")).distinct()
    items = distinct_lines(lines, ["item_id", "order_id", "product_id", "quantity", "unit_price"])
    items = items.join(known, items["order_id"] == known["_hid"], "left")
    line_reasons = items.select(
        F.lit("order_lines").alias("source"), F.col("item_id").alias("record_id"),
        F.explode(F.array(
            F.when(F.col("_hid").isNull(), F.lit("orphan_line")),
            F.when(F.col("quantity").isNull(), F.lit("missing_quantity")),
            F.when(F.col("unit_price").isNull(), F.lit("missing_unit_price")),
            F.when(F.col("product_id").isNull(), F.lit("missing_product")),
        )).alias("reason"))
    out = head_reasons.unionByName(line_reasons).where(F.col("reason").isNotNull())
    return out.distinct()


def late_days(headers: DataFrame, mark: dt.datetime) -> DataFrame:
    """Business days touched by header rows written after ``mark``, with the new mark.

    Late rows are those with ``updated_at`` after the mark and ``order_date``
    on or before the mark's day.
    """
    late = headers.where((F.col("updated_at") > F.lit(mark)) & (F.col("order_date") <= F.lit(mark.date())))
    new_mark = headers.agg(F.max("updated_at")).collect()[0][0]
    return late.groupBy("order_date").agg(F.countDistinct("order_id").alias("late_orders")).select(
        "order_date", "late_orders", F.lit(new_mark).cast("timestamp").alias("new_mark"))


def price_deviation(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: how often and how far charged prices depart from the list price."""
    items = distinct_lines(lines, ["item_id", "product_id", "unit_price"]).where(F.col("unit_price").isNotNull())
    listed = products.where(F.col("selling_price") > 0).select(
        F.col("product_id").alias("_pid"), "selling_price")
    joined = items.join(listed, items["product_id"] == listed["_pid"])
    return joined.groupBy("product_id", "selling_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("unit_price") < F.col("selling_price"), 1)).alias("below_list"),
        F.count(F.when(F.col("unit_price") > F.col("selling_price"), 1)).alias("above_list"),
        F.avg(F.col("unit_price").cast("double") / F.col("selling_price").cast("double")).alias("mean_ratio"))
