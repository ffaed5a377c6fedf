"""Approximate aggregates and reproducible sampling for very large order volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import month_key
from tillstar.functions.money import MONEY
from tillstar.operators.orders import distinct_lines


def distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month and channel (HyperLogLog++, relative sd ``rsd``)."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy(month_key("order_date").alias("year_month"), "channel_id")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact order count and approximate 50th, 90th and 99th percentiles of the charged amount.

    The percentile sketch keeps a rank error of about 1/``accuracy`` of the
    orders per channel and merges partial sketches before the shuffle.
    """
    charged = orders.where(F.col("final_amount").isNotNull())
    q = F.percentile_approx("final_amount", [0.5, 0.9, 0.99], accuracy)
    out = charged.groupBy("channel_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select("channel_id", "orders", *[F.col("_q")[i].cast(MONEY).alias(name)
                                                for i, name in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all distinct lines, with their share.

    Counting per product is a map-side combined aggregate whose shuffle is one
    row per product and partition, so the shares are exact at no extra cost
    over a sketch; the products found are exactly those at or over the share.
    """
    items = distinct_lines(lines, ["item_id", "product_id"]).where(F.col("product_id").isNotNull())
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).collect()[0][0] or 0
    if total == 0:
        return counts.select("product_id", F.lit(0.0).alias("share_est")).where(F.lit(False))
    share = F.col("_n") / F.lit(total)
    return counts.where(share >= F.lit(min_share)).select("product_id", share.alias("share_est"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, *key_cols: str) -> DataFrame:
    """Each row independently with probability ``fraction``, reproducible for a seed.

    The draw is a hash of the seed and the row's key, so the same rows are
    picked whatever the partitioning or the order of the input.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(buckets))
    return df.where(draw < F.lit(int(round(fraction * buckets))))
