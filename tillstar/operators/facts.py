"""Fact transforms: surrogate key lookups and the sales fact.

Lookups never drop or multiply fact rows: every lookup is a left join against
a dimension side that has at most one row per join key, and a row that finds
nothing gets the unknown member's key, or the all-zero key when there is no
unknown member.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.calendar import date_key
from tillstar.functions.keys import ZERO_UUID
from tillstar.operators.joins import bounded_broadcast
from tillstar.operators.orders import UNKNOWN_CHANNEL_ID

# A per-day version map larger than this is joined by shuffle instead of broadcast.
VERSION_MAP_BROADCAST_ROWS = 2_000_000


def unknown_member_key(dim_channel: DataFrame) -> str | None:
    """The key of the open version of the unknown member (channel 0), if there is one.

    One value of a dimension-sized frame is read, so the fallback needs no join.
    """
    row = (dim_channel.where(F.col("to_date").isNull() & (F.col("channel_id") == UNKNOWN_CHANNEL_ID))
           .agg(F.max("channel_key")).collect()[0])
    return row[0]


def open_channel_keys(dim_channel: DataFrame, staged: DataFrame) -> DataFrame:
    """Add ``channel_key``: the open version of the row's channel, else of channel 0, else zero."""
    # One key per channel even if a damaged dimension had several open
    # versions, so the lookup can never multiply fact rows.
    open_versions = (dim_channel.where(F.col("to_date").isNull())
                     .groupBy(F.col("channel_id").alias("_cid"))
                     .agg(F.max("channel_key").alias("_ckey")))
    fallback = unknown_member_key(dim_channel) or ZERO_UUID
    lookup = bounded_broadcast(open_versions, estimate=True)
    out = staged.join(lookup, staged["channel_id"] == lookup["_cid"], "left")
    return (out.withColumn("channel_key", F.coalesce("_ckey", F.lit(fallback)))
            .drop("_cid", "_ckey"))


def valid_channel_keys(dim_channel: DataFrame, staged: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Add ``channel_key``: the version valid on the row's ``order_date``.

    Versions are spread over the days of ``start``..``end`` they cover
    (open versions run to ``end``), which turns the validity-range lookup
    into an equi-join on (channel, day); the map has one row per channel and
    day, so it stays small and is broadcast behind a size check. Rows with no
    valid version take channel 0's version of that day, else the zero key.
    """
    lo, hi = F.lit(start), F.lit(end)
    first = F.greatest(F.col("from_date"), lo)
    last = F.least(F.coalesce(F.col("to_date"), hi), hi)
    days = (dim_channel.where(F.col("from_date") <= hi)
            .where(F.coalesce(F.col("to_date"), hi) >= lo)
            .select(F.col("channel_id").alias("_cid"), F.col("channel_key").alias("_ckey"),
                    F.explode(F.sequence(first, last)).alias("_day"))
            .groupBy("_cid", "_day").agg(F.max("_ckey").alias("_ckey")))
    days = bounded_broadcast(days, VERSION_MAP_BROADCAST_ROWS)
    unknown = bounded_broadcast(
        days.where(F.col("_cid") == UNKNOWN_CHANNEL_ID).select(
            F.col("_day").alias("_uday"), F.col("_ckey").alias("_ukey")), VERSION_MAP_BROADCAST_ROWS)
    out = staged.join(days, (staged["channel_id"] == days["_cid"]) & (staged["order_date"] == days["_day"]),
                      "left")
    out = out.join(unknown, out["order_date"] == unknown["_uday"], "left")
    return (out.withColumn("channel_key", F.coalesce("_ckey", "_ukey", F.lit(ZERO_UUID)))
            .drop("_cid", "_ckey", "_day", "_uday", "_ukey"))


def product_keys(dim_product: DataFrame, staged: DataFrame) -> DataFrame:
    """Add ``product_key``: the dimension key of the product, the zero key when absent.

    The product side is left to the planner: adaptive execution broadcasts it
    when it is small at run time and otherwise splits the partition of the
    one very frequent product across several tasks.
    """
    keys = dim_product.select(F.col("product_id").alias("_pid"), F.col("product_key").alias("_pkey"))
    out = staged.join(keys, staged["product_id"] == keys["_pid"], "left")
    return out.withColumn("product_key", F.coalesce("_pkey", F.lit(ZERO_UUID))).drop("_pid", "_pkey")


def sales_fact(staged: DataFrame, dim_channel: DataFrame, dim_product: DataFrame,
               valid_range: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Staged lines with surrogate keys and an integer date key.

    Without ``valid_range`` the channel key is the open version's (the daily
    load's rule for its latest day); with it, the version valid on each
    line's order date, for loads of past days.
    """
    if valid_range is None:
        keyed = open_channel_keys(dim_channel, staged)
    else:
        keyed = valid_channel_keys(dim_channel, staged, *valid_range)
    keyed = product_keys(dim_product, keyed)
    out = keyed.select(
        "order_date", date_key("order_date").alias("date_key"), "channel_key", "product_key",
        "order_id", "order_item_id", "qty", "unit_price",
        F.col("discount_amount").alias("discount"), F.col("subtotal").alias("amount"),
        F.col("cost_at_sale").alias("cost_amount"), "profit_amount",
    )
    return schemas.conform(out, schemas.FACT_SALES)


def distinct_ids(staged: DataFrame) -> DataFrame:
    """The distinct channel, order, product and order line ids of fact input."""
    kinds = F.array(
        F.struct(F.lit("channel").alias("id_kind"), F.col("channel_id").cast("string").alias("id")),
        F.struct(F.lit("order").alias("id_kind"), F.col("order_id").alias("id")),
        F.struct(F.lit("product").alias("id_kind"), F.col("product_id").alias("id")),
        F.struct(F.lit("order_item").alias("id_kind"), F.col("order_item_id").alias("id")),
    )
    return staged.select(F.explode(kinds).alias("_k")).select("_k.id_kind", "_k.id").distinct()


def key_kinds(fact: DataFrame, staged: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """How each fact row's channel key was found: its own channel, the unknown member or none.

    ``own`` when the key is the open version of the line's channel,
    ``unknown_member`` when it is the open version of channel 0, ``zero``
    for the all-zero key.
    """
    opened = bounded_broadcast(
        dim_channel.where(F.col("to_date").isNull()).groupBy(F.col("channel_key").alias("_k"))
        .agg(F.max("channel_id").alias("_kid")), estimate=True)
    out = (fact.select("order_id", "order_item_id", "channel_key")
           .join(staged.select("order_id", "order_item_id", "channel_id"), ["order_id", "order_item_id"])
           .join(opened, F.col("channel_key") == F.col("_k"), "left"))
    kind = (F.when(F.col("channel_key") == F.lit(ZERO_UUID), "zero")
            .when(F.col("_kid") == F.col("channel_id"), "own")
            .when(F.col("_kid") == UNKNOWN_CHANNEL_ID, "unknown_member"))
    return out.select("order_id", "order_item_id", "channel_id", kind.alias("key_kind"))
