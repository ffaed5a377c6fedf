"""Cleaning the raw extract: current order versions, distinct lines, channels.

The extract repeats rows and ships several versions of an order header. Each
order counts once, as its version with the greatest ``updated_at``; order lines
with the same ``item_id`` are identical copies and count once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import bounded_broadcast, likely_among
from tillstar.sources.tables import day_slice

UNKNOWN_CHANNEL_ID = 0
UNKNOWN_LABEL = "UNKNOWN"
UNKNOWN_PRODUCT_ID = "0"


def latest_versions(df: DataFrame, key: str = "order_id", version: str = "updated_at", within: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    ``within`` is a column that follows from the key. Rows already spread over the
    tasks by it are folded where they are.

    Written as ``max(struct(version, ...))`` per key, an aggregate Spark
    evaluates partially before the shuffle, so repeated copies and old versions
    are folded on the map side. Ties on ``version`` can only be identical copies,
    and the struct ordering makes the pick deterministic anyway.
    """
    keys = [key] if within is None else [within, key]
    others = [c for c in df.columns if c not in (*keys, version)]
    packed = F.struct(F.col(version), *[F.col(c) for c in others]).alias("_v")
    folded = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return folded.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in df.columns])


def current_orders(headers: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                   columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Latest version of every order whose latest ``order_date`` lies in range.

    ``columns`` narrows the result (and the scan) to the columns a caller
    needs; the fold packs every column it carries, so projecting first is what
    lets Parquet skip the others.

    With a bounded range, only orders that have some version dated in range can
    qualify, so most versions of other orders are dropped before the per-order fold.
    """
    if columns is not None:
        keep = ["order_id", "order_date", "updated_at"] + [c for c in columns if c not in
                                                            ("order_id", "order_date", "updated_at")]
        headers = headers.select(*keep)
    if start is None and end is None:
        return latest_versions(headers)
    narrowed, _ = likely_versions(headers, in_range(start, end))
    return day_slice(latest_versions(narrowed), "order_date", start, end)


def in_range(start: dt.date | None, end: dt.date | None) -> Column:
    """Whether ``order_date`` lies in the inclusive range; an open end means no bound."""
    bounds = [F.col("order_date") >= F.lit(start)] if start is not None else []
    bounds += [F.col("order_date") <= F.lit(end)] if end is not None else []
    return reduce(Column.__and__, bounds, F.col("order_date").isNotNull())


def likely_versions(headers: DataFrame, dated: Column) -> tuple[DataFrame, bool]:
    """All versions of the orders that have some version ``dated`` so, and of few others; whether others were dropped.

    Headers without an order id are left out. Nothing is shuffled but the filter of ids.
    """
    headers = headers.where("order_id IS NOT NULL")
    found, all_rows = headers.agg(F.count_if(dated), F.count(F.lit(1))).first()
    if found == all_rows:
        return headers, False
    return likely_among(headers, headers.where(dated).select("order_id"), "order_id", found), True


def order_versions(headers: DataFrame, dated: Column) -> DataFrame:
    """Exactly the versions of the orders that have some version ``dated`` so, checkpointed unless these are all.

    These are the only versions ``current_orders`` needs for those days, so a
    job that folds them more than once narrows them first.
    """
    likely, narrowed = likely_versions(headers, dated)
    if not narrowed:
        return likely
    candidates = likely.where(dated).select("order_id").distinct()
    return likely.join(candidates, "order_id", "left_semi").checkpoint(eager=True)


def distinct_lines(lines: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``item_id``; rows sharing an ``item_id`` are identical copies.

    Because copies are identical, a plain ``distinct`` over the projected
    columns (which must include ``item_id``) is exact; it runs as a hash
    aggregate that drops copies on the map side before the shuffle.
    """
    if columns is not None:
        lines = lines.select(*(["item_id"] + [c for c in columns if c != "item_id"]))
    return lines.distinct()


def current_lines(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The newest version of every order line that is not retracted.

    ``changes`` are later versions, each with ``updated_at`` and ``is_deleted``; all of
    them are newer than the line's row in ``lines``. A line known only to
    ``changes`` counts, and one that was retracted and came back does, too.
    """
    first = lines.withColumns({"is_deleted": F.lit(0), "updated_at": F.lit(None).cast("timestamp")})
    newest = latest_versions(first.unionByName(changes.select(*first.columns)), "item_id", "updated_at")
    return newest.where("coalesce(is_deleted, 0) = 0").select(*lines.columns)


def lines_per_order(lines: DataFrame) -> DataFrame:
    """Distinct lines per order id (``_lines``).

    Counted in two steps, (order, item) pairs and then orders, both folded on
    the map side: the first shuffle spreads an order with very many lines
    over many tasks, and the second carries one partial count per order and
    task.
    """
    return (distinct_lines(lines, ["item_id", "order_id"]).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("_lines")))


def channel_lookup(channels: DataFrame) -> DataFrame:
    """Channel attributes keyed by id, small enough to broadcast (size-checked)."""
    return bounded_broadcast(estimate=True, df=channels.select(
        F.col("channel_id").alias("_ch_id"),
        F.col("channel_name").alias("_ch_name"),
        F.col("type").alias("_ch_type"),
        F.col("commission_rate").alias("_ch_rate"),
        F.col("monthly_fixed_cost").alias("_ch_fixed"),
        F.col("avg_acquisition_cost").alias("_ch_cac"),
    ))


def resolve_channel(df: DataFrame, channels: DataFrame, source: str = "channel",
                    keep_attributes: bool = False) -> DataFrame:
    """Add ``channel_id``: the source channel if it is a known channel id, else 0.

    NULL and ids absent from ``channels`` both resolve to the unknown member 0.
    With ``keep_attributes`` the matched channel's attributes stay as ``_ch_*``
    columns (NULL for the unknown member).
    """
    lookup = channel_lookup(channels)
    joined = df.join(lookup, df[source] == lookup["_ch_id"], "left")
    joined = joined.withColumn(
        "channel_id", F.coalesce(F.col("_ch_id"), F.lit(UNKNOWN_CHANNEL_ID)).cast("int"))
    drop = ["_ch_id"] if keep_attributes else ["_ch_id", "_ch_name", "_ch_type", "_ch_rate", "_ch_fixed", "_ch_cac"]
    return joined.drop(*drop)
