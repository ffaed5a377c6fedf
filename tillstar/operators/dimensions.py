"""Dimension transforms: calendar, products and the type 2 channel history.

The channel dimension keeps one row per version of a channel; a version is
open while ``to_date`` is NULL. ``scd2_history`` builds versions for a whole
range of days in one pass from one row per channel and day (the channels that
sold that day, or the daily channel snapshots); a one-day range is exactly the
daily merge. ``rewind`` undoes the days from a given day on, which makes a
rerun of a day give the same dimension as the first run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.calendar import date_key
from tillstar.functions.keys import random_key, uuid_key

# Attributes whose change opens a new channel version.
CHANNEL_TRACKED = ("channel_name", "channel_type", "commission_rate", "monthly_fixed_cost",
                   "customer_acquisition_cost", "is_active", "is_digital")


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; empty if ``end < start``.

    Week numbers are ISO weeks next to the calendar year, so 2024-12-30 is
    week 1 of year 2024.
    """
    days = max((end - start).days + 1, 0)
    spine = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    d = F.col("full_date")
    out = spine.select(
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.dayofweek(d).alias("day_of_week"), F.date_format(d, "E").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"), F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"), F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
    )
    return schemas.conform(out, schemas.DIM_DATE)


def product_key(col: str = "product_id"):
    return uuid_key("product", col)


def channel_key(id_col: str = "channel_id", from_col: str = "from_date"):
    return uuid_key("channel", id_col, from_col)


def product_dimension(products: DataFrame, random_keys: bool = False) -> DataFrame:
    """The product catalogue with a key that depends only on ``product_id``.

    ``random_keys`` draws a random UUID per product instead; such keys differ
    on every load.
    """
    key = random_key() if random_keys else product_key()
    out = products.select(
        key.alias("product_key"), "product_id", F.col("name").alias("product_name"),
        "category", "brand", "cost_price", "selling_price",
    )
    return schemas.conform(out, schemas.DIM_PRODUCT)


def channel_days_from_performance(performance: DataFrame) -> DataFrame:
    """Daily channel rows (``day`` + tracked values) from staged channel performance."""
    return performance.select(
        F.col("order_date").alias("day"), "channel_id", "channel_name", "channel_type",
        F.col("commission_rate").cast(schemas.RATE).alias("commission_rate"),
        F.col("monthly_fixed_cost").cast(schemas.MONEY).alias("monthly_fixed_cost"),
        F.col("customer_acquisition_cost").cast(schemas.MONEY).alias("customer_acquisition_cost"),
        F.lit(1).alias("is_active"), F.lit(1).alias("is_digital"),
    )


def channel_days_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Daily channel rows from the channel table as read each day; repeated rows once."""
    return snapshots.dropDuplicates(["channel_id", "snapshot_date"]).select(
        F.col("snapshot_date").alias("day"), "channel_id", "channel_name",
        F.col("type").alias("channel_type"), "commission_rate", "monthly_fixed_cost",
        F.col("avg_acquisition_cost").alias("customer_acquisition_cost"),
        F.lit(1).alias("is_active"), F.lit(1).alias("is_digital"),
    )


def rewind(dimension: DataFrame, day: dt.date) -> DataFrame:
    """The dimension as it stood before ``day`` was loaded.

    Versions opened on or after ``day`` go; versions closed on or after the
    day before it are open again. Only valid for a dimension loaded through a
    day on or after ``day``.
    """
    reopen_from = day - dt.timedelta(days=1)
    kept = dimension.where(F.col("from_date") < F.lit(day))
    return kept.withColumn(
        "to_date", F.when(F.col("to_date") >= F.lit(reopen_from), F.lit(None).cast("date"))
        .otherwise(F.col("to_date")))


def _same(left: str, right: str, columns) -> F.Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2_history(stored: DataFrame, daily: DataFrame, start: dt.date, end: dt.date,
                 tracked: tuple[str, ...] = CHANNEL_TRACKED) -> DataFrame:
    """Type 2 history of the channels for ``start``..``end``, continuing ``stored``.

    ``daily`` has one row per channel and day it is live (``day``,
    ``channel_id`` and the tracked columns). A version is a maximal run of
    consecutive days with unchanged tracked values (NULL equals NULL); a day
    without a row ends it. The open versions of ``stored`` stand for the day
    before ``start``: a run starting on ``start`` with the same values
    continues one (keeping its key and ``from_date``), and an open version not
    continued closes on the day before ``start``. A run reaching ``end`` stays
    open. New keys depend only on ``channel_id`` and ``from_date``.

    The window runs per channel over already aggregated daily rows, so each
    partition holds at most one row per day of the range whatever the sales
    volume.
    """
    day = F.col("day")
    rows = daily.where((day >= F.lit(start)) & (day <= F.lit(end)))
    w = Window.partitionBy("channel_id").orderBy("day")
    values = F.struct(*[F.col(c) for c in tracked])
    prev_values = F.lag(values).over(w)
    prev_day = F.lag(day).over(w)
    same_as_prev = F.lit(True)
    for c in tracked:
        same_as_prev = same_as_prev & prev_values.getField(c).eqNullSafe(F.col(c))
    starts = prev_day.isNull() | (F.datediff(day, prev_day) != 1) | ~same_as_prev
    marked = rows.withColumn("_start", starts.cast("int"))
    marked = marked.withColumn("_run", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = marked.groupBy("channel_id", "_run").agg(
        F.min("day").alias("from_date"), F.max("day").alias("_last"),
        F.first(values, ignorenulls=False).alias("_v"))
    # Values are constant within a run, so any row of the run carries them.
    runs = runs.select("channel_id", "from_date", "_last", *[F.col(f"_v.{c}").alias(c) for c in tracked])

    open_stored = stored.where(F.col("to_date").isNull())
    closed_stored = stored.where(F.col("to_date").isNotNull())

    first_runs = runs.where(F.col("from_date") == F.lit(start)).alias("r")
    continued = (first_runs.join(open_stored.alias("s"),
                                 (F.col("r.channel_id") == F.col("s.channel_id")) & _same("r", "s", tracked),
                                 "inner")
                 .select(F.col("r.channel_id").alias("channel_id"),
                         F.col("s.channel_key").alias("_key"), F.col("s.from_date").alias("_from")))

    versions = runs.join(continued.withColumn("from_date", F.lit(start)), ["channel_id", "from_date"], "left")
    versions = versions.select(
        F.coalesce(F.col("_key"), channel_key("channel_id", "from_date")).alias("channel_key"),
        "channel_id", *tracked,
        F.coalesce(F.col("_from"), F.col("from_date")).alias("from_date"),
        F.when(F.col("_last") >= F.lit(end), F.lit(None).cast("date")).otherwise(F.col("_last")).alias("to_date"),
    )
    ended = (open_stored.join(continued.select("channel_id", F.col("_key").alias("channel_key")),
                              ["channel_id", "channel_key"], "left_anti")
             .withColumn("to_date", F.lit(start - dt.timedelta(days=1))))
    out = (schemas.conform(closed_stored, schemas.DIM_CHANNEL)
           .unionByName(schemas.conform(ended, schemas.DIM_CHANNEL))
           .unionByName(schemas.conform(versions, schemas.DIM_CHANNEL)))
    return out


def scd2_merge(stored: DataFrame, incoming: DataFrame, day: dt.date, tracked=CHANNEL_TRACKED) -> DataFrame:
    """Merge one day's channels (one row per channel) into the stored dimension.

    Unchanged open versions stay, changed or absent ones close the day before,
    new or changed channels open a version from ``day``. This is the history
    of a one-day range.
    """
    daily = incoming.withColumn("day", F.lit(day))
    return scd2_history(stored, daily, day, day, tracked)


def scd2_violations(dimension: DataFrame) -> DataFrame:
    """Broken type 2 history: several open versions, inverted or overlapping ranges, repeated keys.

    One row per offending row (``check``, ``channel_id``, ``from_date``).
    """
    far = F.lit(dt.date(9999, 12, 31))
    d = dimension.select("channel_key", "channel_id", "from_date", "to_date")
    by_channel = Window.partitionBy("channel_id")
    opens = (d.where(F.col("to_date").isNull())
             .withColumn("_n", F.count(F.lit(1)).over(by_channel))
             .where(F.col("_n") > 1)
             .groupBy("channel_id").agg(F.max("from_date").alias("from_date"))
             .select(F.lit("many_open").alias("check"), "channel_id", "from_date"))
    inverted = (d.where(F.col("to_date") < F.col("from_date"))
                .select(F.lit("inverted").alias("check"), "channel_id", "from_date"))
    # A row overlaps an earlier-starting row when it starts on or before the
    # latest end among the rows that start before it.
    ordered = Window.partitionBy("channel_id").orderBy("from_date", "channel_key").rowsBetween(
        Window.unboundedPreceding, -1)
    ends = d.withColumn("_prev_end", F.max(F.coalesce(F.col("to_date"), far)).over(ordered))
    overlap = (ends.where(F.col("_prev_end") >= F.col("from_date"))
               .select(F.lit("overlap").alias("check"), "channel_id", "from_date"))
    by_key = Window.partitionBy("channel_key").orderBy("from_date", "channel_id")
    dup = (d.withColumn("_rank", F.row_number().over(by_key))
           .where(F.col("_rank") > 1)
           .select(F.lit("dup_key").alias("check"), "channel_id", "from_date"))
    return opens.unionByName(inverted).unionByName(overlap).unionByName(dup).distinct()
