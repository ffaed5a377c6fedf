"""Channel reports over current orders and the daily channel tables.

The time-series reports run windows per channel over rows that are already
one per day and channel, so a window partition holds at most one row per day
of the span however many orders a channel takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import month_key, week_start
from tillstar.functions.money import WIDE_MONEY, sum_or_zero, sum_strict
from tillstar.functions.text import fold_label, trim_lower
from tillstar.operators.joins import bounded_broadcast
from tillstar.operators.orders import lines_per_order, resolve_channel


def _day_number(col: str) -> F.Column:
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date"))


def order_status_daily(orders: DataFrame) -> DataFrame:
    """Orders and charged amount per day and normalised current status."""
    return orders.groupBy("order_date", trim_lower("status").alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), sum_or_zero("final_amount").alias("amount"))


def cancellation_rates(orders: DataFrame) -> DataFrame:
    """Monthly cancellation and return rates per channel (orders with resolved channel)."""
    status = trim_lower("status")
    out = orders.groupBy(month_key("order_date").alias("year_month"), "channel_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(status == "cancelled", 1)).alias("cancelled"),
        F.count(F.when(status == "returned", 1)).alias("returned"))
    return (out.withColumn("cancel_rate", F.col("cancelled") / F.col("orders"))
            .withColumn("return_rate", F.col("returned") / F.col("orders")))


def payment_method_mix(orders: DataFrame) -> DataFrame:
    """Share of orders per normalised payment method within each channel."""
    per = orders.groupBy("channel_id", fold_label("payment_method", "unknown").alias("method")).agg(
        F.count(F.lit(1)).alias("orders"))
    total = per.groupBy("channel_id").agg(F.sum("orders").alias("_all"))
    return per.join(total, "channel_id").select(
        "channel_id", "method", "orders", (F.col("orders") / F.col("_all")).alias("share"))


def basket_sizes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How many orders of each channel have 1, 2, 3, ... distinct lines."""
    per_order = lines_per_order(lines).select("order_id", F.col("_lines").cast("int").alias("basket"))
    sized = orders.select("order_id", "channel_id").join(per_order, "order_id")
    per = sized.groupBy("channel_id", "basket").agg(F.count(F.lit(1)).alias("orders"))
    total = per.groupBy("channel_id").agg(F.sum("orders").alias("_all"))
    return per.join(total, "channel_id").select(
        "channel_id", "basket", "orders", (F.col("orders") / F.col("_all")).alias("share"))


def revenue_ytd(perf: DataFrame) -> DataFrame:
    """Year-to-date running revenue per channel."""
    w = (Window.partitionBy("channel_id", F.year("order_date")).orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return perf.select("order_date", "channel_id", "revenue",
                       F.sum("revenue").over(w).cast(WIDE_MONEY).alias("ytd_revenue"))


def rolling_7day(perf: DataFrame) -> DataFrame:
    """Trailing seven calendar days of revenue per channel; missing days count 0."""
    w = Window.partitionBy("channel_id").orderBy(_day_number("order_date")).rangeBetween(-6, 0)
    return perf.select(
        "order_date", "channel_id",
        F.sum("revenue").over(w).cast(WIDE_MONEY).alias("revenue_7d"),
        (F.sum("revenue").over(w).cast("double") / 7).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days"))


def week_over_week(perf: DataFrame) -> DataFrame:
    """Weekly revenue per channel, the previous week's revenue and the growth rate."""
    weekly = perf.groupBy(week_start("order_date").alias("week_start"), "channel_id").agg(
        F.sum("revenue").cast(WIDE_MONEY).alias("revenue"))
    prev = weekly.select(F.date_add("week_start", 7).alias("week_start"), "channel_id",
                         F.col("revenue").alias("prev_revenue"))
    out = weekly.join(prev, ["week_start", "channel_id"], "left")
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)).otherwise(
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
    return out.select("week_start", "channel_id", "revenue", "prev_revenue", growth.alias("growth"))


def revenue_anomalies(perf: DataFrame, days: int = 28, sigmas: int = 3) -> DataFrame:
    """Channel days whose revenue departs more than ``sigmas`` standard deviations from the last ``days`` days.

    Days without a row count as 0. The test is done exactly in decimals:
    with S1 and S2 the sum and the sum of squares over the window, the day is
    flagged when (n*x - S1)^2 > sigmas^2 * (n*S2 - S1^2) and n*S2 - S1^2 > 0.
    """
    d = _day_number("order_date")
    w = Window.partitionBy("channel_id").orderBy(d).rangeBetween(-days, -1)
    first = Window.partitionBy("channel_id")
    x = F.col("revenue")
    stats = perf.select(
        "order_date", "channel_id", "revenue",
        F.coalesce(F.sum(x).over(w), F.lit(0)).cast("decimal(30,2)").alias("_s1"),
        F.coalesce(F.sum(x * x).over(w), F.lit(0)).cast("decimal(38,4)").alias("_s2"),
        F.min("order_date").over(first).alias("_first"))
    judged = stats.where(F.date_sub("order_date", days) >= F.col("_first"))
    n = F.lit(days)
    spread = (n * F.col("_s2") - F.col("_s1") * F.col("_s1"))
    dev = n * x - F.col("_s1")
    flagged = judged.where((spread > 0) & (dev * dev > F.lit(sigmas * sigmas) * spread))
    mean = F.col("_s1").cast("double") / days
    sd = F.sqrt(spread.cast("double")) / days
    return flagged.select("order_date", "channel_id", "revenue", mean.alias("mean"), sd.alias("sd"),
                          ((x.cast("double") - mean) / sd).alias("z"))


def monthly_net_margin(costs: DataFrame) -> DataFrame:
    """Monthly sums of the daily channel cost model; a sum is NULL if any day is NULL."""
    return costs.groupBy(month_key("order_date").alias("year_month"), "channel_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("order_count").cast("long").alias("order_count"),
        *[sum_strict(c).alias(c) for c in ("gross_revenue", "commission_cost", "cac_cost", "fixed_cost_alloc",
                                           "total_cost", "net_revenue")])


SNAPSHOT_COLUMNS = ("channel_name", "type", "commission_rate", "monthly_fixed_cost", "avg_acquisition_cost")


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Day-to-day changes of the channel snapshots: appeared, disappeared or changed columns."""
    snaps = snapshots.dropDuplicates(["channel_id", "snapshot_date"])
    cur = snaps.select("channel_id", F.col("snapshot_date").alias("day"),
                       *[F.col(c).alias(f"c_{c}") for c in SNAPSHOT_COLUMNS], F.lit(True).alias("_cur"))
    prev = snaps.select("channel_id", F.date_add("snapshot_date", 1).alias("day"),
                        *[F.col(c).alias(f"p_{c}") for c in SNAPSHOT_COLUMNS], F.lit(True).alias("_prev"))
    first_day = snaps.agg(F.min("snapshot_date")).collect()[0][0]
    days = snaps.select(F.col("snapshot_date").alias("day")).distinct().where(F.col("day") > F.lit(first_day))
    both = cur.join(prev, ["channel_id", "day"], "full_outer").join(bounded_broadcast(days, estimate=True), "day")
    changes = [F.when(F.col("_cur") & F.col("_prev").isNull(), F.lit("appeared")),
               F.when(F.col("_prev") & F.col("_cur").isNull(), F.lit("disappeared"))]
    for c in SNAPSHOT_COLUMNS:
        changes.append(F.when(F.col("_cur") & F.col("_prev") & ~F.col(f"c_{c}").eqNullSafe(F.col(f"p_{c}")),
                              F.lit(c)))
    out = both.select(F.col("day").alias("snapshot_date"), "channel_id",
                      F.explode(F.array(*changes)).alias("change"))
    return out.where(F.col("change").isNotNull())


MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december")


def month_close_restatement(headers: DataFrame, channels: DataFrame) -> DataFrame:
    """Orders and revenue per month and channel, as known when the month closed and as known now.

    Each version of an order stands from its ``updated_at`` until the next one. The
    version standing at the close of its own month, the first instant of the next,
    counts in the view at close; the last version counts in today's.
    """
    # Copies are folded before all versions of an order meet in one task.
    versions = headers.select("order_id", "order_date", "channel", "status", "final_amount", "updated_at").distinct()
    until = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    close = F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp")
    standing = versions.withColumn("until", until).select(
        month_key("order_date").alias("year_month"), "channel", "final_amount", (fold_label("status") == "completed").alias("completed"),
        ((F.col("updated_at") < close) & (F.col("until").isNull() | (F.col("until") >= close))).alias("at_close"),
        F.col("until").isNull().alias("now")).where("at_close OR now")
    views = ("at_close", "now")
    totals = resolve_channel(standing, channels).groupBy("year_month", "channel_id").agg(
        *[F.count_if(v).alias(f"orders_{v}") for v in views],
        *[F.count_if(F.col(v) & F.col("completed")).alias(f"completed_{v}") for v in views],
        *[sum_or_zero(F.when(F.col(v), F.col("final_amount"))).alias(f"revenue_{v}") for v in views])
    return totals.withColumn("revenue_change", (F.col("revenue_now") - F.col("revenue_at_close")).cast("decimal(28,2)"))


def target_attainment(orders: DataFrame, targets: DataFrame, channels: DataFrame) -> DataFrame:
    """Orders and revenue per month and channel against the targets set for them.

    ``orders`` are current orders with ``channel_id``. Several targets of a month add
    up. Months or channels with only a target or only orders are kept; targets
    whose month is not an English month name are not.
    """
    actual = orders.groupBy(month_key("order_date").alias("year_month"), "channel_id").agg(
        F.count(F.lit(1)).alias("orders"), sum_or_zero("final_amount").alias("revenue"))
    month = F.array_position(F.array(*map(F.lit, MONTHS)), fold_label("month"))
    planned = (resolve_channel(targets.withColumn("month", month).where("month > 0"), channels)
               .groupBy((F.col("year") * 100 + F.col("month")).cast("int").alias("year_month"), "channel_id")
               .agg(F.sum("target_orders").alias("target_orders"),
                    F.sum("target_revenue").cast("decimal(28,2)").alias("target_revenue")))

    def share(value: str, target: str) -> F.Column:
        return F.when(F.col(target) != 0, F.col(value).cast("double") / F.col(target).cast("double"))

    out = actual.join(planned, ["year_month", "channel_id"], "full").select(
        "year_month", "channel_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"), "target_orders", "target_revenue")
    return out.withColumns({"orders_attainment": share("orders", "target_orders"),
                            "revenue_attainment": share("revenue", "target_revenue")})
