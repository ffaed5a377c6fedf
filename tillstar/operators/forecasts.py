"""Totals expected over the coming weeks, for single products and customers.

Both forecasts are learnt from the whole history: one aggregation makes a row per
product or customer, and all that reaches the driver are sums over everybody.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import checkpoint_dir

# ---- demand per product ------------------------------------------------------------------

PERIODS_A_YEAR = 13
LEVEL_PERIODS = (1, 2, 3, 6, 13)
TEST_PERIODS = 4


def _season(totals: list[float], at: int, periods: int) -> float:
    """How the period ``at`` should compare with the ``periods`` before it, as a year earlier.

    ``totals`` go back in time. Without a year of history the season is unknown and 1.
    """
    before = totals[at + 1 + PERIODS_A_YEAR:at + 1 + PERIODS_A_YEAR + periods]
    usual = sum(before) / len(before) if before else 0.0
    return min(3.0, max(1 / 3, totals[at + PERIODS_A_YEAR] / usual)) if usual > 0 else 1.0


def expected_units(sales: DataFrame, end: dt.date, days: int = 28) -> DataFrame:
    """Units each product of ``sales`` should sell in the ``days`` after ``end`` together.

    ``sales`` has product_id, order_date and units. A product's level is its mean
    over the last periods of that length, times the season of all products a year
    earlier. How many periods to average is chosen by forecasting the latest ones
    from those before them. Products that sell rarely keep a small level.
    """
    sales = sales.where(F.col("order_date") <= F.lit(end))
    first = sales.agg(F.min("order_date")).first()[0]
    count = max(1, ((end - first).days + 1) // days) if first else 1
    period = F.floor(F.datediff(F.lit(end), "order_date") / days).cast("int")
    by_period = sales.groupBy("product_id", period.alias("period")).agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("double").alias("units"))
    checkpoint_dir(sales.sparkSession)
    past = by_period.where(F.col("period") < count).groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "units"))).alias("sold")).select("product_id", F.transform(
            F.sequence(F.lit(0), F.lit(count - 1)), lambda p: F.coalesce(F.element_at("sold", p), F.lit(0.0))).alias("past")).checkpoint()
    totals = [t or 0.0 for t in past.agg(*[F.sum(F.get("past", F.lit(p))) for p in range(count)]).first()]

    def forecast(at: int, periods: int) -> Column:
        used = min(periods, count - at - 1)
        level = F.aggregate(F.slice("past", at + 2, used), F.lit(0.0), lambda total, x: total + x) / used
        return F.greatest(level * _season(totals, at, periods), F.lit(0.0)) if at + PERIODS_A_YEAR < count else F.greatest(level, F.lit(0.0))

    tests = range(min(TEST_PERIODS, count - 1))
    best = LEVEL_PERIODS[0]
    if tests:
        errors = past.agg(*[F.sum(sum(F.abs(forecast(at, n) - F.get("past", F.lit(at))) for at in tests)) for n in LEVEL_PERIODS]).first()
        best = min(zip((e or 0.0 for e in errors), LEVEL_PERIODS))[1]
    return past.select("product_id", forecast(-1, best).alias("expected_units"))


def replenishment(products: DataFrame, expected: DataFrame) -> DataFrame:
    """Units of each product to order, so that its stock covers the expected sales."""
    units = F.coalesce("expected_units", F.lit(0.0))
    return products.join(expected, "product_id", "left").select(
        "product_id", "supplier", "stock", units.alias("expected_units"),
        F.when(F.col("stock").isNotNull(), F.greatest(F.ceil(units) - F.col("stock"), F.lit(0))).cast("long").alias("order_units"))


# ---- spend per customer --------------------------------------------------------------------

# Orders of an average customer that each customer's own history is mixed with.
PRIOR_ORDERS = 2.0
# Silence since the last order, in gaps the customer usually leaves between orders.
SILENCE = (0.25, 0.5, 1.0, 2.0, 4.0)


def expected_spend(orders: DataFrame, end: dt.date, days: int = 90, windows: int = 2) -> DataFrame:
    """What each customer known by ``end`` should spend in the ``days`` after it together.

    ``orders`` has customer_id, order_date and amount, one row per order. The
    forecast multiplies the customer's order rate, mean order value and the season a
    year earlier with the share of such forecasts that came true, in the last
    ``windows`` windows, for customers who had been silent as long. That share
    falls where customers have dropped out.
    """
    checkpoint_dir(orders.sparkSession)
    orders = orders.where((F.col("order_date") <= F.lit(end)) & F.col("customer_id").isNotNull()).select(
        "customer_id", "order_date", F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("amount"))
    ends = [end - dt.timedelta(days=days * k) for k in range(windows + 1)]

    def between(after: dt.date | None, until: dt.date, value: str = "amount") -> Column:
        inside = F.col("order_date") <= F.lit(until)
        return F.when(inside if after is None else inside & (F.col("order_date") > F.lit(after)), F.col(value))

    def total(after: dt.date | None, until: dt.date) -> Column:
        return F.coalesce(F.sum(between(after, until)), F.lit(0.0))

    each = []
    for k, day in enumerate(ends):
        each += [F.count(between(None, day)).alias(f"n{k}"), total(None, day).alias(f"sum{k}"),
                 F.max(between(None, day, "order_date")).alias(f"last{k}"), total(day, day + dt.timedelta(days=days)).alias(f"next{k}")]
    customers = orders.groupBy("customer_id").agg(*each).checkpoint()
    year = dt.timedelta(days=365)
    first, *spent = orders.agg(F.min("order_date"), *[c for day in ends for c in (
        total(day - year, day - year + dt.timedelta(days=days)), total(day - year, day))]).first()
    sums = customers.agg(*[c for k in range(len(ends)) for c in (F.sum(f"n{k}"), F.sum(f"sum{k}"), F.count_if(F.col(f"n{k}") > 0))]).first()

    views = []
    for k, day in enumerate(ends):
        n, amount, known = sums[3 * k:3 * k + 3]
        if not known:
            break
        span = (day - first).days + 1
        window, whole = spent[2 * k:2 * k + 2]
        season = window / whole * 365 / days if first <= day - year and whole > 0 else 1.0
        rate = (F.col(f"n{k}") + PRIOR_ORDERS) / (span + PRIOR_ORDERS * span * known / n)
        value = (F.col(f"sum{k}") + PRIOR_ORDERS * amount / n) / (F.col(f"n{k}") + PRIOR_ORDERS)
        silence = F.datediff(F.lit(day), f"last{k}") * rate
        band = sum((silence >= limit).cast("int") for limit in SILENCE)
        views.append(F.struct(F.lit(k).alias("window"), (F.col(f"n{k}") > 0).alias("known"), band.alias("band"),
                              (rate * value * days * season).alias("plain"), F.col(f"next{k}").alias("next")))
    if not views:
        return customers.select("customer_id", F.lit(0.0).alias("expected_spend"))

    shares = {r.band: r for r in customers.select(F.inline(F.array(*views))).where("known AND window > 0")
              .groupBy("band").agg(F.sum("plain").alias("plain"), F.sum("next").alias("next")).collect()}
    plain, came = (sum(r[c] for r in shares.values()) for c in ("plain", "next"))
    overall = came / plain if plain > 0 else 1.0
    # A band with little history leans on the overall share.
    by_band = [(shares[b].next + 0.05 * came) / (shares[b].plain + 0.05 * plain) if b in shares and plain > 0 else overall
               for b in range(len(SILENCE) + 1)]
    now = customers.select("customer_id", views[0].alias("now"))
    return now.select("customer_id", F.greatest(
        F.col("now.plain") * F.get(F.array(*map(F.lit, by_band)), F.col("now.band")), F.lit(0.0)).alias("expected_spend"))
