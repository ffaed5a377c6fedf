"""Customer reports over the current order versions.

Guest checkouts (NULL ``customer_id``) are left out of per-customer results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import sum_or_zero
from tillstar.functions.text import trim_lower
from tillstar.operators.ranking import count_below
from tillstar.session import checkpoint_dir


def _month_index(col: str) -> F.Column:
    return F.year(col) * 12 + F.month(col)


def order_summary(orders: DataFrame) -> DataFrame:
    """Orders, completed orders, revenue and first and last order day per customer."""
    known = orders.where(F.col("customer_id").isNotNull())
    return known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(trim_lower("status") == "completed", 1)).alias("completed_orders"),
        sum_or_zero("final_amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def rfm_scores(summary: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 relative to all customers.

    A score is 1 + floor(5 * s / N) with s the customers strictly worse:
    a longer time since the last order, fewer orders, less revenue.
    """
    base = summary.select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"), F.col("revenue").alias("monetary"),
    )
    # Scoring reads the per-customer rows several times; a reliable checkpoint
    # cuts them off from the order scan so a lost executor recomputes nothing.
    checkpoint_dir(base.sparkSession)
    base = base.checkpoint(eager=True)
    total = base.count()
    # Worse recency means more days, so rank the negated days.
    scored = base.withColumn("_neg_recency", -F.col("recency_days"))
    scored = count_below(scored, "_neg_recency", "_s_r")
    scored = count_below(scored, "frequency", "_s_f")
    scored = count_below(scored, "monetary", "_s_m")

    def score(c: str) -> F.Column:
        return (F.floor(F.col(c) * 5 / F.lit(total)) + 1).cast("int")

    out = scored.select("customer_id", "recency_days", "frequency", "monetary",
                        score("_s_r").alias("r_score"), score("_s_f").alias("f_score"),
                        score("_s_m").alias("m_score"))
    return out.withColumn("rfm", F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers active in each month after their first order month, per cohort."""
    months = (orders.where(F.col("customer_id").isNotNull())
              .select("customer_id", _month_index("order_date").alias("_m")).distinct())
    first = months.groupBy("customer_id").agg(F.min("_m").alias("_c"))
    joined = months.join(first, "customer_id")
    active = joined.groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = active.join(sizes, "_c")
    cohort = ((F.floor((F.col("_c") - 1) / 12)) * 100 + (F.col("_c") - 1) % 12 + 1).cast("int")
    return out.select(cohort.alias("cohort"), F.col("months_since").cast("int"), "cohort_size", "active",
                      (F.col("active") / F.col("cohort_size")).alias("retention"))


def new_vs_returning(orders: DataFrame) -> DataFrame:
    """Per day: customers ordering, how many for the first time, and guest orders."""
    days = (orders.where(F.col("customer_id").isNotNull())
            .select("customer_id", "order_date").distinct())
    first = days.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    per_day = days.join(first, "customer_id").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("order_date") == F.col("_first"), 1)).alias("new_customers"))
    guests = (orders.where(F.col("customer_id").isNull()).groupBy("order_date")
              .agg(F.countDistinct("order_id").alias("guest_orders")))
    out = per_day.join(guests, "order_date", "left")
    return out.select("order_date", "customers", "new_customers",
                      (F.col("customers") - F.col("new_customers")).alias("returning_customers"),
                      F.coalesce("guest_orders", F.lit(0)).cast("long").alias("guest_orders"))
