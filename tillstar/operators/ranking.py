"""Ranking a value against all rows without a single-partition window.

A plain ``rank() over (order by v)`` puts every row in one task. Here the
distinct values are counted first (a partial aggregate) and cut into buckets
at approximate quantile boundaries fixed up front, so a value's bucket is a
pure function of the value and survives recomputation. A value's count of
smaller rows is a running sum inside its bucket plus the total of all earlier
buckets; only one total per bucket is combined across buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def count_below(df: DataFrame, value: str, out: str = "n_below", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly smaller.

    Rows with equal values get equal counts; NULL values get NULL.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    as_double = F.col(value).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(hist.select(as_double.alias("_v")).approxQuantile("_v", probs, 0.001)))
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + (as_double > F.lit(b)).cast("int")
    hist = hist.withColumn("_b", bucket)
    local = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("_local", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    # At most ``buckets`` rows: each bucket's total and the total of the buckets before it.
    totals = hist.groupBy("_b").agg(F.sum("_n").alias("_t"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_t").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0))).select("_b", "_off")
    ranks = (ranked.join(F.broadcast(offsets), "_b")
             .select(value, (F.col("_off") + F.col("_local")).cast("long").alias(out)))
    return df.join(ranks, value, "left")
