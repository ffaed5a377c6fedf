"""Operators without reference SQL: ranking, approximations, sampling, baskets, models."""

import datetime as dt
import itertools
import math
import re

import numpy as np
from pyspark.sql import functions as F

from tillstar.operators import approx, ranking, staging
from tillstar.operators.joins import likely_among
from tillstar.operators.orders import current_orders, in_range, likely_versions, order_versions, resolve_channel
from tillstar.plans.staging import FEED_FROM, FEED_TO, lines_to_compare
from tillstar.sources.tables import Sources


def test_count_below_matches_brute_force(spark):
    # Values made up for the test, with ties, NULLs and negatives.
    values = [(i, v) for i, v in enumerate([5, 3, 3, None, -2, 8, 8, 8, 0, 5, 11, -2])]
    df = spark.createDataFrame(values, "id int, v int")
    got = {r.id: r.n_below for r in ranking.count_below(df, "v", buckets=3).collect()}
    for i, v in values:
        expected = None if v is None else sum(1 for _, w in values if w is not None and w < v)
        assert got[i] == expected


def _exact_customers(spark, sf):
    s = Sources(spark, sf)
    orders = resolve_channel(current_orders(s.order_headers()), s.channels()).where(F.col("customer_id").isNotNull())
    return {(r[0], r[1]): r[2] for r in orders.groupBy(
        (F.year("order_date") * 100 + F.month("order_date")).alias("ym"), "channel_id")
        .agg(F.countDistinct("customer_id")).collect()}


def test_bernoulli_sample_ignores_partitioning(spark):
    df = spark.range(0, 20000).withColumn("k", F.col("id").cast("string"))
    a = {r.id for r in approx.bernoulli_sample(df.repartition(3), 0.05, 9, "k").collect()}
    b = {r.id for r in approx.bernoulli_sample(df.repartition(11), 0.05, 9, "k").collect()}
    assert a == b and 700 < len(a) < 1300


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_change_feed_compares_few_lines(spark, sf001):
    source = Sources(spark, sf001)
    some = lines_to_compare(source, FEED_FROM, FEED_TO)
    assert some.count() < source.order_lines().count() / 2
    assert "Exchange hashpartitioning(item_id" not in _plan(some)


def test_lines_of_other_days_are_dropped_before_the_copies_are_folded(spark, sf0001):
    source, day = Sources(spark, sf0001), dt.date(2024, 3, 4)
    staged = staging.sales_transactions(source.order_headers(), source.order_lines(), source.products(),
                                        source.channels(), day, day)
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    below_fold = plan[re.search(r"Aggregate \[[^\]]*item_id", plan).start():]
    assert re.search(r"Join LeftSemi.*rightHint=\(strategy=broadcast\)", below_fold)


def test_filter_keeps_every_match_and_few_others(spark):
    rows = spark.range(50_000).select(F.col("id").cast("string").alias("order_id"))
    ids = rows.where("order_id % 10 = 3")
    left = {int(r[0]) for r in likely_among(rows, ids, "order_id", 5_000).collect()}
    assert {n for n in range(50_000) if n % 10 == 3} <= left
    assert len(left) < 10_000


def test_versions_of_a_range_are_found_without_a_shuffle_of_the_headers(spark):
    day, other = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    rows = [("moved", day, 1), ("moved", other, 2), ("stays", day, 1), ("later", other, 1), (None, day, 1)]
    headers = spark.createDataFrame(rows, "order_id string, order_date date, updated_at int")
    assert sorted(order_versions(headers, in_range(day, day)).collect()) == [rows[0], rows[1], rows[2]]
    assert sorted(order_versions(headers, in_range(day, other)).collect()) == sorted(rows[:4])
    assert [r.order_id for r in current_orders(headers, day, day).collect()] == ["stays"]
    likely, _ = likely_versions(headers, in_range(day, day))
    assert "hashpartitioning(order_id" not in likely._jdf.queryExecution().executedPlan().toString()
