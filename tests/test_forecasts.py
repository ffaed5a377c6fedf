"""Forecasts against what happened afterwards, and on histories too short to learn from."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.operators.forecasts import expected_spend, expected_units, replenishment
from tillstar.sources.tables import Sources


@pytest.fixture(params=["sf0001", "sf001", "odd"])
def sources(spark, request):
    return Sources(spark, request.getfixturevalue(request.param))


def _sums(frame, key, value, after, until):
    inside = (F.col("order_date") > F.lit(after)) & (F.col("order_date") <= F.lit(until))
    return {r[0]: float(r[1] or 0) for r in frame.where(inside).groupBy(key).agg(F.sum(value)).collect()}


def test_short_and_empty_histories(spark):
    end = dt.date(2024, 1, 10)
    sales = spark.createDataFrame([("a", end, 3), ("b", dt.date(2024, 1, 1), None), ("c", end, -2)], "product_id string, order_date date, units int")
    assert {r[0]: r[1] for r in expected_units(sales, end).collect()} == {"a": 3.0, "b": 0.0, "c": 0.0}
    assert expected_units(sales.limit(0), end).collect() == []
    products = spark.createDataFrame([("a", "s", 1), ("x", None, -4), ("y", "s", None)], "product_id string, supplier string, stock int")
    plan = {r.product_id: (r.expected_units, r.order_units) for r in replenishment(products, expected_units(sales, end)).collect()}
    assert plan == {"a": (3.0, 2), "x": (0.0, 4), "y": (0.0, None)}
    orders = sales.select(F.col("product_id").alias("customer_id"), "order_date", F.col("units").alias("amount"))
    assert {r[0] for r in expected_spend(orders, end).collect()} == {"a", "b", "c"}
    assert expected_spend(orders.limit(0), end).collect() == []
