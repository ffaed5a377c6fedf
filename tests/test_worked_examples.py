"""Hand-worked examples of the business rules, on small rows built here.

The rows are a small made-up shop: two or three channels, a few orders and
lines, with amounts chosen so the expected values can be checked by hand.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.operators import dimensions, staging

D = dt.date(2025, 3, 11)
TS = dt.datetime(2025, 3, 11, 18, 30, 0)


def _headers(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_HEADERS)


def _channels(spark):
    # Made up for the test; 3100 and 9300 a month are 100 and 300 a day in March.
    rows = [
        (1, "Web shop", "Digital", Decimal("0.0800"), Decimal("3100.00"), Decimal("12.50")),
        (2, "High street", "Store", Decimal("0.0000"), Decimal("9300.00"), Decimal("4.00")),
        (3, "Phone orders", "Digital", Decimal("0.0250"), Decimal("620.00"), None),
    ]
    return spark.createDataFrame(rows, schemas.CHANNELS)


def _order(oid, channel, final, day=D, status="Completed", updated=TS):
    return (oid, day, "C1", None, None, channel, final, Decimal("0.00"), final, "Cash", status, updated)


def test_line_amounts_and_profit(spark):
    headers = _headers(spark, [_order("A7", 1, Decimal("90.00")), _order("B3", 2, Decimal("42.00"))])
    lines = spark.createDataFrame([
        ("L1", "A7", "kettle", 3, Decimal("19.90"), None, Decimal("9.70")),
        ("L2", "A7", "lamp", 1, Decimal("45.00"), None, Decimal("5.00")),
        ("L3", "B3", "mug", 4, Decimal("7.25"), None, None),
        ("L4", "B3", "unlisted", 2, Decimal("6.50"), None, None),
        ("L4", "B3", "unlisted", 2, Decimal("6.50"), None, None),
    ], schemas.ORDER_LINES)
    products = spark.createDataFrame([
        ("kettle", "Kettle", "home", "b", Decimal("12.00"), None, None, None),
        ("lamp", "Lamp", "home", "b", Decimal("31.50"), None, None, None),
        ("mug", "Mug", "home", "b", Decimal("5.00"), None, None, None),
    ], schemas.PRODUCTS)
    out = {r.order_item_id: r for r in staging.sales_transactions(
        headers, lines, products, _channels(spark), D, D, TS).collect()}
    amounts = {i: (r.subtotal, r.cost_at_sale, r.profit_amount) for i, r in out.items()}
    assert amounts == {
        "L1": (Decimal("50.00"), Decimal("36.00"), Decimal("14.00")),
        "L2": (Decimal("40.00"), Decimal("31.50"), Decimal("8.50")),
        "L3": (Decimal("29.00"), Decimal("20.00"), Decimal("9.00")),
        # An unknown product costs nothing: the whole net amount is profit.
        "L4": (Decimal("13.00"), Decimal("0.00"), Decimal("13.00")),
    }
    assert out["L3"].discount_amount == Decimal("0.00")


def test_channel_cost_model_in_a_31_day_month(spark):
    headers = _headers(spark, [
        _order("A7", 1, Decimal("90.00")), _order("B3", 2, Decimal("42.00")),
        _order("C1", 3, Decimal("55.00")), _order("D4", 7, Decimal("18.00")), _order("E9", None, None),
    ])
    lines = spark.createDataFrame(
        [(f"L{n}", order, "mug", 1, Decimal("2.00"), None, None) for n, order in enumerate(["A7", "A7", "A7", "B3"])],
        schemas.ORDER_LINES)
    out = {r.channel_id: r for r in staging.channel_costs(headers, lines, _channels(spark), D, D).collect()}
    costs = {c: (out[c].items, out[c].commission_cost, out[c].cac_cost, out[c].fixed_cost_alloc, out[c].total_cost,
                 out[c].net_revenue) for c in (1, 2)}
    assert costs == {
        1: (3, Decimal("7.20"), Decimal("12.50"), Decimal("100.00"), Decimal("119.70"), Decimal("-29.70")),
        2: (1, Decimal("0.00"), Decimal("4.00"), Decimal("300.00"), Decimal("304.00"), Decimal("-262.00")),
    }
    # A NULL acquisition cost makes the acquisition cost, the total and the net NULL.
    assert out[3].cac_cost is None and out[3].total_cost is None and out[3].net_revenue is None
    # Two unmatched channels on one day give one unknown row, without lines.
    assert out[0].order_count == 2 and out[0].items is None and out[0].gross_revenue == Decimal("18.00")
    perf = {r.channel_id: r for r in staging.channel_performance(headers, _channels(spark), D, D, TS).collect()}
    assert perf[0].channel_name == "UNKNOWN" and perf[0].order_count == 2
    assert perf[3].customer_acquisition_cost == Decimal("0.00")


def test_latest_version_moves_an_order(spark):
    later = dt.datetime(2025, 3, 14, 8, 0, 0)
    headers = _headers(spark, [
        _order("O1", 1, Decimal("100.00")),
        _order("O1", 2, Decimal("90.00"), day=dt.date(2025, 3, 12), status="cancelled", updated=later),
        _order("O1", 2, Decimal("90.00"), day=dt.date(2025, 3, 12), status="cancelled", updated=later),
    ])
    perf = staging.channel_performance(headers, _channels(spark), load_ts=TS).collect()
    assert [(r.order_date, r.channel_id, r.order_count, r.revenue) for r in perf] == [
        (dt.date(2025, 3, 12), 2, 1, Decimal("90.00"))]


def test_replayed_history_of_channels_selling_on_some_days(spark):
    # Days of March 2025 on which each channel sold, made up for the test.
    sold = {1: [3, 4, 5, 8, 9, 12], 2: [3, 5, 6, 7, 10, 11, 12], 3: [4, 5, 9]}
    rows = [(dt.date(2025, 3, d), c, f"ch{c}", "t", Decimal("0.0100"), Decimal("1.00"), Decimal("1.00"), 1, 1)
            for c, days in sold.items() for d in days]
    daily = spark.createDataFrame(rows, "day date, channel_id int, channel_name string, channel_type string, "
                                        "commission_rate decimal(6,4), monthly_fixed_cost decimal(18,2), "
                                        "customer_acquisition_cost decimal(18,2), is_active int, is_digital int")
    stored = spark.createDataFrame([], schemas.DIM_CHANNEL)
    hist = dimensions.scd2_history(stored, daily, dt.date(2025, 3, 3), dt.date(2025, 3, 12))
    got = sorted((r.channel_id, r.from_date.day, r.to_date.day if r.to_date else None) for r in hist.collect())
    assert got == [
        (1, 3, 5), (1, 8, 9), (1, 12, None), (2, 3, 3), (2, 5, 7), (2, 10, None), (3, 4, 5), (3, 9, 9),
    ]
    keys = [r.channel_key for r in hist.collect()]
    assert len(set(keys)) == len(keys) and all(len(k) == 36 for k in keys)


def test_calendar_rows_and_iso_weeks(spark):
    cal = {r.full_date: r for r in dimensions.date_dimension(
        spark, dt.date(2024, 12, 29), dt.date(2027, 1, 2)).collect()}
    r = cal[dt.date(2025, 1, 19)]
    assert tuple(r) == (20250119, dt.date(2025, 1, 19), 1, "Sun", 3, 1, "Jan", 1, 2025, 1)
    assert cal[dt.date(2024, 12, 30)].week_of_year == 1 and cal[dt.date(2024, 12, 30)].year == 2024
    assert cal[dt.date(2027, 1, 1)].week_of_year == 53
    assert dimensions.date_dimension(spark, dt.date(2025, 1, 2), dt.date(2025, 1, 1)).count() == 0


def test_product_keys_are_stable_and_distinct(spark):
    products = spark.createDataFrame([(f"P{i}", "n", None, None, None, None, None, None) for i in range(50)],
                                     schemas.PRODUCTS)
    a = {r.product_id: r.product_key for r in dimensions.product_dimension(products).collect()}
    b = {r.product_id: r.product_key for r in dimensions.product_dimension(products.orderBy(F.desc("product_id")))
         .collect()}
    assert a == b and len(set(a.values())) == 50
    assert "00000000-0000-0000-0000-000000000000" not in a.values()


def test_random_product_keys_are_uuids(spark):
    products = spark.createDataFrame([(f"P{i}", "n", None, None, None, None, None, None) for i in range(20)],
                                     schemas.PRODUCTS)
    keys = [r.product_key for r in dimensions.product_dimension(products, random_keys=True).collect()]
    assert len(set(keys)) == 20 and all(len(k) == 36 and k.count("-") == 4 for k in keys)


def test_conform_reorders_casts_and_fills(spark):
    # A made-up partial channel row with its columns out of order.
    df = spark.createDataFrame([("2", "Web", 1)], "commission_rate string, channel_name string, channel_id int")
    out = schemas.conform(df, schemas.CHANNELS, defaults={"type": F.lit("UNKNOWN")})
    assert out.columns == [f.name for f in schemas.CHANNELS.fields]
    row = out.collect()[0]
    assert (row.channel_id, row.channel_name, row.type, row.commission_rate, row.avg_acquisition_cost) == (
        1, "Web", "UNKNOWN", Decimal("2.0000"), None)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schemas.CHANNELS]


def test_key_violations_find_repeats_and_nulls(spark):
    # Made-up keys: one repeated pair, one NULL part, one clean pair.
    df = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", None), ("c", "2")], "order_id string, item_id string")
    got = sorted((r.order_id, r.item_id, r.copies) for r in schemas.key_violations(df, ("order_id", "item_id"))
                 .collect())
    assert got == [("a", "1", 2), ("b", None, 1)]
