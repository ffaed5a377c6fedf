"""Charges are spread over lines to the cent (rows made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from tillstar.operators.profit import charged_lines

STAGED = ("order_date date, order_id string, order_item_id string, channel_id int, product_id string, "
          "subtotal decimal(18,2), cost_at_sale decimal(18,2)")


@pytest.mark.parametrize("subtotals,charge,expected", [
    (["10.00", "10.00", "10.00"], "29.00", ["9.66", "9.67", "9.67"]),
    (["10.00", "20.00"], "30.00", ["10.00", "20.00"]),
    (["0.00", None, "0.00"], "1.00", ["0.34", "0.33", "0.33"]),
    (["5.00", "-1.00"], "4.05", ["5.04", "-0.99"]),
    (["0.00", "7.50"], "0.00", ["0.00", "0.00"]),
    (["3.00"], None, [None]),
])
def test_lines_add_up_to_the_charge(spark, subtotals, charge, expected):
    def money(value):
        return None if value is None else Decimal(value)

    staged = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "o", str(i), 1, "p", money(v), Decimal(1)) for i, v in enumerate(subtotals)], STAGED)
    orders = spark.createDataFrame([("o", money(charge))], "order_id string, final_amount decimal(18,2)")
    got = charged_lines(staged, orders).orderBy("order_item_id").collect()
    assert [r.charged_amount for r in got] == [money(v) for v in expected]
    assert [r.charged_profit for r in got] == [None if v is None else money(v) - 1 for v in expected]
