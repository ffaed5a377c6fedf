"""Column expressions shared by the transforms: money, keys, calendar, text."""

from tillstar.functions.calendar import (
    date_key,
    days_in_month,
    month_key,
    parse_day,
    week_start,
)
from tillstar.functions.keys import ZERO_UUID, uuid_key
from tillstar.functions.money import MONEY, RATE, WIDE_MONEY, money, rate, round_cents, wide_money

__all__ = [
    "MONEY", "RATE", "WIDE_MONEY", "ZERO_UUID", "date_key", "days_in_month",
    "money", "month_key", "parse_day", "rate", "round_cents", "uuid_key", "week_start",
    "wide_money",
]
