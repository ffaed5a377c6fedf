"""Stored tables: whole versions, refused and stopped loads, reruns, moved orders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.operators import dimensions, staging
from tillstar.plans.common import DEFAULT_LOAD_TS
from tillstar.plans.warehouse import (
    ControlTotalsError,
    Warehouse,
    load_day,
    load_range,
    load_staging_range,
    refresh_quarantine,
    reload_late_rows,
    require_control_totals,
)
from tillstar.session import scratch_root
from tillstar.sinks.versions import OvertakenError, TableStore
from tillstar.sources.tables import Sources

# Three consecutive business days that have orders in the smallest extract.
D1, D2, D3 = dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 4)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _state(wh):
    """All stored rows that a load decides."""
    return [_rows(t) for t in (wh.sales_transactions(), wh.channel_performance(), wh.fact_sales(), wh.dim_channel()[0])]


@pytest.fixture
def new_warehouse(spark):
    return lambda: Warehouse(spark, scratch_root(spark, "test"))


# ---- versions of any tables --------------------------------------------------------------

PARTS = schemas.StructType([schemas.StructField("value", schemas.IntegerType()), schemas.StructField("day", schemas.IntegerType())])


def _values(store, number=None):
    return _rows(store.read(store.version(number), "t", PARTS, (PARTS["day"],)))


def test_versions_replace_partitions_and_earlier_ones_can_be_read(spark):
    store = TableStore(spark, scratch_root(spark, "test"))
    assert _values(store) == []
    with store.change() as draft:
        store.write(draft, "t", spark.createDataFrame([(1, 1), (2, 2)], PARTS), ("day",))
        assert _values(store) == []
    with store.change() as draft:
        store.write(draft, "t", spark.createDataFrame([(3, 2), (4, 3)], PARTS), ("day",), replaced=lambda v: v["day"] in "123")
        draft.notes["by"] = "second"
    assert _values(store) == [(3, 2), (4, 3)] and _values(store, 1) == [(1, 1), (2, 2)]
    assert len(store.unused_loads()) == 1 and store.unused_loads(keep=2) == []
    assert store.version().notes == {"by": "second"}


def test_failed_and_overtaken_changes_publish_nothing(spark):
    store = TableStore(spark, scratch_root(spark, "test"))
    with pytest.raises(ZeroDivisionError), store.change() as draft:
        store.write(draft, "t", spark.createDataFrame([(1, 1)], PARTS), ("day",))
        1 / 0
    assert store.published() == [] and "ZeroDivisionError" in store.failures()[1]
    with pytest.raises(OvertakenError), store.change() as slow:
        with store.change() as fast:
            store.write(fast, "t", spark.createDataFrame([(2, 1)], PARTS), ("day",))
        store.write(slow, "t", spark.createDataFrame([(3, 1)], PARTS), ("day",))
    assert _values(store) == [(2, 1)]
    with pytest.raises(ValueError, match="outside"), store.change() as draft:
        store.write(draft, "t", spark.createDataFrame([(9, 1)], PARTS), ("day",), replaced=lambda v: False)
    assert store.published() == [3]


def test_rewriting_reaches_all_versions_and_files(spark):
    root = scratch_root(spark, "test")
    store = TableStore(spark, root)
    for value in (1, 2):
        with store.change() as draft:
            store.write(draft, "t", spark.createDataFrame([(value, 1), (7, value + 1)], PARTS), ("day",),
                        replaced=lambda v: v["day"] == "1")
    # A load that stopped before it was published.
    store.write(store.version(), "t", spark.createDataFrame([(7, 9)], PARTS), ("day",))

    def without_sevens(rows):
        return rows.withColumn("value", F.when(F.col("value") != 7, F.col("value")))

    change = ("t", PARTS, (PARTS["day"],), lambda rows: rows.where("value = 7"), without_sevens)
    assert store.rewrite_stored(*change) == 3
    assert spark.read.parquet(f"{root}/t").where("value = 7").count() == 0
    assert _values(store, 1) == [(1, 1), (None, 2)] and _values(store) == [(2, 1), (None, 2), (None, 3)]
    assert store.rewrite_stored(*change) == 0


# ---- the warehouse -------------------------------------------------------------------------

def test_rerun_of_days_changes_nothing_and_vanished_day_is_cleared(spark, sf0001, new_warehouse):
    wh = new_warehouse()
    load_staging_range(spark, sf0001, wh.root, D1, D3, load_ts=DEFAULT_LOAD_TS)
    first = _rows(wh.sales_transactions())
    assert {r[1] for r in first} == {D1, D2, D3}
    load_staging_range(spark, sf0001, wh.root, D2, D2, load_ts=DEFAULT_LOAD_TS)
    assert _rows(wh.sales_transactions()) == first
    gone = Sources(spark, sf0001).order_headers().where(F.col("order_date") != F.lit(D2))
    load_staging_range(spark, sf0001, wh.root, D2, D2, load_ts=DEFAULT_LOAD_TS, headers=gone)
    assert _rows(wh.sales_transactions()) == [r for r in first if r[1] != D2]
    assert {r[2] for r in _rows(wh.channel_performance())} == {D1, D3}


class DoubledLines(Sources):
    """A made-up extract that delivers every line twice, the second time at another price."""

    def order_lines(self):
        lines = super().order_lines()
        return lines.unionByName(lines.withColumn("unit_price", F.col("unit_price") + 1))


def test_load_with_repeated_keys_is_refused_and_readers_see_the_earlier_version(spark, sf0001, new_warehouse):
    wh = new_warehouse()
    load_day(spark, sf0001, wh.root, D1, load_ts=DEFAULT_LOAD_TS)
    before = _state(wh)
    with pytest.raises(schemas.KeyViolationError):
        load_day(spark, sf0001, wh.root, D1, load_ts=DEFAULT_LOAD_TS, sources=DoubledLines(spark, sf0001))
    assert _state(wh) == before and "KeyViolationError" in wh.store.failures()[2]


def test_unequal_control_totals_stop_a_load(spark, sf0001, new_warehouse):
    wh = new_warehouse()
    load_day(spark, sf0001, wh.root, D1, load_ts=DEFAULT_LOAD_TS)
    with pytest.raises(ControlTotalsError), wh.draft() as draft:
        # The fact keeps a line that staging no longer has.
        some = draft.sales_transactions().where(F.col("order_item_id") != draft.sales_transactions().first()["order_item_id"])
        draft.store.write(draft.pinned, "stg_sales_transactions", some, ("order_date",))
        require_control_totals(draft, [D1])
    assert wh.store.published() == [1]


class StoppedSources(Sources):
    """An extract whose lines can be read only so often; then the load stops."""

    reads_left = [0]

    def order_lines(self):
        self.reads_left[0] -= 1
        if self.reads_left[0] < 0:
            raise InterruptedError("stopped for the test")
        return super().order_lines()


def test_stopped_backfill_goes_on_after_the_last_published_days(spark, sf0001, new_warehouse):
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 20)
    whole, parts = new_warehouse(), new_warehouse()
    load_range(spark, sf0001, whole.root, start, end, load_ts=DEFAULT_LOAD_TS)
    StoppedSources.reads_left[0] = 2
    with pytest.raises(InterruptedError):
        load_range(spark, sf0001, parts.root, start, end, load_ts=DEFAULT_LOAD_TS, days_per_version=5,
                   sources=StoppedSources(spark, sf0001))
    assert max(parts.loaded_days()) == dt.date(2024, 1, 10)
    assert load_range(spark, sf0001, parts.root, start, end, load_ts=DEFAULT_LOAD_TS)[0] == dt.date(2024, 1, 11)
    assert load_range(spark, sf0001, parts.root, start, end, load_ts=DEFAULT_LOAD_TS) == []
    assert _state(whole) == _state(parts)


def test_days_loaded_out_of_order_and_again_give_the_same_state(spark, sf0001, new_warehouse):
    whole, mixed = new_warehouse(), new_warehouse()
    load_range(spark, sf0001, whole.root, D1, D3, load_ts=DEFAULT_LOAD_TS)
    for day in (D3, D1, D2, D2):
        load_day(spark, sf0001, mixed.root, day, load_ts=DEFAULT_LOAD_TS)
    assert _state(mixed) == _state(whole)
    assert load_range(spark, sf0001, mixed.root, D1, D3, load_ts=DEFAULT_LOAD_TS) == []


def test_moved_orders_reload_to_the_state_of_a_fresh_backfill(spark, sf0001, new_warehouse):
    days = [D1 + dt.timedelta(days=n) for n in range(8)]
    headers = Sources(spark, sf0001).order_headers()
    wh, fresh = new_warehouse(), new_warehouse()
    load_range(spark, sf0001, wh.root, days[0], days[-1], load_ts=DEFAULT_LOAD_TS)
    ids = [r[0] for r in wh.sales_transactions([days[2], days[5]]).select("order_id").distinct().orderBy("order_id").collect()]
    # Made-up newer versions: orders move to an earlier, a later and a day outside the range; one changes its channel.
    moves = {ids[0]: (days[0], 1), ids[1]: (days[7], 2), ids[2]: (dt.date(2024, 6, 1), 1), ids[3]: (days[6], 999)}
    moved = spark.createDataFrame([(i, d, c) for i, (d, c) in moves.items()], "order_id string, day date, ch int")
    newer = (headers.join(moved, "order_id").dropDuplicates(["order_id"]).withColumn("order_date", F.col("day"))
             .withColumn("channel", F.col("ch")).withColumn("updated_at", F.lit(dt.datetime(2030, 1, 1))))
    after = headers.unionByName(newer.select(headers.columns))
    with pytest.raises(schemas.KeyViolationError):
        load_day(spark, sf0001, wh.root, days[0], load_ts=DEFAULT_LOAD_TS, headers=after)
    reloaded = reload_late_rows(spark, sf0001, wh.root, load_ts=DEFAULT_LOAD_TS, headers=after)
    assert {days[0], days[6], days[7]} < set(reloaded) < set(days)
    load_range(spark, sf0001, fresh.root, days[0], days[-1], load_ts=DEFAULT_LOAD_TS, headers=after)
    assert _state(wh) == _state(fresh)
    assert reload_late_rows(spark, sf0001, wh.root, load_ts=DEFAULT_LOAD_TS, headers=after) == []


def test_quarantine_is_kept_beside_the_other_tables(spark, sf0001, new_warehouse):
    wh = new_warehouse()
    refresh_quarantine(spark, sf0001, wh.root)
    rows = spark.read.parquet(f"{wh.root}/quarantine")
    assert {r[0] for r in rows.select("source").distinct().collect()} <= {"order_headers", "order_lines"}
    assert rows.count() > 0 and list(wh.version.tables) == ["quarantine"]


# ---- type 2 history --------------------------------------------------------------------------

def test_daily_merges_equal_one_pass_history(spark, sf0001):
    s = Sources(spark, sf0001)
    daily = dimensions.channel_days_from_snapshots(s.channel_snapshots())
    stored = schemas.conform(s.channel_versions(), schemas.DIM_CHANNEL)
    start, end = dt.date(2024, 3, 10), dt.date(2024, 3, 20)
    one_pass = dimensions.scd2_history(stored, daily, start, end)
    dim = stored
    day = start
    while day <= end:
        incoming = daily.where(F.col("day") == F.lit(day)).drop("day")
        dim = spark.createDataFrame(dimensions.scd2_merge(dim, incoming, day).collect(), schemas.DIM_CHANNEL)
        day += dt.timedelta(days=1)
    assert _rows(one_pass) == _rows(dim)
    assert dimensions.scd2_violations(one_pass).count() == 0


def test_rewind_then_rerun_gives_the_first_result(spark, sf0001):
    s = Sources(spark, sf0001)
    daily = dimensions.channel_days_from_snapshots(s.channel_snapshots())
    stored = schemas.conform(s.channel_versions(), schemas.DIM_CHANNEL)
    start, end = dt.date(2024, 6, 25), dt.date(2024, 7, 5)
    full = dimensions.scd2_history(stored, daily, start, end)
    mid = dt.date(2024, 7, 1)
    rerun = dimensions.scd2_history(dimensions.rewind(full, mid), daily, mid, end)
    assert _rows(full) == _rows(rerun)


def test_staged_amounts_are_not_shuffled_to_their_days(spark):
    headers, lines, products, channels = (spark.createDataFrame([], s) for s in (
        schemas.ORDER_HEADERS, schemas.ORDER_LINES, schemas.PRODUCTS, schemas.CHANNELS))
    rows = staging.sales_transactions(headers, lines, products, channels, by_day=True)
    above, below = rows._jdf.queryExecution().analyzed().toString().split("RebalancePartitions", 1)
    assert "profit_amount" in above and "profit_amount" not in below
