"""The warehouse load: staging, dimensions and fact for any set of business days.

All loads go through ``load_days``: it replaces the given days of both staging
tables, brings the channel history up to date from the first of them through
the latest loaded day, and replaces the facts of those days and of every later
day whose channel keys changed. The daily load, a backfill and the reload of
late rows differ only in the days they ask for, so they give the same state.

A load works on a draft version (see ``tillstar.sinks.versions``). It is
published with all its tables at once, and only if keys are unique and the
control totals of staging and fact agree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from tillstar import schemas
from tillstar.functions.calendar import month_key, parse_day
from tillstar.operators import dimensions, facts, staging
from tillstar.operators.joins import bounded_broadcast
from tillstar.operators.orders import current_orders, order_versions
from tillstar.operators.quality import quarantine
from tillstar.plans.common import CALENDAR_END, CALENDAR_START
from tillstar.session import checkpoint_dir
from tillstar.sinks.versions import TableStore, Version
from tillstar.sources.tables import Sources, day_slice

DAY = StructField("order_date", DateType())
MONTH = StructField("order_month", IntegerType())
ERASED = StructType([StructField("customer_hash", StringType())])


class ControlTotalsError(ValueError):
    """Raised when the stored fact does not hold exactly what was staged."""


def day_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """All days of the inclusive range."""
    return [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]


def on_days(column: str, days: list[dt.date]) -> Column:
    """Whether ``column`` is one of ``days``; a plain range where they are consecutive."""
    first, last = min(days), max(days)
    within = F.col(column).between(F.lit(first), F.lit(last))
    return within if len(set(days)) == (last - first).days + 1 else within & F.col(column).isin(sorted(set(days)))


@dataclass(frozen=True)
class Warehouse:
    """The stored staging and warehouse tables under ``root``.

    It reads the newest published version; ``at`` gives one that keeps to a
    certain version, and ``draft`` one that a load changes.
    """

    spark: SparkSession
    root: str
    pinned: Version | None = None

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.root)

    @property
    def version(self) -> Version:
        return self.store.version() if self.pinned is None else self.pinned

    def at(self, number: int | None = None) -> Warehouse:
        """The warehouse as published under ``number`` (by default the newest), whatever loads follow."""
        return replace(self, pinned=self.store.version(number))

    @contextmanager
    def draft(self, fresh: bool = False) -> Iterator[Warehouse]:
        """A warehouse to load into; what was written is published when the block ends without an error.

        If ``fresh``, it starts without tables, except for the list of erased customers.
        """
        with self.store.change(fresh) as version:
            if fresh:
                self._keep_erased(version)
            yield replace(self, pinned=version)

    def restore(self, number: int) -> int:
        """Publish the tables of an earlier version as the newest one; returns its number."""
        with self.store.change(fresh=True) as version:
            earlier = self.store.version(number)
            version.tables, version.notes = earlier.tables, earlier.notes
            self._keep_erased(version)
        return version.number

    def _keep_erased(self, version: Version) -> None:
        newest = self.store.version().tables
        if "erased_customers" in newest:
            version.tables["erased_customers"] = newest["erased_customers"]

    def loaded_days(self) -> dict[dt.date, str]:
        """The days loaded so far, each with the time of the newest order version its load knew."""
        return {dt.date.fromisoformat(d): mark for d, mark in self.version.notes.get("days", {}).items()}

    # ---- readers ----------------------------------------------------------------

    def _by_day(self, table: str, contract: StructType, partitions: tuple[StructField, ...],
                days: Iterable[dt.date] | None) -> DataFrame:
        wanted = None if days is None else {str(d) for d in days}
        return self.store.read(self.version, table, contract, partitions,
                               None if wanted is None else lambda values: values["order_date"] in wanted)

    def sales_transactions(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Staged sales lines, of all or some ``days``."""
        return self._by_day("stg_sales_transactions", schemas.STG_SALES_TRANSACTIONS, (DAY,), days)

    def channel_performance(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        return self._by_day("stg_channel_performance", schemas.STG_CHANNEL_PERFORMANCE, (DAY,), days)

    def fact_sales(self, days: Iterable[dt.date] | None = None, with_month: bool = False) -> DataFrame:
        """The stored fact; ``with_month`` keeps the ``order_month`` partition column."""
        contract = StructType([*schemas.FACT_SALES.fields, MONTH])
        fact = self._by_day("fact_sales", contract, (MONTH, DAY), days)
        return fact if with_month else fact.drop("order_month")

    def dim_product(self) -> DataFrame:
        return self.store.read(self.version, "dim_product", schemas.DIM_PRODUCT)

    def dim_date(self) -> DataFrame:
        return self.store.read(self.version, "dim_date", schemas.DIM_DATE)

    def dim_channel(self, sources: Sources | None = None) -> tuple[DataFrame, dt.date | None]:
        """The channel dimension and the day it is loaded through.

        Before the first load it is the ``channel_versions`` table of the extract,
        loaded through no known day.
        """
        version = self.version
        if "dim_channel" in version.tables:
            return (self.store.read(version, "dim_channel", schemas.DIM_CHANNEL),
                    parse_day(version.notes.get("channels_through")))
        if sources is None:
            raise ValueError("no stored channel dimension and no sources to start from")
        return schemas.conform(sources.channel_versions(), schemas.DIM_CHANNEL), None


def customer_hash() -> Column:
    """What the list of erased customers holds instead of an id."""
    return F.sha2("customer_id", 256)


def without_erased(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``customer_id`` of erased customers set to NULL."""
    if "erased_customers" not in wh.version.tables:
        return rows
    erased = wh.store.read(wh.version, "erased_customers", ERASED)
    # Rows without a customer match nobody and stay spread over all tasks.
    named = F.when(F.col("customer_hash").isNull(), F.col("customer_id"))
    return rows.join(erased, customer_hash() == erased["customer_hash"], "left").select(
        *[named.alias(c) if c == "customer_id" else F.col(c) for c in rows.columns])


# ---- the individual loads, each into a draft -------------------------------------------

def _replace_days(wh: Warehouse, table: str, rows: DataFrame, days: list[dt.date], keys: tuple[str, ...],
                  sort_by: tuple[str, ...], month: bool = False, placed: bool = False) -> None:
    """Put ``rows`` in place of the given days of ``table``; refuse repeated or NULL keys.

    Rows are dealt out by day first, unless they are ``placed`` that way.
    """
    wanted = {str(d) for d in days}
    parts = ("order_month", "order_date") if month else ("order_date",)
    wh.store.write(wh.pinned, table, rows, parts, sort_by, replaced=lambda values: values["order_date"] in wanted,
                   placed=placed)
    written = {"stg_sales_transactions": wh.sales_transactions, "stg_channel_performance": wh.channel_performance,
               "fact_sales": wh.fact_sales}[table](days)
    schemas.require_unique_keys(written, keys, table)


def load_staging(sources: Sources, wh: Warehouse, days: list[dt.date], load_ts: dt.datetime | None = None,
                 headers: DataFrame | None = None) -> None:
    """Replace ``days`` of both staging tables.

    Both fold the same order versions, so these are narrowed once. The load is refused if one of its lines is also stored on a
    day that stays as it is; that happens when an order moved and its old day is
    not among ``days``.
    """
    headers = sources.order_headers() if headers is None else headers
    checkpoint_dir(wh.spark)
    headers = order_versions(headers, on_days("order_date", days))
    start, end = min(days), max(days)
    # Leaving out erased customers can deal the rows out anew.
    placed = "erased_customers" not in wh.version.tables
    lines = staging.sales_transactions(headers, sources.order_lines(), sources.products(), sources.channels(),
                                       start, end, load_ts, by_day=placed).where(on_days("order_date", days))
    _replace_days(wh, "stg_sales_transactions", without_erased(wh, lines), days, schemas.KEYS["stg_sales_transactions"],
                  ("order_id", "order_item_id"), placed=placed)
    performance = staging.channel_performance(headers, sources.channels(), start, end, load_ts)
    _replace_days(wh, "stg_channel_performance", performance.where(on_days("order_date", days)), days,
                  schemas.KEYS["stg_channel_performance"], ("channel_id",))

    # A stored line sits on a day that some version of its order is dated; at most one row a day comes back.
    dated = [r[0] for r in headers.select("order_date").distinct().collect()]
    others = set(dated) & set(wh.loaded_days()) - set(days)
    if others:
        keys = schemas.KEYS["stg_sales_transactions"]
        twice = wh.sales_transactions(others).select(*keys).join(
            wh.sales_transactions(days).select(*keys), list(keys), "left_semi").limit(5).collect()
        if twice:
            raise schemas.KeyViolationError(f"lines already stored on other days: {[tuple(r) for r in twice]}")
    newest = headers.agg(F.max("updated_at").cast("string")).first()[0] or ""
    known = wh.pinned.notes.setdefault("days", {})
    known.update({str(d): max(newest, known.get(str(d), "")) for d in days})


def require_valid_history(dimension: DataFrame) -> None:
    """Refuse a channel dimension with broken type 2 history."""
    problems = dimensions.scd2_violations(dimension).limit(5).collect()
    if problems:
        raise ValueError(f"channel history is broken, not published: {[tuple(r) for r in problems]}")


def _store_dim_channel(wh: Warehouse, history: DataFrame, through: dt.date) -> None:
    wh.store.write(wh.pinned, "dim_channel", history.coalesce(1), sort_by=("channel_id", "from_date"))
    wh.pinned.notes["channels_through"] = str(through)
    require_valid_history(wh.dim_channel()[0])


def load_dim_channel(sources: Sources, wh: Warehouse, start: dt.date, end: dt.date) -> None:
    """Extend the channel history over ``start``..``end`` from the staged channel days.

    Each day's input is the channels that sold that day, so a channel without
    orders on a day closes. A reload of days already loaded first rewinds them.
    """
    stored, through = wh.dim_channel(sources)
    if through is not None and start <= through:
        stored = dimensions.rewind(stored, start)
    daily = dimensions.channel_days_from_performance(wh.channel_performance(day_range(start, end)))
    _store_dim_channel(wh, dimensions.scd2_history(stored, daily, start, end), end)


def rekeyed_days(before: DataFrame, after: DataFrame, start: dt.date, end: dt.date) -> set[dt.date]:
    """Days of the range on which some channel's version differs between two channel dimensions."""
    def daily(dimension: DataFrame) -> DataFrame:
        last = F.least(F.coalesce("to_date", F.lit(end)), F.lit(end))
        return (dimension.where((F.col("from_date") <= last) & (last >= F.lit(start)))
                .select("channel_id", "channel_key", F.explode(F.sequence(F.greatest("from_date", F.lit(start)), last)).alias("day")))

    old, new = daily(before), daily(after)
    return {r[0] for r in old.exceptAll(new).union(new.exceptAll(old)).select("day").distinct().collect()}


def load_dim_product(sources: Sources, wh: Warehouse, products: DataFrame | None = None) -> None:
    """Replace the product dimension whole; refuse repeated or NULL product ids.

    ``products`` overrides the extract's catalogue, for a refresh from another copy.
    """
    dim = dimensions.product_dimension(sources.products() if products is None else products)
    wh.store.write(wh.pinned, "dim_product", dim, sort_by=("product_id",))
    schemas.require_unique_keys(wh.dim_product(), schemas.KEYS["dim_product"], "dim_product")


def load_dim_date(wh: Warehouse, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> None:
    wh.store.write(wh.pinned, "dim_date", dimensions.date_dimension(wh.spark, start, end).coalesce(1), sort_by=("full_date",))


def load_fact(wh: Warehouse, days: list[dt.date]) -> None:
    """Replace the fact's ``days`` from the staged lines, with the channel versions valid on each day."""
    fact = facts.sales_fact(wh.sales_transactions(days), wh.dim_channel()[0], wh.dim_product(),
                            valid_range=(min(days), max(days)))
    _replace_days(wh, "fact_sales", fact.withColumn("order_month", month_key("order_date")), days,
                  schemas.KEYS["fact_sales"], ("order_id", "order_item_id"), month=True)


def control_totals(wh: Warehouse, days: Iterable[dt.date]) -> DataFrame:
    """Rows and amounts per day in staging and in the fact, and whether they agree (``matches``)."""
    def totals(frame: DataFrame, amount: str, rows: str, total: str) -> DataFrame:
        return frame.groupBy("order_date").agg(
            F.count(F.lit(1)).alias(rows), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias(total))

    days = list(days)
    both = totals(wh.sales_transactions(days), "subtotal", "staged_rows", "staged_subtotal").join(
        totals(wh.fact_sales(days), "amount", "fact_rows", "fact_amount"), "order_date", "full")
    numbers = ["staged_rows", "fact_rows", "staged_subtotal", "fact_amount"]
    out = both.select("order_date", *[F.coalesce(c, F.lit(0).cast(both.schema[c].dataType)).alias(c) for c in numbers])
    same = (F.col("staged_rows") == F.col("fact_rows")) & (F.col("staged_subtotal") == F.col("fact_amount"))
    return out.withColumn("matches", same.cast("int"))


def require_control_totals(wh: Warehouse, days: Iterable[dt.date]) -> None:
    """Refuse a load whose fact differs from what was staged on any of ``days``."""
    wrong = control_totals(wh, days).where("matches = 0").limit(5).collect()
    if wrong:
        raise ControlTotalsError(f"staging and fact differ, not published: {[tuple(r) for r in wrong]}")


# ---- loads -------------------------------------------------------------------------------

def load_days(sources: Sources, wh: Warehouse, days: list[dt.date], load_ts: dt.datetime | None = None,
              headers: DataFrame | None = None) -> None:
    """Load ``days`` into a draft of all tables but the product and date dimensions."""
    before, _ = wh.dim_channel(sources)
    loaded = set(wh.loaded_days())
    load_staging(sources, wh, days, load_ts, headers)
    start, end = min(days), max(loaded | set(days))
    load_dim_channel(sources, wh, start, end)
    later = {d for d in loaded if d > start} - set(days)
    rekeyed = rekeyed_days(before, wh.dim_channel()[0], start, end) & later if later else set()
    changed = sorted(set(days) | rekeyed)
    load_fact(wh, changed)
    require_control_totals(wh, changed)


def load_range(spark: SparkSession, source_dir: str, warehouse_root: str, start, end, *,
               calendar: tuple = (CALENDAR_START, CALENDAR_END), load_ts: dt.datetime | None = None,
               reload: bool = False, fresh: bool = False, headers: DataFrame | None = None,
               days_per_version: int = 92, sources: Sources | None = None) -> list[dt.date]:
    """Load the business days ``start``..``end`` and return the days loaded.

    Days already loaded are skipped unless ``reload`` is set. Every
    ``days_per_version`` days a version is published, so a load that was
    stopped can be started again and goes on after the last one. ``fresh``
    starts from an empty warehouse instead of the newest version. ``headers``
    and ``sources`` stand in for those of ``source_dir``.
    """
    sources = sources or Sources(spark, source_dir)
    wh = Warehouse(spark, warehouse_root)
    days = day_range(parse_day(start), parse_day(end))
    if not (reload or fresh):
        loaded = wh.loaded_days()
        days = [d for d in days if d not in loaded]
    for first in range(0, len(days), days_per_version):
        with wh.draft(fresh and first == 0) as draft:
            if first == 0:
                load_dim_product(sources, draft)
                load_dim_date(draft, parse_day(calendar[0]), parse_day(calendar[1]))
            load_days(sources, draft, days[first:first + days_per_version], load_ts, headers)
    return days


def load_staging_range(spark: SparkSession, source_dir: str, warehouse_root: str, start, end, *,
                       load_ts: dt.datetime | None = None, headers: DataFrame | None = None) -> None:
    """Replace the given days of both staging tables only (no dimensions or fact)."""
    with Warehouse(spark, warehouse_root).draft() as draft:
        load_staging(Sources(spark, source_dir), draft, day_range(parse_day(start), parse_day(end)), load_ts, headers)


def load_day(spark: SparkSession, source_dir: str, warehouse_root: str, day, **kwargs) -> list[dt.date]:
    """The daily load; an already loaded day is loaded again."""
    day = parse_day(day)
    return load_range(spark, source_dir, warehouse_root, day, day, reload=True, **kwargs)


def merge_day(spark: SparkSession, source_dir: str, warehouse_root: str, day) -> None:
    """Merge the channels that sold on ``day`` into the stored channel dimension.

    A rerun of a day already merged first rewinds the dimension to the day before.
    """
    day = parse_day(day)
    sources = Sources(spark, source_dir)
    with Warehouse(spark, warehouse_root).draft() as draft:
        stored, through = draft.dim_channel(sources)
        if through is not None and day <= through:
            stored = dimensions.rewind(stored, day)
        performance = staging.channel_performance(sources.order_headers(), sources.channels(), day, day)
        incoming = dimensions.channel_days_from_performance(performance).drop("day")
        _store_dim_channel(draft, dimensions.scd2_merge(stored, incoming, day), day)


def refresh_quarantine(spark: SparkSession, source_dir: str, warehouse_root: str) -> None:
    """Replace the quarantine table beside staging: raw rows staging cannot use in full, with reasons.

    Orphan lines have no date, so the table covers the whole extract and has its
    own job. Quarantined rows are reported, not removed.
    """
    sources = Sources(spark, source_dir)
    headers = sources.order_headers()
    rows = quarantine(current_orders(headers, columns=["final_amount", "channel"]), headers, sources.order_lines())
    with Warehouse(spark, warehouse_root).draft() as draft:
        draft.store.write(draft.pinned, "quarantine", rows, sort_by=("source", "record_id"))


# ---- late rows -----------------------------------------------------------------------------

def touched_days(headers: DataFrame, loaded: dict[dt.date, str]) -> list[dt.date]:
    """Loaded days whose orders changed since: days that orders were added to, changed on, or left.

    ``loaded`` gives each day the time of the newest order version its load knew.
    A day is touched when an order with a version dated on it has a newer one.
    """
    if not loaded:
        return []
    spark = headers.sparkSession
    marks = F.broadcast(spark.createDataFrame(sorted(loaded.items()), "order_date date, mark string")
                        .select("order_date", F.to_timestamp("mark").alias("mark")))
    versions = headers.select("order_id", "order_date", "updated_at")
    # Only orders with a row newer than the oldest mark can have changed.
    oldest = min(loaded.values())
    recent = versions if not oldest else versions.where(F.col("updated_at") > F.lit(oldest).cast("timestamp"))
    newest = recent.groupBy("order_id").agg(F.max("updated_at").alias("newest"))
    touched = (versions.select("order_id", "order_date").join(newest, "order_id").join(marks, "order_date")
               .where("mark IS NULL OR newest > mark"))
    return sorted(r[0] for r in touched.select("order_date").distinct().collect())


def reload_late_rows(spark: SparkSession, source_dir: str, warehouse_root: str, load_ts: dt.datetime | None = None,
                     headers: DataFrame | None = None) -> list[dt.date]:
    """Bring the loaded days up to date with order versions that arrived after their load.

    Returns the days staged again. The result equals a backfill of all loaded
    days from the present extract; a second reload finds nothing to do.
    """
    sources = Sources(spark, source_dir)
    wh = Warehouse(spark, warehouse_root)
    headers = sources.order_headers() if headers is None else headers
    days = touched_days(headers, wh.loaded_days())
    if days:
        with wh.draft() as draft:
            load_dim_product(sources, draft)
            load_days(sources, draft, days, load_ts, headers)
    return days


# ---- reading facts back -----------------------------------------------------------------------

def facts_with_dimensions(wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Stored fact rows of the range with the natural ids their keys point to."""
    fact = wh.fact_sales(day_range(start, end))
    dim_channel, _ = wh.dim_channel()
    ch = dim_channel.select(F.col("channel_key").alias("_ck"), F.col("channel_id"),
                            F.col("from_date").alias("channel_from_date"))
    pr = wh.dim_product().select(F.col("product_key").alias("_pk"), "product_id")
    out = fact.join(bounded_broadcast(ch, estimate=True), fact["channel_key"] == F.col("_ck"), "left")
    out = out.join(pr, out["product_key"] == F.col("_pk"), "left")
    return out.drop("_ck", "_pk")
