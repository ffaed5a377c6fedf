"""Parquet sources read with their declared schemas.

Reading with a declared schema (rather than trusting whatever the files
carry) keeps types stable across extracts, and Catalyst still prunes columns
and pushes date filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import schemas


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, ``<source_dir>/<name>.parquet``, with its declared schema."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.SOURCES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def day_slice(df: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows whose ``column`` lies in the inclusive range; an open end means no bound."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df


@dataclass(frozen=True)
class Sources:
    """The retail source tables of one extract folder.

    The extract's timestamps carry no time zone and mean UTC, so reading it
    sets the session time zone to UTC.
    """

    spark: SparkSession
    source_dir: str

    def __post_init__(self):
        self.spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    def products(self) -> DataFrame:
        return self.table("products")

    def channels(self) -> DataFrame:
        return self.table("channels")

    def channel_snapshots(self) -> DataFrame:
        return self.table("channel_snapshots")

    def channel_versions(self) -> DataFrame:
        return self.table("channel_versions")

    def order_line_changes(self) -> DataFrame:
        return self.table("order_line_changes")

    def channel_targets(self) -> DataFrame:
        return self.table("channel_targets")
