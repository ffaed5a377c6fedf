"""Relational databases over JDBC: parallel reads and batched writes.

Reads either run a query (one task, as the database returns it) or split a
table into ranges of a numeric column so that many tasks read in parallel.
Writes append in batches, or replace a table whole with truncate-and-load so
that the table's definition and grants survive a full refresh.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class JdbcTarget:
    """Where a database lives: URL, driver class and connection properties."""

    url: str
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        return opts


def read_query(spark: SparkSession, target: JdbcTarget, query: str,
               fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """Rows of a SQL query run by the database."""
    return (spark.read.format("jdbc").options(**target.options())
            .option("query", query).option("fetchsize", str(fetch_size)).load())


def read_table(spark: SparkSession, target: JdbcTarget, table: str, *, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
               fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """A table, read in ``num_partitions`` ranges of ``partition_column`` when given.

    The bounds only shape the ranges: rows outside them land in the first or
    last range, so every row is read exactly once.
    """
    reader = (spark.read.format("jdbc").options(**target.options())
              .option("dbtable", table).option("fetchsize", str(fetch_size)))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def append(df: DataFrame, target: JdbcTarget, table: str, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Append rows in batches of ``batch_size`` per insert."""
    (df.write.format("jdbc").options(**target.options()).option("dbtable", table)
     .option("batchsize", str(batch_size)).mode("append").save())


def replace(df: DataFrame, target: JdbcTarget, table: str, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Full refresh: empty the table (keeping its definition) and load ``df``."""
    (df.write.format("jdbc").options(**target.options()).option("dbtable", table)
     .option("batchsize", str(batch_size)).option("truncate", "true").mode("overwrite").save())
