"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import scratch_root


def limit_batches(spark: SparkSession) -> None:
    """Pass texts to Python in batches of a few megabytes, whatever their length.

    The buffers lie outside the heap, several for each running task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_root(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
