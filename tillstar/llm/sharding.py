"""Dealing rows into shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone, with no
table of ranges to keep. When one shard is added, about one row in that many
moves, and always into the new shard, so the others only lose rows. Rows of a
shard are numbered without gaps, in groups, so no task has to see a whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstar.llm.storage import stored

GROUP_ROWS = 10_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key.

    A key's generator draws the shard counts at which the key would move; the
    last one below ``shards`` is where it stays.
    """
    state = keys.astype(np.uint64)
    at = np.zeros(len(state), dtype=np.int64)
    open_rows = np.arange(len(state))
    while len(open_rows):
        state[open_rows] = state[open_rows] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[open_rows] >> np.uint64(33)).astype(np.float64) + 1.0
        following = ((at[open_rows] + 1) * (2.0**31 / draw)).astype(np.int64)
        open_rows, following = open_rows[following < shards], following[following < shards]
        at[open_rows] = following
    return at.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; null is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for hashes in batches:
            yield pd.Series(jump_hash(hashes.to_numpy(np.int64), shards))

    return jump(F.xxhash64(key))


def deal_into_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with their place: ``shard``, ``slot`` and ``grown_shard``.

    - shard: from 0, decided by the column ``key`` and the number of shards;
    - slot: the row's number in its shard, from 0 without gaps;
    - grown_shard: the shard the row has once there is one more.

    The same rows get the same places however they are stored. Rows with equal
    keys share a shard; null keys do, too. Columns of ``rows`` that bear the new
    names are replaced. An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    dealt = stored(rows.select(F.struct(*kept).alias("row"), shard_of(F.col(key), shards).alias("shard"),
                               shard_of(F.col(key), shards + 1).alias("grown_shard")), "shards")
    key_value = F.col("row").getField(key)
    groups = max(1, dealt.count() // (shards * GROUP_ROWS))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(key_value, F.lit("group")), F.lit(groups)))
    before = Window.partitionBy("in_shard").orderBy("in_part")
    starts = (dealt.groupBy(F.col("shard").alias("in_shard"), F.col("part").alias("in_part"))
              .agg(F.count("*").alias("n")).select("in_shard", "in_part", (F.sum("n").over(before) - F.col("n")).alias("start")))
    # Rows with equal keys follow the hash of their content; equal rows are interchangeable.
    hashable = [F.col("row").getField(c) for c, kind in rows.dtypes if c in kept and "map<" not in kind]
    within = Window.partitionBy("shard", "part").orderBy(key_value, F.xxhash64(*hashable))
    numbered = dealt.withColumn("number", F.row_number().over(within))
    return (numbered.join(starts, (F.col("shard") == F.col("in_shard")) & (F.col("part") == F.col("in_part")))
            .select("row.*", "shard", (F.col("start") + F.col("number") - 1).cast("long").alias("slot"), "grown_shard"))


def write_shards(dealt: DataFrame, folder: str) -> None:
    """Write dealt rows to one subfolder a shard, each file in the order of the slots."""
    (dealt.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(folder))
