"""Join helpers: broadcast only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension-sized frames (channels, open channel versions, per-day version
# maps) stay far below these; anything larger is left to the planner, which
# picks a shuffle join and lets adaptive execution split skewed partitions.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Words of 64 bits that the filter of ``likely_among`` has at most; about 50 MB once broadcast.
FILTER_WORDS = 1 << 21


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of the optimised plan, without running a job.

    For scans, filters, projections and aggregates the estimate never falls
    below the real size (it starts from file sizes and only shrinks through
    known column widths). It is not a bound for plans that multiply rows
    (explode, joins), which is why ``bounded_broadcast`` counts those.
    """
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, *, estimate: bool = False,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven small.

    With ``estimate`` (for plans that cannot multiply rows) the proof is
    Catalyst's size estimate, which costs no job. Otherwise the rows are
    counted, each task for itself. Beyond the bound the frame is returned
    unmarked and the planner chooses the join.
    """
    if estimate:
        size = estimated_bytes(df)
        if size is not None:
            return F.broadcast(df) if size <= max_bytes else df
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def likely_among(rows: DataFrame, ids: DataFrame, key: str, count: int) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``ids``, dropped before any shuffle.

    Every row whose key is in ``ids`` stays, and of the others about one in
    sixteen; an exact join can follow. Each id sets one bit of a broadcast filter
    sized for ``count`` ids. Very many ids fill the filter more, and fewer rows are dropped.
    """
    words = min(max(count // 4, 1), FILTER_WORDS)
    hashed = F.xxhash64(F.col(key))
    word, bit = F.pmod(hashed, F.lit(words)), F.shiftrightunsigned(hashed, 58).cast("int")
    bits = (ids.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word")
            .agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    return rows.join(F.broadcast(bits), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")
