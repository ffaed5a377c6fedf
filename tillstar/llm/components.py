"""Connected components of a link table, by label propagation with path halving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b), the smallest id it is linked to over any path.

    Each pass takes the smallest label among the neighbours and then the label
    of that label, so long chains shrink by half or more each time.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label"))
                    .withColumnRenamed("a", "id"), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id"))
                .groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, F.col("id") == F.col("a")).select(
            "id", "label", F.least("label", "near").alias("next"))
        ahead = labels.select(F.col("id").alias("next"), F.col("label").alias("ahead"))
        moved = stored(lower.join(ahead, "next", "left").select(
            "id", F.col("label").alias("old"), F.least("next", "ahead").alias("label")), "labels")
        labels = moved.select("id", "label")
        if moved.where("label <> old").isEmpty():
            return labels
