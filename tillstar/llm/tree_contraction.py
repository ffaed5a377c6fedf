"""Totals of every subtree of a forest, by parallel tree contraction.

Each round rakes and compresses: leaves add their values to their parents and
drop out, then nodes with a single child left are passed over, so long chains
shrink as fast as bushy parts. Rounds grow with the logarithm of the tree's
size, not with its depth, and each one is a few joins on node ids. Nodes passed
over get their totals afterwards, from the last round back to the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stored


def _coin(node: str, turn: int) -> Column:
    return F.xxhash64(node, F.lit(turn)) % 2 == 0


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """For each node, the sums of ``values`` over the node and all below it.

    ``tree`` has node and parent (longs; null above a root), n_children and the
    long columns ``values``. It should be a stored table, as it is read more than
    once. Raises ValueError if the parents form a circle.
    """
    # A node's total counts towards its parent with what was passed over in between (up_*).
    ups = [f"up_{v}" for v in values]
    live = stored(tree.select("node", "parent", F.col("n_children").alias("kids"), *values,
                              *[F.lit(0).cast("long").alias(u) for u in ups]), "tree")
    raked, passed, left = [], [], live.count()
    while left:
        turn = len(raked)
        leaf = F.col("kids") == 0
        raked.append(live.where(leaf).select("node", *values))
        below = live.where("parent is not null").groupBy(F.col("parent").alias("above")).agg(
            F.count_if(~leaf).alias("rest"), F.max(F.when(~leaf, F.col("node"))).alias("child"),
            *[F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(u))), F.lit(0)).alias(f"in_{v}") for v, u in zip(values, ups)],
            *[F.max(F.when(~leaf, F.col(u))).alias(f"child_{u}") for u in ups])
        # Where one child is left, child and child_up_* are that child's.
        alone = (F.col("rest") == 1) & _coin("node", turn) & ~_coin("child", turn)
        inner = stored(live.where(~leaf).join(below, F.col("node") == F.col("above")).select(
            "node", "parent", F.col("rest").alias("kids"), *[(F.col(v) + F.col(f"in_{v}")).alias(v) for v in values],
            *ups, "child", *[f"child_{u}" for u in ups], alone.alias("alone")), "inner")
        over = inner.where("alone").select(
            "node", "child", F.col("parent").alias("next"),
            *[(F.col(v) + F.col(f"child_{u}")).alias(v) for v, u in zip(values, ups)],
            *[F.col(u).alias(f"more_{u}") for u in ups])
        passed.append(over.select("node", "child", *values))
        hop = over.select(F.col("child").alias("heir"), "next",
                          *[(F.col(v) + F.col(f"more_{u}")).alias(f"new_{u}") for v, u in zip(values, ups)])
        moved = F.col("heir").isNotNull()
        live = stored(inner.where("not alone").join(hop, F.col("node") == F.col("heir"), "left").select(
            "node", F.when(moved, F.col("next")).otherwise(F.col("parent")).alias("parent"), "kids", *values,
            *[F.when(moved, F.col(f"new_{u}")).otherwise(F.col(u)).alias(u) for u in ups]), "tree")
        before, left = left, live.count()
        if left == before:
            raise ValueError("the parents of the tree form a circle")

    known: list[DataFrame] = []
    for leaves, over in zip(reversed(raked), reversed(passed)):
        if known and not over.isEmpty():
            totals = reduce(DataFrame.union, known).select(
                F.col("node").alias("lower"), *[F.col(v).alias(f"of_{v}") for v in values])
            known.append(stored(over.join(totals, F.col("child") == F.col("lower")).select(
                "node", *[(F.col(v) + F.col(f"of_{v}")).alias(v) for v in values]), "totals"))
        known.append(leaves)
    return reduce(DataFrame.union, known) if known else tree.select("node", *values)
