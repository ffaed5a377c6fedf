"""Mixing sources to target weights.

Temperature mixing raises each source's share of the tokens to an exponent: 1
keeps the proportions, lower values favour small sources. The exponent is found
by repeated section to meet a target entropy or a repetition limit. The weights
become a training sequence of blocks: each source is a random permutation of its
documents, repeated or cut to its token budget, and every block takes the same
share of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstar.llm.storage import stored

SECTIONS = 64
GROUP_DOCS = 50_000


def word_count(text: Column) -> Column:
    """Words of a text, the default measure of its tokens; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mixing_exponent(sources: DataFrame, max_repeats: float | None = None,
                    entropy: float | None = None) -> float:
    """The exponent from 0 to 1 that meets a limit, over ``sources`` (source, tokens).

    ``max_repeats`` gives the smallest exponent that repeats no source more than
    that often for each time the least repeated one is used. ``entropy`` gives
    the largest one whose weights reach that share of the greatest entropy. Each
    pass narrows the range by trying ``SECTIONS`` exponents in one aggregation.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    sized = sources.where("tokens > 0").select(F.log(F.col("tokens").cast("double")).alias("size"))
    most, count = sized.agg(F.max("size"), F.count("*")).first()
    if count < 2:
        return 1.0
    power = (F.col("size") - most) * F.col("exponent")
    left, right = 0.0, 1.0
    for _ in range(4):
        step = (right - left) / SECTIONS
        tries = F.transform(F.sequence(F.lit(0), F.lit(SECTIONS)), lambda i: F.lit(left) + i * step)
        found = (sized.select("size", F.explode(tries).alias("exponent")).groupBy("exponent")
                 .agg(F.log(F.sum(F.exp(power))).alias("total"),
                      (F.sum(F.exp(power) * power) / F.sum(F.exp(power))).alias("mean"),
                      (F.max(power - F.col("size")) - F.min(power - F.col("size"))).alias("spread"))
                 .select("exponent", F.exp("spread").alias("repeats"),
                         ((F.col("total") - F.col("mean")) / F.log(F.lit(float(count)))).alias("entropy"))
                 .orderBy("exponent").collect())
        if max_repeats is not None:
            right = min((r.exponent for r in found if r.repeats <= max_repeats), default=1.0)
            left = max(0.0, right - step)
        else:
            left = max((r.exponent for r in found if r.entropy >= entropy), default=0.0)
            right = min(1.0, left + step)
    return right if max_repeats is not None else left


def source_weights(sources: DataFrame, exponent: float, budget_tokens: int | None = None) -> DataFrame:
    """Adds ``weight`` and ``quota``, the tokens to take, to ``sources`` (source, tokens).

    Without a budget the quotas are the least that use every source whole.
    """
    scaled = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent))).otherwise(0.0)
    total, whole = sources.agg(F.sum(scaled), F.max(F.when(F.col("tokens") > 0, F.col("tokens") / scaled))).first()
    per_weight = (whole or 0.0) if budget_tokens is None else budget_tokens / (total or 1.0)
    return sources.select("source", "tokens", (scaled / (total or 1.0)).alias("weight"),
                          F.round(scaled * per_weight).cast("long").alias("quota"))


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None,
                budget_tokens: int | None = None, block_tokens: int = 1_000_000,
                tokens: Column | None = None) -> DataFrame:
    """The training sequence of ``docs`` (doc_id, source, text): doc_id, source and

    - n_tokens: its size by ``tokens``, by default its words;
    - repeat: 0 for the first use of the document, 1 for the second and so on;
    - block: the block of about ``block_tokens`` it belongs to;
    - place: its random place in the block.

    The default budget uses every document at least once. A smaller one cuts
    each source to its quota. A null source is a source of its own. Rows with the
    same id and source move together, as one document. Sources without any
    tokens are used once.
    """
    measure = word_count(F.col("text")) if tokens is None else tokens
    sized = stored(docs.select("doc_id", "source", measure.alias("n_tokens"))
                   .groupBy("doc_id", "source").agg(F.sum("n_tokens").alias("n_tokens")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs"))
    exponent = mixing_exponent(sources, max_repeats, entropy)
    quotas = (source_weights(sources, exponent, budget_tokens)
              .join(sources.select(F.col("source").alias("name"), "docs"), F.col("source").eqNullSafe(F.col("name")))
              .select("name", "tokens", "quota", F.ceil(F.col("docs") / GROUP_DOCS).alias("groups")))
    blocks = max(1, round((quotas.agg(F.sum("quota")).first()[0] or 0) / block_tokens))

    # A random permutation of each source: groups in order, then hashes within a group.
    dealt = (sized.join(quotas, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit("group")), F.col("groups"))))
    order = Window.partitionBy("source").orderBy("group")
    before = (dealt.groupBy("source", "group").agg(F.sum("n_tokens").alias("size"))
              .select(F.col("source").alias("name"), F.col("group").alias("part"),
                      (F.sum("size").over(order) - F.col("size")).alias("before")))
    within = Window.partitionBy("source", "group").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    start = F.col("before") + F.col("running") - F.col("n_tokens")
    uses = (F.when(F.col("tokens") == 0, 1)
            .otherwise(F.ceil((F.col("quota") - F.col("start")) / F.col("tokens"))).cast("int"))
    if budget_tokens is None:
        # Documents without tokens can start where the quota ends.
        uses = F.greatest(uses, F.lit(1))
    reached = (F.col("repeat") * F.col("tokens") + F.col("start")) / F.greatest("quota", F.lit(1))
    return (dealt.withColumn("running", F.sum("n_tokens").over(within))
            .join(before, F.col("source").eqNullSafe(F.col("name")) & (F.col("group") == F.col("part")))
            .withColumn("start", start).withColumn("uses", uses).where("uses > 0")
            .select("doc_id", "source", "n_tokens", "tokens", "quota", "start",
                    F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("repeat"))
            .select("doc_id", "source", "n_tokens", "repeat",
                    F.least(F.floor(reached * blocks), F.lit(blocks - 1)).cast("long").alias("block"),
                    F.xxhash64("doc_id", "repeat").alias("place")))
