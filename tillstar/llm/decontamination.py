"""Benchmark passages in documents, found with spaced seeds.

A seed is a fixed mask over a run of words: the words under its marks are
hashed, the others may differ. Document and benchmark hashes meet in a join.
Around each hit the benchmark item is laid over the document and their words
are compared one by one, so an item still counts when single words of it were
substituted. Stretches found at different offsets add up, so it also counts when
parts of it are missing or moved. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stored

# Marked positions of each seed. Any eight words in a row with one or two of
# them changed still match at least one of the seeds in most places.
SEEDS = ((0, 1, 2, 4, 7), (0, 3, 5, 6, 7))
SPAN = 8
# Benchmark seeds up to this number (about 100 MB) are broadcast; beyond it
# both sides are shuffled on the hash.
BROADCAST_SEEDS = 2_000_000
# Matching words that make a stretch: as many as a seed marks.
MIN_STRETCH = 5


def _words(text: Column) -> Column:
    """Words in lower case: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(texts: DataFrame, span: int = SPAN, seeds: tuple = SEEDS) -> DataFrame:
    """From (id, words): one row (id, at, seed) for each seed at each word where it fits.

    The word list is zipped with shifted copies of itself, which keeps the
    hashing in generated code.
    """
    shifted = [F.slice("words", k + 1, F.size("words") - span + 1).alias(f"w{k}") for k in range(span)]
    hashes = [F.xxhash64(F.lit(n), *[F.col(f"run.w{k}") for k in mask]) for n, mask in enumerate(seeds)]
    return (texts.where(F.size("words") >= span)
            .select("id", F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))
            .select("id", "at", F.explode(F.array(*hashes)).alias("seed")))


def _blocks(texts: DataFrame, size: int) -> DataFrame:
    """From (id, words): overlapping runs of words (id, block, words), one from every ``size`` words on, twice as long.

    Any ``size`` words in a row lie whole in one of them.
    """
    starts = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / size).cast("int"))
    return texts.select("id", "words", F.explode(starts).alias("block")).select(
        "id", "block", F.slice("words", F.col("block") * size + 1, 2 * size).alias("words"))


def _matches(mask: Column) -> Column:
    return F.length(F.replace(mask, F.lit("0"), F.lit("")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8,
                       min_run: int = 13, min_words: int = 5) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, first_word, share.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item is
    found where ``min_run`` of its words stand in the document in one stretch, or
    where all its stretches together make up ``min_share`` of its words. They may
    lie apart, as when lines were cut out of the item or put into it. A stretch has
    ``MIN_STRETCH`` words or more and goes on over single changed words.
    ``share`` is the part of the item's words found, and ``first_word`` counts the
    words before the place where the item begins, going by its best stretch; it is 0
    where the document opens inside the item.
    Items of fewer than eight words must stand in the document word for word, and
    those of fewer than ``min_words`` say too little to be searched. Case and punctuation
    do not matter. Null and empty texts hold nothing, and rows without an id are not
    searched. Rows that share an id count as one document or item.
    """
    items = (benchmark.where("item_id is not null")
             .select(F.col("item_id").alias("id"), _words(F.col("text")).alias("words")).distinct()
             .where(F.size("words") >= min_words))
    texts = (docs.where("doc_id is not null and text is not null")
             .select(F.col("doc_id").alias("id"), _words(F.col("text")).alias("words")))
    longest = items.agg(F.max(F.size("words"))).first()[0] or 1
    short = [r.n for r in items.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct().collect()]
    lookup, sought = _seeds(items), _seeds(texts)
    for n in short:
        whole = n, (tuple(range(n)),)
        lookup = lookup.union(_seeds(items.where(F.size("words") == n), *whole))
        sought = sought.union(_seeds(texts, *whole))
    lookup = lookup.select("seed", F.col("id").alias("item_id"), F.col("at").alias("item_at"))
    known = F.broadcast if lookup.count() <= BROADCAST_SEEDS else lambda df: df
    hits = stored(sought.join(known(lookup), "seed")
                  .select("id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word")).distinct(), "hits")
    # Only documents with a hit are split again, each once, and a hit meets no more of them than its item covers.
    blocks = _blocks(texts.join(hits.select("id").distinct(), "id", "left_semi"), longest)
    near = (hits.withColumn("block", F.floor(F.greatest("first_word", F.lit(0)) / longest).cast("int"))
            .join(known(items.select(F.col("id").alias("item_id"), F.col("words").alias("item"))), "item_id")
            .join(blocks, ["id", "block"]))
    # One character for each word of the item: 1 where the document has the same word.
    # Words of the item that would stand before the document meet empty ones.
    missing = F.greatest(-F.col("first_word"), F.lit(0))
    inside = F.greatest("first_word", F.lit(0)) - F.col("block") * longest
    mask = F.array_join(F.zip_with(
        "item", F.concat(F.array_repeat(F.lit(""), missing), F.slice("words", inside + 1, F.size("item") - missing)),
        lambda a, b: F.when(a == b, "1").otherwise("0")), "")
    laid = near.select("id", "item_id", "first_word", F.size("item").alias("size"), mask.alias("mask"))
    # Two changed words in a row end a stretch.
    stretches = F.split("mask", "(?<=00)(?=1)")
    long_ones = F.array_join(F.transform(stretches, lambda s: F.when(_matches(s) >= MIN_STRETCH, s).otherwise(
        F.translate(s, "1", "0"))), "")
    found = (laid.withColumn("run", F.array_max(F.transform(stretches, _matches)))
             .withColumn("mask", F.when(_matches(F.col("mask")) >= min_share * F.col("size"), F.col("mask"))
                         .otherwise(long_ones))
             .withColumn("matches", _matches(F.col("mask"))).where("matches > 0")
             .groupBy(F.col("id").alias("doc_id"), "item_id", "size")
             .agg(F.max_by("first_word", F.struct("matches", -F.col("first_word"))).alias("first_word"),
                  F.max("run").alias("run"), F.collect_set("mask").alias("masks")))
    together = F.aggregate("masks", F.split(F.repeat(F.lit("0"), F.col("size")), ""),
                           lambda all_, m: F.zip_with(all_, F.split(m, ""), lambda a, b: F.greatest(a, b)))
    return (found.withColumn("share", _matches(F.array_join(together, "")) / F.col("size"))
            .where((F.col("share") >= min_share) | (F.col("run") >= min_run))
            .select("doc_id", "item_id", F.greatest("first_word", F.lit(0)).alias("first_word"), "share"))
