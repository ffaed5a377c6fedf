"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles, weighted by how often
the shingle occurs in it times a damped inverse document frequency. Improved
consistent weighted sampling draws samples that two documents share with a
probability equal to their weighted Jaccard similarity. Bands of samples put
likely copies into common buckets; the exact weighted similarity then decides.

Most copies are settled by comparing each bucket with its most typical member.
For what is left, two documents can only be similar enough if they share one of
their rarest shingles, so these lead to every remaining pair of a bucket, and
texts that only have a common passage are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstar.llm import arrowtext as at
from tillstar.llm.components import components
from tillstar.llm.storage import limit_batches, stored

SHINGLE_WORDS = 5
BANDS, BAND_SIZE = 12, 3
# Count-min sketch of shingle frequencies. Its error is a share of the number
# of documents, so one size serves every corpus.
DEPTH, WIDTH_BITS = 4, 16
# Shingles rarer than this share of all documents weigh the same.
COMMON_SHARE = 0.1

_ODD = at.mix(np.arange(1, 1000, dtype=np.uint64)) | np.uint64(1)


def _cells(keys: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - WIDTH_BITS)
    return [((keys * _ODD[-1 - d]) >> shift).view(np.int64) for d in range(DEPTH)]


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row, the row, and how often each occurs in it."""
    data, rows = at.text_bytes(texts)
    starts, ends, first = at.word_spans(data, rows)
    words = at.span_hashes(at.running_hash(at.LOWER[data]), starts, ends)
    return at.distinct_in_rows(*at.shingles(words, first, SHINGLE_WORDS))


@dataclass(frozen=True)
class ShingleWeights:
    """Shares of the documents that hold a shingle, by sketch cell."""

    table: np.ndarray

    def shares(self, keys: np.ndarray) -> np.ndarray:
        share = np.ones(len(keys), dtype=np.float32)
        for row, cell in zip(self.table, _cells(keys)):
            np.minimum(share, row[cell], out=share)
        return share

    def weigh(self, keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        return (1 - np.log(np.maximum(self.shares(keys), np.float32(COMMON_SHARE)))) * times.astype(np.float32)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, docs = np.zeros((DEPTH, 1 << WIDTH_BITS), dtype=np.int64), 0
    for batch in at.small_batches(batches, "text"):
        keys, _, _ = _shingle_sets(batch.column("text"))
        docs += batch.num_rows
        for row, cell in zip(counts, _cells(keys)):
            row += np.bincount(cell, minlength=len(row))
    yield pa.RecordBatch.from_arrays([pa.array([docs]), pa.array([counts.tobytes()])],
                                     names=["docs", "counts"])


def shingle_weights(docs: DataFrame) -> ShingleWeights:
    """Weights from the document frequencies of all shingles of all documents."""
    parts = docs.select("text").mapInArrow(_count_shingles, "docs long, counts binary").rdd
    none = 0, np.zeros(DEPTH << WIDTH_BITS, dtype=np.int64)
    total, counts = (parts.map(lambda r: (r.docs, np.frombuffer(r.counts, np.int64)))
                     .treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1])) if parts.getNumPartitions() else none)
    return ShingleWeights(np.clip(counts.reshape(DEPTH, -1) / max(total, 1), 1e-12, 1).astype(np.float32))


def _gamma_quantiles(size: int = 1 << 16) -> np.ndarray:
    """Evenly spaced quantiles of the gamma distribution with shape 2."""
    x = np.geomspace(1e-4, 40, 8 * size)
    share = 1 - (1 + x) * np.exp(-x)
    return np.interp((np.arange(size) + 0.5) / size, share, x).astype(np.float32)


_GAMMA = _gamma_quantiles()


def _samples(keys: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 32-bit consistent weighted sample per document (column) and hash function (row).

    With r and c from the gamma distribution and b uniform, all fixed by the
    shingle and the hash function, the sample is the shingle with the least
    c / (y exp(r)), where y is its weight rounded down to the grid exp(r (n - b)).
    """
    unit, half = np.float32(1), np.float32(2 ** -31)
    log_weight = np.log(weights)
    out = np.empty((BANDS * BAND_SIZE, len(first)), dtype=np.uint64)

    def uniform(bits: np.ndarray) -> np.ndarray:
        return ((bits >> np.uint32(1)).view(np.int32).astype(np.float32) + unit) * half

    for k in range(len(out)):
        own, other = keys * _ODD[2 * k], keys * _ODD[2 * k + 1]
        r = _GAMMA.take((own >> np.uint64(48)).view(np.int64))
        b = uniform((own >> np.uint64(16)).astype(np.uint32))
        level = np.floor(log_weight / r + b)
        c = -np.log(np.minimum(uniform((other >> np.uint64(32)).astype(np.uint32))
                               * uniform(other.astype(np.uint32)), np.float32(1 - 1e-6)))
        value = (np.log(c) - r * (level - b + unit)).view(np.int32)
        order = value ^ ((value >> 31) & np.int32(0x7FFFFFFF))
        drawn = ((own >> np.uint64(32)).astype(np.uint32)
                 + level.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1))
        least = np.minimum.reduceat((order.astype(np.int64) << 32) | drawn, first)
        out[k] = least.view(np.uint64) & np.uint64(0xFFFFFFFF)
    return out


def _sign(weights: ShingleWeights):
    """Task function: content hash, band hashes and how common its shingles are, for each document; null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.small_batches(batches, "text", 1 << 18):
            keys, row, times = _shingle_sets(batch.column("text"))
            first = np.flatnonzero(np.diff(row, prepend=-1))
            content, bands, typical = ([None] * batch.num_rows for _ in range(3))
            if len(first):
                drawn = _samples(keys, weights.weigh(keys, times), first)
                common = np.add.reduceat(np.log(weights.shares(keys)), first) / np.diff(np.append(first, len(keys)))
                joint = np.zeros((BANDS, len(first)), dtype=np.uint64)
                for k in range(BAND_SIZE):
                    joint = joint * at.STEP + drawn[k::BAND_SIZE]
                joint = at.mix(joint * at.STEP + np.arange(BANDS, dtype=np.uint64)[:, None])
                member = at.mix(keys + (times.astype(np.uint64) << np.uint64(48)))
                both = [np.add.reduceat(x, first).astype(np.int64) for x in (member, at.mix(member))]
                for i, r in enumerate(row[first].tolist()):
                    content[r] = f"{both[0][i]} {both[1][i]}"
                    bands[r] = joint[:, i].astype(np.int64)
                    typical[r] = float(common[i])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(content, pa.string()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(typical, pa.float64())], names=["id", "content", "bands", "typical"])

    return sign


def _weighed(weights: ShingleWeights):
    """Task function: all distinct shingles of each text, with their weights and the text's whole weight."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.small_batches(batches, "text", 1 << 17):
            keys, row, times = _shingle_sets(batch.column("text"))
            weight = weights.weigh(keys, times).astype(np.float64)
            total = np.bincount(row, weights=weight, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).take(pa.array(row)) for name in ("id", "label")),
                 pa.array(keys.astype(np.int64)), pa.array(weight), pa.array(total[row])],
                names=["id", "label", "shingle", "weight", "total"])

    return weighed


def rarest_shingles(shingles: DataFrame, threshold: float) -> DataFrame:
    """The rarest ``shingles`` of each text, with the weight from each of them on (``rest``).

    With all shingles in one order, what two texts share lies from their first
    common shingle on. At a similarity of ``threshold`` that is at least this part
    of either text, so the first common shingle is among the ones returned. The
    order follows exact counts over these texts, so a passage that many share comes
    last and does not bring them together.
    """
    often = (shingles.groupBy(F.col("shingle").alias("common")).agg(F.count("*").alias("n")).where("n > 1"))
    onwards = Window.partitionBy("id").orderBy(F.col("n").desc(), F.col("shingle").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (shingles.join(often, F.col("shingle") == F.col("common"), "left").withColumn("n", F.coalesce("n", F.lit(1)))
            .withColumn("rest", F.sum("weight").over(onwards))
            # A shingle of one text alone leads to no other.
            .where((F.col("n") > 1) & (F.col("rest") >= threshold * F.col("total") - 1e-3))
            .select("id", "label", "shingle", "rest", "total"))


def _measure(weights: ShingleWeights):
    """Task function: weighted Jaccard similarity of text pairs."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.small_batches(batches, "text_a"):
            total = np.zeros(batch.num_rows)
            sides = []
            for column in ("text_a", "text_b"):
                keys, row, times = _shingle_sets(batch.column(column))
                weight = weights.weigh(keys, times)
                total += np.bincount(row, weights=weight, minlength=len(total))
                sides.append(((row.astype(np.uint64) << np.uint64(48)) | keys, weight))
            (keys_a, weight_a), (keys_b, weight_b) = sides
            shared, at_a, at_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
            common = np.bincount((shared >> np.uint64(48)).astype(np.int64),
                                 weights=np.minimum(weight_a[at_a], weight_b[at_b]), minlength=len(total))
            similarity = common / np.maximum(total - common, 1e-9)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(similarity)], names=["a", "b", "similarity"])

    return measure


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): its id and ``class_id``.

    Documents linked by a weighted similarity of ``threshold`` or more, directly
    or over others, form a class; ``class_id`` is its smallest id. Case and the
    kind of white space do not matter. Documents without words, and rows without
    an id, are alone in their class. Texts of fewer than five words match only
    as a whole.

    A bucket of many copies costs one comparison per member, not all pairs: members
    that are connected by then are not compared again.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    weights = shingle_weights(docs)
    signed = stored(docs.mapInArrow(
        _sign(weights), f"id {kind}, content string, bands array<long>, typical double"), "signatures")
    texts_of = signed.where("content is not null and id is not null")
    originals = texts_of.groupBy("content").agg(
        F.min("id").alias("original"), F.first("bands").alias("bands"), F.first("typical").alias("typical"))
    members = originals.select(F.col("original").alias("id"), "typical", F.explode("bands").alias("bucket"))
    centres = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.max(F.struct("typical", "id")).alias("centre"))
               .where("n > 1").select("bucket", F.col("centre.id").alias("centre")))
    members = stored(members.join(centres, "bucket").select("bucket", "id", "centre"), "buckets")
    texts = stored(docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
                   .dropDuplicates(["doc_id"]), "texts")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the ``pairs`` (a, b) that are similar enough."""
        side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return stored(
            pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_measure(weights), f"a {kind}, b {kind}, similarity double")
            .where(F.col("similarity") >= threshold).select("a", "b"), "pairs")

    links = linked(members.where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")))
    groups = members.join(components(links), "id", "left").select("bucket", "id", F.coalesce("label", "id").alias("label"))
    mixed = groups.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    unsettled = groups.join(mixed, "bucket").select("id", "label").distinct()
    weighed = stored(
        texts.join(unsettled, F.col("doc_id") == F.col("id")).select("id", "label", "text")
        .mapInArrow(_weighed(weights), f"id {kind}, label {kind}, shingle long, weight double, total double"), "weighed")
    shingles = stored(rarest_shingles(weighed, threshold), "shingles")
    # The largest group at a shingle meets the others but not itself.
    largest = (shingles.groupBy("shingle", "label").agg(F.count("*").alias("n")).groupBy("shingle")
               .agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").select("shingle", "largest"))
    shared = shingles.join(largest, "shingle")
    enough = threshold / (1 + threshold) * (F.col("x.total") + F.col("y.total")) - 1e-3
    pairs = shared.where("label <> largest").alias("x").join(
        shared.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label"))
        & (F.least("x.rest", "y.rest") >= enough))
    joined = components(links.union(linked(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))))
    originals = (originals.join(joined, F.col("original") == F.col("id"), "left")
                 .select("content", F.coalesce("label", "original").alias("original")))
    return (signed.select("id", "content").join(originals, "content", "left")
            .select(F.col("id").alias("doc_id"),
                    F.when(F.col("id").isNotNull(), F.coalesce("original", "id")).alias("class_id")))
