"""Toxicity scores from a linear classifier on character n-grams.

Each n-gram is a presence feature, scaled by its naive Bayes log-count ratio:
how much likelier toxic texts hold it than other texts. A logistic regression
on the scaled features gives the weights. Training reads a bounded sample of
the labelled texts; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import arrowtext as at
from tillstar.llm.storage import limit_batches, stored

SIZES = (3, 4, 5)
FACTOR = np.uint64(at.BASE)


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a batch in lower case, white space as blanks, and the row of each."""
    data, rows = at.text_bytes(pc.utf8_lower(texts))
    data = np.where(at.SPACE[data], np.uint8(32), data)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    first = np.append(0, np.cumsum((data & 0xC0) != 0x80))[rows]
    return points, np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))


def _ngrams(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, the 48-bit hash of the n-gram that starts at each character."""
    values = points.astype(np.uint64) + np.uint64(1)
    hashes = values * FACTOR
    for size in range(2, min(SIZES[-1], len(points)) + 1):
        hashes = (hashes[:-1] + values[size - 1:]) * FACTOR
        if size in SIZES:
            yield size, hashes >> np.uint64(16)


def _count_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and other texts of the task that hold each n-gram."""
    keys, toxic = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for batch in at.small_batches(batches, "text"):
        label = batch.column("label").to_numpy(zero_copy_only=False)
        points, row = _characters(batch.column("text"))
        for size, hashes in _ngrams(points):
            whole = row[:len(hashes)] == row[size - 1:]
            hashes, owner, _ = at.distinct_in_rows(
                hashes[whole] << np.uint64(16), row[:len(hashes)][whole])
            keys.append(hashes)
            toxic.append(label[owner].astype(np.int64))
        if sum(map(len, keys)) > 2 << 20:
            yield _presence_rows(keys, toxic)
            keys, toxic = keys[:1], toxic[:1]
    yield _presence_rows(keys, toxic)


def _presence_rows(keys: list[np.ndarray], toxic: list[np.ndarray]) -> pa.RecordBatch:
    gram, at_, total = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    bad = np.bincount(at_, weights=np.concatenate(toxic), minlength=len(gram)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(gram.astype(np.int64)), pa.array(bad), pa.array(total - bad)],
        names=["gram", "toxic", "other"])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the n-grams that count, sorted by hash, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def _matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row and n-gram index of every known n-gram a text holds, once per text."""
        likely = np.zeros(1 << 20, dtype=bool)
        likely[(self.grams >> np.uint64(28)).astype(np.int64)] = True
        points, row = _characters(texts)
        pairs = [np.empty(0, np.int64)]
        for size, hashes in _ngrams(points) if len(self.grams) else ():
            start = np.flatnonzero(likely[(hashes >> np.uint64(28)).view(np.int64)])
            start = start[row[start] == row[start + size - 1]]
            index = np.minimum(np.searchsorted(self.grams, hashes[start]), len(self.grams) - 1)
            known = self.grams[index] == hashes[start]
            pairs.append(row[start[known]] * len(self.grams) + index[known])
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.grams), 1))

    def _scores(self, texts: pa.Array) -> np.ndarray:
        row, index = self._matches(texts)
        total = np.bincount(row, weights=self.weights[index], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -500, 500)))

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null and empty texts score by the intercept alone."""
        model = self

        @F.arrow_udf("double")
        def toxicity(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in texts:
                rows = pa.RecordBatch.from_arrays([column], names=["text"])
                parts = [model._scores(part.column("text"))
                         for part in at.small_batches([rows], "text")]
                yield pa.array(np.concatenate(parts) if parts else np.empty(0))

        return toxicity(text)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000,
                   min_docs: int = 5, features: int = 6_000) -> ToxicityModel:
    """Fit the classifier on ``docs`` (doc_id, text) labelled by ``labels`` (doc_id, toxic).

    At most ``max_rows`` labelled texts are used, drawn by a hash of their id.
    N-grams count if ``min_docs`` of these texts hold them; of those, the
    ``features`` with the most certain log-count ratio are kept. Rows with a
    null id, text or label are not used. Without texts of both labels every
    text scores the share of toxic ones.
    """
    limit_batches(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    sample = (docs.where("text is not null").select("doc_id", "text")
              .join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("text", "label")
              .persist())
    counts = (sample.mapInArrow(_count_presence, "gram long, toxic long, other long")
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        sample.unpersist()
        share = (bad + 0.5) / (bad + good + 1)
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(share / (1 - share))))

    ratio = (F.log((F.col("toxic") + 1) / F.lit(bad + 2.0))
             - F.log((F.col("other") + 1) / F.lit(good + 2.0)))
    certainty = F.abs(ratio) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    kept = (counts.where(F.col("toxic") + F.col("other") >= min_docs)
            .select("gram", ratio.alias("ratio"), certainty.alias("certainty"))
            .orderBy(F.desc("certainty"), "gram").limit(features).toPandas().sort_values("gram"))
    grams, ratios = kept.gram.to_numpy().astype(np.uint64), kept.ratio.to_numpy()
    lookup = ToxicityModel(grams, ratios, 0.0)

    @F.arrow_udf("array<int>")
    def known_grams(texts: pa.Array) -> pa.Array:
        row, index = lookup._matches(texts)
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()),
            pa.array(index, pa.int32()))

    @F.udf(VectorUDT())
    def scaled(index):
        return Vectors.sparse(len(grams), index, ratios[index])

    known = stored(sample.select(F.col("label").cast("double"), known_grams("text").alias("grams")), "grams")
    sample.unpersist()
    rows = known.select("label", scaled("grams").alias("features"))
    fitted = LogisticRegression(regParam=1e-3, standardization=False, maxIter=25).fit(
        rows)
    return ToxicityModel(grams, fitted.coefficients.toArray() * ratios, float(fitted.intercept))
