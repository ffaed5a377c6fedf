"""Prepares the documents for training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables, and returns documents with the same columns; the last one
returns the training sequence. Rows without a doc_id pass all filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontamination import benchmark_overlaps
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.near_duplicates import near_duplicate_classes
from tillstar.llm.source_mixing import mix_sources
from tillstar.llm.storage import stored
from tillstar.llm.toxicity import train_toxicity


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``ids`` (dropped_id)."""
    ids = ids.distinct()
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat across them; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs).select(docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates."""
    copies = near_duplicate_classes(docs).where("doc_id <> class_id")
    return _without(docs, copies.select(F.col("doc_id").alias("dropped_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.select(F.col("doc_id").alias("dropped_id")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence: documents with their repeat, block and place in the block."""
    order = mix_sources(docs)
    added = ["repeat", "block", "place"]
    return docs.join(order, docs["doc_id"].eqNullSafe(order["doc_id"]) & docs["source"].eqNullSafe(order["source"])
                     ).select(*[docs[c] for c in docs.columns if c not in added], *[order[c] for c in added])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
