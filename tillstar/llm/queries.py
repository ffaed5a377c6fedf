"""Corpus jobs over the tables of one folder, each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import quality_rules, warc
from tillstar.llm.decontamination import benchmark_overlaps
from tillstar.llm.license_scan import find_licenses
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.near_duplicates import near_duplicate_classes
from tillstar.llm.sharding import deal_into_shards
from tillstar.llm.source_mixing import mix_sources
from tillstar.llm.token_counts import token_counts
from tillstar.llm.toxicity import train_toxicity
from tillstar.llm.vector_codes import codebook_digest, compress_vectors

TOKEN_LIMIT = 4096
SHARDS = 16


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds the limit, and where to cut it."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts(F.col("text"), model, TOKEN_LIMIT)
    return (_table(spark, source_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    counted.alias("counted"))
            .select("doc_id", "n_bytes", "counted.n_tokens",
                    (F.col("counted.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                    F.col("counted.chars_within").alias("chars_within_limit")))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(_table(spark, source_dir, "documents"))


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(_table(spark, source_dir, "documents"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return benchmark_overlaps(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def mixed_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training sequence in which no source is repeated over twice as often as another."""
    return mix_sources(_table(spark, source_dir, "documents"), max_repeats=2.0)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts of every document and the digest of what line dedup leaves of it."""
    return drop_repeated_lines(_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = _table(spark, source_dir, "documents")
    return quality_rules.judge_quality(docs, quality_rules.language_references(docs))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC and read every record back through the index."""
    pages = _table(spark, source_dir, "pages")
    folder = warc.archive_folder(pages)
    return warc.read_records(warc.write_archives(pages, folder), folder).drop("payload", "url")


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document, now and with one shard more, and its number there."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return deal_into_shards(docs, "doc_id", SHARDS)


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-part codes of all embeddings, with their errors and the digest of the codebooks."""
    coded, books = compress_vectors(_table(spark, source_dir, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
