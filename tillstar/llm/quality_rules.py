"""Quality measures of texts and their divergence from the language they are in.

A text is described by two histograms: its characters by class, and its words
among the most used words of several languages. The Jensen-Shannon distance to
the average histogram of its language tells running text from lists, shouting,
symbol noise and repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from tillstar.llm import arrowtext as at

# The most used words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it for was with on as are by be this from at or "
    "der die und das den von zu mit ist auf für ein eine im nicht des sich dem als auch "
    "le la les et des en du une est que pour dans qui sur pas par au avec ce il "
    "el los las y un por con para del se no su lo como más pero sus al o ja").split()

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
# Character classes: white space, small letters, capitals, digits, symbols, other signs, non-ASCII.
CLASSES = np.full(256, 5, dtype=np.int64)
CLASSES[at.SPACE] = 0
CLASSES[ord("a"):ord("z") + 1] = 1
CLASSES[ord("A"):ord("Z") + 1] = 2
CLASSES[ord("0"):ord("9") + 1] = 3
CLASSES[SYMBOLS] = 4
CLASSES[128:] = 6
N_CLASSES = 7
WINDOW = 5


def _common_hashes() -> np.ndarray:
    data, rows = at.text_bytes(pa.array(sorted(set(COMMON_WORDS))))
    return np.sort(at.span_hashes(at.running_hash(data), rows[:-1], rows[1:]))


COMMON = _common_hashes()


def _histograms(data: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of character classes and of common words (and all others) in each text."""
    count = len(rows) - 1
    row = np.repeat(np.arange(count), np.diff(rows))
    lead = (data & 0xC0) != 0x80
    classes = np.bincount((row * N_CLASSES + CLASSES[data])[lead], minlength=count * N_CLASSES)
    hashes = at.span_hashes(at.running_hash(at.LOWER[data]), starts, ends)
    place = np.minimum(np.searchsorted(COMMON, hashes), len(COMMON) - 1)
    place[COMMON[place] != hashes] = len(COMMON)
    word_row = np.repeat(np.arange(count), np.diff(first))
    words = np.bincount(word_row * (len(COMMON) + 1) + place, minlength=count * (len(COMMON) + 1))
    return tuple(x.reshape(count, -1) / np.maximum(x.reshape(count, -1).sum(1, keepdims=True), 1)
                 for x in (classes, words))


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of histograms, row by row: 0 for equal ones, 1 for disjoint ones."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum(-1) for x in (p, q)]
    return np.sqrt(np.clip(sum(parts) / 2, 0, 1))


def language_references(docs: DataFrame, min_words: int = 50, min_share: float = 0.001) -> dict:
    """Average histograms by language over all texts of ``min_words`` words or more.

    Only languages with at least ``min_share`` of these texts count, which bounds
    their number. The average of all texts has the key None.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in at.small_batches(batches, "text"):
            data, rows = at.text_bytes(batch.column("text"))
            starts, ends, first = at.word_spans(data, rows)
            both = np.hstack(_histograms(data, rows, starts, ends, first))
            both = np.hstack([np.ones((len(both), 1)), both])[np.diff(first) >= min_words]
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)[np.diff(first) >= min_words]
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + both[langs == lang].sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
            names=["lang", "sums"])

    parts = (docs.select(F.col("lang").cast("string").alias("lang"), "text")
             .mapInArrow(summed, "lang string, sums array<double>")
             .select("lang", F.posexplode("sums").alias("bin", "value"))
             .groupBy("lang", "bin").agg(F.sum("value").alias("value")))
    texts = parts.where("bin = 0").agg(F.sum("value")).first()[0] or 0
    common = parts.where("bin = 0").where(F.col("value") >= texts * min_share).select(F.col("lang").alias("kept"))
    rows = (parts.join(common, F.col("lang").eqNullSafe(F.col("kept")))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("bin", "value"))).alias("sums")).collect())
    sums = {r.lang: np.array([x.value for x in r.sums]) for r in rows}
    if not sums:
        return {}
    every = sum(sums.values())
    return {lang: x[1:] / x[0] for lang, x in {**sums, None: every}.items()}


RESULT = StructType(
    [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField("base_failed", BooleanType()), StructField("divergence", DoubleType()),
       StructField("kept", BooleanType())])


def _repeats(rows, starts, ends, first, sums) -> np.ndarray:
    """Words of each text inside five-word windows that the text has twice or more."""
    count = np.diff(first)
    row = np.repeat(np.arange(len(count)), count)
    hashes, window_row = at.shingles(at.span_hashes(sums, starts, ends), first, WINDOW)
    whole = count[window_row] >= WINDOW
    place = np.flatnonzero(np.arange(len(starts)) + WINDOW <= first[1:][row])
    keys = (window_row[whole].astype(np.uint64) << np.uint64(48)) | (hashes[whole] >> np.uint64(16))
    order = np.argsort(keys)
    again = np.zeros(len(keys) + 1, dtype=bool)
    again[1:-1] = keys[order][1:] == keys[order][:-1]
    begin = place[order[again[:-1] | again[1:]]]
    change = np.bincount(begin, minlength=len(starts) + 1) - np.bincount(begin + WINDOW, minlength=len(starts) + 1)[:len(starts) + 1]
    inside = np.append(0, np.cumsum(np.cumsum(change[:-1]) > 0))
    return inside[first[1:]] - inside[first[:-1]]


def _repeated_lines(data, rows, starts, sums) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([rows[:-1], breaks + 1]))
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    ends = np.where(np.isin(ends - 1, breaks), ends - 1, ends)
    worded = np.searchsorted(starts, ends) > np.searchsorted(starts, begins)
    begins, ends = begins[worded], ends[worded]
    row = np.searchsorted(rows, begins, "right") - 1
    _, distinct, _ = at.distinct_in_rows(at.span_hashes(sums, begins, ends), row)
    return np.bincount(row, minlength=len(rows) - 1) - np.bincount(distinct, minlength=len(rows) - 1)


def judge_quality(docs: DataFrame, references: dict, max_divergence: float = 0.23,
                  min_words: int = 50) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (doc_id, lang, text).

    base_failed: fewer than ten words, or over a fifth of them in repeated
    five-word windows. divergence: mean Jensen-Shannon distance of both histograms
    to those of the text's language, or to those of all texts where the language
    is null or rare. kept: not failed, and ``max_divergence`` at most; texts of
    fewer than ``min_words`` words are too short to judge by divergence. Null
    texts count as empty. Repeated rows are judged alike, each on its own.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.small_batches(batches, "text"):
            data, rows = at.text_bytes(batch.column("text"))
            starts, ends, first = at.word_spans(data, rows)
            sums = at.running_hash(data)
            points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            letters = np.append(0, np.cumsum(points[ends] - points[starts]))[first]
            symbols = np.append(0, np.cumsum(SYMBOLS[data]))[rows]
            words, repeats = np.diff(first), _repeats(rows, starts, ends, first, sums)
            failed = (words < 10) | (100 * repeats > 20 * words)
            divergence = np.zeros(len(words))
            if references:
                own = np.array([references.get(lang, references[None])
                                for lang in batch.column("lang").to_pylist()])
                classes, common = _histograms(data, rows, starts, ends, first)
                divergence = (_distance(classes, own[:, :N_CLASSES]) + _distance(common, own[:, N_CLASSES:])) / 2
            kept = ~failed & ((words < min_words) | (divergence <= max_divergence))
            found = [words, np.diff(letters), np.diff(symbols), _repeated_lines(data, rows, starts, sums), repeats]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x.astype(np.int64)) for x in found],
                 pa.array(failed), pa.array(divergence), pa.array(kept)], names=["doc_id", *RESULT.names])

    schema = StructType([docs.schema["doc_id"], *RESULT.fields])
    return docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").mapInArrow(judge, schema)
