"""Removal of lines that repeat across documents.

Two Bloom filters over line hashes, one for lines seen once and one for lines
seen again in another document, tell which lines may repeat. Only those are
shuffled, as text, to count their documents exactly and to choose the document
that keeps them. A filter that is too small for the data lets more lines through
to the exact count; it never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillstar.llm import arrowtext as at
from tillstar.llm.storage import limit_batches, stored


def _line_keys(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, ...]:
    """Bytes in lower case; row, start and end of each key of ``min_chars`` or more; its hash."""
    data, rows = at.text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, rows)
    row = np.repeat(np.arange(len(texts)), np.diff(before) + 1)
    ends = np.empty(len(row), dtype=np.int64)
    last = before[1:] + np.arange(len(texts))
    inner = np.ones(len(row), dtype=bool)
    inner[last] = False
    ends[last], ends[inner] = rows[1:], breaks
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[np.append(0, last[:-1] + 1)] = rows[:-1]

    printed = np.flatnonzero(~at.SPACE[data])
    first, stop = np.searchsorted(printed, starts), np.searchsorted(printed, ends)
    some = np.flatnonzero(stop > first)
    starts, ends, row = printed[first[some]], printed[stop[some] - 1] + 1, row[some]
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    long = points[ends] - points[starts] >= min_chars
    starts, ends, row = starts[long], ends[long], row[long]
    lower = at.LOWER[data]
    return lower, row, starts, ends, at.span_hashes(at.running_hash(lower), starts, ends)


CLEANED = StructType([StructField("text", StringType()), StructField("n_lines", LongType()),
                      StructField("n_dropped", LongType())])


class SeenTwice:
    """Bloom filters of ``bits`` bits for hashes met once and hashes met again."""

    def __init__(self, bits: int, once: bytes | None = None, twice: bytes | None = None):
        self.bits = bits
        read = lambda b: np.zeros(bits // 8, np.uint8) if b is None else np.frombuffer(b, np.uint8)
        self.once, self.twice = read(once), read(twice)

    def _places(self, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        mask = np.uint64(self.bits - 1)
        spots = [(hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)]
        return [(p >> 3, (1 << (p & 7)).astype(np.uint8)) for p in spots]

    def _holds(self, table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        (a, x), (b, y) = self._places(hashes)
        return (table[a] & x > 0) & (table[b] & y > 0)

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes of different documents; equal ones in one call count as repeats."""
        values, times = np.unique(hashes, return_counts=True)
        again = values[(times > 1) | self._holds(self.once, values)]
        for table, new in ((self.once, values), (self.twice, again)):
            for place, bit in self._places(new):
                np.bitwise_or.at(table, place, bit)

    def repeats(self, hashes: np.ndarray) -> np.ndarray:
        return self._holds(self.twice, hashes)


def _merged(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    """Filters of two sets of documents: what both have seen once counts as seen again."""
    (a1, a2), (b1, b2) = ([np.frombuffer(x, np.uint8) for x in pair] for pair in (a, b))
    return (a1 | b1).tobytes(), (a2 | b2 | (a1 & b1)).tobytes()


def _seen_twice(docs: DataFrame, min_chars: int, max_bits: int) -> SeenTwice:
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(breaks + 1)).first()[0] or 0
    bits = min(max_bits, max(1 << 16, 1 << int(8 * lines).bit_length()))
    if not lines:
        return SeenTwice(bits)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(bits)
        for batch in at.small_batches(batches, "text"):
            _, row, _, _, hashes = _line_keys(batch.column("text"), min_chars)
            hashes, _, _ = at.distinct_in_rows(hashes, row)
            seen.add(at.mix(hashes))
        yield pa.RecordBatch.from_arrays(
            [pa.array([seen.once.tobytes()]), pa.array([seen.twice.tobytes()])], names=["once", "twice"])

    parts = docs.select("text").mapInArrow(fill, "once binary, twice binary").rdd
    once, twice = parts.map(lambda r: (bytes(r.once), bytes(r.twice))).treeReduce(_merged)
    return SeenTwice(bits, once, twice)


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                   max_bits: int = 1 << 28) -> DataFrame:
    """Per document (id), the line keys it has to drop (keys).

    A key is a line in lower case without outer white space. Keys of at least
    ``min_chars`` characters found in ``min_docs`` documents or more are dropped
    from all of them but the one with the largest id. ``max_bits`` bounds the
    memory of each Bloom filter.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    filters = docs.sparkSession.sparkContext.broadcast(_seen_twice(docs, min_chars, max_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = filters.value
        for batch in at.small_batches(batches, "text"):
            lower, row, starts, ends, hashes = _line_keys(batch.column("text"), min_chars)
            some = np.flatnonzero(seen.repeats(at.mix(hashes >> np.uint64(16))))
            keys = {(r, lower[s:e].tobytes()) for r, s, e in zip(
                row[some].tolist(), starts[some].tolist(), ends[some].tolist())}
            if keys:
                owner, text = zip(*keys)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner)), pa.array(text).cast(pa.string())],
                    names=["id", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.mapInArrow(suspects, f"id {kind}, key string"), "lines")
    shared = (found.distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
              .where(F.col("n") >= min_docs).select(F.col("key").alias("shared"), "keeper"))
    return (found.join(shared, (F.col("key") == F.col("shared")) & (F.col("id") != F.col("keeper")))
            .groupBy("id").agg(F.collect_set("key").alias("keys")))


@F.arrow_udf(CLEANED)
def _without(texts: pa.Array, keys: pa.Array) -> pa.Array:
    """The text without the lines whose key is listed, and how many lines it had and lost."""
    kept, lines, dropped = [], [], []
    for text, drop in zip(texts, keys):
        text = text.as_py()
        if not drop.is_valid or text is None:
            kept.append(text)
            lines.append((text or "").count("\n") + 1)
            dropped.append(0)
            continue
        drop = {key.encode() for key in drop.as_py()}
        all_lines = text.encode().split(b"\n")
        stay = [line for line in all_lines if line.strip().lower() not in drop]
        kept.append(b"\n".join(stay).decode())
        lines.append(len(all_lines))
        dropped.append(len(all_lines) - len(stay))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
        names=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                        max_bits: int = 1 << 28) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines that ``repeated_lines`` names.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of
    these names. Null texts stay null and count as one empty line. Rows without
    a doc_id keep all lines and are not counted; rows that repeat a doc_id count
    as one document.
    """
    limit_batches(docs.sparkSession)
    drops = repeated_lines(docs, min_chars, min_docs, max_bits)
    others = [docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.join(drops, docs["doc_id"] == drops["id"], "left")
    # Longer than any column name of the documents, so it can't clash with one.
    result = "_".join(["cleaned", *docs.columns])
    cleaned = joined.select(*others, _without(docs["text"], drops["keys"]).alias(result))
    return cleaned.select(*[F.col(f"`{c}`") for c in cleaned.columns if c != result], F.col(f"`{result}`.*")).select(
        *docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])
