"""Compressing vectors to short codes by product quantisation in whole numbers.

A vector is cut into parts, and each part is replaced by the index of the nearest
entry in that part's codebook. Distances are compared after an integer
Walsh-Hadamard transform: it multiplies every squared distance by the padded
length of a part and gathers most of it in the first coefficients, so most
entries drop out after a few of them. No step rounds, so results are equal on
every machine and however the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stored
from tillstar.operators.joins import bounded_broadcast

SCALE = 4096
# Larger components count as this size, which keeps all sums within 38 digits.
LARGEST = 2.0**31
LONG_MAX = (1 << 63) - 1


def hadamard(values: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform along the last axis, whose length is a power of two."""
    out = values
    width = 1
    while width < values.shape[-1]:
        pairs = out.reshape(*values.shape[:-1], -1, 2, width)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2)
        width *= 2
    return out.reshape(values.shape)


def sequency(size: int) -> np.ndarray:
    """Coefficients of the transform by the number of sign changes of their basis."""
    signs = hadamard(np.eye(size, dtype=np.int64))
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")


def transformed(parts: np.ndarray) -> np.ndarray:
    """Coefficients, in sequency order, of (..., length) integers padded with zeros."""
    size = 1 << max(0, parts.shape[-1] - 1).bit_length()
    padded = np.zeros((*parts.shape[:-1], size), dtype=parts.dtype)
    padded[..., :parts.shape[-1]] = parts
    return hadamard(padded)[..., sequency(size)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of (n, length) parts, the nearest of (k, length) entries and its squared distance.

    Ties go to the lower index. An entry stays in the race while its sum over the
    coefficients so far is no larger than the whole distance of one entry.
    """
    left, right = transformed(parts), transformed(entries)
    rows = np.arange(len(left))
    first = (left[:, None, 0] - right[None, :, 0]) ** 2
    likely = first.argmin(axis=1)
    bound = ((left - right[likely]) ** 2).sum(axis=1)
    row, entry = np.nonzero(first <= bound[:, None])
    total = first[row, entry]
    done = 1
    while done < left.shape[1]:
        upto = done * 2
        total = total + ((left[row, done:upto] - right[entry, done:upto]) ** 2).sum(axis=1)
        alive = total <= bound[row]
        row, entry, total, done = row[alive], entry[alive], total[alive], upto
    if not len(rows):
        return rows, total
    least = np.minimum.reduceat(total, np.searchsorted(row, rows))
    best = np.flatnonzero(total == least[row])
    best = best[np.searchsorted(row[best], rows)]
    return entry[best], total[best] // left.shape[1]


def whole_numbers(column: pa.Array, parts: int, length: int) -> np.ndarray:
    """(n, parts, length) integers floor(SCALE * x); missing trailing components are 0."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    values = np.zeros((len(sizes), parts * length))
    if (sizes == parts * length).all():
        values = flat.reshape(values.shape)
    else:
        values[np.arange(parts * length) < sizes[:, None]] = flat
    scaled = np.floor(np.clip(values, -LARGEST, LARGEST) * SCALE).astype(np.int64)
    return scaled.reshape(len(sizes), parts, length)


def exact_type(numbers: np.ndarray, books: np.ndarray) -> type:
    """64-bit integers where every distance fits them, else Python's."""
    most = max(int(np.abs(numbers).max(initial=0)), max((abs(int(v)) for v in books.flat), default=0))
    padded = 1 << max(0, books.shape[-1] - 1).bit_length()
    return np.int64 if (2 * most * padded) ** 2 <= LONG_MAX else object


def assigned(numbers: np.ndarray, books: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Part, nearest entries and squared distances, for (n, parts, length) numbers."""
    kind = exact_type(numbers, books)
    for part in range(books.shape[0]):
        yield part, *nearest(numbers[:, part].astype(kind), books[part].astype(kind))


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there, with finite components only."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return rows.where(F.col(vector).isNotNull() & finite)


def learn_codebooks(rows: DataFrame, order: str, vector: str, parts: int = 8, entries: int = 16,
                    rounds: int = 6) -> np.ndarray:
    """Codebooks as (parts, entries, length) integers, from all usable vectors of ``rows``.

    They start as the vectors with the smallest ``order`` and move to the mean of
    the parts assigned to them, rounded down, ``rounds`` times. Fewer vectors than
    ``entries`` give fewer entries. Only sums of the size of the codebooks reach
    Spark's driver.
    """
    width = rows.agg(F.max(F.size(vector))).first()[0] or 0
    length = max(1, -(-width // parts))
    first = rows.orderBy(F.col(order).asc_nulls_last(), vector).select(vector).limit(entries).toArrow()
    start = whole_numbers(first.column(0).combine_chunks(), parts, length)
    books = np.ascontiguousarray(start.transpose(1, 0, 2)).astype(object)
    if not len(start):
        return books

    schema = "part int, entry int, position int, total decimal(38,0), n long"
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(books.shape, dtype=object)
            counts = np.zeros(books.shape[:2], dtype=np.int64)
            for batch in batches:
                numbers = whole_numbers(batch.column(0), parts, length)
                for part, entry, _ in assigned(numbers, books):
                    counts[part] += np.bincount(entry, minlength=books.shape[1])
                    order = np.argsort(entry, kind="stable")
                    used, at = np.unique(entry[order], return_index=True)
                    if len(used):
                        totals[part, used] += np.add.reduceat(numbers[order, part], at, axis=0).astype(object)
            part, entry, position = np.nonzero(np.broadcast_to(counts[:, :, None] > 0, books.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(position, pa.int32()),
                 pa.array([Decimal(int(v)) for v in totals[part, entry, position]], pa.decimal128(38, 0)),
                 pa.array(counts[part, entry], pa.int64())], names=["part", "entry", "position", "total", "n"])

        moved = (rows.select(vector).mapInArrow(sums, schema).groupBy("part", "entry", "position")
                 .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        books = books.copy()
        for r in moved:
            books[r.part, r.entry, r.position] = int(r.total) // r.n
    return books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(int(v)) for v in books.flat).encode()).hexdigest()


def encode_vectors(rows: DataFrame, books: np.ndarray, id_column: str, vector: str, label: str) -> DataFrame:
    """The id and label of usable ``rows``, with

    - code: the index of the nearest entry for each part, two hex digits each;
    - error: the squared distances, in whole numbers, summed over the parts (at most the largest long).
    """
    parts, _, length = books.shape
    digits = np.array([f"{i:02x}" for i in range(256)])
    schema = rows.select(F.col(id_column), F.col(label), F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.full(batch.num_rows, "", dtype=object), np.zeros(batch.num_rows, dtype=object)
            for _, entry, distance in assigned(whole_numbers(batch.column(2), parts, length), books):
                code, error = code + digits[entry].astype(object), error + distance.astype(object)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(code, pa.string()),
                 pa.array(np.minimum(error, LONG_MAX), pa.int64())], names=schema.names)

    return rows.select(id_column, label, vector).mapInArrow(encode, schema)


def compress_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, with the error of their label, and the codebooks.

    Vectors that are null or hold null, infinite or NaN components are left out.
    Shorter vectors count as ending in zeros. ``label_error`` adds up the errors
    of equal labels; null is a label, too. Other columns are not read. An empty
    table gives no codes.
    """
    if not 1 <= entries <= 256:
        raise ValueError("an index must fit two hex digits")
    usable = usable_vectors(rows.select(id_column, vector, label), vector)
    books = learn_codebooks(usable, id_column, vector, parts, entries, rounds)
    coded = stored(encode_vectors(usable, books, id_column, vector, label), "codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LONG_MAX)).cast("long")
    by_label = coded.groupBy(F.col(label).alias("_label")).agg(total.alias("label_error"))
    return coded.join(bounded_broadcast(by_label), F.col(label).eqNullSafe(F.col("_label"))).drop("_label"), books
