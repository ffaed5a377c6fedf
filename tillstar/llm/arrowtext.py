"""Words, lines and character n-grams of Arrow text columns as NumPy arrays.

Every function works on the UTF-8 bytes of a whole batch at once, so a task
spends nanoseconds per byte instead of creating a Python object per word.
Hashes are 64-bit and equal in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The white space that separates words: tab to carriage return, and space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Everything in ASCII but letters and digits: white space, punctuation, comment marks.
PUNCTUATION = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])

# Lower-cases A to Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, base: int, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(max(size, 1 << 19), base, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:size]


def small_batches(batches: Iterable[pa.RecordBatch], column: str,
                  max_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + max_bytes, "right"))
            stop = min(max(stop, start + 1), start + 60_000)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows in one array, and where each row begins; null reads as empty."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, rows: np.ndarray,
               between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row; ``between`` marks the bytes around words."""
    inside = ~between[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[rows[:-1][rows[:-1] < len(data)]] = False
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[rows[1:][rows[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, rows)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span of bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power_table("up", BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each span of bytes, equal wherever the bytes are equal."""
    return mix((sums[ends] - sums[starts])
               * _power_table("down", INVERSE, len(sums))[starts])


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the row of each.

    ``words`` are word hashes and ``first`` the number of words before each
    row. A row with fewer words has one shingle of all its words; a row
    without words has none.
    """
    count = np.diff(first)
    row = np.repeat(np.arange(len(count)), count)
    last = np.where(count >= size, first[1:] - size + 1, first[:-1] + 1)
    valid = np.arange(len(words)) < last[row]
    at, row = np.flatnonzero(valid), row[valid]
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    short = count[row] < size
    for k in range(size):
        word = padded[at + k]
        if short.any():
            word[short & (at + k >= first[1:][row])] = 0
        out = out * STEP + word
    return mix(out), row


def distinct_in_rows(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each row (cut to 48 bits), their rows and how often each occurs."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    keys = keys[at]
    times = np.diff(np.append(at, len(new)))
    return keys & np.uint64((1 << 48) - 1), (keys >> np.uint64(48)).astype(np.int64), times
