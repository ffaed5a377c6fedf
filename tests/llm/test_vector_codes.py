"""Vector codes against plain squared distances over all entries."""

import math
import random

import numpy as np
import pytest

from tillstar.llm.vector_codes import compress_vectors, nearest, transformed


@pytest.mark.parametrize("length,kind", [(1, np.int64), (3, np.int64), (8, np.int64), (5, object)])
def test_nearest_equals_plain_distances(length, kind):
    rng = np.random.default_rng(length)
    size = 4 if kind is np.int64 else 10**6
    parts = rng.integers(-size, size, (400, length)).astype(kind)
    entries = np.concatenate([parts[:5], parts[:3], rng.integers(-size, size, (6, length)).astype(kind)])
    distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    index, least = nearest(parts, entries)
    assert index.tolist() == distance.argmin(axis=1).tolist()
    assert least.tolist() == distance.min(axis=1).tolist()


def test_transform_keeps_distances_up_to_its_length():
    parts = np.arange(12, dtype=np.int64).reshape(2, 6) ** 2
    a, b = transformed(parts)
    assert ((a - b) ** 2).sum() == 8 * ((parts[0] - parts[1]) ** 2).sum()
    # The constant comes first, then one change of sign.
    assert a[0] == parts[0].sum()


def brute_force(rows, parts, entries, rounds):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = {i: [[math.floor(4096 * x) for x in v[p * width:(p + 1) * width]] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]

    def best(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = {(i, p): best(cut[i][p], p)[1] for i in cut for p in range(parts)}
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if chosen[i, p] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    found = {i: [best(cut[i][p], p) for p in range(parts)] for i in cut}
    by_label = {}
    for i, _, label in kept:
        by_label[label] = by_label.get(label, 0) + sum(d for d, _ in found[i])
    return books, {(i, "".join(f"{k:02x}" for _, k in found[i]), sum(d for d, _ in found[i]), by_label[label])
                   for i, _, label in kept}


def test_codes_equal_brute_force(spark):
    random.seed(3)
    rows = [(i, [random.choice([-1.0, 0.0, 0.5, random.random()]) for _ in range(12)], i % 3 or None) for i in range(300)]
    rows += [(i, rows[7][1], 1) for i in range(300, 340)]
    rows += [(900, None, 1), (-5, [None] * 12, 1), (-4, [math.nan] + [0.0] * 11, 1), (-3, [math.inf] * 12, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    coded, books = compress_vectors(df.repartition(5), parts=4, entries=6, rounds=3)
    want_books, want = brute_force([(i, np.float32(v).tolist() if v and v[0] is not None else v, n) for i, v, n in rows], 4, 6, 3)
    assert books.tolist() == want_books
    assert {(r.vec_id, r.code, r.error, r.label_error) for r in coded.collect()} == want


def test_few_short_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string"
    coded, books = compress_vectors(spark.createDataFrame([], schema))
    assert coded.collect() == [] and books.size == 0
    # The third vector is far too large for 64-bit distances; it counts as the largest size.
    rows = [(1, [1.0, 2.0, 3.0], "a"), (2, [1.0], "a"), (3, [1e300, 0.0, 0.0], None), (4, [], None)]
    coded, books = compress_vectors(spark.createDataFrame(rows, schema), parts=2, entries=4, rounds=1)
    assert books.shape == (2, 4, 2)
    assert {r.vec_id: r.error for r in coded.collect()} == {1: 0, 2: 0, 3: 0, 4: 0}
