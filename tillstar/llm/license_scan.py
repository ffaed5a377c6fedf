"""License notices in documents, found by MinHash and checked by containment.

Documents are cut into overlapping windows, sized for the templates they are
compared with so that a notice always lies whole in one window. Such a window
shares at least a quarter of its shingles with the template; with ``HASHES``
one-value bands the two meet in one of them with a probability of over 0.999.
The exact share of the template's shingles in the window then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillstar.llm import arrowtext as at

SHINGLE_WORDS = 5
HASHES = 24
_FACTORS = at.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)

# Notices by SPDX identifier, as the licenses ask to quote them and as authors shorten them.
NOTICES = [
    ("MIT", "under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    # Short enough that another version or a sister license stays under the needed share.
    *[(f"{short}-{version}.0", f"GNU {name}General Public License{mark} {v}{version}")
      for short, name, version in (("GPL", "", 2), ("GPL", "", 3), ("LGPL", "Lesser ", 3), ("AGPL", "Affero ", 3))
      for mark, v in ((", version", ""), ("", "v"))],
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1."),
    *[(spdx, f"terms of the GNU {name}General Public License as published by the Free Software Foundation, "
             f"either version {version} of the License")
      for spdx, name, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                                  ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))],
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("All rights reserved", "All rights reserved"),
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in (
        "MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "ISC",
        "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")],
]


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a batch in order, and the number before each row."""
    data, rows = at.text_bytes(texts)
    starts, ends, first = at.word_spans(data, rows, at.PUNCTUATION)
    hashes, row = at.shingles(at.span_hashes(at.running_hash(at.LOWER[data]), starts, ends), first, size)
    return hashes, np.searchsorted(row, np.arange(len(texts) + 1))


def _compile(templates: list[tuple[str, str]]) -> dict[tuple[int, int], list[tuple[str, frozenset, np.ndarray]]]:
    """Templates by shingle size and window step: the power of two from their number of shingles up."""
    steps: dict = {}
    for name, text in templates:
        data, rows = at.text_bytes(pa.array([text]))
        size = min(SHINGLE_WORDS, len(at.word_spans(data, rows, at.PUNCTUATION)[0]))
        if size:
            own, _ = _shingles(pa.array([text]), size)
            least = np.array([(own * factor).min() for factor in _FACTORS])
            steps.setdefault((size, 1 << int(len(own) - 1).bit_length()), []).append(
                (name, frozenset(own.tolist()), least))
    return steps


FOUND = [StructField("license", StringType()), StructField("first_word", LongType()),
         StructField("containment", DoubleType())]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  min_containment: float = 0.8) -> DataFrame:
    """One row per document (doc_id) and license found in its text.

    ``templates`` are (license, notice) pairs, by default ``NOTICES``. A license
    counts where ``min_containment`` of a notice's five-word shingles lie in one
    window; ``first_word`` is the word at which the best window begins. Words are
    runs of letters and digits, so case, punctuation and comment marks do not matter.
    A notice of fewer than five words must stand in the text as a whole. Null and empty texts hold none, and repeated rows are searched each.
    """
    steps = _compile(NOTICES if templates is None else templates)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.small_batches(batches, "text", 1 << 19):
            by_size = {size: _shingles(batch.column("text"), size) for size in {size for size, _ in steps}}
            best: dict = {}
            for (size, step), group in steps.items():
                hashes, first = by_size[size]
                if not len(hashes):
                    continue
                count = -(-np.diff(first) // step)
                row = np.repeat(np.arange(len(count)), count)
                order = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                begins = first[row] + order * step
                meets = np.zeros((len(group), len(row)), dtype=bool)
                # The window of a single shingle is that shingle, and one hash finds it.
                for k, factor in enumerate(_FACTORS if step > 1 else _FACTORS[:1]):
                    least = hashes * factor
                    if step > 1:
                        least = np.minimum.reduceat(least, begins)
                        follows = np.append(row[1:] == row[:-1], False)
                        least = np.where(follows, np.minimum(least, np.roll(least, -1)), least)
                    for n, (_, _, wanted) in enumerate(group):
                        meets[n] |= least == wanted[k]
                for n, at_ in zip(*np.nonzero(meets)):
                    name, wanted, _ = group[n]
                    stop = min(begins[at_] + 2 * step, first[row[at_] + 1])
                    share = len(wanted.intersection(hashes[begins[at_]:stop].tolist())) / len(wanted)
                    key = (int(row[at_]), name)
                    if share >= min_containment and share > best.get(key, (0, 0))[0]:
                        best[key] = (share, int(order[at_] * step))
            if best:
                rows, names = zip(*best)
                shares, words = zip(*best.values())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(names), pa.array(words, pa.int64()),
                     pa.array(shares, pa.float64())], names=["doc_id", *[f.name for f in FOUND]])

    return docs.select("doc_id", "text").mapInArrow(search, StructType([docs.schema["doc_id"], *FOUND]))
