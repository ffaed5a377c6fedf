"""Reproducible surrogate keys.

A key is the MD5 digest of a namespace and the natural key, written in the
8-4-4-4-12 UUID text form. Equal natural keys give equal surrogate keys in
every run, so facts loaded on different days keep joining to the same
dimension rows, and no random number generator is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key used when a fact row matches no dimension row and no unknown member exists.
ZERO_UUID = "00000000-0000-0000-0000-000000000000"


def uuid_key(namespace: str, *parts: Column | str) -> Column:
    """UUID text from the MD5 of ``namespace`` and the given columns."""
    cols = [F.lit(namespace)] + [
        F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("\u0000"))
        for p in parts
    ]
    digest = F.md5(F.concat_ws("\u001f", *cols))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def random_key() -> Column:
    """A random UUID per row, for tables that want keys with no meaning.

    Random keys change on every run, so a dimension keyed this way orphans
    earlier facts when it is reloaded; ``uuid_key`` is the default for that
    reason.
    """
    return F.expr("uuid()")
