"""A folder of Parquet tables that changes only in whole versions.

Data files are never changed once written. A version is one small file that
names, for every table, the folder of each of its partitions; publishing a
version is the creation of that file. So readers see all tables as one version
holds them, also while a load runs, and a load that fails or is stopped at any
point leaves every published version as it was.

::

    <root>/<table>/load=<id>/<partition>=<value>/part-*.parquet
    <root>/_versions/00000003.started      number taken by an attempt
    <root>/_versions/00000003.json         published
    <root>/_versions/00000003.failed       or refused, with the reason

One writer at a time changes a folder; a change that another one overtook is
refused when it is published.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.sinks.files import create_text, list_folders, list_names, publish_text, read_text

Keep = Callable[[dict[str, str]], bool]


class OvertakenError(RuntimeError):
    """Another version was published since the change began."""


def partition_values(folder: str) -> dict[str, str]:
    """The columns and values that a partition folder's name states."""
    return dict(level.split("=", 1) for level in folder.split("/") if level)


@dataclass
class Version:
    """What one version holds: per table, the load that wrote each partition; and notes.

    ``notes`` are JSON values that are published together with the tables.
    """

    number: int = 0
    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class TableStore:
    """The versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _file(self, number: int, kind: str) -> str:
        return f"{self.root}/_versions/{number:08d}.{kind}"

    def _numbers(self, kind: str) -> list[int]:
        return [int(name.split(".")[0]) for name in list_names(self.spark, f"{self.root}/_versions")
                if name.endswith(f".{kind}") and not name.startswith(".")]

    # ---- reading ------------------------------------------------------------------

    def published(self) -> list[int]:
        """Numbers of all published versions, in order."""
        return self._numbers("json")

    def failures(self) -> dict[int, str]:
        """Why attempts published nothing, by their number."""
        return {n: read_text(self.spark, self._file(n, "failed")) for n in self._numbers("failed")}

    def version(self, number: int | None = None) -> Version:
        """The given published version, or the newest one; before the first, an empty one."""
        if number is None:
            number = max(self.published(), default=0)
            if not number:
                return Version()
        stated = json.loads(read_text(self.spark, self._file(number, "json")))
        moved = self._moved()
        for table, parts in stated["tables"].items():
            for folder, load in parts.items():
                while (table, folder, load) in moved:
                    load = moved[table, folder, load]
                parts[folder] = load
        return Version(number, stated["tables"], stated["notes"])

    def read(self, version: Version, table: str, contract: StructType, partitions: tuple[StructField, ...] = (),
             keep: Keep | None = None) -> DataFrame:
        """``table`` as ``version`` holds it, with the columns of ``contract``.

        ``partitions`` are the columns kept in folder names, and ``keep`` chooses
        among those folders by their values, so that no others are listed. A table
        that was never written is empty.
        """
        folders = [f"{self.root}/{table}/load={load}/{folder}".rstrip("/")
                   for folder, load in sorted(version.tables.get(table, {}).items())
                   if keep is None or keep(partition_values(folder))]
        if not folders:
            return self.spark.createDataFrame([], contract)
        names = {f.name for f in partitions}
        schema = StructType([f for f in contract.fields if f.name not in names] + list(partitions))
        frame = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*folders)
        return frame.select(*contract.names)

    def unused_loads(self, keep: int = 1) -> list[str]:
        """Data folders that the newest ``keep`` versions don't need, for a clean-up job to delete.

        Run it while no load is under way: an unfinished load's folders count as unused.
        """
        used = {(table, load) for n in self.published()[-keep:] for table, parts in self.version(n).tables.items()
                for load in parts.values()}
        tables = [t for t in list_names(self.spark, self.root) if not t.startswith("_")]
        return [f"{self.root}/{t}/{name}" for t in tables for name in list_names(self.spark, f"{self.root}/{t}")
                if name.startswith("load=") and (t, name[5:]) not in used]

    # ---- changing ------------------------------------------------------------------

    def write(self, version: Version, table: str, rows: DataFrame, partition_by: tuple[str, ...] = (),
              sort_by: tuple[str, ...] = (), replaced: Keep = lambda values: True, placed: bool = False) -> None:
        """Put ``rows`` in place of those partitions of ``table`` that ``replaced`` chooses.

        Replaced partitions without new rows are gone from ``version``. Nothing
        changes for readers before the version is published. Rows are dealt out by
        partition first, unless they are ``placed`` that way.
        """
        load = uuid.uuid4().hex[:16]
        if partition_by and not placed:
            # One task, and so one file, for each partition, unless it is too large.
            rows = rows.hint("rebalance", *partition_by)
        if partition_by or sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *sort_by)
        folder = f"{self.root}/{table}/load={load}"
        writer = rows.write.mode("errorifexists")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
        kept = {f: old for f, old in version.tables.get(table, {}).items() if not replaced(partition_values(f))}
        new = {f: load for f in list_folders(self.spark, folder, len(partition_by))}
        both = sorted(kept.keys() & new.keys())
        if both:
            raise ValueError(f"{table}: rows outside the partitions to replace: {both[:5]}")
        version.tables[table] = kept | new

    @contextmanager
    def change(self, fresh: bool = False) -> Iterator[Version]:
        """A draft of the next version, published when the block ends without an error.

        It starts as the newest version or, if ``fresh``, without tables. Every
        attempt takes a number, and that of a failed one stays with its reason.
        """
        base = max(self.published(), default=0)
        draft = Version() if fresh or not base else self.version(base)
        draft.number = self._take_number()
        try:
            yield draft
            self._publish(draft, base)
        except Exception as error:
            create_text(self.spark, self._file(draft.number, "failed"), f"{type(error).__name__}: {error}")
            raise

    def _take_number(self) -> int:
        number = max(self._numbers("started"), default=0) + 1
        while True:
            try:
                create_text(self.spark, self._file(number, "started"), "")
                return number
            except Py4JJavaError as error:
                if "Exists" not in error.java_exception.getClass().getName():
                    raise
                number += 1

    def _publish(self, draft: Version, base: int) -> None:
        newest = max(self.published(), default=0)
        if newest != base:
            raise OvertakenError(f"version {newest} was published since this change began from {base}")
        publish_text(self.spark, self._file(draft.number, "json"),
                     json.dumps({"tables": draft.tables, "notes": draft.notes}, sort_keys=True))

    # ---- rewriting what is stored ------------------------------------------------------

    def _moved(self) -> dict[tuple[str, str, str], str]:
        """Partitions whose files were rewritten: (table, folder, load) to the load that has them now."""
        moved = {}
        for name in list_names(self.spark, f"{self.root}/_rewrites"):
            if name.endswith(".json") and not name.startswith("."):
                for table, folder, load, new in json.loads(read_text(self.spark, f"{self.root}/_rewrites/{name}")):
                    moved[table, folder, load] = new
        return moved

    def rewrite_stored(self, table: str, contract: StructType, partitions: tuple[StructField, ...],
                       affected: Callable[[DataFrame], DataFrame], change: Callable[[DataFrame], DataFrame]) -> int:
        """Change rows in every stored file of ``table``, those of earlier versions and failed loads included.

        ``affected`` picks the rows to change and ``change`` maps a table to its new
        rows. Partitions that hold an affected row are written anew, all versions
        are pointed to the copies, and then the old files are overwritten. Stopped
        at any point, it can be run again. Returns the number of partitions rewritten.
        """
        names = [f.name for f in partitions]
        if not list_folders(self.spark, f"{self.root}/{table}", 1 + len(names)):
            return 0
        schema = StructType([f for f in contract.fields if f.name not in names]
                            + [StructField("load", StringType())] + list(partitions))
        stored = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(
            *[f"{self.root}/{table}/{load}" for load in list_folders(self.spark, f"{self.root}/{table}", 1)])
        # One row for each partition comes to the driver.
        found = affected(stored).select("load", *[F.col(n).cast("string") for n in names]).distinct().collect()
        if not found:
            return 0
        old = {(r["load"], "/".join(f"{n}={r[n]}" for n in names)) for r in found}
        run = uuid.uuid4().hex[:8]
        paths = [f"{self.root}/{table}/load={load}/{folder}".rstrip("/") for load, folder in sorted(old)]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)
        copies = change(rows).withColumn("load", F.concat("load", F.lit(f"-{run}")))
        copies.hint("rebalance", "load", *names).write.mode("append").partitionBy("load", *names).parquet(f"{self.root}/{table}")
        publish_text(self.spark, f"{self.root}/_rewrites/{run}.json",
                     json.dumps([[table, folder, load, f"{load}-{run}"] for load, folder in sorted(old)]))
        # Nothing points to the old folders any more; each keeps one row without values.
        blank = self.spark.createDataFrame([tuple(r) for r in found], ", ".join(f"`{n}` string" for n in ["load", *names]))
        blank = blank.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in ["load", *names]],
                             "load", *[F.col(f.name).cast(f.dataType) for f in partitions])
        (blank.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load", *names).parquet(f"{self.root}/{table}"))
        return len(old)
