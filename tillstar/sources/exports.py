"""CSV exports of the source tables, stored once as typed records.

An export folder holds ``<table>.csv`` for each table, a file or a folder of files:
UTF-8, a header line, commas, quotes doubled inside quoted values. An empty field is
NULL, a quoted empty one is empty text. Values may hold line breaks, so one task reads
a file from start to end; large tables should come as several files. Files may be
compressed (``.csv.gz``).
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstar import schemas
from tillstar.sources.tables import Sources

TABLES = ("order_headers", "order_lines", "products", "channels")
# Where a damaged record came from, stored next to the table's own columns.
FINDINGS = StructType([StructField(c, StringType()) for c in ("_file", "_record", "_reason")])
# Stands for an empty field while reading; U+FFFF is never part of a text.
NO_VALUE = "\uffff"
FORMAT = {"multiLine": True, "escape": '"', "nullValue": NO_VALUE, "dateFormat": "yyyy-MM-dd",
          "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]", "columnNameOfCorruptRecord": "_record"}


class MissingColumnError(ValueError):
    """A file of an export lacks a column that its table needs."""


def _layouts(spark: SparkSession, path: str, schema: StructType) -> dict[tuple, list[str]]:
    """The files of an export by their line ends and columns, from each file's first line."""
    layouts = defaultdict(list)
    for row in spark.read.format("binaryFile").load(path).select("path").collect():
        first = spark.read.text(row.path, lineSep="\n").first()
        line = "" if first is None else first.value.removeprefix("\ufeff")
        names = tuple(next(csv.reader([line.removesuffix("\r")]), ()))
        missing = [c for c in schema.names if c not in names]
        if missing:
            raise MissingColumnError(f"{row.path} lacks {', '.join(missing)}")
        layouts["\r\n" if line.endswith("\r") else "\n", names].append(row.path)
    return layouts


def _read(spark: SparkSession, files: list[str], line_end: str, names: tuple, schema: StructType) -> DataFrame:
    """Typed records of files with the same columns; those that can't be read carry text and reason."""
    # Columns are matched by place within a file, so the schema follows the header.
    fields = [schema[n] if n in schema.names and names.index(n) == i else StructField(f"_extra{i}", StringType())
              for i, n in enumerate(names)]
    options = FORMAT | {"lineSep": line_end}
    record = StructField("_record", StringType())
    # Without column pruning, every field of a record is counted.
    typed = spark.read.schema(StructType([*fields, record])).options(
        header=True, columnPruning=False, **options).csv(files)
    texts = StructType([*[StructField(f.name, StringType()) for f in fields], record])
    text = F.from_csv("_record", texts.toDDL(), {k: str(v) for k, v in options.items()})
    unreadable = [F.when(F.col(f.name).isNull() & F.col(f"_text.{f.name}").isNotNull(),
                         F.lit(f"{f.name} is not {f.dataType.simpleString()}")) for f in fields]
    reason = F.when(F.col("_text._record").isNotNull(), "wrong number of fields").otherwise(F.concat_ws(", ", *unreadable))
    return typed.withColumn("_text", text).select(
        *schema.names, F.col("_metadata.file_path").alias("_file"), "_record",
        F.when(F.col("_record").isNotNull(), reason).alias("_reason"))


class ImportedExports(Sources):
    """Source tables read from CSV exports, without the records that could not be read."""

    def _stored(self, name: str) -> DataFrame:
        schema = StructType([*schemas.SOURCES[name].fields, *FINDINGS.fields]).add("_damaged", "boolean")
        return self.spark.read.schema(schema).parquet(f"{self.source_dir}/{name}")

    def table(self, name: str) -> DataFrame:
        return self._stored(name).where("NOT _damaged").select(*schemas.SOURCES[name].names)

    def quarantine(self, tables: tuple[str, ...] = TABLES) -> DataFrame:
        """Every damaged record with its table, file, text and the reason."""
        return reduce(DataFrame.unionAll, [self._stored(t).where("_damaged").select(
            F.lit(t).alias("table"), F.col("_file").alias("file"), F.col("_record").alias("record"),
            F.col("_reason").alias("reason")) for t in tables])


def import_exports(spark: SparkSession, export_dir: str, target_dir: str,
                   tables: tuple[str, ...] = TABLES) -> ImportedExports:
    """Read the exports of ``tables`` once and store them in the new folder ``target_dir``.

    A record with a field too few or too many, or with a value that isn't of its
    column's type, is set aside whole. Columns are found by their names in each file's
    header; others are ignored. Raises ``MissingColumnError`` before anything is stored
    if a file lacks a column. Decimals are rounded to the column's scale.
    """
    imported = ImportedExports(spark, target_dir)
    layouts = {t: _layouts(spark, f"{export_dir}/{t}.csv", schemas.SOURCES[t]) for t in tables}
    for name, files in layouts.items():
        parts = [_read(spark, paths, line_end, names, schemas.SOURCES[name])
                 for (line_end, names), paths in files.items()]
        (reduce(DataFrame.unionAll, parts).withColumn("_damaged", F.col("_record").isNotNull())
         .write.option("compression", "zstd").partitionBy("_damaged").parquet(f"{target_dir}/{name}"))
    return imported
