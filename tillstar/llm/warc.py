"""WARC archives of web pages, with an index that is written first and read by.

Pages whose payload repeats that of another page become revisit records. Every
record is a gzip member of its own; the index holds its file, offset, length,
address and digest. Selected records are read back in file order, neighbours in
one read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import scratch_root

INDEX_COLUMNS = ("file string, offset long, length long, page_id long, url string, "
                 "payload_digest string, record_type string")
READ_BYTES = 8 << 20
# Bytes of archives that one task reads.
TASK_BYTES = 16 << 20
GAP_BYTES = 64 << 10


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _record(page_id: int, url: str, payload: bytes, digest: str, original: int | None) -> bytes:
    """One record; a revisit keeps the response's headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if original is None else b"")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page_id))}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
    }
    if original is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(original))}>"
        fields["WARC-Refers-To-Page-ID"] = original
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 1, mtime=0)


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = 100) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder`` and return the stored index.

    Of records with equal payloads of ``min_shared_bytes`` or more, the one with
    the smallest page_id is a response and the others revisit it. A null html is
    an empty payload, a null url an empty address. Rows without a page_id are not
    archived; rows that repeat a page_id are archived each. Only files that the
    index names belong to the archive: a task that was run twice leaves another
    file, which nothing refers to.
    """
    spark = pages.sparkSession
    pages = (pages.where("page_id is not null")
             .select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                     F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
             .withColumn("digest", F.sha2("payload", 256)))
    firsts = (pages.where(F.octet_length("payload") >= min_shared_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
              .select(F.col("digest").alias("shared"), "original"))
    planned = (pages.join(firsts, F.col("digest") == F.col("shared"), "left")
               .select("page_id", "url", "payload", "digest",
                       F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("original")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        name, out, offset = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, payload, digest, original in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None:
                    out = system.open_output_stream(name, compression=None)
                record = _record(page_id, url, payload, digest, original)
                out.write(record)
                rows.append((name, offset, len(record), page_id, url, digest,
                             "response" if original is None else "revisit"))
                offset += len(record)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows)], names=[c.split()[0] for c in INDEX_COLUMNS.split(", ")])
        if out is not None:
            out.close()

    system, root = _file_system(folder)
    system.create_dir(root, recursive=True)
    index = f"{folder}/index"
    planned.mapInArrow(write, INDEX_COLUMNS).write.parquet(index)
    return spark.read.schema(INDEX_COLUMNS).parquet(index)


def _ranges(rows: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join records that lie close together in a file into single reads."""
    name, begin, end, records = None, 0, 0, []
    for file, offset, length in rows:
        if records and file == name and 0 <= offset - end <= GAP_BYTES and offset + length - begin <= READ_BYTES:
            records.append((offset, length))
            end = offset + length
            continue
        if records:
            yield name, begin, end, records
        name, begin, end, records = file, offset, offset + length, [(offset, length)]
    if records:
        yield name, begin, end, records


def _parse(record: bytes) -> tuple:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record of {fields['WARC-Target-URI']}")
    original = fields.get("WARC-Refers-To-Page-ID")
    return (int(fields["WARC-Page-ID"]), fields["WARC-Target-URI"], size, digest, kind,
            original and int(original), payload.decode() if kind == "response" else None)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` select, checked against their digests.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to
    (the response's page_id for revisits) and payload (null for revisits).
    """
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(folder)
        schema = pa.schema(list(zip(columns, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(),
                                              pa.int64(), pa.string()])))
        for batch in batches:
            for name, begin, end, records in _ranges(list(zip(*[c.to_pylist() for c in batch.columns]))):
                with system.open_input_file(name) as source:
                    data = source.read_at(end - begin, begin)
                rows = [_parse(data[offset - begin:offset - begin + length]) for offset, length in records]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    size = index.agg(F.sum("length")).first()[0] or 0
    return (index.select("file", "offset", "length")
            .repartitionByRange(1 + size // TASK_BYTES, "file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                              "record_type string, refers_to long, payload string"))


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives under the shared checkpoint folder."""
    return scratch_root(pages.sparkSession, "warc")
