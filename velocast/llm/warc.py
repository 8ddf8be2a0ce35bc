"""WARC archives: written by Spark, read back through a Python data source.

The source plans one task per archive file.  It parses record headers first and moves past
the payload of every record that a pushed-down predicate rejects; if the requested schema
has no payload column, no payload is decoded at all.

    register_warc(spark)
    spark.read.format("warc").load(folder).where("warc_type = 'response'")
    spark.read.format("warc").schema("record_id string, payload_length long").load(folder)
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
)
from pyspark.sql.types import StructType

from velocast.operators.broadcast import bounded_broadcast

SCHEMA = (
    "warc_type string, record_id string, target_uri string, payload_digest string, "
    "refers_to string, payload_length long, payload binary"
)
# Columns that come straight from a WARC header line.
HEADER_COLUMNS = {
    "warc_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
BATCH_BYTES = 8 << 20


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a text or binary column, as WARC headers carry it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits make four base-32 digits.
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per page to the new folder ``path``, repeated payloads only once.

    Among pages with the same payload of at least ``min_revisit_bytes`` bytes, the one with
    the smallest id becomes a ``response`` record; the others are ``revisit`` records that
    name it and hold only headers.  Null html is an empty payload.  Rows that repeat the
    smallest id, and rows without an id when no equal page has one, are responses too.
    """
    records = pages.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(id_col).alias("order"),
        F.regexp_replace(F.regexp_replace(F.coalesce(url_col, F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce(html_col, F.lit("")).alias("html"),
    ).withColumn("digest", payload_digest(F.col("html")))
    large = records.where(F.octet_length("html") >= min_revisit_bytes)
    repeated = large.groupBy("digest").agg(F.min("order").alias("leader"), F.count("*").alias("n"))
    repeated = repeated.where("n > 1 and leader is not null").select("digest", "leader")
    records = records.join(bounded_broadcast(repeated, 500_000), "digest", "left")
    revisit = (
        F.col("leader").isNotNull()
        & ~F.col("order").eqNullSafe(F.col("leader"))
        & (F.octet_length("html") >= min_revisit_bytes)
    )

    def record_id(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(value, F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        record_id(F.col("id")),
        F.lit("\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), record_id(F.col("leader").cast("string")))).otherwise(
            ""
        ),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
    )
    # Records are texts that end in two line breaks, so Spark's own text writer commits them.
    records.select(F.concat(header, block).alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def register_warc(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` available and let it take predicates."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(DataSource):
    """Reads all archive files (``.gz`` or plain) of the folder given to ``load``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.fieldNames())


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]) -> None:
        self.path = path
        self.columns = columns
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over tests of header columns against constants; Spark keeps the others."""
        for f in filters:
            header = HEADER_COLUMNS.get(".".join(getattr(f, "attribute", ())))
            if header and isinstance(f, EqualTo):
                self.wanted.append((header, "in", (f.value,)))
            elif header and isinstance(f, In):
                self.wanted.append((header, "in", tuple(f.value)))
            elif header and isinstance(f, StringStartsWith):
                self.wanted.append((header, "starts", (f.value,)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, root = _file_system(self.path)
        infos = store.get_file_info(fs.FileSelector(root, recursive=True))
        names = [i.path for i in infos if i.is_file and i.size and i.base_name[0] not in "._"]
        return [ArchiveFile(name) for name in sorted(names)] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = _file_system(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.path) as raw:
            stream = io.BufferedReader(raw, 1 << 20)
            for row in self._records(gzip.open(stream) if partition.path.endswith(".gz") else stream):
                rows.append(row)
                size += 500 + len(row.get("payload") or b"")
                if size > BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:80]!r}")
            headers = _headers(stream)
            length = int(headers["content-length"])
            if not all(_passes(headers.get(name), test, values) for name, test, values in self.wanted):
                stream.seek(length, io.SEEK_CUR)
                continue
            end = stream.tell() + length
            row = {column: headers.get(header) for column, header in HEADER_COLUMNS.items()}
            row["payload_length"] = length
            if headers.get("content-type", "").startswith("application/http"):
                stream.readline()
                http = _headers(stream)
                row["payload_length"] = int(http.get("content-length", end - stream.tell()))
            if "payload" in self.columns:
                row["payload"] = stream.read(end - stream.tell())
            else:
                stream.seek(end)
            yield row

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        types = {"payload_length": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_pydict(
            {c: pa.array([r.get(c) for r in rows], types.get(c, pa.string())) for c in self.columns}
        )


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, with lower-case names."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _passes(value: str | None, test: str, values: tuple) -> bool:
    if value is None:
        return False
    return value in values if test == "in" else value.startswith(values[0])
