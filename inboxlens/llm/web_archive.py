"""WARC archives as a Spark data source: pages are written as records and read back.

A reader's partitions are groups of whole files. It parses the named headers of
a record first; records that the pushed filters on ``record_type`` and ``url``
rule out, and payloads that nobody asked for, are skipped without decoding.
Files may be plain (``.warc``) or compressed (``.warc.gz``).

Equal payloads of at least ``SHARED_BYTES`` bytes are stored once, as the
response with the smallest page id; the others are revisit records that refer to
it. Null html is an empty payload. Pages without an id can revisit but are never
referred to. Rows with the same page id and payload are told apart by their place
in the input, so that must give the same order when it is read again, as files do.
An empty table gives an empty archive. Only the three columns of pages are read, so
others can't clash.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)

from inboxlens.llm import files
from inboxlens.llm.storage import stored

FORMAT = "web_archive"
SHARED_BYTES = 100
# Bytes of files that one task reads, and of records that it hands on at a time.
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# What an address can't keep in a header: spaces in front and control characters are percent-encoded.
_UNSAFE = re.compile(r"^ +|[\x00-\x1f\x7f-\x9f]+")

FIELDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint"
SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def record(row: dict, date: str) -> bytes:
    """The bytes of one record, with the page's HTTP response as its block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (row["payload"] or b"")
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else _UNSAFE.sub(lambda found: quote(found[0]), row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Profile": SAME_PAYLOAD if row["record_type"] == "revisit" else None,
        "Page-ID": row["page_id"],
        "Refers-To-Page-ID": row["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class ArchiveWriter(DataSourceArrowWriter):
    """Writes one archive file for each task."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> files.WrittenFile:
        store, path = files.opened(self.folder)
        store.create_dir(path, recursive=True)
        partition, name = files.new_name(".warc")
        date, count = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), 0
        with store.open_output_stream(f"{path}/{name}", buffer_size=1 << 20) as out:
            for batch in iterator:
                for k in range(batch.num_rows):
                    out.write(record({c: batch.column(c)[k].as_py() for c in SCHEMA.names}, date))
                count += batch.num_rows
        return files.WrittenFile(partition, name, count)

    def commit(self, messages: list[files.WrittenFile | None]) -> None:
        files.write_manifest(self.folder, [m for m in messages if m is not None])


class FileGroup(InputPartition):
    def __init__(self, names: list[str]):
        self.names = names


class ArchiveReader(DataSourceReader):
    def __init__(self, folder: str, with_payload: bool):
        self.folder = folder
        self.with_payload = with_payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality on headers that are known before the block is read."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and f.attribute in (("record_type",), ("url",)):
                name = f.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[FileGroup]:
        store, path = files.opened(self.folder)
        groups, size = [[]], 0
        for name in [f"{path}/{f.name}" for f in files.read_manifest(self.folder)]:
            own = store.get_file_info(name).size
            if groups[-1] and size + own > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(name)
            size += own
        return [FileGroup(g) for g in groups]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        store, _ = files.opened(self.folder)
        schema = SCHEMA if self.with_payload else SCHEMA.remove(len(SCHEMA) - 1)
        rows, size = [], 0
        for name in partition.names:
            with store.open_input_file(name) as raw:
                file = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
                for row in self.records(file):
                    rows.append(row)
                    size += 200 + len(row.get("payload") or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, file) -> Iterator[dict]:
        """The wanted records of one archive."""
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("no record where one should start; the archive is damaged")
            head = headers(file)
            length = int(head["content-length"])
            row = {"url": head.get("warc-target-uri"), "record_type": head["warc-type"]}
            if any(row[k] not in v for k, v in self.wanted.items()):
                file.seek(length, io.SEEK_CUR)
                continue
            start = file.tell()
            http = {}
            if head.get("content-type", "").startswith("application/http"):
                file.readline()
                http = headers(file)
            inside = length - (file.tell() - start)
            number = lambda text: None if text is None else int(text)
            row |= {
                "page_id": number(head.get("page-id")),
                "refers_to": number(head.get("refers-to-page-id")),
                "payload_digest": head.get("warc-payload-digest", "").partition(":")[2] or None,
                "payload_bytes": int(http.get("content-length", inside)),
            }
            if self.with_payload and row["record_type"] != "revisit":
                row["payload"] = file.read(inside)
                if len(row["payload"]) < inside:
                    raise ValueError("the archive ends inside a record")
            else:
                file.seek(inside, io.SEEK_CUR)
            yield row


def headers(file) -> dict[str, str]:
    """Named fields up to the next empty line, with names in lower case."""
    out = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = re.sub(r"^[ \t]+|[\r\n]+$", "", value)
    return out


class WebArchive(DataSource):
    """Spark data source ``web_archive``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def _with_payload(self) -> bool:
        return self.options.get("payload", "true") == "true"

    def schema(self) -> str:
        return FIELDS + ", payload binary" * self._with_payload()

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self._with_payload())

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``."""
    pages.sparkSession.dataSource.register(WebArchive)
    html = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(
        pages["page_id"].cast("bigint").alias("page_id"),
        pages["url"],
        html.alias("html"),
        F.sha2(html, 256).alias("payload_digest"),
        F.octet_length(html).cast("bigint").alias("payload_bytes"),
        F.monotonically_increasing_id().alias("place"),
    )
    shared = rows.filter(F.col("payload_bytes") >= SHARED_BYTES)
    per_id = shared.groupBy("payload_digest", "page_id").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place"))
    known = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "n", "place"))
    firsts = per_id.groupBy("payload_digest").agg(F.min(known).alias("first"), F.sum("n").alias("copies"))
    firsts = stored(firsts.filter("copies > 1 and first is not null").drop("copies"), "shared-payloads")
    # The place only tells rows with the same id apart, so the order of the input matters for no others.
    is_first = F.col("page_id").eqNullSafe(F.col("first.page_id")) & (
        (F.col("first.n") == 1) | (F.col("place") == F.col("first.place"))
    )
    again = F.col("first").isNotNull() & ~is_first
    records = rows.join(firsts, "payload_digest", "left").select(
        "page_id",
        "url",
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first.page_id")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~again, F.col("html").cast("binary")).alias("payload"),
    )
    records.write.format(FORMAT).mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives in ``folder``. Turns on Spark's filter pushdown for Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WebArchive)
    return spark.read.format(FORMAT).option("payload", str(with_payload).lower()).load(folder)


def record_report(archives: DataFrame) -> DataFrame:
    """Size and digest of each page's full payload: measured for responses, as recorded for revisits."""
    return archives.filter(F.col("record_type").isin("response", "revisit")).select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
