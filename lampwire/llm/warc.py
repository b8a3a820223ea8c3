"""Write pages as WARC archives and read archives as a Spark data source."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

from lampwire.llm.common import stored, table
from lampwire.operators.joins import broadcast_if_small
from lampwire.session import work_dir

PAGE_URI = "urn:page:"
SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, intact boolean, payload binary")
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: an HTTP response, or a revisit that keeps only the response's HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{PAGE_URI}{page_id}>",
              "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    if url is not None:
        fields["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{PAGE_URI}{refers_to}>"
        payload = b""
    fields["Content-Length"] = str(len(http) + len(payload))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + http + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, smallest: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> list[str]:
    """Write a WARC record per page into gzipped archives; returns the archives' paths.

    The payload is ``html`` in UTF-8; a null counts as empty.  Of pages with equal
    payloads of at least ``smallest`` bytes, the one with the smallest
    ``page_id`` becomes a response and the others revisit it.  Each task writes one
    archive under a name of its own, and only archives of finished tasks are
    listed, so a repeated task does no harm.  A row given twice gives two equal
    records.  Needs ``page_id, url, html``.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = stored(pages.select("page_id", F.sha2(body, 256).alias("hash"), F.length(body).alias("n")), "payloads")
    first = hashed.where(F.col("n") >= smallest).groupBy("hash").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    revisits = stored(hashed.where(F.col("n") >= smallest).join(first, "hash").where("page_id != first")
                      .select("page_id", "first").distinct(), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        name, n, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "body", "first")), strict=True):
                packer = zlib.compressobj(1, wbits=31)
                out.write(packer.compress(_record(*row, date)) + packer.flush())
                n += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [n]})

    store, root = FileSystem.from_uri(folder)
    store.create_dir(root)
    rows = pages.select("page_id", "url", body.alias("body")).join(broadcast_if_small(revisits), "page_id", "left")
    done = stored(rows.mapInArrow(write, "file string, records long"), "archives")
    return [f"{folder}/{r['file']}" for r in done.select("file").collect()]


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    """Reads records header first; bodies that no column needs are skipped, not decoded."""

    def __init__(self, schema, options):
        self.columns = [f.name for f in schema.fields]
        self.schema = schema
        self.paths = json.loads(options["paths"])
        self.split = int(options.get("splitBytes", 128 << 20))
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo | In) else None
            if name in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self):
        """Archives in groups of about ``splitBytes``."""
        groups, size = [], self.split
        for path in self.paths:
            store, name = FileSystem.from_uri(path)
            own = store.get_file_info(name).size or 0
            if size + own > self.split:
                groups.append([])
                size = 0
            groups[-1].append(path)
            size += own
        return [_Files(g) for g in groups]

    def read(self, partition):
        from pyspark.sql.pandas.types import to_arrow_schema
        kinds, rows, size = to_arrow_schema(self.schema), [], 0
        for path in partition.paths if partition else []:
            store, name = FileSystem.from_uri(path)
            with store.open_input_file(name) as raw:
                for row in self._records(raw):
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    def _records(self, raw) -> Iterator[dict]:
        packed = raw.read(2) == b"\x1f\x8b"
        raw.seek(0)
        stream = io.BufferedReader(gzip.GzipFile(fileobj=raw) if packed else raw, 1 << 16)
        needs_body = {"payload", "payload_bytes", "intact"} & set(self.columns)
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = _fields(stream)
            row = {c: fields.get(h) for c, h in HEADERS.items()}
            row |= {c: row[c].strip("<>") for c in ("record_id", "refers_to") if row[c]}
            length = int(fields.get("content-length", 0))
            if any(row[c] not in values for c, values in self.wanted.items()) or not needs_body:
                stream.seek(length, io.SEEK_CUR)
            else:
                row |= _body(stream, length, fields, needs_body)
            if all(row[c] in values for c, values in self.wanted.items()):
                yield {c: row.get(c) for c in self.columns}


def _fields(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _body(stream, length: int, fields: dict[str, str], needs: set[str]) -> dict:
    """Payload, its length and whether it has the digest that the header names.

    A revisit has no payload; its length is what the repeated HTTP header says.
    """
    start, http = stream.tell(), {}
    if fields.get("content-type", "").startswith("application/http") and length:
        stream.readline()
        http = _fields(stream)
    left = length - (stream.tell() - start)
    if fields.get("warc-type") == "revisit":
        stream.seek(left, io.SEEK_CUR)
        return {"payload_bytes": int(http["content-length"]) if http.get("content-length", "").isdigit() else None}
    if needs == {"payload_bytes"}:
        stream.seek(left, io.SEEK_CUR)
        return {"payload_bytes": left}
    payload = stream.read(left)
    digest = fields.get("warc-payload-digest", "")
    return {"payload": payload, "payload_bytes": left,
            "intact": digest.removeprefix("sha1:") == sha1_base32(payload) if digest.startswith("sha1:") else None}


class WarcSource(DataSource):
    """``spark.read.format("warc")``: one row per record of the archives in option ``paths``, a JSON list."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(schema, self.options)


def read_archives(spark: SparkSession, paths: list[str], columns: tuple[str, ...] = ()) -> DataFrame:
    """Records of the archives; name ``columns`` to leave out what costs decoding.

    Equality and ``isin`` filters on header columns are applied while headers are read.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc").option("paths", json.dumps(paths))
    if columns:
        kinds = dict(x.strip().split(" ") for x in SCHEMA.split(","))
        reader = reader.schema(", ".join(f"{c} {kinds[c]}" for c in columns))
    return reader.load()


def page_archives(spark: SparkSession, data: str) -> DataFrame:
    """Archive all pages of a data folder, read the archives back and describe each record.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, intact``.
    """
    paths = write_archives(table(spark, data, "pages"), work_dir(spark, "warc"))
    records = read_archives(spark, paths, ("record_type", "record_id", "refers_to", "payload_digest", "payload_bytes", "intact"))
    page = {c: F.substring_index(c, ":", -1).cast("long") for c in ("record_id", "refers_to")}
    return records.select(page["record_id"].alias("page_id"), "payload_bytes",
                          F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
                          page["refers_to"].alias("refers_to"), "intact")
