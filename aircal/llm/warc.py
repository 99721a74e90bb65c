"""Web archives: write pages as WARC records, read them back, assemble transactions.

A capture is a request, its response and a metadata record. The request and the metadata
name the response through ``WARC-Concurrent-To``. A page whose payload another page
already holds is stored as a revisit, without the payload.

Spark's text writer ends each record with the two line breaks that the format asks for,
so archives can be written to any store that Spark writes to.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.llm.words import prepare_batches

CAPTURES_PER_FILE = 4000
_ROWS = 500
_BREAK = "\r\n"
_FIELDS = ("record_id", "type", "concurrent_to", "target_uri", "payload_digest")
_HEADERS = {"warc-record-id": 0, "warc-type": 1, "warc-concurrent-to": 2, "warc-target-uri": 3, "warc-payload-digest": 4}


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: five hex digits at a time make four base32 digits."""
    code = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(code, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def captures(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and what to store it as.

    Among equal payloads of at least ``least_revisit_bytes`` bytes the page with the largest
    ``page_id`` is the response that the others revisit (rows that repeat it are responses
    too); shorter payloads are all responses. A null ``html`` is an empty payload.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("payload")
    ).withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    kept = rows.groupBy("digest").agg(F.max("page_id").alias("kept"))
    revisit = (F.octet_length("payload") >= least_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("kept"))
    return rows.join(kept, "digest").withColumn("refers_to", F.when(revisit, F.col("kept"))).withColumn("revisit", revisit).drop("kept")


def _record(kind: Column | str, record_id: str, headers: dict[str, Column], content: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit(f"{_BREAK}WARC-Record-ID: <urn:uuid:"), F.col(record_id), F.lit(">")]
    for name, value in headers.items():
        lines += [F.lit(f"{_BREAK}{name}: "), value]
    return F.concat(*lines, F.lit(f"{_BREAK}Content-Length: "), F.octet_length(content).cast("string"), F.lit(_BREAK * 2), content)


def write_warc(rows: DataFrame, path: str, captures_per_file: int = CAPTURES_PER_FILE) -> None:
    """Write ``captures`` as gzip-compressed archives below ``path``."""
    url = F.regexp_replace("url", r"[\r\n]", "")
    concurrent = F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(">"))
    about = {"WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": url}
    http = {"Content-Type": F.lit("application/http")}
    request = F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1\r\n\r\n"))
    response = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(_BREAK * 2),
        F.when(F.col("revisit"), "").otherwise(F.col("payload")),
    )
    page = F.concat(
        F.lit("page-id: "),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit("\r\npayload-length: "),
        F.octet_length("payload").cast("string"),
        F.lit("\r\nrefers-to-page: "),
        F.coalesce(F.col("refers_to").cast("string"), F.lit("")),
        F.lit(_BREAK),
    )
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    (
        rows.withColumns({name: F.expr("uuid()") for name in ("capture", "request_id", "metadata_id")})
        .select(
            F.explode(
                F.array(
                    _record("request", "request_id", about | http | {"WARC-Concurrent-To": concurrent}, request),
                    _record(F.when(F.col("revisit"), "revisit").otherwise("response"), "capture", about | http | digest, response),
                    _record("metadata", "metadata_id", about | {"Content-Type": F.lit("application/warc-fields"), "WARC-Concurrent-To": concurrent}, page),
                )
            ).alias("value")
        )
        .write.option("lineSep", _BREAK * 2)
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("maxRecordsPerFile", 3 * captures_per_file)
        .text(path)
    )


def parse_records(archive: BinaryIO) -> Iterator[tuple]:
    """``record_id, type, concurrent_to, target_uri, payload_digest, http, content`` of each record.

    Lengths come from the headers, so a payload may hold anything, other records included.
    ``http`` are the headers in front of a request's or response's own content.
    """
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        found, length, kind = [None] * len(_FIELDS), 0, ""
        while (line := archive.readline()) != b"\r\n":
            if not line:
                raise ValueError("an archive ends within a record")
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name, value = name.strip().lower(), value.strip()
            if name in _HEADERS:
                found[_HEADERS[name]] = value.strip("<>") if name != "warc-target-uri" else value
            elif name == "content-length":
                length = int(value)
            elif name == "content-type":
                kind = value
        content, http = archive.read(length), None
        if len(content) < length:
            raise ValueError("an archive ends within a record")
        if kind.startswith("application/http"):
            http, _, content = content.partition(b"\r\n\r\n")
        yield *found, http and http.decode("utf-8", "replace"), content


def read_warc(spark: SparkSession, path: str, files: str = "*") -> DataFrame:
    """One row per record of the archives below ``path``, compressed or not.

    Compressed archives may hold any number of gzip members, such as one per record.
    ``files`` is a pattern that names of archives match.
    """
    prepare_batches(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*_FIELDS, "http", "content"]
        schema = pa.schema([(n, pa.binary() if n == "content" else pa.string()) for n in names])
        for batch in batches:
            for data in batch.column(0):
                data = data.as_py()
                archive = io.BytesIO(data)
                rows = []
                for record in parse_records(gzip.GzipFile(fileobj=archive) if data[:2] == b"\x1f\x8b" else archive):
                    rows.append(dict(zip(names, record)))
                    if len(rows) == _ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", files).option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInArrow(read, ", ".join(f"{n} string" for n in [*_FIELDS, "http"]) + ", content binary")


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, and ``request`` and ``metadata`` if there are any.

    Requests and metadata belong to the response or revisit that they name as concurrent.
    Of several, the one with the smallest record id counts.
    """

    def beside(kind: str) -> DataFrame:
        own = records.where(F.col("type") == kind).select("concurrent_to", F.struct("record_id", "target_uri", "http", "content").alias("r"))
        return own.groupBy("concurrent_to").agg(F.min("r").alias(kind)).withColumnRenamed("concurrent_to", "record_id")

    captured = records.where("type in ('response', 'revisit')")
    captured = captured.select("record_id", F.struct("type", "target_uri", "payload_digest", "http", "content").alias("response"))
    return captured.join(beside("request"), "record_id", "left").join(beside("metadata"), "record_id", "left")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in a new folder below ``folder``; read them back as captures."""
    path = f"{folder}/warc-{uuid.uuid4().hex}"
    write_warc(captures(pages), path)
    return assemble_transactions(read_warc(pages.sparkSession, path))
