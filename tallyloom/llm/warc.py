"""Read and write web pages as WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, which allows random access by offset. Archives are bounded
in size and go through Spark's built-in writer and reader, so they work with any storage Spark
supports, and failed or retried tasks leave no partial or duplicate output.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import islice
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    make_dt_interval,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    timestamp_seconds,
    translate,
    unix_seconds,
    when,
)

from tallyloom import filesystem
from tallyloom.llm import arrays
from tallyloom.llm.tables import passing_shuffles, store
from tallyloom.operators.skew import lookup_join
from tallyloom.workspace import frees_scratch, repartition_small_input

SUFFIX = ".warc.gz"
NEWLINE, BLANK_LINE = "\r\n", b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
# The zlib wbits value that selects the gzip format, and the fastest compression level.
GZIP, GZIP_LEVEL = 31, 1
READ_CHUNK_BYTES = 8 * 2**10
RECORDS_PER_BATCH = 1_000
RAW_RECORD_TYPE = pa.struct(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "header": pa.string(),
        "payload": pa.binary(),
    }
)


@frees_scratch
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 * 2**20,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    For duplicate payloads of at least ``min_revisit_bytes``, the lowest page id is written as a
    response and the rest as revisits. A new archive starts once one reaches ``archive_bytes``.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null
    timestamp becomes the Unix epoch. Spaces, tabs and line breaks in URLs are percent-encoded.
    Rows with a null id are always responses, duplicate rows get the same record type, and other
    columns are ignored. Pages are never split across records, and empty input produces a folder
    with no archives.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce(nullif("url", lit("")), lit(UNKNOWN_URL))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    captures = (
        repartition_small_input(pages)
        .select(
            col("page_id").cast("long"),
            url.alias("url"),
            _format_warc_date(coalesce(captured_at, timestamp_seconds(lit(0)))).alias(
                "date"
            ),
            payload.alias("payload"),
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn("record_id", _record_id("page_id", "url", "date", "digest"))
    )
    first_capture = F.min(struct("page_id", "record_id", "url", "date"))
    originals = store(
        captures.filter(
            isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(first_capture.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    records = lookup_join(captures, originals.rows, "digest", "left").select(
        _build_warc_record()
    )
    archives = records.mapInArrow(
        partial(_pack_archives, archive_bytes), "content binary"
    )

    # The text writer appends a separator to each value, which supplies the archive's final byte.
    spark = pages.sparkSession
    writer = archives.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    with passing_shuffles(spark):
        writer.text(folder, compression="none", lineSep="\0")
    for name in filesystem.list_names(spark, folder):
        if name.endswith(".txt"):
            filesystem.rename(
                spark, f"{folder}/{name}", f"{folder}/{name[:-4]}{SUFFIX}"
            )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records in a folder's archives, along with their locations.

    The columns are ``page_id``, ``url``, ``captured_at``, ``record_type``, ``record_id``,
    ``revisited_id``, ``payload`` (empty for a revisit), and the ``archive``, ``offset`` and
    ``length`` of the compressed record. A truncated or corrupt archive raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    schema = "archive string, offset long, length long, header string, payload binary"
    raw_records = files.select("path", "content").mapInArrow(
        _extract_raw_records, schema
    )

    def extract_header(name: str) -> Column:
        return nullif(
            regexp_extract("header", rf"\r\nWARC-{name}: *([^\r]*)", 1), lit("")
        )

    return raw_records.select(
        extract_header("Page-ID").cast("long").alias("page_id"),
        extract_header("Target-URI").alias("url"),
        extract_header("Date").cast("timestamp").alias("captured_at"),
        extract_header("Type").alias("record_type"),
        extract_header("Record-ID").alias("record_id"),
        extract_header("Refers-To").alias("revisited_id"),
        "payload",
        "archive",
        "offset",
        "length",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that page id as ``refers_to``."""
    revisited_ids = (
        records.select(col("revisited_id").alias("record_id")).dropna().distinct()
    )
    responses = store(
        records.join(revisited_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("revisited_id"))
        .agg(any_value(struct("page_id", *columns)).alias("response"))
    )
    response_cols = {name: col("response")[name] for name in columns}
    revisits = (
        lookup_join(
            records.dropna(subset="revisited_id"),
            responses.rows,
            "revisited_id",
            "left",
        )
        .withColumns(response_cols | {"refers_to": col("response.page_id")})
        .drop("response")
    )
    return records.filter("revisited_id IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _format_warc_date(time: Column) -> Column:
    """Format a timestamp as a WARC date in UTC, regardless of the session time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc = epoch + make_dt_interval(secs=unix_seconds(time.cast("timestamp")))
    return concat(translate(utc.cast("string"), " ", "T"), lit("Z"))


def _record_id(*columns: str) -> Column:
    digest = md5(concat_ws(" ", *columns))
    return regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def _build_header_block(start_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header block from a start line, the non-null fields and a trailing blank line."""
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    return concat_ws(NEWLINE, lit(start_line), *lines, lit(NEWLINE)).cast("binary")


def _build_warc_record() -> Column:
    is_revisit = col("page_id") > col("original.page_id")
    size = F.length("payload")
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, col("original.date")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return concat(
        _build_header_block("WARC/1.1", fields), http_header, body, lit(BLANK_LINE)
    ).alias("record")


def _gzip_record(record: bytes) -> bytes:
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP)
    return compressor.compress(record) + compressor.flush()


def _build_metadata_record(record_type: str, text: str) -> bytes:
    """Build a small gzipped record that describes the archive.

    Its last byte, the most significant byte of the gzip size field, is always zero.
    """
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <{uuid4().urn}>",
        f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "Content-Type: application/warc-fields",
        f"Content-Length: {len(text + NEWLINE)}",
        "",
        text + NEWLINE,
    ]
    return _gzip_record(NEWLINE.join(lines).encode() + BLANK_LINE)


def _pack_archives(
    most_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress records into archives, omitting the final byte that the text writer appends."""

    def finalize_archive(members: list[bytes]) -> pa.RecordBatch:
        header = _build_metadata_record("warcinfo", "format: WARC File Format 1.1")
        footer = _build_metadata_record("metadata", f"records: {len(members)}")
        return pa.record_batch({"content": [b"".join([header, *members, footer[:-1]])]})

    members, size = [], 0
    for batch in arrays.split_batches_by_bytes(batches, "record", 2**20):
        for record in batch["record"].to_pylist():
            members.append(_gzip_record(record))
            size += len(members[-1])
            if size >= most_bytes:
                yield finalize_archive(members)
                members, size = [], 0
    if members:
        yield finalize_archive(members)


def _members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed bytes of each gzip member."""
    offset = 0
    while offset < len(content):
        decompressor = zlib.decompressobj(GZIP)
        parts = []
        end = offset
        while not decompressor.eof:
            if not (chunk := content[end : end + READ_CHUNK_BYTES]):
                raise ValueError(f"the archive ends inside the record at {offset}")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _parse_captures(path: str, content: memoryview) -> Iterator[tuple]:
    for offset, length, record in _members(content):
        header, _, rest = record.partition(BLANK_LINE)
        lines = header.split(NEWLINE.encode())
        if b"Content-Length: %d" % (len(rest) - len(BLANK_LINE)) not in lines:
            raise ValueError(f"{path} holds no single whole record at {offset}")
        if b"WARC-Type: response" in lines or b"WARC-Type: revisit" in lines:
            payload = rest[: -len(BLANK_LINE)].partition(BLANK_LINE)[2]
            yield path, offset, length, header.decode(errors="replace"), payload


def _extract_raw_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            captures = _parse_captures(path, memoryview(content.as_buffer()))
            while rows := list(islice(captures, RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, RAW_RECORD_TYPE))
