"""Read web archives (WARC, ISO 28500) into a table of captures."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.columns import with_column_once
from logtally.sources.filesystem import escape_glob

_BLANK_LINE = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*([0-9]+)")
_BATCH_BYTES = 16 << 20
# Scheme, user, host, port, path and query of an absolute URL.
_URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)(?::([0-9]*))?"
    r"([^?#]*)\??([^#]*)"
)
# Query parameters that only track where a visitor came from.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|gclid|fbclid)="


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files at ``path`` and apply ``parse_records``.

    Each file is read by one task, which holds its raw bytes in memory and decompresses one record
    at a time. An incomplete record or a missing Content-Length raises an error, because the next
    record cannot be located.
    """
    files = spark.read.load(
        escape_glob(path), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return parse_records(
        files.select("content").mapInArrow(_split_files, "record binary")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into columns. Missing or malformed fields become null.

    Returns:
        From the WARC header: ``record_id``, ``record_type``, ``url``, ``captured_at``,
        ``profile``, ``payload_digest`` and a ``truncated`` flag. From the HTTP response, if any:
        ``status``, ``headers`` as ordered ``name`` and ``value`` pairs, and ``payload``.
    """
    record, block = F.col("record"), F.col("block")
    parsed = records.select("record", _extract_header_block(record).alias("head"))
    start = F.octet_length("head") + len(_BLANK_LINE) + 1
    length = _extract_field("Content-Length").try_cast("int")
    parsed = with_column_once(parsed, "block", F.substring(record, start, length))
    parsed = with_column_once(parsed, "http", _extract_header_block(block))

    http = F.make_valid_utf8("http")
    status = F.regexp_extract(http, r"^HTTP/[0-9.]+ ([0-9]{3})", 1).try_cast("int")
    header_lines = F.regexp_extract_all(
        F.regexp_replace(http, r"\r\n[ \t]+", " "), F.lit(r"\r\n([^:\r\n]+:[^\r\n]*)")
    )
    payload = F.substring(
        block, F.octet_length("http") + len(_BLANK_LINE) + 1, F.length(block)
    )
    timestamp = F.regexp_extract(
        _extract_field("WARC-Date"), r"^\d{4}-\d\d-\d\dT[\d:.]+Z$", 0
    )
    return parsed.select(
        _extract_field("WARC-Record-ID").alias("record_id"),
        F.lower(_extract_field("WARC-Type")).alias("record_type"),
        F.btrim(_extract_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        timestamp.try_cast("timestamp").alias("captured_at"),
        _extract_field("WARC-Profile").alias("profile"),
        _extract_field("WARC-Payload-Digest").alias("payload_digest"),
        (
            _extract_field("WARC-Truncated").isNotNull() | (F.length(block) < length)
        ).alias("truncated"),
        status.alias("status"),
        F.when(status.isNotNull(), F.transform(header_lines, _parse_header)).alias(
            "headers"
        ),
        F.when(status.isNotNull(), payload).alias("payload"),
    )


def normalize_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it is not absolute.

    Lowercases the scheme and host, and removes user info, a default port, the host's trailing dot,
    the fragment and tracking parameters. The remaining parameters are sorted, and an empty path
    becomes ``/``.
    """
    scheme, host, port, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in (1, 3, 4, 5, 6)
    )
    origin = F.lower(
        F.concat(scheme, F.lit("://"), F.rtrim(host, F.lit(".")), F.lit(":"), port)
    )
    origin = F.regexp_replace(origin, r"^(http:.*):80$|^(https:.*):443$|:$", "$1$2")
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    base_url = F.concat(origin, F.when(path == "", "/").otherwise(path))
    return F.when(scheme != "", F.concat_ws("?", base_url, query))


def _extract_header_block(message: Column) -> Column:
    """Return the bytes before the first blank line.

    The string cast does not decode the data, so byte offsets are preserved.
    """
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1)


def _extract_field(name: str) -> Column:
    value = F.regexp_extract(
        F.make_valid_utf8("head"), rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(F.rtrim(value), F.lit(""))


def _parse_header(line: Column) -> Column:
    name = F.substring_index(line, ":", 1)
    value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
    return F.struct(name.alias("name"), value.alias("value"))


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for content in batch["content"]:
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
            for record in _iter_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            ):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})
                    records, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    header = b""
    for line in stream:
        if line.strip():
            header += line
        elif header:
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            block = stream.read(int(length_match[1])) if length_match else b""
            if (
                not header.startswith(b"WARC/")
                or not length_match
                or len(block) < int(length_match[1])
            ):
                raise ValueError(f"Damaged WARC record: {header[:200]!r}")
            yield header + line + block
            header = b""
    if header:
        raise ValueError(f"Damaged WARC record: {header[:200]!r}")
