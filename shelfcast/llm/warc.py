"""Read web archive (WARC, ISO 28500) records into DataFrames and parse them with Spark expressions."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from shelfcast.llm.texts import BATCH_BYTES

_BLANK_LINE = "\r\n\r\n"

# Query parameters that only identify the traffic source.
TRACKING_PARAMETERS = "utm_[^=]*|gclid|fbclid"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a binary ``record`` column. A task holds one raw file in memory."""

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            value.as_buffer() for batch in batches for value in batch["content"]
        ):
            stream = io.BufferedReader(pa.BufferReader(content))
            records, size = [], 0
            for record in _iter_records(
                gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
            ):
                records.append(record)
                if (size := size + len(record)) > BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, size = [], 0
            yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(split_records, "record binary")
    )


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    header = b""
    for line in stream:
        if line.strip():
            header += line
        elif header:
            if not header.startswith(b"WARC/") or not (
                length := re.search(rb"(?im)^content-length:\s*(\d+)", header)
            ):
                raise ValueError(f"This is no WARC record: {header[:80]!r}")
            yield header + line + stream.read(int(length[1]))
            header = b""


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column into WARC and HTTP fields.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile`` and ``payload_digest`` from the
    WARC header, and ``status``, ``headers`` (``name`` and ``value``, in order) and ``payload`` from the embedded HTTP
    response. Missing or malformed fields are null.
    """
    # Decode only the WARC and HTTP headers. ISO-8859-1 is single-byte, so their lengths give the payload offset.
    headers = decode(
        substring_index(col("record").cast("string"), _BLANK_LINE, 2).cast("binary"),
        "ISO-8859-1",
    )
    warc = substring_index("heads", _BLANK_LINE, 1)
    df = _with_columns_evaluated_once(
        _with_columns_evaluated_once(
            records.select(col("record").alias("raw")), record=col("raw")
        ),
        heads=headers,
    )
    df = _with_columns_evaluated_once(
        df, warc=warc, http=substr("heads", F.length(warc) + len(_BLANK_LINE) + 1)
    )

    def get_field(name: str) -> Column:
        value = regexp_extract("warc", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
        return nullif(
            btrim(encode(value, "ISO-8859-1").cast("string"), lit("<> \t")), lit("")
        )

    status = regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    warc_len, http_len = (
        F.length(name) + len(_BLANK_LINE) for name in ("warc", "http")
    )
    payload = substring(
        "record",
        warc_len + http_len + 1,
        get_field("Content-Length").try_cast("int") - http_len,
    )
    return df.select(
        get_field("WARC-Record-ID").alias("record_id"),
        lower(get_field("WARC-Type")).alias("warc_type"),
        get_field("WARC-Target-URI").alias("target_uri"),
        get_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Payload-Digest").alias("payload_digest"),
        status.alias("status"),
        when(status.isNotNull(), _parse_http_headers(col("http"))).alias("headers"),
        when(status.isNotNull(), payload).alias("payload"),
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, so Spark does not inline their expressions into every predicate using them."""
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def _parse_http_headers(raw_headers: Column) -> Column:
    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = substr(line, F.length(name) + 2)
        return struct(
            btrim(name, lit(" \t")).alias("name"),
            btrim(value, lit(" \t")).alias("value"),
        )

    unfolded = regexp_replace(raw_headers, r"\r\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\r\n([^:\r\n]+:[^\r\n]*)"), 1), parse_line
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL into a key for matching captures of the same page.

    Lowercases the host and strips ``www.``, credentials and default ports. Treats ``http`` and ``https`` as equivalent
    and an empty path as ``/``, drops the fragment and tracking parameters, and sorts the remaining parameters. Values
    that are not HTTP(S) URLs are returned unchanged.
    """
    pattern = r"(?is)^https?://(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)\.?(?::(?:80|443)?)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
    host, path, query = (regexp_extract(url, pattern, group) for group in (1, 2, 3))
    query_params = F.filter(
        split(query, "&"),
        lambda param: ~param.rlike(f"(?i)^$|^({TRACKING_PARAMETERS})(=|$)"),
    )
    base_url = concat(lower(host), coalesce(nullif(path, lit("")), lit("/")))
    sorted_query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(url.rlike(pattern), concat_ws("?", base_url, sorted_query)).otherwise(
        url
    )
