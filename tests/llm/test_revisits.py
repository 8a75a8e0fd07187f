"""Tests for matching WARC revisits to earlier responses and reusing their payloads and headers. All records are synthetic."""

import datetime
import gzip
import random

from pyspark.sql.functions import col, lit

from shelfcast.llm.revisits import resolve_revisits
from shelfcast.llm.warc import canonical_url, parse_records, read_warc
from shelfcast.session import MAX_GROUP_ROWS
from tests.helpers import assert_same_rows, settings
from tests.llm.corpora import with_clashing_columns

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def record(
    record_id, url, offset_seconds, body=None, headers=(), status=200, **extra_fields
):
    """Build a serialized WARC record: a revisit if ``body`` is None, otherwise a response."""
    http = "\r\n".join(
        [f"HTTP/1.1 {304 if body is None else status} X", *headers, "\r\n"]
    ).encode() + (body or b"")
    date = (
        offset_seconds is not None
        and f"{datetime.datetime(2025, 4, 5) + datetime.timedelta(seconds=offset_seconds):%FT%TZ}"
    )
    type_fields = (
        {"Type": "revisit", "Profile": f"{REVISIT_PROFILE_PREFIX}server-not-modified"}
        if body is None
        else {"Type": "response"}
    )
    fields = (
        type_fields
        | {"Record-ID": f"<{record_id}>", "Target-URI": url, "Date": date}
        | extra_fields
    )
    lines = [
        f"WARC-{field.replace('_', '-')}: {value}"
        for field, value in fields.items()
        if value
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"content-length: {len(http)}", "\r\n"]
        ).encode()
        + http
        + b"\r\n\r\n"
    )


def parse_and_resolve_revisits(spark, records):
    parsed_df = parse_records(
        spark.createDataFrame(
            [(raw_record,) for raw_record in records], "record binary"
        )
    )
    return resolve_revisits(
        with_clashing_columns(parsed_df).withColumns({"url": lit(1), "body": lit(2)})
    )


def test_revisit_resolves_to_latest_strictly_earlier_response(spark):
    rng = random.Random(0)
    timestamps = [
        3600 * hour + second for hour in (0, 1, 2, 14, 900) for second in (0, 1, 3599)
    ]
    captures = [
        (f"r{i:03d}", rng.choice("aaabcdefgh"), rng.choice(timestamps), i % 5 == 0)
        for i in range(300)
    ]
    captures += captures[:10]
    records = [
        record(
            record_id,
            f"http://{host}.test",
            ts,
            record_id.encode() if is_response else None,
        )
        for record_id, host, ts, is_response in captures
    ]

    def get_latest_response(revisit_host, revisit_ts):
        earlier = [
            (ts, record_id)
            for record_id, host, ts, is_response in captures
            if is_response and host == revisit_host and ts < revisit_ts
        ]
        return (max(earlier)[1], max(earlier)[1].encode()) if earlier else (None, None)

    with settings(spark, {MAX_GROUP_ROWS: "3"}):
        resolved_df = parse_and_resolve_revisits(spark, records).select(
            "record_id", "response_id", "payload"
        )
    assert_same_rows(
        resolved_df,
        [
            (record_id, *get_latest_response(host, ts))
            for record_id, host, ts, is_response in captures
            if not is_response
        ],
    )


def test_validators_determine_outcome(spark):
    may = "Last-Modified: Thu, 01 May 2025 00:00:00 GMT"
    june = "last-modified: Sun, 01 Jun 2025 00:00:00 GMT"
    cases = [
        (['ETag: "1"', may], ['etag: "1"', june], "etag_match"),
        (['ETag: "1"'], ['ETag: W/"1"'], "etag_match"),
        (['ETag: W/"1"'], ['ETag: "1"'], "etag_mismatch"),
        (['ETag: "1"', may], ['ETag: "2"', may], "etag_mismatch"),
        (['ETag: "1"', may], [may], "last_modified_match"),
        ([may], [june], "last_modified_mismatch"),
        (['ETag: "1"'], [], "no_validator"),
    ]
    records = [
        record("d0", "d", 0, b"x", Payload_Digest="sha1:A"),
        record("d", "d", 1, Payload_Digest="sha1:B"),
    ]
    for i, (response_headers, revisit_headers, _) in enumerate(cases):
        records += [
            record("used twice", f"page {i}", 0, b"x", response_headers),
            record(str(i), f"page {i}", 1, None, revisit_headers),
        ]
    expected = [
        (str(i), outcome, None if "mismatch" in outcome else b"x")
        for i, (*_, outcome) in enumerate(cases)
    ]
    resolved_df = parse_and_resolve_revisits(spark, records).select(
        "record_id", "outcome", "payload"
    )
    assert_same_rows(resolved_df, [*expected, ("d", "digest_mismatch", None)])


def test_warc_files_resolve_to_exact_payload_and_allowed_headers(spark, tmp_path):
    body = bytes(range(256)) * 10_000 + b"\r\n\r\nWARC/1.1\r\n"
    response_headers = [
        "Content-Type: a/b",
        "Content-Length: 9",
        "Set-Cookie: old",
        "Server: one\r\n two",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "content-length: 0",
        "set-cookie: a",
        "set-cookie: b:c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
    ]
    responses = [record("r1", "https://WWW.x.test:443/é", 0, body, response_headers)]
    responses += [record("r2", "http://x.test/é", 1, b"", status=503)]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, responses)))
    (tmp_path / "two.warc").write_bytes(
        record("r3", "http://x.test/é#top", 2, None, revisit_headers)
    )

    (row,) = resolve_revisits(parse_records(read_warc(spark, str(tmp_path)))).collect()
    assert (row.url, row.response_id, row.payload == body) == ("x.test/é", "r1", True)
    merged_headers = [f"{name}: {value}" for name, value in row.headers]
    assert merged_headers == [
        *response_headers[:2],
        "Server: one two",
        *revisit_headers[1:3],
    ]


def test_handles_malformed_and_edge_case_records(spark):
    records = [
        None,
        b"",
        b"junk\r\n\r\n\xff",
        record("r0", None, 0, b"x"),
        record("r1", "u", None, b"x"),
    ]
    records += [
        record("no url", None, 5),
        record("no date", "u", None),
        record("no response", "u", 5),
    ]
    records += [
        record(
            "other kind",
            "u",
            5,
            Profile=f"{REVISIT_PROFILE_PREFIX}identical-payload-digest",
        )
    ]
    records += [record("r2", "v", 0, b""), record("empty page", "v", 5)]
    unmatched = [
        (record_id, "no_earlier_response", None)
        for record_id in ("no url", "no date", "no response")
    ]
    resolved_df = parse_and_resolve_revisits(spark, records).select(
        "record_id", "outcome", "payload"
    )
    assert_same_rows(resolved_df, [*unmatched, ("empty page", "no_validator", b"")])
    assert parse_and_resolve_revisits(spark, []).isEmpty()


def test_canonical_urls(spark):
    cases = [
        (
            "HTTPS://user:pw@WWW.Shop.TEST.:443?b=2&utm_source=x&&a=1#top",
            "shop.test/?a=1&b=2",
        ),
        ("http://shop.test:8080/Tea/?gclid=1", "shop.test:8080/Tea/"),
        ("http://[::1]:80/a@b", "[::1]/a@b"),
        ("dns:Shop.test", "dns:Shop.test"),
        (None, None),
    ]
    urls_df = spark.createDataFrame(cases, "url string, expected string")
    assert_same_rows(urls_df.select("url", canonical_url(col("url"))), cases)
