"""Resolve a crawl's "304 Not Modified" records to the responses they refer to.

A recrawl stores no body for an unchanged page. The body comes from the latest preceding full response, provided
the server's validators confirm that both are the same version (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    last,
    lit,
    lower,
    pmod,
    sequence,
    split,
    struct,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from shelfcast.llm.staging import broadcast_if_small, staged
from shelfcast.llm.warc import canonical_url
from shelfcast.session import materialize, max_group_rows

# Connection-specific headers, which are dropped from both responses.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)
# Headers that describe the stored payload. A response without a body must not override them.
REPRESENTATION_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)
RESOLVED_OUTCOMES = ("etag_match", "last_modified_match", "no_validator")
MAX_BROADCAST_RESPONSES = 100_000


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``warc.parse_records``.

    Each revisit is matched to the latest status 200 response with the same canonical URL and a strictly earlier
    date. Ties are broken by the highest ``record_id``. ``outcome`` is one of ``RESOLVED_OUTCOMES``, or
    ``no_earlier_response``, ``digest_mismatch``, ``etag_mismatch`` or ``last_modified_mismatch``.

    The other columns are the revisit's ``record_id``, ``target_uri``, ``url`` and ``warc_date``, the matched
    ``response_id`` and ``response_date``, and, for resolved revisits, the merged ``headers`` and the ``payload``.
    Records without a URL or date never match. Duplicate revisits are preserved; responses are deduplicated.
    """
    revisits = _resolve_headers(records)
    # Salt skewed join keys: replicate a heavily revisited response so its revisits can be split across tasks.
    hot_keys = revisits.groupBy("body").agg(
        ceil(count("*") / max_group_rows(records.sparkSession)).alias("n_shares")
    )
    hot_keys = broadcast_if_small(
        materialize(hot_keys.filter(col("n_shares") > 1)), MAX_BROADCAST_RESPONSES
    )
    n_salts = coalesce("n_shares", lit(1))
    row_hash = xxhash64("record_id", "target_uri", "warc_date")
    salt = when(col("body").isNotNull(), pmod(row_hash, n_salts)).otherwise(row_hash)
    revisits = revisits.join(hot_keys, "body", "left").withColumn("share", salt)

    bodies = (
        records.filter(_is_full_response())
        .select(_body_key(), "payload")
        .join(hot_keys, "body", "left")
    )
    bodies = bodies.select(
        "body", "payload", explode(sequence(lit(0), n_salts - 1)).alias("share")
    )
    join_keys = ["body", "share"]
    return revisits.join(bodies.dropDuplicates(join_keys), join_keys, "left").drop(
        *join_keys, "n_shares"
    )


def _is_full_response() -> Column:
    return (col("warc_type") == "response") & (col("status") == 200)


def _body_key() -> Column:
    """Build a key that identifies a full response even if its record id is missing or duplicated."""
    key = struct("record_id", xxhash64("target_uri", "warc_date", "payload"))
    # Match the key's exact type in a materialized table, so joins on it avoid a cast and the resulting extra shuffle.
    return key.cast("struct<record_id: string, hash: bigint>").alias("body")


@staged
def _resolve_headers(records: DataFrame) -> DataFrame:
    """Resolve revisits without their payloads, so that payloads are only shuffled in the final join."""
    not_modified = coalesce(
        col("profile").endswith("/server-not-modified"), col("status") == 304
    )
    captures = materialize(
        records.filter(
            _is_full_response() | ((col("warc_type") == "revisit") & not_modified)
        ).select(
            "record_id",
            "target_uri",
            canonical_url(col("target_uri")).alias("url"),
            "warc_date",
            coalesce("headers", array()).alias("headers"),
            "payload_digest",
            when(_is_full_response(), _body_key()).alias("body"),
        )
    )
    revisits = captures.filter(col("body").isNull()).drop("body")
    matched = revisits.join(
        materialize(_asof_join_responses(captures)), ["url", "warc_date"], "left"
    )
    is_resolved = col("outcome").isin(*RESOLVED_OUTCOMES)
    return matched.withColumn("outcome", _validation_outcome()).select(
        "record_id",
        "target_uri",
        "url",
        "warc_date",
        "outcome",
        col("stored.body.record_id").alias("response_id"),
        col("stored.warc_date").alias("response_date"),
        when(is_resolved, _merge_headers(col("stored.headers"), col("headers"))).alias(
            "headers"
        ),
        when(is_resolved, col("stored.body")).alias("body"),
    )


def _asof_join_responses(captures: DataFrame) -> DataFrame:
    """As-of join each revisited (``url``, ``warc_date``) to the latest earlier response, returned as ``stored``.

    To avoid sending all captures of a URL to one task, they are aggregated to one row per timestamp and sorted
    within hourly buckets. Only the last response of each hour is forward-filled into later hours.
    """
    response = when(
        col("body").isNotNull(),
        struct("warc_date", "body", "headers", "payload_digest"),
    )
    by_timestamp = (
        captures.dropna(subset=["url", "warc_date"])
        .groupBy("url", "warc_date")
        .agg(
            F.max(response).alias("response"),
            bool_or(col("body").isNull()).alias("has_revisit"),
        )
        .withColumn("hour", floor(unix_seconds("warc_date") / 3600))
    )

    def get_prior_response(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("response", ignorenulls=True).over(window)

    hourly_latest = by_timestamp.groupBy("url", "hour").agg(
        F.max("response").alias("response")
    )
    before_hour = hourly_latest.select(
        "url", "hour", get_prior_response("hour", "url").alias("before_hour")
    )
    in_hour = by_timestamp.withColumn(
        "in_hour", get_prior_response("warc_date", "url", "hour")
    ).filter("has_revisit")
    stored_response = coalesce("in_hour", "before_hour").alias("stored")
    return in_hour.join(before_hour, ["url", "hour"]).select(
        "url", "warc_date", stored_response
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda field: lower(field["name"]) == name)["value"]


def _validation_outcome() -> Column:
    """Determine the outcome from the strongest validator present in both responses."""
    (etag, stored_etag), (last_modified, stored_last_modified) = (
        [
            get(_get_header_values(col(column), name), 0)
            for column in ("headers", "stored.headers")
        ]
        for name in ("etag", "last-modified")
    )
    # A weak ETag also matches its stored strong form, but a strong ETag requires an exact match.
    etag_matches = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    return (
        when(col("stored").isNull(), "no_earlier_response")
        .when(col("payload_digest") != col("stored.payload_digest"), "digest_mismatch")
        .when(etag_matches, "etag_match")
        .when(~etag_matches, "etag_mismatch")
        .when(last_modified == stored_last_modified, "last_modified_match")
        .when(last_modified != stored_last_modified, "last_modified_mismatch")
        .otherwise("no_validator")
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    def filter_headers(excluded_names: Column) -> Column:
        return F.filter(
            headers, lambda field: ~array_contains(excluded_names, lower(field["name"]))
        )

    # Bind the names to a lambda argument so they are evaluated once rather than once per header.
    return transform(array(names), filter_headers)[0]


def _end_to_end_headers(headers: Column) -> Column:
    connection_options = split(
        lower(array_join(_get_header_values(headers, "connection"), ",")), r"\s*,\s*"
    )
    return _drop_headers(
        headers, concat(lit(list(HOP_BY_HOP_HEADERS)), connection_options)
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored headers that the revisit does not override, followed by the revisit's permitted headers."""
    updates = _drop_headers(
        _end_to_end_headers(revisit_headers), lit(list(REPRESENTATION_HEADERS))
    )
    return concat(
        _drop_headers(
            _end_to_end_headers(stored_headers),
            transform(updates["name"], lambda name: lower(name)),
        ),
        updates,
    )
