"""Names, IDs and URIs for models, runs and dataset versions."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, struct, substr, substring, to_json


def model_name() -> Column:
    """Concatenate the series keys with '_', returning null if any key is null.

    Keys may contain '_', so names can collide. Use this as a display name only, never as a series identifier.
    """
    return concat("customer_id", lit("_"), "store_id", lit("_"), "sku")


def model_uri() -> Column:
    """Build the model URI for a run."""
    return concat(lit("runs:/"), "run_id", lit("/model"))


def parse_run_id(uri_or_id: str) -> str:
    """Extract the run ID from a model URI. Any other string is treated as a run ID and returned unchanged."""
    uri_match = re.fullmatch("runs:/(.*)/model", uri_or_id)
    return uri_match[1] if uri_match else uri_or_id


def content_path(digest: Column | str) -> Column:
    """Build the content-addressed path for a hash, sharding directories by its first two hex digits."""
    return concat(
        lit("files/md5/"), substring(digest, 1, 2), lit("/"), substr(digest, lit(3))
    )


def stable_id(*cols: Column | str) -> Column:
    """Hash the columns into a deterministic 32-digit hex ID. JSON encoding keeps field boundaries unambiguous."""
    return md5(to_json(struct(*cols)))
