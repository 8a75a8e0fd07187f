"""Helpers for running multi-step jobs and joining their results back to the documents."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from shelfcast.llm.texts import text_or_empty
from shelfcast.session import materialize, short_lived_stages

MAX_BROADCAST_KEYS = 1_000_000

STEP_SETTINGS = {
    # Each step materializes its output, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def staged(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run eagerly and keep only its final result in the shared directory.

    Staged jobs also materialize each aggregate before joining it back to its input rows, because Spark only
    optimizes a skewed join when both sides come directly from a shuffle.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with _step_settings(df.sparkSession), short_lived_stages(df.sparkSession):
            return caller_context.run(materialize, job(df, *args, **kwargs))

    return wrapper


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in STEP_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STEP_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def broadcast_helper(spark: SparkSession, helper: object) -> Broadcast:
    """Broadcast an object and its code to the executors, where each Python worker caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(helper))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise leave it to be shuffled.

    This triggers a count and ignores row width, so ``df`` should be materialized and narrow.
    """
    return broadcast(df) if df.count() <= max_rows else df


def row_key(columns: Sequence[str] = ("text",)) -> Column:
    """Build a join key that distinguishes rows even if ``doc_id`` is null or duplicated. Identical rows share a key."""
    content_hash = xxhash64(
        *(
            part
            for name in columns
            for part in (text_or_empty(name), col(name).isNull())
        )
    )
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("key")


def with_row_key(docs: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """Add a ``key`` column and nest the input columns in a ``row`` struct to avoid name collisions in joins."""
    return docs.select(row_key(columns), struct("*").alias("row"))


def anti_join_keys(
    docs: DataFrame, excluded: DataFrame, columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Return the rows whose ``key`` is not in the materialized table ``excluded``.

    If ``excluded`` is small enough to broadcast, no text is shuffled.
    """
    keys = broadcast_if_small(excluded.select("key"), MAX_BROADCAST_KEYS)
    return with_row_key(docs, columns).join(keys, "key", "left_anti").select("row.*")
