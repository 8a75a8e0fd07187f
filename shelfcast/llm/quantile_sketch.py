"""Mergeable quantile sketches as tables of counts in logarithmic buckets (DDSketch: Masson, Rim and Lee, 2019).

A sketch consists of the (keys, ``bucket``, ``n``) rows of one group. Merging sums the counts, so the result is
independent of partitioning and row order, and saved sketches from multiple crawls can be unioned and merged.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.01
ZERO_THRESHOLD = 1e-6
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.ceil(math.log(ZERO_THRESHOLD, _GAMMA))


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column for each group.

    Nulls are ignored, and values up to ``ZERO_THRESHOLD`` are treated as zero. For values below one billion, each
    task shuffles fewer than 2,000 rows per group, regardless of input size.
    """
    bucket = ceil(log(_GAMMA, greatest(value_col, lit(ZERO_THRESHOLD)))).alias("bucket")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket)
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` and the named quantiles for each group, accurate to within ``RELATIVE_ERROR``."""
    group_window = Window.partitionBy(*keys)
    bucket_value = F.pow(lit(_GAMMA), "bucket") * (2 / (1 + _GAMMA))
    cumulative_counts = merge(sketches, keys).select(
        *keys,
        when(col("bucket") > _ZERO_BUCKET, bucket_value).otherwise(0.0).alias("value"),
        F.sum("n").over(group_window.orderBy("bucket")).alias("so_far"),
        F.sum("n").over(group_window).alias("n"),
    )
    conditions = {
        name: col("so_far") >= probability * col("n")
        for name, probability in probabilities.items()
    }
    return cumulative_counts.groupBy(*keys).agg(
        F.max("n").alias("n"),
        *(
            F.min(when(cond, col("value"))).alias(name)
            for name, cond in conditions.items()
        ),
    )
