"""Joins between daily tables that may have duplicate join keys and conflicting column names."""

import dataclasses
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from shelfcast.operators.series import SeriesFrame
from shelfcast.session import (
    run_concurrently,
    materialize,
    max_group_rows,
    repartition_across_cores,
)

# Salt buckets stay below the group size limit, because joining two buckets yields the product of their row counts.
HOT_KEYS_PER_GROUP = 20


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join using sort-merge. The right side is a daily table and must not be broadcast on a low size estimate."""
    return left.join(right.hint("merge"), list(on), "left")


def left_join_series(
    left: SeriesFrame, right: SeriesFrame, on: Sequence[str]
) -> SeriesFrame:
    """Left join two frames with the same regular/oversized split. The regular output is partitioned by series."""
    regular = left_join(left.by_series(left.regular), left.by_series(right.regular), on)
    oversized = (
        None
        if left.oversized is None
        else salted_left_join(left.oversized, right.oversized, on)
    )
    return dataclasses.replace(left, regular=regular, oversized=oversized)


def salted_left_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join with salting, to distribute the output of a skewed key across many tasks.

    Adaptive query execution detects skew by input size and cannot split the right side of a left join. Instead,
    both sides are salted into as many buckets as each key's row count requires, and each bucket pair is joined once.
    """
    on, salted_keys = list(on), [*on, "left_pile", "right_pile"]
    rows_per_bucket = math.ceil(max_group_rows(left.sparkSession) / HOT_KEYS_PER_GROUP)

    def add_row_ids(df: DataFrame) -> DataFrame:
        # Materialize the IDs first, since they are nondeterministic and could change on a task retry.
        return materialize(df.withColumn("row_id", monotonically_increasing_id()))

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(on).agg(ceil(count("*") / rows_per_bucket).alias(output_col))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = df.join(skewed_keys, on, "left").fillna(1, ["n_left", "n_right"])
        salt = pmod(xxhash64("row_id"), col(f"n_{side}"))
        other_salts = sequence(lit(0), col(f"n_{other_side}") - 1)
        df = df.withColumn(f"{side}_pile", salt).withColumn(
            f"{other_side}_pile", explode(other_salts)
        )
        return repartition_across_cores(
            df.drop("row_id", "n_left", "n_right"), salted_keys
        )

    left, right = run_concurrently(
        left.sparkSession, partial(add_row_ids, left), partial(add_row_ids, right)
    )
    # Materialize only the keys that need multiple buckets, so the result is usually small enough to broadcast.
    bucket_counts = count_buckets(left, "n_left").join(
        count_buckets(right, "n_right"), on, "full"
    )
    skewed_keys = materialize(bucket_counts.filter(greatest("n_left", "n_right") > 1))
    return left_join(
        add_salt(left, "left", "right"), add_salt(right, "right", "left"), salted_keys
    ).drop("left_pile", "right_pile")


def suffix_conflicting_columns(
    right: DataFrame, left: DataFrame, on: Sequence[str], suffix: str
) -> DataFrame:
    """Append ``suffix`` to the columns of ``right`` that also appear in ``left``, except the join keys."""
    return right.withColumnsRenamed(
        {name: name + suffix for name in left.columns if name not in on}
    )


def drop_suffixed(df: DataFrame, *suffixes: str) -> DataFrame:
    """Drop the columns renamed by ``suffix_conflicting_columns``, keeping the left side's versions."""
    return df.drop(*(name for name in df.columns if name.endswith(suffixes)))
