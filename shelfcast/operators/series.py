"""Skew handling for multi-series data: separate regular series from those too large for one task.

A daily series normally has a few thousand rows, so the cheapest plan processes each series in one task.
However, a faulty feed can duplicate a series millions of times. Rows are therefore counted per series first,
and series above ``spark.shelfcast.maxGroupRows`` are split across tasks. Regular series avoid that overhead.
The same counts determine the number of partitions for the regular series.
"""

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    lit,
    when,
    xxhash64,
)

from shelfcast.columns import SERIES_KEYS
from shelfcast.operators.narrowing import KeySet
from shelfcast.operators.ordering import Groups, LargeGroups, SmallGroups
from shelfcast.session import materialize, max_group_rows, partitions_for

# Maximum number of oversized series to inline as a literal array. Larger sets are materialized as a table.
MAX_LISTED_SERIES = 100


def series_hash(keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Hash the series keys for row counting. At worst, a collision marks a small series as oversized."""
    return xxhash64(*keys).alias("series_hash")


def plan_partitioning(
    series_sizes: DataFrame, load: str = "n_rows"
) -> tuple[DataFrame | None, int | None]:
    """Return the ``series_hash`` values of oversized series and the partition count for the remaining series.

    A series is oversized if its ``n_rows`` exceeds the per-task limit; the hashes are None if no series does.
    ``load`` is the column holding the number of rows each series contributes to a shuffle.
    """
    spark = series_sizes.sparkSession
    is_oversized = col("n_rows") > max_group_rows(spark)
    totals = series_sizes.groupBy(
        when(is_oversized, col("series_hash")).alias("oversized")
    ).agg(F.sum(load))
    load_by_hash = dict(
        totals.orderBy(asc_nulls_first("oversized")).take(MAX_LISTED_SERIES + 2)
    )
    n_partitions = partitions_for(spark, load_by_hash.pop(None, 0))
    if len(load_by_hash) > MAX_LISTED_SERIES:
        return (
            materialize(series_sizes.filter(is_oversized).select("series_hash")),
            n_partitions,
        )
    hashes = (
        spark.tvf.explode(lit(list(load_by_hash)).cast("array<bigint>")).toDF(
            "series_hash"
        )
        if load_by_hash
        else None
    )
    return hashes, n_partitions


@dataclass(frozen=True)
class SeriesFrame:
    """A dataset split into ``regular`` series and, if there are any, ``oversized`` series.

    ``n_partitions`` is the shuffle partition count for the regular series, or None to let Spark decide.
    """

    regular: DataFrame
    oversized: DataFrame | None = None
    oversized_hashes: DataFrame | None = None
    keys: Sequence[str] = tuple(SERIES_KEYS)
    n_partitions: int | None = None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str] = tuple(SERIES_KEYS)) -> Self:
        """Split series into regular and oversized by row count. Runs a job that reads only the key columns."""
        series_sizes = df.groupBy(series_hash(keys)).agg(count("*").alias("n_rows"))
        return cls.divide(df, *plan_partitioning(series_sizes), keys)

    @classmethod
    def divide(
        cls,
        df: DataFrame,
        hashes: DataFrame | None,
        n_partitions: int | None,
        keys: Sequence[str] = tuple(SERIES_KEYS),
    ) -> Self:
        if hashes is None:
            return cls(df, keys=keys, n_partitions=n_partitions)
        join_condition = xxhash64(*keys) == col("series_hash")
        regular, oversized = (
            df.join(hashes, join_condition, how) for how in ("left_anti", "left_semi")
        )
        return cls(regular, oversized, hashes, keys, n_partitions)

    def alike(self, other: DataFrame) -> Self:
        """Apply the same regular/oversized split to another DataFrame with the same keys."""
        return self.divide(other, self.oversized_hashes, self.n_partitions, self.keys)

    def also_oversized(self, other: Self) -> Self:
        """Also mark the oversized series of ``other`` as oversized, and use the larger partition count."""
        n_partitions = max(self.n_partitions or 0, other.n_partitions or 0) or None
        if other.oversized_hashes is None:
            return dataclasses.replace(self, n_partitions=n_partitions)
        reclassified = self.divide(
            self.regular, other.oversized_hashes, n_partitions, self.keys
        )
        if self.oversized_hashes is None:
            return reclassified
        hashes = self.oversized_hashes.union(other.oversized_hashes)
        return type(self)(
            reclassified.regular,
            self.oversized.unionByName(reclassified.oversized),
            hashes,
            self.keys,
            n_partitions,
        )

    def by_series(self, df: DataFrame) -> DataFrame:
        """Repartition a DataFrame of regular series by the series keys."""
        return (
            df.repartition(self.n_partitions, *self.keys)
            if self.n_partitions
            else df.repartition(*self.keys)
        )

    def partitioned(self) -> Self:
        """Repartition the regular series for downstream joins and aggregations on the series keys."""
        return dataclasses.replace(self, regular=self.by_series(self.regular))

    def only(self, series_df: DataFrame) -> Self:
        """Filter to the series in ``series_df``, which should be cheap to recompute.

        For large tables the join strategy is chosen up front. If Spark switched to a broadcast join after the
        shuffle, it would coalesce partitions by byte size, and each task would sort a whole core's share of the rows.
        """
        keys, keys_df = list(self.keys), series_df
        if self.n_partitions:
            key_set = KeySet.of(series_df.select(keys))
            keys_df = key_set.keys
            keys_df = (
                broadcast(keys_df)
                if key_set.is_small
                else self.by_series(keys_df).hint("shuffle_hash")
            )
        return dataclasses.replace(
            self,
            regular=self.regular.join(keys_df, keys, "left_semi"),
            oversized=(
                None
                if self.oversized is None
                else self.oversized.join(series_df, keys, "left_semi")
            ),
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.regular
            if self.oversized is None
            else self.regular.unionByName(self.oversized)
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation that is independent of row order and adds no rows to a series."""
        return self.map_ordered(lambda df, _: transform(df))

    def map_ordered(self, transform: Callable[[DataFrame, Groups], DataFrame]) -> Self:
        """Apply an order-dependent transformation, passing it the ``Groups`` implementation for each subset."""
        return dataclasses.replace(
            self,
            regular=transform(self.regular, SmallGroups(self.keys)),
            oversized=(
                None
                if self.oversized is None
                else transform(self.oversized, LargeGroups(self.keys))
            ),
        )

    def extend(self, new_rows: DataFrame) -> Self:
        """Append ``new_rows``, which must have at most one row per series and day. Missing columns become null."""
        added = self.alike(new_rows)
        regular = self.regular.unionByName(added.regular, allowMissingColumns=True)
        if self.oversized is None:
            return dataclasses.replace(self, regular=regular)
        oversized = self.oversized.unionByName(
            added.oversized, allowMissingColumns=True
        )
        return dataclasses.replace(self, regular=regular, oversized=oversized)
