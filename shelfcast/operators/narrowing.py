"""Filter a large table by a set of keys, before any shuffle where possible."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat_ws,
    date_add,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from shelfcast.session import repartition_if_needed, max_broadcast_bytes, partitions_for

# Broadcast overhead per key, in addition to its size as a string.
KEY_OVERHEAD_BYTES = 64
# Maximum number of tasks across which a skewed key's rows are distributed.
MAX_SALTS = 256


@dataclass(frozen=True)
class KeySet:
    """Filter keys with a known size and range. The range is pushed down to the scan; only small sets are broadcast."""

    keys: DataFrame
    in_range: list[Column]
    is_small: bool
    lower_bound: str | None
    skewed: bool

    @classmethod
    def of(
        cls, keys: DataFrame, lower_bound: str | None = None, skewed: bool = False
    ) -> Self:
        """Compute the size and range of ``keys``, which should be cheap to re-read. A null key matches nothing.

        Args:
            lower_bound: A column to match as an inclusive lower bound instead of by equality. Null means unbounded.
            skewed: Whether one key may dominate a table. Enables salting, as streams have no other skew handling.
        """
        keys = keys.distinct()
        size_expr = F.sum(
            octet_length(concat_ws("", *keys.columns)) + KEY_OVERHEAD_BYTES
        )
        # Collect the bounds as strings so that dates outside Python's supported range survive the round trip.
        min_max_exprs = (
            array(F.min(name), F.max(name)).cast("array<string>")
            for name in keys.columns
        )
        any_null_expr = array(*(bool_or(isnull(name)) for name in keys.columns))
        n_bytes, null_flags, *ranges = keys.agg(
            size_expr, any_null_expr, *min_max_exprs
        ).first()

        range_filters = []
        for (name, dtype), bounds, has_null in zip(
            keys.dtypes, ranges, null_flags, strict=True
        ):
            min_value, max_value = (lit(bound).cast(dtype) for bound in bounds)
            if name != lower_bound:
                range_filters.append(col(name).between(min_value, max_value))
            elif not has_null:
                range_filters.append(col(name) >= min_value)
        return cls(
            keys,
            range_filters,
            (n_bytes or 0) <= max_broadcast_bytes(keys.sparkSession),
            lower_bound,
            skewed,
        )

    def matching(self, df: DataFrame, n_days: int | None = None) -> DataFrame:
        """Return exactly the rows that match a key. ``n_days`` limits matches to that many days from a lower bound."""
        columns, df = df.columns, self._within_range(df)
        keys_df = self.keys.toDF(*(f"wanted_{name}" for name in self.keys.columns))
        conditions = []
        for name in self.keys.columns:
            key = col(f"wanted_{name}")
            conditions.append(
                key.isNull() | (col(name) >= key)
                if name == self.lower_bound
                else col(name) == key
            )
        if n_days is not None:
            conditions.append(
                col(self.lower_bound) < date_add(f"wanted_{self.lower_bound}", n_days)
            )
        if self.is_small:
            keys_df = broadcast(keys_df)
        elif self.skewed:
            n_salts = min(
                MAX_SALTS,
                int(self.keys.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
            keys_df = keys_df.withColumn(
                "wanted_salt", explode(sequence(lit(0), lit(n_salts - 1)))
            )
            conditions.append(pmod(xxhash64(*columns), n_salts) == col("wanted_salt"))
        elif not df.isStreaming:
            equi_join_keys = [
                f"wanted_{name}"
                for name in self.keys.columns
                if name != self.lower_bound
            ]
            keys_df = repartition_if_needed(
                keys_df, partitions_for(df.sparkSession, df.count()), equi_join_keys
            )
        return df.join(keys_df, conditions, "left_semi")

    def around(self, df: DataFrame) -> DataFrame:
        """Prefilter without a shuffle. Key sets too large to broadcast filter by range, so extra rows may remain."""
        return self.matching(df) if self.is_small else self._within_range(df)

    def _within_range(self, df: DataFrame) -> DataFrame:
        return reduce(lambda acc, condition: acc.filter(condition), self.in_range, df)
