"""Window operations within groups: row numbers, row counts and nearest non-null values.

A window function processes a whole group in one task. ``SmallGroups`` uses windows directly, for groups known to fit.
``LargeGroups`` gives the same results for groups of any size, up to the whole table: it splits each group into
blocks, processes them independently, and combines the results using one summary row per block.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from shelfcast.session import materialize, max_group_rows, repartition_across_cores


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to its source rows, without shuffling them where possible.

    Spark estimates an aggregate to be as large as its input and would shuffle the rows on their skewed key.
    Materializing it gives Spark the actual size: it is broadcast if small, and joined with skew handling otherwise.
    """
    return df.join(materialize(summary), list(on), how)


@dataclass(frozen=True)
class Groups(ABC):
    """Operations on rows grouped by ``keys``, which must not be null."""

    keys: Sequence[str]

    def split_by(self, *extra_keys: str) -> Self:
        return replace(self, keys=[*self.keys, *extra_keys])

    @abstractmethod
    def numbered(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        output_col: str,
        ties: bool,
    ) -> DataFrame:
        """Add a 1-based row number within each group. ``ties`` indicates whether rows can tie on ``order_by``."""

    @abstractmethod
    def sized(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the group's row count to each row."""

    @abstractmethod
    def with_neighbours(
        self, df: DataFrame, position_col: str, values: Mapping[str, Column]
    ) -> DataFrame:
        """Add ``NAME_before`` and ``NAME_after`` for each entry in ``values``: its previous and next non-null value."""


class SmallGroups(Groups):
    """Window-based implementation for groups known to fit in a single task."""

    def numbered(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        output_col: str,
        ties: bool,
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return df.withColumn(output_col, F.row_number().over(window).cast("long"))

    def sized(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(
            output_col, count("*").over(Window.partitionBy(*self.keys))
        )

    def with_neighbours(
        self, df: DataFrame, position_col: str, values: Mapping[str, Column]
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(position_col)
        # `lead` takes one pass over the group, whereas an UNBOUNDED FOLLOWING frame takes quadratic time.
        nearest = {
            f"{name}_{side}": expr(f"{function}({name}_mark) IGNORE NULLS").over(window)
            for name in values
            for side, function in (("before", "lag"), ("after", "lead"))
        }
        temp_cols = {f"{name}_mark": value for name, value in values.items()}
        return df.withColumns(temp_cols).withColumns(nearest).drop(*temp_cols)


class LargeGroups(Groups):
    """Block-based implementation for groups of any size."""

    def numbered(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        output_col: str,
        ties: bool,
    ) -> DataFrame:
        columns = df.columns
        sort_keys = [*self.keys, *order_by]
        if ties:
            # A tiebreaker ID lets equal rows span blocks. Materialize it first, since it could change on a task retry.
            df = materialize(df.withColumn("copy_id", monotonically_increasing_id()))
            sort_keys.append("copy_id")
        blocks = materialize(
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(
                *columns,
                spark_partition_id().alias("block"),
                monotonically_increasing_id().alias("at"),
            )
        )
        cumulative_count = F.sum("n").over(
            Window.partitionBy(*self.keys).orderBy("block")
        )
        offsets = (
            blocks.groupBy(*self.keys, "block")
            .agg(count("*").alias("n"), F.max("at").alias("last_at"))
            .select(
                *self.keys,
                "block",
                (cumulative_count - F.col("last_at")).alias("shift"),
            )
        )
        row_number = F.col("at") + F.col("shift")
        return join_summary(blocks, offsets, [*self.keys, "block"]).select(
            *columns, row_number.alias(output_col)
        )

    def sized(self, df: DataFrame, output_col: str) -> DataFrame:
        return join_summary(
            df, df.groupBy(*self.keys).agg(count("*").alias(output_col)), self.keys
        )

    def with_neighbours(
        self, df: DataFrame, position_col: str, values: Mapping[str, Column]
    ) -> DataFrame:
        rows_per_block = max_group_rows(df.sparkSession)
        block_keys = [*self.keys, "block"]
        df = df.withColumn("block", floor(F.col(position_col) / rows_per_block))

        # Use (position, value) structs so that min and max return the first and last non-null value in any range.
        positioned_values = {
            name: when(value.isNotNull(), struct(position_col, value.alias("mark")))
            for name, value in values.items()
        }
        summaries = df.groupBy(*block_keys).agg(
            *(
                F.min(value).alias(f"{name}_first")
                for name, value in positioned_values.items()
            ),
            *(
                F.max(value).alias(f"{name}_last")
                for name, value in positioned_values.items()
            ),
        )
        cross_block = self._marks_outside_blocks(
            materialize(summaries), list(values), rows_per_block
        )

        within_block = SmallGroups(block_keys).with_neighbours(
            repartition_across_cores(df, block_keys), position_col, values
        )
        neighbour_cols = [
            f"{name}_{side}" for name in values for side in ("before", "after")
        ]
        return (
            within_block.join(cross_block, block_keys)
            .withColumns({col: coalesce(col, f"outer_{col}") for col in neighbour_cols})
            .select(within_block.drop("block").columns)
        )

    def _marks_outside_blocks(
        self, summaries: DataFrame, names: list[str], blocks_per_span: int
    ) -> DataFrame:
        """Find the nearest non-null values outside each block. Blocks are grouped into spans to limit window size."""
        span_keys = [*self.keys, "span"]
        blocks = summaries.withColumn("span", floor(F.col("block") / blocks_per_span))
        spans = blocks.groupBy(*span_keys).agg(
            *(F.min(f"{name}_first").alias(f"{name}_first") for name in names),
            *(F.max(f"{name}_last").alias(f"{name}_last") for name in names),
        )
        within_span = _adjacent_boundary_values(span_keys, "block", names)
        cross_span = _adjacent_boundary_values(self.keys, "span", names)
        spans = spans.select(
            *span_keys,
            *(value.alias(f"far_{col}") for col, value in cross_span.items()),
        )
        nearest = (
            coalesce(col, f"far_{col}")["mark"].alias(f"outer_{col}")
            for col in within_span
        )
        return (
            blocks.withColumns(within_span)
            .join(spans, span_keys)
            .select(*self.keys, "block", *nearest)
        )


def _adjacent_boundary_values(
    keys: Sequence[str], position_col: str, names: list[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(position_col)
    return {
        f"{name}_{side}": expr(f"{function}({name}_{boundary}) IGNORE NULLS").over(
            window
        )
        for name in names
        for side, function, boundary in (
            ("before", "lag", "last"),
            ("after", "lead", "first"),
        )
    }
