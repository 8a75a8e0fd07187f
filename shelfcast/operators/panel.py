"""Build the daily training panel from the promotion calendar, interpolated sales and calendar features."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from shelfcast.columns import (
    DATE,
    MEASURE_COLS,
    PANEL_COLS,
    PRICE_COLS,
    PROMOTION_COLS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.functions.dates import calendar_parts, day_bit, day_block
from shelfcast.functions.numbers import finite_or_null, finite_columns, is_finite
from shelfcast.operators import joins
from shelfcast.operators.ordering import Groups
from shelfcast.operators.scope import Scope
from shelfcast.operators.series import SeriesFrame, plan_partitioning, series_hash
from shelfcast.session import materialize, partitions_for

# Maps each measure to the flag column that records whether it was null before interpolation.
GAP_FLAGS = {name: f"{name}_was_missing" for name in MEASURE_COLS}


def build_panel(
    calendar: DataFrame, sales: DataFrame, scope: Scope, cutoff: datetime.date
) -> SeriesFrame:
    """Build the panel for dates before ``cutoff``, interpolating missing sales within each series."""
    return fill_within_series(build_observed_panel(calendar, sales, scope, cutoff))


def build_observed_panel(
    calendar: DataFrame, sales: DataFrame, scope: Scope, cutoff: datetime.date
) -> SeriesFrame:
    """Build the panel without interpolation, with ``row_no`` as the row number within each series.

    Sales are left-joined to the calendar: dates without sales get nulls, unmatched sales are dropped, and
    duplicate dates produce one row per matching pair. Ties are broken by value, so input order has no effect.
    """
    calendar = clean_calendar(_filter_history(calendar, scope, cutoff))
    sales = clean_sales(_filter_history(sales, scope, cutoff))
    numbered = add_row_numbers(
        join_calendar_with_sales(calendar, sales, scope.series_table(calendar))
    )
    return numbered.map(
        lambda df: df.withColumns(calendar_parts(DATE)).select(*PANEL_COLS, "row_no")
    )


def join_calendar_with_sales(
    calendar: DataFrame, sales: DataFrame, series: DataFrame | None = None
) -> SeriesFrame:
    """Left-join sales to the calendar on series and date, optionally filtering both sides to ``series``."""
    calendar_frame = SeriesFrame.divide(
        calendar,
        *plan_partitioning(_estimate_max_join_sizes(calendar, sales), load="n_sorted"),
    )
    sales_frame = calendar_frame.alike(sales)
    if series is not None:
        calendar_frame = calendar_frame.only(series)
        sales_frame = sales_frame.only(series)
    return joins.left_join_series(calendar_frame, sales_frame, SERIES_DAY_KEYS)


def get_panel_series(
    calendar: DataFrame, scope: Scope, cutoff: datetime.date
) -> DataFrame:
    """Return the panel's distinct series keys, using only the calendar's key columns."""
    return materialize(
        scope.apply(
            _filter_history(calendar, scope, cutoff).select(SERIES_KEYS).distinct()
        )
    )


def add_row_numbers(panel: SeriesFrame) -> SeriesFrame:
    """Add ``row_no`` within each series, ordering by date and breaking ties by promotion and sales values."""
    sort_cols = [
        DATE,
        *(asc_nulls_last(name) for name in (*PROMOTION_COLS, *MEASURE_COLS)),
    ]
    return panel.map_ordered(
        lambda df, groups: groups.numbered(df, sort_cols, "row_no", ties=True)
    )


def _filter_history(df: DataFrame, scope: Scope, cutoff: datetime.date) -> DataFrame:
    return scope.prune(df.filter(col("sku").isNotNull() & (col(DATE) < cutoff)))


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Select the key and promotion columns, replacing NaN and infinite discount rates with null."""
    return calendar.select(*SERIES_DAY_KEYS, *PROMOTION_COLS).withColumn(
        "discount_rate", finite_or_null("discount_rate")
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Select the key and measure columns, replacing NaN and infinite values with null."""
    return sales.select(
        *SERIES_DAY_KEYS, *(finite_or_null(name).alias(name) for name in MEASURE_COLS)
    )


def _estimate_max_join_sizes(calendar: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute an upper bound on the joined row count per series without running the join.

    Each calendar row produces one output row. Each duplicate sales row adds one more per calendar row on that
    date, and a date has at most one calendar row plus the number of calendar duplicates in its day block.
    ``n_sorted`` is the greater of this bound and the combined input row count.
    """
    bitmap_cols = [
        series_hash(),
        day_block(DATE).alias("block"),
        day_bit(DATE).alias("bit"),
    ]
    days = calendar.select(*bitmap_cols, lit(True).alias("in_calendar")).union(
        sales.select(*bitmap_cols, lit(False))
    )

    def count_duplicates(condition: Column) -> Column:
        return count_if(condition) - bit_count(
            bit_or(when(condition, col("bit")).otherwise(0))
        )

    in_calendar = col("in_calendar")
    upper_bound = count_if(in_calendar) + (
        count_duplicates(in_calendar) + 1.0
    ) * count_duplicates(~in_calendar)
    blocks = days.groupBy("series_hash", "block").agg(
        upper_bound.alias("n_rows"), count("*").alias("n_read")
    )
    n_sorted = greatest(F.sum("n_rows"), F.sum("n_read"))
    return blocks.groupBy("series_hash").agg(
        F.sum("n_rows").alias("n_rows"), n_sorted.alias("n_sorted")
    )


def fill_within_series(observed: SeriesFrame) -> SeriesFrame:
    """Interpolate missing values in both sales measures within each series."""
    return observed.map_ordered(lambda df, groups: interpolate(df, groups, "row_no"))


def flag_gaps(df: DataFrame) -> DataFrame:
    """Add the ``GAP_FLAGS`` columns. Call this before filling so the original nulls can be restored."""
    return df.withColumns({flag: isnull(name) for name, flag in GAP_FLAGS.items()})


def restore_gaps(df: DataFrame) -> DataFrame:
    """Reset flagged values to null and drop the ``GAP_FLAGS`` columns."""
    restored_cols = {
        name: when(~col(flag), col(name)) for name, flag in GAP_FLAGS.items()
    }
    return df.withColumns(restored_cols).drop(*GAP_FLAGS.values())


def interpolate(df: DataFrame, groups: Groups, position_col: str) -> DataFrame:
    """Linearly interpolate missing sales by row position rather than by date.

    Trailing nulls in each group are forward-filled. Leading nulls remain null.
    """
    neighbours = groups.with_neighbours(
        df, position_col, build_interpolation_anchors(position_col)
    )
    return neighbours.withColumns(
        {name: interpolate_measure(name, position_col) for name in MEASURE_COLS}
    ).select(df.columns)


def build_interpolation_anchors(position_col: str) -> dict[str, Column]:
    """Build a struct of position (``at``) and ``value`` for each measure, null where the measure is missing."""
    anchors = {
        name: struct(col(position_col).alias("at"), col(name).alias("value"))
        for name in MEASURE_COLS
    }
    return {
        name: when(col(name).isNotNull(), anchor) for name, anchor in anchors.items()
    }


def interpolate_measure(name: str, position_col: str) -> Column:
    """Return the measure with nulls interpolated between the ``NAME_before`` and ``NAME_after`` anchors."""
    before = col(f"{name}_before")
    after = col(f"{name}_after")
    # Divide last to keep integer results exact, so a zero crossing gives 0 rather than 1e-16.
    numerator = (after["value"] - before["value"]) * (col(position_col) - before["at"])
    return coalesce(
        name,
        before["value"] + numerator / (after["at"] - before["at"]),
        before["value"],
    )


def with_prices(panel: SeriesFrame, prices: DataFrame) -> DataFrame:
    """Left-join daily prices without deduplicating them. On a column name conflict, keep the panel's column."""
    prices = joins.suffix_conflicting_columns(
        prices.withColumns(finite_columns(PRICE_COLS)),
        panel.regular,
        SERIES_DAY_KEYS,
        "_dup",
    )
    prices = prices.dropna(subset=SERIES_DAY_KEYS)
    panel = panel.also_oversized(SeriesFrame.measure(prices))
    return joins.drop_suffixed(
        joins.left_join_series(panel, panel.alike(prices), SERIES_DAY_KEYS).rows, "_dup"
    )


def get_lowest_daily_prices(prices: DataFrame) -> DataFrame:
    """Return the lowest finite ``today_price`` for each series and date."""
    valid_prices = prices.dropna(subset=SERIES_DAY_KEYS).filter(
        is_finite("today_price")
    )
    return valid_prices.groupBy(SERIES_DAY_KEYS).agg(
        F.min("today_price").alias("today_price")
    )


def build_future_features(
    calendar: DataFrame, scope: Scope, cutoff: datetime.date
) -> DataFrame:
    """Build one feature row per series and calendar date on or after ``cutoff`` with complete promotion data."""
    future_calendar = clean_calendar(
        scope.apply(calendar.filter(col(DATE) >= cutoff))
    ).dropna()
    deduplicated = future_calendar.groupBy(SERIES_DAY_KEYS).agg(
        F.min(struct(*PROMOTION_COLS)).alias("promotion")
    )
    return deduplicated.select(*SERIES_DAY_KEYS, "promotion.*").withColumns(
        calendar_parts(DATE)
    )


def sort_by_date(panel: DataFrame) -> DataFrame:
    """Sort a materialized panel by date, then by series, so a high-volume date can span multiple partitions."""
    sort_cols = [DATE, *SERIES_KEYS, "row_no"]
    if n_partitions := partitions_for(panel.sparkSession, panel.count()):
        return panel.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    return panel.orderBy(*sort_cols)
