"""Data quality checks for the panel and its daily source tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from shelfcast.columns import (
    DATE,
    LABEL,
    MEASURE_COLS,
    PANEL_COLS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    STORE_KEYS,
)
from shelfcast.functions.dates import day_bit, day_block, month_start
from shelfcast.functions.numbers import finite_or_null, is_finite, is_zero_sales
from shelfcast.operators.ordering import Groups
from shelfcast.operators.panel import fill_within_series
from shelfcast.operators.series import SeriesFrame
from shelfcast.session import materialize

_BLOCK_KEYS = [*SERIES_KEYS, "block"]


def compare_measures(panel: DataFrame) -> DataFrame:
    """Summarize the differences between adjusted and raw sales for each series and month."""
    abs_diff = F.abs(col("sellout") - col("sellout_raw"))
    return panel.groupBy(*SERIES_KEYS, month_start(DATE)).agg(
        count("*").alias("n_rows"),
        count(abs_diff).alias("n_compared"),
        *(
            F.sum(when(abs_diff.isNotNull(), col(name))).alias(f"total_{name}")
            for name in MEASURE_COLS
        ),
        avg(abs_diff).alias("mean_abs_diff"),
        F.max(abs_diff).alias("max_abs_diff"),
    )


def find_zero_sales_rows(panel: SeriesFrame) -> DataFrame:
    """Return the zero-sales rows, each with the length of its streak of consecutive zero-sales rows."""

    def find_streaks(df: DataFrame, groups: Groups) -> DataFrame:
        zero_sales = df.filter(is_zero_sales(LABEL)).select(
            *SERIES_KEYS, "row_no", DATE, "sellout"
        )
        # Gaps and islands: the difference between the two row numbers is constant within a streak.
        zero_sales = groups.numbered(zero_sales, ["row_no"], "zero_no", ties=False)
        zero_sales = zero_sales.withColumn("spell", col("row_no") - col("zero_no"))
        return (
            groups.split_by("spell")
            .sized(zero_sales, "spell_rows")
            .drop("zero_no", "spell")
        )

    return panel.map_ordered(find_streaks).rows


def find_label_gaps(observed: SeriesFrame) -> DataFrame:
    """Return one row per gap of consecutive null labels, with the label values before and after it."""
    anchors = {
        "label": when(
            col(LABEL).isNotNull(), struct("row_no", col(LABEL).alias("value"))
        )
    }
    neighbours = observed.map_ordered(
        lambda df, groups: groups.with_neighbours(df, "row_no", anchors)
    ).rows
    gaps = (
        neighbours.filter(col(LABEL).isNull())
        .groupBy(*SERIES_KEYS, col("label_before.row_no").alias("follows_row_no"))
        .agg(
            F.min("row_no").alias("first_row_no"),
            count("*").alias("n_rows"),
            F.min(DATE).alias("first_dt"),
            F.max(DATE).alias("last_dt"),
            F.max("label_before.value").alias("value_before"),
            F.max("label_after.value").alias("value_after"),
        )
    )
    has_prev = col("value_before").isNotNull()
    has_next = col("value_after").isNotNull()
    kind = (
        when(has_prev & has_next, "inner")
        .when(has_next, "leading")
        .when(has_prev, "trailing")
        .otherwise("whole")
    )
    return gaps.drop("follows_row_no").withColumn("gap_kind", kind)


def find_incomplete_rows(panel: DataFrame) -> DataFrame:
    """Return rows with nulls in any panel column, listing those columns in ``missing_columns``."""
    missing_cols = concat_ws(",", *(when(isnull(name), name) for name in PANEL_COLS))
    return panel.withColumn("missing_columns", missing_cols).filter(
        col("missing_columns") != ""
    )


def count_missing_values(observed: SeriesFrame) -> DataFrame:
    """Count the nulls in each panel column before and after interpolation, in a single pass."""
    observed_names = {name: f"{name}_observed" for name in MEASURE_COLS}
    observed_cols = {
        observed_name: col(name) for name, observed_name in observed_names.items()
    }
    filled = fill_within_series(
        observed.map(lambda df: df.withColumns(observed_cols))
    ).rows
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(observed_names.get(name, name))).alias("n_missing_before"),
            count_if(isnull(name)).alias("n_missing_after"),
        )
        for name in PANEL_COLS
    ]
    return filled.agg(array(*counts).alias("counts")).select(inline("counts"))


def grain(keys: Sequence[str]) -> Column:
    """Return the aggregation level of a rollup row, based on its most granular non-null key."""
    grain_by_key = {"sku": "series", "store_id": "store", "customer_id": "customer"}
    finest_first = (
        when(col(key).isNotNull(), grain_by_key[key]) for key in reversed(keys)
    )
    return coalesce(*finest_first, lit("all")).alias("grain")


def profile(panel: DataFrame) -> DataFrame:
    """Compute row, series and day counts and the date range per series, store and customer, and overall."""
    blocks = panel.groupBy(*SERIES_KEYS, day_block(DATE).alias("block")).agg(
        count("*").alias("n_rows"),
        count(LABEL).alias("n_labelled"),
        bit_or(day_bit(DATE)).alias("days"),
        F.min(DATE).alias("first_dt"),
        F.max(DATE).alias("last_dt"),
    )
    # Count each series only in its first block so the distinct count becomes a sum.
    is_first_block = (
        row_number().over(Window.partitionBy(SERIES_KEYS).orderBy("block")) == 1
    )
    blocks = blocks.withColumn("n_series", is_first_block.cast("long"))

    def sum_or_zero(column: Column | str) -> Column:
        return coalesce(F.sum(column), lit(0))

    sums = [
        sum_or_zero(name).alias(name) for name in ("n_rows", "n_series", "n_labelled")
    ]
    date_range = [
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
    ]
    levels = [[*SERIES_KEYS[:depth], "block"] for depth in range(len(SERIES_KEYS) + 1)]
    rollup = blocks.groupingSets(levels, *SERIES_KEYS, "block").agg(
        *sums, *date_range, bit_or("days").alias("days")
    )
    # Append an all-null row so an empty panel still produces a grand total.
    rollup = rollup.unionByName(
        panel.sparkSession.range(1).select(), allowMissingColumns=True
    )
    return (
        rollup.groupBy(SERIES_KEYS)
        .agg(*sums, *date_range, sum_or_zero(bit_count("days")).alias("n_days"))
        .select(
            grain(SERIES_KEYS),
            *SERIES_KEYS,
            "n_rows",
            "n_series",
            "n_days",
            "n_labelled",
            "first_dt",
            "last_dt",
        )
    )


def compute_calendar_coverage(calendar: DataFrame, sales: DataFrame) -> DataFrame:
    """Count calendar-only, sales-only and matched dates per series, and sum the sales dropped from the panel."""
    calendar = _with_day_bits(calendar)
    sales = _with_day_bits(sales)
    bits = calendar.select(
        *_BLOCK_KEYS, col("bit").alias("planned"), lit(0).alias("sold")
    )
    bits = bits.union(sales.select(*_BLOCK_KEYS, lit(0), "bit"))
    bitmaps = materialize(
        bits.groupBy(_BLOCK_KEYS).agg(
            *(bit_or(name).alias(name) for name in ("planned", "sold"))
        )
    )
    day_counts = bitmaps.groupBy(SERIES_KEYS).agg(
        expr("sum(bit_count(planned & sold))").alias("n_both"),
        expr("sum(bit_count(planned & ~sold))").alias("n_calendar_only"),
        expr("sum(bit_count(sold & ~planned))").alias("n_sales_only"),
    )
    unmatched = _filter_by_day_bitmap(
        sales,
        bitmaps.select(*_BLOCK_KEYS, expr("sold & ~planned").alias("days")).filter(
            "days != 0"
        ),
    )
    unmatched_totals = unmatched.groupBy(SERIES_KEYS).agg(
        F.sum(finite_or_null(LABEL)).alias("lost_sellout_raw")
    )
    return day_counts.join(unmatched_totals, SERIES_KEYS, "left").fillna(
        0.0, ["lost_sellout_raw"]
    )


def find_duplicate_days(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Find duplicate (series, date) keys and count their rows and distinct combinations of ``value_cols``.

    Duplicates are rare, so bitmaps identify candidate dates first and only those rows are grouped. XOR clears
    the bit of a date that occurs twice. If that does not account for a block's row count, all of its dates
    are candidates.
    """
    df = _with_day_bits(df)
    day_mask = bit_or("bit")
    even_mask = day_mask.bitwiseXOR(bit_xor("bit"))
    candidate_mask = when(
        count("*") == bit_count(day_mask) + bit_count(even_mask), even_mask
    ).otherwise(day_mask)
    candidates = materialize(
        df.groupBy(_BLOCK_KEYS).agg(candidate_mask.alias("days")).filter("days != 0")
    )

    double_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    }
    cleaned_cols = [
        finite_or_null(name).alias(name) if name in double_cols else name
        for name in value_cols
    ]
    variants = (
        _filter_by_day_bitmap(df, candidates)
        .groupBy(*SERIES_DAY_KEYS, *cleaned_cols)
        .count()
    )
    counts = variants.groupBy(SERIES_DAY_KEYS).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_variants")
    )
    return counts.filter(col("n_rows") > 1)


def _with_day_bits(df: DataFrame) -> DataFrame:
    return df.dropna(subset=SERIES_DAY_KEYS).withColumns(
        {"block": day_block(DATE), "bit": day_bit(DATE)}
    )


def _filter_by_day_bitmap(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Keep the rows whose day bit is set in their block's ``days`` bitmap."""
    return df.join(bitmaps, _BLOCK_KEYS).filter("bit & days != 0")


def estimate_sales_quantiles(sales: DataFrame, rank_error: float = 1e-4) -> DataFrame:
    """Compute approximate quantiles of raw daily sales per store, plus an overall row with null keys."""
    valid_sales = sales.dropna(subset=STORE_KEYS).filter(is_finite(LABEL))
    summary = valid_sales.groupingSets([STORE_KEYS, []], *STORE_KEYS).agg(
        count("*").alias("n_rows"),
        F.min(LABEL).alias("min_value"),
        F.max(LABEL).alias("max_value"),
        percentile_approx(LABEL, [0.5, 0.9, 0.99], round(1 / rank_error)).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: col("quantiles")[i] for i, name in enumerate(("p50", "p90", "p99"))
    }
    return summary.withColumns(quantile_cols).drop("quantiles")
