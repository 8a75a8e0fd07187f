"""Train/validation splits for a panel: date-based folds, random splits and last-N holdouts."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when, xxhash64

from shelfcast.columns import DATE, FEATURE_COLS, FOLD_KEYS, LABEL, SERIES_KEYS
from shelfcast.operators.ordering import Groups
from shelfcast.operators.series import SeriesFrame


def is_complete(features: Sequence[str] = FEATURE_COLS) -> Column:
    """Return whether a panel row's label and features are all non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in (*features, LABEL)))


def select_complete_rows(
    panel: SeriesFrame, features: Sequence[str] = FEATURE_COLS
) -> SeriesFrame:
    """Drop incomplete rows and select the row keys, date, features and label (as ``y``)."""
    columns = [*SERIES_KEYS, "row_no", DATE, *features, col(LABEL).alias("y")]
    return panel.map(lambda df: df.filter(is_complete(features)).select(columns))


def is_training_row() -> Column:
    """Return whether a row is dated before its fold's validation window."""
    return col(DATE) < col("val_start")


def is_validation_row() -> Column:
    """Return whether a row is within its fold's validation window (end exclusive)."""
    return (col(DATE) >= col("val_start")) & (col(DATE) < col("val_end"))


def assign_folds(df: DataFrame, folds: DataFrame) -> DataFrame:
    """Join rows to their folds and mark them 'train' or 'val'. Training uses an expanding window, so folds overlap."""
    split = when(is_training_row(), "train").when(is_validation_row(), "val")
    return (
        df.join(folds, SERIES_KEYS)
        .withColumn("split", split)
        .filter(col("split").isNotNull())
    )


def compute_fold_bounds(panel: DataFrame, folds: DataFrame) -> DataFrame:
    """Compute each fold's observed date ranges, split sizes and number of rows dropped for missing values."""
    is_train = is_complete() & is_training_row()
    is_val = is_complete() & is_validation_row()
    return _summarize_folds(
        panel,
        folds,
        count_if(is_train).alias("n_train"),
        count_if(is_val).alias("n_val"),
        count_if(~is_complete()).alias("n_dropped"),
        F.min(when(is_train, col(DATE))).alias("train_start_dt"),
        F.max(when(is_train, col(DATE))).alias("train_end_dt"),
        F.min(when(is_val, col(DATE))).alias("test_start_dt"),
        F.max(when(is_val, col(DATE))).alias("test_end_dt"),
    )


def audit_fill_leakage(observed_panel: SeriesFrame, folds: DataFrame) -> DataFrame:
    """Count each fold's imputed labels, and the training labels imputed from data on or after ``val_start``.

    Gaps are filled before the panel is split, so a gap that spans ``val_start`` leaks future sales into training.
    """
    is_observed = col(LABEL).isNotNull()
    observed_dates = {"seen": when(is_observed, col(DATE))}
    neighbours_df = observed_panel.map_ordered(
        lambda df, groups: groups.with_neighbours(df, "row_no", observed_dates)
    ).rows
    is_filled = ~is_observed & col("seen_before").isNotNull()
    uses_future_data = col("seen_after") >= col("val_start")
    return _summarize_folds(
        neighbours_df,
        folds,
        count_if(is_filled & is_training_row()).alias("n_train_filled"),
        count_if(is_filled & is_training_row() & uses_future_data).alias("n_leaked"),
        count_if(is_filled & is_validation_row()).alias("n_val_filled"),
        count_if(is_observed & is_validation_row()).alias("n_val_observed"),
    )


def _summarize_folds(df: DataFrame, folds: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per fold. Empty folds are added afterwards with zero counts, as Spark cannot split a skewed outer join."""
    return folds.join(
        assign_folds(df, folds).groupBy(FOLD_KEYS).agg(*aggregates), FOLD_KEYS, "left"
    ).fillna(0)


def random_split(
    panel: SeriesFrame, seed: int, val_fraction: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Mark ``val_fraction`` of each series' rows, rounded up, as 'val' and the others as 'train'.

    Rows are sampled by hashing the seed and row key, so the split is independent of partitioning and other series.
    """

    def assign_split(df: DataFrame, groups: Groups) -> DataFrame:
        hashed = df.withColumn("draw", xxhash64(lit(seed), *SERIES_KEYS, "row_no"))
        ranked = groups.sized(
            groups.numbered(hashed, ["draw", "row_no"], "draw_no", ties=False), "n_rows"
        )
        is_val = (col("draw_no") - 1) * val_fraction.denominator < col(
            "n_rows"
        ) * val_fraction.numerator
        return ranked.select(
            *df.columns, when(is_val, "val").otherwise("train").alias("split")
        )

    return panel.map_ordered(assign_split).rows


def hold_out_last(panel: SeriesFrame, n_test: int) -> DataFrame:
    """Mark each series' last ``n_test`` rows as 'test' and the others as 'train'."""

    def assign_split(df: DataFrame, groups: Groups) -> DataFrame:
        split = when(col("row_no") > col("n_rows") - n_test, "test").otherwise("train")
        return groups.sized(df, "n_rows").select(*df.columns, split.alias("split"))

    return panel.map_ordered(assign_split).rows


def univariate(panel: DataFrame) -> DataFrame:
    """Select the row keys, date (as ``ds``) and label (as ``y``) for a univariate model."""
    return panel.select(
        *SERIES_KEYS, "row_no", col(DATE).alias("ds"), col(LABEL).alias("y")
    )
