"""Distributed least squares regression for groups of any size.

Sums and cross-products are sufficient statistics for a linear fit. Spark partially aggregates them before the
shuffle, so only one small matrix per fit is sent to Python.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    min_by,
    pandas_udf,
    struct,
)

from shelfcast.columns import DATE, FEATURE_COLS, SERIES_KEYS, VALIDATION_WINDOW_COLS
from shelfcast.functions import errors
from shelfcast.functions.numbers import snap_to_zero
from shelfcast.models.linear import LeastSquares, LinearModel
from shelfcast.operators.splits import is_training_row, is_validation_row
from shelfcast.session import materialize


def compute_training_moments(
    df: DataFrame, folds: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute ``n_train`` and ``moments`` for each group and ``val_start`` from the rows before that date.

    Training uses an expanding window, so each row is aggregated once, into its interval between consecutive
    start dates. Cumulative sums over the intervals then give the totals for each training period.
    """
    keys, columns = list(keys), [*features, "y"]
    period_keys = [*keys, "val_start"]
    window = Window.partitionBy(keys).orderBy("val_start")
    # Shift each column by its value on the group's first date, which is in every training period. This avoids
    # precision loss from large means and makes the cross-products of a constant column exactly zero.
    origins = df.groupBy(keys).agg(
        *(min_by(name, DATE).cast("double").alias(f"{name}_0") for name in columns)
    )
    val_starts = folds.select(period_keys).distinct()
    intervals = materialize(
        val_starts.withColumn("since", lag("val_start").over(window)).join(
            origins, keys
        )
    )

    shifted_exprs = ["1D", *(f"(`{name}` - `{name}_0`)" for name in columns)]
    cross_products = [
        f"sum({a} * {b})" for a, b in combinations_with_replacement(shifted_exprs, 2)
    ]
    interval_sums = (
        df.join(intervals, keys)
        .where(is_training_row() & (isnull("since") | (col(DATE) >= col("since"))))
        .groupBy(period_keys)
        .agg(expr(f"array({', '.join(cross_products)})").alias("sums"))
    )
    cumulative_sums = array(
        *(expr(f"sum(sums[{i}])").over(window) for i in range(len(cross_products)))
    )
    moments = struct(
        array(*(f"{name}_0" for name in columns)).alias("origin"),
        cumulative_sums.alias("sums"),
    )
    periods = intervals.join(interval_sums, period_keys, "left").select(
        *period_keys, moments.alias("moments")
    )
    return periods.withColumn("n_train", col("moments.sums")[0].cast("long")).where(
        col("n_train") > 0
    )


def fit_from_moments(
    estimator: LeastSquares, origin: np.ndarray, sums: np.ndarray, features: list[str]
) -> LinearModel:
    """Fit ``estimator`` from the moments of ``features``, which must include all features the estimator uses."""
    gram = np.zeros((len(origin) + 1,) * 2)
    upper_indices = np.triu_indices(len(origin) + 1)
    gram[upper_indices] = gram.T[upper_indices] = sums
    n_rows, totals = gram[0, 0], gram[0, 1:]
    means = origin + totals / n_rows
    scatter = gram[1:, 1:] - np.outer(totals, totals) / n_rows
    col_indices = [*map(features.index, estimator.features), len(features)]
    return estimator.fit_moments(
        means[col_indices], scatter[np.ix_(col_indices, col_indices)]
    )


def solve_least_squares(moments: Column, features: Sequence[str]) -> Column:
    """Solve for ``intercept`` and ``coefficients`` using all ``features``. Both are null if a sum overflowed."""

    def solve_one(origin: np.ndarray, sums: np.ndarray) -> dict[str, object]:
        if not np.isfinite(sums).all():
            return {"intercept": None, "coefficients": None}
        return fit_from_moments(
            LeastSquares(features), origin, sums, list(features)
        ).stored()

    @pandas_udf("intercept double, coefficients array<double>")
    def solve_batch(origins: pd.Series, sums: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(solve_one, origins, sums), columns=["intercept", "coefficients"]
        )

    return solve_batch(moments["origin"], moments["sums"])


def run_pooled_backtest(
    df: DataFrame, folds: DataFrame, features: Sequence[str] = FEATURE_COLS
) -> DataFrame:
    """Fit and evaluate one linear model per row of ``folds``, pooling all series that match its keys.

    ``folds`` contains a validation window and a subset of the series keys, such as only the SKU.
    """
    fold_cols = folds.columns
    pool_keys = folds.drop(*VALIDATION_WINDOW_COLS).columns
    df = materialize(df)
    model = solve_least_squares(col("moments"), features)
    models = (
        compute_training_moments(df, folds, pool_keys, features)
        .withColumn("model", model)
        .drop("moments")
    )
    terms = (
        col("model.coefficients")[i] * col(name) for i, name in enumerate(features)
    )
    scores = (
        df.join(materialize(folds.join(models, [*pool_keys, "val_start"])), pool_keys)
        .where(is_validation_row())
        .withColumn("yhat", sum(terms, col("model.intercept")))
        .groupBy(*fold_cols, "n_train")
        .agg(count("*").alias("n_val"), snap_to_zero(errors.mse()).alias("mse"))
    )
    series_counts = (
        df.groupBy(SERIES_KEYS)
        .agg(F.min(DATE).alias("first_dt"))
        .join(folds, pool_keys)
        .groupBy(fold_cols)
        .agg(count_if(col("first_dt") < col("val_end")).alias("n_series"))
    )
    return series_counts.join(scores, fold_cols)
