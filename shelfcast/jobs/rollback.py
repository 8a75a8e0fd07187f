"""Roll back to an earlier model version when the current one is unusable or performs worse on recent sales."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    struct,
    when,
)

from shelfcast.columns import DATE, FEATURE_COLS, LABEL, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions import errors
from shelfcast.functions.dates import calendar_parts
from shelfcast.functions.numbers import NOISE_TOLERANCE
from shelfcast.jobs.promote import register_versions
from shelfcast.operators import panel as panels
from shelfcast.operators.joins import left_join
from shelfcast.operators.promotion import ROLLED_BACK
from shelfcast.operators.registry import get_current_versions, get_tagged_versions
from shelfcast.operators.scoring import score, with_stored_models
from shelfcast.operators.series import SeriesFrame
from shelfcast.session import materialize
from shelfcast.sources.warehouse import Source, Warehouse

KEPT = "kept"
NOT_COMPARED = "not_compared"
_VERSION_KEYS = [*SERIES_KEYS, "model_version"]


def roll_back(
    source: Source, model_store: DataFrame, since: datetime.date, warehouse: Warehouse
) -> DataFrame:
    """Score all versions registered in ``warehouse`` on sales from ``since`` onward and restore the best per series.

    A version is usable if its model is stored and produces at least one prediction. Usable versions are compared on
    the rows that all of them predict, and near ties go to the highest version. If the best version is not the current
    one, its run is appended as a new version, which wins the tie on a rerun. Returns one row per registered series.
    """
    registry = warehouse.writable("model_registry").read()
    versions = materialize(
        get_tagged_versions(registry).select(*_VERSION_KEYS, "run_id").distinct()
    )
    sales = _load_recent_sales(source, since, versions.select(SERIES_KEYS))
    sales = sales.map(lambda df: df.join(versions.select(_VERSION_KEYS), SERIES_KEYS))
    models = with_stored_models(versions, model_store)
    scored = score(
        sales,
        models,
        ["row_no", "y", "run_id"],
        _VERSION_KEYS,
        [*FEATURE_COLS, "today_price"],
    )

    decisions = materialize(
        _decide_rollbacks(materialize(scored.filter(isnotnull("yhat"))), versions)
    )
    register_versions(decisions, warehouse)
    return decisions


def _load_recent_sales(
    source: Source, since: datetime.date, series: DataFrame
) -> SeriesFrame:
    """Load observed sales with each day's promotion and price. Missing values are not imputed."""
    tables = "promo_calendar", "daily_sales", "daily_prices"
    calendar, sales, prices = (
        source.read(name).filter(col(DATE) >= since).dropna(subset=SERIES_KEYS)
        for name in tables
    )
    panel = panels.join_calendar_with_sales(
        panels.clean_calendar(calendar), panels.clean_sales(sales), series
    )

    def with_features(df: DataFrame) -> DataFrame:
        labeled = (
            df.filter(isnotnull(LABEL))
            .withColumnRenamed(LABEL, "y")
            .withColumns(calendar_parts(DATE))
        )
        return left_join(
            labeled, panels.get_lowest_daily_prices(prices), SERIES_DAY_KEYS
        )

    return panels.add_row_numbers(panel).map(with_features)


def _decide_rollbacks(predictions: DataFrame, versions: DataFrame) -> DataFrame:
    usable = materialize(
        predictions.groupBy(SERIES_KEYS).agg(
            count_distinct("model_version").alias("n_usable")
        )
    )
    current = get_current_versions(versions).select(
        *SERIES_KEYS, col("model_version").alias("current_version")
    )
    metrics = (
        predictions.withColumn(
            "n_predicting", count("*").over(Window.partitionBy(*SERIES_KEYS, "row_no"))
        )
        .groupBy(*_VERSION_KEYS, "run_id", col("n_predicting").alias("n_usable"))
        .agg(count("*").alias("n_rows"), errors.mse().alias("mse"))
        .join(usable, [*SERIES_KEYS, "n_usable"])
        .withColumn("lowest", F.min("mse").over(Window.partitionBy(SERIES_KEYS)))
    )
    candidate = when(
        col("mse") <= col("lowest") + NOISE_TOLERANCE,
        struct("model_version", "mse", "run_id"),
    )
    results = (
        metrics.join(current, SERIES_KEYS)
        .groupBy(SERIES_KEYS)
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.max(candidate).alias("best"),
            F.max(
                when(
                    col("model_version") == col("current_version"),
                    struct("mse", "run_id"),
                )
            ).alias("now"),
        )
    )
    # Treat two versions of the same run as tied, even if rounding makes their very large errors differ.
    keep_current = col("best.run_id") == col("now.run_id")
    series = (
        current.join(usable, SERIES_KEYS, "left")
        .join(results, SERIES_KEYS, "left")
        .fillna(0, ["n_usable", "n_rows"])
    )
    return series.select(
        *current.columns,
        "n_usable",
        "n_rows",
        when(keep_current, col("current_version"))
        .otherwise(col("best.model_version"))
        .alias("best_version"),
        col("now.mse").alias("current_mse"),
        col("best.mse").alias("best_mse"),
        when(isnull("best"), NOT_COMPARED)
        .when(keep_current, KEPT)
        .otherwise(ROLLED_BACK)
        .alias("status"),
        "best.run_id",
    )
