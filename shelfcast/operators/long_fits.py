"""Fitting series that are too long for one task, with the same models as a result.

Every training row counts and no other row does. What reaches Python depends on the estimator:

* least squares gets sums and cross-products, and a seasonal model one summary for each day;
* a forest gets each different row once with its number of copies, and several tasks share its trees;
* any other estimator is a black box, and gets the training rows themselves.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    unix_date,
    var_pop,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.columns import DATE, VALIDATION_WINDOW_COLS
from shelfcast.models.base import Estimator, Inputs
from shelfcast.models.catalog import ModelCatalog
from shelfcast.models.forest import WeightedRows, RandomForest
from shelfcast.models.linear import LeastSquares
from shelfcast.models.runner import (
    NO_TRAINING_ROWS,
    NO_VALIDATION_ROWS,
    UNKNOWN_MODEL,
    try_fit,
)
from shelfcast.models.seasonal import DailyLabelStats, SeasonalTrendEstimator
from shelfcast.operators.regression import fit_from_moments, compute_training_moments
from shelfcast.operators.splits import is_training_row, is_validation_row
from shelfcast.session import materialize, repartition_across_cores
from shelfcast.sources.schemas import MODEL_PARAMETERS

FOREST_PARTS = 10
_FIT_RESULT_SCHEMA = (
    f"outcome string, reason string, {MODEL_PARAMETERS}, payload binary"
)

Columns = dict[str, np.ndarray]


def fit_long_series(
    rows: DataFrame,
    tasks: DataFrame,
    keys: list[str],
    catalog: ModelCatalog,
    needs_validation: bool,
) -> DataFrame:
    """Each task with its sizes, dates, ``outcome``, ``reason`` and model. The arguments are as in ``fit_tasks``."""
    days = materialize(
        rows.groupBy(*keys, DATE).agg(
            count("*").alias("n_rows"),
            avg("y").alias("mean"),
            (var_pop("y") * count("*")).alias("scatter"),
            F.min("y").alias("lowest"),
            F.max("y").alias("highest"),
        )
    )
    tasks = materialize(_with_sizes(tasks, days, keys, needs_validation))
    # Tasks that differ only in the end of their window share one fit.
    fits = materialize(
        tasks.where(isnull("obstacle"))
        .select(*keys, "val_start", "estimator")
        .distinct()
    )
    in_use = fits.agg(collect_set("estimator")).first()[0]

    parts = []
    for kind, fit, basis in (
        (LeastSquares, _fit_linear_models, rows),
        (SeasonalTrendEstimator, _fit_seasonal_models, days),
        (RandomForest, _fit_forests, rows),
        (object, _fit_on_rows, rows),
    ):
        numbers = [
            number
            for number in in_use
            if isinstance(catalog.estimators[number - 1], kind)
        ]
        in_use = [number for number in in_use if number not in numbers]
        if numbers or (kind is object and not parts):
            parts.append(
                fit(basis, fits.where(col("estimator").isin(numbers)), keys, catalog)
            )
    fitted = tasks.join(reduce(DataFrame.union, parts), fits.columns, "left")
    model = [name for name in fitted.columns if name not in (*tasks.columns, "outcome")]
    results = {name: when(isnull("obstacle"), col(name)) for name in model}
    return materialize(
        fitted.withColumns(results | {"outcome": coalesce("obstacle", "outcome")}).drop(
            "obstacle"
        )
    )


def _with_sizes(
    tasks: DataFrame, days: DataFrame, keys: list[str], needs_validation: bool
) -> DataFrame:
    """Add each task's sizes and dates, and as ``obstacle`` the outcome of one that cannot be fitted."""

    def period(size: str, name: str, within: Column) -> list[Column]:
        return [
            F.sum(when(within, col("n_rows")).otherwise(0)).alias(size),
            F.min(when(within, col(DATE))).alias(f"{name}_start_dt"),
            F.max(when(within, col(DATE))).alias(f"{name}_end_dt"),
        ]

    fold = [*keys, *VALIDATION_WINDOW_COLS]
    folds = tasks.select(fold).distinct().join(days, keys, "left").groupBy(fold)
    sizes = folds.agg(
        *period("n_train", "train", is_training_row()),
        *period("n_val", "test", is_validation_row()),
    )
    obstacle = (
        when(isnull("estimator"), UNKNOWN_MODEL)
        .when(col("n_train") == 0, NO_TRAINING_ROWS)
        .when((col("n_val") == 0) & lit(needs_validation), NO_VALIDATION_ROWS)
    )
    return tasks.join(sizes, fold).withColumn("obstacle", obstacle)


def _fit_linear_models(
    rows: DataFrame, fits: DataFrame, keys: list[str], catalog: ModelCatalog
) -> DataFrame:
    def fit(estimator: LeastSquares, moments: Columns) -> dict[str, object]:
        return fit_from_moments(
            estimator, moments["origin"][0], moments["sums"][0], catalog.features
        ).stored()

    moments = fits.join(
        compute_training_moments(rows, fits, keys, catalog.features),
        [*keys, "val_start"],
    )
    return _fit_groups(
        moments.select(*fits.columns, "moments.*"), fits.columns, catalog, fit
    )


def _fit_seasonal_models(
    days: DataFrame, fits: DataFrame, keys: list[str], catalog: ModelCatalog
) -> DataFrame:
    def fit(estimator: SeasonalTrendEstimator, summaries: Columns) -> dict[str, object]:
        order = np.argsort(summaries["epoch_day"])
        return estimator.fit_days(
            DailyLabelStats(
                *(summaries[name][order] for name in DailyLabelStats._fields)
            )
        ).stored()

    return _fit_groups(
        _select_training_rows(days, fits, keys), fits.columns, catalog, fit
    )


def _fit_forests(
    rows: DataFrame, fits: DataFrame, keys: list[str], catalog: ModelCatalog
) -> DataFrame:
    def grow(forest: RandomForest, rows: Columns) -> dict[str, object]:
        counted = WeightedRows.of(
            Inputs(rows["epoch_day"], rows), forest.features, rows["y"], rows["copies"]
        )
        return {
            "payload": cloudpickle.dumps(
                forest.grow_part(counted, rows["part"], FOREST_PARTS)
            )
        }

    def assemble(forest: RandomForest, parts: Columns) -> dict[str, object]:
        if reason := next(filter(None, parts["reason"]), None):
            raise RuntimeError(reason)
        batches = (cloudpickle.loads(payload) for payload in parts["payload"])
        return forest.assemble(
            {number: levels for own in batches for number, levels in own.items()}
        ).stored()

    different = materialize(
        rows.groupBy(*keys, DATE, *catalog.features, "y").agg(
            count("*").alias("copies")
        )
    )
    parts = fits.withColumn("part", explode(lit(list(range(FOREST_PARTS)))))
    grown = _fit_groups(
        _select_training_rows(different, parts, keys), parts.columns, catalog, grow
    )
    return _fit_groups(
        grown.select(*fits.columns, "reason", "payload"),
        fits.columns,
        catalog,
        assemble,
    )


def _fit_on_rows(
    rows: DataFrame, fits: DataFrame, keys: list[str], catalog: ModelCatalog
) -> DataFrame:
    def fit(estimator: Estimator, rows: Columns) -> dict[str, object]:
        order = np.lexsort([rows["row_no"], rows["epoch_day"]])
        inputs = Inputs(
            rows["epoch_day"], {name: rows[name] for name in estimator.features}
        )
        return estimator.fit(inputs[order], rows["y"][order]).stored()

    return _fit_groups(
        _select_training_rows(rows, fits, keys), fits.columns, catalog, fit
    )


def _select_training_rows(
    rows: DataFrame, fits: DataFrame, keys: list[str]
) -> DataFrame:
    return (
        rows.join(fits, keys)
        .where(is_training_row())
        .withColumn("epoch_day", unix_date(DATE))
        .drop(DATE)
    )


def _fit_groups(
    rows: DataFrame,
    by: list[str],
    catalog: ModelCatalog,
    fit: Callable[[Estimator, Columns], dict[str, object]],
) -> DataFrame:
    """Call ``fit`` with each group's estimator, and with its other columns as arrays beside the values of ``by``."""
    schema = StructType(
        [*rows.select(by).schema, *StructType.fromDDL(_FIT_RESULT_SCHEMA)]
    )
    result = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        [key], others = group.select(by).slice(0, 1).to_pylist(), group.drop_columns(by)
        columns = key | {name: others[name].to_numpy() for name in others.column_names}
        fitted = try_fit(lambda: fit(catalog.estimators[key["estimator"] - 1], columns))
        return pa.Table.from_pylist([key | fitted], result)

    return (
        repartition_across_cores(rows, by, tasks_per_core=2)
        .groupBy(by)
        .applyInArrow(fit_group, schema)
    )
