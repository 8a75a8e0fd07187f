"""Fit one model per task, across all series in parallel.

Each series' rows are collected into one array, which is joined to small batches of its tasks. Rows are not duplicated
per validation window and model type, because a fold is just a slice of the date-ordered history.

For oversized series, ``long_fits`` produces the same models, and validation rows are scored afterwards in chunks.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.columns import DATE, OBSERVED_DATE_COLS, VALIDATION_WINDOW_COLS
from shelfcast.functions import errors
from shelfcast.functions.numbers import snap_to_zero
from shelfcast.models.catalog import ModelCatalog
from shelfcast.models.runner import (
    FIT_FAILED,
    NOT_FINITE,
    OK,
    TASKS_PER_BATCH,
    TaskRunner,
)
from shelfcast.operators.dispatch import with_estimator
from shelfcast.operators.long_fits import fit_long_series
from shelfcast.operators.ordering import join_summary
from shelfcast.operators.scoring import score
from shelfcast.operators.series import SeriesFrame
from shelfcast.operators.splits import is_validation_row
from shelfcast.session import (
    repartition_if_needed,
    materialize,
    repartition_across_cores,
)
from shelfcast.sources.schemas import MODEL_PARAMETERS, TREES

_SUMMARY_COLS = ["outcome", "reason", "n_train", "n_val", *OBSERVED_DATE_COLS]
_PER_ROW_COLS = ["row_no", "epoch_day", "y", "yhat"]
_RESULT_SCHEMA = f"""
    outcome string, reason string, n_train bigint, n_val bigint,
    train_start_dt date, train_end_dt date, test_start_dt date, test_end_dt date,
    {MODEL_PARAMETERS}, payload binary,
    row_no array<bigint>, epoch_day array<int>, y array<double>, yhat array<double>"""


def fit_tasks(
    series: SeriesFrame,
    tasks: DataFrame,
    catalog: ModelCatalog,
    keep_models: bool = False,
    needs_validation: bool = True,
) -> "Fits":
    """Fit each task on its series' rows before ``val_start`` and predict from ``val_start`` to ``val_end``.

    If a task cannot run or its estimator raises, this is recorded in its outcome and the other tasks continue.

    Args:
        series: Input data with the keys, ``row_no``, ``forecast_dt``, the estimators' features and the label ``y``.
        tasks: One row per combination of keys, ``val_start``, ``val_end`` and ``model_type``.
        keep_models: Keep the fitted models. Fits then run eagerly and are materialized to shared storage.
        needs_validation: Skip tasks that have no validation rows.
    """
    keys = list(series.keys)
    features = catalog.features
    resolved_tasks = series.alike(
        with_estimator(tasks, catalog)
        .withColumn("estimator", col("chosen.number"))
        .drop("chosen")
    )
    result_schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))
    runner = TaskRunner(
        catalog.estimators, features, keep_models, needs_validation, result_schema
    )
    regular_fits = _fit_by_series(series, resolved_tasks.regular, keys, runner)
    if keep_models:
        regular_fits = materialize(regular_fits)
    if (
        series.oversized is None
        or (oversized_tasks := materialize(resolved_tasks.oversized)).isEmpty()
    ):
        return Fits(catalog, tasks.columns, regular_fits)

    history = materialize(series.oversized.join(oversized_tasks, keys, "left_semi"))
    fitted = fit_long_series(history, oversized_tasks, keys, catalog, needs_validation)
    scored = materialize(
        _score_in_chunks(history, _extract_models(fitted, catalog), keys, features)
    )
    task_keys = [*keys, *VALIDATION_WINDOW_COLS, "model_type"]
    fitted = materialize(_mark_scoring_failures(fitted, scored, task_keys))
    scored = scored.drop("problem").withColumn("outcome", lit(OK))
    row_results = fitted.select(*tasks.columns, *_SUMMARY_COLS).join(
        scored, [*task_keys, "outcome"], "left"
    )
    return Fits(
        catalog,
        tasks.columns,
        regular_fits,
        _extract_models(fitted, catalog),
        row_results,
    )


@dataclass(frozen=True)
class Fits:
    """The result of ``fit_tasks``, exposed as four views that each include the original task columns."""

    catalog: ModelCatalog
    task_columns: list[str]
    regular: DataFrame
    oversized_models: DataFrame | None = None
    oversized_lines: DataFrame | None = None

    @property
    def runs(self) -> DataFrame:
        """One row per task, with its ``outcome``, failure ``reason``, row counts, date ranges and error metrics."""
        metrics = [
            snap_to_zero(errors.mse()).alias("mse"),
            snap_to_zero(errors.mape()).alias("mape"),
        ]
        return self._lines.groupBy(*self.task_columns, *_SUMMARY_COLS).agg(*metrics)

    @property
    def failures(self) -> DataFrame:
        """One row per task whose estimator raised or produced invalid predictions, with the ``reason``."""
        return self._lines.where(col("outcome") == FIT_FAILED).select(
            *self.task_columns, "reason"
        )

    @property
    def predictions(self) -> DataFrame:
        """One row per fitted task and validation row, with ``y`` and ``yhat``."""
        return self._lines.where(isnotnull(DATE)).select(
            *self.task_columns, "n_train", "row_no", DATE, "y", "yhat"
        )

    @property
    def models(self) -> DataFrame:
        """One row per fitted task, with the model store's columns. They are null unless models were kept."""
        models = _extract_models(self.regular, self.catalog)
        return (
            models
            if self.oversized_models is None
            else models.unionByName(self.oversized_models)
        )

    @cached_property
    def _lines(self) -> DataFrame:
        exploded = self.regular.select(
            *self.task_columns, *_SUMMARY_COLS, inline_outer(arrays_zip(*_PER_ROW_COLS))
        )
        exploded = exploded.withColumn(DATE, date_from_unix_date("epoch_day")).drop(
            "epoch_day"
        )
        return (
            exploded
            if self.oversized_lines is None
            else exploded.unionByName(self.oversized_lines)
        )


def _fit_by_series(
    series: SeriesFrame, tasks: DataFrame, keys: list[str], runner: TaskRunner
) -> DataFrame:
    """Fit the regular series. Their partition count limits how much data a Python worker receives at once."""
    tasks = repartition_if_needed(tasks, series.n_partitions, keys)
    row_struct = struct(
        "row_no", unix_date(DATE).alias("epoch_day"), "y", *runner.features
    )
    batch_counts = tasks.groupBy(keys).agg(
        ceil(count("*") / TASKS_PER_BATCH).alias("n_lots")
    )
    histories = series.by_series(
        series.regular.join(batch_counts, keys, "left_semi")
    ).groupBy(keys)
    batches = (
        tasks.join(batch_counts, keys)
        .groupBy(
            *keys,
            pmod(xxhash64(*VALIDATION_WINDOW_COLS, "model_type"), col("n_lots")).alias(
                "lot"
            ),
        )
        .agg(collect_list(struct(*tasks.columns)).alias("tasks"))
        .join(
            histories.agg(collect_list(row_struct).alias("rows")).hint("merge"),
            keys,
            "left",
        )
    )
    if any(estimator.is_costly for estimator in runner.estimators):
        batches = repartition_across_cores(
            batches, [*keys, "lot"], tasks_per_core=4, at_least=series.n_partitions
        )
    schema = StructType([*tasks.schema, *StructType.fromDDL(_RESULT_SCHEMA)])
    return batches.select("rows", "tasks").mapInArrow(runner.run, schema)


def _extract_models(fitted: DataFrame, catalog: ModelCatalog) -> DataFrame:
    metadata = {name: col("chosen")[name] for name in ("logged_type", "feature_cols")}
    models = with_estimator(fitted.where(col("outcome") == OK), catalog)
    return models.withColumns(metadata | {"trees": lit(None).cast(TREES)}).drop(
        "chosen", "estimator", *_PER_ROW_COLS
    )


def _mark_scoring_failures(
    fitted: DataFrame, scored: DataFrame, task_keys: list[str]
) -> DataFrame:
    failure_reason = coalesce(F.min("problem"), lit(NOT_FINITE)).alias("problem")
    joined = fitted.join(
        scored.where(isnull("yhat")).groupBy(task_keys).agg(failure_reason),
        task_keys,
        "left",
    )
    outcome = when(isnull("problem"), col("outcome")).otherwise(FIT_FAILED)
    return joined.withColumns(
        {"outcome": outcome, "reason": coalesce("reason", "problem")}
    ).drop("problem")


def _score_in_chunks(
    history: DataFrame, models: DataFrame, keys: list[str], features: list[str]
) -> DataFrame:
    task_keys = [*keys, *VALIDATION_WINDOW_COLS, "asked_type"]
    models = models.withColumns(
        {"asked_type": col("model_type"), "model_type": col("logged_type")}
    )
    val_df = join_summary(history, models.select(task_keys), keys).where(
        is_validation_row()
    )
    scored = score(
        SeriesFrame(val_df.limit(0), val_df),
        models,
        ["row_no", DATE, "y", "problem"],
        task_keys,
        features,
    )
    return scored.withColumnRenamed("asked_type", "model_type")
