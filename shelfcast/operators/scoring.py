"""Batch inference with stored models.

A row-level join would copy an entire forest into every row. Instead, the rows of each series are collected into
blocks of bounded size, and each block is joined to its model once. Linear and seasonal models are evaluated as
native Spark expressions. Only the blocks for forests and custom models are sent to Python.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sin,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from shelfcast.columns import (
    DATE,
    FEATURE_COLS,
    FOREST,
    LINEAR,
    CUSTOM_LINEAR,
    SEASONAL,
    SERIES_KEYS,
)
from shelfcast.functions.numbers import finite_or_null
from shelfcast.models.base import Inputs, Model, unpack_blocks
from shelfcast.models.custom import FittedUserModel
from shelfcast.models.runner import EXECUTOR_ERRORS, NOT_FINITE, format_error
from shelfcast.models.trees import Trees
from shelfcast.operators.series import SeriesFrame
from shelfcast.session import (
    repartition_if_needed,
    materialize,
    max_group_rows,
    repartition_across_cores,
)


def with_stored_models(
    versions: DataFrame, model_store: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each version to its stored model on ``run_id``.

    Models are much larger in memory than on disk, so the merge hint prevents broadcasting the model store.
    """
    return versions.join(model_store.hint("merge"), "run_id", how)


def score(
    frame: SeriesFrame,
    models: DataFrame,
    keep_cols: Sequence[str],
    on: Sequence[str] = tuple(SERIES_KEYS),
    features: Sequence[str] = FEATURE_COLS,
) -> DataFrame:
    """Return the join keys, ``keep_cols`` and the prediction ``yhat`` for every row with a matching model.

    ``yhat`` is null if the model is invalid, a required feature is missing, or the prediction is not finite.
    Include ``problem`` in ``keep_cols`` to get the model's error message.

    Args:
        models: Models in the model store schema, with at most one row per value of the join keys ``on``.
        keep_cols: Additional columns to pass through from ``frame`` or ``models``.
        features: Feature columns available to the models. Those absent from ``frame`` are excluded.
    """
    features = [name for name in features if name in frame.regular.columns]
    on = list(on)
    row_cols = [name for name in keep_cols if name in frame.regular.columns]
    row_struct = struct(
        *dict.fromkeys([*row_cols, *features]), unix_date(DATE).alias("epoch_day")
    )
    terms = _build_formula_terms(features)
    models = models.withColumns(terms).hint("merge")
    regular = repartition_if_needed(frame.regular, frame.n_partitions, frame.keys)
    blocks = (
        regular.groupBy(on).agg(collect_list(row_struct).alias("row")).join(models, on)
    )
    if frame.oversized is not None:
        salted_keys = [*on, "part"]
        salt = floor(
            monotonically_increasing_id() / max_group_rows(models.sparkSession)
        )
        # Materialize the salted rows first, because a retried task could generate different IDs.
        salted = materialize(frame.oversized.withColumn("part", salt))
        salted_models = salted.select(salted_keys).distinct().join(models, on)
        salted_blocks = (
            repartition_across_cores(salted, salted_keys)
            .groupBy(salted_keys)
            .agg(collect_list(row_struct).alias("row"))
        )
        blocks = blocks.unionByName(
            salted_blocks.join(
                repartition_across_cores(salted_models, salted_keys).hint("merge"),
                salted_keys,
            ).drop("part")
        )

    is_python_model = col("is_object")
    scored = blocks.withColumn(
        "applied",
        _predict_with_python_models(when(is_python_model, col("row")), features),
    )
    seasonal_values = when(
        col("is_seasonal"), transform("row.epoch_day", _trend_and_seasonality)
    ).otherwise(array())
    result_cols = {
        "value": when(is_python_model, col("applied.yhat")).otherwise(seasonal_values),
        "problem": coalesce("problem", "applied.problem"),
    }
    model_cols = dict.fromkeys(
        [*(name for name in keep_cols if name not in row_cols), *terms]
    )
    exploded = scored.withColumns(result_cols).select(
        *on, *model_cols, inline(arrays_zip("row", "value"))
    )
    native_yhat = _linear_component(features) + when(
        col("is_seasonal"), col("value")
    ).otherwise(0.0)
    yhat = finite_or_null(when(is_python_model, col("value")).otherwise(native_yhat))
    return exploded.select(
        *on,
        *(f"row.{name}" if name in row_cols else name for name in keep_cols),
        yhat.alias("yhat"),
    )


def _build_formula_terms(features: Sequence[str]) -> dict[str, Column]:
    """Validate each model once and align its coefficients with ``features``. Unused features get a null slope."""
    is_linear = col("model_type").isin(LINEAR, CUSTOM_LINEAR)
    is_seasonal = col("model_type") == SEASONAL
    model_features = coalesce("feature_cols", array().cast("array<string>"))
    missing_cols = array_except(
        model_features, lit(list(features)).cast("array<string>")
    )
    has_features = array_size(missing_cols) == 0
    coef_check = "array_size(coefficients) = array_size(feature_cols) AND forall(coefficients, c -> c IS NOT NULL)"
    trend_check = "forall(hinges, h -> h.start_dt IS NOT NULL AND h.slope IS NOT NULL)"
    seasonality_check = (
        "forall(waves, w -> w.period_days + w.sin_coef + w.cos_coef IS NOT NULL)"
    )
    is_complete = (is_linear & expr(coef_check)) | (
        is_seasonal & expr(f"{trend_check} AND {seasonality_check}")
    )
    is_python_model = col("model_type").eqNullSafe(FOREST) | isnotnull("payload")
    error_message = (
        when(
            ~has_features,
            concat(
                lit("the rows lack the features "),
                array_join(missing_cols, ", ", "null"),
            ),
        )
        .when(
            is_python_model | (is_complete & isnotnull(finite_or_null("intercept"))),
            None,
        )
        .when(is_linear | is_seasonal, "the stored parameters are incomplete")
        .otherwise("the model type is unknown")
    )

    def get_slope(name: str) -> Column:
        matching_coefs = (
            f"zip_with(feature_cols, coefficients, (f, c) -> if(f = '{name}', c, 0D))"
        )
        coef_sum = expr(f"aggregate({matching_coefs}, 0D, (total, c) -> total + c)")
        return when(
            array_contains(model_features, name),
            when(is_linear, coef_sum).otherwise(0.0),
        )

    return {
        "problem": error_message,
        "is_object": is_python_model,
        "is_seasonal": is_seasonal,
        "intercept": when(has_features & is_complete, col("intercept")),
        **{f"slope_{name}": get_slope(name) for name in features},
    }


def _linear_component(features: Sequence[str]) -> Column:
    """Return the intercept plus the weighted sum of the model's features, or null if any of them is null."""
    products = (
        expr(f"nvl2(`slope_{name}`, `slope_{name}` * `row`.`{name}`, 0D)")
        for name in features
    )
    return sum(products, col("intercept"))


def _trend_and_seasonality(epoch_day: Column) -> Column:
    def add_hinge_term(acc: Column, hinge: Column) -> Column:
        elapsed_days = epoch_day - unix_date(hinge["start_dt"])
        return acc + hinge["slope"] * when(elapsed_days < 0, 0).otherwise(elapsed_days)

    def add_fourier_term(acc: Column, term: Column) -> Column:
        angle = try_divide(2 * math.pi * epoch_day, term["period_days"])
        return acc + term["sin_coef"] * sin(angle) + term["cos_coef"] * cos(angle)

    return aggregate("hinges", lit(0.0), add_hinge_term) + aggregate(
        "waves", lit(0.0), add_fourier_term
    )


def _predict_with_python_models(block: Column, features: Sequence[str]) -> Column:
    @arrow_udf("yhat array<double>, problem string")
    def predict_blocks(blocks: pa.Array, models: pa.Array) -> pa.Array:
        results = [
            _predict(model, batch, features)
            for batch, model in zip(unpack_blocks(blocks), models)
        ]
        return pa.array(
            results, pa.struct({"yhat": pa.list_(pa.float64()), "problem": pa.string()})
        )

    return predict_blocks(block, struct("feature_cols", "trees", "payload"))


def _predict(
    stored_model: pa.StructScalar,
    batch: dict[str, np.ndarray],
    available_features: Sequence[str],
) -> tuple[np.ndarray, str | None]:
    """Return the predictions and an error message, if any. A failing model affects only its own series."""
    yhat = np.full(len(batch["epoch_day"]), np.nan)
    if not len(yhat) or not set(
        features := stored_model["feature_cols"].as_py() or []
    ) <= set(available_features):
        return yhat, None
    inputs = Inputs(batch["epoch_day"], {name: batch[name] for name in features})
    is_complete = ~np.isnan(inputs.matrix(features)).any(axis=1)
    try:
        yhat[is_complete] = _load_model(stored_model, features).predict(
            inputs[is_complete]
        )
    except EXECUTOR_ERRORS:
        raise
    except Exception as error:
        return yhat, format_error(error)
    return yhat, None if np.isfinite(yhat[is_complete]).all() else NOT_FINITE


def _load_model(stored_model: pa.StructScalar, features: list[str]) -> Model:
    payload = stored_model["payload"].as_py()
    if payload is None:
        return Trees.from_node_lists(features, stored_model["trees"].values)
    return (Trees if Trees.is_payload(payload) else FittedUserModel).from_payload(
        features, payload
    )
