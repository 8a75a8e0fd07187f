"""Resolve each task's model type to an estimator."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.naming import model_name
from shelfcast.models.catalog import ModelCatalog

_ESTIMATOR_INFO_TYPE = pa.struct(
    {
        "number": pa.int32(),
        "logged_type": pa.string(),
        "settings": pa.string(),
        "feature_cols": pa.list_(pa.string()),
    }
)


def with_estimator(tasks: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Add a ``chosen`` struct column describing the estimator for each task's ``model_type``.

    Its fields are ``number`` (the 1-based index in ``catalog.estimators``), ``logged_type``, ``settings`` (a string)
    and ``feature_cols``. For an unknown type, ``logged_type`` is the requested name and the other fields are null.

    Every series can have its own estimator, so these are joined as a lookup table rather than inlined in the plan.
    """
    infos = [
        (number, estimator.logged_type, repr(estimator), list(estimator.features))
        for number, estimator in enumerate(catalog.estimators, 1)
    ]
    df, model_type = tasks, col("model_type")
    cases = [
        when(model_type == name, _estimator_info_struct(*info))
        for name, info in zip(catalog.named, infos)
    ]
    if catalog.own:
        series_infos = pa.array(
            infos[len(catalog.named) :][: len(catalog.own)], _ESTIMATOR_INFO_TYPE
        )
        lookup = pa.table(
            [*map(pa.array, zip(*catalog.own)), series_infos],
            [*SERIES_KEYS, "own_estimator"],
        )
        df = df.join(tasks.sparkSession.createDataFrame(lookup), SERIES_KEYS, "left")
        cases.append(when(model_type == model_name(), col("own_estimator")))
    if catalog.default_own:
        cases.append(
            when(model_type == model_name(), _estimator_info_struct(*infos[-1]))
        )
    return df.select(
        *tasks.columns,
        coalesce(*cases, _estimator_info_struct(None, model_type, None, None)).alias(
            "chosen"
        )
    )


def _estimator_info_struct(*fields: object) -> Column:
    return struct(*map(lit, fields)).cast(from_arrow_type(_ESTIMATOR_INFO_TYPE))
