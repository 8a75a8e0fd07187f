"""A global random forest trained on all series, including those too new or too short for a per-series model."""

import datetime
import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from shelfcast.columns import DATE, FEATURE_COLS, SERIES_KEYS
from shelfcast.session import materialize

ROWS_PER_PARTITION = 100_000


def global_forest_backtest(
    rows: DataFrame,
    val_start: datetime.date,
    val_end: datetime.date,
    features: Sequence[str] = FEATURE_COLS,
    n_trees: int = 10,
    max_depth: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Train an MLlib random forest on all rows before ``val_start`` and return the validation rows with ``yhat``.

    MLlib's sampling depends on partitioning and row order. Both are derived from the data alone, so the model is
    reproducible regardless of cluster size.
    """
    rows = materialize(rows.filter(col(DATE) < val_end))
    train_df = rows.filter(col(DATE) < val_start)
    val_df = rows.filter(col(DATE) >= val_start)
    n_rows, min_label, max_label = train_df.agg(
        count("*"), F.min("y"), F.max("y")
    ).first()
    if min_label is None:
        return val_df.withColumn("yhat", lit(None).cast("double"))
    row_keys = [*SERIES_KEYS, "row_no"]
    train_df = train_df.repartition(
        math.ceil(n_rows / ROWS_PER_PARTITION), *row_keys
    ).sortWithinPartitions(*row_keys)

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestRegressor(
        labelCol="y",
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=256,
        featureSubsetStrategy="all",
        seed=seed,
    )
    predictions = forest.fit(assembler.transform(train_df)).transform(
        assembler.transform(val_df)
    )
    # Clip to the label range, since rounding error can push the mean of the leaf values outside it.
    yhat = greatest(lit(min_label), least(lit(max_label), "prediction"))
    return predictions.select(*rows.columns, yhat.alias("yhat"))
