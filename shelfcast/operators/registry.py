"""Model registry queries: current and historical versions, integrity checks and staleness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from shelfcast.columns import DATE, LABEL, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import bits_after, day_bit, day_block
from shelfcast.functions.naming import model_name, model_uri
from shelfcast.functions.numbers import is_finite
from shelfcast.session import materialize


def get_tagged_versions(registry: DataFrame) -> DataFrame:
    """Return the versions whose three series tags are all set and match the model name."""
    return registry.filter(col("model_name") == model_name())


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the highest ``model_version`` and its ``run_id`` for each series."""
    latest_versions = versions.groupBy(SERIES_KEYS).agg(
        F.max(struct("model_version", "run_id")).alias("newest")
    )
    return latest_versions.select(*SERIES_KEYS, "newest.*")


def current_models(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the current version per series, with its run's experiment, model type and error if logged."""
    versions = get_current_versions(get_tagged_versions(registry))
    return versions.join(
        runs.select("run_id", "experiment", "model_type", "mape"), "run_id", "left"
    ).select(
        *SERIES_KEYS,
        model_name().alias("model_name"),
        "model_version",
        "run_id",
        model_uri().alias("model_uri"),
        "experiment",
        "model_type",
        "mape",
    )


def build_validity_periods(registry: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` period of each version. A null ``valid_to`` means open-ended.

    A version takes effect the day after it is created, unless a higher version is already in effect. Periods
    within a series never overlap, so at most one applies to any date, regardless of the number of versions.
    """
    daily_versions = (
        get_tagged_versions(registry)
        .groupBy(*SERIES_KEYS, date_add(to_date("created_at"), 1).alias("valid_from"))
        .agg(F.max(struct("model_version", "run_id")).alias("version"))
    )
    window = Window.partitionBy(SERIES_KEYS).orderBy("valid_from")
    return (
        daily_versions.withColumn(
            "highest", F.max("version.model_version").over(window)
        )
        .filter(col("version.model_version") == col("highest"))
        .select(
            *SERIES_KEYS,
            "version.*",
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )


def with_version_as_of(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the ``model_version`` in effect on each row's date, dropping rows that predate the first version."""
    in_period = (col(DATE) >= col("valid_from")) & (
        isnull("valid_to") | (col(DATE) < col("valid_to"))
    )
    return (
        df.join(periods, SERIES_KEYS)
        .filter(in_period)
        .select(*df.columns, "model_version")
    )


def audit_registry(
    registry: DataFrame, runs: DataFrame, model_store: DataFrame
) -> DataFrame:
    """Return one row per version and problem that prevents it from being looked up, compared or loaded."""
    has_tags = model_name().isNotNull()
    by_name = registry.filter(has_tags).groupBy("model_name")
    model_names = by_name.agg(
        (F.min(struct(*SERIES_KEYS)) != F.max(struct(*SERIES_KEYS))).alias("is_shared")
    )
    versions = (
        registry.join(model_names.filter("is_shared"), "model_name", "left")
        .join(
            runs.select("run_id", "mape", lit(True).alias("is_logged")),
            "run_id",
            "left",
        )
        .join(
            model_store.select("run_id", lit(True).alias("is_stored")), "run_id", "left"
        )
    )
    checks = {
        "missing_tags": ~has_tags,
        "name_mismatch": col("model_name") != model_name(),
        "shared_name": has_tags & col("is_shared"),
        "missing_run": isnull("is_logged"),
        "missing_metric": col("is_logged") & isnull("mape"),
        "missing_model": isnull("is_stored"),
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return versions.select(
        "model_name", "model_version", explode(failed_checks).alias("problem"), "run_id"
    )


def compute_model_staleness(
    registry: DataFrame, runs: DataFrame, sales: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Count each current model's sales dates after ``train_end_dt`` and training dates corrected since its run."""
    versions = get_current_versions(get_tagged_versions(registry))
    models = materialize(
        versions.join(
            runs.select("run_id", "start_time", "train_end_dt"), "run_id", "left"
        )
    )

    # Aggregate sales dates into bitmaps first, so the join shuffles only one row per 64 days.
    blocks = sales.filter(is_finite(LABEL)).groupBy(
        *SERIES_KEYS, day_block(DATE).alias("block")
    )
    newer_days_mask = col("days").bitwiseAND(bits_after(col("block"), "train_end_dt"))
    newer_counts = (
        blocks.agg(bit_or(day_bit(DATE)).alias("days"))
        .join(models, SERIES_KEYS)
        .groupBy(SERIES_KEYS)
        .agg(F.sum(bit_count(newer_days_mask)).alias("n_newer_days"))
    )
    is_revised = (col(DATE) <= col("train_end_dt")) & (
        col("received_at") > col("start_time")
    )
    corrected_counts = (
        corrections.groupBy(SERIES_DAY_KEYS)
        .agg(F.max("received_at").alias("received_at"))
        .join(models, SERIES_KEYS)
        .groupBy(SERIES_KEYS)
        .agg(count_if(is_revised).alias("n_corrected_days"))
    )

    def coalesce_count(name: str) -> Column:
        return when(isnotnull("train_end_dt"), coalesce(name, lit(0))).alias(name)

    staleness = models.join(newer_counts, SERIES_KEYS, "left").join(
        corrected_counts, SERIES_KEYS, "left"
    )
    return staleness.select(
        *SERIES_KEYS,
        "run_id",
        "train_end_dt",
        coalesce_count("n_newer_days"),
        coalesce_count("n_corrected_days"),
    )
