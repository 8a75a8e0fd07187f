"""Build experiment tasks from the item master, the plan and the series configuration."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    explode_outer,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from shelfcast.columns import (
    BUILT_IN_TYPES,
    DEFAULT_PREPARATION,
    FOLD_KEYS,
    FOREST,
    SERIES_KEYS,
    STORE_KEYS,
    TASK_KEYS,
    VALIDATION_WINDOW_COLS,
)
from shelfcast.functions.naming import model_name
from shelfcast.operators.scope import Scope


def get_distinct_items(items: DataFrame, scope: Scope) -> DataFrame:
    """Return the deduplicated items in scope."""
    return scope.apply(items.select(*STORE_KEYS, "ssku").distinct())


def default_settings(model_types: Sequence[str] = (FOREST,)) -> dict[str, Column]:
    """Return the default configuration columns for a series."""
    return {
        "model_type": lit(list(model_types)).cast("array<string>"),
        "dat_preprocessing": lit(DEFAULT_PREPARATION),
    }


def generate_config(
    items: DataFrame, scope: Scope, model_types: Sequence[str] = (FOREST,)
) -> DataFrame:
    """Generate one default configuration row for each item in scope."""
    series = get_distinct_items(
        items.filter(col("ssku").isNotNull()), scope
    ).withColumnRenamed("ssku", "sku")
    return series.withColumns(default_settings(model_types))


def consolidate_config(config: DataFrame) -> DataFrame:
    """Deduplicate to one row per series, keeping all model types and the alphabetically first preparation."""
    exploded = config.dropna(subset=SERIES_KEYS).withColumn(
        "model_type", explode_outer("model_type")
    )
    return exploded.groupBy(SERIES_KEYS).agg(
        sort_array(collect_set("model_type")).alias("model_type"),
        coalesce(F.min("dat_preprocessing"), lit(DEFAULT_PREPARATION)).alias(
            "dat_preprocessing"
        ),
    )


def merge_config(edited_config: DataFrame, generated_config: DataFrame) -> DataFrame:
    """Merge generated series into the edited configuration. Edits take precedence, and no series is removed."""
    settings = struct("model_type", "dat_preprocessing")
    old = consolidate_config(edited_config).select(*SERIES_KEYS, settings.alias("old"))
    new = generated_config.select(*SERIES_KEYS, settings.alias("new"))
    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "unlisted").otherwise("kept")
    )
    merged = old.join(new, SERIES_KEYS, "full").withColumn(
        "settings", coalesce("old", "new")
    )
    return merged.select(*SERIES_KEYS, "settings.*", change_kind.alias("change_kind"))


def _selects_all_skus() -> Column:
    return col("all_skus").eqNullSafe(True)


def get_selected_series(plan: DataFrame, config: DataFrame) -> DataFrame:
    """Return the configuration of each series selected by the plan, including those with no validation window."""
    series = config.select(SERIES_KEYS).dropna().distinct()
    all_sku_stores = plan.filter(_selects_all_skus()).select(STORE_KEYS).distinct()
    explicit_skus = plan.select(*STORE_KEYS, explode("sku_list").alias("sku"))
    selected_keys = (
        series.join(all_sku_stores, STORE_KEYS, "left_semi")
        .union(explicit_skus)
        .distinct()
    )
    return consolidate_config(config).join(selected_keys, SERIES_KEYS, "left_semi")


def build_task_grid(plan: DataFrame, config: DataFrame) -> DataFrame:
    """Return each distinct combination of series, validation window and model type selected by the plan.

    Both sides are exploded and deduplicated first. This allows plain equi-joins that produce no more rows
    than there are tasks, regardless of SKU list length or duplicate store entries.
    """
    models = (
        config.select(*SERIES_KEYS, explode("model_type").alias("model_type"))
        .dropna()
        .distinct()
    )
    windows = plan.select("*", inline("validation_windows")).dropna(
        subset=VALIDATION_WINDOW_COLS
    )
    store_windows = (
        windows.filter(_selects_all_skus())
        .select(*STORE_KEYS, *VALIDATION_WINDOW_COLS)
        .distinct()
    )
    sku_windows = windows.filter(~_selects_all_skus()).select(
        *STORE_KEYS, explode("sku_list").alias("sku"), *VALIDATION_WINDOW_COLS
    )

    tasks = models.join(store_windows, STORE_KEYS).unionByName(
        models.join(sku_windows.distinct(), SERIES_KEYS)
    )
    return tasks.select(TASK_KEYS).repartition(*SERIES_KEYS).distinct()


def get_task_folds(tasks: DataFrame, model_type: str | None = None) -> DataFrame:
    """Return the distinct folds in ``tasks``, optionally filtered by model type."""
    selected_tasks = (
        tasks.filter(col("model_type") == model_type) if model_type else tasks
    )
    return selected_tasks.select(FOLD_KEYS).distinct()


def audit_plan(plan: DataFrame, config: DataFrame) -> DataFrame:
    """For each planned store, count the entries that would select nothing or fail silently."""
    plan = plan.dropna(subset=STORE_KEYS)
    series = config.select(SERIES_KEYS).dropna().distinct()
    explicit_skus = (
        plan.filter(~_selects_all_skus())
        .select(*STORE_KEYS, explode("sku_list").alias("sku"))
        .dropna()
    )
    windows = plan.select(*STORE_KEYS, inline("validation_windows")).distinct()
    is_valid_window = (col("val_start") < col("val_end")).eqNullSafe(True)
    is_known_model = col("model_type").isin(*BUILT_IN_TYPES) | (
        col("model_type") == model_name()
    )

    findings = [
        (plan, lit("planned")),
        (series, lit("configured")),
        (
            explicit_skus.distinct().join(series, SERIES_KEYS, "left_anti"),
            lit("unknown_sku"),
        ),
        (windows.filter(~is_valid_window), lit("bad_window")),
        (
            build_task_grid(plan, config),
            when(is_known_model, "task").otherwise("unknown_model"),
        ),
    ]
    findings_df = reduce(
        DataFrame.union,
        (df.select(*STORE_KEYS, kind.alias("kind")) for df, kind in findings),
    )

    def count_findings(*kinds: str) -> Column:
        return count_if(col("kind").isin(*kinds))

    counts = findings_df.groupBy(STORE_KEYS).agg(
        count_findings("planned").alias("n_plan_rows"),
        count_findings("configured").alias("n_configured"),
        count_findings("unknown_sku").alias("n_unknown_skus"),
        count_findings("bad_window").alias("n_bad_windows"),
        count_findings("task", "unknown_model").alias("n_tasks"),
        count_findings("unknown_model").alias("n_unknown_model_tasks"),
    )
    return counts.filter(col("n_plan_rows") > 0).drop("n_plan_rows")
