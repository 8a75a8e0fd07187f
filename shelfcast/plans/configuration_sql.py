"""DuckDB reference SQL for the configuration queries."""

from shelfcast.plans.common_sql import HAS_KEYS, IN_PLAN, CONCATENATED_KEYS, SERIES_KEYS

GENERATE_SERIES_CONFIG = f"""
SELECT DISTINCT customer_id, store_id, ssku AS sku,
       ['random_forest'] AS model_type, 'pre_processing.py' AS dat_preprocessing
FROM store_items WHERE ssku IS NOT NULL AND {IN_PLAN}
"""

_CONSOLIDATED_CONFIG = f"""
SELECT {SERIES_KEYS}, list_sort(list_distinct(flatten(list(coalesce(model_type, []))))) AS model_type,
       coalesce(min(dat_preprocessing), 'pre_processing.py') AS dat_preprocessing
FROM series_config WHERE {HAS_KEYS} GROUP BY {SERIES_KEYS}
"""

SELECT_SERIES = f"""
SELECT DISTINCT config.* FROM ({_CONSOLIDATED_CONFIG}) config JOIN experiment_plan USING (customer_id, store_id)
WHERE all_skus OR list_contains(sku_list, sku)
"""

MERGE_SERIES_CONFIG = f"""
WITH fresh AS ({GENERATE_SERIES_CONFIG}), edited AS ({_CONSOLIDATED_CONFIG})
SELECT edited.*, 'kept' AS change_kind FROM edited SEMI JOIN fresh USING ({SERIES_KEYS})
UNION ALL SELECT edited.*, 'unlisted' FROM edited ANTI JOIN fresh USING ({SERIES_KEYS})
UNION ALL SELECT fresh.*, 'added' FROM fresh ANTI JOIN edited USING ({SERIES_KEYS})
"""

TASK_GRID = f"""
WITH selected AS (
    SELECT {SERIES_KEYS}, unnest(validation_windows) AS bounds, model_type AS model_types
    FROM experiment_plan JOIN series_config USING (customer_id, store_id)
    WHERE sku IS NOT NULL AND (all_skus OR list_contains(sku_list, sku))),
expanded AS (SELECT {SERIES_KEYS}, bounds.val_start, bounds.val_end, unnest(model_types) AS model_type FROM selected)
SELECT DISTINCT * FROM expanded WHERE val_start IS NOT NULL AND val_end IS NOT NULL AND model_type IS NOT NULL
"""

LOAD_CONFIG_FILES = (
    f"SELECT unnest(['json', 'jsonl', 'yaml']) AS file_format, * FROM ({TASK_GRID})"
)

_SAME_STORE = "x.customer_id = s.customer_id AND x.store_id = s.store_id"

PLAN_AUDIT = f"""
WITH tasks AS ({TASK_GRID}),
listed AS (SELECT customer_id, store_id, unnest(sku_list) AS sku FROM experiment_plan WHERE all_skus IS NOT TRUE),
unknown_skus AS (SELECT * FROM listed ANTI JOIN series_config USING ({SERIES_KEYS})),
windows AS (
    SELECT DISTINCT customer_id, store_id, bounds.val_start, bounds.val_end
    FROM (SELECT customer_id, store_id, unnest(validation_windows) AS bounds FROM experiment_plan))
SELECT customer_id, store_id,
    (SELECT count(DISTINCT sku) FROM series_config x WHERE {_SAME_STORE}) AS n_configured,
    (SELECT count(DISTINCT sku) FROM unknown_skus x WHERE {_SAME_STORE}) AS n_unknown_skus,
    (SELECT count(*) FROM windows x WHERE {_SAME_STORE} AND (val_start < val_end) IS NOT TRUE) AS n_bad_windows,
    (SELECT count(*) FROM tasks x WHERE {_SAME_STORE}) AS n_tasks,
    (SELECT count(*) FROM tasks x WHERE {_SAME_STORE}
        AND model_type NOT IN ('linear_regression', 'random_forest', 'seasonal', {CONCATENATED_KEYS})
    ) AS n_unknown_model_tasks
FROM (SELECT DISTINCT customer_id, store_id FROM experiment_plan) s
WHERE customer_id IS NOT NULL AND store_id IS NOT NULL
"""
