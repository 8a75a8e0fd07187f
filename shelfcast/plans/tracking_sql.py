"""DuckDB reference SQL for the run log and model registry queries."""

from shelfcast.plans.common_sql import (
    HAS_KEYS,
    CONCATENATED_KEYS,
    SERIES_KEYS,
    finite_or_null,
    parse_iso_date,
)
from shelfcast.plans.ingestion_sql import ACCEPTED_CORRECTIONS

FLATTEN_RUN_LOG = f"""
SELECT run_id, experiment, status, {SERIES_KEYS}, model_type, dataset_md5,
       {parse_iso_date("val_start")} AS val_start, {parse_iso_date("val_end")} AS val_end,
       {parse_iso_date("train_start_dt")} AS train_start_dt, {parse_iso_date("train_end_dt")} AS train_end_dt,
       {parse_iso_date("test_start_dt")} AS test_start_dt, {parse_iso_date("test_end_dt")} AS test_end_dt,
       CASE WHEN NOT isnan(metrics.mape) THEN metrics.mape END AS mape,
       {CONCATENATED_KEYS} AS model_name, 'runs:/' || run_id || '/model' AS model_uri
FROM (SELECT run_id, experiment, status, metrics, params.* FROM run_log)
"""

RUN_DATASET_LINEAGE = f"""
WITH used AS (
    SELECT experiment, dataset_md5, count(*) AS n_runs,
           count(*) FILTER (run_id IN (SELECT run_id FROM model_registry)) AS n_registered
    FROM ({FLATTEN_RUN_LOG}) WHERE dataset_md5 IS NOT NULL GROUP BY experiment, dataset_md5),
commits AS (
    SELECT * FROM dataset_versions
    QUALIFY row_number() OVER (PARTITION BY dataset_md5 ORDER BY committed_at, commit_id) = 1)
SELECT used.*, 'files/md5/' || dataset_md5[:2] || '/' || dataset_md5[3:] AS content_path,
       commit_id, committed_at, size_bytes
FROM used LEFT JOIN commits USING (dataset_md5)
"""

RANK_RUNS = f"""
SELECT run_id, experiment, model_type, mape,
       row_number() OVER (PARTITION BY experiment ORDER BY mape NULLS LAST, run_id) AS run_rank
FROM ({FLATTEN_RUN_LOG})
"""

_RUNS_RANKED_BY_FOLD = f"""
SELECT *, count(*) OVER fold AS n_runs, row_number() OVER (fold ORDER BY mape NULLS LAST, run_id) AS place
FROM ({FLATTEN_RUN_LOG}) WHERE {HAS_KEYS} AND test_start_dt IS NOT NULL AND test_end_dt IS NOT NULL
WINDOW fold AS (PARTITION BY experiment, {SERIES_KEYS}, test_start_dt, test_end_dt)
"""

BEST_RUN_PER_FOLD = f"""
SELECT experiment, {SERIES_KEYS}, test_start_dt, test_end_dt, run_id, model_type, mape, n_runs
FROM ({_RUNS_RANKED_BY_FOLD}) WHERE place = 1
"""

MODEL_TYPE_LEADERBOARD = f"""
SELECT experiment, model_type, count(*) AS n_runs, count(DISTINCT ({SERIES_KEYS}, test_start_dt, test_end_dt)) AS n_folds,
       count(*) FILTER (place = 1) AS n_wins, n_wins / n_folds AS win_rate,
       count(*) - count({finite_or_null("mape")}) AS n_no_metric, median({finite_or_null("mape")}) AS median_mape
FROM ({_RUNS_RANKED_BY_FOLD}) WHERE model_type IS NOT NULL GROUP BY experiment, model_type
"""

CHALLENGERS = f"""
SELECT experiment, {SERIES_KEYS}, count(*) OVER series AS n_folds, avg(mape) OVER series AS avg_mape,
       run_id, model_type, test_end_dt
FROM ({BEST_RUN_PER_FOLD}) WINDOW series AS (PARTITION BY experiment, {SERIES_KEYS})
QUALIFY row_number() OVER (series ORDER BY test_end_dt DESC, test_start_dt) = 1
"""

COMPARE_EXPERIMENTS = f"""
SELECT *, {finite_or_null("avg_mape")} - {finite_or_null("previous_avg_mape")} AS mape_change
FROM (SELECT experiment, {SERIES_KEYS}, avg_mape, lag(experiment) OVER series AS previous_experiment,
             lag(avg_mape) OVER series AS previous_avg_mape
      FROM ({CHALLENGERS}) WHERE starts_with(experiment, 'retrain-')
      WINDOW series AS (PARTITION BY {SERIES_KEYS} ORDER BY experiment))
"""

ANNOTATE_CHOSEN_RUNS = f"""
SELECT run_id, runs.experiment, mape, n_folds IS NOT NULL AS is_chosen, n_folds, avg_mape
FROM ({FLATTEN_RUN_LOG}) runs LEFT JOIN ({CHALLENGERS}) USING (run_id)
"""

TAGGED_VERSIONS = f"SELECT * FROM model_registry WHERE model_name = {CONCATENATED_KEYS}"
_HIGHEST_VERSION = f"QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS} ORDER BY model_version DESC) = 1"

CURRENT_MODELS = f"""
SELECT {SERIES_KEYS}, model_name, model_version, run_id, 'runs:/' || run_id || '/model' AS model_uri,
       experiment, model_type, mape
FROM ({TAGGED_VERSIONS} {_HIGHEST_VERSION})
LEFT JOIN (SELECT run_id, experiment, model_type, mape FROM ({FLATTEN_RUN_LOG})) USING (run_id)
"""

_STATUS = """
CASE WHEN old_run IS NULL THEN 'first_model_registered' WHEN old_metric IS NULL THEN 'comparison_failed'
     WHEN avg_mape < old_metric AND run_id <> old_run THEN 'improved_and_registered'
     ELSE 'not_registered_worse_or_equal' END"""
_PROMOTED = "('first_model_registered', 'improved_and_registered')"

_DECISIONS = f"""
SELECT {SERIES_KEYS}, run_id, avg_mape AS new_metric, old_metric, old_run IS NULL AS is_first_model, {_STATUS} AS status
FROM ({CHALLENGERS}) LEFT JOIN (SELECT {SERIES_KEYS}, run_id AS old_run, mape AS old_metric FROM ({CURRENT_MODELS})) USING ({SERIES_KEYS})
WHERE experiment = 'retrain-2025-02'
"""
PROMOTE_MODELS = f"SELECT * EXCLUDE (run_id) FROM ({_DECISIONS})"

REGISTER_MODELS = f"""
SELECT model_name, model_version, run_id, {SERIES_KEYS}, false AS is_new FROM model_registry
UNION ALL
SELECT new_name,
       (coalesce((SELECT max(model_version) FROM model_registry WHERE model_name = new_name), 0)
           + row_number() OVER (PARTITION BY new_name ORDER BY {SERIES_KEYS}))::INT,
       run_id, {SERIES_KEYS}, true
FROM (SELECT *, {CONCATENATED_KEYS} AS new_name FROM ({_DECISIONS}) WHERE status IN {_PROMOTED})
"""

REPLAY_PROMOTIONS = f"""
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY {SERIES_KEYS} ORDER BY experiment) AS turn
    FROM ({CHALLENGERS}) JOIN (SELECT run_id, mape FROM ({FLATTEN_RUN_LOG})) USING (run_id)
    WHERE starts_with(experiment, 'retrain-')),
incumbents AS (
    SELECT {SERIES_KEYS}, turn, NULL::VARCHAR AS old_run, NULL::DOUBLE AS old_metric, 0 AS old_version FROM turns WHERE turn = 1
    UNION ALL
    SELECT {SERIES_KEYS}, turn + 1, if(wins, run_id, old_run), if(wins, mape, old_metric), old_version + wins::INT
    FROM (SELECT *, {_STATUS} IN {_PROMOTED} AS wins FROM incumbents JOIN turns USING ({SERIES_KEYS}, turn)))
SELECT experiment, {SERIES_KEYS}, run_id, avg_mape AS new_metric, old_metric, {_STATUS} AS status,
       old_version + (status IN {_PROMOTED})::INT AS model_version
FROM turns JOIN incumbents USING ({SERIES_KEYS}, turn)
"""

_PROBLEMS = {
    "missing_tags": f"NOT ({HAS_KEYS})",
    "name_mismatch": f"model_name <> {CONCATENATED_KEYS}",
    "shared_name": f"""{HAS_KEYS} AND model_name IN (
        SELECT model_name FROM model_registry WHERE {HAS_KEYS} GROUP BY model_name HAVING count(DISTINCT ({SERIES_KEYS})) > 1)""",
    "missing_run": "run_id NOT IN (SELECT run_id FROM run_log)",
    "missing_metric": "run_id IN (SELECT run_id FROM run_log WHERE metrics.mape IS NULL OR isnan(metrics.mape))",
    "missing_model": "run_id NOT IN (SELECT run_id FROM model_store)",
}
REGISTRY_AUDIT = "\nUNION ALL ".join(
    f"SELECT model_name, model_version, '{problem}' AS problem, run_id FROM model_registry WHERE {condition}"
    for problem, condition in _PROBLEMS.items()
)

_SAME_SERIES = (
    "x.customer_id = m.customer_id AND x.store_id = m.store_id AND x.sku = m.sku"
)
MODEL_STALENESS = f"""
WITH corrections AS ({ACCEPTED_CORRECTIONS}),
models AS (
    SELECT {SERIES_KEYS}, run_id, start_time, {parse_iso_date("params.train_end_dt")} AS train_end_dt
    FROM ({CURRENT_MODELS}) LEFT JOIN run_log USING (run_id))
SELECT {SERIES_KEYS}, run_id, train_end_dt,
    CASE WHEN train_end_dt IS NOT NULL THEN (
        SELECT count(DISTINCT forecast_dt) FROM daily_sales x
        WHERE {_SAME_SERIES} AND forecast_dt > train_end_dt AND isfinite(sellout_raw)) END AS n_newer_days,
    CASE WHEN train_end_dt IS NOT NULL THEN (
        SELECT count(DISTINCT forecast_dt) FROM corrections x
        WHERE {_SAME_SERIES} AND forecast_dt <= train_end_dt AND received_at > start_time) END AS n_corrected_days
FROM models m
"""

PUBLISH_MODELS = f"""
WITH offered AS (
    SELECT *, 1 AS turn FROM ({TAGGED_VERSIONS} AND created_at < '2025-01-01' {_HIGHEST_VERSION})
    UNION ALL SELECT *, 2 FROM ({TAGGED_VERSIONS} {_HIGHEST_VERSION}))
SELECT {SERIES_KEYS}, model_version, publish_round, run_id, model_type, feature_cols, intercept,
       coalesce(list_sum([len(tree) FOR tree IN trees]), 0)::BIGINT AS n_nodes
FROM (SELECT {SERIES_KEYS}, model_version, run_id, min(turn) AS publish_round FROM offered GROUP BY ALL)
JOIN model_store USING (run_id)
"""
