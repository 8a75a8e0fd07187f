"""DuckDB reference SQL for the scoring queries."""

from collections.abc import Sequence

from shelfcast.columns import FEATURE_COLS
from shelfcast.plans.common_sql import SERIES_KEYS, finite_or_null
from shelfcast.plans.preparation_sql import PREPARE_FEATURES
from shelfcast.plans.tracking_sql import CURRENT_MODELS, TAGGED_VERSIONS


def build_prediction_sql(
    input_sql: str, feature_cols: Sequence[str] = FEATURE_COLS
) -> str:
    """Build SQL that adds ``yhat`` to each row of ``input_sql`` using the stored model for its ``run_id``."""
    feature_map_entries = ", ".join(
        f"'{name}': {name}::DOUBLE" for name in feature_cols
    )
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({input_sql})),
    vectors AS MATERIALIZED (
        SELECT id, run_id, forecast_dt, [known[name] FOR name IN coalesce(feature_cols, [])] AS x
        FROM (SELECT *, MAP {{{feature_map_entries}}} AS known FROM inputs) JOIN model_store USING (run_id)
        WHERE list_count(x) = len(x)),
    formulas AS (
        SELECT id, CASE
            WHEN model_type = 'seasonal' THEN [intercept]
                || [h.slope * if(forecast_dt < h.start_dt, 0, forecast_dt - h.start_dt) FOR h IN hinges]
                || [w.sin_coef * sin(turns / nullif(w.period_days, 0))
                    + w.cos_coef * cos(turns / nullif(w.period_days, 0)) FOR w IN waves]
            WHEN len(coefficients) = len(feature_cols) THEN [intercept]
                || [coefficients[i] * x[i] FOR i IN generate_series(1, len(x))] END AS terms
        FROM (SELECT *, 2 * pi() * (forecast_dt - DATE '1970-01-01') AS turns FROM vectors)
        JOIN model_store USING (run_id)
        WHERE model_type IN ('seasonal', 'linear_regression', 'customed_linear_regression')),
    forest_trees AS (
        SELECT run_id, len(trees) AS n_trees, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree
        FROM model_store WHERE model_type = 'random_forest'),
    nodes AS MATERIALIZED (
        SELECT run_id, tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree) AS node FROM forest_trees),
    walks AS (
        SELECT id, run_id, n_trees, tree_no, 0 AS node_no FROM vectors JOIN forest_trees USING (run_id)
        UNION
        SELECT id, run_id, n_trees, tree_no,
               if(x[node.feature + 1] <= node.threshold AND NOT isnan(node.threshold), node.left_node, node.right_node)
        FROM walks JOIN nodes USING (run_id, tree_no, node_no) JOIN vectors USING (id, run_id)
        WHERE node.feature >= 0 AND node.feature < len(x) AND node.threshold IS NOT NULL),
    results AS (
        SELECT id, list_sum(terms) AS value FROM formulas WHERE list_count(terms) = len(terms)
        UNION ALL
        SELECT id, avg(node.leaf_value) FROM walks JOIN nodes USING (run_id, tree_no, node_no)
        WHERE node.feature IS NULL GROUP BY id, n_trees HAVING count(node.leaf_value) = n_trees)
    SELECT inputs.* EXCLUDE (id), {finite_or_null("value")} AS yhat FROM inputs LEFT JOIN results USING (id)"""


STORED_CURRENT_MODELS = f"""
SELECT {SERIES_KEYS}, model_version, run_id, model_store.model_type FROM ({CURRENT_MODELS}) JOIN model_store USING (run_id)
"""
_WITH_CURRENT_MODEL = f"SELECT * FROM ({PREPARE_FEATURES}) JOIN ({STORED_CURRENT_MODELS}) USING ({SERIES_KEYS})"

BATCH_SCORE = f"""
SELECT {SERIES_KEYS}, row_no, forecast_dt, model_version, run_id, model_type, yhat FROM ({build_prediction_sql(_WITH_CURRENT_MODEL)})
"""

_WITH_PREPARATION = f"""
SELECT *, coalesce(configured, 'pre_processing.py') AS preparation,
       CASE WHEN configured = 'with_prices.py' THEN lowest_price END AS today_price
FROM ({_WITH_CURRENT_MODEL})
LEFT JOIN (SELECT {SERIES_KEYS}, min(dat_preprocessing) AS configured FROM series_config GROUP BY ALL) USING ({SERIES_KEYS})
LEFT JOIN (SELECT {SERIES_KEYS}, forecast_dt, min({finite_or_null("today_price")}) AS lowest_price FROM daily_prices GROUP BY ALL)
    USING ({SERIES_KEYS}, forecast_dt)
"""
SCORE_WITH_OWN_PREPARATION = f"""
SELECT {SERIES_KEYS}, row_no, forecast_dt, run_id, preparation,
       CASE WHEN preparation IN ('pre_processing.py', 'with_prices.py') THEN yhat END AS yhat
FROM ({build_prediction_sql(_WITH_PREPARATION, [*FEATURE_COLS, "today_price"])})
"""

_WITH_VERSION_AS_OF = f"""
SELECT * FROM ({PREPARE_FEATURES}) JOIN ({TAGGED_VERSIONS}) USING ({SERIES_KEYS}) WHERE created_at < forecast_dt::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS}, row_no ORDER BY model_version DESC) = 1
"""
SCORE_AS_OF_REGISTRY = f"""
SELECT {SERIES_KEYS}, row_no, forecast_dt, model_version, run_id, sellout_raw AS y, yhat
FROM ({build_prediction_sql(_WITH_VERSION_AS_OF)})
"""

_ACTUALS_AND_PREDICTIONS = f"""
SELECT {SERIES_KEYS}, forecast_dt, sellout_raw AS y, yhat FROM ({build_prediction_sql(_WITH_CURRENT_MODEL)})
WHERE sellout_raw IS NOT NULL AND yhat IS NOT NULL
"""

FORECAST_ACCURACY = f"""
SELECT *, if(n_zero > 0, 'infinity'::DOUBLE, mape) AS mape_with_zeros
FROM (SELECT {SERIES_KEYS}, date_trunc('month', forecast_dt)::DATE AS month_start, count(*) AS n_rows,
             count(*) FILTER (abs(y) < 1e-9) AS n_zero, avg((y - yhat) ** 2) AS mse,
             100 * avg(abs((y - yhat) / y)) FILTER (abs(y) >= 1e-9) AS mape
      FROM ({_ACTUALS_AND_PREDICTIONS}) GROUP BY ALL)
"""

WEEKLY_FORECAST_ROLLUP = f"""
SELECT CASE grouping(customer_id, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'customer' ELSE 'all' END AS grain,
       customer_id, store_id, week_start, count(DISTINCT ({SERIES_KEYS})) AS n_series,
       sum(y) AS total_y, sum(yhat) AS total_yhat, sum(abs(y - yhat)) AS total_abs_error
FROM (SELECT *, date_trunc('week', forecast_dt)::DATE AS week_start FROM ({_ACTUALS_AND_PREDICTIONS}))
GROUP BY week_start, ROLLUP (customer_id, store_id)
"""
