"""DuckDB reference SQL for the streaming jobs' output tables after all input has been processed."""

from shelfcast.plans.common_sql import (
    CALENDAR_PARTS,
    IN_PLAN,
    SERIES_KEYS,
    finite_or_null,
)
from shelfcast.plans.ingestion_sql import (
    ORDER_LINES,
    RECENT_ORDER_LINES,
    UPSERT_DAILY_SALES,
)
from shelfcast.plans.preparation_sql import PREPARE_FEATURES
from shelfcast.plans.serving_sql import STORED_CURRENT_MODELS, build_prediction_sql
from shelfcast.plans.tracking_sql import CHALLENGERS, TAGGED_VERSIONS

STREAM_PREPARE_FEATURES = PREPARE_FEATURES
STREAM_CHALLENGERS = CHALLENGERS
STREAM_SALES_UPSERT = f"SELECT * EXCLUDE (change_kind) FROM ({UPSERT_DAILY_SALES})"

STREAM_DAILY_ORDER_COUNTS = f"""
SELECT order_date, sku, count(*) AS n_lines, count(DISTINCT (order_id, line_no)) AS n_unique_lines
FROM ({RECENT_ORDER_LINES}) WHERE {IN_PLAN} GROUP BY ALL
"""

STREAM_NEW_SERIES_CONFIG = f"""
SELECT {SERIES_KEYS}, ['random_forest'] AS model_type, 'pre_processing.py' AS dat_preprocessing,
       min(order_date) AS first_order_date
FROM ({ORDER_LINES}) ANTI JOIN series_config USING ({SERIES_KEYS}) WHERE sku IS NOT NULL AND {IN_PLAN} GROUP BY {SERIES_KEYS}
"""

_LIVE_ROWS = f"""
SELECT {SERIES_KEYS}, run_id, forecast_dt, promotion_target_day, promotion_day_type, {finite_or_null("discount_rate")} AS discount_rate,
       {finite_or_null("sellout")} AS sellout, {CALENDAR_PARTS}, sellout_raw AS y
FROM daily_sales JOIN promo_calendar USING ({SERIES_KEYS}, forecast_dt) JOIN ({STORED_CURRENT_MODELS}) USING ({SERIES_KEYS})
WHERE forecast_dt >= '2025-02-01' AND isfinite(sellout_raw)
"""
STREAM_FORECAST_ERRORS = f"""
SELECT {SERIES_KEYS}, run_id, count(*) AS n_rows, max(forecast_dt) AS last_dt, avg((y - yhat) ** 2) AS mse,
       100 * avg(abs((y - yhat) / y)) FILTER (y <> 0) AS mape
FROM ({build_prediction_sql(_LIVE_ROWS)}) WHERE yhat IS NOT NULL GROUP BY {SERIES_KEYS}, run_id
"""

STREAM_PUBLISH_MODELS = f"""
SELECT {SERIES_KEYS}, count(*) OVER series AS n_published, model_version, run_id, model_type
FROM ({TAGGED_VERSIONS}) JOIN model_store USING (run_id) WINDOW series AS (PARTITION BY {SERIES_KEYS})
QUALIFY row_number() OVER (series ORDER BY model_version DESC) = 1
"""
