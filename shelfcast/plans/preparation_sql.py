"""DuckDB reference SQL for the preparation queries."""

from shelfcast.plans.common_sql import (
    CALENDAR_PARTS,
    IN_PLAN,
    SERIES_KEYS,
    finite_or_null,
)
from shelfcast.plans.configuration_sql import TASK_GRID
from shelfcast.plans.ingestion_sql import ACCEPTED_CORRECTIONS, UPSERT_DAILY_SALES


def _observed(cutoff: str = "2025-02-01", sales: str = "daily_sales") -> str:
    return f"""
    SELECT *, {CALENDAR_PARTS},
           row_number() OVER (PARTITION BY {SERIES_KEYS} ORDER BY forecast_dt, promotion_target_day, promotion_day_type,
                              discount_rate, sellout, sellout_raw) AS row_no
    FROM (SELECT {SERIES_KEYS}, forecast_dt, promotion_target_day, promotion_day_type, {finite_or_null("discount_rate")} AS discount_rate,
                 {finite_or_null("sellout")} AS sellout, {finite_or_null("sellout_raw")} AS sellout_raw
          FROM promo_calendar LEFT JOIN {sales} USING ({SERIES_KEYS}, forecast_dt)
          WHERE sku IS NOT NULL AND forecast_dt < '{cutoff}' AND {IN_PLAN})"""


def _build_gap_fill_sql(
    observed_sql: str,
    partition: str = f"PARTITION BY {SERIES_KEYS}",
    order: str = "row_no",
) -> str:
    def interpolate(column: str) -> str:
        observed_position = f"CASE WHEN {column} IS NOT NULL THEN place END"
        x0, y0 = (
            f"(last_value({expr} IGNORE NULLS) OVER earlier)"
            for expr in (observed_position, column)
        )
        x1, y1 = (
            f"(last_value({expr} IGNORE NULLS) OVER later)"
            for expr in (observed_position, column)
        )
        return f"coalesce({column}, {y0} + ({y1} - {y0}) * (place - {x0}) / ({x1} - {x0}), {y0}) AS {column}"

    return f"""
    SELECT * EXCLUDE (place) REPLACE ({interpolate("sellout")}, {interpolate("sellout_raw")})
    FROM (SELECT *, row_number() OVER ({partition} ORDER BY {order}) AS place FROM ({observed_sql}))
    WINDOW earlier AS ({partition} ORDER BY place), later AS ({partition} ORDER BY place DESC)"""


OBSERVED_PANEL = _observed()
PREPARE_FEATURES = _build_gap_fill_sql(OBSERVED_PANEL)
PREPARE_FEATURES_TABLE_FILL = _build_gap_fill_sql(
    OBSERVED_PANEL, partition="", order=f"forecast_dt, {SERIES_KEYS}, row_no"
)
PANEL_CSV_ROUND_TRIP = f"SELECT * EXCLUDE (row_no) FROM ({PREPARE_FEATURES})"

PREPARE_FEATURES_WITH_PRICES = f"""
SELECT panel.*, {finite_or_null("max_price")} AS max_price, {finite_or_null("today_price")} AS today_price,
       {finite_or_null("discount_value_skudiscount")} AS discount_value_skudiscount,
       {finite_or_null("discount_rate_skudiscount")} AS discount_rate_skudiscount,
       {finite_or_null("discount_value_alldiscount")} AS discount_value_alldiscount, {finite_or_null("gift_price")} AS gift_price
FROM ({PREPARE_FEATURES}) panel LEFT JOIN daily_prices USING ({SERIES_KEYS}, forecast_dt)
"""

_SUMMARY = "count(*) AS n_rows, max(forecast_dt) AS last_dt, sum(sellout_raw) AS total_sellout_raw"
READ_PANEL_SNAPSHOT = f"""
SELECT 'present' AS scenario, {SERIES_KEYS}, 'working' AS source, {_SUMMARY} FROM ({PREPARE_FEATURES}) GROUP BY {SERIES_KEYS}
UNION ALL SELECT 'missing', {SERIES_KEYS}, 'snapshot', {_SUMMARY} FROM ({_build_gap_fill_sql(_observed("2025-01-01"))}) GROUP BY {SERIES_KEYS}
"""

REFRESH_FEATURES = f"""
WITH corrected_sales AS ({UPSERT_DAILY_SALES}),
old_labels AS (SELECT {SERIES_KEYS}, forecast_dt, avg(sellout_raw) AS old_sellout_raw FROM ({PREPARE_FEATURES}) GROUP BY ALL),
touched AS (SELECT DISTINCT {SERIES_KEYS}, true AS is_touched FROM ({ACCEPTED_CORRECTIONS}) WHERE forecast_dt < '2025-02-01')
SELECT panel.*, old_sellout_raw, coalesce(is_touched, false) AS refreshed
FROM ({_build_gap_fill_sql(_observed(sales="corrected_sales"))}) panel
LEFT JOIN old_labels USING ({SERIES_KEYS}, forecast_dt) LEFT JOIN touched USING ({SERIES_KEYS})
"""

_FOLDS = f"SELECT DISTINCT {SERIES_KEYS}, val_start, val_end FROM ({TASK_GRID})"
_SPLIT = "CASE WHEN forecast_dt < val_start THEN 'train' WHEN forecast_dt < val_end THEN 'val' END"
_IS_COMPLETE = """(promotion_target_day IS NOT NULL AND promotion_day_type IS NOT NULL
    AND discount_rate IS NOT NULL AND sellout IS NOT NULL AND sellout_raw IS NOT NULL)"""

FOLD_DATASETS = f"""
SELECT {SERIES_KEYS}, val_start, val_end, row_no, forecast_dt, {_SPLIT} AS split, promotion_target_day, promotion_day_type,
       discount_rate, sellout, year, month, week, day, weekday, sellout_raw AS y
FROM ({_FOLDS}) JOIN ({PREPARE_FEATURES}) USING ({SERIES_KEYS}) WHERE {_IS_COMPLETE} AND split IS NOT NULL
"""

FOLD_BOUNDS = f"""
SELECT {SERIES_KEYS}, val_start, val_end,
       count(*) FILTER (used = 'train') AS n_train, count(*) FILTER (used = 'val') AS n_val,
       count(split) - count(used) AS n_dropped,
       min(forecast_dt) FILTER (used = 'train') AS train_start_dt,
       max(forecast_dt) FILTER (used = 'train') AS train_end_dt,
       min(forecast_dt) FILTER (used = 'val') AS test_start_dt,
       max(forecast_dt) FILTER (used = 'val') AS test_end_dt
FROM (SELECT *, {_SPLIT} AS split, CASE WHEN {_IS_COMPLETE} THEN split END AS used
      FROM ({_FOLDS}) LEFT JOIN ({PREPARE_FEATURES}) USING ({SERIES_KEYS}))
GROUP BY {SERIES_KEYS}, val_start, val_end
"""

FILL_LEAKAGE_AUDIT = f"""
WITH labels AS (
    SELECT {SERIES_KEYS}, seen.forecast_dt, seen.sellout_raw IS NOT NULL AS observed,
           seen.sellout_raw IS NULL AND panel.sellout_raw IS NOT NULL AS filled,
           min(CASE WHEN seen.sellout_raw IS NOT NULL THEN seen.forecast_dt END)
               OVER (PARTITION BY {SERIES_KEYS} ORDER BY row_no DESC) AS next_observed_dt
    FROM ({OBSERVED_PANEL}) seen JOIN ({PREPARE_FEATURES}) panel USING ({SERIES_KEYS}, row_no))
SELECT {SERIES_KEYS}, val_start, val_end,
       count(*) FILTER (filled AND {_SPLIT} = 'train') AS n_train_filled,
       count(*) FILTER (filled AND {_SPLIT} = 'train' AND next_observed_dt >= val_start) AS n_leaked,
       count(*) FILTER (filled AND {_SPLIT} = 'val') AS n_val_filled,
       count(*) FILTER (observed AND {_SPLIT} = 'val') AS n_val_observed
FROM ({_FOLDS}) LEFT JOIN labels USING ({SERIES_KEYS}) GROUP BY {SERIES_KEYS}, val_start, val_end
"""

LAST_ROWS_HOLDOUT = f"""
SELECT {SERIES_KEYS}, row_no, forecast_dt AS ds, sellout_raw AS y,
       CASE WHEN row_number() OVER (PARTITION BY {SERIES_KEYS} ORDER BY row_no DESC) <= 5 THEN 'test' ELSE 'train' END AS split
FROM ({PREPARE_FEATURES})
"""
