"""DuckDB reference SQL for the exploration queries."""

from shelfcast.columns import MEASURE_COLS, PANEL_COLS, PRICE_COLS, PROMOTION_COLS
from shelfcast.plans.common_sql import (
    HAS_KEYS,
    SERIES_KEYS,
    snap_to_zero,
    finite_or_null,
)
from shelfcast.plans.preparation_sql import OBSERVED_PANEL, PREPARE_FEATURES

COMPARE_SALES_MEASURES = f"""
SELECT {SERIES_KEYS}, date_trunc('month', forecast_dt)::DATE AS month_start, count(*) AS n_rows, count(gap) AS n_compared,
       sum(sellout) FILTER (gap IS NOT NULL) AS total_sellout,
       sum(sellout_raw) FILTER (gap IS NOT NULL) AS total_sellout_raw,
       avg(gap) AS mean_abs_diff, max(gap) AS max_abs_diff
FROM (SELECT *, abs(sellout - sellout_raw) AS gap FROM ({PREPARE_FEATURES})) GROUP BY ALL
"""

ZERO_SALES_DAYS = f"""
WITH marked AS (
    SELECT *, count(*) FILTER ((abs(sellout_raw) < 1e-9) IS NOT TRUE) OVER (PARTITION BY {SERIES_KEYS} ORDER BY row_no) AS spell
    FROM ({PREPARE_FEATURES}))
SELECT {SERIES_KEYS}, row_no, forecast_dt, sellout, count(*) OVER (PARTITION BY {SERIES_KEYS}, spell) AS spell_rows
FROM marked WHERE abs(sellout_raw) < 1e-9
"""

_MISSING_COLUMN_NAMES = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END"
    for name in PROMOTION_COLS + MEASURE_COLS
)
ROWS_WITH_MISSING_VALUES = f"""
SELECT *, concat_ws(',', {_MISSING_COLUMN_NAMES}) AS missing_columns FROM ({PREPARE_FEATURES}) WHERE missing_columns <> ''
"""

_COUNTS_BY_COLUMN = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows,
        (SELECT count(*) FROM observed WHERE {name} IS NULL) AS n_missing_before,
        count(*) - count({name}) AS n_missing_after FROM panel""" for name in PANEL_COLS
)
MISSING_VALUE_COUNTS = f"WITH observed AS ({OBSERVED_PANEL}), panel AS ({PREPARE_FEATURES}) {_COUNTS_BY_COLUMN}"

SALES_GAP_SPELLS = f"""
WITH marked AS (
    SELECT *, count(sellout_raw) OVER series AS gap,
           lag(sellout_raw) OVER series AS earlier, lead(sellout_raw) OVER series AS later
    FROM ({OBSERVED_PANEL}) WINDOW series AS (PARTITION BY {SERIES_KEYS} ORDER BY row_no)),
gaps AS (
    SELECT {SERIES_KEYS}, min(row_no) AS first_row_no, count(*) AS n_rows, min(forecast_dt) AS first_dt,
           max(forecast_dt) AS last_dt, max(earlier) AS value_before, max(later) AS value_after
    FROM marked WHERE sellout_raw IS NULL GROUP BY {SERIES_KEYS}, gap)
SELECT *, CASE WHEN value_before IS NULL AND value_after IS NULL THEN 'whole' WHEN value_before IS NULL THEN 'leading'
               WHEN value_after IS NULL THEN 'trailing' ELSE 'inner' END AS gap_kind
FROM gaps
"""

DATASET_PROFILE = f"""
SELECT CASE grouping({SERIES_KEYS}) WHEN 0 THEN 'series' WHEN 1 THEN 'store' WHEN 3 THEN 'customer' ELSE 'all' END AS grain,
       {SERIES_KEYS}, count(*) AS n_rows, count(DISTINCT ({SERIES_KEYS})) AS n_series, count(DISTINCT forecast_dt) AS n_days,
       count(sellout_raw) AS n_labelled, min(forecast_dt) AS first_dt, max(forecast_dt) AS last_dt
FROM ({PREPARE_FEATURES}) GROUP BY ROLLUP ({SERIES_KEYS})
"""

CALENDAR_SALES_COVERAGE = f"""
WITH planned AS (SELECT DISTINCT {SERIES_KEYS}, forecast_dt, true AS in_calendar FROM promo_calendar),
sold AS (
    SELECT {SERIES_KEYS}, forecast_dt, true AS in_sales, sum({finite_or_null("sellout_raw")}) AS units
    FROM daily_sales GROUP BY {SERIES_KEYS}, forecast_dt)
SELECT {SERIES_KEYS}, count(*) FILTER (in_calendar AND in_sales) AS n_both,
       count(*) FILTER (in_sales IS NULL) AS n_calendar_only, count(*) FILTER (in_calendar IS NULL) AS n_sales_only,
       coalesce(sum(units) FILTER (in_calendar IS NULL), 0) AS lost_sellout_raw
FROM planned FULL JOIN sold USING ({SERIES_KEYS}, forecast_dt) WHERE {HAS_KEYS} AND forecast_dt IS NOT NULL GROUP BY {SERIES_KEYS}
"""

REPEATED_KEY_AUDIT = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {SERIES_KEYS}, forecast_dt, count(*) AS n_rows,
               count(DISTINCT [{", ".join(finite_or_null(f"{name}::DOUBLE") for name in value_cols)}]) AS n_variants
        FROM {table} WHERE {HAS_KEYS} AND forecast_dt IS NOT NULL GROUP BY {SERIES_KEYS}, forecast_dt HAVING count(*) > 1"""
    for table, value_cols in {
        "promo_calendar": PROMOTION_COLS,
        "daily_sales": MEASURE_COLS,
        "daily_prices": PRICE_COLS,
    }.items()
)

PROMOTION_UPLIFT = f"""
WITH usable AS (SELECT * FROM ({OBSERVED_PANEL}) WHERE sellout_raw IS NOT NULL AND promotion_day_type IS NOT NULL),
baselines AS (
    SELECT {SERIES_KEYS}, weekday, avg(sellout_raw) AS baseline FROM usable
    WHERE promotion_target_day = 0 AND promotion_day_type = 0 GROUP BY ALL)
SELECT {SERIES_KEYS}, promotion_day_type, count(*) AS n_rows, sum(sellout_raw) AS total_sales, sum(baseline) AS total_baseline,
       CASE WHEN sum(baseline) > 1e-9 THEN sum(sellout_raw) / sum(baseline) END AS uplift_ratio
FROM usable JOIN baselines USING ({SERIES_KEYS}, weekday) WHERE promotion_target_day = 1 GROUP BY {SERIES_KEYS}, promotion_day_type
"""

PRICE_ELASTICITY = f"""
WITH sold AS (SELECT {SERIES_KEYS}, forecast_dt, avg({finite_or_null("sellout_raw")}) AS units FROM daily_sales GROUP BY ALL),
priced AS (SELECT {SERIES_KEYS}, forecast_dt, min({finite_or_null("today_price")}) AS price FROM daily_prices GROUP BY ALL)
SELECT {SERIES_KEYS}, count(*) AS n_days, min(price) AS min_price, max(price) AS max_price,
       {snap_to_zero("regr_slope(ln(units), ln(price))")} AS elasticity,
       {snap_to_zero("regr_intercept(ln(units), ln(price))")} AS intercept
FROM sold JOIN priced USING ({SERIES_KEYS}, forecast_dt) WHERE units > 0 AND price > 0
GROUP BY {SERIES_KEYS} HAVING count(DISTINCT price) > 1
"""

SORTED_STORE_SALES = """
SELECT customer_id, store_id, list(sellout_raw ORDER BY sellout_raw) AS sorted_sales FROM daily_sales
WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND isfinite(sellout_raw)
GROUP BY GROUPING SETS ((customer_id, store_id), ()) HAVING count(*) > 0
"""
