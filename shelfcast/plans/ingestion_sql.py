"""DuckDB reference SQL for the ingestion queries."""

from shelfcast.plans.common_sql import (
    HAS_KEYS,
    IN_PLAN,
    SERIES_KEYS,
    finite_or_null,
    parse_iso_date,
)

ORDER_LINES = """
SELECT *, item.sku AS sku, item.quantity AS quantity,
       CASE WHEN regexp_full_match(order_created_at, '[0-9]{1,13}')
            THEN DATE '1970-01-01' + (order_created_at::BIGINT // 86400000)::INT END AS order_date
FROM order_items
"""
RECENT_ORDER_LINES = f"SELECT * FROM ({ORDER_LINES}) WHERE created_at_ym >= '202503' AND order_date >= '2025-03-01'"

EXTRACT_PROMO_CALENDAR = f"SELECT * FROM promo_calendar WHERE {IN_PLAN}"
EXTRACT_DAILY_SALES = f"SELECT * FROM daily_sales WHERE {IN_PLAN}"
EXTRACT_DAILY_PRICES = f"SELECT * FROM daily_prices WHERE {IN_PLAN}"
EXTRACT_STORE_ITEMS = f"SELECT DISTINCT * FROM store_items WHERE {IN_PLAN}"

_SCOPES = {
    "plan": IN_PLAN,
    "single": "customer_id = 'quorvella' AND store_id = 'webshop-00'",
    "empty": "false",
}
_EXTRACTS = {
    "calendar": "SELECT * FROM promo_calendar",
    "sales": "SELECT * FROM daily_sales",
    "prices": "SELECT * FROM daily_prices",
    "items": "SELECT DISTINCT * FROM store_items",
    "orders": f"SELECT DISTINCT order_date, sku FROM ({RECENT_ORDER_LINES})",
}
NAMED_EXTRACTS = "\nUNION ALL ".join(
    f"SELECT '{extract_name}' AS query_name, '{scope_name}' AS arguments, count(*) AS n_rows FROM ({query} WHERE {condition})"
    for extract_name, query in _EXTRACTS.items()
    for scope_name, condition in _SCOPES.items()
)


def _number(expr: str) -> str:
    pattern = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


PARSE_SALES_EXTRACT = f"""
WITH trimmed AS (
    SELECT extract_id, received_at, {SERIES_KEYS}, trim(forecast_dt, ' ') AS date_text,
           trim(sellout, ' ') AS adjusted_text, trim(sellout_raw, ' ') AS raw_text
    FROM sales_extract),
typed AS (
    SELECT *, {parse_iso_date("date_text")} AS forecast_dt,
           {_number("adjusted_text")} AS sellout, {_number("raw_text")} AS sellout_raw
    FROM trimmed)
SELECT extract_id, received_at, {SERIES_KEYS}, forecast_dt, sellout, sellout_raw,
       CASE WHEN NOT ({HAS_KEYS}) THEN 'missing_key'
            WHEN forecast_dt IS NULL THEN 'bad_date'
            WHEN sellout IS NULL AND upper(adjusted_text) NOT IN ('', 'NA', 'N/A', 'NAN') THEN 'bad_number'
            WHEN sellout_raw IS NULL AND upper(raw_text) NOT IN ('', 'NA', 'N/A', 'NAN') THEN 'bad_number'
       END AS reject_reason
FROM typed
"""
ACCEPTED_CORRECTIONS = (
    f"SELECT * FROM ({PARSE_SALES_EXTRACT}) WHERE reject_reason IS NULL"
)

UPSERT_DAILY_SALES = f"""
WITH latest AS (
    SELECT {SERIES_KEYS}, forecast_dt, sellout, sellout_raw, extract_id FROM ({ACCEPTED_CORRECTIONS})
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS}, forecast_dt ORDER BY received_at DESC, extract_id DESC) = 1)
SELECT latest.*, 'updated' AS change_kind FROM latest SEMI JOIN daily_sales USING ({SERIES_KEYS}, forecast_dt)
UNION ALL SELECT latest.*, 'inserted' FROM latest ANTI JOIN daily_sales USING ({SERIES_KEYS}, forecast_dt)
UNION ALL SELECT daily_sales.*, NULL, 'kept' FROM daily_sales ANTI JOIN latest USING ({SERIES_KEYS}, forecast_dt)
"""

DAILY_ORDER_COUNTS = f"""
SELECT order_date, sku, count(*) AS n_lines FROM ({RECENT_ORDER_LINES}) WHERE {IN_PLAN} GROUP BY ALL
"""

DAILY_ORDER_TOTALS = f"""
SELECT customer_id, order_date AS ds, count(*) AS y FROM ({ORDER_LINES})
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
"""

RECONCILE_ORDERS_WITH_SALES = f"""
WITH ordered AS (
    SELECT {SERIES_KEYS}, order_date AS forecast_dt, count(*) AS n_lines, sum(quantity) AS units
    FROM (SELECT DISTINCT * FROM ({ORDER_LINES})) GROUP BY ALL),
recorded AS (SELECT {SERIES_KEYS}, forecast_dt, avg({finite_or_null("sellout_raw")}) AS sellout_raw FROM daily_sales GROUP BY ALL)
SELECT {SERIES_KEYS}, forecast_dt, coalesce(n_lines, 0) AS n_lines, coalesce(units, 0)::BIGINT AS ordered_units,
       sellout_raw, sellout_raw - coalesce(units, 0) AS difference
FROM ordered FULL JOIN recorded USING ({SERIES_KEYS}, forecast_dt)
WHERE {HAS_KEYS} AND forecast_dt >= '2025-01-01'
"""

APPROX_BEST_SELLERS = f"""
SELECT {SERIES_KEYS}, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM ({ORDER_LINES}) WHERE {HAS_KEYS} GROUP BY {SERIES_KEYS}
QUALIFY approx_lines * 1000 >= total_lines
"""

EXACT_ORDER_CARDINALITIES = f"""
SELECT customer_id, created_at_ym, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT ({SERIES_KEYS})) FILTER ({HAS_KEYS}) AS n_series
FROM ({ORDER_LINES}) WHERE customer_id IS NOT NULL AND created_at_ym IS NOT NULL
GROUP BY GROUPING SETS ((customer_id, created_at_ym), (customer_id), (created_at_ym))
"""
