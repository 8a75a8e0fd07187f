"""DuckDB SQL fragments shared by the reference queries."""

SERIES_KEYS = "customer_id, store_id, sku"
HAS_KEYS = "customer_id IS NOT NULL AND store_id IS NOT NULL AND sku IS NOT NULL"
CONCATENATED_KEYS = "(customer_id || '_' || store_id || '_' || sku)"
IN_PLAN = """customer_id IN (SELECT customer_id FROM experiment_plan)
    AND store_id IN (SELECT store_id FROM experiment_plan)"""
CALENDAR_PARTS = """year(forecast_dt)::INT AS year, month(forecast_dt)::INT AS month, week(forecast_dt)::INT AS week,
    day(forecast_dt)::INT AS day, (isodow(forecast_dt) - 1)::INT AS weekday"""


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def snap_to_zero(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-6 THEN 0 ELSE {expr} END"


def parse_iso_date(expr: str) -> str:
    pattern = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) AND {expr} >= '1900' THEN try_cast({expr} AS DATE) END"
