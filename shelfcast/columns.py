"""Column groups and names shared by all jobs.

A *series* is one product in one store of one customer (a brand). A *fold* is a series with one validation
window. A *task* is a fold with one model type, and a *run* is one attempt at a task.
"""

STORE_KEYS = ["customer_id", "store_id"]
SERIES_KEYS = [*STORE_KEYS, "sku"]
DATE = "forecast_dt"
SERIES_DAY_KEYS = [*SERIES_KEYS, DATE]
VALIDATION_WINDOW_COLS = ["val_start", "val_end"]
FOLD_KEYS = [*SERIES_KEYS, *VALIDATION_WINDOW_COLS]
TASK_KEYS = [*FOLD_KEYS, "model_type"]

PROMOTION_COLS = ["promotion_target_day", "promotion_day_type", "discount_rate"]
LABEL = "sellout_raw"
MEASURE_COLS = ["sellout", LABEL]
CALENDAR_COLS = ["year", "month", "week", "day", "weekday"]
PANEL_COLS = [*SERIES_DAY_KEYS, *PROMOTION_COLS, *MEASURE_COLS, *CALENDAR_COLS]
PRICE_COLS = [
    "max_price",
    "today_price",
    "discount_value_skudiscount",
    "discount_rate_skudiscount",
    "discount_value_alldiscount",
    "gift_price",
]

# Same-day `sellout` leaks the label, so only KNOWN_FUTURE_COLS can be used to forecast future dates.
FEATURE_COLS = (*PROMOTION_COLS, "sellout", *CALENDAR_COLS)
KNOWN_FUTURE_COLS = (*PROMOTION_COLS, *CALENDAR_COLS)

TEST_PERIOD_COLS = ["test_start_dt", "test_end_dt"]
OBSERVED_DATE_COLS = ["train_start_dt", "train_end_dt", *TEST_PERIOD_COLS]

# Model type and preparation identifiers used in configuration files and the run log.
LINEAR = "linear_regression"
FOREST = "random_forest"
SEASONAL = "seasonal"
CUSTOM_LINEAR = "customed_linear_regression"
BUILT_IN_TYPES = (LINEAR, FOREST, SEASONAL)
DEFAULT_PREPARATION = "pre_processing.py"
PRICE_PREPARATION = "with_prices.py"
