"""Queries that extract source data and upsert sales corrections."""

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfcast.columns import MEASURE_COLS, SERIES_DAY_KEYS
from shelfcast.jobs import extract, ingest
from shelfcast.operators import orders
from shelfcast.operators.scope import Ids, Scope
from shelfcast.plans import inputs
from shelfcast.session import run_concurrently, materialize, new_scratch_path
from shelfcast.sources.warehouse import Warehouse

FLAGSHIP_STORE = Scope("quorvella", "webshop-00")


def _scope_to_arguments(scope: Scope) -> dict[str, Ids]:
    return {"customers": scope.customers, "stores": scope.stores}


def named_extracts(
    spark: SparkSession, data_dir: str, single_store: Scope = FLAGSHIP_STORE
) -> DataFrame:
    """Save every extract for the plan, single-store and empty scopes, and return the row count of each."""
    source = Warehouse.tuned(spark, data_dir)
    output_dir = new_scratch_path(spark, "extracts")
    scopes = {
        "plan": inputs.get_planned_scope(source),
        "single": single_store,
        "empty": Scope([], []),
    }

    def save_and_count(extract_name: str, scope_name: str) -> DataFrame:
        extract_df = extract.save_extract(
            source,
            extract_name,
            _scope_to_arguments(scopes[scope_name]),
            f"{output_dir}/{extract_name}/{scope_name}",
        )
        return extract_df.select(lit(extract_name), lit(scope_name), count("*")).toDF(
            "query_name", "arguments", "n_rows"
        )

    jobs = (
        partial(save_and_count, extract_name, scope_name)
        for extract_name, scope_name in product(extract.EXTRACTS, scopes)
    )
    return reduce(DataFrame.union, run_concurrently(spark, *jobs))


def _run_planned_extract(
    spark: SparkSession, data_dir: str, extract_name: str
) -> DataFrame:
    source = Warehouse.tuned(spark, data_dir)
    return extract.run_extract(
        source, extract_name, _scope_to_arguments(inputs.get_planned_scope(source))
    )


def extract_promo_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the promotion calendar for the planned customers and stores."""
    return _run_planned_extract(spark, data_dir, "calendar")


def extract_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily sales for the planned customers and stores."""
    return _run_planned_extract(spark, data_dir, "sales")


def extract_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily prices and discounts for the planned customers and stores."""
    return _run_planned_extract(spark, data_dir, "prices")


def extract_store_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct items for the planned customers and stores."""
    return _run_planned_extract(spark, data_dir, "items")


def parse_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw sales extract into typed columns, and quarantine malformed rows with a reject reason."""
    raw_df = Warehouse.tuned(spark, data_dir).read("sales_extract")
    parsed_df = ingest.validate_extract(
        raw_df, Warehouse.scratch(spark, "parsed-sales")
    )
    return parsed_df.select(*raw_df.columns, "reject_reason")


def upsert_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected sales into a copy of the daily sales, keeping the latest record per key."""
    source = Warehouse.tuned(spark, data_dir)
    target = Warehouse.scratch(spark, "sales").copy_from(source, "daily_sales")
    merged = ingest.upsert_sales(
        materialize(inputs.load_accepted_corrections(source)), target
    )
    return merged.select(
        *SERIES_DAY_KEYS, *MEASURE_COLS, "extract_id", "change_kind"
    ).fillna("kept", ["change_kind"])


def daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per day and SKU across the planned stores, sorted by date."""
    source = Warehouse.tuned(spark, data_dir)
    return extract.count_orders(
        source, source.read("experiment_plan"), extract.ORDERS_SINCE
    ).counts


def daily_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per customer and day, in the input schema of a univariate model."""
    return orders.count_daily_lines_by_customer(
        Warehouse.tuned(spark, data_dir).read("order_items")
    )


def reconcile_orders_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ordered units with recorded sales per series and day, to validate the label against its source."""
    source = Warehouse.tuned(spark, data_dir)
    order_lines = source.read("order_items")
    sales = source.read("daily_sales")
    return orders.reconcile_with_sales(order_lines, sales, inputs.ORDER_HISTORY_START)


def approx_order_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and active series counts per customer and month, for sizing experiments."""
    return orders.estimate_cardinalities(
        Warehouse.tuned(spark, data_dir).read("order_items")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with at least 0.1% of all order lines, which are the top candidates for dedicated models."""
    return orders.find_best_sellers(
        Warehouse.tuned(spark, data_dir).read("order_items")
    )
