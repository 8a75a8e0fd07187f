"""Named source queries, parameterized by customers and stores."""

import datetime
import inspect
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from shelfcast.operators import orders
from shelfcast.operators.scope import Ids, Scope
from shelfcast.operators.tasks import get_distinct_items
from shelfcast.session import materialize
from shelfcast.sources.schemas import TABLES
from shelfcast.sources.warehouse import Source

log = logging.getLogger(__name__)

ORDERS_SINCE = datetime.date(2025, 3, 1)

Extract = Callable[..., DataFrame]


def make_table_extract(table_name: str) -> Extract:
    """Create an extract that selects a table's required columns for the given customers and stores."""

    def extract(source: Source, customers: Ids, stores: Ids) -> DataFrame:
        return Scope(customers, stores).apply(
            source.read(table_name).select(TABLES[table_name].required)
        )

    return extract


def make_sql_extract(table_name: str, query: str) -> Extract:
    """Create a SQL extract, where ``{rows}`` is the table's in-scope rows and ``:name`` is a named parameter.

    Arguments are passed as bind parameters and never interpolated into the SQL text.
    """

    def extract(
        source: Source, customers: Ids, stores: Ids, **params: object
    ) -> DataFrame:
        return source.spark.sql(
            query,
            args=params,
            rows=make_table_extract(table_name)(source, customers, stores),
        )

    return extract


def _extract_items(source: Source, customers: Ids, stores: Ids) -> DataFrame:
    return get_distinct_items(source.read("store_items"), Scope(customers, stores))


def _extract_orders(
    source: Source, customers: Ids, stores: Ids, since: datetime.date = ORDERS_SINCE
) -> DataFrame:
    return orders.count_daily_lines_by_sku(
        source.read("order_items"), Scope(customers, stores), since
    )


EXTRACTS: Mapping[str, Extract] = {
    "calendar": make_table_extract("promo_calendar"),
    "sales": make_table_extract("daily_sales"),
    "prices": make_table_extract("daily_prices"),
    "items": _extract_items,
    "orders": _extract_orders,
}


def run_extract(
    source: Source,
    name: str,
    query_args: Mapping[str, object],
    extracts: Mapping[str, Extract] = EXTRACTS,
) -> DataFrame:
    """Run the named query and return its result. Every query takes ``customers`` and ``stores``."""
    if name not in extracts:
        raise ValueError(f"Unknown extract {name!r}; use one of {sorted(extracts)}")
    try:
        inspect.signature(extracts[name]).bind(source, **query_args)
    except TypeError as error:
        raise ValueError(f"Extract {name!r}: {error}") from None
    return extracts[name](source, **query_args)


def save_extract(
    source: Source,
    name: str,
    query_args: Mapping[str, object],
    output_dir: str,
    extracts: Mapping[str, Extract] = EXTRACTS,
) -> DataFrame:
    """Write the named query's result as Parquet to a new directory, and return the saved data."""
    result_df = run_extract(source, name, query_args, extracts)
    result_df.write.parquet(output_dir)
    return source.spark.read.schema(result_df.schema).parquet(output_dir)


@dataclass(frozen=True)
class OrderCounts:
    """Daily order line counts and the number of lines excluded because of invalid timestamps."""

    counts: DataFrame
    n_unusable_times: int


def count_orders(source: Source, plan: DataFrame, since: datetime.date) -> OrderCounts:
    """Count the planned stores' order lines per day and SKU, and report how many have invalid timestamps."""
    order_lines_df = orders.filter_order_lines_from_month(
        source.read("order_items"), since
    )
    counts_df = materialize(
        orders.count_lines_by_day_and_sku(order_lines_df, Scope.of_plan(plan))
    )
    n_invalid = (
        counts_df.filter(isnull("order_date")).agg(F.sum("n_lines")).first()[0] or 0
    )
    log.log(
        logging.WARNING if n_invalid else logging.INFO,
        "%d order lines have no usable time",
        n_invalid,
    )
    return OrderCounts(
        counts_df.filter(col("order_date") >= since).orderBy("order_date", "sku"),
        n_invalid,
    )
