"""Filter tables to the customers and stores in the plan."""

import dataclasses
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfcast.columns import SERIES_KEYS, STORE_KEYS
from shelfcast.operators.narrowing import KeySet
from shelfcast.session import materialize

MAX_LISTED_IDS = 2000

Ids = str | Collection[str] | DataFrame


@dataclass(frozen=True)
class Scope:
    """A filter on customers and stores, each given as an ID, a collection of IDs or a single-column DataFrame.

    The two filters are independent: a selected store ID matches under every selected customer that has it.
    """

    customers: Ids
    stores: Ids
    wanted_keys: DataFrame | None = None

    @classmethod
    def of_plan(cls, plan: DataFrame, max_listed: int = MAX_LISTED_IDS) -> Self:
        """Build a scope from the plan's customers and stores.

        Up to ``max_listed`` distinct IDs per key are collected for predicate pushdown. Larger sets stay DataFrames.
        """
        first_rows = plan.select(STORE_KEYS).take(max_listed + 1)
        if len(first_rows) <= max_listed:
            return cls(
                [row.customer_id for row in first_rows],
                [row.store_id for row in first_rows],
            )

        def get_distinct_ids(key: str) -> Ids:
            distinct_df = materialize(plan.select(key).distinct())
            collected_ids = [row[key] for row in distinct_df.take(max_listed + 1)]
            return collected_ids if len(collected_ids) <= max_listed else distinct_df

        return cls(*map(get_distinct_ids, STORE_KEYS))

    def narrowed_to(self, keys: DataFrame) -> Self:
        """Return a copy that limits processing to the series matching a row of ``keys`` on all of its columns."""
        return dataclasses.replace(self, wanted_keys=keys)

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the scope. Joins handle skew, so no task gets all rows of a large customer or store."""
        return reduce(
            lambda acc, key_set: key_set.matching(acc), self._key_sets, self.prune(df)
        )

    def prune(self, df: DataFrame) -> DataFrame:
        """Apply only the ID list filters, which need no join and are pushed down to the scan."""
        return reduce(DataFrame.where, self._conditions, df)

    def series_table(self, df: DataFrame) -> DataFrame | None:
        """Combine the DataFrame filters into one table of series keys, or return None if ``prune`` is sufficient.

        Data that is already being shuffled by series can join this table without an extra shuffle per filter.
        """
        if self.is_listed and (
            self.wanted_keys is None or self.wanted_keys.columns == SERIES_KEYS
        ):
            return self.wanted_keys
        return materialize(self.apply(df.select(SERIES_KEYS).distinct()))

    @property
    def is_listed(self) -> bool:
        """Whether ``prune`` applies both the customer filter and the store filter."""
        return len(self._conditions) == len(self._ids)

    @property
    def _ids(self) -> dict[str, Ids]:
        return {"store_id": self.stores, "customer_id": self.customers}

    @cached_property
    def _conditions(self) -> list[Column]:
        return [
            _is_listed(column, ids)
            for column, ids in self._ids.items()
            if not isinstance(ids, DataFrame)
        ]

    @cached_property
    def _key_sets(self) -> list[KeySet]:
        id_tables = [
            ids.toDF(column)
            for column, ids in self._ids.items()
            if isinstance(ids, DataFrame)
        ]
        return [
            KeySet.of(keys, skewed=True)
            for keys in (*id_tables, self.wanted_keys)
            if keys is not None
        ]


def _is_listed(column: str, ids: str | Collection[str]) -> Column:
    allowed_ids = {ids} if isinstance(ids, str) else set(ids) - {None}
    if not all(isinstance(value, str) for value in allowed_ids):
        raise TypeError(f"Every {column} must be text")
    return col(column).isin(sorted(allowed_ids))
