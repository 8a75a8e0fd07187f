"""Access tables by name, from a warehouse directory or a catalog database."""

import dataclasses
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import (
    run_concurrently,
    scan_with_row_based_splits,
    new_scratch_path,
    tune,
)
from shelfcast.sources import files
from shelfcast.sources.conform import conform_to_schema
from shelfcast.sources.formats import CSV, ORC, PARQUET, FileFormat
from shelfcast.sources.schemas import TABLES
from shelfcast.sources.tables import Export, Table

INPUT_FORMATS = (PARQUET, ORC, CSV)


@dataclass(frozen=True)
class Warehouse:
    """A directory of raw inputs, such as ``NAME.parquet``, and output tables written by the jobs, ``NAME/``."""

    spark: SparkSession
    root: str
    label: str = ""

    @classmethod
    def tuned(cls, spark: SparkSession, root: str) -> Self:
        """Create a warehouse for a predefined query, first applying ``session.tune`` to the session."""
        return cls(tune(spark), root)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Self:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, prefix))

    def once(self, label: str) -> Self:
        """Return an idempotent handle that commits at most one write per table with this label."""
        return dataclasses.replace(self, label=label)

    def table(self, name: str) -> Table:
        """Return the output table with this name. It reads as empty until its first commit."""
        spec = TABLES[name]
        table = (Export if spec.is_export else Table)(
            self.spark, f"{self.root}/{name}", spec
        )
        return table.once(self.label) if self.label else table

    def delivery(self, name: str) -> tuple[str, FileFormat] | None:
        """Return the path and format of a table's raw input, if any."""
        candidates = (
            (f"{self.root}/{name}.{file_format.name}", file_format)
            for file_format in INPUT_FORMATS
        )
        return next(
            (
                (path, file_format)
                for path, file_format in candidates
                if files.exists(self.spark, path)
            ),
            None,
        )

    def writable(self, name: str) -> Table:
        """Return the table to write to. If only a raw input exists, copy it first so its rows are not shadowed."""
        if self.delivery(name):
            self.copy_from(self, name)
        return self.table(name)

    def read(self, name: str) -> DataFrame:
        """Read the output table with its declared schema, falling back to the raw input."""
        table = self.table(name)
        if table.exists():
            return table.read()
        if not (raw_input := self.delivery(name)):
            raise FileNotFoundError(f"{self.root} has no table {name}")
        location, file_format = raw_input
        load = partial(file_format.load, location=location)
        df = (
            load(self.spark)
            if file_format is CSV
            else scan_with_row_based_splits(self.spark, [location], load)
        )
        return conform_to_schema(df, table.spec, name)

    def copy_from(self, source: "Source", *names: str) -> Self:
        """Initialize the named tables by copying them from ``source``, skipping any that already exist."""

        def copy_table(name: str) -> None:
            table = self.once("").table(name)
            if not table.exists():
                table.replace(source.read(name))

        run_concurrently(self.spark, *(partial(copy_table, name) for name in names))
        return self


@dataclass(frozen=True)
class Database:
    """Source tables registered in the session's catalog, such as a Hive metastore.

    Attributes:
        table_names: Mapping from declared table names to catalog table names, where they differ.
        column_names: Mapping from declared column names to source column names, applied to all tables.
    """

    spark: SparkSession
    name: str
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table and conform it to its declared schema."""
        df = self.spark.table(f"{self.name}.{self.table_names.get(name, name)}")
        renamed_df = df.withColumnsRenamed(
            {source: declared for declared, source in self.column_names.items()}
        )
        return conform_to_schema(renamed_df, TABLES[name], name)


# The source of a job's read-only input tables.
Source = Warehouse | Database
