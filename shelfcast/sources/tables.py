"""Output tables with atomic commits, safe against job failures and retries.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode duplicates rows when
a job is retried. Here each write goes to a new ``commit=N`` directory and becomes visible only once its marker in
``_commits`` exists. Commits are immutable, so a DataFrame read before a write keeps a consistent snapshot.
Concurrent writers to the same table are not supported.
"""

import dataclasses
import hashlib
import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfcast.session import partitions_for, rows_per_task, scan_with_row_based_splits
from shelfcast.sources import files
from shelfcast.sources.conform import conform_to_schema
from shelfcast.sources.formats import PARQUET
from shelfcast.sources.schemas import TableSpec

MAX_SMALL_COMMITS = 24
# The commit kind produced by compacting a sequence of merges or a sequence of appends.
_COMPACTION_KINDS = {"merge": "fold", "append": "bundle"}
_PROPERTIES = "_properties.json"


class Commit(NamedTuple):
    """A completed write. ``kind`` is 'replace', 'append', 'merge', or a value from ``_COMPACTION_KINDS``."""

    number: int
    kind: str
    label: str


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of commits, each of which overwrites, appends or upserts rows."""

    spark: SparkSession
    path: str
    spec: TableSpec
    label: str = ""

    def once(self, label: str) -> Self:
        """Return an idempotent handle that skips its write if a commit with this label already exists."""
        return dataclasses.replace(
            self, label=hashlib.sha256(label.encode()).hexdigest()[:32]
        )

    def commits(self) -> list[Commit]:
        markers = (
            name.split("-")
            for name in files.list_names(self.spark, f"{self.path}/_commits")
        )
        return sorted(
            Commit(int(number), kind, label) for number, kind, label in markers
        )

    def exists(self) -> bool:
        return bool(self.commits())

    def labelled_commit(self, commits: list[Commit] | None = None) -> Commit | None:
        """Return the commit with this handle's label, if any."""
        if not self.label:
            return None
        return next(
            (
                c
                for c in (self.commits() if commits is None else commits)
                if c.label == self.label
            ),
            None,
        )

    def folder(self, commit: Commit) -> str:
        """Return the directory containing a commit's data files."""
        return f"{self.path}/commit={commit.number}"

    def read(
        self, scan_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot, which is empty if nothing has been committed.

        ``scan_filter`` filters rows by key. It is applied to the scans, so merges are resolved only for matching rows.
        """
        commits = _get_active_commits(self.commits())
        df = scan_filter(self._scan(commits))
        if merge_commits := [
            commit for commit in commits[1:] if commit.kind in ("merge", "fold")
        ]:
            upserts_df, key_cols = scan_filter(self._scan(merge_commits)), list(
                self.spec.key
            )
            if n_partitions := self._partitions_for(df, commits):
                # A null-safe join cannot reuse partitioning by its join keys, so partition by their hash instead.
                df, upserts_df = (
                    side.withColumn("key_hash", xxhash64(*key_cols))
                    for side in (df, upserts_df)
                )
                upserts_df, key_cols = upserts_df.repartition(
                    n_partitions, "key_hash"
                ), [*key_cols, "key_hash"]
            upserts_by_key = upserts_df.groupBy(
                [col(name).alias(f"merged_{name}") for name in key_cols]
            )
            latest_merges_df = upserts_by_key.agg(F.max("commit").alias("merged_in"))
            join_conditions = [
                col(name).eqNullSafe(col(f"merged_{name}")) for name in self.spec.key
            ]
            if n_partitions:
                join_conditions.append(col("key_hash") == col("merged_key_hash"))
            df = df.join(
                latest_merges_df,
                [*join_conditions, col("commit") < col("merged_in")],
                "left_anti",
            )
        return df.select(self.spec.schema.names)

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows written by a single commit."""
        return self._scan([commit]).select(self.spec.schema.names)

    def lookup(self, *values: str) -> DataFrame:
        """Read the rows whose ``lookup_by`` columns equal ``values``, pruning shards that cannot contain them."""
        predicate = col("shard").isin(
            [
                _compute_shard_id(n_shards, *map(lit, values))
                for n_shards in self._shard_counts()
            ]
        )
        for name, value in zip(self.spec.lookup_by, values, strict=True):
            predicate &= col(name) == value
        return self.read(lambda df: df.filter(predicate))

    def properties(self) -> dict[str, str]:
        """Return the provenance metadata stored with the latest replace commit."""
        replace_commits = [
            commit for commit in self.commits() if commit.kind == "replace"
        ]
        location = (
            replace_commits and f"{self.folder(replace_commits[-1])}/{_PROPERTIES}"
        )
        if location and files.exists(self.spark, location):
            return json.loads(files.read_text(self.spark, location))
        return {}

    def replace(
        self, df: DataFrame, properties: Mapping[str, str] | None = None
    ) -> Commit:
        """Overwrite the table with ``df``. Readers see the previous snapshot until the write commits."""
        return self._commit(df, "replace", properties)

    def append(self, df: DataFrame) -> Commit:
        """Append ``df`` to the table."""
        return self._add(df, "append")

    def append_missing(self, df: DataFrame) -> Commit:
        """Append the rows whose key is not already in the table. ``df`` should be cheap to recompute.

        Only the keys are compared at first. If all are new, the rows, which may hold entire models, are not shuffled.
        """
        if self.exists():
            key_cols = list(self.spec.key)
            existing_keys_df = self.read().select(key_cols).distinct()
            if (
                not df.select(key_cols)
                .distinct()
                .join(existing_keys_df, key_cols, "left_semi")
                .isEmpty()
            ):
                df = df.join(existing_keys_df, key_cols, "left_anti")
        return self.append(df)

    def merge(self, df: DataFrame) -> Commit:
        """Upsert ``df``, superseding all earlier rows with the same key. Only ``df`` is written (merge-on-read)."""
        if not self.spec.key:
            raise ValueError(f"{self.path} has no key to merge by")
        return self._add(df, "merge")

    def compact(self) -> Commit:
        """Compact all commits into one, so that reads are a plain scan again."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return self.replace(self.read(), self.properties())

    def _partitions_for(self, df: DataFrame, commits: list[Commit]) -> int | None:
        """Return the partition count for the merge-on-read join. Small tables skip the row count and return None."""
        n_bytes = sum(
            files.size_bytes(self.spark, self.folder(commit)) for commit in commits
        )
        return (
            partitions_for(self.spark, 2 * df.count())
            if n_bytes > rows_per_task(self.spark)
            else None
        )

    def _add(self, df: DataFrame, kind: str) -> Commit:
        """Commit an append or merge. Each delta slows reads, so compact once ``MAX_SMALL_COMMITS`` accumulate.

        The base commit is rewritten only if the deltas have grown as large as it, or mix appends and merges.
        """
        commits = self.commits()
        new_commit = self._commit(df, kind, commits=commits)
        base, *deltas = _get_active_commits(sorted({*commits, new_commit}))
        if sum(commit.kind == kind for commit in deltas) >= MAX_SMALL_COMMITS:
            base_size, *delta_sizes = (
                files.size_bytes(self.spark, self.folder(commit))
                for commit in (base, *deltas)
            )
            unlabelled = dataclasses.replace(self, label="")
            if sum(delta_sizes) >= base_size or any(
                commit.kind not in (kind, _COMPACTION_KINDS[kind]) for commit in deltas
            ):
                unlabelled.compact()
            else:
                unlabelled._commit(
                    self.read(
                        lambda scan_df: scan_df.filter(col("commit") > base.number)
                    ),
                    _COMPACTION_KINDS[kind],
                )
        return new_commit

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        properties: Mapping[str, str] | None = None,
        commits: list[Commit] | None = None,
    ) -> Commit:
        commits = self.commits() if commits is None else commits
        if existing_commit := self.labelled_commit(commits):
            return existing_commit
        commit = Commit(commits[-1].number + 1 if commits else 1, kind, self.label)
        # Failed writes leave directories without a commit marker, so skip their numbers.
        while files.exists(self.spark, self._new_folder(commit)):
            commit = commit._replace(number=commit.number + 1)

        self._write(conform_to_schema(df, self.spec, self.path), commit)
        if properties:
            files.create_text(
                self.spark,
                f"{self.folder(commit)}/{_PROPERTIES}",
                json.dumps(properties),
            )
        files.create_text(
            self.spark,
            f"{self.path}/_commits/{commit.number:08d}-{kind}-{commit.label}",
        )
        return commit

    def _new_folder(self, commit: Commit) -> str:
        return self.folder(commit)

    def _write(self, df: DataFrame, commit: Commit) -> None:
        file_format = self.spec.file_format
        partition_cols = []
        if self.spec.lookup_by:
            partition_cols = ["shard"]
            shard_id = _compute_shard_id(self._shards_for(df), *self.spec.lookup_by)
            df = df.withColumn("shard", shard_id).hint("rebalance", "shard")
            df = df.sortWithinPartitions("shard", *self.spec.lookup_by)
        df.write.save(
            self._new_folder(commit),
            file_format.name,
            partitionBy=partition_cols,
            **file_format.write_options,
        )

    def _shard_counts(self) -> list[int]:
        """Return the possible shard counts for a commit, in ascending order."""
        max_shards = self.spec.n_shards
        return (
            [1 << bits for bits in range(max_shards.bit_length())]
            if self.spec.rows_per_shard
            else [max_shards]
        )

    def _shards_for(self, df: DataFrame) -> int:
        *smaller_counts, max_shards = self._shard_counts()
        required_shards = (
            df.count() / self.spec.rows_per_shard if smaller_counts else max_shards
        )
        return next(
            (n_shards for n_shards in smaller_counts if n_shards >= required_shards),
            max_shards,
        )

    def _scan(self, commits: list[Commit]) -> DataFrame:
        schema = StructType(list(self.spec.schema)).add("commit", "integer")
        if self.spec.lookup_by:
            schema.add("shard", "integer")
        if not commits:
            # The optimizer recognizes this as an empty relation and eliminates any join with it.
            empty_df = self.spark.range(0).filter(lit(False))
            return empty_df.select(
                [lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        file_format = self.spec.file_format
        commit_dirs = [self.folder(commit) for commit in commits]

        def load(session: SparkSession) -> DataFrame:
            return session.read.load(
                commit_dirs,
                file_format.name,
                schema,
                basePath=self.path,
                **file_format.read_options,
            )

        # Skip row-based splits: counting would open every shard of a sharded table, or fully parse a text format.
        if self.spec.lookup_by or file_format is not PARQUET:
            return load(self.spark)
        return scan_with_row_based_splits(self.spark, commit_dirs, load)


class Export(Table):
    """A table for external tools, with its latest snapshot stored as numbered part files directly under ``path``.

    New files are fully staged before they overwrite the old ones, and any leftover old files are truncated.
    Unlike Spark's overwrite mode, this preserves unrelated files in the directory. A DataFrame read before a
    replace must not be used afterwards.
    """

    def folder(self, commit: Commit) -> str:
        return self.path

    def _new_folder(self, commit: Commit) -> str:
        return f"{self.path}/_incoming/{commit.number}"

    def _write(self, df: DataFrame, commit: Commit) -> None:
        if commit.kind != "replace":
            raise ValueError(f"{self.path} is an export, and can only be replaced")
        super()._write(df, commit)
        staging_dir = self._new_folder(commit)
        suffix = self.spec.file_format.name
        part_files = (
            name
            for name in files.list_names(self.spark, staging_dir)
            if name.startswith("part-")
        )
        names = sorted(part_files, key=lambda name: (int(name.split("-")[1]), name))
        for stale_index in range(len(names), len(self._own_files())):
            names.append(f"empty-{stale_index}")
            files.create_text(self.spark, f"{staging_dir}/{names[-1]}")
        moves = {
            f"{self.path}/part-{number:07d}.{suffix}": f"{staging_dir}/{name}"
            for number, name in enumerate(names)
        }
        files.replace_files(self.spark, moves)

    def _own_files(self) -> list[str]:
        pattern = rf"part-\d{{7}}\.{self.spec.file_format.name}"
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if re.fullmatch(pattern, name)
        ]

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return super()._scan(commits)
        file_format = self.spec.file_format
        return self.spark.read.load(
            self._own_files(),
            file_format.name,
            self.spec.schema,
            **file_format.read_options,
        )


def _compute_shard_id(n_shards: int, *cols: Column | str) -> Column:
    return pmod(xxhash64(*cols), n_shards).cast("int")


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the current snapshot's commits: the latest replace, plus its deltas from the latest compaction onward."""

    def slice_from_last(commits: list[Commit], *kinds: str) -> list[Commit]:
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.kind in kinds),
                default=0,
            ) :
        ]

    commits = slice_from_last(commits, "replace")
    return commits[:1] + slice_from_last(commits[1:], *_COMPACTION_KINDS.values())
