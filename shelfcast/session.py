"""Spark session configuration, partitioning helpers and scratch space on shared storage."""

import atexit
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import DATE
from shelfcast.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_GROUP_ROWS = "spark.shelfcast.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.shelfcast.maxBroadcastBytes"
MIN_SPLITS = "spark.sql.files.minPartitionNum"
ROWS_PER_TASK = "spark.shelfcast.rowsPerTask"

# These settings affect performance only, never results.
RUNTIME_DEFAULTS = {
    # Reuse a single shuffle by series for the (series, day) join, the window functions and model fitting.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Split join partitions skewed by a large store or SKU, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The panel's window functions already sort by series, so aggregating by series needs no extra sort.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Per-session class loaders would force every stream and batch to recompile its expressions.
    "spark.sql.artifact.isolation.enabled": "false",
    # Daily tables compress to 1-2 bytes per row. Based on file size alone, Spark would broadcast millions
    # of rows, and the default 4 MB minimum split size would leave most cores idle.
    "spark.sql.sources.fileCompressionFactor": "30",
    "spark.sql.files.openCostInBytes": "64k",
    # Streams never drop late data, so state is unbounded and needs an off-heap store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static configs, which can only be set at startup. Jobs run many short actions over the same expressions.
STARTUP_DEFAULTS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_own_stages: ContextVar[list[str]] = ContextVar("own_stages")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**STARTUP_DEFAULTS, **(conf or {})}
    )
    return tune((builder.master(master) if master else builder).getOrCreate())


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults without overriding configs that are already set."""
    for name, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group in a single task. The default covers 55 years of a daily series."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "20000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a table of keys."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target rows per task for sorting, joining or aggregating a daily table."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def partitions_for(spark: SparkSession, n_rows: float) -> int | None:
    """Return the shuffle partition count for ``n_rows`` rows, or None if Spark's default is sufficient.

    Spark's partition count is fixed, and adaptive query execution (AQE) only lowers it, based on compressed size.
    Daily rows are dozens of times larger in a sort than in a shuffle, so task memory would grow with the table.
    """
    required_partitions = math.ceil(n_rows / rows_per_task(spark))
    n_cores = spark.sparkContext.defaultParallelism
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(n_cores, default_partitions):
        return None
    # A join would reshuffle its inputs if they had fewer partitions than the default.
    return max(default_partitions, math.ceil(required_partitions / n_cores) * n_cores)


def repartition_if_needed(
    rows: DataFrame, n_partitions: int | None, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys`` if ``partitions_for`` returned a partition count.

    In a join, only the smaller side needs this. The other side is shuffled to match, unless the smaller side is
    broadcast. Without a join hint, Spark may still switch to a broadcast join and coalesce the other side's partitions.
    """
    return rows.repartition(n_partitions, *keys) if n_partitions else rows


def repartition_across_cores(
    rows: DataFrame,
    keys: Sequence[str],
    tasks_per_core: int = 1,
    at_least: int | None = None,
) -> DataFrame:
    """Repartition by ``keys`` across all cores, for work that is compute-heavy relative to its input size.

    AQE sizes partitions by bytes and would coalesce them without an explicit partition count.
    """
    spark = rows.sparkSession
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    return rows.repartition(
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")), n_tasks, at_least or 0
        ),
        *keys,
    )


def scan_with_row_based_splits(
    spark: SparkSession,
    locations: Sequence[str],
    load: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read the columnar files at ``locations`` with ``load``, sizing splits by row count for large daily tables.

    Spark gives each core one split of up to 128 MB, which can hold a hundred million daily rows. A task that writes
    to over 200 shuffle partitions sorts all of its rows in memory. A split cannot be smaller than a row group.
    """
    df = load(spark)
    n_cores = spark.sparkContext.defaultParallelism
    if DATE not in df.columns:
        return df
    # Skip the row count for small tables.
    if sum(
        files.size_bytes(spark, location) for location in locations
    ) <= n_cores * rows_per_task(spark):
        return df
    if (n_splits := math.ceil(df.count() / rows_per_task(spark))) <= n_cores:
        return df
    # Split sizes come from the session that opened the files, so use a separate one to avoid affecting other scans.
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    scan_session.conf.set(
        MIN_SPLITS, max(n_splits, int(spark.conf.get(MIN_SPLITS, "1")))
    )
    # The union binds the result to the caller's session, and the optimizer prunes the empty side.
    return df.limit(0).union(load(scan_session))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that all executors can access and that survives executor loss.

    ``spark.checkpoint.dir`` is required except in local mode, which falls back to a temp directory deleted on exit.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="shelfcast-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        spark.sparkContext.setCheckpointDir(temp_dir.name)
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, to avoid recomputation on reuse or executor loss."""
    spark = spark or rows.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    rows.write.parquet(staging_dir, mode="errorifexists")
    _own_stages.get([]).append(staging_dir)
    return scan_with_row_based_splits(
        spark,
        [staging_dir],
        lambda session: session.read.schema(rows.schema).parquet(staging_dir),
    )


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the staging directories that ``materialize`` created within this context."""
    token = _own_stages.set(staging_dirs := [])
    try:
        yield
    finally:
        _own_stages.reset(token)
        for staging_dir in staging_dirs:
            fs, path = files.resolve_hadoop_path(spark, staging_dir)
            fs.delete(path, True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads, so that small Spark jobs do not underutilize the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
