"""Streaming sources and micro-batch execution for the streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.session import materialize, new_scratch_path, short_lived_stages
from shelfcast.sources import files
from shelfcast.sources.conform import conform_to_schema
from shelfcast.sources.formats import PARQUET
from shelfcast.sources.schemas import TABLES
from shelfcast.sources.warehouse import Warehouse


def watch_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the table's declared schema."""
    return _read_file_stream(spark, folder, TABLES[table].columns, files_per_batch)


def replay_table(source: Warehouse, table: str, n_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches to backfill a streaming job.

    Micro-batches consist of whole files, so the table is first copied to a scratch path unless it was
    delivered as enough Parquet files.
    """
    spark, spec = source.spark, TABLES[table]
    df = source.read(table).select(spec.required)
    folder, file_format = source.delivery(table) or (None, None)
    if (
        file_format is not PARQUET
        or source.table(table).exists()
        or len(df.inputFiles()) < n_batches
    ):
        folder = new_scratch_path(spark, "landing")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            folder
        )
    history = spark.read.parquet(folder)
    stream = _read_file_stream(
        spark, folder, history.schema, math.ceil(len(history.inputFiles()) / n_batches)
    )
    return conform_to_schema(stream, spec, table).select(spec.required)


def _read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None,
) -> DataFrame:
    # Raise maxFileAge: by default, Spark ignores files with a timestamp more than a week older than the newest.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def for_each_batch(
    stream: DataFrame,
    job_name: str,
    work: Warehouse,
    process_batch: Callable[[DataFrame, Warehouse], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of new or updated rows, checkpointing the job in ``work``.

    Spark replays the last batch after an interruption. To make writes idempotent, ``process_batch`` receives a
    handle on ``work`` tagged with the batch ID: committed writes are skipped and the rest are applied. If the
    checkpoint is lost, the job fails to start, as it would mistake new batches for ones it has already written.

    Args:
        interval: Trigger interval, such as "10 minutes". If omitted, the job processes all available data
            and stops.
    """
    checkpoint_path = f"{work.root}/_progress/{job_name}"
    started_marker = f"{work.root}/_streams/{job_name}"
    if files.exists(work.spark, started_marker) and not files.list_names(
        work.spark, f"{checkpoint_path}/offsets"
    ):
        raise FileNotFoundError(
            f"{job_name} has written tables, but {checkpoint_path} is gone; restore it or use a new folder"
        )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if not files.exists(work.spark, started_marker):
            files.create_text(work.spark, started_marker)
        # Materializing the batch updates the streaming state exactly once, however often `process_batch` reads it.
        # It is read back outside the streaming session, because Spark disables skew join optimization there.
        with short_lived_stages(work.spark):
            process_batch(
                materialize(batch, work.spark), work.once(f"{job_name}/{batch_id}")
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint_path)
