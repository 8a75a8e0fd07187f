"""Streaming jobs for logged runs and registered model versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import SERIES_KEYS
from shelfcast.jobs.publish import copy_models
from shelfcast.operators import runs
from shelfcast.operators.narrowing import KeySet
from shelfcast.operators.registry import get_tagged_versions
from shelfcast.sources.warehouse import Source, Warehouse
from shelfcast.streaming.batches import for_each_batch


def track_challengers(
    run_log: DataFrame, work: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Keep ``fold_winners`` and ``challengers`` up to date. The streaming state holds the best run per fold."""

    def upsert_challengers(updates: DataFrame, work: Warehouse) -> None:
        winners = work.table("fold_winners")
        winners.merge(updates.sortWithinPartitions("experiment"))
        affected_keys = KeySet.of(updates.select("experiment", *SERIES_KEYS))
        work.table("challengers").merge(
            runs.challengers(winners.read(affected_keys.matching))
        )

    return for_each_batch(
        runs.fold_winners(runs.flatten_runs(run_log)),
        "challengers",
        work,
        upsert_challengers,
        interval,
    )


def publish_versions(
    registry: DataFrame, source: Source, target: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Copy new model versions to ``published_models`` and point ``model_pointers`` at the highest per series.

    ``model_store`` is re-read from ``source`` for each micro-batch, as new versions reference newly stored models.
    """

    def publish_batch(versions: DataFrame, target: Warehouse) -> None:
        versions = versions.distinct()
        published = target.table("published_models")
        affected_series = KeySet.of(versions.select(SERIES_KEYS))
        model_store = KeySet.of(versions.select("run_id")).around(
            source.read("model_store")
        )
        copy_models(
            versions, model_store, published, published.read(affected_series.around)
        )
        pointers = (
            published.read(affected_series.matching)
            .groupBy(SERIES_KEYS)
            .agg(
                count("*").alias("n_published"),
                F.max(struct("model_version", "run_id", "model_type")).alias("newest"),
            )
        )
        target.table("model_pointers").merge(
            pointers.select(*SERIES_KEYS, "n_published", "newest.*")
        )

    version_stream = get_tagged_versions(registry).select(
        *SERIES_KEYS, "model_version", "run_id"
    )
    return for_each_batch(version_stream, "publishing", target, publish_batch, interval)
