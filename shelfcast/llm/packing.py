"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces are hash-partitioned into pools of a few thousand, each a representative sample of the corpus' lengths. An
island-model genetic algorithm packs each pool, with islands in separate tasks. Between epochs, a shuffle migrates
each island's best packing to the next island in a ring. The search uses only lengths; tokens are shuffled once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.grouping_ga import Island
from shelfcast.llm.staging import broadcast_helper, staged
from shelfcast.llm.texts import sizes_to_bounds, id_and_text, slice_batches
from shelfcast.llm.tokenizer import ENCODE_BYTES, Encoder, ids_as_bytes
from shelfcast.session import materialize, repartition_across_cores

_POPULATION_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "bins": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Packing is deterministic for the same settings and pieces.

    Attributes:
        pool_pieces: Average number of pieces per pool. Each pool wastes about half a sequence.
        children: Number of offspring per island per epoch.
    """

    pool_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 100
    seed: int = 0


def chunk_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Encode each document and split it into pieces of ``capacity`` tokens, with any remainder in the first piece.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` in the document, ``length`` and ``ids`` as little-endian 32-bit
    bytes. Null or empty text encodes to just the EOS id. Duplicates and rows with a null id are chunked as usual.
    """
    encoder_bc = broadcast_helper(docs.sparkSession, encoder)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=ENCODE_BYTES):
            ids, bounds = encoder_bc.value.encode(batch["text"])
            n_full, remainder = np.divmod(np.diff(bounds) - 1, capacity)
            doc_idx = np.repeat(np.arange(len(n_full)), n_full + 1)
            piece_idx = np.arange(len(doc_idx)) - sizes_to_bounds(n_full + 1)[doc_idx]
            piece_bounds = sizes_to_bounds(
                np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_bounds[:-1] - bounds[doc_idx],
                    "length": np.diff(piece_bounds),
                    "ids": ids_as_bytes(ids, piece_bounds),
                }
            )

    return id_and_text(docs).mapInArrow(
        chunk_partition, "doc_id long, piece int, start long, length long, ids binary"
    )


@staged
def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, heuristically minimising the number of sequences.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are preserved.
    Offsets are contiguous from 0. Every row gets its own slot, including duplicates and rows with a null ``doc_id``.
    Pieces of equal length are ordered by ``doc_id`` and ``piece``.
    """
    rows = materialize(
        pieces.select(
            monotonically_increasing_id().alias("row_id"), struct("*").alias("row")
        )
    )
    n_pieces, n_valid = rows.agg(
        count("*"), count_if(col("row.length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_pools = max(1, math.ceil(n_pieces / evolution.pool_pieces))
    pool_id = pmod(
        xxhash64(coalesce("row.doc_id", "row_id"), "row.piece"), n_pools
    ).alias("pool")
    member = struct(
        col("row.length").cast("int").alias("length"),
        "row.doc_id",
        "row.piece",
        "row_id",
    )
    pools = materialize(
        rows.groupBy(pool_id).agg(
            sort_array(collect_list(member), asc=False).alias("members")
        )
    )

    best = (
        _evolve(pools, capacity, evolution)
        .groupBy("pool")
        .agg(F.min(struct(array_max("bins"), "bins")))
    )
    packed = pools.join(best.toDF("pool", "best"), "pool").withColumn(
        "bins", col("best.bins")
    )
    slots = packed.select("pool", inline(arrays_zip("members", "bins")))
    slots = slots.select(
        "members.*",
        (col("bins").cast("long") * n_pools + col("pool")).alias("sequence_id"),
    )
    running_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "row_id")
    )
    slots = slots.select(
        "row_id", "sequence_id", (running_length - col("length")).alias("offset")
    )

    packed_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return rows.join(slots, "row_id").select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into sequences, with ``pieces`` metadata for attention masking."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _evolve(pools: DataFrame, capacity: int, evolution: EvolutionConfig) -> DataFrame:
    """Run the genetic algorithm and return the final population of every island."""
    individuals = pools.select(
        "pool",
        explode(sequence(lit(0), lit(evolution.islands - 1))).alias("island"),
        col("members.length").alias("lengths"),
    )
    for epoch in range(evolution.epochs):
        islands = repartition_across_cores(individuals, ["pool", "island"]).groupBy(
            "pool", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_fn(epoch, capacity, evolution),
            from_arrow_schema(_POPULATION_SCHEMA),
        )
    return individuals


def _make_epoch_fn(epoch: int, capacity: int, evolution: EvolutionConfig):
    def evolve_island(individuals: pa.Table) -> pa.Table:
        pool_id = individuals["pool"][0].as_py()
        island_id = individuals["island"][0].as_py()
        lengths = individuals["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([evolution.seed, pool_id, island_id, epoch]),
        )
        if epoch:
            population = [bins.values.to_numpy() for bins in individuals["bins"]]
        else:
            population = island.founders(evolution.population)
        survivors = island.evolve(population, evolution.population, evolution.children)
        assignments = [(island_id, bins) for bins in survivors] + [
            ((island_id + 1) % evolution.islands, survivors[0])
        ]
        rows = [
            {"pool": pool_id, "island": target, "lengths": lengths, "bins": bins}
            for target, bins in assignments
        ]
        return pa.Table.from_pylist(rows, _POPULATION_SCHEMA)

    return evolve_island
