"""Tests that packing places each token exactly once and that the genetic algorithm uses fewer sequences than best fit."""

from collections import defaultdict

import numpy as np
import pytest

from shelfcast.llm.grouping_ga import Island
from shelfcast.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from shelfcast.llm.tokenizer import Encoder, tokenizer_file
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    encode_texts,
    with_clashing_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
PIECE = "doc_id long, piece int, length long"


def make_triplet_lengths(n_bins):
    """Return lengths that exactly fill ``n_bins`` bins of capacity 1,000, three per bin: a known hard case for best fit."""
    first, second = (
        np.random.default_rng(0).integers([380, 251], [490, 260], (n_bins, 2)).T
    )
    return -np.sort(-np.concatenate([first, second, 1000 - first - second]))


def test_packed_sequences_preserve_all_document_tokens(spark):
    boundary_rows = [(-n, " a" * n) for n in (126, 127, 128, 255, 256)]
    rows = (
        [(i, prose(i, i % 60)) for i in range(200)]
        + boundary_rows
        + make_edge_case_rows()
    )
    capacity = 128
    expected = []
    for (doc_id, _), ids in zip(
        rows, encode_texts(BYTE_BPE, (text for _, text in rows), 0)
    ):
        offsets = [0, *reversed(range(len(ids), 0, -capacity))]
        expected += [
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(zip(offsets, offsets[1:]))
        ]

    encoder = Encoder.from_file(tokenizer_file(BYTE_BPE), end_id=0)
    packed_df = pack_pieces(
        chunk_documents(
            with_clashing_columns(documents(spark, rows)), encoder, capacity
        ),
        capacity,
    )
    tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    placements = packed_df.select(
        "doc_id", "piece", "start", "sequence_id", "offset", "length"
    ).collect()
    assert_same_rows(
        [
            (*piece, tokens[seq_id][offset : offset + n])
            for *piece, seq_id, offset, n in placements
        ],
        expected,
    )

    n_tokens = sum(len(ids) for *_, ids in expected)
    assert (
        max(map(len, tokens.values())) == capacity
        and sum(map(len, tokens.values())) == n_tokens
    )
    assert len(tokens) <= n_tokens / capacity + 5


def test_genetic_algorithm_beats_best_fit_and_is_deterministic(spark):
    lengths = make_triplet_lengths(60)
    island = Island(lengths, 1000, np.random.default_rng(0))
    pieces_df = spark.createDataFrame(
        [(i, 0, int(length)) for i, length in enumerate(lengths)], PIECE
    )
    packed_df = pack_pieces(pieces_df, 1000)
    assert (
        60
        <= packed_df.select("sequence_id").distinct().count()
        <= 63
        < 68
        <= island.cost(island.founders(1)[0])[0]
    )
    assert_same_rows(pack_pieces(pieces_df.repartition(5), 1000), packed_df)


def test_crossover_inherits_full_donor_bin_and_assigns_each_piece_once():
    island = Island(np.array([6, 5, 4, 3, 2]), 10, np.random.default_rng(0))
    child = island.crossover(
        host=np.array([0, 1, 2, 0, 1]), donor=np.array([0, 1, 0, 2, 3])
    )
    assert child[0] == child[2] != child[1] == child[3] == child[4]


def test_sequence_ids_are_unique_across_pools(spark):
    rows = [(i % 50 or None, 0, 1 + i * 7 % 20, "own") for i in range(400)]
    pieces_df = spark.createDataFrame(rows, f"{PIECE}, row_id string")
    packed_df = pack_pieces(pieces_df, 20, EvolutionConfig(pool_pieces=30, children=5))
    next_offsets = defaultdict(int)
    assert_same_rows(packed_df.select(pieces_df.columns), rows)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == next_offsets[row.sequence_id] <= 20 - row.length
        next_offsets[row.sequence_id] += row.length


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(spark.createDataFrame([], PIECE), 8).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)], PIECE
            ),
            8,
        )
