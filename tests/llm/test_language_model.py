"""Tests for lattice forward-backward sums and for language model training and scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.language_model import fit_language_model, score_documents
from shelfcast.llm.lattice import Lattice, Vocabulary
from shelfcast.llm.tokenizer import tokenizer_file
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    lower,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
    with_clashing_columns,
)

SMALL_VOCABULARY = Vocabulary(
    {
        "▁": -2,
        "▁w": -1,
        "▁w0": -3,
        "0": -2,
        "00": -2.5,
        "01": -4,
        "é": -5,
        "▁Up": -1,
        "a▁b": -1,
    }
)


def enumerate_segmentations(word_bytes):
    if not word_bytes:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces)
        if word_bytes.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word_bytes[len(piece) :])
    ]


def test_forward_backward_matches_enumerated_segmentations():
    words = ["w0001", "w", "000000", "éa▁b", "up"]
    counts = np.arange(1, 6)
    log_probs = SMALL_VOCABULARY.log_probabilities
    log_likelihoods = []
    expected_counts = np.zeros(len(log_probs))
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(f" {word}".encode())
        path_probs = np.exp([log_probs[path].sum() for path in paths])
        log_likelihoods.append(math.log(path_probs.sum()))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, count * prob / path_probs.sum())
    lattice = Lattice(SMALL_VOCABULARY, pa.array(words))
    assert lattice.log_likelihoods(log_probs) == pytest.approx(log_likelihoods)
    assert lattice.expected_counts(log_probs, counts) == pytest.approx(expected_counts)
    assert (
        np.exp(log_probs).sum() == pytest.approx(1)
        and b" Up" not in SMALL_VOCABULARY.pieces
    )


def test_long_word_does_not_underflow():
    log_probs = dict(zip(SMALL_VOCABULARY.pieces, SMALL_VOCABULARY.log_probabilities))
    (actual,) = Lattice(SMALL_VOCABULARY, pa.array(["x" * 70_000])).log_likelihoods(
        SMALL_VOCABULARY.log_probabilities
    )
    assert actual == pytest.approx(log_probs[b" "] + 70_000 * log_probs[b"x"])


@pytest.mark.parametrize("n_training", [40, 0])
def test_scores_match_reference_for_any_broadcast_limit(spark, n_training):
    rows = [
        *make_edge_case_rows(),
        *((i, prose(i, i, n_distinct=150)) for i in range(60)),
    ]
    model = fit_language_model(documents(spark, rows[:n_training]), SMALL_VOCABULARY)
    tokenized_docs = [[*split_on_whitespace(lower(text)), None] for _, text in rows]
    counts = Counter(
        token for tokens in tokenized_docs[:n_training] for token in tokens
    )
    words = sorted({word for tokens in tokenized_docs for word in tokens[:-1]})
    denominator = counts.total() + len(counts) + 1
    word_log_likelihoods = Lattice(SMALL_VOCABULARY, pa.array(words)).log_likelihoods(
        model.piece_log_probabilities
    )
    log_likelihood_by_token = dict(zip(words, word_log_likelihoods.tolist())) | {
        None: model.end_log_probability
    }
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
            sum(log_likelihood_by_token[token] for token in tokens) / math.log(10),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]
    assert np.exp(model.piece_log_probabilities).sum() + math.exp(
        model.end_log_probability
    ) == pytest.approx(1)
    for max_bytes in (0, 30_000, 1 << 30) if n_training else (1 << 30,):
        assert_same_rows(
            score_documents(
                with_clashing_columns(documents(spark, rows)), model, max_bytes
            ),
            expected,
        )


def test_each_em_round_improves_held_out_likelihood(spark):
    vocabulary = Vocabulary.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    train_df = documents(spark, [(i, prose(i, 300)) for i in range(40)])
    held_out_df = documents(
        spark,
        [
            (0, prose(99, 300)),
            (1, prose(99, 300).translate(str.maketrans("w012", "qxzj"))),
        ],
    )
    models = (
        fit_language_model(train_df, vocabulary, em_rounds) for em_rounds in range(3)
    )
    in_domain, out_of_domain = zip(
        *(
            [row.score for row in sorted(score_documents(held_out_df, model).collect())]
            for model in models
        )
    )
    assert (
        in_domain[0] < in_domain[1] < in_domain[2] < 0
        and out_of_domain[2] < 1.5 * in_domain[2]
    )
