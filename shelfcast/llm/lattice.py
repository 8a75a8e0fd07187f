"""Vectorised forward-backward algorithm over the subword segmentations of a batch of words.

Words are encoded as UTF-8 and prefixed with a space, which represents SentencePiece's word-start marker. Every
single byte is a piece (byte fallback), so every word has a segmentation.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.texts import utf8_bytes

WORD_START = "▁"


class Vocabulary:
    """Subword pieces with their natural log-probabilities and a lookup trie.

    Only pieces that can occur in a lower-cased word are kept, and their probabilities are normalised to sum to one.
    Missing single-byte pieces are added with the probability of the rarest piece.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        piece_re = re.compile(f"{WORD_START}?[^A-Z\\x09-\\x0d {WORD_START}]*")
        encoded = {
            p.replace(WORD_START, " ").encode(): s
            for p, s in scores.items()
            if p and piece_re.fullmatch(p)
        }
        encoded = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(encoded.values()))
            | encoded
        )
        self.pieces = list(encoded)
        self.log_probabilities = np.array(list(encoded.values())) - np.logaddexp.reduce(
            list(encoded.values())
        )

        # A node's id is the index of its incoming edge, keyed by (parent * 256 + byte). The root is -1.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges))
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._piece_at = np.full(len(edges), -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(self.pieces))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load pieces and scores from a SentencePiece model file.

        A unigram model's scores are log-probabilities. A BPE model's scores are integer ranks, which are converted
        to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.all(scores == np.round(scores)):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        return cls(dict(zip(model.id_to_piece(ids), scores, strict=True)))

    def occurrences(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of all pieces in ``data``, traversing the trie from every offset at once."""
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        depth = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes * 256 + data[starts + depth])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            piece_ids = self._piece_at[nodes]
            yield starts[piece_ids >= 0], starts[piece_ids >= 0] + depth, piece_ids[
                piece_ids >= 0
            ]
            n_active = np.searchsorted(starts, len(data) - depth)
            starts = starts[:n_active]
            nodes = nodes[:n_active]


class Lattice:
    """Segmentation lattice for one or more words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, bounds = utf8_bytes(words)
        data = np.insert(data, bounds[:-1], ord(" "))
        bounds = bounds + np.arange(len(bounds))
        starts, ends, piece_ids = map(
            np.concatenate, zip(*vocabulary.occurrences(data), strict=True)
        )
        word_idx = np.repeat(np.arange(len(words)), np.diff(bounds))[starts]

        # Edges that start at the same offset within their words are independent, so they are processed in one step.
        offsets = (starts - bounds[word_idx]).astype(
            np.min_scalar_type(np.diff(bounds).max())
        )
        order = np.argsort(offsets, kind="stable")
        self._step_bounds = np.append(0, np.cumsum(np.bincount(offsets)))
        self._word = word_idx[order]
        self._piece = piece_ids[order]
        self._source, self._target = (
            starts[order] + self._word,
            ends[order] + self._word,
        )
        self._first = bounds[:-1] + np.arange(len(words))
        self._last = bounds[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's natural log-probability, marginalised over its segmentations."""
        return self._forward(log_probabilities[self._piece])[self._last]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        weights = log_probabilities[self._piece]
        forward = self._forward(weights)
        backward = self._backward(weights)
        posterior = np.exp(
            forward[self._source]
            + weights
            + backward[self._target]
            - forward[self._last][self._word]
        )
        return np.bincount(
            self._piece, posterior * word_counts[self._word], len(log_probabilities)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        steps = (slice(begin, end) for begin, end in pairwise(self._step_bounds))
        return self._sweep(self._first, self._source, self._target, weights, steps)

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        steps = (slice(begin, end) for end, begin in pairwise(self._step_bounds[::-1]))
        return self._sweep(self._last, self._target, self._source, weights, steps)

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        steps: Iterator[slice],
    ) -> np.ndarray:
        """Return the log-sum-exp of the weights of all paths from an origin to each node."""
        log_sums = np.full(self._last[-1] + 1, -np.inf)
        log_sums[origins] = 0
        for step in steps:
            np.logaddexp.at(
                log_sums, targets[step], log_sums[sources[step]] + weights[step]
            )
        return log_sums
