"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm import jaccard_join
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard_join import (
    near_duplicate_groups,
    remove_near_duplicates,
    similar_pairs,
)
from shelfcast.llm.shingles import MAX_MATCHES, choose_required_matches
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    brute_force_components,
    make_edge_case_rows,
    prose,
    shingle_set,
    with_clashing_columns,
)


def generate_near_duplicates(seed, n_texts=400):
    """Generate (doc_id, text) rows through small random edits, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        prose(size, size, n_distinct=12).split()
        for size in (1, 3, 5, 9, 20, 40, 60, 120)
    ]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(4)] = rng.choices(
            ["a", "B", "b"], k=rng.randrange(4)
        )
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), n_texts), map(" ".join, texts)))


@pytest.mark.parametrize(("n_words", "percent"), [(4, 85), (5, 80), (2, 70)])
def test_groups_match_brute_force(spark, n_words, percent):
    rows = [
        *generate_near_duplicates(percent),
        *make_edge_case_rows(),
        (8000, prose(-4, 30)),
        (9500, prose(-3, 30)),
        (9501, prose(-5, 30)),
    ]
    groups_df = near_duplicate_groups(
        with_clashing_columns(documents(spark, rows)), n_words, percent / 100, 100_000
    )
    assert_same_rows(
        groups_df, brute_force_components(rows, n_words, Fraction(percent, 100))
    )


def test_similar_pairs_lists_all_edges_and_each_exact_duplicate_once(spark):
    rows = [*generate_near_duplicates(3, n_texts=300), *make_edge_case_rows()]
    canonical_ids, duplicates = {}, set()
    for doc_id, text in sorted(
        row for row in rows if row[0] is not None and shingle_set(row[1], 5)
    ):
        if (
            canonical_id := canonical_ids.setdefault(shingle_set(text, 5), doc_id)
        ) != doc_id:
            duplicates.add((doc_id, canonical_id, 1.0))
    candidates = (
        (a, b, len(x & y), len(x | y))
        for (y, b), (x, a) in combinations(canonical_ids.items(), 2)
        if x & y
    )
    edges = [
        (a, b, overlap / union)
        for a, b, overlap, union in candidates
        if 5 * overlap >= 4 * union
    ]
    assert duplicates and len(edges) > 100
    assert_same_rows(
        similar_pairs(with_clashing_columns(documents(spark, rows))),
        [*duplicates, *edges],
    )
    assert similar_pairs(documents(spark, [])).isEmpty()


def test_extra_pivot_rounds_do_not_change_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", 4)
    monkeypatch.setattr(jaccard_join, "MAX_PIVOT_ROUNDS", 2)
    rows = generate_near_duplicates(1, n_texts=200)
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)),
        brute_force_components(rows, 5, Fraction(4, 5)),
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, prose(1, 23)), (2, prose(1, 20)), (3, prose(2, 22)), (4, prose(2, 19))]
    groups_df = near_duplicate_groups(documents(spark, rows), 4, 0.85)
    assert_same_rows(groups_df, [(1, 20, 1), (2, 17, 1), (3, 19, 3), (4, 16, 4)])


def test_large_near_duplicate_group_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    words = prose(1, 100).split()
    verify = jaccard_join._verify
    pair_counts = []
    rows = [
        (i, " ".join([*words[: i % 100], f"edit{i}", *words[i % 100 + 1 :]]))
        for i in range(1500)
    ]
    rows += [(i, " ".join(words)) for i in range(1500, 2500)]

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)).groupBy("component_id").count(),
        [(0, 2500)],
    )
    assert sum(pair_counts) <= 1.1 * 1500


def test_prefix_extends_while_shingles_are_rare():
    assert choose_required_matches(np.full(100, 5), size=100, overlap=80) == MAX_MATCHES
    assert (
        choose_required_matches(
            np.array([2] * 23 + [100_000] * 77), size=100, overlap=80
        )
        == 3
    )
    assert (
        choose_required_matches(
            np.array([2] * 21 + [100_000] * 79), size=100, overlap=80
        )
        == 1
    )
    assert choose_required_matches(np.array([7]), size=1, overlap=1) == 1


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (leaf, 100) for leaf in range(101, 200)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    expected_rows = [
        (1, prose(1, 50)),
        (2, prose(2, 50)),
        (3, None),
        (4, ""),
        (None, prose(1, 50)),
    ]
    duplicate_rows = [
        (2, prose(2, 50)),
        (7, prose(1, 49)),
        (7, prose(1, 49)),
        (8, prose(2, 50).upper()),
    ]
    deduped_df = remove_near_duplicates(
        with_clashing_columns(documents(spark, duplicate_rows + expected_rows))
    )
    assert_same_rows(deduped_df, with_clashing_columns(documents(spark, expected_rows)))
    assert remove_near_duplicates(documents(spark, [])).isEmpty()
