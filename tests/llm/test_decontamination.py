"""Tests that winnowing finds the same contamination as a brute-force n-gram comparison."""

import pytest

from shelfcast.llm.decontamination import find_contamination, remove_contaminated
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    split_normalized_words,
    prose,
    sliding_windows,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, window):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_normalized_words(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        item_ngrams = set(sliding_windows(item_words, size)) if item_words else set()
        for start in (
            start
            for start, ngram in enumerate(sliding_windows(words, size))
            if ngram in item_ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_item_ids.add(item_id)
    span_starts, span_ends = (
        sorted(pos for pos in hit_positions if pos + step not in hit_positions)
        for step in (-1, 1)
    )
    return (
        len(words),
        len(hit_positions),
        list(zip(span_starts, span_ends)),
        sorted(matched_item_ids - {None}),
    )


def assert_finds_all_contamination(spark, rows, items, window=10, gram=6):
    docs, benchmark = map(
        with_clashing_columns,
        (documents(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)),
    )
    results = find_contamination(docs, benchmark, window, gram).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, list(map(tuple, row.spans)), row.item_ids)
        for row in results
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force_contamination(text, items, window))
            for doc_id, text in rows
        ],
    )
    return {row.doc_id: row.n_hit for row in results}


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (7, 1), (6, 6)])
def test_handles_ties_and_near_matches_with_two_word_vocabulary(spark, window, gram):
    items = [(i, prose(1000 + i, 11 + i, n_distinct=2)) for i in range(4)]
    hits = assert_finds_all_contamination(
        spark, [(i, prose(i, i, n_distinct=2)) for i in range(150)], items, window, gram
    )
    assert 0 < sum(map(bool, hits.values())) < len(hits)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    words = prose(7, 40).split()
    items = [
        (10, " ".join(words)),
        (9, "Short item"),
        (9, "Short item"),
        (3, None),
        (4, "?!"),
        (None, "école"),
    ]
    items += [
        (10, prose(-2, 12)),
        (5, "one"),
        (6, prose(-1, 50_000)[-300:]),
        (7, prose(-3, 15)),
        (8, prose(-5, 10)),
    ]
    rows = [
        (1, " ".join(words[3:12])),
        (2, ",\n".join(words[3:13]).upper()),
        (3, "a SHORT-item, short items"),
    ]
    hits = assert_finds_all_contamination(spark, rows + make_edge_case_rows(), items)
    assert [hits[1], hits[2], hits[3], hits[None]] == [0, 10, 2, 10]


def test_finds_contamination_when_benchmark_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.decontamination.MAX_BROADCAST_FINGERPRINTS", 0)
    assert assert_finds_all_contamination(
        spark, [(1, prose(1, 50)), (2, prose(2, 50))], [(1, prose(1, 20))]
    ) == {1: 20, 2: 0}


def test_empty_tables(spark):
    assert assert_finds_all_contamination(
        spark, [(1, prose(1, 30)), (2, None)], []
    ) == {1: 0, 2: 0}
    assert assert_finds_all_contamination(spark, [], [(1, prose(1, 30))]) == {}


def test_remove_contaminated_preserves_clean_rows(spark):
    clean_rows = [(1, prose(1, 30)), (1, prose(1, 30)), (2, None), (None, "x")]
    contaminated_rows = [(1, prose(5, 30))]
    actual = remove_contaminated(
        with_clashing_columns(
            documents(spark, [*clean_rows, *contaminated_rows, (None, prose(5, 10))])
        ),
        spark.createDataFrame([(0, prose(5, 12))], ITEM_SCHEMA),
    )
    assert_same_rows(actual, with_clashing_columns(documents(spark, clean_rows)))


def test_common_phrase_does_not_cause_join_explosion(spark):
    # Synthetic texts share nine words, one short of a window. Joining on those would produce 2.5 billion pairs.
    phrase = "which of the following best describes the role of"
    n = 50_000
    items = spark.range(n).selectExpr(
        "id AS item_id", f"concat('{phrase} part', id) AS text"
    )
    suffix_expr = "IF(id < 3, 'part', 'other')"
    docs = spark.range(n).selectExpr(
        "id AS doc_id", f"concat('so {phrase} ', {suffix_expr}, id) AS text"
    )
    results = find_contamination(docs, items)
    assert results.count() == n
    hits = results.filter("n_hit > 0").select("doc_id", "spans", "item_ids").collect()
    assert sorted(hits) == [(doc_id, [(1, 10)], [doc_id]) for doc_id in range(3)]
