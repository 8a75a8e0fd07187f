"""Tests for line-level deduplication across documents."""

import random
from collections import defaultdict

import pytest

from shelfcast.llm.line_dedup import dedup_lines, remove_repeated_lines
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    lower,
    make_edge_case_rows,
    with_clashing_columns,
)

SAMPLE_LINES = [
    "",
    " ",
    "nine char",
    "ten chars!",
    "\tTEN CHARS!\r",
    "ééééééééé",
    "Éléphants gris",
    "éléphants gris",
]


def reference_line_dedup(rows, min_documents, keep_first):
    def normalize_line(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize_line(line)] |= {doc_id} - {None}

    def should_keep(doc_id, key):
        return (
            len(key) < 10
            or len(doc_ids_by_key[key]) < min_documents
            or (keep_first and doc_id == min(doc_ids_by_key[key]))
        )

    for doc_id, lines in ((doc_id, (text or "").split("\n")) for doc_id, text in rows):
        kept_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (3, False)])
def test_dedup_lines_matches_reference(spark, min_documents, keep_first):
    rng = random.Random(1)
    lines = SAMPLE_LINES + [f"a line numbered {n}" for n in range(150)]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in range(30, -30, -1)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, "ten chars!"),
        (500, "only in here\n" * 3),
        (501, "\n".join(lines * 300)),
    ]
    deduped_df = dedup_lines(
        with_clashing_columns(documents(spark, rows)), 10, min_documents, keep_first
    )
    actual_df = deduped_df.select("row.doc_id", "n_lines", "n_dropped", "kept_text")
    assert_same_rows(actual_df, reference_line_dedup(rows, min_documents, keep_first))


def test_preserves_columns_and_drops_only_emptied_documents(spark):
    rows = [
        (1, "a shared footer"),
        (2, "own\nA shared footer"),
        (3, "a shared footer\n "),
        (4, None),
        (5, " "),
    ]
    deduped_df = remove_repeated_lines(with_clashing_columns(documents(spark, rows)))
    expected_df = with_clashing_columns(
        documents(spark, [rows[0], (2, "own"), *rows[3:]])
    )
    assert deduped_df.columns == expected_df.columns
    assert_same_rows(deduped_df, expected_df)
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
