"""Tests for license scanning: exact phrase matching and fuzzy matching of edited notices."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.license_templates import NOTICES, TEMPLATES, Template
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    split_normalized_words,
    prose,
    sliding_windows,
    with_clashing_columns,
)

MIT = split_normalized_words(
    next(notice.text for notice in NOTICES if notice.label == "mit")
)


def collect_license_notices(spark, *texts, **options):
    rows = (
        scan_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [span for span in row.spans if not TEMPLATES[span.template].is_phrase]
        for row in rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=4),
    st.text("abcd", max_size=25),
)
def test_matching_statistics_return_longest_suffix_in_any_sequence(sequences, text):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    for end, (state, length) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        assert length == max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in sequence for sequence in sequences)
        )
        positions = [
            (i, pos)
            for i, sequence in enumerate(sequences)
            for pos in range(len(sequence) + 1)
        ]
        expected_ends = [
            (i, pos)
            for i, pos in positions
            if length and sequences[i][:pos].endswith(text[end - length : end])
        ]
        assert automaton.ends[state] == expected_ends


def test_finds_all_phrase_occurrences(spark):
    texts = [
        "CC-BY, cc by cc\nBY-SA",
        "ends in cc",
        "by the GNU General_Public License",
        "all rights é reserved",
    ]
    rows = [
        *enumerate([*texts, *(notice.text for notice in NOTICES), "cc by " * 5000]),
        *make_edge_case_rows(),
    ]
    phrases = {
        tuple(split_normalized_words(t.text)): template_id
        for template_id, t in enumerate(TEMPLATES)
        if t.is_phrase
    }

    def compute_expected(words):
        ngrams = (
            (pos, ngram)
            for size in set(map(len, phrases))
            for pos, ngram in enumerate(sliding_windows(words, size))
        )
        return len(words), sorted(
            (pos, phrases[ngram]) for pos, ngram in ngrams if ngram in phrases
        )

    def get_phrase_matches(spans):
        return sorted(
            (span.first_word, span.template)
            for span in spans
            if TEMPLATES[span.template].is_phrase
        )

    scanned = scan_licenses(with_clashing_columns(documents(spark, rows))).collect()
    actual = [
        (row.doc_id, row.n_words, get_phrase_matches(row.spans)) for row in scanned
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, *compute_expected(split_normalized_words(text)))
            for doc_id, text in rows
        ],
    )
    assert all(
        row.score == bool(row.spans)
        and row.labels == sorted({s.label for s in row.spans})
        for row in scanned
    )


def test_distinguishes_similar_notices(spark):
    spans_per_doc = collect_license_notices(
        spark,
        *(f"{prose(1, 7)} /* {notice.text} */ {prose(2, 9)}" for notice in NOTICES),
    )
    assert [
        [(s.label, s.first_word, s.coverage) for s in spans] for spans in spans_per_doc
    ] == [[(n.label, 7, 1)] for n in NOTICES]


def test_chains_matches_across_edits_but_not_long_gaps(spark):
    edited = [*MIT[:20], "acme", "widget", *MIT[21:50], *MIT[53:]]
    gapped = [
        word
        for pos in range(0, len(MIT), 25)
        for word in (*MIT[pos : pos + 25], prose(pos, 21))
    ]
    reordered = [
        word for pos in reversed(range(0, len(MIT), 25)) for word in MIT[pos : pos + 25]
    ]
    (span,), gapped_spans, reordered_spans, repeated_spans = collect_license_notices(
        spark, *map(" ".join, [edited, gapped, reordered, MIT * 2])
    )
    assert (span.label, span.first_word, span.last_word) == ("mit", 0, len(edited) - 1)
    assert (span.first_template_word, span.last_template_word) == (0, len(MIT) - 1)
    assert span.coverage == (len(MIT) - 4) / len(MIT)
    assert gapped_spans == reordered_spans == []
    assert [s.first_word for s in repeated_spans] == [0, len(MIT)]


def test_custom_templates_and_empty_input(spark):
    docs_df = documents(spark, [(1, "Strictly CONFIDENTIAL.")])
    assert scan_licenses(
        docs_df, [Template("secret", "confidential", is_phrase=True)]
    ).first().labels == ["secret"]
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="templates with words"):
        scan_licenses(docs_df, [Template("none", "...")])
