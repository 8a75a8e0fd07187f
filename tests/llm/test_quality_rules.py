"""Tests for quality metrics, quantile sketch merging, and thresholds per language and source."""

import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import quantile_sketch
from shelfcast.llm.quality_rules import (
    COUNTS,
    QualityRules,
    assess_quality,
    remove_low_quality,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
    sliding_windows,
    with_clashing_columns,
)


def compute_expected_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(sliding_windows(words, 5))
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(sliding_windows(words, 5))
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols, n_capitals = (
        len(re.findall(pattern, text or "")) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_capitals,
        len(lines),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_and_base_rules_match_reference(spark):
    repeated_text = f"{prose(1, 5)} x {prose(1, 5)} "
    texts = [
        repeated_text + prose(2, 39),
        repeated_text + prose(2, 38),
        prose(3, 10),
        prose(3, 9),
        "a a a a a a",
        "a a a a a",
    ]
    texts += [
        "x\nx\n x\n \n \nx\r\n<b>#1 & $2|50%*",
        *(prose(seed, 60, n_distinct=3) for seed in range(30)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assessed_df = assess_quality(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        assessed_df.select("doc_id", *COUNTS, "base_failed"),
        [(i, *compute_expected_metrics(t)) for i, t in rows],
    )
    assert [compute_expected_metrics(text)[-1] for text in texts[:4]] == [
        False,
        True,
        False,
        True,
    ]
    assert assessed_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_merged_partial_sketches_equal_full_sketch(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3000), np.zeros(500))
    df = spark.createDataFrame(
        [("x", i % 7, float(v)) for i, v in enumerate(values)],
        "k string, part int, v double",
    )
    partial_sketches_df = quantile_sketch.build_sketch(df, ["k", "part"], "v")
    assert_same_rows(
        quantile_sketch.merge(partial_sketches_df, ["k"]),
        quantile_sketch.build_sketch(df, ["k"], "v"),
    )
    ranks = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantile_sketch.quantiles(partial_sketches_df, ["k"], ranks).first()
    exact = np.quantile(values, list(ranks.values()), method="inverted_cdf")
    assert [estimates[name] for name in ranks] == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_outlier_thresholds_depend_on_language_and_source(spark):
    styles = {
        ("en", "news"): lambda text: text,
        ("de", "news"): lambda text: text.replace("w", "wortkette"),
        ("en", "code"): lambda text: text.replace("w", "$"),
        (None, None): lambda text: text.translate(
            str.maketrans("w0123456789", "WABCDEFGHIJ")
        ),
    }
    sizes = dict.fromkeys(styles, 25) | {("en", "news"): 150}
    baseline_rows = [
        (style(prose(seed, 40)), *group)
        for group, style in styles.items()
        for seed in range(sizes[group])
    ]
    cases = [
        (("de", "news"), ("en", "news"), ["word_length"]),
        (("en", "news"), ("de", "news"), ["word_length"]),
        (("en", "code"), ("en", "news"), ["symbols"]),
        ((None, None), ("en", "news"), ["capitals"]),
        (("de", "news"), ("de", "a small source"), []),
        (("en", "code"), ("en", "a small source"), ["symbols"]),
        (("de", "news"), ("a rare language", "news"), ["word_length"]),
    ]
    rows = [
        (styles[style](prose(0, 40)), *group) for style, group, _ in cases
    ] + baseline_rows
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    assessed = (
        assess_quality(docs_df, QualityRules(min_group_documents=20))
        .orderBy("doc_id")
        .collect()
    )
    expected = [outliers for *_, outliers in cases] + [[]] * len(baseline_rows)
    assert [(row.outliers, row.kept) for row in assessed] == [
        (outliers, not outliers) for outliers in expected
    ]


def test_remove_low_quality_returns_valid_rows_unchanged(spark):
    valid_rows = [
        (1, prose(1, 30)),
        (1, prose(1, 30)),
        (None, prose(2, 30)),
        (3, prose(3, 30), None, None),
    ]
    filtered_df = remove_low_quality(
        with_clashing_columns(
            documents(spark, [*valid_rows, (1, "short"), (None, None)])
        )
    )
    assert_same_rows(filtered_df, with_clashing_columns(documents(spark, valid_rows)))
    assert remove_low_quality(documents(spark, [])).isEmpty()
