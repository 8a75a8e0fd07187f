"""Tests for the report queries and the corpus pipeline, using the sample corpus and synthetic test cases."""

import math
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

import corpus_pipeline
from shelfcast.llm import queries, queries_sql
from tests.helpers import DataSet, assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import documents, prose, with_clashing_columns


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return DataSet(spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(sample):
    return dict(
        sample.duck.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_reports_match_reference_sql(sample):
    sample.assert_matches(
        sample.run(queries.benchmark_contamination), queries_sql.BENCHMARK_CONTAMINATION
    )
    sample.assert_matches(
        sample.run(queries.repeated_lines), queries_sql.REPEATED_LINES
    )


def test_license_report(sample, texts):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }

    def compute_expected(words):
        ngrams = [
            (pos, " ".join(ngram))
            for size in (2, 3)
            for pos, ngram in enumerate(corpora.sliding_windows(words, size))
        ]
        matches = {pos: phrases[ngram] for pos, ngram in ngrams if ngram in phrases}
        position_range = min(matches, default=None), max(matches, default=None)
        return (
            len(words),
            len(matches),
            *position_range,
            ",".join(sorted(set(matches.values()))),
        )

    report_df = sample.run(queries.license_scan)
    assert_same_rows(
        report_df.drop("labels", "score"),
        [
            (i, *compute_expected(corpora.split_normalized_words(t)))
            for i, t in texts.items()
        ],
    )
    assert not report_df.where("labels != base_labels").isEmpty()


def test_quality_verdicts_match_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labeled_df = queries.quality_verdicts(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = (
        labeled_df.where("NOT base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_token_file_report(sample, texts):
    ids = corpora.encode_texts("word_bpe_49k.json", texts.values(), 2)
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    assert_same_rows(
        sample.run(queries.token_file_round_trip),
        zip(texts, offsets, map(len, ids), map(checksum, ids)),
    )


def test_near_duplicate_report(sample, texts):
    expected = corpora.brute_force_components(list(texts.items()), 4, Fraction(85, 100))
    assert_same_rows(sample.run(queries.near_duplicates), expected)


def test_packing_report(sample, texts):
    ids = dict(zip(texts, corpora.encode_texts("byte_bpe_50k.json", texts.values(), 0)))
    pieces = sample.run(queries.packed_sequences).collect()
    n_tokens = sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == checksum(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == n_tokens
    assert len({row.sequence_id for row in pieces}) <= math.ceil(n_tokens / 2048) + 1


def test_language_model_training_excludes_held_out_documents(sample, texts):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }
    tokens_by_doc = {
        doc_id: [*corpora.split_on_whitespace(corpora.lower(text)), None]
        for doc_id, text in texts.items()
    }
    train_counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out[doc_id]
        for token in tokens
    )
    expected = [
        (
            i,
            is_held_out[i],
            len(tokens),
            sum(t in train_counts for t in tokens),
            train_counts.total(),
        )
        for i, tokens in tokens_by_doc.items()
    ]
    assert_same_rows(
        sample.run(queries.language_model_scores).drop("base_score", "score"), expected
    )


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    footer, question = prose(100, 60), prose(101, 25)
    rows = [(i, prose(i, 200)) for i in range(20)]
    rows += [
        (20, prose(20, 200).replace(" ", " | ")),
        (21, "too short"),
        (22, rows[0][1]),
        (23, f"{rows[1][1]} more"),
    ]
    rows += [
        (24, f"{prose(24, 99)} {question}"),
        (25, f"{prose(25, 50)}\n{footer}"),
        (26, f"{footer}\nown words"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows + corpora.make_edge_case_rows())
    )
    spark.createDataFrame([(1, question)], ["item_id", "text"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    columns, removed_ids = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        removed_df = input_df.where("doc_id < 100").join(docs_df, "doc_id", "left_anti")
        removed_ids.append(sorted(row.doc_id for row in removed_df.collect()))
    assert removed_ids == [[20, 21], [22], [23], [24], []]
    [expected_token_ids] = corpora.encode_texts("byte_bpe_50k.json", ["own words"], 0)
    assert docs_df.where("doc_id = 26").first().ids_crc32 == checksum(
        expected_token_ids
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    documents(spark, []).selectExpr("*", "0L AS n_chars").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
