"""Score documents with a subword unigram language model, marginalised over all segmentations (Kudo, 2018).

A text is modelled as its lower-cased words followed by an end-of-text (EOS) token. Pieces never cross word
boundaries, so the likelihood factorises over words and each distinct word's lattice is evaluated only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from shelfcast.llm.lattice import Lattice, Vocabulary
from shelfcast.llm.staging import broadcast_helper, staged
from shelfcast.llm.texts import (
    LOWER_CASE,
    sizes_to_bounds,
    id_and_text,
    slice_batches,
    split_words,
    segment_sums,
    text_or_empty,
)
from shelfcast.session import materialize

# Strength of the vocabulary prior relative to the corpus, as a total pseudo-count of pieces.
PRIOR_PIECES = 10_000
MAX_BROADCAST_BYTES = 16 << 20
LATTICE_BYTES = 1 << 16
MAX_BUFFERED_COUNTS = 400_000


@dataclass(frozen=True)
class LanguageModel:
    """Natural log-probabilities of the pieces and the EOS token, with training corpus statistics.

    Attributes:
        words: A table of every training ``word`` with its ``count`` and ``log_likelihood``.
    """

    vocabulary: Vocabulary
    piece_log_probabilities: np.ndarray
    end_log_probability: float
    words: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, em_rounds: int = 1
) -> LanguageModel:
    """Count the words in ``docs`` and fit the piece probabilities by expectation maximisation (EM).

    The set of pieces is fixed, and ``em_rounds=0`` also preserves their relative weights. Every row counts as one
    text, including duplicate, null and empty ones. Empty input falls back to the vocabulary's original scores.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    word_counts = _count_words(texts)
    n_texts = texts.count()
    n_words, n_distinct = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()

    log_probs = vocabulary.log_probabilities
    n_pieces = n_words
    for _ in range(em_rounds):
        expected = _compute_expected_counts(word_counts, vocabulary, log_probs)
        n_pieces = expected.sum()
        smoothed = expected + PRIOR_PIECES * np.exp(vocabulary.log_probabilities)
        log_probs = np.log(smoothed / smoothed.sum())
    eos_prob = (n_texts + 1) / (n_texts + n_pieces + 2)
    log_probs = log_probs + math.log1p(-eos_prob)

    log_likelihood_udf = _make_log_likelihood_udf(spark, vocabulary, log_probs)
    words = materialize(
        word_counts.withColumn("log_likelihood", log_likelihood_udf("word"))
    )
    return LanguageModel(
        vocabulary, log_probs, math.log(eos_prob), words, n_texts, n_words, n_distinct
    )


@staged
def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute each text's log10 probability under the model (``score``) and an add-one word baseline (``base_score``).

    ``n_tokens`` counts the words (split on ASCII whitespace) plus EOS; ``n_known`` counts those seen in training.
    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Null text scores as EOS only.

    The most frequent words, up to ``max_broadcast_bytes``, are broadcast for a map-side lookup. Only the remaining
    words are joined, which avoids shuffling the texts and prevents skew from hot join keys.
    """
    spark = docs.sparkSession
    frequent_words_bc = spark.sparkContext.broadcast(
        _collect_frequent_words(model.words, max_broadcast_bytes)
    )

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _sum_frequent_words(batch, frequent_words_bc.value)
            for batch in slice_batches(batches)
        )

    schema = "doc_id long, n_words long, n_known long, log_counts double, log_likelihood double, rest array<string>"
    partial_scores = id_and_text(docs).mapInArrow(score_frequent_words, schema)
    partial_scores = materialize(
        partial_scores.withColumn("row_id", monotonically_increasing_id())
    )

    rare_df = partial_scores.select("row_id", explode("rest").alias("word")).join(
        model.words, "word", "left"
    )
    log_likelihood_udf = _make_log_likelihood_udf(
        spark, model.vocabulary, model.piece_log_probabilities
    )
    rare_df = rare_df.withColumn(
        "if_unseen", log_likelihood_udf(when(col("count").isNull(), col("word")))
    )
    rare_df = rare_df.groupBy("row_id").agg(
        count("count").alias("rest_n_known"),
        F.sum(log1p("count")).alias("rest_log_counts"),
        F.sum(coalesce("log_likelihood", "if_unseen")).alias("rest_log_likelihood"),
    )

    def total(name: str) -> Column:
        return col(name) + coalesce(f"rest_{name}", lit(0))

    n_tokens = col("n_words") + 1
    eos_is_known = int(model.n_texts > 0)
    log_denominator = math.log(
        model.n_words + model.n_texts + model.n_distinct_words + eos_is_known + 1
    )
    log_numerators = total("log_counts") + math.log1p(model.n_texts)
    return partial_scores.join(rare_df, "row_id", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (total("n_known") + eos_is_known).alias("n_known"),
        ((log_numerators - n_tokens * log_denominator) / math.log(10)).alias(
            "base_score"
        ),
        ((total("log_likelihood") + model.end_log_probability) / math.log(10)).alias(
            "score"
        ),
    )


@staged
def _count_words(texts: DataFrame) -> DataFrame:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select(["word", "count_sum"])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            words = split_words(batch["text"], LOWER_CASE)
            buffer.append(
                pa.table({"word": words.distinct, "count": np.bincount(words.codes)})
            )
            if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    return (
        texts.mapInArrow(count_partition, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected count (the E-step). Only one value per piece is collected to the driver."""
    vocabulary_bc = broadcast_helper(word_counts.sparkSession, vocabulary)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_probs))
        for batch in slice_batches(batches, "word", LATTICE_BYTES):
            counts += Lattice(vocabulary_bc.value, batch["word"]).expected_counts(
                log_probs, batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals = (
        word_counts.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
    )
    table = totals.toArrow()
    return np.bincount(
        table["piece"].to_numpy(), table["uses"].to_numpy(), len(log_probs)
    )


def _make_log_likelihood_udf(
    spark: SparkSession, vocabulary: Vocabulary, log_probs: np.ndarray
):
    """Build a UDF that returns a word's natural log-probability, or null for null input."""
    vocabulary_bc = broadcast_helper(spark, vocabulary)

    @arrow_udf("double")
    def log_likelihood(words: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"word": words.drop_null()})], "word", LATTICE_BYTES
        )
        scores = np.concatenate(
            [
                [],
                *(
                    Lattice(vocabulary_bc.value, b["word"]).log_likelihoods(log_probs)
                    for b in batches
                ),
            ]
        )
        return pc.replace_with_mask(
            pa.nulls(len(words), pa.float64()), words.is_valid(), pa.array(scores)
        )

    return log_likelihood


def _collect_frequent_words(words: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the words in the highest frequency buckets that fit in ``max_bytes``. There are at most 256 buckets."""
    frequency_bucket = floor(4 * log2("count"))
    sizes = (
        words.groupBy(frequency_bucket)
        .agg(F.sum(octet_length("word") + 20))
        .toDF("class", "bytes")
        .toArrow()
    )
    sizes = sizes.sort_by([("class", "descending")])
    top_buckets = sizes["class"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
    ]
    return (
        words.filter(frequency_bucket.isin(top_buckets.tolist()))
        .toArrow()
        .combine_chunks()
    )


def _sum_frequent_words(
    batch: pa.RecordBatch, frequent_words: pa.Table
) -> pa.RecordBatch:
    words = split_words(batch["text"], LOWER_CASE)
    indices = (
        pc.index_in(frequent_words["word"], value_set=words.distinct)
        .fill_null(-1)
        .to_numpy()
    )

    def lookup_column(name: str) -> np.ndarray:
        values = np.zeros(len(words.distinct))
        values[indices[indices >= 0]] = frequent_words[name].to_numpy()[indices >= 0]
        return values

    counts = lookup_column("count")
    is_rare = (counts == 0)[words.codes]
    n_words = np.diff(words.bounds)
    n_rare = segment_sums(is_rare, words.bounds)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "n_known": n_words - n_rare,
            "log_counts": segment_sums(np.log1p(counts)[words.codes], words.bounds),
            "log_likelihood": segment_sums(
                lookup_column("log_likelihood")[words.codes], words.bounds
            ),
            "rest": pa.ListArray.from_arrays(
                sizes_to_bounds(n_rare), words.distinct.take(words.codes[is_rare])
            ),
        }
    )
