"""Quality filtering with adaptive thresholds per language and source.

A fixed cutoff on word length rejects German, and one on symbols rejects programming forums. Instead, the quartiles
of each signal are estimated per language and source with a quantile sketch, and only extreme outliers are removed.
There is no percentile cutoff, so a clean source loses no documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm import quantile_sketch
from shelfcast.llm.staging import broadcast_if_small, row_key, staged, anti_join_keys
from shelfcast.llm.texts import (
    Words,
    slice_batches,
    split_words,
    segment_sums,
    text_or_empty,
    utf8_bytes,
)
from shelfcast.session import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
MAX_BROADCAST_GROUPS = 50_000
_ROW_KEY_COLS = ("text", "lang", "source")


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as the ratio of two ``COUNTS`` columns.

    Attributes:
        min_spread: Lower bound on the interquartile range (IQR). Most texts have no symbols or duplicate lines, and
            an IQR of zero would reject every text that has any.
        two_sided: Whether to flag low outliers as well as high ones.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator).alias(self.name)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_spread=0.8, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", min_spread=0.05),
    Signal("capitals", "n_capitals", "word_chars", min_spread=0.12),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", min_spread=0.07),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the document quality filter.

    Attributes:
        fence: Tukey fence multiplier: how many IQRs a signal may lie outside its group's quartiles.
        min_group_documents: Minimum group size. A smaller (language, source) group falls back to the language's
            quartiles, and a smaller language falls back to those of the corpus.
        min_words: With ``max_repeat_percent``, the baseline check that applies even if a whole source is low quality.
    """

    signals: Sequence[Signal] = SIGNALS
    fence: float = 3.0
    min_group_documents: int = 100
    min_words: int = 10
    max_repeat_percent: int = 20


def measure(docs: DataFrame) -> DataFrame:
    """Return the ``key``, ``lang``, ``source`` and ``COUNTS`` columns for each row.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    5-grams that occur more than once in the text.
    """
    group_cols = [col(name).cast("string") for name in ("lang", "source")]
    df = docs.select(row_key(_ROW_KEY_COLS), *group_cols, text_or_empty().alias("text"))
    return df.mapInArrow(
        _compute_text_counts,
        StructType(
            [*df.schema[:-1], *(StructField(name, LongType()) for name in COUNTS)]
        ),
    )


def sketch_signals(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a quantile sketch for each ``lang``, ``source`` and ``signal``, using all rows."""
    values = metrics.unpivot(
        ["lang", "source"],
        [signal.value() for signal in rules.signals],
        "signal",
        "value",
    )
    return quantile_sketch.build_sketch(values, ["signal", "lang", "source"], "value")


def compute_thresholds(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Return a ``limits`` map from signal name to ``low`` and ``high`` thresholds for each ``lang`` and ``source``."""

    def compute_quartiles(level: str, *keys: str) -> DataFrame:
        quartiles = quantile_sketch.quantiles(sketches, keys, {"q1": 0.25, "q3": 0.75})
        return quartiles.select(
            struct(*keys).alias(f"{level}_key"), struct("n", "q1", "q3").alias(level)
        )

    def null_if_small(level: str) -> Column:
        return when(col(level)["n"] >= rules.min_group_documents, col(level))

    group_quartiles = (
        compute_quartiles("own", "signal", "lang", "source")
        .select("own_key.*", "own")
        .join(
            compute_quartiles("language", "signal", "lang"),
            struct("signal", "lang") == col("language_key"),
        )
        .join(
            compute_quartiles("corpus", "signal"), struct("signal") == col("corpus_key")
        )
        .select(
            "lang",
            "source",
            "signal",
            coalesce(null_if_small("own"), null_if_small("language"), "corpus").alias(
                "of"
            ),
        )
    )

    def compute_limits(signal: Signal) -> Column:
        q1, q3 = col("of.q1"), col("of.q3")
        margin = rules.fence * greatest(q3 - q1, lit(signal.min_spread))
        low = q1 - margin if signal.two_sided else lit(0.0)
        return when(
            col("signal") == signal.name,
            struct(low.alias("low"), (q3 + margin).alias("high")),
        )

    entries = collect_list(
        struct("signal", coalesce(*map(compute_limits, rules.signals)))
    )
    return group_quartiles.groupBy("lang", "source").agg(
        map_from_entries(entries).alias("limits")
    )


@staged
def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate the quality rules on every row of ``docs``, which must also have ``lang`` and ``source`` columns.

    Returns the ``measure`` columns plus ``doc_id``, ``base_failed`` (failed the baseline check), ``outliers`` (the
    signals outside their limits) and ``kept``. Limits are inclusive. Null or empty text fails the baseline check.
    A null language or source forms its own group, and duplicate rows are each counted and returned.
    """
    metrics = materialize(measure(docs))
    limits = materialize(
        compute_thresholds(materialize(sketch_signals(metrics, rules)), rules)
    )
    limits = broadcast_if_small(
        limits.select(struct("lang", "source").alias("group"), "limits"),
        MAX_BROADCAST_GROUPS,
    )

    def flag_outlier(signal: Signal) -> Column:
        signal_limits = try_element_at("limits", lit(signal.name))
        return when(
            ~signal.value().between(signal_limits["low"], signal_limits["high"]),
            signal.name,
        )

    outliers = array_compact(array(*map(flag_outlier, rules.signals)))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    return metrics.join(
        limits, struct("lang", "source") == col("group"), "left"
    ).select(
        "key.doc_id",
        *metrics.columns,
        base_failed.alias("base_failed"),
        outliers.alias("outliers"),
        (~base_failed & (size(outliers) == 0)).alias("kept"),
    )


def remove_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``."""
    return anti_join_keys(
        docs, assess_quality(docs, rules).filter(~col("kept")), _ROW_KEY_COLS
    )


def _compute_text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in slice_batches(batches, max_bytes=1 << 19):
        words, (data, bounds) = split_words(batch["text"]), utf8_bytes(batch["text"])
        texts = batch["text"].cast(pa.binary()).to_pylist()
        lines_per_doc = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        counts = {
            "n_words": np.diff(words.bounds),
            "word_chars": segment_sums(
                pc.utf8_length(words.distinct).to_numpy()[words.codes], words.bounds
            ),
            "n_symbols": segment_sums(is_symbol[data], bounds),
            "n_capitals": segment_sums((data >= ord("A")) & (data <= ord("Z")), bounds),
            "n_lines": [len(lines) for lines in lines_per_doc],
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
            "n_repeat_words": segment_sums(_in_repeated_window(words), words.bounds),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("key", "lang", "source")} | counts
        )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words in n-grams that repeat within their text. N-grams are compared exactly, as bytes."""
    doc_idx = np.repeat(
        np.arange(len(words.bounds) - 1, dtype=np.int32), np.diff(words.bounds)
    )
    starts = np.flatnonzero(
        np.arange(len(doc_idx)) + REPEAT_WINDOW <= words.bounds[doc_idx + 1]
    )
    ngrams = np.column_stack(
        [doc_idx[starts], *(words.codes[starts + i] for i in range(REPEAT_WINDOW))]
    )
    binary_type = pa.binary(ngrams.itemsize * ngrams.shape[1])
    encoded = pa.Array.from_buffers(
        binary_type, len(starts), [None, pa.py_buffer(ngrams.ravel())]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()

    is_repeated = np.zeros(len(doc_idx), bool)
    is_repeated[
        starts[np.bincount(codes)[codes] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated
