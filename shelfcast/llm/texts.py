"""Text and word-splitting utilities for Spark columns and for Arrow arrays inside tasks."""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, translate

WHITESPACE = " \t\n\x0b\x0c\r"
BATCH_BYTES = 2 << 20

# Byte translation tables for split_words. Both lowercase A-Z; ALPHANUMERIC also splits words on ASCII punctuation.
LOWER_CASE = bytes(range(256)).lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the normalized ``doc_id`` and ``text`` columns that operators expect, plus ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of text to bound task memory. An oversized text gets its own batch."""
    for batch in batches:
        for start, end in chunk_ranges(
            sizes_to_bounds(pc.binary_length(batch[column]).to_numpy()), max_bytes
        ):
            yield batch.slice(start, end - start)


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def chunk_ranges(bounds: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of consecutive items totaling at most ``max_size``. An oversized item gets its own range."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    data: bytes | np.ndarray, bounds: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from the segments of ``data`` delimited by ``bounds``, without copying them."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.Array.from_buffers(
        data_type, len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``bounds``. Empty segments sum to zero."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` consists of ``distinct.take(codes[bounds[i]:bounds[i + 1]])``."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, translation: bytes | None = None) -> Words:
    """Split texts on ASCII whitespace after applying the optional byte translation table."""
    data, bounds = utf8_bytes(texts)
    word_lists = pc.ascii_split_whitespace(
        from_bytes(data.tobytes().translate(translation), bounds, pa.string())
    )
    # Leading or trailing whitespace produces an empty entry.
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    encoded = word_lists.values.filter(is_word).dictionary_encode()
    word_counts = segment_sums(is_word, word_lists.offsets.to_numpy())
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), sizes_to_bounds(word_counts)
    )
