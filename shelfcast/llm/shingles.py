"""Build each document's word shingles, sorted by ascending document frequency.

The frequency table is as large as the corpus and cannot be broadcast. Instead, the corpus is hash-partitioned into
blocks of a few megabytes. Each block sends its distinct shingle counts to the shards that own them, and receives the
totals for shingles found in multiple documents. Even a shingle in every document costs only one entry per block.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.texts import (
    LOWER_CASE,
    sizes_to_bounds,
    slice_batches,
    split_words,
    segment_sums,
)

BLOCK_BYTES = 8 << 20
# With more blocks than this, each task processes multiple blocks sequentially.
MAX_TASKS = 200_000
MAX_MATCHES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int64(),
        "keys": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "n_shared": pa.int64(),
        "matches": pa.int64(),
        "typicality": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int64()),
    }
)


def build_ordered_sets(
    texts: DataFrame, n_words: int, threshold: Fraction, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` (its count of distinct 64-bit shingle hashes) and ordered shingles.

    The following columns are null if too many shingles are unique to the row to reach ``threshold`` with any other:

    * ``digest`` is a fingerprint of the shingle set;
    * ``shared`` holds the ``n_shared`` shingles that may also occur in other rows, rarest first;
    * ``prefix`` is a prefix of ``shared`` that has at least ``matches`` shingles in common with every similar set;
    * ``typicality`` is highest for the text that is common to a group of near-duplicates.
    """
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    min_blocks = min(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(32 * total_bytes / block_bytes),
    )
    n_blocks = max(math.ceil(total_bytes / block_bytes), min_blocks)

    def partition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(min(n_blocks, MAX_TASKS), key).groupBy(key)

    def count_shingles(docs: pa.Table) -> pa.Table:
        return _count_block(docs, n_words, n_blocks)

    def order_shingles(docs: pa.Table, totals: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_order_block(docs, totals, n_words, n_blocks, threshold)), _SETS_SCHEMA
        )

    blocks = partition_and_group(
        texts.withColumn("block", pmod(xxhash64("doc_id", "text"), n_blocks)), "block"
    )
    counts = blocks.applyInArrow(count_shingles, from_arrow_schema(_COUNTS_SCHEMA))
    totals = partition_and_group(counts, "shard").applyInArrow(
        _sum_shard_counts, from_arrow_schema(_COUNTS_SCHEMA)
    )
    return blocks.cogroup(partition_and_group(totals, "block")).applyInArrow(
        order_shingles, from_arrow_schema(_SETS_SCHEMA)
    )


def choose_required_matches(frequencies: np.ndarray, size: int, overlap: int) -> int:
    """Choose how many prefix shingles a candidate must match (adaptive prefix filtering: Wang, Li and Feng, 2012).

    ``frequencies`` holds the shared shingles' frequencies in ascending order; a similar set contains at least
    ``overlap`` of these shingles. Each additional match extends the prefix by one shingle, which must be checked
    for every initial candidate. In return, at most ``occurrences / matches`` sets remain to be verified, at a cost
    of ``size`` each.
    """
    matches = np.arange(1, min(MAX_MATCHES, overlap) + 1)
    prefix_lengths = len(frequencies) - overlap + matches
    occurrences = np.cumsum(frequencies[: prefix_lengths[-1]] - 1, dtype=np.float64)[
        prefix_lengths - 1
    ]
    max_candidates = np.minimum.accumulate(occurrences / matches)
    return int(
        matches[np.argmin(occurrences[0] * prefix_lengths + max_candidates * size)]
    )


def _shingle_sets(docs: pa.Table, n_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A non-empty text under ``n_words`` words is one shingle."""
    for batch in slice_batches(docs.to_batches()):
        words = split_words(batch["text"], LOWER_CASE)
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[words.codes]
        shingles = _combine_hashes(hashes, n_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < n_words:
                yield _combine_hashes(hashes[start:end], max(end - start, 1))
            else:
                doc_shingles = np.sort(shingles[start : end - n_words + 1])
                yield doc_shingles[
                    np.append(True, doc_shingles[1:] != doc_shingles[:-1])
                ]


def _combine_hashes(hashes: np.ndarray, n_words: int) -> np.ndarray:
    combined = np.zeros(max(len(hashes) - n_words + 1, 0), np.uint64)
    for offset in range(n_words):
        combined += hashes[offset : offset + len(combined)]
        combined *= _HASH_MULTIPLIER
    return combined


def _counter_keys(shingles: np.ndarray, n_shards: int) -> np.ndarray:
    """Map shingles to counter keys, with the shard in the high 32 bits and the shard-local key in the low 32 bits.

    Rare key collisions overestimate a shingle's frequency, which adds work but never drops a matching pair.
    """
    return ((shingles >> 32) * n_shards >> 32 << 32 | shingles & 0xFFFFFFFF).view(
        np.int64
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), sizes_to_bounds(
        pc.list_value_length(lists).to_numpy()
    )


def _build_counts_table(
    blocks, shards, keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    counts = np.minimum(counts, np.iinfo(np.int32).max)
    list_cols = [
        pa.ListArray.from_arrays(bounds, values.astype(np.int32))
        for values in (keys, counts)
    ]
    return pa.table([blocks, shards, *list_cols], schema=_COUNTS_SCHEMA).filter(
        np.diff(bounds) > 0
    )


def _count_block(docs: pa.Table, n_words: int, n_shards: int) -> pa.Table:
    shingles = np.concatenate(list(_shingle_sets(docs, n_words)))
    counter_keys, counts = np.unique(
        _counter_keys(shingles, n_shards), return_counts=True
    )
    shards, sizes = np.unique(counter_keys >> 32, return_counts=True)
    return _build_counts_table(
        np.full(len(shards), docs["block"][0].as_py()),
        shards,
        counter_keys,
        counts,
        sizes_to_bounds(sizes),
    )


def _sum_shard_counts(requests: pa.Table) -> pa.Table:
    (keys, bounds), (counts, _) = _flatten_lists(requests["keys"]), _flatten_lists(
        requests["counts"]
    )
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, counts)[key_indices]
    is_shared = totals > 1
    shared_bounds = sizes_to_bounds(segment_sums(is_shared, bounds))
    return _build_counts_table(
        requests["block"],
        requests["shard"],
        keys[is_shared],
        totals[is_shared],
        shared_bounds,
    )


def _order_block(
    docs: pa.Table, totals: pa.Table, n_words: int, n_shards: int, threshold: Fraction
) -> Iterator[dict]:
    (keys, bounds), (counts, _) = _flatten_lists(totals["keys"]), _flatten_lists(
        totals["counts"]
    )
    counter_keys = np.repeat(
        totals["shard"].to_numpy(), np.diff(bounds)
    ) << 32 | keys.view(np.uint32)
    shingle_sets = list(_shingle_sets(docs, n_words))
    key_indices = pc.index_in(
        _counter_keys(np.concatenate(shingle_sets), n_shards),
        value_set=pa.array(counter_keys),
    )
    all_frequencies = np.append(counts, 1)[key_indices.fill_null(-1).to_numpy()]
    freqs_by_doc = np.split(
        all_frequencies,
        sizes_to_bounds([len(shingle_set) for shingle_set in shingle_sets])[1:-1],
    )

    for doc_id, shingles, frequencies in zip(
        docs["doc_id"].to_pylist(), shingle_sets, freqs_by_doc, strict=True
    ):
        size = len(shingles)
        n_shared = np.count_nonzero(frequencies > 1)
        min_overlap = math.ceil(threshold * size)
        if not 0 < min_overlap <= n_shared:
            yield {"doc_id": doc_id, "size": size}
            continue
        # The stable sort breaks ties by hash, so all documents use the same global ordering.
        order = np.argsort(frequencies, kind="stable")[-n_shared:]
        shared = shingles[order].view(np.int64)
        frequencies = frequencies[order]
        matches = choose_required_matches(frequencies, size, min_overlap)
        median_frequency = frequencies[n_shared // 2]
        n_near_median = np.count_nonzero(
            (frequencies >= median_frequency / 2)
            & (frequencies / 2 <= median_frequency)
        )
        yield {
            "doc_id": doc_id,
            "size": size,
            "digest": xxhash.xxh3_128_digest(shingles),
            "n_shared": n_shared,
            "matches": matches,
            "typicality": n_near_median - (size - n_near_median),
            "prefix": shared[: n_shared - min_overlap + matches],
            "shared": shared,
        }
