"""Detect benchmark contamination in training documents by winnowing, using only native Spark expressions.

In each window of words, the k-gram with the smallest hash is selected as a fingerprint (Schleimer, Wilkerson and
Aiken, 2003). Identical windows select the same k-gram, so joining on fingerprints finds every shared window. Each
match is then extended to the surrounding windows and compared word for word, which rules out chance matches and hash
collisions. Both sides are extended before that join, so a phrase common to many items and many documents does not
cause a join explosion.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.staging import broadcast_if_small, row_key, staged, anti_join_keys
from shelfcast.llm.texts import ascii_lower, text_or_empty
from shelfcast.session import materialize

WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
MAX_BROADCAST_FINGERPRINTS = 2_000_000
_POSITION_MASK = (1 << 31) - 1


@staged
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Find every occurrence in ``docs`` of ``window`` consecutive words of a benchmark item (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. An item shorter than
    ``window`` is treated as a single window, and an item with no words matches nothing. ``gram`` only affects
    performance: shorter k-grams produce fewer fingerprints but more false-positive candidates.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``: ``key``, ``doc_id``,
    ``n_words``, ``n_hit`` (number of matched words), ``spans`` (maximal runs of matched words, as zero-based first and
    last positions) and ``item_ids`` (distinct and sorted). Null text has no words. An item with a null id still
    matches but is omitted from ``item_ids``.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    items = materialize(
        items.withColumn("own_window", least(F.size("words"), lit(window)))
    )
    # Safe to collect: there are at most `window` distinct sizes.
    window_sizes = sorted(items.agg(collect_set("own_window")).first()[0]) or [window]

    item_fingerprints = _compute_fingerprints(items, window_sizes, gram).filter(
        col("window") == col("own_window")
    )
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    passages = materialize(
        _extend(item_fingerprints).groupBy("fingerprint", "passage").agg(item_ids)
    )
    seeds = materialize(passages.select("fingerprint").distinct()).withColumn(
        "is_seed", lit(True)
    )

    # Scan the corpus once, keeping fingerprints found in the benchmark and each document's first for its word count.
    scanned = materialize(
        _compute_fingerprints(docs.select(row_key(), _words()), window_sizes, gram)
        .select(
            "key",
            F.size("words").alias("n_words"),
            "is_first",
            "fingerprint",
            "window",
            "start",
            "around",
        )
        .join(
            broadcast_if_small(seeds, MAX_BROADCAST_FINGERPRINTS), "fingerprint", "left"
        )
        .filter(col("is_first") | col("is_seed"))
    )
    matches = _aggregate_by_document(
        _extend(scanned.filter("is_seed")).join(passages, ["fingerprint", "passage"])
    )
    results = (
        scanned.filter("is_first").select("key", "n_words").join(matches, "key", "left")
    )
    results = results.withColumn("hit", coalesce("hit", array()))
    return results.select(
        "key",
        "key.doc_id",
        col("n_words").cast("long"),
        F.size("hit").cast("long").alias("n_hit"),
        _consecutive_ranges(col("hit")).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` reports no matches."""
    return anti_join_keys(
        docs, find_contamination(docs, benchmark, **settings).filter(col("n_hit") > 0)
    )


def _words() -> Column:
    def lowercase(word: Column) -> Column:
        # Both branches are equivalent for ASCII-only words, and `lower` is several times faster.
        return when(length(word) == octet_length(word), lower(word)).otherwise(
            ascii_lower(word)
        )

    return transform(
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0), lowercase
    ).alias("words")


def _sliding_reduce(
    values: Column,
    width: int,
    combine: Callable[[Column, Column, int], Column],
    span: int = 1,
) -> Column:
    """Reduce each sliding window of ``width`` values, doubling the ``span`` that each result covers on every pass."""
    if span == width:
        return values
    step = min(span, width - span)

    def combine_shifted(arr: Column) -> Column:
        left, right = (
            F.slice(arr, start, greatest(F.size(arr) - step, lit(0)))
            for start in (1, step + 1)
        )
        return zip_with(left, right, lambda a, b: combine(a, b, span))

    # Bind the array to a lambda argument so it is evaluated once, however often it is referenced.
    return _sliding_reduce(
        transform(array(values), combine_shifted)[0], width, combine, span + step
    )


def _hash_kgrams(k: int) -> Column:
    """Compute each k-gram's rolling hash, with its position in the low bits so the leftmost minimum wins ties."""
    word_hashes = transform("words", lambda word: xxhash64(word))
    kgram_hashes = _sliding_reduce(
        word_hashes, k, lambda a, b, span: a.bitwiseXOR(shiftleft(b, span))
    )
    return transform(
        kgram_hashes, lambda value, i: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
    )


def _window_minima(kgram_hashes: Column, width: int) -> Column:
    return array_distinct(
        _sliding_reduce(
            kgram_hashes, width, lambda a, b, _: when(a < b, a).otherwise(b)
        )
    )


def _compute_fingerprints(
    texts: DataFrame, window_sizes: list[int], gram: int
) -> DataFrame:
    """Return one row per fingerprint of ``words`` at each window size, or a row of nulls for a text that has none.

    ``around`` holds the words of all windows that contain the fingerprint, beginning at word position ``start``.
    """
    kgram_sizes = {window: min(gram, window) for window in window_sizes}
    hashed = texts.withColumns(
        {f"grams_{k}": _hash_kgrams(k) for k in set(kgram_sizes.values())}
    )
    minima = {
        f"at_{w}": _window_minima(col(f"grams_{k}"), w - k + 1)
        for w, k in kgram_sizes.items()
    }
    winnowed = hashed.withColumns(minima).select(*texts.columns, *minima)
    fingerprints = winnowed.select(
        "*", posexplode_outer(concat(*minima)).alias("number", "minimum")
    )

    ends = [sum(map(F.size, list(minima)[: i + 1])) for i in range(len(window_sizes))]
    window = coalesce(
        *(
            when(col("number") < end, size)
            for end, size in zip(ends, window_sizes, strict=True)
        )
    )
    position = col("minimum").bitwiseAND(_POSITION_MASK).cast("int")
    k = least(window, lit(gram))
    start = position - least(position, window - k)
    return fingerprints.select(
        *texts.columns,
        coalesce(col("number") == 0, lit(True)).alias("is_first"),
        window.alias("window"),
        start.alias("start"),
        when(
            position.isNotNull(), xxhash64(window, F.slice("words", position + 1, k))
        ).alias("fingerprint"),
        F.slice("words", start + 1, position - start + window).alias("around"),
    )


def _extend(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into every window that contains it, as a ``passage`` from ``first`` to ``last``."""
    shifted = fingerprints.withColumn(
        "shift", explode(sequence(lit(0), F.size("around") - col("window")))
    )
    passage = array_join(F.slice("around", col("shift") + 1, col("window")), " ")
    first = col("start") + col("shift")
    return shifted.withColumns(
        {"passage": passage, "first": first, "last": first + col("window") - 1}
    )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    """Collect each document's matched word positions and the ids of the matching benchmark items."""
    positions = transform(
        collect_set(struct("first", "last")),
        lambda span: sequence(span["first"], span["last"]),
    )
    arrays = {"hit": positions, "item_ids": collect_set("item_ids")}
    agg_exprs = (
        sort_array(array_distinct(flatten(arr))).alias(name)
        for name, arr in arrays.items()
    )
    return matches.groupBy("key").agg(*agg_exprs)


def _consecutive_ranges(sorted_positions: Column) -> Column:
    starts = F.filter(
        sorted_positions,
        lambda pos, i: ~get(sorted_positions, i - 1).eqNullSafe(pos - 1),
    )
    ends = F.filter(
        sorted_positions,
        lambda pos, i: ~get(sorted_positions, i + 1).eqNullSafe(pos + 1),
    )
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("first_word"), last.alias("last_word")),
    )
