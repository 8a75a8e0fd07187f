"""Near-duplicate detection using an exact Jaccard similarity join on word shingles with adaptive prefix filtering.

Shingles are sorted in a global order, rarest first. If two sets share ``overlap`` shingles, their first common
shingle precedes the last ``overlap - 1`` of either set, the second precedes the last ``overlap - 2``, and so on.
Candidate pairs are generated by joining on a first match. They must then have the number of matches that both
extended prefixes require, and only then are the full sets fetched and compared.

A cluster of near duplicates has far more edges than are needed to connect it. Identical sets are therefore
deduplicated first. Each set is then compared with the pivot of each of its prefix shingles, the most typical set
containing that shingle. Finally, all candidates still in different components are verified. Only pairs that are
already connected are skipped.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
)

from shelfcast.llm.components import connected_components
from shelfcast.llm.shingles import BLOCK_BYTES, build_ordered_sets
from shelfcast.llm.staging import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    with_row_key,
    staged,
)
from shelfcast.llm.texts import id_and_text
from shelfcast.session import materialize

# A shingle gets a new pivot if at least this many of its postings are still outside the previous pivot's component.
CROWD = 2000
MAX_PIVOT_ROUNDS = 6
_POSTING = ["shingle", "doc_id", "size", "reach", "typicality"]


@staged
def near_duplicate_groups(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A text shorter than ``n_words`` is one shingle.
    The comparison uses integer arithmetic, so pairs exactly at the threshold are linked.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the
    connected component. Text that is null or has no words is never linked. Rows that share a ``doc_id`` are treated as
    one document with the links of all its texts. A row with a null ``doc_id`` has no links and a null ``component_id``.
    """
    exact_threshold = _as_fraction(threshold)
    sets, linkable, heads = _build_sets_and_representatives(
        docs, n_words, exact_threshold, block_bytes
    )
    links = _link_exact_duplicates(linkable, heads)

    postings = pending = _with_pivots(
        _build_postings(heads, exact_threshold), min_holders=2
    )
    for _ in range(MAX_PIVOT_ROUNDS):
        verified = materialize(
            _verify(
                _find_pivot_pairs(pending), heads, linkable, exact_threshold
            ).select("a", "b")
        )
        roots = connected_components(links.union(verified))
        links = roots.toDF("a", "b")
        hot_postings = pending.filter(col("n_holders") >= CROWD)
        if hot_postings.isEmpty() or verified.isEmpty():
            break
        pending = _with_pivots(
            _filter_outside_pivot_component(hot_postings, roots), min_holders=CROWD
        )
        if pending.isEmpty():
            break

    labeled = _with_component(postings, roots)
    verified = materialize(
        _verify(
            _find_cross_component_pairs(labeled), heads, linkable, exact_threshold
        ).select("a", "b")
    )
    if not verified.isEmpty():
        roots = connected_components(links.union(verified))
    return _with_component(
        sets.select("doc_id", col("size").alias("n_shingles")), roots
    )


@staged
def similar_pairs(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the pairs behind ``near_duplicate_groups``: ``doc_id``, the smaller ``other_doc_id`` and ``jaccard``.

    Documents with identical sets are represented by their smallest id, and each of the others is paired with it once
    at similarity 1. Every similar pair of representatives is returned, so a large cluster produces many rows.
    Rows with no words or a null id are excluded. If several texts share an id, the highest similarity is used.
    """
    exact_threshold = _as_fraction(threshold)
    _, linkable, heads = _build_sets_and_representatives(
        docs, n_words, exact_threshold, block_bytes
    )
    postings = _with_pivots(
        _build_postings(heads, exact_threshold), min_holders=2
    ).withColumn("component_id", col("doc_id"))
    duplicates = _link_exact_duplicates(linkable, heads).withColumn("jaccard", lit(1.0))
    links = _verify(
        _find_cross_component_pairs(postings), heads, linkable, exact_threshold
    ).union(duplicates)
    return (
        links.groupBy("a", "b")
        .agg(F.max("jaccard"))
        .toDF("doc_id", "other_doc_id", "jaccard")
    )


def remove_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each group of ``near_duplicate_groups``.

    If several rows share that id, the one with the smallest text hash is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, **settings).filter(col("doc_id").isNotNull())
    ids = groups.groupBy("doc_id").agg(
        count("*").alias("n_rows"), F.min("component_id").alias("component_id")
    )
    is_root = col("doc_id") == col("component_id")
    is_repeated = col("n_rows") > 1
    duplicate_ids = broadcast_if_small(
        materialize(ids.filter(~is_root | is_repeated)), MAX_BROADCAST_KEYS
    )
    rows = with_row_key(docs)
    same_id = col("key.doc_id") == col("doc_id")

    result = rows.join(duplicate_ids, same_id, "left_anti").select("row")
    if not (repeated_roots := duplicate_ids.filter(is_root)).isEmpty():
        deduped = (
            rows.join(repeated_roots, same_id)
            .groupBy("doc_id")
            .agg(min_by("row", "key.content").alias("row"))
        )
        result = result.union(deduped.select("row"))
    return result.select("row.*")


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_sets_and_representatives(
    docs: DataFrame, n_words: int, threshold: Fraction, block_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle sets, the linkable ones, and a representative (smallest id) of each distinct linkable set."""
    if n_words < 1:
        raise ValueError("Shingles need at least one word")
    sets = materialize(
        build_ordered_sets(id_and_text(docs), n_words, threshold, block_bytes)
    )
    linkable = sets.filter(col("digest").isNotNull() & col("doc_id").isNotNull())
    metadata = struct("doc_id", "size", "n_shared", "matches", "typicality", "prefix")
    heads = (
        linkable.groupBy("digest")
        .agg(min_by(metadata, "doc_id").alias("head"))
        .select("digest", "head.*")
    )
    return sets, linkable, materialize(heads)


def _link_exact_duplicates(sets: DataFrame, heads: DataFrame) -> DataFrame:
    """Return an edge (``a``, ``b``) from each duplicate set to its representative."""
    duplicates = sets.select("digest", col("doc_id").alias("a")).join(heads, "digest")
    return duplicates.select("a", col("doc_id").alias("b")).filter(col("a") != col("b"))


def _floor_times(value: Column, factor: Fraction) -> Column:
    return call_function("div", value * factor.numerator, lit(factor.denominator))


def _ceil_times(value: Column, factor: Fraction) -> Column:
    return call_function(
        "div",
        value * factor.numerator + (factor.denominator - 1),
        lit(factor.denominator),
    )


def _build_postings(heads: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one row for each shingle that can be a set's first match.

    ``reach`` is the maximum size of another set for which the shingles from this position on can meet the threshold.
    """
    first_matches = F.slice(
        "prefix", 1, (size("prefix") - col("matches") + 1).cast("int")
    )
    exploded = heads.select("*", posexplode(first_matches).alias("position", "shingle"))
    max_other_size = _floor_times(
        col("n_shared") - col("position"), 1 + 1 / threshold
    ) - col("size")
    return exploded.withColumn("reach", max_other_size).select(_POSTING)


def _with_pivots(postings: DataFrame, min_holders: int) -> DataFrame:
    """Add each shingle's pivot (its most typical set) and prune postings that cannot form a candidate pair."""
    pivot = max_by(
        struct("doc_id", "size", "reach"), struct("typicality", bitwise_not("doc_id"))
    )
    stats = postings.groupBy("shingle").agg(
        count("*").alias("n_holders"),
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
        pivot.alias("pivot"),
    )
    stats = stats.filter(
        (col("n_holders") >= min_holders) & (col("min_size") <= col("max_reach"))
    )
    size_filter = (col("min_size") <= col("reach")) & (col("size") <= col("max_reach"))
    filtered = postings.join(materialize(stats), "shingle").filter(size_filter)
    return materialize(filtered.select(*_POSTING, "n_holders", "pivot"))


def _find_pivot_pairs(postings: DataFrame) -> DataFrame:
    size_filter = (col("size") <= col("pivot.reach")) & (
        col("pivot.size") <= col("reach")
    )
    pairs = postings.filter(size_filter).select(
        col("doc_id").alias("a"), col("pivot.doc_id").alias("b")
    )
    return pairs.filter(col("a") != col("b")).distinct()


def _with_component(
    rows: DataFrame,
    roots: DataFrame,
    node_col: str = "doc_id",
    name: str = "component_id",
) -> DataFrame:
    joined = rows.join(roots.toDF(node_col, name), node_col, "left")
    return joined.withColumn(name, coalesce(name, node_col))


def _filter_outside_pivot_component(postings: DataFrame, roots: DataFrame) -> DataFrame:
    labeled = _with_component(
        postings.withColumn("pivot_id", col("pivot.doc_id")), roots
    )
    labeled = _with_component(labeled, roots, "pivot_id", "pivot_component")
    return labeled.filter(col("component_id") != col("pivot_component")).select(
        _POSTING
    )


def _find_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Generate all candidate pairs across components without enumerating pairs within a component.

    The smaller set of each pair is the indexed side. A posting first probes the aggregated size bounds of every other
    component for its shingle, and is joined to that component's indexed postings only if it passes the size filter.
    """
    labeled = materialize(
        postings.select("shingle", "doc_id", "size", "reach", "component_id")
    )
    indexed = labeled.filter(col("size") <= col("reach")).select(
        "shingle",
        *(
            col(name).alias(f"other_{name}")
            for name in ("component_id", "doc_id", "size", "reach")
        ),
    )
    component_bounds = indexed.groupBy("shingle", "other_component_id").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    size_filter = (col("other_size") <= least("size", "reach")) & (
        col("size") <= col("other_reach")
    )
    probes = labeled.join(materialize(component_bounds), "shingle")
    probes = probes.filter(
        size_filter & (col("component_id") != col("other_component_id"))
    )
    pairs = (
        probes.drop("other_size", "other_reach")
        .join(indexed, ["shingle", "other_component_id"])
        .filter(size_filter)
    )
    id_cols = "doc_id", "other_doc_id"
    return pairs.select(
        greatest(*id_cols).alias("a"), least(*id_cols).alias("b")
    ).distinct()


def _verify(
    pairs: DataFrame, heads: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs (``a``, ``b``) that pass the prefix filter and full overlap check, with their ``jaccard``."""

    def join_both_sides(rows: DataFrame, lookup: DataFrame, *columns: str) -> DataFrame:
        for join_key, name in ("a", "x"), ("b", "y"):
            rows = rows.join(
                lookup.select(
                    col("doc_id").alias(join_key), struct(*columns).alias(name)
                ),
                join_key,
            )
        return rows

    min_overlap = _ceil_times(
        col("x.size") + col("y.size"), threshold / (1 + threshold)
    )
    min_matches = least("x.matches", "y.matches")

    def get_prefix(name: str) -> Column:
        length = greatest(col(f"{name}.n_shared") - min_overlap + min_matches, lit(0))
        return F.slice(f"{name}.prefix", 1, length.cast("int"))

    matched = join_both_sides(pairs, heads, "size", "n_shared", "matches", "prefix")
    matched = matched.filter(
        size(array_intersect(get_prefix("x"), get_prefix("y"))) >= min_matches
    ).select("a", "b")
    overlap = size(array_intersect("x.shared", "y.shared"))
    verified = join_both_sides(matched, sets, "size", "shared").filter(
        overlap >= min_overlap
    )
    return verified.select(
        "a", "b", (overlap / (col("x.size") + col("y.size") - overlap)).alias("jaccard")
    )
