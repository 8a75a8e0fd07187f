"""Deduplicate lines across documents to remove boilerplate such as menus, footers and copied paragraphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from shelfcast.llm.staging import with_row_key, row_key, staged
from shelfcast.llm.texts import WHITESPACE, ascii_lower, text_or_empty
from shelfcast.session import materialize


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    keep_first: bool = True,
) -> DataFrame:
    """Drop lines that appear in at least ``min_documents`` documents, and rejoin the remaining lines in order.

    Lines are split on ``\\n`` and compared by a 128-bit hash after trimming ASCII whitespace and lower-casing A-Z.
    Lines shorter than ``min_chars`` characters after trimming are always kept. With ``keep_first``, the document
    with the smallest ``doc_id`` containing a line keeps every occurrence of it.

    Returns one row per input row: the original as the struct ``row``, ``n_lines``, ``n_dropped`` and ``kept_text``.
    A null or empty text counts as one empty line. Rows that share a ``doc_id`` count as one document. Rows with a
    null ``doc_id`` do not count towards ``min_documents``, but still have duplicate lines removed.
    """
    drop_positions = _find_positions_to_drop(docs, min_chars, min_documents, keep_first)
    df = with_row_key(docs).join(drop_positions, "key", "left")
    df = df.select(
        "row",
        _lines("row.text").alias("lines"),
        coalesce("positions", array()).alias("dropped"),
    )
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return df.select(
        "row",
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        array_join(
            transform(keep_positions, lambda position: col("lines")[position]), "\n"
        ).alias("kept_text"),
    )


def remove_repeated_lines(docs: DataFrame, **dedup_options) -> DataFrame:
    """Replace each text with its ``dedup_lines`` result, dropping documents that deduplication leaves blank."""
    deduped = dedup_lines(docs, **dedup_options)
    is_unchanged = col("n_dropped") == 0
    row = col("row").withField(
        "text", when(is_unchanged, col("row.text")).otherwise(col("kept_text"))
    )
    output_rows = F.filter(
        array(row),
        lambda doc: is_unchanged | (btrim(doc["text"], lit(WHITESPACE)) != ""),
    )
    # Unlike a DataFrame filter, inlining a filtered array concatenates each text's lines only once.
    return deduped.select(inline(output_rows))


def _lines(column: str) -> Column:
    return split(text_or_empty(column), "\n")


@staged
def _find_positions_to_drop(
    docs: DataFrame, min_chars: int, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the positions of the lines to drop from each row. Only hashes and positions are shuffled."""
    lines = docs.select(row_key(), "text").select(
        "key", posexplode(_lines("text")).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITESPACE))
    digest = unhex(md5(ascii_lower(stripped))).alias("digest")
    line_hashes = materialize(
        lines.filter(length(stripped) >= min_chars).select("key", "position", digest)
    )

    duplicate_hashes = materialize(
        line_hashes.groupBy("digest")
        .agg(
            count_distinct("key.doc_id").alias("n_documents"),
            F.min("key.doc_id").alias("first_doc_id"),
        )
        .filter(col("n_documents") >= min_documents)
    )
    lines_to_drop = line_hashes.join(duplicate_hashes, "digest")
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            ~col("key.doc_id").eqNullSafe(col("first_doc_id"))
        )
    return lines_to_drop.groupBy("key").agg(collect_set("position").alias("positions"))
