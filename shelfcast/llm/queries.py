"""Predefined reports that run the corpus operators on a folder of ``documents`` and ``benchmark`` Parquet tables.

Texts, ids and lists are reduced to checksums, so reports are cheap to store and compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from shelfcast.llm.chat import format_conversations
from shelfcast.llm.chat_digests import compute_conversation_digests
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.jaccard_join import near_duplicate_groups
from shelfcast.llm.language_model import fit_language_model, score_documents
from shelfcast.llm.lattice import Vocabulary
from shelfcast.llm.license_templates import FAMILY_PHRASES, TEMPLATES
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.line_dedup import dedup_lines
from shelfcast.llm.packing import chunk_documents, pack_pieces
from shelfcast.llm.quality_rules import assess_quality
from shelfcast.llm.revisits import resolve_revisits
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenizer import Encoder, tokenizer_file
from shelfcast.llm.warc import parse_records
from shelfcast.session import new_scratch_path

SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report license labels per document. The ``base`` columns and word offsets cover only the three family phrases."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    family_ids = [TEMPLATES.index(phrase) for phrase in FAMILY_PHRASES]
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(family_ids))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _join_distinct_sorted(col("base.label")).alias("base_labels"),
        _join_distinct_sorted(col("labels")).alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items they match."""
    matches = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_distinct_sorted(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts, filter decision, and signals that are outliers for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed = assess_quality(read_table(spark, folder, "documents"))
    return assessed.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        _join_distinct_sorted(col("outliers")).alias("outliers"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back, and report each document's offset and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    encoder = Encoder.from_file(tokenizer_file("word_bpe_49k.json"), end_id=2)
    write_token_files(read_table(spark, folder, "documents"), output_path, encoder)
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to near-duplicate groups, using a Jaccard threshold of 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), n_words=4, threshold=0.85
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines against documents with lower ids; report drop counts and checksums of the remaining text."""
    deduplicated = dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document chunk after packing into 2,048-token sequences."""
    return packing_report(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model trained with one seventh of them held out, selected by ``doc_id`` checksum."""
    docs = read_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2).alias("held_out")
    vocabulary = Vocabulary.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    model = fit_language_model(docs.filter(~held_out), vocabulary)
    train_tokens = lit(model.n_words + model.n_texts).cast("long").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def packing_report(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE, pack them, and report each chunk's position and checksum."""
    encoder = Encoder.from_file(tokenizer_file("byte_bpe_50k.json"), end_id=0)
    chunks = chunk_documents(docs, encoder, SEQUENCE_TOKENS)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations and report checksums of the turns and training text read back from the output."""
    return compute_conversation_digests(format_conversations(turns))


def revisit_report(records: DataFrame) -> DataFrame:
    """Resolve the revisits in raw WARC records and report their outcomes, headers and payload checksums."""
    resolved = resolve_revisits(parse_records(records))
    header_lines = transform(
        "headers", lambda field: concat_ws(": ", field["name"], field["value"])
    )
    report_cols = {
        "headers": array_join(header_lines, "\n"),
        "payload_bytes": length("payload").cast("long"),
        "payload_sha256": sha2("payload", 256),
    }
    return resolved.withColumns(report_cols).drop("payload")


def _join_distinct_sorted(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
