"""Round-trip checksums of formatted conversations, used to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.llm.chat import ChatTemplate, extract_masked_text, parse_turns
from shelfcast.llm.texts import slice_batches

_TEXTS = ("turns", "loss")
_COUNTS = ("n_turns", "loss_chars", "formatted_chars", "n_messages")
_COLUMNS = [
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
    "n_messages",
]


def compute_conversation_digests(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row of checksums and counts per conversation in the ``segments`` from ``format_conversations``.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline, and ``loss_sha256`` hashes all text
    in the loss mask. Partial SHA-256 digests cannot be merged, so the segments of a long conversation are parsed
    before the shuffle and then hashed incrementally in order. They are never concatenated into a single value.
    """
    lines = transform(
        "parsed", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    formatted = col("formatted")
    parsed = segments.withColumns(
        {
            "parsed": parse_turns(formatted, template),
            "loss": extract_masked_text(formatted, col("loss_spans"), template),
        }
    ).select(
        "conv_id",
        "segment",
        "is_whole",
        array_join(lines, "").cast("binary").alias("turns"),
        col("loss").cast("binary").alias("loss"),
        size("parsed").cast("long").alias("n_turns"),
        length("loss").cast("long").alias("loss_chars"),
        length(formatted).cast("long").alias("formatted_chars"),
        "n_messages",
    )
    digests = {f"{name}_sha256": sha2(name, 256) for name in _TEXTS}
    single_segment = parsed.where("is_whole").withColumns(digests).select(_COLUMNS)
    arrow_schema = to_arrow_schema(single_segment.schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "turns")
            for row in batch.to_pylist()
        )
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_aggregate_segments(group)}], arrow_schema
            )

    multi_segment = (
        parsed.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return single_segment.union(
        multi_segment.mapInArrow(hash_partition, single_segment.schema)
    )


def _aggregate_segments(segments: Iterator[dict]) -> dict[str, int | str]:
    counts = dict.fromkeys(_COUNTS, 0)
    digests = {name: hashlib.sha256() for name in _TEXTS}
    for segment in segments:
        for name in counts:
            counts[name] += segment[name]
        for name, digest in digests.items():
            digest.update(segment[name])
    return counts | {
        f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()
    }
