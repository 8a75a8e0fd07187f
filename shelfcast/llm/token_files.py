"""Write and read a corpus as bit-packed token files on the executors.

Each task writes one file with a name unique to the task attempt. Spark then commits a manifest of the successful
attempts. Readers only open files in the manifest, so partial files from a lost executor are never read.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from shelfcast.llm.staging import broadcast_helper
from shelfcast.llm.texts import id_and_text, chunk_ranges, slice_batches
from shelfcast.llm.token_shard import BLOCK_IDS, TokenShard, write_shard
from shelfcast.llm.tokenizer import ENCODE_BYTES, Encoder, ids_as_bytes
from shelfcast.sources import files

NO_ID = np.iinfo(np.int64).min
IDS_PER_READ = 1 << 21
_FILES_SCHEMA = "file string, number long, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, block_ids: int = BLOCK_IDS
) -> None:
    """Tokenize all documents and write them in ascending ``doc_id`` order to ``folder``, which must not exist.

    Token ids use the minimum bit width for the vocabulary; see ``token_shard`` for the file format. The ``manifest``
    table lists each file with its document range and starting token offset. One file is written per sort partition,
    so Spark's shuffle settings determine the file size.

    An empty or null text is encoded as just the end token. Duplicate rows are preserved, and rows with the same
    ``doc_id`` are ordered by text hash. Rows with a null ``doc_id`` sort first and use the sentinel ``NO_ID``.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    uri = _qualify_path(spark, folder)
    bits = encoder.id_bits
    encoder_bc = broadcast_helper(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (
                batch["doc_id"].fill_null(NO_ID).to_numpy(),
                *encoder_bc.value.encode(batch["text"]),
            )
            for batch in slice_batches(batches, max_bytes=ENCODE_BYTES)
        )
        if (first_batch := next(encoded_batches, None)) is None:
            return
        task = TaskContext.get()
        filename = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{filename}") as file:
            doc_ids, n_tokens = write_shard(
                file, chain([first_batch], encoded_batches), bits, block_ids
            )
        entry = {
            "file": filename,
            "number": task.partitionId(),
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
        }
        yield pa.RecordBatch.from_pylist(
            [entry | {"n_documents": len(doc_ids), "n_tokens": n_tokens}]
        )

    manifest = (
        id_and_text(docs)
        .orderBy("doc_id", xxhash64("text"))
        .mapInArrow(write_partition, _FILES_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("number")) - col("n_tokens")
    manifest.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian 32-bit token ids.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    uri = _qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _read_document_batches(TokenShard(file), entry["start"])

    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_document_batches(
    shard: TokenShard, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    for start, end in chunk_ranges(shard.starts, IDS_PER_READ):
        doc_ids = shard.doc_ids[start:end]
        bounds = shard.starts[start : end + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID),
                "start": shard_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ids_as_bytes(
                    shard.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                ),
            }
        )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    filesystem, path = files.resolve_hadoop_path(spark, folder)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
