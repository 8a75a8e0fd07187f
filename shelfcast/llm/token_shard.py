"""File format for a shard of bit-packed token ids. A training data loader needs only this module to read it.

All numbers are little-endian. The file layout is, in order:

* blocks of ``block_ids`` token ids (the last may have fewer), ``bits`` bits per id, least significant bit first;
* the byte offset of each block, plus the end offset of the last block, as 64-bit integers;
* the document ids in ascending order, as 64-bit integers;
* the token offset of each document, plus the end offset of the last document, as 64-bit integers;
* a footer: magic bytes, ``bits``, ``block_ids``, the block count and the document count.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

MAGIC = b"TOKBITS1"
FOOTER = "<8sIIQQ"
FOOTER_BYTES = struct.calcsize(FOOTER)
BLOCK_IDS = 1 << 16


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit into {bits} bits")
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack ``count`` token ids of ``bits`` bits each.

    Eight ids occupy exactly ``bits`` bytes, so every eighth id can be read with the same stride and shift.
    """
    n_groups = -(-count // 8)
    padded = packed.ljust((n_groups + 1) * bits + 8, b"\0")
    ids = np.empty((n_groups, 8), np.uint32)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, byte_offset, bits) >> shift
        ) & ((1 << bits) - 1)
    return ids.ravel()[:count]


def write_shard(
    file: pa.NativeFile,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    bits: int,
    block_ids: int = BLOCK_IDS,
) -> tuple[np.ndarray, int]:
    """Stream batches of (document ids, token ids, document bounds) into a file.

    Returns the document ids and the total token count.
    """
    block_offsets = [0]
    doc_id_chunks = [np.empty(0, np.int64)]
    doc_starts = [np.zeros(1, np.int64)]
    buffer = np.empty(0, np.uint32)
    for doc_ids, token_ids, bounds in batches:
        doc_id_chunks.append(doc_ids.copy())
        doc_starts.append(doc_starts[-1][-1] + bounds[1:])
        buffer = np.concatenate([buffer, token_ids])
        while len(buffer) >= block_ids:
            block_offsets.append(
                block_offsets[-1] + file.write(pack_ids(buffer[:block_ids], bits))
            )
            buffer = buffer[block_ids:]
    if len(buffer):
        block_offsets.append(block_offsets[-1] + file.write(pack_ids(buffer, bits)))

    doc_ids = np.concatenate(doc_id_chunks)
    file.write(
        np.concatenate([block_offsets, doc_ids, *doc_starts]).astype("<i8").tobytes()
    )
    file.write(
        struct.pack(
            FOOTER, MAGIC, bits, block_ids, len(block_offsets) - 1, len(doc_ids)
        )
    )
    return doc_ids, int(doc_starts[-1][-1])


class TokenShard:
    """Random-access reader for an open token file. Reads only the index and the requested blocks."""

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = file.size() - FOOTER_BYTES
        if index_end < 0 or file.read_at(len(MAGIC), index_end) != MAGIC:
            raise ValueError("This is not a complete token file")
        _, self.bits, self.block_ids, n_blocks, n_docs = struct.unpack(
            FOOTER, file.read_at(FOOTER_BYTES, index_end)
        )
        index_bytes = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(file.read_at(index_bytes, index_end - index_bytes), "<i8")
        self.block_offsets, self.doc_ids, self.starts = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self._file = file

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(
                f"The file has {self.starts[-1]} ids, not those from {start} to {stop}"
            )
        chunks = [np.empty(0, np.uint32)]
        for block in range(start // self.block_ids, -(-stop // self.block_ids)):
            token_offset, (begin, end) = (
                block * self.block_ids,
                self.block_offsets[block : block + 2],
            )
            ids = unpack_ids(
                self._file.read_at(end - begin, begin),
                self.bits,
                min(stop - token_offset, self.block_ids),
            )
            chunks.append(ids[max(start - token_offset, 0) :])
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids. If ``doc_id`` is duplicated, use the first match."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.starts[doc_index], self.starts[doc_index + 1])
