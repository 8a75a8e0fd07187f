"""Encode text to token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

import os
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from shelfcast.llm.texts import from_bytes, utf8_bytes

ENCODE_BYTES = 4 << 20
MEMORY_BYTES = 48 << 20
WORDS_PER_CALL = 32

# Delimiter token used to encode several words per call. It cannot occur inside a pre-tokenized word.
_SEPARATOR = "~ "

# Covers every kind of word boundary, in the contexts that known tokenizers treat specially.
_PROBE_TEXT = (
    "It's a.b, c,d e... f.\n\n g!\nh  \n i 12 3 é ü \u0301j\t k' s (l) m.com n.\r\no "
)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes documents and appends ``end_id`` to each. Special tokens are neither added nor recognised in the text.

    Most words in a corpus are repeats, so texts are split into words and their token ids are cached, up to
    ``MEMORY_BYTES``. Broadcast the encoder to reuse the cache across tasks.
    Falls back to encoding whole texts if the tokenizer's tokens can span word boundaries.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self.definition = definition
        self.end_id = end_id
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def __reduce__(self):
        return type(self), (self.definition, self.end_id)

    @property
    def id_bits(self) -> int:
        """The minimum bit width needed to store any token id."""
        return max(
            1, self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        ).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._separator_id is None:
            ids = self._tokenize(texts.to_pylist())
            text_offsets = np.arange(len(texts) + 1)
        else:
            words, text_offsets = _pretokenize(texts)
            dict_encoded = words.dictionary_encode()
            ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[text_offsets]
        return np.insert(
            ids.values.to_numpy(), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _separator_id(self) -> int | None:
        """Register the separator token and return its id, or None if word-level encoding could change the output."""
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = [" x ".join([_PROBE_TEXT, *added, _PROBE_TEXT])]
        words = _pretokenize(pa.array(probe))[0].to_pylist()
        splitter = self._tokenizer.pre_tokenizer

        def tokenize(texts: list[str]) -> tuple[list[str], pa.Array]:
            splits = [
                split for text in texts for split, _ in splitter.pre_tokenize_str(text)
            ]
            return splits, self._tokenize(texts).values

        if (
            splitter is None
            or tokenize(probe) != tokenize(words)
            or any(_SEPARATOR[0] in token for token in added)
        ):
            return None
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        return self._tokenizer.token_to_id(_SEPARATOR)

    def _tokenize(self, texts: Iterable[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            self._ids.type,
        )

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[start : start + WORDS_PER_CALL]
            for start in range(0, len(word_list), WORDS_PER_CALL)
        )
        ids = self._tokenize(
            _SEPARATOR.join([*batch, ""]) for batch in batches
        ).values.to_numpy()
        ends = np.flatnonzero(ids == self._separator_id)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(word_list))), np.delete(ids, ends)
        )

    def _recall(self, unique_words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            # Frequent words are cached early, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits

        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize_words(new_words)])
        return self._ids.take(cache_indices)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a space or newline that follows a visible character, and between a letter and ``,`` or ``.``."""
    data, text_offsets = utf8_bytes(texts)
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    # Two-byte characters from U+00C0 onwards are never whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((after == ord(",")) | (after == ord(".")))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_bytes(data, word_offsets, pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )


def ids_as_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each id sequence as little-endian uint32. Read it back with ``np.frombuffer(value, "<u4")``."""
    return from_bytes(ids.astype("<u4", copy=False), 4 * offsets, pa.binary())
