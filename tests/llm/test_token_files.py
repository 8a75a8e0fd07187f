"""Tests that token IDs match the reference tokenizer and round-trip through token files."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.token_shard import TokenShard, pack_ids, unpack_ids, write_shard
from shelfcast.llm.tokenizer import Encoder, tokenizer_file
from tests import helpers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    encode_texts,
    with_clashing_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def encoded(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.tokenizer.MEMORY_BYTES", 20_000)
    fragments = [
        *"    \n\n\t\r.,'stAé×ßΣ1-\u00a0\u2003\u3000\u0301\x85家😀",
        "'ll",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(0)
    encoder = Encoder.from_file(tokenizer_file(name), end_id=2)
    for _ in range(4):
        texts = [
            "".join(rng.choice(fragments, size)) for size in rng.integers(0, 40, 500)
        ] + EDGE_CASE_TEXTS[1:]
        assert encoded(encoder, texts) == encode_texts(name, texts, 2)
    assert encoded(encoder, ["", ""]) == [[2], [2]]


def test_falls_back_to_full_text_when_per_word_encoding_is_unsafe():
    config = json.loads(Path(tokenizer_file(BYTE_BPE)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected_ids = (
        Tokenizer.from_str(json.dumps(config)).encode("Tea, please.\nNow").ids
    )
    assert encoded(Encoder(json.dumps(config), 0), ["Tea, please.\nNow"]) == [
        [*expected_ids, 0]
    ]


@settings(deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=70))
def test_bit_packing_round_trips_at_any_width(bits, values):
    ids = np.array(values, np.uint32) >> (32 - bits)
    packed = pack_ids(ids, bits)
    assert packed == sum(int(v) << bits * i for i, v in enumerate(ids)).to_bytes(
        -(-len(ids) * bits // 8), "little"
    )
    assert unpack_ids(packed, bits, len(ids)).tolist() == ids.tolist()


def test_shard_supports_random_access_by_range_and_document():
    ids = np.arange(100, dtype=np.uint32) * 77
    sink = pa.BufferOutputStream()
    batches = [
        (np.array([-3, 5]), ids[:45], np.array([0, 1, 45])),
        (np.array([8]), ids[45:], np.array([0, 55])),
    ]
    write_shard(sink, batches, bits=13, block_ids=7)
    content = sink.getvalue()
    shard = TokenShard(pa.BufferReader(content))
    assert all(
        shard.ids(start, end).tolist() == ids[start:end].tolist()
        for start in range(0, 101, 5)
        for end in range(start, 101)
    )
    assert shard.document(5).tolist() == ids[1:45].tolist()
    with pytest.raises(KeyError):
        shard.document(6)
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(pa.BufferReader(content[:-1]))
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(ids, 12)


def test_corpus_round_trips_in_order_across_shards(spark, tmp_path):
    rows = [
        ((37 * i) % 101 - 20, prose(i, i)) for i in range(101)
    ] + make_edge_case_rows()
    output_dir = tmp_path / "token files"
    encoder = Encoder.from_file(tokenizer_file(WORD_BPE), end_id=2)
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_clashing_columns(documents(spark, rows)), str(output_dir), encoder
        )
    shard_paths = list(output_dir.glob("*.bin"))
    (output_dir / "tokens-000000-999999.bin").write_bytes(b"left by a lost executor")

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in rows),
        encode_texts(WORD_BPE, (text for _, text in rows), 2),
    )
    helpers.assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        expected,
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    offsets = np.cumsum([0, *(row.n_tokens for row in actual)])
    assert [row.start for row in actual] == offsets[:-1].tolist()
    assert (
        len(shard_paths) > 3
        and 2 * offsets[-1]
        < sum(path.stat().st_size for path in shard_paths)
        < 2.01 * offsets[-1]
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), encoder)


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "none"),
        Encoder.from_file(tokenizer_file(BYTE_BPE), 0),
    )
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()
