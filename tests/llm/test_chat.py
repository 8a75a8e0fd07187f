"""Tests that conversation formatting round-trips turns with arbitrary text. All turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_masked_text,
    parse_turns,
)
from shelfcast.llm.chat_digests import compute_conversation_digests
from tests.helpers import assert_same_rows, get_physical_plan, settings
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows):
    """Return the ordered (role, text) pairs for each conversation ID."""
    conversations = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    return conversations


def test_merges_adjacent_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "B"),
        (1, 0, "user", "<s>hé"),
        (1, 1, "assistant", "A\\"),
        (1, 3, "user", None),
    ]
    formatted = format_conversations(spark.createDataFrame(rows, TURN_SCHEMA))
    (row,) = formatted.collect()
    assert row.formatted == (
        r"<|im_start|>user<|im_sep|><\s>hé<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>A\\<|im_more|>B<|im_end|>"
        r"<|im_start|>user<|im_sep|><|im_end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["A\\\\", "B"]
    assert (row.n_turns, row.n_messages) == (
        4,
        3,
    ) and "Python" not in get_physical_plan(formatted)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[:]", "[+]", "</s>", ())]
)
def test_turns_and_loss_text_round_trip(spark, template):
    rng = random.Random(0)
    markers = [template.start, template.body, template.more, template.end]
    fragments = [
        *markers,
        *template.reserved,
        *"\\\\<[|$\n😀a",
        markers[3][:-1],
        markers[3][1:],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 50_000),
        *("".join(rng.choices(fragments, k=n % 7)) for n in range(300)),
    ]
    roles = ["user", "assistant", "assistant", None, f"tool{template.body}"]
    rows = [
        (*map(rng.choice, ([None, *range(20)], [None, *range(9)], roles)), text)
        for text in texts
    ]
    rows += rows[:20]
    rows += [(20, -1, "user", "far"), (20, 10**12, "user", "apart")]
    conversations = group_turns_by_conversation(rows)
    expected = {
        (conv_id, start // 5): turns[start : start + 5]
        for conv_id, turns in conversations.items()
        for start in range(0, len(turns), 5)
    }

    formatted = format_conversations(
        with_clashing_columns(spark.createDataFrame(rows, TURN_SCHEMA)),
        template,
        "assistant",
        5,
    )
    text = col("formatted")
    spans = col("loss_spans")
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(text, template),
            "loss": extract_masked_text(text, spans, template),
        }
    )
    segments = {(row.conv_id, row.segment): row for row in parsed.collect()}
    assert segments.keys() == expected.keys()
    for key, row in segments.items():
        expected_turns = expected[key]
        assert list(map(tuple, row.turns)) == expected_turns and row.is_whole == (
            len(conversations[row.conv_id]) <= 5
        )
        assert row.loss == "".join(
            content for role, content in expected_turns if role == "assistant"
        )
        assert (
            row.formatted.count(template.end)
            == row.n_messages
            == len(list(groupby(role for role, _ in expected_turns)))
        )
        assert not any(token in row.formatted for token in template.reserved)


@pytest.mark.parametrize("hot_id", [7, None])
def test_splits_skewed_conversation_with_duplicate_or_null_turn_numbers(spark, hot_id):
    roles = ["user", "assistant", "assistant"]
    rows = [
        (hot_id, [i, 0, None][i % 3], roles[i % 7 % 3], f"é{i % 50}\\")
        for i in range(3000)
    ]
    rows += [(100 + i // 4, i % 4, roles[i % 3], f"text {i}") for i in range(400)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        segments = format_conversations(
            spark.createDataFrame(rows, TURN_SCHEMA), turns_per_segment=50
        )
        partition_stats = (
            segments.groupBy(spark_partition_id())
            .agg(F.max("n_turns"), F.sum("n_turns"))
            .collect()
        )
    assert all(
        max_turns <= 50 and n_turns < len(rows) / 3
        for _, max_turns, n_turns in partition_stats
    )

    def compute_expected_digests(turns):
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        return len(turns), turns_sha256, len(loss_text), loss_sha256

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = compute_conversation_digests(segments).drop(
            "formatted_chars", "n_messages"
        )
        assert_same_rows(
            actual,
            [
                (conv_id, *compute_expected_digests(turns))
                for conv_id, turns in group_turns_by_conversation(rows).items()
            ],
        )


def test_handles_empty_input_and_rejects_ambiguous_templates(spark):
    empty_df = format_conversations(spark.createDataFrame([], TURN_SCHEMA))
    assert empty_df.isEmpty() and compute_conversation_digests(empty_df).isEmpty()
    for markers in (
        {"end": "<|im_sep|>"},
        {"end": "<<>"},
        {"more": "\\n"},
        {"reserved": ("#",)},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**markers)
