"""Format conversations as training text with a loss mask and parse them back, using only native Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from shelfcast.llm.staging import MAX_BROADCAST_KEYS, broadcast_if_small, staged
from shelfcast.operators.ordering import LargeGroups
from shelfcast.session import materialize

_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]
_MESSAGES = "array<struct<role: string, texts: array<string>>>"
_SPANS = "array<struct<start: long, length: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for rendering a message: ``start``, the role, ``body``, the turn texts joined by ``more``, and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of every
    marker and ``reserved`` string. This prevents text from injecting a turn, both in this module's parser and in a
    tokenizer that treats the reserved strings as special tokens.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    more: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        markers = self.start, self.body, self.more, self.end
        if any(len(token) < 2 or "\\" in token for token in markers + self.reserved):
            raise ValueError(
                "Control strings need two characters or more, and no backslash"
            )
        can_overlap = any(a[0] in b[1:] for a in markers for b in markers)
        if can_overlap or sum(a.startswith(b) for a in markers for b in markers) > len(
            markers
        ):
            raise ValueError(
                "No marker may start another, or have the first character of one further on"
            )

    def escape(self, text: Column) -> Column:
        special_tokens = self.start, self.body, self.more, self.end, *self.reserved
        first_char_regex = "|".join(
            f"{_escape_regex(token[0])}(?={_escape_regex(token[1:])})"
            for token in special_tokens
        )
        return regexp_replace(text, rf"\\|{first_char_regex}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format rows of (``conv_id``, ``turn``, ``role``, ``text``), merging consecutive same-role turns into one message.

    Each output row is a zero-based ``segment`` of ``turns_per_segment`` consecutive turns; the last may be shorter.
    A conversation that fits in one segment has ``is_whole`` set; a longer one is sorted and formatted across tasks.
    The output also has ``conv_id``, ``n_turns``, ``n_messages``, the ``formatted`` text and its ``loss_spans``: the
    start (a zero-based code point offset) and length of each text from ``trained_role``.

    A null role or text is treated as empty. Turns with the same number are ordered by role and text, and duplicate
    rows are kept. Null turn numbers sort last. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces no rows.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    # Wrap the id in a struct to make the join key null-safe.
    conv_key = struct("conv_id").alias("conversation")
    rows = turns.select(
        conv_key, isnull("turn").alias("is_unnumbered"), "turn", role, text
    )
    turn_counts = turns.groupBy("conv_id").agg(count("*").alias("n_turns"))
    oversized_keys = materialize(
        turn_counts.filter(col("n_turns") > turns_per_segment).select(conv_key)
    )

    def format_turns(df: DataFrame, is_whole: bool) -> DataFrame:
        return _format_segments(df, template, trained_role).withColumn(
            "is_whole", lit(is_whole)
        )

    single_segment = rows.withColumn("segment", lit(0).cast("long"))
    if oversized_keys.isEmpty():
        return format_turns(single_segment, is_whole=True)
    oversized_keys = broadcast_if_small(oversized_keys, MAX_BROADCAST_KEYS)
    single_segment = single_segment.join(oversized_keys, "conversation", "left_anti")
    multi_segment = _assign_segments(
        rows.join(oversized_keys, "conversation", "left_semi"), turns_per_segment
    )
    return format_turns(single_segment, is_whole=True).union(
        format_turns(multi_segment, is_whole=False)
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into each turn's original ``role`` and ``text``, undoing merging and escaping."""

    def parse_message(parts: Column) -> Column:
        role = template.unescape(parts[0]).alias("role")
        texts = split(parts[1], _escape_regex(template.more))
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    message_regex = (
        f"(?s){_escape_regex(template.start)}(.*?){_escape_regex(template.end)}"
    )
    messages = regexp_extract_all(formatted, lit(message_regex), 1)
    return flatten(
        transform(
            transform(messages, lambda msg: split(msg, _escape_regex(template.body))),
            parse_message,
        )
    )


def extract_masked_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss mask spans, concatenated without a separator."""
    texts = transform(
        loss_spans, lambda span: substring(formatted, span["start"] + 1, span["length"])
    )
    return template.unescape(array_join(texts, ""))


@staged
def _assign_segments(rows: DataFrame, turns_per_segment: int) -> DataFrame:
    """Assign segments by row position, which bounds their size even if turn numbers are duplicated or missing."""
    numbered = LargeGroups(["conversation"]).numbered(
        rows, _TURN_ORDER, "position", ties=True
    )
    return numbered.select(
        *rows.columns, floor((col("position") - 1) / turns_per_segment).alias("segment")
    )


def _format_segments(
    rows: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    turns = sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")
    segments = rows.groupBy(
        col("conversation.conv_id").alias("conv_id"), "segment"
    ).agg(turns)

    def escape_turn(turn: Column) -> Column:
        return _message_struct(
            template.escape(turn["role"]), array(template.escape(turn["text"]))
        )

    def render_message(message: Column) -> Column:
        texts = array_join(message["texts"], template.more)
        return concat(
            lit(template.start),
            message["role"],
            lit(template.body),
            texts,
            lit(template.end),
        )

    merged = aggregate(
        transform("turns", escape_turn), array().cast(_MESSAGES), _append_or_merge
    )
    return segments.withColumn("messages", merged).select(
        "conv_id",
        "segment",
        size("turns").cast("long").alias("n_turns"),
        size("messages").cast("long").alias("n_messages"),
        array_join(transform("messages", render_message), "").alias("formatted"),
        _compute_loss_spans(col("messages"), template, trained_role).alias(
            "loss_spans"
        ),
    )


def _escape_regex(text: str) -> str:
    """Return a Java regular expression that matches ``text`` literally."""
    return re.sub(r"[^A-Za-z0-9]", lambda match: f"\\x{{{ord(match[0]):x}}}", text)


def _message_struct(role: Column, texts: Column) -> Column:
    return struct(role.alias("role"), texts.alias("texts"))


def _append_or_merge(messages: Column, new: Column) -> Column:
    last = try_element_at(messages, lit(-1))
    extended = _message_struct(last["role"], concat(last["texts"], new["texts"]))
    merged = array_append(F.slice(messages, 1, size(messages) - 1), extended)
    return when(last["role"] == new["role"], merged).otherwise(
        array_append(messages, new)
    )


def _compute_loss_spans(
    messages: Column, template: ChatTemplate, trained_role: str
) -> Column:
    """Compute the span of each text from ``trained_role`` by folding over the messages with a running offset."""

    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def consume_message(state: Column, message: Column) -> Column:
        is_trained = message["role"] == template.escape(lit(trained_role))

        def consume_text(acc: Column, text: Column) -> Column:
            span = struct(
                acc["position"].alias("start"),
                length(text).cast("long").alias("length"),
            )
            spans = when(is_trained, array_append(acc["spans"], span)).otherwise(
                acc["spans"]
            )
            return make_state(
                acc["position"] + length(text) + len(template.more), spans
            )

        def consume_end_marker(acc: Column) -> Column:
            return make_state(
                acc["position"] + (len(template.end) - len(template.more)), acc["spans"]
            )

        text_start = (
            state["position"]
            + length(message["role"])
            + len(template.start + template.body)
        )
        return aggregate(
            message["texts"],
            make_state(text_start, state["spans"]),
            consume_text,
            consume_end_marker,
        )

    return aggregate(
        messages, make_state(lit(0).cast("long"), array().cast(_SPANS)), consume_message
    )["spans"]
