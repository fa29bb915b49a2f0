"""Format conversations for training using only native Spark expressions.

A message is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are merged
into one message, separated by ``<|im_sep|>``. Text is escaped by adding a backslash wherever ``<``
is followed by zero or more backslashes and ``|``. This prevents control token injection, leaves
ordinary text unchanged, and lets ``parse_chats`` recover every turn. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.operators.joins import Lookup
from lexmine.operators.ordering import with_row_number

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, size: int>>"


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, text, loss_spans)`` training rows.

    Loss spans have a zero-based ``start`` and a ``size`` in code points, and cover exactly the texts of
    ``trained_role``. A conversation becomes one row, part 0, unless it has more than ``turns_per_part``
    turns. Longer ones are split into several parts, so that no task collects an unbounded conversation.

    Turns are ordered by number, nulls last, with ties broken by role and text. Null roles and texts are
    treated as empty, texts are never truncated, duplicate rows are kept, and null ids form one
    conversation. Other columns are ignored, and empty input gives empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(
        "conv_id", F.struct(F.isnull("turn"), "turn", role, text).alias("turn")
    )
    parts = _collect_turns(rows, turns_per_part)
    parts = parts.select(
        "conv_id",
        "part",
        _render_segments(_merge_consecutive_turns(F.col("turns")), trained_role).alias(
            "pieces"
        ),
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join("pieces.text", "").alias("text"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_chats(text: Column | str) -> Column:
    """Parse a formatted text into an array of turns, each with a ``role`` and ``text``."""

    def parse_message(message: Column) -> Column:
        role = F.url_decode(F.substring_index(message, "\n", 1))
        body = F.substr(message, F.instr(message, "\n") + 1)
        texts = F.split(body, re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda turn_text: F.struct(
                role.alias("role"), _unescape(turn_text).alias("text")
            ),
        )

    messages = F.regexp_extract_all(
        text, F.lit(f"(?s){re.escape(START)}(.*?){re.escape(END)}")
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(text: Column | str, loss_spans: Column | str) -> Column:
    """Extract the text covered by the loss spans, unescaped and concatenated without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: _unescape(F.substr(text, span["start"] + 1, span["size"])),
    )
    return F.array_join(span_texts, "")


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Compute counts and digests per ``conv_id`` from ``format_chats`` output, to reconcile it with its source.

    Returns ``n_turns``, ``turns_sha256`` of each turn's role and text on separate lines,
    ``loss_chars`` and ``loss_sha256`` of the loss text, and ``formatted_chars``. A digest cannot
    be computed in parts, so this collects each conversation's full text into one row.
    """
    turns = F.col("turns")
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    transcript = F.array_join(lines, "").alias("said")
    parsed_part = F.struct(
        "part", transcript, extract_loss_text("text", "loss_spans").alias("trained")
    )
    chats = formatted.withColumn("turns", parse_chats("text")).groupBy("conv_id")
    chats = chats.agg(
        F.sum(F.size(turns)).alias("n_turns"),
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    loss_text = F.array_join("parts.trained", "")
    return chats.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _collect_turns(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect the sorted ``turns`` of each conversation ``part``. Only oversized conversations need row numbers."""
    turns = F.sort_array(F.collect_list("turn")).alias("turns")
    first_part = F.lit(0).cast("long")
    # Wrapping the id in a struct makes the join key null-safe, so the null-id conversation is not lost.
    join_key = F.struct("conv_id").alias("chat")
    oversized = (
        rows.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select(join_key)
    )
    if oversized.isEmpty():
        return rows.groupBy("conv_id").agg(turns).withColumn("part", first_part)
    lookup = Lookup.of(oversized)
    rows = rows.select("*", join_key)
    unsplit = (
        lookup.join(rows, ["chat"], "anti")
        .groupBy("conv_id")
        .agg(turns)
        .withColumn("part", first_part)
    )
    # Salting lets range partitioning spread a heavily duplicated turn across partitions.
    salted = lookup.join(rows, ["chat"], "semi").withColumn(
        "salt", F.spark_partition_id()
    )
    part = F.expr(f"(position - 1) DIV {turns_per_part}").alias("part")
    return unsplit.unionByName(
        with_row_number(salted, ["turn", "salt"], ["chat"])
        .groupBy("conv_id", part)
        .agg(turns)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each with a ``role`` and the escaped ``texts`` of its consecutive turns."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        new_texts = F.array(_escape(turn["text"]))
        is_same_role = last["role"] == turn["role"]
        preceding = F.when(
            is_same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        texts = F.when(is_same_role, F.concat(last["texts"], new_texts)).otherwise(
            new_texts
        )
        return F.concat(
            preceding,
            F.array(F.struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _render_segments(messages: Column, trained_role: str) -> Column:
    """Render messages as ordered ``text`` segments, flagged ``trained`` if they count towards the loss."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_message(message: Column) -> Column:
        def render_turn(text: Column, index: Column) -> Column:
            header = F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))
            prefix = F.when(index == 0, header).otherwise(SEPARATOR)
            return F.array(
                make_segment(prefix),
                make_segment(text, message["role"] == trained_role),
            )

        return F.concat(
            F.flatten(F.transform(message["texts"], render_turn)),
            F.array(make_segment(F.lit(END))),
        )

    return F.flatten(F.transform(messages, render_message))


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(state: Column, segment: Column) -> Column:
        size = F.length(segment["text"])
        extended_spans = F.concat(
            state["spans"],
            F.array(F.struct(state["end"].alias("start"), size.alias("size"))),
        )
        spans = F.when(segment["trained"], extended_spans).otherwise(state["spans"])
        return F.struct((state["end"] + size).alias("end"), spans.alias("spans"))

    initial_state = F.struct(
        F.lit(0).alias("end"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(
        segments, initial_state, add_segment, lambda state: state["spans"]
    )


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", r"<$1")
