"""Format turns as training text with a loss mask and parse it back, using only Spark SQL functions.

A turn is `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. Text is escaped by
inserting a backslash after the `<` of every `<|`, even if backslashes already separate the two. This
prevents special token injection, is always reversible, and leaves all other characters unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.chat_layouts import ASSISTANT
from wickline.llm.expressions import compute_once, with_struct_fields
from wickline.llm.skew import with_position
from wickline.operators.lookups import broadcast_if_small

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_SPANS_TYPE = "array<struct<start: int, length: int>>"


def escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def collect_turns(df: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into `turns` arrays.

    Returns one row per `part` of at most `turns_per_part` turns, so a conversation need not fit in
    one task. Parts are split by turn number, then by rank if duplicate numbers exceed the limit.
    Concatenating the formatted parts in order gives the conversation's formatted text.

    Every row becomes a turn, including duplicates. Ties in `turn` are broken by role and text, and
    null turn numbers sort last. A null role or text becomes an empty string. Other columns are
    ignored, and empty input returns no rows.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit((1 << 63) - 1))
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    block_key = F.struct(
        "conv_id", F.call_function("div", turn, F.lit(turns_per_part)).alias("number")
    )
    blocks = df.select(
        block_key.alias("block"), F.struct(turn, role, text).alias("turn")
    )
    positioned = blocks.withColumn("position", F.lit(0))
    counts = blocks.groupBy("block").count()
    oversized_blocks = broadcast_if_small(counts.where(F.col("count") > turns_per_part))
    if not oversized_blocks.isEmpty():
        ranked = with_position(
            blocks.join(oversized_blocks, "block", "left_semi"), "block", ["turn"]
        )
        positioned = positioned.join(
            oversized_blocks, "block", "left_anti"
        ).unionByName(ranked.drop("size"))
    part_expr = f"(block.number, position div {turns_per_part} AS piece) AS part"
    keyed = positioned.selectExpr("block.conv_id", part_expr, "turn")
    sorted_turns = F.sort_array(F.collect_list("turn"))
    turns = F.transform(
        sorted_turns, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))
    )
    return keyed.groupBy("conv_id", "part").agg(turns.alias("turns"))


def with_chat_template(chats: DataFrame, learn_turn_end: bool = False) -> DataFrame:
    """Add the `formatted` text of each row's `turns`, and its loss mask as `loss_spans`.

    A span is the zero-based start and the length, in code points, of one assistant text, including
    `TURN_END` if `learn_turn_end` is set. Roles are percent-encoded. A null role or text is treated
    as empty. An empty `turns` array gives an empty string, and a null array gives nulls.

    Returns one row per input row without a shuffle. Existing output columns are overwritten.
    """

    def render_turn(turn: Column) -> Column:
        header = F.concat_ws(
            "", F.lit(TURN_START), F.url_encode(turn.role), F.lit("\n")
        )
        body = F.coalesce(escape_special_tokens(turn.text), F.lit(""))
        return F.struct(
            header.alias("head"), body.alias("body"), turn.role.alias("role")
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.at + F.length(turn.head)
        length = F.length(turn.body)
        loss_length = length + (len(TURN_END) if learn_turn_end else 0)
        span = F.struct(start.alias("start"), loss_length.alias("length"))
        spans = F.when(turn.role == ASSISTANT, F.array_append(acc.spans, span))
        next_offset = start + length + len(TURN_END)
        return F.struct(
            next_offset.alias("at"), spans.otherwise(acc.spans).alias("spans")
        )

    def build_outputs(turns: Column) -> Column:
        texts = F.transform(
            turns, lambda turn: F.concat(turn.head, turn.body, F.lit(TURN_END))
        )
        initial_state = F.struct(
            F.lit(0).alias("at"), F.array().cast(_SPANS_TYPE).alias("spans")
        )
        spans = F.aggregate(turns, initial_state, accumulate_spans).spans
        return F.struct(
            F.array_join(texts, "").alias("formatted"), spans.alias("loss_spans")
        )

    return with_struct_fields(
        chats, compute_once(F.transform("turns", render_turn), build_outputs)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the exact original turns."""

    def parse_turn(segment: Column) -> Column:
        header = F.substring_index(segment, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        text = unescape_special_tokens(F.substr(segment, F.length(header) + 2))
        return F.struct(role.alias("role"), text.alias("text"))

    segments = F.split(formatted, re.escape(TURN_END))
    return F.transform(F.filter(segments, lambda segment: segment != ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape_special_tokens(
            F.substr(formatted, span.start + 1, span.length)
        ),
    )


def compute_round_trip_digests(parts: DataFrame) -> DataFrame:
    """Hash each conversation's turns and loss text, as parsed back from its formatted parts.

    SHA-256 digests of separate parts cannot be combined, so parts are regrouped by conversation.
    A single-part conversation flagged `is_whole` is hashed before that shuffle.
    """
    formatted = F.col("formatted")
    parsed = parts.select(
        "conv_id",
        "part",
        "is_whole",
        parse_turns(formatted).alias("turns"),
        F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length(formatted).alias("formatted_chars"),
    )

    def hash_parts(text: Column) -> Column:
        hash_or_text = (
            F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text).alias("piece")
        )
        joined = F.array_join(
            F.sort_array(F.collect_list(F.struct("part", hash_or_text))).piece, ""
        )
        return F.when(F.bool_or("is_whole"), joined).otherwise(F.sha2(joined, 256))

    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        hash_parts(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        hash_parts(F.col("loss")).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
