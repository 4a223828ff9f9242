"""Tests for chat layouts and templates. All records and turns defined here are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_udf_or_shuffle,
    records,
    load_sample_table,
    with_conflicting_columns,
)
from wickline.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    SingleTurn,
    layout_report,
    with_turns,
)
from wickline.llm.chat_template import (
    TURN_END,
    TURN_START,
    collect_turns,
    extract_loss_texts,
    parse_turns,
    compute_round_trip_digests,
    with_chat_template,
)
from wickline.llm.queries import format_training_chats

CHATS_SCHEMA = "doc_id int, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "q"), ("assistant", "a")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]

CASES = [
    ({"messages": MESSAGES}, "messages", EXCHANGE),
    ({"id": 7, "meta": {"prompt": "x"}, "messages": MESSAGES}, "messages", EXCHANGE),
    (
        {"prompt": "q", "system": "s", "messages": MESSAGES},
        "messages",
        [("system", "s"), *EXCHANGE],
    ),
    (
        {"messages": [{"role": "tool", "content": [{"text": "1"}, {"text": "2"}]}, {}]},
        "messages",
        [("tool", "1\n2"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "Human", "value": "q"},
                {"value": "a", "from": "gpt"},
            ]
        },
        "conversations",
        EXCHANGE,
    ),
    (
        {"dialogue": {"turns": [{"speaker": "human", "utterance": 5}]}},
        "dialogue",
        [("user", "5")],
    ),
    (
        {"messages": [{"role": "user", "content": '[{"text": "a\\": 🙂"}]'}]},
        "messages",
        [("user", '[{"text": "a\\": 🙂"}]')],
    ),
    ({"instruction": "q", "input": "", "output": "a"}, "instruction_output", EXCHANGE),
    (
        {"instruction": "q", "context": "c", "response": "a"},
        "instruction_response",
        [("user", "q\n\nc"), ("assistant", "a")],
    ),
    (
        {"prompt": '{"messages": []}', "completion": None, "system": None},
        "prompt_completion",
        [("user", '{"messages": []}'), ("assistant", "")],
    ),
    ({"response": "a", "prompt": "q"}, "prompt_response", EXCHANGE),
    ({"question": "q", "answer": "a"}, "question_answer", EXCHANGE),
    ({"question": "x", "messages": MESSAGES}, "messages", EXCHANGE),
    (
        {"instruction": "q", "output": "a", "prompt": "x"},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                MESSAGES[0] | {"tool_calls": []},
                {"role": "gpt", "tool_calls": [{"f": 1}]},
            ]
        },
        "messages",
        [("user", "q"), ("assistant", '<tool_calls>[{"f":1}]</tool_calls>')],
    ),
    ({"messages": [{"from": "human", "value": "q"}]}, None, None),
    ({"prompt": "q"}, None, None),
    ([1, 2], None, None),
]


def convert_records(spark, texts, *options):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, record string")
    return with_turns(
        with_conflicting_columns(df, "turns", "layout"), "record", *options
    )


def to_role_text_pairs(turns: list[dict] | None) -> list[tuple] | None:
    return None if turns is None else [(turn["role"], turn["text"]) for turn in turns]


def test_detects_layout_from_json_paths(spark):
    result_df = convert_records(
        spark, [json.dumps(record) for record, _, _ in CASES] + [None, "{cut"]
    )
    actual = records(result_df)
    expected = [case[1:] for case in CASES] + [(None, None)] * 2
    assert [
        (row["layout"], to_role_text_pairs(row["turns"])) for row in actual
    ] == expected
    assert (
        actual[0]["fingerprint"] == actual[1]["fingerprint"] != actual[2]["fingerprint"]
    )
    assert layout_report(result_df).where("layout IS NULL").agg(
        F.sum("records")
    ).first() == (5,)
    assert_no_udf_or_shuffle(with_chat_template(result_df))
    assert with_chat_template(result_df.limit(0)).isEmpty()


def test_text_exceeding_default_json_limit_is_not_truncated(spark):
    text = F.repeat(F.concat(F.lit('ab" '), "id"), 4_500_000).alias("value")
    conversations = F.array(F.struct(F.lit("gpt").alias("from"), text)).alias(
        "conversations"
    )
    df = spark.range(0, 1, numPartitions=1).select(
        F.struct(conversations).alias("record")
    )
    assert with_chat_template(with_turns(df)).select("loss_spans").first() == (
        [(22, 22_500_000)],
    )


def test_detects_layouts_in_unioned_tables_from_non_null_columns(spark):
    schema = "prompt string, completion string, question string, answer string"
    df = spark.createDataFrame([("q", "a", None, None), (None, None, "q", "a")], schema)
    result_df = with_turns(df.select(F.struct("*").alias("record"))).select(
        "layout", "turns"
    )
    assert result_df.collect() == [
        ("prompt_completion", EXCHANGE),
        ("question_answer", EXCHANGE),
    ]


def test_accepts_custom_layout_and_rejects_conflicting_layouts(spark):
    ticket = Layout(
        "ticket", (SingleTurn("user", "ticket.body"), SingleTurn("assistant", "reply"))
    )
    record = json.dumps({"ticket": {"body": "q"}, "reply": "a"})
    assert (
        convert_records(spark, [record], (*LAYOUTS, ticket)).first().turns == EXCHANGE
    )
    with pytest.raises(ValueError, match="both claim"):
        convert_records(spark, [record], (ticket, Layout("again", ticket.sources)))


def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(spark):
    rng = random.Random(8)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        "\\",
        ">",
        "im_end",
        "assistant\n",
        "$1",
        "%",
        "🙂 +",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(i % 5)
        ]
        for i in range(500)
    ]
    chats.append(
        [(role, text) for text in EDGE_CASE_TEXTS for role in (None, "assistant")]
    )
    df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(chats)), CHATS_SCHEMA), "formatted"
    )
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_cols = {
        "turns": parse_turns(formatted),
        "learned": extract_loss_texts(formatted, spans),
    }
    for chat, row in zip(
        chats, records(with_chat_template(df).withColumns(parsed_cols)), strict=True
    ):
        assert to_role_text_pairs(row["turns"]) == [
            (role or "", text or "") for role, text in chat
        ]
        assert row["learned"] == [
            text or "" for role, text in chat if role == "assistant"
        ]
        assert row["formatted"].count("<|") == 2 * len(chat)


def test_sample_conversations_match_reference_formatting(spark, supplied_dir):
    expected = defaultdict(str)
    actual = defaultdict(str)
    for row in sorted(load_sample_table("conversations"), key=lambda row: row["turn"]):
        expected[
            row["conv_id"]
        ] += f"{TURN_START}{row['role']}\n{row['text'] or ''}{TURN_END}"
    for part in format_training_chats(spark, supplied_dir).orderBy("part").collect():
        actual[part.conv_id] += part.formatted
    assert actual == expected


def test_template_produces_formatted_text_and_loss_spans(spark):
    df = spark.createDataFrame(
        [(0, [("user", "a\\b"), ("assistant", "<|é")]), (1, None)], CHATS_SCHEMA
    )
    text = "<|im_start|>user\na\\b<|im_end|>\n<|im_start|>assistant\n<\\|é<|im_end|>\n"
    assert [row[2:] for row in with_chat_template(df).collect()] == [
        (text, [(53, 4)]),
        (None, None),
    ]
    assert with_chat_template(df, learn_turn_end=True).first().loss_spans == [
        (53, len(text) - 53)
    ]


def test_collect_turns_splits_long_conversations_into_parts(spark):
    rows = [
        (1, None, "c", "last"),
        (1, 2, None, None),
        (1, 0, "b", "x"),
        (1, 0, "a", "y"),
    ]
    schema = "conv_id int, turn int, role string, text string"
    turns_df = spark.createDataFrame(rows + rows[3:], schema)
    actual = (
        collect_turns(with_conflicting_columns(turns_df, "part", "turns"), 2)
        .orderBy("part")
        .collect()
    )
    assert [to_role_text_pairs(row["turns"]) for row in actual] == [
        [("a", "y"), ("a", "y")],
        [("b", "x")],
        [("", "")],
        [("c", "last")],
    ]
    assert collect_turns(turns_df.limit(0)).isEmpty()


def test_part_size_is_bounded_when_turn_numbers_are_null(spark):
    texts = sorted(f"<|{i % 3000}" for i in range(8000))
    rows = [(1, None, "assistant", text) for text in reversed(texts)]
    turns_df = spark.createDataFrame(
        rows, "conv_id int, turn int, role string, text string"
    )
    parts_df = with_chat_template(collect_turns(turns_df)).withColumn(
        "is_whole", F.lit(False)
    )
    assert parts_df.selectExpr("max(size(turns))").first() == (64,)
    lines = "".join(f"assistant\n{text}\n" for text in texts)
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (lines, "".join(texts))
    )
    assert compute_round_trip_digests(parts_df).first()[:5] == (
        1,
        8000,
        turns_digest,
        len("".join(texts)),
        loss_digest,
    )
