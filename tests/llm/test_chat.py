"""Test chat layout normalization and the chat template. All turns are synthetic."""

import hashlib
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import index_by_id, documents, preserves_extra_columns, table
from timegrid.llm.chat_format import ChatTemplate, format_chats
from timegrid.llm.chat_layouts import LAYOUTS, normalize_turns, collect_messages
from timegrid.llm.queries import chat_digests

EXPECTED_TURNS = [("user", "q"), ("assistant", "a")]
RECORDS = [
    ({"prompt": "q", "completion": "a"}, "prompt_completion", EXPECTED_TURNS),
    (
        {"meta": {"answer": 1}, "completion": "a", "prompt": "q", "messages": None},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    (
        {"system": "s", "prompt": "q", "response": "a"},
        "prompt_response",
        [("system", "s"), *EXPECTED_TURNS],
    ),
    (
        {"instruction": "q", "input": "", "output": "a"},
        "instruction_output",
        EXPECTED_TURNS,
    ),
    (
        {"question": "q", "context": "c", "answer": 42},
        "question_answer",
        [("user", "q\n\nc"), ("assistant", "42")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "bot", "value": "a"},
            ]
        },
        "speakers",
        EXPECTED_TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "a"}, {"image": 1}]}]},
        "parts",
        EXPECTED_TURNS[1:],
    ),
    (
        {"dialog": {"turns": [{"speaker": {"role": "human"}, "utterance": "q"}]}},
        "dialog",
        EXPECTED_TURNS[:1],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "q"}]},
                {"role": "assistant", "content": "a"},
                None,
            ]
        },
        "messages",
        [*EXPECTED_TURNS, ("", "")],
    ),
    ({"prompt": "q"}, None, None),
    ({"prompt": {"text": "q"}, "completion": "a"}, None, None),
    ({"messages[].role": "user"}, None, None),
    ([1, 2], None, None),
]


def test_detects_layout_from_schema_fingerprint(spark):
    records = [*(json.dumps(record) for record, _, _ in RECORDS), None, "", "{broken"]
    normalized_df = normalize_turns(
        documents(spark, records, record=records, turns=records)
    )
    rows = sorted(normalized_df.collect())
    assert [(row.layout, row.turns) for row in rows] == [
        case[1:] for case in RECORDS
    ] + [(None, None)] * 3
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[1].field_paths == [
        "completion",
        "meta.answer",
        "prompt",
    ] and preserves_extra_columns(rows)
    assert [row.problem for row in rows] == [None] * 9 + ["unknown_layout"] * 4 + [
        "unreadable"
    ] * 3


def test_struct_and_json_records_normalize_identically(spark):
    schema = """prompt string, completion string, question string, context string, answer bigint, `a.b` int,
        meta map<string, int>, conversations array<struct<`from`: string, value: string>>, dialog variant,
        contents array<struct<role: string, parts: array<struct<text: string, image: int>>>>"""
    records = [
        *(json.dumps(RECORDS[i][0]) for i in (0, 1, 4, 5, 6, 7, 9)),
        '{"a.b": 1}',
        None,
    ]
    struct_df = table(spark, doc_id=range(len(records)), record=records).withColumn(
        "record", F.from_json("record", schema)
    )
    actual = sorted(normalize_turns(struct_df).drop("record").collect())
    assert actual == sorted(
        normalize_turns(struct_df.withColumn("record", F.to_json("record")))
        .drop("record")
        .collect()
    )
    assert [row.turns for row in actual[:6]] == [
        RECORDS[i][2] for i in (0, 1, 4, 5, 6, 7)
    ]


def test_25_million_character_turn_round_trips_as_struct_but_is_too_large_as_json(
    spark,
):
    message_expr = "named_struct('role', 'assistant', 'content', repeat('long text ', int(2500000 + id)))"
    records_df = spark.range(1).selectExpr(
        "id AS conv_id", f"named_struct('messages', array({message_expr})) AS record"
    )
    [row] = chat_digests(records_df).collect()
    assert (row.n_turns, row.loss_sha256) == (
        1,
        hashlib.sha256(b"long text " * 2_500_000).hexdigest(),
    )
    json_result_df = normalize_turns(
        records_df.withColumn("record", F.to_json("record"))
    )
    assert json_result_df.select("problem").collect() == [("too_large",)]


def test_adversarial_turns_round_trip_exactly(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "<",
        "[",
        "/s>",
        "<\\/s>",
        "|",
        "\n",
        "😀",
        "$1",
        '"',
        "\x00",
        " ",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(num_turns)
        ]
        for num_turns in range(1, 90)
    ]
    chats.append([("assistant", "long </s>" * 100_000)])
    records = [
        json.dumps(
            {"messages": [{"role": role, "content": text} for role, text in chat]}
        )
        for chat in chats
    ]
    formatted_df = format_chats(documents(spark, records, record=records), template)
    assert not re.search(
        "Python|Arrow|Pandas",
        formatted_df._jdf.queryExecution().executedPlan().toString(),
    )
    text = F.col("formatted")
    loss_spans = F.col("loss_spans")
    rows_by_id = index_by_id(
        formatted_df.select(
            "doc_id",
            text,
            template.parse(text),
            template.masked_texts(text, loss_spans),
        )
    )
    for doc_id, chat in enumerate(chats):
        _, formatted_text, turns, loss_texts = rows_by_id[doc_id]
        assert turns == chat and loss_texts == [
            content for role, content in chat if role == "assistant"
        ]
        assert [formatted_text.count(control) for control in template.controls] == [
            len(chat)
        ] * 3 + [0] * 6


def test_collect_messages_handles_nulls_ties_and_duplicates(spark):
    turns_df = table(
        spark,
        conv_id=[1, 1, 1, 1, 1, None],
        turn=[None, 2, 0, 2, 2, 0],
        role=["user", "user", None, "assistant", "user", "user"],
        text=["last", "b", None, "z", "b", "alone"],
    )
    assert dict(collect_messages(turns_df).collect()) == {
        1: [
            ("", ""),
            ("assistant", "z"),
            ("user", "b"),
            ("user", "b"),
            ("user", "last"),
        ],
        None: [("user", "alone")],
    }


def test_empty_table(spark):
    assert format_chats(documents(spark, [], record=[])).collect() == []


def test_rejects_ambiguous_configuration(spark):
    with pytest.raises(ValueError, match="same set of fields"):
        normalize_turns(documents(spark, [], record=[]), [*LAYOUTS, LAYOUTS[0]])
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_end="<<end>>")
