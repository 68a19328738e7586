"""All conversations here are made up for the tests."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from wardbook.llm import chat

TEXTS = st.lists(
    st.sampled_from(
        [*chat.CONTROL_STRINGS, "\\", "<", ">", "[", "/s>", "SYS>>", "\n", "é"]
    )
).map("".join)
ROLES = st.sampled_from(list(chat.ROLE_DELIMITERS)) | TEXTS


def log(spark, events):
    schema = "conv_id bigint, position bigint, seq bigint, kind string, role string, text string"
    return spark.createDataFrame(events, schema).withColumns(
        {"part": F.lit("other"), "loss_spans": F.lit(1)}
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300)
@given(st.lists(st.tuples(ROLES, TEXTS)))
def test_message_text_cannot_inject_turns_or_shift_loss_mask(messages):
    text, spans = chat.render_messages(messages)
    assert list(chat.parse_messages(text)) == messages
    loss_texts = [text[start:stop] for start, stop in spans]
    assert list(map(chat.unescape, loss_texts)) == [
        content for role, content in messages if role == "assistant"
    ]
    assert not any(
        control in body for body in loss_texts for control in chat.CONTROL_STRINGS
    )


def test_merges_deltas_edits_and_regenerations_into_final_messages(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", "Wh"),
        (1, 1, 3, "delta", None, "at?"),
        (1, 0, 4, "edit", None, "Hello"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "ha"),
        (1, 1, 6, "delta", None, "ha"),
        (1, 1, 7, "delta", None, "ha"),
        (1, 1, 8, "typing", "user", "ignored"),
        (1, 2, 9, "message", "user", "withdrawn"),
        (1, 2, 10, "retract", None, None),
        (2, 0, 1, "delta", "assistant", "b"),
        (2, 0, 1, "delta", "assistant", "a"),
        (None, None, None, None, None, None),
    ]
    assert_rows_equal(
        chat.format_conversations(log(spark, events[::-1])),
        [
            (1, 0, "<s>[INST]Hello[/INST]haha</s>", [(21, 25)]),
            (2, 0, "<s>ab</s>", [(3, 5)]),
            (None, 0, "<s>[ROLE][/ROLE]</s>", []),
        ],
    )


def test_long_conversation_is_split_into_parts_and_round_trips(spark):
    turns = [
        ("assistant" if turn % 2 else "user", f"</s> {turn} 😀") for turn in range(300)
    ]
    turns[3] = ("assistant", turns[3][1] * 200_000)
    events = [
        (7, turn, turn, "message", *message) for turn, message in enumerate(turns)
    ]
    formatted_df = chat.format_conversations(log(spark, events), part_positions=32)
    parts = [row.text for row in formatted_df.collect()]
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    assert len(parts) == 10
    expected = (
        7,
        300,
        sha256(full_text),
        len(loss_text),
        sha256(loss_text),
        len("".join(parts)),
    )
    assert_rows_equal(chat.digest_conversations(formatted_df), [expected])


@pytest.mark.parametrize("part_positions", [1, 1_024, 1_000_000])
def test_reassembled_text_and_loss_mask_are_independent_of_part_size(
    spark, part_positions
):
    messages = {
        1_023: ("user", "Q?"),
        1_024: ("assistant", "A."),
        5_000: ("user", "<s>"),
        5_001: ("assistant", "B."),
    }
    events = [
        (conv_id, pos, 0, "message", *message)
        for conv_id in (1, None)
        for pos, message in messages.items()
    ]
    parts_df = chat.format_conversations(
        log(spark, [*events, (1, -2_000, 0, "retract", None, None)]), part_positions
    )
    reassembled = {1: ("", []), None: ("", [])}
    for part in parts_df.orderBy("part").collect():
        text, spans = reassembled[part.conv_id]
        reassembled[part.conv_id] = text + part.text, spans + [
            (len(text) + a, len(text) + b) for a, b in part.loss_spans
        ]
    assert list(reassembled.values()) == [chat.render_messages(messages.values())] * 2


def test_final_messages_with_tied_or_null_turns_are_ordered_deterministically(spark):
    ordered = [
        (1, None, "user", "z"),
        (1, 0, None, "y"),
        (1, 0, "user", ""),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows = [(*row[:3], row[3] or None) for row in reversed(ordered)]
    result_df = chat.with_positions(
        spark.createDataFrame(
            rows, "conv_id bigint, turn int, role string, text string"
        )
    )
    assert_rows_equal(
        result_df, [(*row, position) for position, row in enumerate(ordered)]
    )


def test_empty_log_returns_no_rows(spark):
    assert chat.digest_conversations(
        chat.format_conversations(log(spark, []))
    ).isEmpty()
