"""Tests that chat event logs reduce to final messages that round-trip through the template.

All chat turns are synthetic test data, including those that imitate control tokens.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelwatch.llm import chat_template
from keelwatch.llm.chat import audit_conversations, format_conversations
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import simulate_cluster, physical_plan

TEXT_FRAGMENTS = [
    "<",
    "|",
    "\\",
    ">",
    "\n",
    "%0A",
    "😀",
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def log(spark, events):
    ddl = "conv_id long, turn long, seq long, kind string, role string, text string"
    return with_conflicting_columns(table(spark, ddl, events)).repartition(3)


def parse_conversations(formatted_df) -> dict:
    rows = formatted_df.orderBy("conv_id", "stretch", "part").collect()
    return {
        conv_id: list(chat_template.parse("".join(row.text for row in conv_rows)))
        for conv_id, conv_rows in groupby(rows, lambda row: row.conv_id)
    }


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS | st.just("assistant"), TEXTS)))
def test_role_and_content_cannot_inject_turns_or_shift_loss_mask(messages):
    text, spans = chat_template.render(messages, ["assistant"], loss_on_end=False)
    assert list(chat_template.parse(text)) == messages
    assert text.count("<|") == 2 * len(messages)
    loss_texts = [chat_template.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in messages if role == "assistant"]


def test_loss_span_can_include_end_marker():
    text, [(start, end)] = chat_template.render(
        [("user", "a"), ("bot", "b")], ["bot"], True
    )
    assert text == "<|im_start|>user\na<|im_end|>\n<|im_start|>bot\nb<|im_end|>\n"
    assert text[start:end] == "b<|im_end|>"


def test_applies_deltas_edits_regenerations_and_deletes_in_order(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "delta", "assistant", "A wrong"),
        (1, 1, 3, "delta", None, " answer"),
        (1, 0, 4, "edit", None, "Hello"),
        (1, 1, 5, "regenerate", None, None),
        *[(1, 1, 6, "delta", None, "ha")] * 2,
        (1, 1, 7, "delta", None, "ha"),
        (1, 1, 10, "delta", None, "!"),
        (1, 2, 11, "message", "user", "taken back"),
        (1, 2, 12, "delete", None, None),
        (1, 2, 13, "delta", None, "too late"),
        (1, 3, 14, "rating", "user", "five stars"),
        (2, 0, 1, "delete", "user", None),
    ]
    actual = parse_conversations(format_conversations(log(spark, events)))
    assert actual == {1: [("user", "Hello"), ("assistant", "haha!")]}


def test_edge_case_events(spark):
    long_text = random_text(1, 100_000)
    events = [
        (None, None, None, None, None, None),
        (1, 5, 1, "message", "user", "b"),
        (1, 5, 1, "message", "user", "a"),
        (1, None, 1, "message", "system", "first"),
        (1, -70, None, "message", "assistant", long_text),
    ]
    assert parse_conversations(format_conversations(log(spark, events))) == {
        None: [("", "")],
        1: [("system", "first"), ("assistant", long_text), ("user", "b")],
    }


def test_long_conversation_is_rendered_across_partitions_and_audited_as_one_row(spark):
    turns = [(("user", "assistant")[turn % 2], f"<|{turn}é") for turn in range(2000)]
    events = [(7, turn, 0, None, *message) for turn, message in enumerate(turns)]
    with simulate_cluster(spark):
        formatted_df = format_conversations(log(spark, events))
        assert physical_plan(formatted_df).count("Exchange hashpartitioning") == 1
        assert formatted_df.select(F.spark_partition_id()).distinct().count() > 4
        (audit,) = audit_conversations(formatted_df).collect()
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    length = len(chat_template.render(turns, [], False)[0])
    assert audit == (7, 2000, digests[0], len(loss_text), digests[1], length)


def test_empty_input(spark):
    assert audit_conversations(format_conversations(log(spark, []))).collect() == []
