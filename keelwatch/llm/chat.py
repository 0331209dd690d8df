"""Build training text by replaying event-sourced chat logs.

A log has one row per event: conv_id, turn, seq, kind, role and text, and optionally message_id,
which orders multiple messages within a turn. A message's events are applied in `seq` order:

- `message`, `edit` and `regenerate` overwrite its content with their text;
- `delta` appends a streamed chunk, unless the message is deleted;
- `delete` removes it until a later event overwrites it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keelwatch.llm import chat_template
from keelwatch.llm.arrays import iter_dict_rows, rows_to_batches
from keelwatch.llm.frames import limit_arrow_batches

MESSAGE = "message"
EDIT = "edit"
REGENERATE = "regenerate"
DELTA = "delta"
DELETE = "delete"

_SEGMENT_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("stretch", pa.int64()),
        ("part", pa.int64()),
        ("text", pa.string()),
        (
            "loss_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
    ]
)
_AUDIT_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def format_conversations(
    events_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_end: bool = False,
    segment_turns: int = 64,
) -> DataFrame:
    """Replay an event log into final messages and render them as ChatML, in one shuffle.

    Returns conv_id, stretch, part, text and loss_spans. The spans are half-open code point ranges
    of `text` covering the content of `loss_roles`, plus the end marker if `loss_on_end` is set.
    Long conversations are distributed across tasks in buckets (`stretch`) of `segment_turns`
    turns, and each row holds at most that many messages. Concatenating the texts in order of
    stretch (nulls first) and part gives the full conversation.

    Null text is treated as empty. A message takes its last non-null role, or an empty role if it
    has none. Rows with a null conv_id form one conversation; a null turn, message_id or seq sorts
    first. A null kind defaults to `message`, and events of an unknown kind are skipped. Identical
    events are deduplicated; other ties on `seq` are broken by kind, role and text. Extra columns
    are ignored, and a conversation with no final messages produces no rows.
    """

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            render_segments(iter_dict_rows(batches)), _SEGMENT_SCHEMA, 64
        )

    def render_segments(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, turn_bucket), events in groupby(
            rows, itemgetter("conv_id", "stretch")
        ):
            indexed_messages = enumerate(_resolve_final_messages(events))
            for part, chunk in groupby(
                indexed_messages, lambda pair: pair[0] // segment_turns
            ):
                messages = (message for _, message in chunk)
                text, spans = chat_template.render(messages, loss_roles, loss_on_end)
                segment_key = {"conv_id": conv_id, "stretch": turn_bucket, "part": part}
                yield segment_key | {"text": text, "loss_spans": spans}

    def sanitize_utf8(col_name: str, default: str | None = None) -> Column:
        return F.coalesce(F.make_valid_utf8(col_name), F.lit(default)).alias(col_name)

    limit_arrow_batches(events_df.sparkSession)
    normalized_df = events_df.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / segment_turns).cast("long").alias("stretch"),
        "turn",
        (
            "message_id"
            if "message_id" in events_df.columns
            else F.lit(0).alias("message_id")
        ),
        "seq",
        sanitize_utf8("kind", MESSAGE),
        sanitize_utf8("role"),
        sanitize_utf8("text", ""),
    )
    return (
        normalized_df.where(
            F.col("kind").isin(MESSAGE, EDIT, REGENERATE, DELTA, DELETE)
        )
        .repartition("conv_id", "stretch")
        .sortWithinPartitions(*normalized_df.columns)
        .mapInArrow(render_partition, from_arrow_schema(_SEGMENT_SCHEMA))
    )


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` into per-conversation counts and checksums.

    Returns conv_id, n_turns, turns_sha256 (of role and content, each followed by a newline),
    loss_chars and loss_sha256 (of the unescaped text in the loss spans) and formatted_chars.
    SHA-256 must be computed sequentially, so a single task streams each conversation a few
    segments at a time.
    """

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_dict_rows(batches, 16), itemgetter("conv_id"))
        return rows_to_batches(
            (_audit_conversation(*conversation) for conversation in conversations),
            _AUDIT_SCHEMA,
            4096,
        )

    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "stretch", "part")
        .mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))
    )


def _resolve_final_messages(sorted_events: Iterable[dict]) -> Iterator[tuple[str, str]]:
    """Replay sorted events and yield the final (role, content) of each non-deleted message."""
    for _, message_events in groupby(sorted_events, itemgetter("turn", "message_id")):
        role, chunks = "", []
        for event, _ in groupby(message_events):
            role = role if event["role"] is None else event["role"]
            if event["kind"] == DELETE:
                chunks = None
            elif event["kind"] != DELTA:
                chunks = [event["text"]]
            elif chunks is not None:
                chunks.append(event["text"])
        if chunks is not None:
            yield role, "".join(chunks)


def _audit_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segment in segments:
        text = segment["text"]
        totals["formatted_chars"] += len(text)
        for role, content in chat_template.parse(text):
            totals["n_turns"] += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in segment["loss_spans"]:
            loss_text = chat_template.unescape(text[span["start"] : span["end"]])
            totals["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
