"""Parsing, validation, deduplication and schema drift detection for collector messages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.dates import time_bucket, try_parse_timestamp
from keelwatch.functions.json_values import (
    json_integer,
    json_type,
    get_parsed_object,
    parse_entries,
    parse_fields,
    tag_field_name,
    untag_string,
)
from keelwatch.functions.sql import case_when, sql_list, aliased_exprs
from keelwatch.operators.joins import filter_by_keys, full_outer_join_all
from keelwatch.operators.ranking import first_per_key
from keelwatch.sources.schemas import EVENTS

EVENT_FIELDS = tuple(EVENTS.columns)
_NUMERIC_FIELDS = tuple(
    name for name, data_type in EVENTS.columns.items() if data_type == "bigint"
)


def _with_json_object(feed: DataFrame, parse_expr: str) -> DataFrame:
    # explode() acts as an optimizer barrier, so downstream filters do not each re-parse the JSON.
    parsed = feed.selectExpr("*", f"explode(array({parse_expr})) AS parsed")
    return parsed.selectExpr(*feed.columns, f"{get_parsed_object('parsed')} AS object")


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each message's payload into event fields, or set `problem` if it fails validation.

    A payload is `malformed` if it is not a single JSON object, and `invalid` if it lacks an event
    id or a valid timestamp, or has a field of the wrong type. Only rejected messages keep their
    `payload`.
    """
    field_exprs = {}
    checks = ["event_id != ''", f"{try_parse_timestamp('event_time')} IS NOT NULL"]
    for name in EVENT_FIELDS:
        tagged_value = f"object.`{tag_field_name(name)}`"
        field_exprs[name] = (
            json_integer(tagged_value)
            if name in _NUMERIC_FIELDS
            else untag_string(tagged_value)
        )
        checks.append(f"({tagged_value} IS NULL OR {name} IS NOT NULL)")
    rules = [("object IS NULL", "malformed"), (" AND ".join(checks), None)]
    return (
        _with_json_object(feed, parse_fields("payload", EVENT_FIELDS))
        .select("*", *aliased_exprs(**field_exprs))
        .selectExpr("*", f"{case_when(rules, 'invalid')} AS problem")
        .selectExpr(
            "message_id",
            "received_at",
            "problem",
            "if(problem IS NULL, NULL, payload) AS payload",
            *(f"if(problem IS NULL, {name}, NULL) AS {name}" for name in EVENT_FIELDS),
        )
    )


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with their `payload` and `verdict`."""
    return parsed.filter("problem IS NOT NULL").selectExpr(
        "message_id", "received_at", "payload", "problem AS verdict"
    )


def classify_messages(parsed: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Add a `verdict` column: the message's `problem` if any, otherwise `accepted` or `duplicate`.

    For each event not in `existing_events`, the valid message with the lowest id is accepted.
    Accepted messages are joined back on message id, so a heavily duplicated event does not become
    a hot key. `parsed` is read several times; materialize it first.
    """
    valid = parsed.filter("problem IS NULL")
    existing_ids = filter_by_keys(
        existing_events.select("event_id"), valid.select("event_id")
    ).distinct()
    accepted = (
        valid.groupBy("event_id")
        .agg(F.min("message_id").alias("message_id"))
        .join(existing_ids, "event_id", "left_anti")
        .selectExpr("message_id", "'accepted' AS verdict")
    )
    verdict = F.coalesce("problem", "verdict", F.lit("duplicate"))
    return parsed.join(accepted, "message_id", "left").withColumn("verdict", verdict)


def accepted_events(classified: DataFrame) -> DataFrame:
    """Return the events from accepted messages, in the event table schema."""
    return classified.filter("verdict = 'accepted'").select(*EVENT_FIELDS)


def new_events(
    parsed: DataFrame, existing_events: DataFrame, first_night: date = date.max
) -> DataFrame:
    """Return one valid message per event not in `existing_events`, with its `received_date`.

    The feed is loaded in nightly batches starting on `first_night`, or in a single batch by
    default. Deduplication keeps the message from the earliest batch, breaking ties by lowest
    message id. `parsed` is read twice.
    """
    valid = parsed.filter("problem IS NULL").selectExpr(
        "*", "date(received_at) AS received_date"
    )
    existing_ids = filter_by_keys(
        existing_events.select("event_id"), valid.select("event_id")
    ).distinct()
    sort_order = [F.greatest("received_date", F.lit(first_night)), F.col("message_id")]
    accepted = first_per_key(valid, ["event_id"], sort_order).join(
        existing_ids, "event_id", "left_anti"
    )
    return accepted.select(*EVENT_FIELDS, "received_at", "received_date")


def feed_lateness(received_events: DataFrame, scoring_hour: int = 6) -> DataFrame:
    """Compute arrival delays and late-event counts per received date from `new_events` output.

    An event is late if it missed its scoring run, arriving at or after `scoring_hour` on the day
    after it occurred. Percentiles come from a mergeable sketch with at most 0.01% rank error; all
    other metrics are exact.
    """
    event_time = try_parse_timestamp("event_time")
    deadline = f"CAST(date({event_time}) AS TIMESTAMP_NTZ) + INTERVAL {24 + scoring_hour} HOURS"
    delays = received_events.selectExpr(
        "received_date",
        "account_id",
        f"{time_bucket('received_at', 1)} - {time_bucket(event_time, 1)} AS delay",
        f"received_at >= {deadline} AS late",
    )
    delay_aggs = aliased_exprs(
        events="count(*)",
        ahead_events="count_if(delay < 0)",
        late_events="count_if(late)",
        percentiles="approx_percentile(delay, array(0.5, 0.9, 0.99), 10000)",
        max_delay_seconds="max(delay)",
    )
    # Aggregated separately: combined with a distinct count, the percentile needs a sketch per account.
    late_account_aggs = aliased_exprs(late_accounts="count(DISTINCT account_id)")
    daily_metrics = [
        delays.groupBy("received_date").agg(*delay_aggs),
        delays.filter("late").groupBy("received_date").agg(*late_account_aggs),
    ]
    return full_outer_join_all(daily_metrics, ["received_date"]).selectExpr(
        "received_date",
        "events",
        "ahead_events",
        "late_events",
        "zeroifnull(late_accounts) AS late_accounts",
        *(
            f"percentiles[{index}] AS p{pct}_delay_seconds"
            for index, pct in enumerate((50, 90, 99))
        ),
        "max_delay_seconds",
    )


def schema_drift_report(feed: DataFrame) -> DataFrame:
    """Report the top-level fields that were `added`, `missing` or `retyped`, per received date."""
    expected_names = sql_list(map(tag_field_name, EVENT_FIELDS))
    numeric_names = sql_list(map(tag_field_name, _NUMERIC_FIELDS))
    # Missing fields are appended after the payload's own, so their index is past the end of `values`.
    missing_names = f"array_except(array({expected_names}), map_keys(object))"
    field_type = f"if(place < size(values), {json_type('values[place]')}, 'absent')"
    fields = (
        _with_json_object(feed, parse_entries("payload"))
        .selectExpr(
            "message_id",
            "date(received_at) AS received_date",
            f"concat(map_keys(object), {missing_names}) AS names",
            "map_values(object) AS values",
        )
        .selectExpr("*", "posexplode_outer(names) AS (place, name)")
        .selectExpr("*", f"{field_type} AS type")
    )
    drift_expr = case_when(
        [
            ("type = 'absent'", "missing"),
            (f"name NOT IN ({expected_names})", "added"),
            (
                f"type NOT IN ('null', if(name IN ({numeric_names}), 'number', 'string'))",
                "retyped",
            ),
        ]
    )
    has_later_duplicate = "array_contains(slice(names, place + 2, size(names)), name)"
    return (
        fields.selectExpr("*", f"{drift_expr} AS drift")
        .filter(
            f"name IS NOT NULL AND if(drift IS NULL, false, NOT {has_later_duplicate})"
        )
        .groupBy(
            "received_date",
            *aliased_exprs(field_name=untag_string("name"), json_type="type"),
            "drift",
        )
        .agg(*aliased_exprs(messages="count(*)", first_message_id="min(message_id)"))
    )
