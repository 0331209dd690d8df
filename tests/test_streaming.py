"""Test that streaming results match batch results regardless of batching, ordering or restarts."""

from __future__ import annotations

import itertools
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keelwatch.config import DEFAULT_AS_OF as AS_OF
from keelwatch.deployment import STREAMS, Deployment
from keelwatch.plans.layers import build_silver
from keelwatch.sources import schemas
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.tables import Table
from keelwatch.sources.warehouse import Warehouse
from keelwatch.streaming import events
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    add_extract_file,
    assert_same_rows,
    list_data_files,
    make_dataframe,
    crash_on_write,
    write_extracts,
    capture_write_plans,
)

# Maps each streaming job to its source, target table and reference SQL query name.
JOBS = {
    "messages": (schemas.EVENT_FEED, schemas.EVENT_LANDING, "landed_messages"),
    "events": (schemas.EVENTS, schemas.UNIQUE_EVENTS, "unique_events"),
    "usage": (schemas.EVENTS, schemas.LIVE_USAGE_DAILY, "usage_daily"),
    "logins": (schemas.EVENTS, schemas.LAST_LOGINS, "last_logins"),
    "sessions": (schemas.EVENTS, schemas.SESSIONS, "user_sessions"),
    "scores": (schemas.EVENTS, schemas.LIVE_HEALTH, "live_health"),
    "alerts": (
        schemas.TICKETS,
        schemas.CRITICAL_TICKET_ALERTS,
        "critical_ticket_alerts",
    ),
    "payments": (
        schemas.SUBSCRIPTION_CHANGES,
        schemas.PAYMENT_WATCHLIST,
        "payment_watchlist",
    ),
}


@pytest.fixture
def deployment(spark, warehouse, tmp_path):
    return Deployment(Extracts(spark, str(tmp_path / "extracts")), warehouse, AS_OF)


def deliver_and_run(deployment: Deployment, job: str, rows) -> None:
    """Add a file to the job's source and run the job until all available input is processed."""
    add_extract_file(Path(deployment.extracts.folder), JOBS[job][0], rows)
    STREAMS[job](deployment).awaitTermination()


def make_user_events(*timestamps: str) -> list[dict]:
    user_key = {"account_id": "a", "user_id": "u"}
    return [user_key | {"event_id": ts, "event_time": ts} for ts in timestamps]


@pytest.mark.parametrize("job", ["usage", "logins", "scores", "alerts"])
def test_restart_with_later_as_of_date_advances_window(spark, deployment, job):
    write_extracts(Path(deployment.extracts.folder), generate_edge_case_tables())
    restarted = replace(deployment, as_of=AS_OF + timedelta(days=24))
    fresh = replace(restarted, warehouse=Warehouse.scratch(spark))
    for run in (deployment, restarted, fresh):
        if job == "scores":
            build_silver(run.extracts.raw_tables(), run.warehouse, run.as_of)
        STREAMS[job](run).awaitTermination()
    assert_same_rows(*(run.warehouse.read(JOBS[job][1]) for run in (restarted, fresh)))


def test_every_message_is_either_landed_or_quarantined(deployment):
    messages = generate_edge_case_tables()[schemas.EVENT_FEED]
    with crash_on_write(2), pytest.raises(StreamingQueryException):
        deliver_and_run(deployment, "messages", messages[:100])
    deliver_and_run(deployment, "messages", messages[100:])
    landed, quarantined = (
        deployment.warehouse.read(spec).collect()
        for spec in (schemas.EVENT_LANDING, schemas.LANDING_QUARANTINE)
    )
    assert sorted(row.message_id for row in landed + quarantined) == list(
        range(len(messages))
    )
    assert all(
        row.payload == messages[row.message_id]["payload"] for row in quarantined
    )
    assert {row.verdict for row in quarantined} == {"malformed", "invalid"}


def test_late_event_merges_sessions_across_midnight(deployment):
    deliver_and_run(
        deployment,
        "sessions",
        make_user_events("2025-05-01T23:20:00", "2025-05-02T00:20:00"),
    )
    assert deployment.warehouse.read(schemas.SESSIONS).count() == 2
    deliver_and_run(
        deployment,
        "sessions",
        make_user_events("2025-05-01T23:50:00", "2025-05-01T23:20:00"),
    )
    (session,) = deployment.warehouse.read(schemas.SESSIONS).collect()
    assert session[2:5] == (
        datetime(2025, 5, 1, 23, 20),
        datetime(2025, 5, 2, 0, 20),
        3,
    )


def test_new_event_extends_multi_day_session(deployment):
    slots = itertools.product((1, 2, 3), range(24), (0, 30))
    timestamps = [
        f"2025-05-{day:02}T{hour:02}:{minute:02}:00" for day, hour, minute in slots
    ]
    deliver_and_run(deployment, "sessions", make_user_events(*timestamps))
    deliver_and_run(deployment, "sessions", make_user_events("2025-05-04T00:00:00"))
    (session,) = deployment.warehouse.read(schemas.SESSIONS).collect()
    assert session[2:5] == (datetime(2025, 5, 1), datetime(2025, 5, 4), 145)


@pytest.mark.parametrize("job", ["events", "usage", "sessions"])
def test_micro_batch_does_not_rewrite_unaffected_partitions(deployment, job):
    deliver_and_run(
        deployment,
        job,
        make_user_events(*(f"2025-05-{day}T12:00:00" for day in (10, 15, 20))),
    )
    files_before = list_data_files(deployment.warehouse.location)
    deliver_and_run(
        deployment, job, make_user_events("2025-05-10T12:10:00", "2036-01-01T00:00:00")
    )
    rewritten_partitions = {
        file.parent.name
        for file in files_before - list_data_files(deployment.warehouse.location)
    }
    assert not any(name.endswith(("05-15", "05-20")) for name in rewritten_partitions)


def test_event_write_uses_single_shuffle(spark, deployment):
    with capture_write_plans(spark) as plans:
        deliver_and_run(
            deployment,
            "events",
            make_user_events("2025-05-10T12:00:00", "2025-05-11T12:00:00", "") * 2,
        )
    (plan,) = plans
    assert plan.count("Exchange") == 1
    assert deployment.warehouse.read(schemas.UNIQUE_EVENTS).count() == 3


def test_large_partition_is_written_by_multiple_tasks_without_duplicates(deployment):
    day_events = make_user_events(
        *(f"2025-05-10T12:{minute:02}:00" for minute in range(60))
    )
    with mock.patch.object(events, "_MAX_TASK_EVENTS", 40):
        deliver_and_run(deployment, "events", day_events[:40] * 3)
        assert len(list_data_files(deployment.warehouse.location)) > 2
        deliver_and_run(
            deployment, "events", day_events + [day_events[0], day_events[-1]] * 100
        )
    stored_rows = deployment.warehouse.read(schemas.UNIQUE_EVENTS).collect()
    assert sorted(row.event_id for row in stored_rows) == [
        event["event_id"] for event in day_events
    ]


def test_hot_keys_are_deduplicated_before_sort(spark):
    rows = make_user_events(*map(str, range(50))) + make_user_events("flood") * 50
    deduplicated_df = events._deduplicate_hot_keys(
        make_dataframe(spark, schemas.EVENTS, *rows), 0.25
    )
    assert_same_rows(deduplicated_df, make_dataframe(spark, schemas.EVENTS, *rows[:51]))


def make_source_row(entity_id: int, day: str, suffix: str) -> dict:
    """Build a row usable with any source schema; each table selects only its own columns."""
    ids = dict.fromkeys(("account_id", "user_id", "subscription_id"), str(entity_id))
    return ids | {
        "event_id": f"{entity_id}-{suffix}",
        "ticket_id": f"{entity_id}-{suffix}",
        "change_id": ord(suffix),
        "event_time": f"{day}T23:45:00",
        "created_at": day,
        "changed_at": datetime.fromisoformat(day),
        "event_type": "login",
        "severity": "P1",
        "change_type": "update",
        "payment_status": "Failed",
    }


@pytest.mark.parametrize("job", [job for job in STREAMS if job != "messages"])
def test_micro_batch_io_scales_with_batch_size_not_table_size(deployment, job):
    seed_rows = [
        make_source_row(n, f"2025-05-{n % 25 + 3:02}", suffix)
        for n in range(500)
        for suffix in "abc"
    ]
    static_tables = dict.fromkeys(
        (schemas.ACCOUNTS, schemas.USERS, schemas.SUBSCRIPTIONS), seed_rows[::3]
    )
    extracts_dir = Path(
        write_extracts(
            Path(deployment.extracts.folder), static_tables | {JOBS[job][0]: seed_rows}
        )
    )
    if job == "scores":
        build_silver(deployment.extracts.raw_tables(), deployment.warehouse, AS_OF)
    STREAMS[job](deployment).awaitTermination()
    files_before = list_data_files(deployment.warehouse.location)

    query = STREAMS[job](deployment, "1 second")
    try:
        with mock.patch.object(
            Table, "read", autospec=True, side_effect=Table.read
        ) as read_spy:
            add_extract_file(
                extracts_dir, JOBS[job][0], [make_source_row(7, "2025-05-11", "d")]
            )
            query.processAllAvailable()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    finally:
        query.stop()
    files_after = list_data_files(deployment.warehouse.location)
    assert files_before <= files_after
    assert (
        0
        < sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 3
    )
    scanned_partitions = {
        value for (_, partitions), _ in read_spy.call_args_list for value in partitions
    }
    if job == "sessions":
        # The user's sessions end near midnight, so the adjacent date partitions are also read.
        assert scanned_partitions == {"2025-05-10", "2025-05-11", "2025-05-12"}
    else:
        assert len(scanned_partitions) == 1


def test_running_stream_raises_alert_on_third_critical_ticket(deployment):
    def ingest_and_get_alerts(*tickets: tuple[str, str]) -> list:
        common_fields = {"account_id": "a", "severity": "P1"}
        rows = [
            common_fields | {"ticket_id": ticket_id, "created_at": day}
            for ticket_id, day in tickets
        ]
        add_extract_file(Path(deployment.extracts.folder), schemas.TICKETS, rows)
        query.processAllAvailable()
        alerts_df = deployment.warehouse.read(schemas.CRITICAL_TICKET_ALERTS)
        return [tuple(map(str, row)) for row in alerts_df.collect()]

    add_extract_file(Path(deployment.extracts.folder), schemas.TICKETS, [])
    query = deployment.stream_alerts(every="1 second")
    try:
        assert (
            ingest_and_get_alerts(
                ("t1", "2025-05-20"), ("t2", "2025-05-21"), ("t2", "2025-05-22")
            )
            == []
        )
        assert ingest_and_get_alerts(("t3", "2025-05-25")) == [
            ("a", "3", "2025-05-25", "2025-05-25")
        ]
        assert ingest_and_get_alerts(("t4", "2025-05-03")) == [
            ("a", "4", "2025-05-21", "2025-05-25")
        ]
    finally:
        query.stop()
