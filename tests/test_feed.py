"""Tests that compare message parsing with Python's JSON parser. All payloads are synthetic."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict
from datetime import datetime

import pytest

from keelwatch.operators import feed
from keelwatch.sources.schemas import EVENT_FEED, EVENTS
from tests.support import make_dataframe

REQUIRED_FIELDS = '"event_id":"e1","event_time":"2025-06-02T10:00:00"'
VALID_PAYLOAD = "{" + REQUIRED_FIELDS + "}"


def unicode_escape(character: str) -> str:
    return f"\\u{ord(character):04x}"


EXTRA_FIELDS = [
    *(
        f'"session_minutes":{n}'
        for n in (2**63 - 1, 2**63, -(2**63), "-0", "5.0", "1e2", "1e999")
    ),
    *(
        f'"session_minutes":{n}'
        for n in ('"5"', '" 5"', "true", "null", "[5]", "05", "+5", "NaN")
    ),
    *(
        f'"user_id":{value}'
        for value in ("5", '""', '" "', '"null"', '"{}"', "{}", "[]", "false")
    ),
    '"user_id":5,"user_id":"last wins"',
    '"user_id":"first","user_id":null',
    '"user_id":{"twice":1,"twice":2}',
    '"context":{"twice":1,"twice":2},"context":[]',
    '"event_id":null',
    '"event_id":""',
    '"event_id":7',
    '"Event_ID":7," event_id":7,"":0,"a.b":true,"seal":1,"unreadable":"x","items":[]',
    '"event_time":"2025-06-02 10:00:00"',
    '"event_time":"2025-02-30T10:00:00"',
    '"user_id":' + json.dumps('quote " then space, backslash \\" and \\\\'),
    '"user_id":' + json.dumps("é 😀 \n \t \\"),
    '"user_id":"é 😀"',
    f'"{unicode_escape("u")}ser_id":"'
    + unicode_escape('"')
    + " "
    + unicode_escape("\\")
    + '"',
    '"user_id":"raw\ttab"',
    '"user_id":"\\x,"b":1',
    "'user_id':'single quotes'",
    "user_id:1",
    "/* comment */",
    "",
]
WHOLE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        '""',
        "[]",
        "{}",
        "{",
        f"[{VALID_PAYLOAD}]",
        f"\n {VALID_PAYLOAD}\r\n",
    ),
    *(
        VALID_PAYLOAD + suffix
        for suffix in (
            " junk",
            VALID_PAYLOAD,
            f",{VALID_PAYLOAD}",
            "]}",
            ',{"seal":1}]}',
            "}",
            ",",
        )
    ),
    '{}],"items":[' + VALID_PAYLOAD,
]


def generate_payloads() -> list[str | None]:
    base_payloads = [
        "{" + f"{REQUIRED_FIELDS},{fields}" + "}" for fields in EXTRA_FIELDS
    ]
    rng, fuzzed_payloads = random.Random(4), []
    for _ in range(5000):
        chars = list(rng.choice(base_payloads))
        pos = rng.randrange(len(REQUIRED_FIELDS) - 5, len(chars))
        chars[pos : pos + rng.randrange(2)] = rng.choice([*'"\\{}[],: 0.e-n', ""])
        fuzzed_payloads.append("".join(chars))
    return [*WHOLE_PAYLOADS, *base_payloads, *fuzzed_payloads]


def parse_json_object(payload: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_valid_event(event: dict) -> bool:
    for name in EVENTS.columns:
        value = event.get(name)
        if value is not None and type(value) is not (
            int if name == "session_minutes" else str
        ):
            return False
    try:
        datetime.fromisoformat(event.get("event_time") or "")
    except ValueError:
        return False
    return bool(
        event.get("event_id")
        and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", event["event_time"])
        and -(2**63) <= (event.get("session_minutes") or 0) < 2**63
    )


def replace_lone_surrogates(value):
    """Replace lone surrogates with "?", as they are stored, since UTF-8 cannot encode them."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else value


@pytest.fixture(scope="module")
def messages(spark):
    base_row = {"received_at": datetime(2025, 6, 2)}
    rows = [
        base_row | {"message_id": i, "payload": payload}
        for i, payload in enumerate(generate_payloads())
    ]
    return make_dataframe(spark, EVENT_FEED, *rows)


def test_parse_messages_matches_python_json_parser(messages):
    parsed_rows = feed.parse_messages(messages).orderBy("message_id").collect()
    assert {row.problem for row in parsed_rows} == {None, "invalid", "malformed"}
    for payload, row in zip(generate_payloads(), parsed_rows, strict=True):
        event = parse_json_object(payload)
        problem = (
            "malformed"
            if event is None
            else None if is_valid_event(event) else "invalid"
        )
        assert (row.problem, row.payload) == (problem, payload if problem else None)
        for name in EVENTS.columns:
            assert row[name] == (
                None if problem else replace_lone_surrogates(event.get(name))
            ), payload


def test_schema_drift_report_matches_python_reference(messages):
    json_types = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    ids_by_drift = defaultdict(list)
    for message_id, event in enumerate(map(parse_json_object, generate_payloads())):
        for name in {*event, *EVENTS.columns} if event is not None else ():
            json_type = (
                json_types.get(type(event[name]), "number")
                if name in event
                else "absent"
            )
            if json_type == "absent":
                ids_by_drift[name, json_type, "missing"].append(message_id)
            elif name not in EVENTS.columns:
                ids_by_drift[replace_lone_surrogates(name), json_type, "added"].append(
                    message_id
                )
            elif json_type not in (
                "null",
                "number" if name == "session_minutes" else "string",
            ):
                ids_by_drift[name, json_type, "retyped"].append(message_id)

    report = {row[1:4]: row[4:] for row in feed.schema_drift_report(messages).collect()}
    assert report == {key: (len(ids), min(ids)) for key, ids in ids_by_drift.items()}


def test_accepts_valid_message_with_lowest_id_per_new_event(spark):
    payloads_by_id = {
        9: VALID_PAYLOAD,
        5: VALID_PAYLOAD,
        1: VALID_PAYLOAD.replace("T10", " 10"),
        2: VALID_PAYLOAD.replace("e1", "landed"),
        3: VALID_PAYLOAD.replace("e1", "LANDED"),
    }
    rows = [
        {"message_id": message_id, "payload": payload}
        for message_id, payload in payloads_by_id.items()
    ]
    parsed_df = feed.parse_messages(make_dataframe(spark, EVENT_FEED, *rows))
    classified_df = feed.classify_messages(
        parsed_df, make_dataframe(spark, EVENTS, *[{"event_id": "landed"}] * 2)
    )
    verdicts = (
        classified_df.orderBy("message_id")
        .select("verdict")
        .toPandas()
        .verdict.tolist()
    )
    assert verdicts == ["invalid", "duplicate", "accepted", "accepted", "duplicate"]
