"""Small synthetic source tables for tests, sampled from pools of edge-case values."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from keelwatch.config import DEFAULT_AS_OF, PLAN_TIERS
from keelwatch.sources import schemas

ACCOUNT_IDS = [f"A{i:02}" for i in range(40)] + ["", "a01", "A01 ", "Å"]
NAMES = [
    "Same",
    "Same",
    "",
    'Say "hi"\tand\nbye',
    "Zoë",
    "Zoë",
    "～",
    "😀",
    "back\\slash",
]
INVALID_DATES = [
    None,
    "",
    "n/a",
    "2025-02-30",
    "17/05/2025",
    "2025-5-20",
    "2025-05-2T",
    "2025",
]
EXTREME_DATES = ["0001-01-01", "1582-10-10", "9999-12-31"]
# Ages in days on both sides of every window boundary.
AGES_IN_DAYS = [
    -4000,
    -1,
    0,
    0,
    1,
    2,
    6,
    7,
    8,
    14,
    30,
    31,
    34,
    35,
    83,
    84,
    89,
    90,
    91,
    119,
    120,
    20000,
]
# Covers gaps of exactly 30 minutes and one second more, times near midnight, and the DST gap.
CLOCK_TIMES = [
    "00:00:00",
    "00:10:00",
    "01:45:00",
    "02:15:00",
    "02:45:01",
    "03:05:00",
    "23:40:00",
]


def generate_edge_case_tables(seed: int = 7) -> dict[schemas.TableSpec, list[dict]]:
    """Generate rows for every source extract."""
    factory = _RowFactory(seed)
    events = [factory.event(f"E{i}") for i in range(2500)]
    # Accounts with declining usage: counts before and in the last week straddle alert thresholds.
    for prior_count, recent_count in [(19, 0), (20, 0), (24, 2), (24, 3)]:
        for day in ["2025-05-25"] * prior_count + ["2025-05-26"] * recent_count:
            overrides = {
                "account_id": f"F{prior_count}-{recent_count}",
                "event_time": f"{day}T12:00:00",
            }
            events.append(factory.event(f"F{len(events)}") | overrides)
    tables = {
        schemas.ACCOUNTS: [
            factory.account(account_id)
            for account_id in [*ACCOUNT_IDS, *ACCOUNT_IDS[:9], None]
        ],
        schemas.USERS: [factory.user() for _ in range(130)],
        schemas.EVENTS: events,
        schemas.TICKETS: [factory.ticket() for _ in range(260)],
        schemas.SUBSCRIPTION_CHANGES: [factory.change(i) for i in range(400)],
    }
    for rows in tables.values():
        rows += factory.choices(rows, k=len(rows) // 8)
        factory.shuffle(rows)
    return tables | {
        schemas.SUBSCRIPTIONS: [factory.subscription(f"S{i}") for i in range(50)],
        schemas.EVENT_FEED: [factory.message(i) for i in range(300)],
        schemas.RENEWAL_OUTCOMES: [factory.outcome(i) for i in range(70)],
        schemas.SCORE_WEIGHTS: [
            dict(zip(schemas.SCORE_WEIGHTS.columns, row))
            for row in [
                ("usual", 40, 30, 15, 15, 40, 65),
                ('it\'s "odd"', 90, -10, 0, 55, 70, 20),
                ("", 25, 25, 25, 25, 50, 75),
            ]
        ],
        schemas.DASHBOARD_VIEWS: [
            {"view_name": "all"},
            {
                "view_name": "empty lists",
                "segments": [],
                "plans": [],
                "selected_account": "Same",
            },
            {"view_name": "only null", "segments": [None]},
            {"view_name": "repeats", "risk_bands": ["High", "High", None, "low"]},
            {
                "view_name": "calm",
                "risk_bands": ["Low", "Medium"],
                "selected_account": "Nobody",
            },
            {
                "view_name": "narrow",
                "segments": ["SMB", "", None],
                "regions": ["EMEA", "EMEA"],
            },
            {"view_name": "one plan", "plans": ["Growth"], "selected_account": ""},
        ],
    }


class _RowFactory(random.Random):
    def account_id(self) -> str | None:
        if self.random() < 0.3:
            return ACCOUNT_IDS[1]
        return self.choice([*ACCOUNT_IDS[3:], None, None, "unlisted", "unlisted too"])

    def user_id(self) -> str:
        return self.choice(
            [f"U{self.randrange(90)}", f"U{self.randrange(4)}", "", "anonymous"]
        )

    def day(self, ages=AGES_IN_DAYS) -> str | None:
        if self.random() < 0.1:
            return self.choice(INVALID_DATES + EXTREME_DATES)
        return str(DEFAULT_AS_OF - timedelta(self.choice(ages))) + self.choice(
            ["", "", "", "!"]
        )

    def account(self, account_id: str | None) -> dict:
        return {
            "account_id": account_id,
            "account_name": self.choice([*NAMES, None]),
            "segment": self.choice(["SMB", "SMB", "smb", "Enterprise", "", None]),
            "region": self.choice(["EMEA", "EMEA", "AMER", None]),
            "industry": self.choice(["Retail", None]),
            "arr": self.choice([None, 0, -1250, 18, 30, 30, 1200, 5_000_000_000]),
            "plan_tier": self.choice([*PLAN_TIERS, "Legacy", None]),
            "start_date": self.day([-5, 0, 7, 20, 365, 729, 730, 900]),
            "renewal_date": self.day(
                [5, 0, -29, -30, -31, -59, -60, -61, -89, -90, -91, -200]
            ),
            "csm_name": self.choice(["Desk", "Desk", "Desk", "Desk", "Desk", "", None]),
        }

    def user(self) -> dict:
        return {
            "user_id": self.user_id(),
            "account_id": self.account_id(),
            "created_at": self.day([-1, 7, 40, 400, 400]),
            "last_login_at": self.day([-2, 0, 0, 7, 8, 17, 30, 31, 100]),
        }

    def event(self, event_id: str) -> dict:
        day = self.day()
        time_of_day = self.choice(
            CLOCK_TIMES * 4 + ["24:00:00", "10:00:60", "10:00:00Z", "10:00:00\n"]
        )
        return {
            "event_id": event_id,
            "event_time": day and f"{day.rstrip('!')}T{time_of_day}",
            "account_id": self.account_id(),
            "user_id": self.choice(
                [self.user_id(), self.user_id(), self.user_id(), None]
            ),
            "event_type": self.choice(["login", "Login", "search", None]),
            "feature_name": self.choice([*"abcdefgh", "A", "", None]),
            "session_minutes": self.choice([None, 0, -45, 1, 2, 7, 10**10]),
        }

    def ticket(self) -> dict:
        return {
            "ticket_id": f"T{self.randrange(60)}",
            "account_id": self.account_id(),
            "created_at": self.day(),
            "severity": self.choice(["P1", "P1", "P2", "P2", "P3", "P4", "p1", None]),
            "category": self.choice(["Bug", "", None]),
            "resolution_hours": self.choice([None, -3, 0, 24, 25, 31, 999]),
            "csat_score": self.choice(
                [None, float("nan"), 0.0, 1.0, 3.0, 4.1, 4.35, 5.0, 10.0]
            ),
            "status": self.choice(
                ["Open", "In Progress", "Resolved", "Closed", "closed", None]
            ),
        }

    def subscription(self, subscription_id: str) -> dict:
        return {
            "subscription_id": subscription_id,
            "account_id": self.choice([*ACCOUNT_IDS, None, "unlisted"]),
            "plan_tier": self.choice([*PLAN_TIERS, None]),
            "mrr": self.choice([None, 0, -104, 2, 2, 100, 250]),
            "contract_status": self.choice(
                ["Active"] * 4 + ["At Risk", "Churned", "active", None]
            ),
            "renewal_date": self.day([0, -30, -200]),
            "payment_status": self.choice(
                ["Current"] * 5 + ["Overdue", "Failed", "failed", None]
            ),
        }

    def change(self, change_id: int) -> dict:
        change_type = self.choice(["update"] * 5 + ["insert", "delete", "DELETE"])
        # Use only a few distinct sets of attributes, so that many updates are no-ops.
        attributes = _RowFactory(self.choice([1, 1, 1, 2, 3, 8])).subscription("")
        return ({} if change_type.lower() == "delete" else attributes) | {
            "change_id": change_id,
            "changed_at": datetime(2025, self.choice([6, 7, 9]), self.choice([1, 30]))
            + timedelta(minutes=self.randrange(0, 180, 5)),
            "change_type": change_type,
            "subscription_id": f"S{self.choice([1, self.randrange(30, 60)])}",
        }

    def message(self, message_id: int) -> dict:
        event = self.event(f"E{self.randrange(2450, 2600)}")
        event = {name: value for name, value in event.items() if self.random() > 0.03}
        schema_drift = [
            {"user_id": 5},
            {"session_minutes": "5"},
            {"session_minutes": 5.5},
            {"new": [1]},
        ]
        payload = json.dumps(
            event | self.choice([{}] * 12 + schema_drift + [{"event_id": ""}])
        )
        return {
            "message_id": message_id,
            "received_at": datetime(2025, 6, self.randint(2, 8), self.choice([0, 23])),
            "payload": self.choice(
                [payload] * 20 + [payload[:-3], payload * 2, "", "[]", None]
            ),
        }

    def outcome(self, outcome_id: int) -> dict:
        return {
            "outcome_id": outcome_id,
            "account_id": self.choice([*ACCOUNT_IDS, None, "unlisted"]),
            "decided_on": self.choice(
                [date(2025, 6, 30), date(2025, 7, 1), date(2026, 1, 1)]
            ),
            "churned": self.choice([True, True, False, False, False, None]),
        }
