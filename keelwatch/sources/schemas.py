"""Name, layer, schema and partitioning of every table the library reads or writes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

BUCKET = "bucket"


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Inputs and partitioned tables declare their `columns`; other tables take their schema from the
    DataFrame written. A table is partitioned by a column (`partition_by`) or by a column's hash
    (`bucket_by`), so updates only touch the affected partitions. A `logged` table is stored as a
    changelog; see `keelwatch.sources.changelog`.
    """

    name: str
    layer: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict, hash=False)
    partition_by: str | None = None
    bucket_by: str | None = None
    logged: bool = False

    @property
    def stored(self) -> TableSpec:
        """The spec of the physical table: the changelog if `logged`, otherwise this table."""
        if not self.logged:
            return self
        columns = {**self.columns, "copies": "bigint", "batch_id": "bigint"}
        return replace(self, name=f"{self.name}_log", columns=columns, logged=False)

    @property
    def ddl(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


# Source extracts loaded unchanged into the bronze layer. Dates and timestamps are strings.
ACCOUNTS = TableSpec(
    "bronze_accounts",
    "bronze",
    _columns(
        """account_id string, account_name string, segment string, region string, industry string,
        arr bigint, plan_tier string, start_date string, renewal_date string, csm_name string"""
    ),
)
USERS = TableSpec(
    "bronze_users",
    "bronze",
    _columns("""user_id string, account_id string, user_role string, created_at string,
        last_login_at string, is_admin boolean"""),
)
EVENTS = TableSpec(
    "bronze_product_events",
    "bronze",
    _columns(
        """event_id string, event_time string, account_id string, user_id string,
        event_type string, feature_name string, session_minutes bigint, device_type string"""
    ),
)
SUBSCRIPTIONS = TableSpec(
    "bronze_subscriptions",
    "bronze",
    _columns("""subscription_id string, account_id string, plan_tier string, mrr bigint,
        contract_status string, renewal_date string, payment_status string"""),
)
TICKETS = TableSpec(
    "bronze_support_tickets",
    "bronze",
    _columns("""ticket_id string, account_id string, created_at string, severity string,
        category string, resolution_hours bigint, csat_score double, status string"""),
)
RAW_TABLES = (ACCOUNTS, USERS, EVENTS, SUBSCRIPTIONS, TICKETS)

# Additional extracts, read directly from the source directory.
EVENT_FEED = TableSpec(
    "event_feed",
    columns=_columns("message_id bigint, received_at timestamp_ntz, payload string"),
)
SUBSCRIPTION_CHANGES = TableSpec(
    "subscription_changes",
    columns=_columns(
        f"change_id bigint, changed_at timestamp_ntz, change_type string, {SUBSCRIPTIONS.ddl}"
    ),
)
RENEWAL_OUTCOMES = TableSpec(
    "renewal_outcomes",
    columns=_columns(
        "outcome_id bigint, account_id string, decided_on date, churned boolean"
    ),
)
SCORE_WEIGHTS = TableSpec(
    "score_weights",
    columns=_columns(
        """scenario string, usage_pct int, support_pct int, growth_pct int, relationship_pct int,
        high_below int, medium_below int"""
    ),
)
DASHBOARD_VIEWS = TableSpec(
    "dashboard_views",
    columns=_columns(
        """view_name string, segments array<string>, plans array<string>, regions array<string>,
        risk_bands array<string>, selected_account string"""
    ),
)

# Tables written by the nightly refresh.
CLEAN_ACCOUNTS = TableSpec("silver_accounts", "silver")
USER_ACTIVITY = TableSpec("silver_user_activity_30d", "silver")
FEATURE_ADOPTION = TableSpec("silver_feature_adoption_30d", "silver")
SUBSCRIPTION_STATUS = TableSpec("silver_subscription_status", "silver")
SUPPORT_SUMMARY = TableSpec("silver_support_summary_30d", "silver")
USAGE_DAILY = TableSpec(
    "silver_account_usage_daily",
    "silver",
    _columns(
        """account_id string, event_date date, daily_events bigint, daily_active_users bigint,
        daily_session_minutes bigint"""
    ),
    partition_by="event_date",
)
SIGNAL_TABLES = (
    CLEAN_ACCOUNTS,
    USER_ACTIVITY,
    FEATURE_ADOPTION,
    SUBSCRIPTION_STATUS,
    SUPPORT_SUMMARY,
)
ACCOUNT_HEALTH = TableSpec("gold_account_health", "gold")
EXEC_KPIS = TableSpec("gold_exec_kpis", "gold")
RISK_SEGMENTS = TableSpec("gold_risk_segments", "gold")

# Tables written by the other batch jobs.
_REJECTED_MESSAGE_DDL = f"{EVENT_FEED.ddl}, verdict string"
FEED_QUARANTINE = TableSpec(
    "bronze_feed_quarantine", "bronze", _columns(_REJECTED_MESSAGE_DDL)
)
ACCEPTED_FEED_EVENTS = TableSpec(
    "bronze_fed_events", "bronze", _columns(f"{EVENTS.ddl}, received_date date")
)
BILLING_CHANGES = TableSpec(
    "bronze_billing_changes", "bronze", SUBSCRIPTION_CHANGES.columns
)
VALID_TICKETS = TableSpec("silver_valid_tickets", "silver")
TICKET_QUARANTINE = TableSpec("silver_ticket_quarantine", "silver")
SUBSCRIPTION_LEDGER = TableSpec(
    "silver_subscription_ledger",
    "silver",
    _columns(
        f"{SUBSCRIPTIONS.ddl}, changed_at timestamp_ntz, change_id bigint, deleted boolean"
    ),
    bucket_by="subscription_id",
)
SUBSCRIPTION_HISTORY = TableSpec("silver_subscription_history", "silver")
HEALTH_HISTORY = TableSpec(
    "gold_health_history",
    "gold",
    _columns("""as_of_date date, account_id string, arr bigint, usage_score double,
        support_score double, growth_score double, relationship_score double,
        health_score double, churn_risk_band string"""),
    partition_by="as_of_date",
)
HEALTH_SNAPSHOTS = TableSpec(
    "gold_health_snapshots",
    "gold",
    _columns(
        """as_of_date date, account_id string, account_name string, segment string, region string,
        industry string, arr bigint, plan_tier string, csm_name string, days_to_renewal int,
        tenure_days int, active_users_30d bigint, login_recency_days int,
        adopted_features_30d bigint, total_sessions_30d bigint, avg_session_minutes_30d double,
        ticket_count_30d bigint, avg_resolution_hours_30d double, avg_csat_30d double,
        contract_status string, payment_status string, health_score double,
        churn_risk_band string, risk_reason string, next_best_action string"""
    ),
    partition_by="as_of_date",
)
DAILY_PREDICTIONS = TableSpec(
    "gold_daily_predictions",
    "gold",
    _columns(
        """as_of_date date, account_id string, health_score double, churn_risk_band string,
        ml_churn_probability double, ml_risk_band string"""
    ),
    partition_by="as_of_date",
)
RISK_PREDICTIONS = TableSpec("gold_account_risk_predictions", "gold")
DASHBOARD_FILTERS = TableSpec("gold_dashboard_filters", "gold")
DASHBOARD_KPIS = TableSpec("gold_dashboard_kpis", "gold")
DASHBOARD_SUMMARIES = TableSpec("gold_dashboard_summaries", "gold")
DASHBOARD_ACCOUNTS = TableSpec("gold_dashboard_accounts", "gold")
DASHBOARD_DETAILS = TableSpec("gold_dashboard_details", "gold")
DASHBOARD_SEGMENT_CHART = TableSpec("gold_dashboard_segment_chart", "gold")
DASHBOARD_PLAN_CHART = TableSpec("gold_dashboard_plan_chart", "gold")
DASHBOARD_SCORE_CHART = TableSpec("gold_dashboard_score_chart", "gold")

# Tables written by the streaming jobs.
EVENT_LANDING = TableSpec(
    "bronze_event_landing",
    "bronze",
    _columns(
        f"message_id bigint, received_at timestamp_ntz, {EVENTS.ddl}, received_date date"
    ),
    partition_by="received_date",
)
LANDING_QUARANTINE = TableSpec(
    "bronze_landing_quarantine",
    "bronze",
    _columns(f"{_REJECTED_MESSAGE_DDL}, received_date date"),
    partition_by="received_date",
)
UNIQUE_EVENTS = TableSpec(
    "silver_unique_events",
    "silver",
    _columns(f"{EVENTS.ddl}, event_date date"),
    partition_by="event_date",
)
USER_DAY_LOG = TableSpec(
    "silver_user_day_log",
    "silver",
    _columns(
        """account_id string, event_date date, user_id string, batch_id bigint, events bigint,
        minutes bigint"""
    ),
    partition_by="event_date",
)
LIVE_USAGE_DAILY = TableSpec(
    "silver_live_usage_daily",
    "silver",
    USAGE_DAILY.columns,
    partition_by="event_date",
    logged=True,
)
FEATURE_EVENT_COUNTS = TableSpec(
    "silver_feature_tallies",
    "silver",
    _columns(
        "account_id string, feature_name string, day date, batch_id bigint, events bigint"
    ),
    bucket_by="account_id",
)
SCORING_INPUTS = TableSpec(
    "silver_scoring_inputs",
    "silver",
    _columns(
        """account_id string, days_to_renewal int, tenure_days int, total_users bigint,
        active_users_30d bigint, login_recency_days int, ticket_count_30d bigint,
        critical_tickets_30d bigint, avg_resolution_hours_30d double, avg_csat_30d double,
        contract_status string, payment_status string"""
    ),
    bucket_by="account_id",
    logged=True,
)
LIVE_HEALTH = TableSpec(
    "gold_live_health",
    "gold",
    _columns(
        """account_id string, adopted_features_30d bigint, total_sessions_30d bigint,
        health_score double, churn_risk_band string, risk_reason string, next_best_action string"""
    ),
    bucket_by="account_id",
    logged=True,
)
LAST_LOGINS = TableSpec(
    "silver_last_logins",
    "silver",
    _columns("user_id string, last_login_date date, active_30d boolean"),
    bucket_by="user_id",
    logged=True,
)
SESSIONS = TableSpec(
    "silver_user_sessions",
    "silver",
    _columns("""account_id string, user_id string, session_start timestamp_ntz,
        session_end timestamp_ntz, events bigint, session_date date"""),
    partition_by="session_date",
    logged=True,
)
SESSION_EVENT_IDS = TableSpec(
    "silver_session_event_ids",
    "silver",
    _columns("event_id string, event_date date, batch_id bigint"),
    partition_by="event_date",
)
SESSION_END_INDEX = TableSpec(
    "silver_session_reach",
    "silver",
    _columns("account_id string, user_id string, session_date date, reached_date date"),
    partition_by="reached_date",
)
SUBSCRIPTION_STATES = TableSpec(
    "silver_subscription_states",
    "silver",
    SUBSCRIPTION_LEDGER.columns,
    bucket_by="subscription_id",
)
CRITICAL_TICKETS = TableSpec(
    "silver_critical_tickets",
    "silver",
    _columns("account_id string, ticket_id string, day date"),
    bucket_by="account_id",
)
CRITICAL_TICKET_ALERTS = TableSpec(
    "gold_critical_ticket_alerts",
    "gold",
    _columns(
        "account_id string, critical_tickets bigint, reached_on date, latest_on date"
    ),
    bucket_by="account_id",
    logged=True,
)
PAYMENT_WATCHLIST = TableSpec(
    "gold_payment_watchlist",
    "gold",
    _columns(
        """subscription_id string, account_id string, mrr bigint, payment_status string,
        last_changed_at timestamp_ntz"""
    ),
    bucket_by="subscription_id",
    logged=True,
)

# Tables that every micro-batch appends files to, in addition to the changelog tables.
STREAM_LOGS = (
    EVENT_LANDING,
    LANDING_QUARANTINE,
    UNIQUE_EVENTS,
    USER_DAY_LOG,
    SESSION_EVENT_IDS,
    SESSION_END_INDEX,
    FEATURE_EVENT_COUNTS,
    CRITICAL_TICKETS,
    SUBSCRIPTION_STATES,
)

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, TableSpec)
)
