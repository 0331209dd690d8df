"""Synthetic, mutually consistent source tables of any size, for demos and load tests.

Every account has a latent risk between 0 and 1, skewed low. High-risk accounts use the product
less, raise more severe tickets and pay late, which gives the health score a signal to detect.
Output is deterministic for a given seed on any cluster.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.config import DEFAULT_SEED, PLAN_TIERS, TREND_WINDOW_DAYS
from keelwatch.functions.draws import KeyedRandom
from keelwatch.functions.sql import sql_literal, map_lookup, aliased_exprs
from keelwatch.operators.ranking import (
    asc_nulls_last,
    first_per_key,
    with_preceding_sum,
)
from keelwatch.operators.rosters import assign_seat_numbers
from keelwatch.operators.signals import (
    RawTables,
    distinct_account_ids,
    drop_null_account_ids,
)
from keelwatch.operators.timeframes import account_calendar
from keelwatch.sources import schemas

USERS_PER_ACCOUNT = 16
TICKETS_PER_ACCOUNT = 24

# Categorical distributions of the customer base.
_SEGMENT_SHARES = {"Enterprise": 0.15, "Mid-Market": 0.30, "SMB": 0.35, "Startup": 0.20}
_REGION_SHARES = {"AMER": 0.50, "EMEA": 0.25, "APAC": 0.18, "LATAM": 0.07}
_PLAN_SHARES = {
    "Enterprise": {"Professional": 0.2, "Enterprise": 0.8},
    "Mid-Market": {"Growth": 0.1, "Professional": 0.6, "Enterprise": 0.3},
    "SMB": {"Starter": 0.3, "Growth": 0.5, "Professional": 0.2},
    "Startup": {"Starter": 0.6, "Growth": 0.3, "Professional": 0.1},
}
_DEVICE_SHARES = {"Desktop": 0.65, "Mobile": 0.25, "Tablet": 0.10}

# Typical ARR range, seat range and daily event count for each plan.
_PLAN_PROFILES = {
    "Starter": dict(min_arr=5_000, max_arr=30_000, min_seats=1, max_seats=5, events=5),
    "Growth": dict(
        min_arr=30_000, max_arr=120_000, min_seats=5, max_seats=30, events=20
    ),
    "Professional": dict(
        min_arr=120_000, max_arr=500_000, min_seats=20, max_seats=100, events=60
    ),
    "Enterprise": dict(
        min_arr=500_000, max_arr=2_000_000, min_seats=80, max_seats=500, events=120
    ),
}

# Billing status distributions above each risk threshold; all other accounts are in good standing.
_CONTRACT_SHARES = {
    0.7: {"Active": 0.3, "At Risk": 0.5, "Churned": 0.2},
    0.4: {"Active": 0.7, "At Risk": 0.3},
}
_PAYMENT_SHARES = {
    0.7: {"Current": 0.4, "Overdue": 0.4, "Failed": 0.2},
    0.4: {"Current": 0.8, "Overdue": 0.2},
}

# Sampling weights as (base, slope), where weight = base + slope * risk.
_ROLE_WEIGHTS = {
    "Admin": (0.10, -0.06),
    "Power User": (0.20, 0),
    "Standard User": (0.55, 0),
    "Viewer": (0.25, 0),
}
_SEVERITY_WEIGHTS = {
    "P1": (0.02, 0.15),
    "P2": (0.1, 0.2),
    "P3": (0.5, -0.1),
    "P4": (0.38, -0.25),
}
_STATUS_WEIGHTS = {
    "Open": (0.05, 0.10),
    "In Progress": (0.10, 0),
    "Resolved": (0.45, 0),
    "Closed": (0.40, -0.10),
}

# Mean ticket resolution time in hours for a zero-risk account.
_RESOLUTION_HOURS = {"P1": 4, "P2": 12, "P3": 48, "P4": 120}

# Categorical values that are sampled uniformly.
_INDUSTRIES = (
    "Fintech",
    "Healthcare",
    "E-Commerce",
    "Logistics",
    "Media",
    "EdTech",
    "HR Tech",
)
_MANAGERS = tuple(f"Success Manager {letter}" for letter in "ABCDEFGH")
_TICKET_CATEGORIES = (
    "Billing",
    "Feature Request",
    "Bug",
    "Onboarding",
    "Performance",
    "Access",
)
_EVENT_TYPES = (
    "login",
    "report_view",
    "export",
    "api_call",
    "dashboard_view",
    "integration_setup",
    "alert_config",
    "user_invite",
    "data_upload",
    "search",
)
_FEATURES = (
    "Analytics",
    "Reporting",
    "Integrations",
    "Alerts",
    "Data Import",
    "API Access",
    "Admin Console",
    "Collaboration",
)

# Ticket weights are scaled to integers by this factor, so their cumulative sum is exact.
_WEIGHT_UNIT = 10_000


def latent_risk(seed: int = DEFAULT_SEED) -> str:
    """Return a SQL expression that derives risk from `account_id`, so no table has to store it."""
    return KeyedRandom(seed, "account_id").beta("risk", 1.5, 4)


def generate_tables(
    spark: SparkSession, num_accounts: int, as_of: date, seed: int = DEFAULT_SEED
) -> RawTables:
    """Generate all five source tables for `num_accounts` accounts."""
    accounts = generate_accounts(spark, num_accounts, as_of, seed)
    users = generate_users(accounts, num_accounts * USERS_PER_ACCOUNT, as_of, seed)
    return RawTables(
        accounts=accounts,
        users=users,
        events=generate_events(accounts, users, as_of, seed=seed),
        subscriptions=generate_subscriptions(accounts, seed),
        tickets=generate_tickets(
            accounts, num_accounts * TICKETS_PER_ACCOUNT, as_of, seed
        ),
    )


def generate_accounts(
    spark: SparkSession, count: int, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate accounts. Plan depends on segment; risk reduces ARR and days to renewal."""
    rng = KeyedRandom(seed, "id")
    plan_cases = " ".join(
        f"WHEN '{segment}' THEN {rng.weighted('plan', shares)}"
        for segment, shares in _PLAN_SHARES.items()
    )
    list_price = rng.between(
        "arr", _plan_profile_value("min_arr"), _plan_profile_value("max_arr")
    )
    days_to_renewal = (
        f"greatest(floor({rng.between('renewal', 10, 365)} * (1 - risk / 2)), 7)"
    )
    base_cols = aliased_exprs(
        account_id=_format_id("ACC", "id", 4),
        segment=rng.weighted("segment", _SEGMENT_SHARES),
    )
    attribute_cols = aliased_exprs(
        account_name=f"concat({rng.one_of('name', _INDUSTRIES)}, ' Co ', id)",
        region=rng.weighted("region", _REGION_SHARES),
        industry=rng.one_of("industry", _INDUSTRIES),
        arr=f"bigint(rint({list_price} * (1 - risk / 5)))",
        start_date=_days_ago(as_of, rng.integer("start", 180, 1094)),
        renewal_date=_days_ago(as_of, f"-{days_to_renewal}"),
        csm_name=rng.one_of("manager", _MANAGERS),
    )
    return (
        spark.range(1, count + 1)
        .select("*", *base_cols)
        .select(
            "*",
            *aliased_exprs(
                risk=latent_risk(seed), plan_tier=f"CASE segment {plan_cases} END"
            ),
        )
        .select("*", *attribute_cols)
        .select(*schemas.ACCOUNTS.columns)
    )


def generate_users(
    accounts: DataFrame, count: int, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate exactly `count` users, assigned round-robin to randomly ordered account seats."""
    seat_count = KeyedRandom(seed, "account_id").integer(
        "seats", _plan_profile_value("min_seats"), _plan_profile_value("max_seats")
    )
    seats = _unique_accounts_with_risk(accounts, seed).selectExpr(
        "account_id", "risk", f"explode(sequence(1, {seat_count})) AS seat"
    )
    order = [
        F.expr(KeyedRandom(seed, "account_id", "seat").uniform("deal")),
        "account_id",
        "seat",
    ]

    rng = KeyedRandom(seed, "number")
    days_since_login = f"least(floor({rng.exponential('login', '5 + 60 * risk')}), 90)"
    attribute_cols = aliased_exprs(
        user_id=_format_id("USR", "number", 5),
        user_role=rng.weighted("role", _risk_adjusted_weights(_ROLE_WEIGHTS)),
        created_at=_days_ago(as_of, rng.integer("joined", 1, 729)),
        last_login_at=_days_ago(as_of, days_since_login),
        is_admin=f"{rng.uniform('admin')} < 0.15 - risk / 10",
    )
    return (
        with_preceding_sum(seats, "turn", order)
        .filter(f"turn < {count}")
        .selectExpr(
            "*", f"explode(sequence(turn + 1, {count}, {seats.count()})) AS number"
        )
        .select("*", *attribute_cols)
        .select(*schemas.USERS.columns)
    )


def generate_events(
    accounts: DataFrame,
    users: DataFrame,
    as_of: date,
    days: int = TREND_WINDOW_DAYS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate product events for the `days` days ending on `as_of`, for accounts with users.

    Each event samples a seat number and joins on it to get its user, which avoids collecting
    per-account user lists. The event ID combines the account, day and sequence number in that day.
    """
    seat_counts = (
        drop_null_account_ids(users)
        .groupBy("account_id")
        .agg(*aliased_exprs(seats="count(DISTINCT user_id)"))
    )
    accounts_with_users = _unique_accounts_with_risk(accounts, seed).join(
        seat_counts, "account_id"
    )
    daily_rng = KeyedRandom(seed, "account_id", "event_date")
    # Each account row explodes into thousands of events, which Spark's size estimates miss.
    # Repartition the accounts explicitly and hint the join so the events are not broadcast.
    repartitioned = accounts_with_users.repartition(
        accounts.sparkSession.sparkContext.defaultParallelism
    )
    seats = assign_seat_numbers(users).hint("shuffle_hash")
    active_days = (
        account_calendar(repartitioned, as_of, days)
        .filter(f"{daily_rng.uniform('idle')} >= 0.05 + 0.4 * risk")
        .selectExpr(
            "*", f"floor({_plan_profile_value('events')} * (1 - 0.75 * risk)) AS pace"
        )
    )
    event_dates = f"array_repeat(event_date, {daily_rng.poisson('events', 'pace')})"

    rng = KeyedRandom(seed, "account_id", "day", "number")
    attribute_cols = aliased_exprs(
        event_id="concat_ws('-', 'EVT', account_id, day, number)",
        event_time=f"concat(day, 'T', lpad({rng.integer('hour', 7, 21)}, 2, '0'), ':00:00')",
        event_type=rng.one_of("type", _EVENT_TYPES),
        feature_name=rng.one_of(
            "feature", _FEATURES, f"floor({len(_FEATURES)} * (1 - risk / 2))"
        ),
        session_minutes=f"greatest(floor({rng.exponential('minutes', '8 - 4 * risk')}), 1)",
        device_type=rng.weighted("device", _DEVICE_SHARES),
    )
    return (
        active_days.selectExpr("*", f"posexplode({event_dates}) AS (number, day)")
        .selectExpr("*", f"{rng.integer('seat', 0, 'seats - 1')} AS seat")
        .join(seats, ["account_id", "seat"])
        .select("*", *attribute_cols)
        .select(*schemas.EVENTS.columns)
    )


def generate_subscriptions(accounts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one subscription per account; contract and payment status worsen with risk."""
    rng = KeyedRandom(seed, "account_id")

    def sample_status(
        salt: str, by_risk: Mapping[float, Mapping[str, float]], default: str
    ) -> str:
        when_clauses = (
            f"WHEN risk > {threshold} THEN {rng.weighted(salt, shares)}"
            for threshold, shares in by_risk.items()
        )
        return f"CASE {' '.join(when_clauses)} ELSE '{default}' END"

    attribute_cols = aliased_exprs(
        subscription_id="concat('SUB-', account_id)",
        mrr="bigint(rint(arr / 12))",
        contract_status=sample_status("contract", _CONTRACT_SHARES, "Active"),
        payment_status=sample_status("payment", _PAYMENT_SHARES, "Current"),
    )
    subscriptions = _unique_accounts_with_risk(accounts, seed).select(
        "*", *attribute_cols
    )
    return subscriptions.select(*schemas.SUBSCRIPTIONS.columns)


def generate_tickets(
    accounts: DataFrame, count: int, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate exactly `count` tickets; the riskiest accounts raise up to 5x as many as the safest.

    Uses weighted sampling: each account covers an interval of the cumulative weight, and a ticket
    is assigned to the interval containing a random point. The range join runs as an equi-join on
    bins of width `_WEIGHT_UNIT`, each of which overlaps at most two accounts.
    """
    account_weights = (
        distinct_account_ids(accounts)
        .selectExpr("*", f"{latent_risk(seed)} AS risk")
        .selectExpr("*", f"floor((1 + 4 * risk) * {_WEIGHT_UNIT}) AS weight")
    )
    total_weight = account_weights.agg(F.sum("weight")).first()[0] or 0
    bins = (
        f"sequence(begins DIV {_WEIGHT_UNIT}, (begins + weight - 1) DIV {_WEIGHT_UNIT})"
    )
    intervals = with_preceding_sum(
        account_weights, "begins", ["account_id"], "weight"
    ).selectExpr("*", f"explode({bins}) AS cell")

    rng = KeyedRandom(seed, "id")
    mean_hours = f"{map_lookup('severity', _RESOLUTION_HOURS)} * (1 + 2 * risk)"
    rating = (
        f"least(greatest(floor({rng.normal('rating', '4.2 - 2 * risk', 0.8)}), 1D), 5D)"
    )
    attribute_cols = aliased_exprs(
        ticket_id=_format_id("TKT", "id", 5),
        created_at=_days_ago(as_of, rng.integer("raised", 1, 89)),
        category=rng.one_of("category", _TICKET_CATEGORIES),
        resolution_hours=f"greatest(floor({rng.exponential('hours', mean_hours)}), 1)",
        csat_score=f"if({rng.uniform('unrated')} < 0.3 + 0.4 * risk, NULL, {rating})",
        status=rng.weighted("status", _risk_adjusted_weights(_STATUS_WEIGHTS)),
    )
    return (
        accounts.sparkSession.range(1, count + 1)
        .selectExpr("*", f"{rng.integer('raised by', 0, total_weight - 1)} AS point")
        .selectExpr("*", f"point DIV {_WEIGHT_UNIT} AS cell")
        .join(intervals, "cell")
        .filter("point >= begins AND point < begins + weight")
        .selectExpr(
            "*",
            f"{rng.weighted('severity', _risk_adjusted_weights(_SEVERITY_WEIGHTS))} AS severity",
        )
        .select("*", *attribute_cols)
        .select(*schemas.TICKETS.columns)
    )


def _unique_accounts_with_risk(accounts: DataFrame, seed: int) -> DataFrame:
    contract_cols = ("plan_tier", "arr", "renewal_date")
    valid_df = drop_null_account_ids(accounts).select("account_id", *contract_cols)
    deduplicated_df = first_per_key(
        valid_df, ["account_id"], asc_nulls_last(*contract_cols)
    )
    return deduplicated_df.selectExpr("*", f"{latent_risk(seed)} AS risk")


def _plan_profile_value(key: str) -> str:
    """Return a SQL lookup of `key` in the row's plan profile, defaulting to the lowest tier."""
    by_plan = {plan: profile[key] for plan, profile in _PLAN_PROFILES.items()}
    return map_lookup("plan_tier", by_plan, by_plan[PLAN_TIERS[0]])


def _risk_adjusted_weights(
    weights: Mapping[str, tuple[float, float]],
) -> dict[str, str]:
    return {
        option: f"{base} + {slope} * risk" for option, (base, slope) in weights.items()
    }


def _days_ago(as_of: date, days: str) -> str:
    return f"string(date_sub({sql_literal(as_of)}, int({days})))"


def _format_id(prefix: str, number: str, min_digits: int) -> str:
    return f"concat('{prefix}-', lpad({number}, greatest(length({number}), {min_digits}), '0'))"
