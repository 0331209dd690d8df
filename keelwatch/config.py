"""Domain constants and health score configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from numbers import Real

DEFAULT_AS_OF = date(2025, 6, 1)
DEFAULT_SEED = 42

SIGNAL_WINDOW_DAYS = 30
TREND_WINDOW_DAYS = 90

# Categorical values, matched exactly. Bands are ordered worst to best, plans smallest to largest.
RISK_BANDS = ("High", "Medium", "Low")
PLAN_TIERS = ("Starter", "Growth", "Professional", "Enterprise")
BAD_PAYMENT_STATUSES = ("Overdue", "Failed")
SEVERITIES = ("P1", "P2", "P3", "P4")
CRITICAL_SEVERITIES = ("P1", "P2")
OPEN_STATUSES = ("Open", "In Progress")
FINISHED_STATUSES = ("Resolved", "Closed")

DIMENSIONS = ("usage", "support", "growth", "relationship")

# Messages shown to customer success managers, keyed by risk signal. The first match takes precedence.
RISK_REASONS = {
    "bad_payment": "Payment issue detected",
    "inactive": "No product activity in 30 days",
    "stale_logins": "Users not logging in recently",
    "low_adoption": "Low feature adoption",
    "critical_tickets": "High-severity support burden",
    "dissatisfied": "Low customer satisfaction",
    "weak_at_renewal": "Renewal at risk — low health",
    "contract_at_risk": "Contract flagged as at risk",
}
NEXT_ACTIONS = {
    "bad_payment": "Engage billing contact; escalate to account manager",
    "inactive": "Schedule re-engagement call with champion",
    "stale_logins": "Send personalised outreach with quick-win use cases",
    "low_adoption": "Book feature enablement session",
    "critical_tickets": "Coordinate support escalation review",
    "dissatisfied": "Conduct executive business review",
    "renewal_near": "Initiate renewal conversation with expansion offer",
}
DEFAULT_REASON = "Healthy — no primary risk signal"
DEFAULT_ACTION = "Continue regular cadence; share new feature updates"

# Points awarded for each contract and payment status.
GROWTH_CONTRACT_POINTS = {"Active": 70, "At Risk": 40, "Churned": 0}
GROWTH_PAYMENT_POINTS = {"Current": 30, "Overdue": 10, "Failed": 0}
RELATIONSHIP_CONTRACT_POINTS = {"Active": 30, "At Risk": 10}


@dataclass(frozen=True)
class ScoringConfig:
    """Configurable weights, thresholds and messages for the health score."""

    # Sub-score weights, in percent, and risk band thresholds.
    usage_pct: float = 40
    support_pct: float = 30
    growth_pct: float = 15
    relationship_pct: float = 15
    high_below: float = 40
    medium_below: float = 65

    # Defaults for accounts with no logins or no CSAT ratings.
    default_login_recency_days: int = 90
    default_csat: float = 3.0

    # Usage: points for active users, feature breadth and event volume, minus a stale login penalty.
    active_share_points: float = 40
    breadth_points: float = 30
    full_breadth_features: int = 8
    volume_points: float = 20
    full_volume_events: int = 200
    login_grace_days: int = 7
    stale_day_penalty: float = 0.5
    max_stale_penalty: float = 10

    # Support: penalties subtracted from 100.
    free_tickets: int = 5
    extra_ticket_penalty: float = 3
    critical_ticket_penalty: float = 8
    target_resolution_hours: float = 24
    slow_hour_penalty: float = 0.1
    target_csat: float = 4.5
    csat_point_penalty: float = 20

    # Growth: billing status points, minus a penalty given as (renewal in under N days, points).
    growth_contract_points: Mapping[str, float] = field(
        default_factory=GROWTH_CONTRACT_POINTS.copy
    )
    other_contract_points: float = 50
    growth_payment_points: Mapping[str, float] = field(
        default_factory=GROWTH_PAYMENT_POINTS.copy
    )
    other_payment_points: float = 20
    renewal_penalties: tuple[tuple[int, float], ...] = ((30, 15), (60, 8), (90, 3))

    # Relationship: points for tenure and contract status.
    tenure_points: float = 70
    full_tenure_days: int = 730
    relationship_contract_points: Mapping[str, float] = field(
        default_factory=RELATIONSHIP_CONTRACT_POINTS.copy
    )

    # Thresholds for the risk signals that determine bands, reasons and actions.
    imminent_renewal_days: int = 30
    near_renewal_days: int = 60
    weak_below: float = 60
    stale_login_days: int = 30
    low_adoption_features: int = 1
    critical_ticket_limit: int = 3
    dissatisfied_below: float = 3.0

    reasons: Mapping[str, str] = field(default_factory=RISK_REASONS.copy)
    default_reason: str = DEFAULT_REASON
    actions: Mapping[str, str] = field(default_factory=NEXT_ACTIONS.copy)
    default_action: str = DEFAULT_ACTION

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            if isinstance(setting.default, Real) and not isinstance(value, Real):
                raise ValueError(f"{setting.name} must be a number")
        if unknown_signals := {*self.reasons, *self.actions} - {
            *RISK_REASONS,
            *NEXT_ACTIONS,
        }:
            raise ValueError(
                f"Unknown warning signs: {', '.join(sorted(unknown_signals))}"
            )

    @property
    def weights_pct(self) -> dict[str, float]:
        """The weight of each dimension, in percent."""
        return {
            dimension: getattr(self, f"{dimension}_pct") for dimension in DIMENSIONS
        }


DEFAULT_SCORING = ScoringConfig()
