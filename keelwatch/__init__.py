"""Account health analytics for subscription businesses, on Apache Spark."""

from keelwatch.config import DEFAULT_AS_OF, ScoringConfig

__all__ = ["DEFAULT_AS_OF", "ScoringConfig"]
