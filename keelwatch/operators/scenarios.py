"""What-if scoring: how accounts would move between bands under other weights and thresholds."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keelwatch.config import DEFAULT_SCORING, DIMENSIONS, ScoringConfig
from keelwatch.functions.numbers import sum_or_zero
from keelwatch.functions.sql import aliased_exprs
from keelwatch.operators.joins import union_by_name
from keelwatch.operators.scoring import risk_band, weighted_score


def weight_scenarios(
    scored: DataFrame,
    scenarios: DataFrame,
    config: ScoringConfig = DEFAULT_SCORING,
    batch_size: int = 1000,
) -> DataFrame:
    """Aggregate account count, ARR and mean new score by scenario, current band and new band.

    `scored` is the output of `score_accounts`. Scenarios are configuration, so they are embedded
    in the query plan as literals: accounts are rescored within their partitions and only partial
    aggregates are shuffled. Each batch of `batch_size` scenarios takes one pass over `scored`.
    """
    new_score = weighted_score(
        {dimension: f"{dimension}_pct" for dimension in DIMENSIONS}
    )
    new_band = risk_band("new_score", "high_below", "medium_below", config)
    metrics = aliased_exprs(
        accounts="count(*)",
        total_arr=sum_or_zero("arr"),
        avg_new_score="avg(new_score)",
    )
    batches = _batch_scenario_literals(scenarios, batch_size)
    return (
        union_by_name(scored.select("*", F.inline(batch)) for batch in batches)
        .selectExpr("*", f"{new_score} AS new_score")
        .groupBy(
            "scenario",
            *aliased_exprs(current_band="churn_risk_band", new_band=new_band),
        )
        .agg(*metrics)
    )


def _batch_scenario_literals(scenarios: DataFrame, batch_size: int) -> Iterator[Column]:
    """Yield scenarios as literal arrays of at most `batch_size` structs. Names must be unique."""
    remaining = scenarios.select("scenario", F.to_json(F.struct("*")).alias("settings"))
    while True:
        batch = remaining.orderBy("scenario").take(batch_size)
        settings_json = ",".join(row.settings for row in batch)
        yield F.from_json(F.lit(f"[{settings_json}]"), ArrayType(scenarios.schema))
        if len(batch) < batch_size:
            return
        remaining = remaining.filter(F.col("scenario") > batch[-1].scenario)
