"""Scheduled jobs for one deployment, wired to its source extracts and warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql.streaming import StreamingQuery

from keelwatch.churn.models import FOREST_PARTITIONS
from keelwatch.config import DEFAULT_SCORING, ScoringConfig
from keelwatch.operators.history import weekly_dates
from keelwatch.plans import (
    catch_up,
    ingestion,
    layers,
    predictions,
    publishing,
    subscriptions,
)
from keelwatch.sources import schemas
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.warehouse import Warehouse
from keelwatch.streaming import activity, events, risk


@dataclass(frozen=True)
class Deployment:
    """Job entry points for a scheduler. Most jobs read tables written by `nightly`."""

    extracts: Extracts
    warehouse: Warehouse
    as_of: date
    config: ScoringConfig = DEFAULT_SCORING
    first_night: date | None = None
    forest_partitions: int = FOREST_PARTITIONS

    def nightly(self) -> None:
        """Rebuild the bronze, silver and gold layers from the extracts."""
        layers.nightly_refresh(
            self.extracts.folder, self.warehouse, self.as_of, self.config
        )

    def bronze(self) -> None:
        """Ingest the five extracts into the bronze layer."""
        layers.land_bronze(self.extracts.verified_raw_tables(), self.warehouse)

    def silver(self) -> None:
        """Rebuild the signal tables from bronze."""
        layers.build_silver(
            layers.read_bronze_tables(self.warehouse), self.warehouse, self.as_of
        )

    def gold(self) -> None:
        """Score every account from silver."""
        layers.build_gold(self.warehouse, self.config)

    def dashboard(self) -> None:
        """Rebuild the dashboard tables for every saved view."""
        health_df = self.warehouse.read(schemas.ACCOUNT_HEALTH)
        views_df = self.extracts.verified(schemas.DASHBOARD_VIEWS)
        publishing.refresh_dashboard(health_df, views_df, self.warehouse)

    def predict(self) -> None:
        """Train the churn models and publish their predictions."""
        health_df = self.warehouse.read(schemas.ACCOUNT_HEALTH)
        num_partitions = self.forest_partitions
        predictions.publish_predictions(
            health_df, self.warehouse, forest_partitions=num_partitions
        )

    def train(self) -> None:
        """Train the random forest churn model and save it for `score`."""
        health_df = self.warehouse.read(schemas.ACCOUNT_HEALTH)
        num_partitions = self.forest_partitions
        predictions.train_and_store(
            health_df, self.warehouse, self.as_of, forest_partitions=num_partitions
        )

    def score(self) -> None:
        """Add or overwrite the predictions for the as-of date using the saved model."""
        health_df = self.warehouse.read(schemas.ACCOUNT_HEALTH)
        predictions.score_with_stored_model(health_df, self.warehouse, self.as_of)

    def nights(self) -> None:
        """Run the feed load, billing load and scoring for each night up to the as-of date."""
        messages_df = self.extracts.verified(schemas.EVENT_FEED)
        changes_df = self.extracts.verified(schemas.SUBSCRIPTION_CHANGES)
        start_date = self.first_night or self.as_of
        catch_up.catch_up(
            messages_df, changes_df, self.warehouse, start_date, self.as_of, self.config
        )

    def export(self) -> None:
        """Write the scores as JSON Lines to exports/<as-of date>."""
        health_df = self.warehouse.read(schemas.ACCOUNT_HEALTH)
        publishing.export_scores(health_df, self.warehouse.path("exports"), self.as_of)

    def backfill(self) -> None:
        """Backfill thirteen weeks of score history."""
        self._store_history(weekly_dates(self.as_of))

    def history(self) -> None:
        """Add or overwrite only the as-of date in the score history."""
        self._store_history([self.as_of])

    def feed(self) -> None:
        """Load the event feed into bronze and update daily usage through the as-of date."""
        classified_df = ingestion.ingest_feed(
            self.extracts.verified(schemas.EVENT_FEED), self.warehouse
        )
        # Include duplicates: an interrupted run may have ingested them without updating usage.
        valid_df = classified_df.filter("verdict IN ('accepted', 'duplicate')")
        bronze_events_df = layers.read_bronze_tables(self.warehouse).events
        ingestion.update_usage_daily(
            self.warehouse, bronze_events_df, valid_df, self.as_of
        )

    def tickets(self) -> None:
        """Validate support tickets and quarantine the invalid ones."""
        bronze = layers.read_bronze_tables(self.warehouse)
        ingestion.quarantine_tickets(
            bronze.tickets, bronze.accounts, self.warehouse, self.as_of
        )

    def billing(self) -> None:
        """Apply the billing change log and rebuild the subscription history."""
        snapshot_df = self.extracts.verified(schemas.SUBSCRIPTIONS)
        changes_df = self.extracts.verified(schemas.SUBSCRIPTION_CHANGES)
        subscriptions.merge_changes(snapshot_df, changes_df, self.warehouse)
        subscriptions.store_history(snapshot_df, changes_df, self.warehouse)

    def compact(self) -> None:
        """Compact the small files appended by the streams. Stop the streams first."""
        for table in map(self.warehouse.table, schemas.STREAM_LOGS):
            if table.exists():
                table.reopen().compact()
        for spec in schemas.ALL_TABLES:
            if spec.logged and self.warehouse.table(spec).exists():
                self.warehouse.change_log(spec).open().compact()

    def stream_messages(self, every: str | None = None) -> StreamingQuery:
        """Ingest collector messages and quarantine the invalid ones."""
        return events.land_messages(
            self.extracts.stream(schemas.EVENT_FEED), self.warehouse, every
        )

    def stream_events(self, every: str | None = None) -> StreamingQuery:
        """Deduplicate product events and store them by day."""
        stream_df = self.extracts.stream(schemas.EVENTS)
        return events.deduplicate_events(stream_df, self.warehouse, every)

    def stream_usage(self, every: str | None = None) -> StreamingQuery:
        """Incrementally update daily usage."""
        stream_df = self.extracts.stream(schemas.EVENTS)
        return activity.track_usage_daily(stream_df, self.warehouse, self.as_of, every)

    def stream_logins(self, every: str | None = None) -> StreamingQuery:
        """Incrementally update each user's latest login."""
        stream_df = self.extracts.stream(schemas.EVENTS)
        users_df = self.extracts.verified(schemas.USERS)
        return activity.track_last_logins(
            stream_df, users_df, self.warehouse, self.as_of, every
        )

    def stream_sessions(self, every: str | None = None) -> StreamingQuery:
        """Incrementally update the user sessions table."""
        return activity.track_sessions(
            self.extracts.stream(schemas.EVENTS), self.warehouse, every
        )

    def stream_scores(self, every: str | None = None) -> StreamingQuery:
        """Rescore accounts as their events arrive, reading the other signals from silver."""
        stream_df = self.extracts.stream(schemas.EVENTS)
        signals = layers.read_silver_tables(self.warehouse)
        return risk.rescore_accounts(
            stream_df, signals, self.warehouse, self.as_of, self.config, every
        )

    def stream_alerts(self, every: str | None = None) -> StreamingQuery:
        """Raise alerts on accounts with many critical tickets."""
        stream_df = self.extracts.stream(schemas.TICKETS)
        return risk.alert_on_critical_tickets(
            stream_df, self.warehouse, self.as_of, self.config, every
        )

    def stream_payments(self, every: str | None = None) -> StreamingQuery:
        """Incrementally update the list of overdue and failed payments."""
        stream_df = self.extracts.stream(schemas.SUBSCRIPTION_CHANGES)
        snapshot_df = self.extracts.verified(schemas.SUBSCRIPTIONS)
        return risk.watch_payments(stream_df, snapshot_df, self.warehouse, every)

    def _store_history(self, dates: list[date]) -> None:
        bronze = layers.read_bronze_tables(self.warehouse)
        publishing.backfill_history(bronze, self.warehouse, dates, self.config)


BATCH_JOBS = {
    "nightly": Deployment.nightly,
    "bronze": Deployment.bronze,
    "silver": Deployment.silver,
    "gold": Deployment.gold,
    "dashboard": Deployment.dashboard,
    "predict": Deployment.predict,
    "train": Deployment.train,
    "score": Deployment.score,
    "nights": Deployment.nights,
    "export": Deployment.export,
    "backfill": Deployment.backfill,
    "history": Deployment.history,
    "feed": Deployment.feed,
    "tickets": Deployment.tickets,
    "billing": Deployment.billing,
    "compact": Deployment.compact,
}
STREAMS = {
    "messages": Deployment.stream_messages,
    "events": Deployment.stream_events,
    "usage": Deployment.stream_usage,
    "logins": Deployment.stream_logins,
    "sessions": Deployment.stream_sessions,
    "scores": Deployment.stream_scores,
    "alerts": Deployment.stream_alerts,
    "payments": Deployment.stream_payments,
}
