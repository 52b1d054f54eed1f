"""Stages of the retention pipeline. Each reads the table written by its upstream stage."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ebbline.functions.clock import HOUR
from ebbline.models import churn, report
from ebbline.models.regression import MAX_PASSES
from ebbline.models.scoring import VERSION_COLUMN
from ebbline.names import USER
from ebbline.operators import features, flatten, mart
from ebbline.operators.joins import upsert
from ebbline.operators.series import latest_time
from ebbline.operators.sessions import sessionize
from ebbline.sources import inputs
from ebbline.sources.tables import Audit, Table
from ebbline.sources.warehouse import Warehouse

RISK_VIEW = "risk_factors"


class LostEventsError(RuntimeError):
    """Raised when a stage's input and output event counts do not match."""


class PipelineRun:
    """A resumable pipeline run against a warehouse.

    Each stage publishes its table tagged with the run ID, which both makes the rows visible and marks the stage as
    complete. Rerunning with the same ID skips completed stages; a failed stage publishes nothing.
    """

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.warehouse = warehouse
        self.id = f"run-{run_id or uuid.uuid4().hex}"

    def flatten(
        self, raw_events: DataFrame, strict: bool = False, reconcile: bool = False
    ) -> DataFrame:
        """Flatten raw events, overwrite the stored valid and quarantined events, and return the valid ones."""

        def audit(staged_df: DataFrame) -> None:
            _require_event_count(
                "flat and quarantined events", staged_df.count(), raw_events.count()
            )

        validated_events = flatten.flatten_and_validate(raw_events, strict=strict)
        return flatten.select_valid_events(
            self.warehouse.latest_load().write(
                validated_events, self.id, audit if reconcile else None
            )
        )

    def sessionize(self, events: DataFrame, reconcile: bool = False) -> DataFrame:
        """Aggregate events into sessions and overwrite the sessions table."""

        def audit(staged_df: DataFrame) -> None:
            _require_event_count(
                "sessions",
                staged_df.agg(F.sum("total_events")).first()[0] or 0,
                events.count(),
            )

        return self.warehouse.sessions().write(
            sessionize(events), self.id, audit if reconcile else None
        )

    def refresh_mart(
        self,
        events: DataFrame,
        seed: DataFrame,
        horizon_hours: int = features.HORIZON_HOURS,
        lookback_hours: int = mart.LOOKBACK_HOURS,
        days: int = 1,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Upsert the last `days` daily refreshes into the mart, starting from `seed` if no version is published."""
        table = self.warehouse.user_mart()
        if table.find(self.id):
            return table.read()
        refresh_times = mart.daily_refresh_times(events, latest_time(events), days)
        changes = mart.replay_refreshes(
            events, refresh_times, horizon_hours * HOUR, lookback_hours * HOUR
        )
        target = table.read() if table.versions() else seed.to(table.schema)
        return table.write(upsert(target, changes, USER), self.id, audit)

    def train(
        self, users: DataFrame, max_passes: int = MAX_PASSES, keep_failed: bool = True
    ) -> DataFrame:
        """Train a churn model on `users`, store it as the next model version, and return its weights.

        A failed fit has null weights. If `keep_failed` is false, it is not stored and no rows are returned.
        """
        table = self.warehouse.churn_model()
        existing_weights = inputs.model_weights(
            table.spark, self.warehouse.root, missing_ok=True
        )
        version = existing_weights.agg(F.max(VERSION_COLUMN)).first()[0] or 0
        if not table.find(self.id):
            fit = churn.fit_churn_model(users, max_passes)
            version = version + 1
            if fit.converged or keep_failed:
                table.write(
                    existing_weights.unionByName(
                        churn.build_weights_table(table.spark, {version: fit})
                    ).coalesce(1),
                    self.id,
                )
        return table.read().filter(col(VERSION_COLUMN) == version)

    def publish_risk_factors(self, view: str = RISK_VIEW) -> DataFrame:
        """Create a risk factor view that stays in sync with the stored models, and return the latest model's report."""
        spark = self.warehouse.spark
        risk_factors = report.create_risk_view(
            spark, view, inputs.model_weights_query(spark, self.warehouse.root)
        )
        (latest_version,) = (
            inputs.model_weights(spark, self.warehouse.root)
            .agg(F.max(VERSION_COLUMN))
            .first()
        )
        return risk_factors.filter(col(VERSION_COLUMN) == latest_version).drop(
            VERSION_COLUMN
        )


def seed_table(table: Table, rows: DataFrame) -> None:
    """Publish `rows` if the table has no versions yet, so that readers have data during the first run."""
    if not table.versions():
        table.write(rows.to(table.schema), tag="seed")


def _require_event_count(output_name: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise LostEventsError(
            f"the {output_name} hold {actual} events, but their input has {expected}"
        )
