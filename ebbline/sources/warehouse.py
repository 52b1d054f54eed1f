"""Definitions of the warehouse tables stored under a single output folder."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.names import DATE, SHARD
from ebbline.sources import schemas
from ebbline.sources.scratch import scratch_path
from ebbline.sources.tables import (
    LogTable,
    QueryableTable,
    PartitionOverwriteTable,
    Table,
)

CHURN_MODEL = "churn_model"
LIVE_FLAT_EVENTS = "live_flat_events"
LIVE_HISTORY = "live_history"


class Warehouse:
    """Provides access to the job output tables under `root`, which defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "warehouse")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `df` and return the stored rows."""
        return Table(self.spark, self.path(name), df.schema).write(df)

    def latest_load(self) -> QueryableTable:
        """Return the table for the last flattened shard range, partitioned into valid and quarantined events."""
        return QueryableTable(
            self.spark,
            self.path("flat_events"),
            schemas.VALIDATED_EVENTS_SCHEMA,
            ["quarantined"],
        )

    def event_history(self) -> PartitionOverwriteTable:
        """Return the table of all loaded events, partitioned by source shard, quarantine status and event date."""
        partition_cols = [SHARD, "quarantined", DATE]
        return PartitionOverwriteTable(
            self.spark,
            self.path("event_history"),
            schemas.VALIDATED_EVENTS_SCHEMA,
            partition_cols,
        )

    def sessions(self) -> QueryableTable:
        return QueryableTable(
            self.spark, self.path("sessions"), schemas.SESSIONS_SCHEMA
        )

    def user_mart(self) -> QueryableTable:
        """Return the user mart table, which also stores the feature cutoff for rows computed by this pipeline."""
        return QueryableTable(
            self.spark,
            self.path("user_mart"),
            f"{schemas.USER_MART_SCHEMA}, feature_cutoff BIGINT",
        )

    def snapshots(self) -> PartitionOverwriteTable:
        return PartitionOverwriteTable(
            self.spark,
            self.path("snapshots"),
            f"as_of BIGINT, {schemas.USER_MART_SCHEMA}",
            ["as_of"],
        )

    def churn_model(self) -> Table:
        """Return the table of weights for all churn model versions. The highest `model_version` is current."""
        return Table(self.spark, self.path(CHURN_MODEL), schemas.TRAINED_WEIGHTS_SCHEMA)

    def hazard_model(self) -> Table:
        return Table(
            self.spark, self.path("hazard_model"), schemas.HAZARD_WEIGHTS_SCHEMA
        )


def live_history(spark: SparkSession, path: str) -> LogTable:
    """Return the table of valid and quarantined flat events, seeded by a batch load and appended to by a stream."""
    return LogTable(spark, path, schemas.VALIDATED_EVENTS_SCHEMA, ["quarantined"])
