"""Streams with event-time timeouts: inactivity alerts and conversion windows.

Each micro-batch upserts rows for the users it contains and for users whose timeout expires as event time advances.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros

from ebbline.functions.clock import HOUR, micros
from ebbline.functions.events import is_deposit
from ebbline.names import TIME, USER
from ebbline.operators import funnel, silence
from ebbline.operators.features import HORIZON_HOURS
from ebbline.operators.joins import filter_to_users
from ebbline.sources.files import Folder
from ebbline.sources.tables import AppendTable, UpsertTable
from ebbline.streaming.base import BatchStream, previous_tag

ALERTS_SCHEMA = """
    user_pseudo_id STRING, first BIGINT, last BIGINT, raised BOOLEAN,
    silent_since TIMESTAMP, alert_at TIMESTAMP, returned_at TIMESTAMP"""

CONVERSIONS_SCHEMA = (
    "user_pseudo_id STRING, started_at TIMESTAMP, deposited_at TIMESTAMP, status STRING"
)


class DormancyAlertStream(BatchStream):
    """Raises an alert whenever a user is inactive for `inactivity_hours`, and closes it when the user returns.

    The table has one row per activity interval, marked `raised` once the gap after it reaches the threshold. All of a
    user's rows are replaced together, so a late event that merges two intervals retracts the alert between them.
    """

    reads = "user_pseudo_id STRING, event_timestamp BIGINT"

    def __init__(
        self, spark: SparkSession, path: str, inactivity_hours: int = HORIZON_HOURS
    ):
        super().__init__(spark, path)
        self.alerts = UpsertTable(spark, path, ALERTS_SCHEMA, [USER])
        self._clock = _EventTimeTracker(spark, path)
        self._silence = inactivity_hours * HOUR

    def process(self, batch_df: DataFrame, tag: str) -> None:
        if not (time_range := self._clock.advance(batch_df, tag)):
            return
        start, end = time_range
        # A superseded interval is contained in a current one, so merging it again has no effect.
        stored_df = self.alerts.read_with_superseded(before=tag)
        is_due = F.col("last").between(
            micros(start - self._silence), micros(end - self._silence)
        )
        affected_users_df = batch_df.select(USER).union(
            stored_df.filter(is_due & ~F.col("raised")).select(USER)
        )

        existing_df = filter_to_users(
            stored_df.select(USER, "first", "last"), affected_users_df
        )
        intervals_df = silence.merge_into_spells(
            existing_df.unionByName(
                silence.build_activity_intervals(batch_df, self._silence)
            ),
            self._silence,
        )
        alert_at = F.col("last") + micros(self._silence)
        micros_cols = {
            "silent_since": F.col("last"),
            "alert_at": alert_at,
            "returned_at": F.col("next"),
        }
        timestamp_cols = {
            name: timestamp_micros(col) for name, col in micros_cols.items()
        }
        self.alerts.write(
            intervals_df.withColumns(
                {"raised": alert_at <= micros(end), **timestamp_cols}
            ),
            tag,
        )

    def read(self) -> DataFrame:
        return (
            self.alerts.read()
            .filter("raised")
            .select(USER, "silent_since", "alert_at", "returned_at")
        )


class ConversionStream(BatchStream):
    """Matches each verification start to the user's next deposit, regardless of arrival order."""

    reads = "user_pseudo_id STRING, event_timestamp BIGINT, fintech_event_name STRING"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_hours: int = funnel.CONVERSION_WINDOW_HOURS,
    ):
        super().__init__(spark, path)
        self.conversions = UpsertTable(
            spark, path, CONVERSIONS_SCHEMA, ["started_at", USER]
        )
        self._steps = AppendTable(spark, f"{path}/state/steps", self.reads)
        self._clock = _EventTimeTracker(spark, path)
        self._patience = window_hours * HOUR

    def process(self, batch_df: DataFrame, tag: str) -> None:
        if not (time_range := self._clock.advance(batch_df, tag)):
            return
        start, end = time_range
        new_steps_df = self._steps.write(
            funnel.select_step_events(batch_df, funnel.VERIFY_THEN_DEPOSIT), tag
        )
        # This batch cannot affect earlier verification starts, and predicate pushdown skips their Parquet files.
        recent_steps_df = self._steps.read().filter(
            F.col(TIME) >= micros(start - self._patience)
        )
        is_expired = ~is_deposit() & (F.col(TIME) <= micros(end - self._patience))
        affected_users_df = new_steps_df.select(USER).union(
            recent_steps_df.filter(is_expired).select(USER)
        )
        self.conversions.write(
            funnel.match_deposits(
                filter_to_users(recent_steps_df, affected_users_df), end, self._patience
            ),
            tag,
        )

    def read(self) -> DataFrame:
        return self.conversions.read()


class _EventTimeTracker:
    """Tracks a stream's maximum event time, persisted between micro-batches in marker files.

    A watermark would track the same value, but would also make Spark drop late events.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/state/clock")

    def advance(self, batch_df: DataFrame, tag: str) -> tuple[int, int] | None:
        """Update the maximum event time and return the affected time range, or None if the batch has no timestamps.

        The range starts at the earlier of the batch's minimum and the previous maximum, and ends at the new maximum.
        """
        batch_min, batch_max = batch_df.agg(F.min(TIME), F.max(TIME)).first()
        previous_times = [
            int(name) for name in self._folder.names(f"{previous_tag(tag)}/*")
        ]
        event_times = previous_times + (
            [] if batch_max is None else [batch_min, batch_max]
        )
        if event_times and not self._folder.names(f"{tag}/*"):
            self._folder.make_marker(f"{tag}/{max(event_times)}")
        return None if batch_max is None else (min(event_times), max(event_times))
