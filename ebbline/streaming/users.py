"""Per-user features, labels and scores from a stream of flat events.

Each stream persists a ledger (see `ebbline.operators.features`) and appends each batch's rows to it. Events are
aggregated once, and a user's sessions or pages are never collected into a single state value.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ebbline.functions.clock import HOUR, micros
from ebbline.models import scoring
from ebbline.names import COUNTRY, TIME, USER
from ebbline.operators import features, mart
from ebbline.operators.joins import filter_to_users
from ebbline.operators.series import latest_time
from ebbline.sources import schemas
from ebbline.sources.scratch import checkpoint
from ebbline.sources.tables import AppendTable, Table, UpsertTable
from ebbline.streaming.base import BatchStream

_SCORE_FIELDS = (
    "model_version BIGINT, log_odds DOUBLE, churn_score DOUBLE, risk_band STRING"
)

SCORES_SCHEMA = (
    f"user_pseudo_id STRING, last_seen BIGINT, total_events BIGINT, {_SCORE_FIELDS}"
)

SNAPSHOT_SCORES_SCHEMA = f"""
    user_pseudo_id STRING, first_seen BIGINT, last_seen BIGINT, total_sessions BIGINT, total_events BIGINT,
    unique_pages_viewed BIGINT, primary_country STRING, churned BIGINT, {_SCORE_FIELDS}"""

# Loads the current stored model weights on each call.
WeightsLoader = Callable[[], DataFrame]


class SnapshotStream(BatchStream):
    """Publishes a cumulative snapshot after each batch. Time advances for every user, so all rows are rewritten."""

    reads = features.INPUT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        horizon_hours: int = features.HORIZON_HOURS,
    ):
        super().__init__(spark, path)
        self.mart = Table(spark, path, schemas.USER_MART_SCHEMA)
        self._history = _LedgerState(spark, path, horizon_hours * HOUR)
        self._subtotals = Table(
            spark, f"{path}/state/subtotals", features.SUBTOTALS_SCHEMA
        )

    def process(self, batch_df: DataFrame, tag: str) -> None:
        state = self._history
        # A single scan yields both the new end time and the users with events at or before its cutoff.
        spans_df = checkpoint(state.user_spans(batch_df, tag))
        finalized_df, end_time = state.advance(batch_df, tag, latest_time(spans_df))
        users = spans_df.filter(col("earliest") <= micros(end_time - state.horizon))
        appended_df = _append_new_ledger_rows(state.ledger, finalized_df, users, tag)
        # The cutoff never moves back, so earlier subtotals stay valid. The initial subtotals cover the whole ledger.
        pending_df = (
            appended_df if self._subtotals.versions(before=tag) else state.ledger.read()
        )
        subtotals_df = self._subtotals.write(
            features.aggregate_subtotals(pending_df, self._subtotals.read(before=tag)),
            tag,
        )
        self.mart.write(
            features.features_as_of(
                state.lines(subtotals_df), [end_time], state.horizon
            ),
            tag,
        )

    def read(self) -> DataFrame:
        return self.mart.read()


class ScoredSnapshotStream(SnapshotStream):
    """Publishes snapshots and scores each one with the latest available model."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        load_weights: WeightsLoader,
        horizon_hours: int = features.HORIZON_HOURS,
    ):
        super().__init__(spark, path, horizon_hours)
        self.scores = Table(spark, f"{path}/scores", SNAPSHOT_SCORES_SCHEMA)
        self._weights = load_weights

    def process(self, batch_df: DataFrame, tag: str) -> None:
        super().process(batch_df, tag)
        self._score(scoring.get_latest_model(self._weights()), tag)

    def settle(self) -> None:
        if _has_model_changed(
            self.scores, model := scoring.get_latest_model(self._weights())
        ):
            self._score(model)

    def read(self) -> DataFrame:
        return self.scores.read()

    def _score(self, model: scoring.ChurnModel, tag: str | None = None) -> None:
        scored_df = scoring.score(
            self.mart.read().withColumn("known_country", col(COUNTRY)), model
        )
        self.scores.write(
            scoring.format_scores(scored_df).withColumn(COUNTRY, col("known_country")),
            tag,
        )


class MartRefreshStream(BatchStream):
    """Maintains a mart, initialised from `seed`, as if it were incrementally refreshed once per event-time day.

    Days end at multiples of `lookback_hours`, and the current partial day ends at the latest event. Each batch
    recomputes the refreshes it affects, so the mart depends on the events received but not on how they were batched.
    """

    reads = features.INPUT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: DataFrame | None = None,
        horizon_hours: int = features.HORIZON_HOURS,
        lookback_hours: int = mart.LOOKBACK_HOURS,
    ):
        super().__init__(spark, path)
        self.mart = UpsertTable(spark, path, schemas.USER_MART_SCHEMA, [USER])
        if seed is not None and not self.mart.versions():
            self.mart.write(seed, "seed")
        self._history = _LedgerState(spark, path, horizon_hours * HOUR)
        self._day = lookback_hours * HOUR

    def process(self, batch_df: DataFrame, tag: str) -> None:
        state, day_length = self._history, self._day
        previous_end_time = latest_time(state.held.read(before=tag))
        finalized_df, end_time = state.advance(batch_df, tag)
        state.ledger.write(
            mart.daily_ledger(finalized_df, state.horizon, day_length), tag
        )
        # Include users from the previously open day: their last refresh used an end time that has since advanced.
        affected_users_df = batch_df.select(USER).union(
            state.users_active_after((previous_end_time - 1) // day_length * day_length)
        )
        ledger_df = filter_to_users(state.lines(), affected_users_df)
        self.mart.write(
            mart.last_daily_refresh(ledger_df, end_time, state.horizon, day_length), tag
        )

    def read(self) -> DataFrame:
        return self.mart.read()


class ScoresStream(BatchStream):
    """Rescores each batch's users on their full event history, and all users once when a new model is stored."""

    reads = features.INPUT_SCHEMA

    def __init__(self, spark: SparkSession, path: str, load_weights: WeightsLoader):
        super().__init__(spark, path)
        self.scores = UpsertTable(spark, path, SCORES_SCHEMA, [USER])
        self._ledger = AppendTable(
            spark, f"{path}/state/ledger", features.LEDGER_SCHEMA
        )
        self._subtotals = AppendTable(
            spark, f"{path}/state/subtotals", features.SUBTOTALS_SCHEMA
        )
        self._weights = load_weights

    def process(self, batch_df: DataFrame, tag: str) -> None:
        appended_df = _append_new_ledger_rows(
            self._ledger, events=batch_df, users=batch_df, tag=tag
        )
        # Each batch appends subtotals for its own rows. The initial subtotals cover the whole ledger, and so all users.
        is_first_batch = not self._subtotals.versions(before=tag)
        changed_df = self._subtotals.write(
            features.aggregate_subtotals(
                self._ledger.read() if is_first_batch else appended_df
            ),
            tag,
        )
        subtotals_df = self._subtotals.read()
        model = scoring.get_latest_model(self._weights())
        rescore_all = is_first_batch or _has_model_changed(self.scores, model)
        self._score(
            subtotals_df if rescore_all else filter_to_users(subtotals_df, changed_df),
            model,
            tag,
        )

    def settle(self) -> None:
        if _has_model_changed(
            self.scores, model := scoring.get_latest_model(self._weights())
        ):
            self._score(self._ledger.read(), model)

    def read(self) -> DataFrame:
        return self.scores.read().drop(scoring.VERSION_COLUMN)

    def _score(
        self, ledger_df: DataFrame, model: scoring.ChurnModel, tag: str | None = None
    ) -> None:
        self.scores.write(
            scoring.format_scores(
                scoring.score(features.features_to_date(ledger_df), model)
            ),
            tag,
        )


class _LedgerState:
    """Stores the ledger of events up to the moving cutoff, and buffers later events until the cutoff reaches them."""

    def __init__(self, spark: SparkSession, path: str, horizon: int):
        if horizon <= 0:
            raise ValueError("the horizon must be positive")
        self.horizon = horizon
        self.ledger = AppendTable(spark, f"{path}/state/ledger", features.LEDGER_SCHEMA)
        self.held = Table(spark, f"{path}/state/held_events", features.INPUT_SCHEMA)

    def user_spans(self, batch_df: DataFrame, tag: str) -> DataFrame:
        """Return the earliest and latest event time per user (including null) across the batch and buffered events."""
        return (
            self._unsettled(batch_df, tag)
            .groupBy(USER)
            .agg(F.min(TIME).alias("earliest"), F.max(TIME).alias(TIME))
        )

    def advance(
        self, batch_df: DataFrame, tag: str, end_time: int | None = None
    ) -> tuple[DataFrame, int]:
        """Update the buffer with a batch, and return the events ready for the ledger and the latest event time.

        Pass that time as `end_time`, if known, to avoid an extra scan.
        """
        pending_df = self._unsettled(batch_df, tag)
        end_time = latest_time(pending_df) if end_time is None else end_time
        is_finalized = col(TIME) <= micros(end_time - self.horizon)
        self.held.write(pending_df.filter(~is_finalized), tag)
        return pending_df.filter(is_finalized), end_time

    def lines(self, subtotals_df: DataFrame | None = None) -> DataFrame:
        """Union the stored ledger, or `subtotals_df` if given, with the ledger rows of the buffered events."""
        buffered_df = features.ledger(self.held.read())
        if subtotals_df is None:
            return self.ledger.read().unionByName(buffered_df)
        # Buffered events only affect the label, so one row per user and country is enough.
        return subtotals_df.unionByName(
            features.as_subtotals(buffered_df.filter(col("kind") == "country"))
        )

    def users_active_after(self, timestamp: int) -> DataFrame:
        finalized_df = self.ledger.read().filter(col("last_seen") > micros(timestamp))
        return finalized_df.select(USER).union(
            self.held.read().filter(col(TIME) > micros(timestamp)).select(USER)
        )

    def _unsettled(self, batch_df: DataFrame, tag: str) -> DataFrame:
        return self.held.read(before=tag).unionByName(batch_df)


def _append_new_ledger_rows(
    ledger: AppendTable, events: DataFrame, users: DataFrame, tag: str
) -> DataFrame:
    """Append ledger rows for `events`, excluding sessions and pages already recorded for `users`."""
    new_rows_df = features.ledger(events)
    if ledger.versions(before=tag):
        existing_df = (
            ledger.read(before=tag)
            .filter(col("kind") != "country")
            .select(USER, "kind", "item")
        )
        new_rows_df = new_rows_df.join(
            filter_to_users(existing_df, users), [USER, "kind", "item"], "left_anti"
        )
    return ledger.write(new_rows_df, tag)


def _has_model_changed(scores: Table, model: scoring.ChurnModel) -> bool:
    """Check if the scores came from another model version. They share one, so any row of the latest write suffices."""
    row = scores.latest_row()
    return row is not None and row[scoring.VERSION_COLUMN] != model.version
