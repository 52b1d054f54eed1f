"""Streaming jobs that process all available input files and then stop.

When rerun with the same `out_dir`, a job reads only the files added to its input directory since the last run.
The input may be a table that another stream or a batch load has published in `data_dir`.
To keep a stream running instead, call `start` on its class with a trigger interval.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.features import HORIZON_HOURS
from ebbline.operators.funnel import CONVERSION_WINDOW_HOURS
from ebbline.operators.mart import LOOKBACK_HOURS
from ebbline.sources.inputs import (
    Source,
    flat_event_files,
    flat_events,
    is_sharded,
    model_weights,
    raw_event_files,
    user_mart,
)
from ebbline.sources.warehouse import LIVE_FLAT_EVENTS, LIVE_HISTORY, Warehouse
from ebbline.streaming.backfill import BATCHES, catch_up
from ebbline.streaming.deadlines import ConversionStream, DormancyAlertStream
from ebbline.streaming.events import (
    FlatEventsStream,
    HistoryStream,
    ShardDeliveryStream,
)
from ebbline.streaming.totals import HourlyFlowStream, SessionsStream
from ebbline.streaming.users import (
    MartRefreshStream,
    ScoredSnapshotStream,
    ScoresStream,
    SnapshotStream,
)


def stream_flatten_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Flatten daily shards as they arrive, appending each event exactly once."""
    stream = FlatEventsStream(spark, Warehouse(spark, out_dir).path(LIVE_FLAT_EVENTS))
    return catch_up(stream, raw_event_files(spark, data_dir), batches)


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update the sessions table, merging late-arriving events into their sessions."""
    stream = SessionsStream(spark, Warehouse(spark, out_dir).path("live_sessions"))
    return catch_up(stream, flat_event_files(spark, data_dir), batches)


def stream_shards_to_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Process shard directories with two chained streams: one flattens events and the next sessionizes them.

    Raw events that arrive in a single table are first split into shard directories.
    """
    warehouse = Warehouse(spark, out_dir)
    raw_source = raw_event_files(spark, data_dir)
    if not is_sharded(spark, data_dir):
        delivery_stream = ShardDeliveryStream(spark, warehouse.path("live_shards"))
        catch_up(delivery_stream, raw_source, batches=1)
        raw_source = Source([delivery_stream.folders])
    flatten_stream = FlatEventsStream(spark, warehouse.path(LIVE_FLAT_EVENTS))
    catch_up(flatten_stream, raw_source, batches)
    flat_source = Source([flatten_stream.path], flatten_stream.path)
    return catch_up(
        SessionsStream(spark, warehouse.path("live_sessions")), flat_source, batches
    )


def stream_history_to_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Append new shards to the batch-loaded history, and update features and scores over the full history."""
    warehouse = Warehouse(spark, out_dir)
    load_weights = partial(model_weights, spark, data_dir)
    history_stream = HistoryStream(spark, warehouse.path(LIVE_HISTORY))
    history_stream.load(flat_events(spark, data_dir))
    catch_up(history_stream, raw_event_files(spark, data_dir), batches)
    scoring_stream = ScoredSnapshotStream(
        spark, warehouse.path("live_scored_snapshot"), load_weights, horizon_hours
    )
    return catch_up(scoring_stream, Source.of(history_stream.history), batches)


def stream_feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Update every user's features and churn label as the feature cutoff advances."""
    stream = SnapshotStream(
        spark, Warehouse(spark, out_dir).path("live_snapshot"), horizon_hours
    )
    return catch_up(stream, flat_event_files(spark, data_dir), batches)


def stream_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
    horizon_hours: int = HORIZON_HOURS,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Upsert the daily refreshes affected by each micro-batch into the mart.

    Refreshes are computed as of each UTC midnight in event time, and as of the latest event for the current day.
    This makes the mart independent of event arrival order and batch boundaries.
    """
    path = Warehouse(spark, out_dir).path("live_user_mart")
    seed = user_mart(spark, data_dir, missing_ok=True)
    stream = MartRefreshStream(spark, path, seed, horizon_hours, lookback_hours)
    return catch_up(stream, flat_event_files(spark, data_dir), batches)


def stream_churn_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Rescore users with the latest stored model as their events arrive."""
    load_weights = partial(model_weights, spark, data_dir)
    stream = ScoresStream(
        spark, Warehouse(spark, out_dir).path("live_scores"), load_weights
    )
    return catch_up(stream, flat_event_files(spark, data_dir), batches)


def stream_dormancy_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
    silence_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Open an alert when a user is inactive for `silence_hours` of event time, and close it on reactivation."""
    stream = DormancyAlertStream(
        spark, Warehouse(spark, out_dir).path("live_dormancy_alerts"), silence_hours
    )
    return catch_up(stream, flat_event_files(spark, data_dir), batches)


def stream_hourly_net_deposits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain hourly inflow and outflow totals per country, deduplicating redelivered events."""
    stream = HourlyFlowStream(
        spark, Warehouse(spark, out_dir).path("live_hourly_flows")
    )
    return catch_up(stream, flat_event_files(spark, data_dir), batches)


def stream_kyc_conversions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
    patience_hours: int = CONVERSION_WINDOW_HOURS,
) -> DataFrame:
    """Match each KYC start to the user's next deposit within a conversion window of `patience_hours`."""
    stream = ConversionStream(
        spark, Warehouse(spark, out_dir).path("live_conversions"), patience_hours
    )
    return catch_up(stream, flat_event_files(spark, data_dir), batches)
