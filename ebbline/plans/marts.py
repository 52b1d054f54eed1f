"""Jobs that build, refresh and audit the per-user features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.clock import HOUR, WEEK
from ebbline.operators import features, mart, silence
from ebbline.operators.features import HORIZON_HOURS
from ebbline.operators.mart import LOOKBACK_HOURS
from ebbline.operators.series import latest_time
from ebbline.plans.stages import PipelineRun
from ebbline.sources.inputs import flat_events, user_mart
from ebbline.sources.warehouse import Warehouse


def refresh_user_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon_hours: int = HORIZON_HOURS,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Recompute features for recently active users and upsert them into the user mart.

    If the lookback is no longer than the horizon, no recomputed user can be labelled as churned. To label
    inactive users as well, use `feature_snapshot`.
    """
    return features.select_mart_columns(
        catch_up_refreshes(spark, data_dir, out_dir, 1, horizon_hours, lookback_hours)
    )


def catch_up_refreshes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = 7,
    horizon_hours: int = HORIZON_HOURS,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Backfill missed daily refreshes, each using only the events up to its refresh time."""
    events = flat_events(spark, data_dir)
    seed = user_mart(spark, data_dir, missing_ok=True)
    return PipelineRun(Warehouse(spark, out_dir)).refresh_mart(
        events, seed, horizon_hours, lookback_hours, days
    )


def feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon_hours: int = HORIZON_HOURS,
    as_of: int | None = None,
) -> DataFrame:
    """Write a point-in-time snapshot of every user's features and churn label. `as_of` is in epoch microseconds."""
    snapshot = features.build_snapshot(
        flat_events(spark, data_dir), horizon_hours * HOUR, as_of
    )
    return Warehouse(spark, out_dir).replace("feature_snapshot", snapshot)


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weeks: int = 8,
    horizon_hours: int = HORIZON_HOURS,
    as_of: int | None = None,
) -> DataFrame:
    """Backfill weekly snapshots up to `as_of` (default: the latest event time), preserving other stored snapshots."""
    events = flat_events(spark, data_dir)
    latest_as_of = latest_time(events) if as_of is None else as_of
    snapshot_times = [latest_as_of - weeks_ago * WEEK for weeks_ago in range(weeks)]
    table = Warehouse(spark, out_dir).snapshots()
    table.write_slices(
        features.snapshots(events, snapshot_times, horizon_hours * HOUR), snapshot_times
    )
    return table.read()


def mart_change_report(
    spark: SparkSession,
    data_dir: str,
    horizon_hours: int = HORIZON_HOURS,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Dry-run a refresh and report which users would be inserted, updated or skipped as too new."""
    events = flat_events(spark, data_dir)
    current_mart = user_mart(spark, data_dir, missing_ok=True)
    return mart.preview_refresh(
        events,
        current_mart,
        latest_time(events),
        horizon_hours * HOUR,
        lookback_hours * HOUR,
    )


def mart_staleness_audit(
    spark: SparkSession,
    data_dir: str,
    horizon_hours: int = HORIZON_HOURS,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Find users with a stale churn label or recency, and report whether a refresh would update them."""
    events = flat_events(spark, data_dir)
    current_mart = user_mart(spark, data_dir, missing_ok=True)
    return mart.audit_staleness(
        events,
        current_mart,
        latest_time(events),
        horizon_hours * HOUR,
        lookback_hours * HOUR,
    )


def churn_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    horizons_hours: Sequence[int] = (12, 24, 48, 168, 336),
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Compare inactivity thresholds as churn definitions, by how many users are flagged and how many reactivate."""
    events = flat_events(spark, data_dir)
    return silence.compare_horizons(
        events, latest_time(events), horizons_hours, lookback_hours * HOUR
    )
