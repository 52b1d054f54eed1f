"""Jobs for sessionization, channel attribution, the deposit funnel and cross-device identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.clock import HOUR, MINUTE
from ebbline.operators import acquisition, funnel, identity, sessions
from ebbline.operators.features import HORIZON_HOURS
from ebbline.operators.series import latest_time
from ebbline.plans.stages import PipelineRun
from ebbline.sources.inputs import flat_events
from ebbline.sources.warehouse import Warehouse


def sessionize_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the sessions table: start and end times, landing page, first touch, and deposit and bounce flags."""
    return PipelineRun(Warehouse(spark, out_dir)).sessionize(
        flat_events(spark, data_dir)
    )


def session_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's sessions chronologically, with the gap since the previous session."""
    return sessions.sequence_sessions(flat_events(spark, data_dir))


def inactivity_sessions(
    spark: SparkSession, data_dir: str, pause_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's events by inactivity timeout, for traffic with unreliable session ids."""
    return sessions.sessionize_by_inactivity(
        flat_events(spark, data_dir), pause_minutes * MINUTE
    )


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sessions, deposits and bounces to each session's first-touch source and medium."""
    return acquisition.summarize_channels(flat_events(spark, data_dir))


def landing_page_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bounces and deposit conversions by landing page."""
    return acquisition.summarize_landing_pages(flat_events(spark, data_dir))


def exit_page_churn(
    spark: SparkSession, data_dir: str, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Report the most common exit pages of churned users."""
    events = flat_events(spark, data_dir)
    return acquisition.summarize_exit_pages(
        events, latest_time(events) - horizon_hours * HOUR
    )


def deposit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly cohorts through the funnel: view rates, buy, verify, deposit."""
    return funnel.weekly_funnel(flat_events(spark, data_dir))


def link_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices by shared accounts, so that a device switch is not misclassified as churn."""
    return identity.cluster_devices(flat_events(spark, data_dir)).drop("last_seen")


def device_switch_audit(
    spark: SparkSession, data_dir: str, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """List the devices classified as churned that have a linked device that is still active."""
    events = flat_events(spark, data_dir)
    return identity.find_switched_devices(
        events, latest_time(events) - horizon_hours * HOUR
    )
