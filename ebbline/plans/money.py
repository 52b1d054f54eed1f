"""Jobs that analyse deposit velocity, deposit retention and capital flight."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline.models import lapse
from ebbline.names import INFLOWS, OUTFLOWS
from ebbline.operators import deposits, early_warning
from ebbline.operators.series import latest_time
from ebbline.sources.inputs import flat_events


def deposit_velocity(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute each depositor's rolling average of daily deposits, counting days without deposits as zero."""
    return deposits.compute_velocity(flat_events(spark, data_dir), days)


def deposit_deceleration(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Report whose deposit velocity is declining, by how much, and for how many consecutive days."""
    return deposits.compute_deceleration(flat_events(spark, data_dir), days)


def deposit_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user and dollar retention for each first-deposit cohort."""
    return deposits.retention_cohorts(flat_events(spark, data_dir))


def net_deposits_daily(
    spark: SparkSession,
    data_dir: str,
    inflows: Sequence[str] = INFLOWS,
    outflows: Sequence[str] = OUTFLOWS,
) -> DataFrame:
    """Report daily inflows, outflows and cumulative net deposits."""
    return deposits.daily_net_flow(flat_events(spark, data_dir), inflows, outflows)


def capital_flight(
    spark: SparkSession,
    data_dir: str,
    inflows: Sequence[str] = INFLOWS,
    outflows: Sequence[str] = OUTFLOWS,
) -> DataFrame:
    """Report each user's drawdown from their peak balance, and when it reached 50%."""
    return deposits.track_balances(flat_events(spark, data_dir), inflows, outflows)


def warning_lead_times(
    spark: SparkSession, data_dir: str, days: int = early_warning.WARNING_DAYS
) -> DataFrame:
    """Measure how often and how early declining logins, slowing deposits and inactivity predict capital flight."""
    return early_warning.evaluate_signals(flat_events(spark, data_dir), days)


def predict_deposit_lapse(
    spark: SparkSession, data_dir: str, horizon_days: int = 14
) -> DataFrame:
    """Score recent depositors in the holdout set by how likely they are to stop depositing."""
    events = flat_events(spark, data_dir)
    return lapse.predict_lapse(events, latest_time(events), horizon_days)
