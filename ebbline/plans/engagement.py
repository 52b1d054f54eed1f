"""Jobs that measure user engagement and the outcomes that follow a decline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.functions.events import is_login
from ebbline.names import ACTION, PRODUCT_STEPS
from ebbline.operators import activity
from ebbline.operators.series import latest_time
from ebbline.sources.inputs import flat_events


def login_frequency_drop(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compare each user's logins in the last week with the week before, as an early churn signal."""
    events = flat_events(spark, data_dir)
    return activity.frequency_drop(
        events, is_login(), "logins", latest_time(events), days
    )


def login_drop_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which weekly login drop thresholds precede a decline in deposits."""
    return activity.deceleration_by_drop(
        flat_events(spark, data_dir), {"logins": is_login()}
    ).drop("signal")


def product_engagement_drop(
    spark: SparkSession,
    data_dir: str,
    actions: Sequence[str] = PRODUCT_STEPS,
    days: int = 7,
) -> DataFrame:
    """Compare each user's event count per product action in the last week with the week before."""
    events = flat_events(spark, data_dir)
    return activity.frequency_drop(
        events,
        col(ACTION).isin(*actions),
        "events",
        latest_time(events),
        days,
        [ACTION],
    )


def engagement_drop_thresholds(
    spark: SparkSession, data_dir: str, actions: Sequence[str] = PRODUCT_STEPS[:-1]
) -> DataFrame:
    """Report which engagement drop thresholds precede a decline in deposits, per product action."""
    signals = {action: col(ACTION) == action for action in actions}
    return activity.deceleration_by_drop(flat_events(spark, data_dir), signals)


def active_user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts, with stickiness and weekly growth."""
    return activity.count_active_users(flat_events(spark, data_dir))


def dormancy_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's new, retained, reactivated and newly dormant users."""
    return activity.weekly_dormancy(flat_events(spark, data_dir))


def dormancy_forecast(spark: SparkSession, data_dir: str, weeks: int = 12) -> DataFrame:
    """Forecast how many current users will be active or dormant in each upcoming week."""
    events = flat_events(spark, data_dir)
    return activity.forecast_dormancy(events, latest_time(events), weeks)
