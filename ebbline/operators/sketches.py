"""Approximate aggregations using sketches whose size does not grow with the number of users or events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    make_interval,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_date,
    when,
    xxhash64,
)

from ebbline.functions.clock import week_start
from ebbline.names import DATE, USER
from ebbline.operators.activity import filter_dated_user_events
from ebbline.operators.series import global_window
from ebbline.operators.sessions import filter_session_events, summarize_sessions

# Sketches of 2^14 entries have a relative standard error of about 0.8%.
SKETCH_BITS = 14

SESSION_MEASURES = ("session_duration_seconds", "total_engagement_ms", "total_events")
HEAVY_DIMENSIONS = (USER, "user_id", "page_location")


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of users per day and country."""
    sketch = hll_sketch_agg("user", SKETCH_BITS).alias("sketch")
    return _hashed_users(events).groupBy(col(DATE).alias("day"), "country").agg(sketch)


def estimate_active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over trailing windows by merging daily sketches."""
    country_window = Window.partitionBy("country").orderBy(unix_date("day"))

    def estimate_trailing_users(days: int) -> Column:
        merged = hll_union_agg("sketch").over(country_window.rangeBetween(1 - days, 0))
        return hll_sketch_estimate(merged).alias(f"active_{days}d")

    return sketches.select("day", "country", *map(estimate_trailing_users, window_days))


def weekly_user_sketches(events: DataFrame) -> DataFrame:
    """Build one theta sketch of users per week. Unlike HyperLogLog sketches, these can be intersected."""
    sketch = theta_sketch_agg("user", SKETCH_BITS).alias("sketch")
    return _hashed_users(events).groupBy(week_start(DATE).alias("week")).agg(sketch)


def estimate_week_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the user overlap between each week and every later week. Joins on week, avoiding a user-level join."""
    exploded_weeks = sketches.withColumn(
        "last_week", F.max("week").over(global_window())
    ).select(
        col("week").alias("first_week"),
        col("sketch").alias("first"),
        explode(sequence("week", "last_week", make_interval(weeks=lit(1)))).alias(
            "later_week"
        ),
    )
    week_pairs = exploded_weeks.filter(col("first_week") < col("later_week")).join(
        sketches.toDF("later_week", "later"), "later_week"
    )
    first_users = theta_sketch_estimate("first")
    later_users = theta_sketch_estimate("later")
    overlap = least(
        theta_sketch_estimate(theta_intersection("first", "later")),
        first_users,
        later_users,
    )
    return week_pairs.select(
        "first_week",
        "later_week",
        first_users.alias("first_users"),
        later_users.alias("later_users"),
        overlap.alias("both_users"),
        (overlap / first_users).alias("retention"),
    )


def session_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 of each session measure per first-touch medium, with rank error up to 1/`accuracy`."""
    sessions = summarize_sessions(filter_session_events(events))
    measures = sessions.unpivot(
        "first_touch_medium", SESSION_MEASURES, "measure", "value"
    )
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        measures.filter(col("value").isNotNull())
        .groupBy("first_touch_medium", "measure")
        .agg(
            count("*").alias("sessions"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
        )
    )


def heavy_hitters(
    events: DataFrame,
    dimensions: Sequence[str] = HEAVY_DIMENSIONS,
    share: float = 0.005,
) -> DataFrame:
    """Return the values of each dimension that account for at least `share` of all events.

    The first pass finds candidates using a fixed number of counters per dimension, with no false negatives. The
    second counts only those candidates, so the long tail of ids and pages is never shuffled.
    """
    candidates = events.freqItems(list(dimensions), share).first()

    def mask_non_candidates(name: str, values: list) -> Column:
        return when(
            col(name).isin([value for value in values if value is not None]), col(name)
        ).alias(name)

    counts = (
        events.select(*map(mask_non_candidates, dimensions, candidates))
        .unpivot([], list(dimensions), "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(count("*").alias("events"))
        .withColumn(
            "event_share",
            col("events") / F.sum("events").over(Window.partitionBy("dimension")),
        )
    )
    return counts.filter(
        col("dimension_value").isNotNull() & (col("event_share") >= share)
    )


def _hashed_users(events: DataFrame) -> DataFrame:
    """Hash user ids so that empty strings, which sketches ignore, are still counted."""
    return filter_dated_user_events(events).withColumn("user", xxhash64(USER))
