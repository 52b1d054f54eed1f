"""Incremental refresh of the user mart, with preview, staleness and reconciliation reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from ebbline.functions.clock import DAY, ceil_to, micros, whole_units
from ebbline.names import TIME, USER
from ebbline.operators import features
from ebbline.operators.joins import filter_to_users
from ebbline.sources.schemas import column_names

# A refresh recomputes users who were active within this window.
LOOKBACK_HOURS = 24

# Absolute tolerance for treating two doubles as unchanged.
_TOLERANCE = 1e-9


def daily_refresh_times(events: DataFrame, end_time: int, days: int) -> list[int]:
    """Return the latest event time visible to a refresh on each of the `days` days up to `end_time`."""
    if days < 1:
        raise ValueError("days must be at least 1")
    event_time = col(TIME)
    max_exprs = [
        F.max(when(event_time <= micros(end_time - offset * DAY), event_time))
        for offset in range(1, days)
    ]
    earlier_times = events.agg(*max_exprs).first() if max_exprs else ()
    return sorted({end_time, *earlier_times} - {None})


def replay_refreshes(
    events: DataFrame, refresh_times: Sequence[int], horizon: int, lookback: int
) -> DataFrame:
    """Return the mart rows that would result from refreshing at each of `refresh_times` in order.

    A refresh reads only events and overwrites entire rows, so the last refresh of each user determines the result.
    All refreshes can therefore be computed from one scan and merged in one step.
    """
    recent_events = events.filter(col(TIME) > micros(min(refresh_times) - lookback))
    return last_refresh(
        features.snapshots(
            _get_user_histories(events, recent_events), refresh_times, horizon
        ),
        lookback,
    )


def last_refresh(snapshots: DataFrame, lookback: int) -> DataFrame:
    """Return each user's latest snapshot with activity within `lookback`, including its `feature_cutoff`."""
    eligible = snapshots.filter(col("last_active") > col("as_of") - micros(lookback))
    ranked = eligible.withColumn(
        "recency", row_number().over(Window.partitionBy(USER).orderBy(desc("as_of")))
    )
    return features.select_mart_columns(
        ranked.filter(col("recency") == 1), "feature_cutoff"
    )


def daily_ledger(events: DataFrame, horizon: int, day_length: int) -> DataFrame:
    """Build a ledger bucketed so that no row spans the feature cutoff of an end-of-day refresh."""
    return features.ledger(events, ceil_to(col(TIME) + micros(horizon), day_length))


def last_daily_refresh(
    ledger: DataFrame, end_time: int, horizon: int, day_length: int
) -> DataFrame:
    """Return each user's mart row as of the end of their last active day, or `end_time` if that day is incomplete.

    `ledger` combines any number of daily ledgers up to `end_time - horizon` with ledgers of later events.
    """
    first_seen = col("first_seen")
    is_country = col("kind") == "country"
    merged = ledger.groupBy(
        USER, "kind", "item", when(is_country, first_seen).alias("apart")
    ).agg(
        F.min(first_seen).alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("total_events").alias("total_events"),
        F.sum("total_engagement_ms").alias("total_engagement_ms"),
    )
    as_of = least(
        F.max(ceil_to(col("last_seen"), day_length)).over(Window.partitionBy(USER)),
        micros(end_time),
    )
    effective_from = first_seen + micros(horizon)
    epoch = struct(
        ceil_to(effective_from, day_length), effective_from <= micros(end_time)
    )
    return features.select_mart_columns(
        features.features_at(merged, as_of, epoch, horizon)
    )


def preview_refresh(
    events: DataFrame, mart: DataFrame, end_time: int, horizon: int, lookback: int
) -> DataFrame:
    """Dry-run a refresh at `end_time`, reporting the action and changed columns for each recently active user."""
    recent_events = events.filter(
        col(USER).isNotNull() & (col(TIME) > micros(end_time - lookback))
    )
    snapshot = features.build_snapshot(
        _get_user_histories(events, recent_events), horizon, end_time
    )
    comparison = (
        recent_events.groupBy(USER)
        .agg(count("*").alias("recent_events"))
        .join(snapshot.select(USER, struct("*").alias("new")), USER, "left")
        .join(mart.select(USER, struct("*").alias("old")), USER, "left")
    )
    new, old = col("new"), col("old")

    def has_changed(name: str, dtype: str) -> Column:
        not_equal = ~new[name].eqNullSafe(old[name])
        return (
            coalesce(F.abs(new[name] - old[name]) > _TOLERANCE, not_equal)
            if dtype == "double"
            else not_equal
        )

    changed_cols = concat_ws(
        ",",
        *(
            when(has_changed(name, dtype), name)
            for name, dtype in snapshot.drop(USER).dtypes
        )
    )
    action = (
        when(new.isNull(), "too_new").when(old.isNull(), "insert").otherwise("update")
    )
    return comparison.select(
        USER,
        "recent_events",
        action.alias("action"),
        when(action == "update", changed_cols).alias("changed_columns"),
    )


def audit_staleness(
    events: DataFrame, mart: DataFrame, end_time: int, horizon: int, lookback: int
) -> DataFrame:
    """Compare each user's stored and recomputed churn label and recency, and flag users the next refresh covers."""
    event_time = col(TIME)
    cutoff = micros(end_time - horizon)
    recomputed = (
        events.filter(col(USER).isNotNull())
        .groupBy(USER)
        .agg(
            whole_units(
                cutoff - F.max(when(event_time <= cutoff, event_time)), DAY
            ).alias("recency"),
            (F.max(event_time) <= cutoff).cast("long").alias("fresh_churned"),
            (F.max(event_time) > micros(end_time - lookback)).alias("due"),
        )
        .filter(col("recency").isNotNull())
    )
    stored_label = col("churned")
    fresh_label = col("fresh_churned")
    recency_gap = col("recency") - col("days_since_last_visit")
    status = (
        when(stored_label.isNull(), "missing")
        .when(fresh_label.isNull(), "no_history")
        .when(stored_label != fresh_label, "stale_label")
        .when(recency_gap != 0, "stale_recency")
        .otherwise("agrees")
    )
    return recomputed.join(mart, USER, "full").select(
        USER,
        status.alias("status"),
        stored_label.alias("stored_churned"),
        fresh_label,
        recency_gap.alias("recency_gap_days"),
        coalesce("due", lit(False)).alias("next_refresh_fixes"),
    )


def reconcile_users(
    events: DataFrame, sessions: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return event counts, session counts and mart values for every user in any input, including the null user."""
    count_cols = "flat_rows", "session_rows", "session_events"
    mart_cols = (
        "first_seen",
        "last_seen",
        "total_events",
        "days_since_first_visit",
        "churned",
    )
    session_counts = sessions.select(
        USER, lit(1).alias("session_rows"), col("total_events").alias("session_events")
    )
    return (
        events.select(USER, lit(1).alias("flat_rows"))
        .unionByName(session_counts, allowMissingColumns=True)
        .unionByName(mart.select(USER, *mart_cols), allowMissingColumns=True)
        .groupBy(USER)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
            *(F.max(name).alias(name) for name in mart_cols)
        )
    )


def _get_user_histories(events: DataFrame, users: DataFrame) -> DataFrame:
    return filter_to_users(events.select(column_names(features.INPUT_SCHEMA)), users)
