"""Gaps-and-islands analysis of user inactivity.

An activity interval is a span of one user's events, from `first` to `last`, with no gap above a threshold.
A spell (an island) is a maximal activity interval, separated from its neighbours by longer gaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from ebbline.functions.clock import HOUR, floor_to, micros
from ebbline.names import TIME, USER


def build_activity_intervals(events: DataFrame, max_gap: int) -> DataFrame:
    """Aggregate events into one interval per user and time bucket, sized so no gap within it exceeds `max_gap`."""
    buckets = events.filter(col(USER).isNotNull() & col(TIME).isNotNull()).groupBy(
        USER, floor_to(col(TIME), max_gap).alias("block")
    )
    return buckets.agg(F.min(TIME).alias("first"), F.max(TIME).alias("last")).drop(
        "block"
    )


def add_spell_start(intervals: DataFrame, max_gap: int) -> DataFrame:
    """Add the start time of each interval's spell. Intervals may overlap or be duplicated."""
    running_window = Window.partitionBy(USER).orderBy("first")
    is_spell_start = coalesce(_gap_before() > micros(max_gap), lit(True))
    marked = intervals.withColumn("spell_start", when(is_spell_start, col("first")))
    return marked.withColumn("spell_start", F.max("spell_start").over(running_window))


def merge_into_spells(intervals: DataFrame, max_gap: int) -> DataFrame:
    """Merge intervals into spells, with the start time of the user's following spell in `next`."""
    by_spell = add_spell_start(intervals, max_gap).groupBy(
        USER, col("spell_start").alias("first")
    )
    user_window = Window.partitionBy(USER).orderBy("first")
    return by_spell.agg(F.max("last").alias("last")).withColumn(
        "next", lead("first").over(user_window)
    )


def compare_horizons(
    events: DataFrame, end_time: int, horizons_hours: Sequence[int], lookback: int
) -> DataFrame:
    """Count churned, refreshed (active within `lookback`) and returned users for each candidate churn horizon."""
    users = (
        build_activity_intervals(events, min(horizons_hours) * HOUR)
        .withColumn("pause", _gap_before())
        .groupBy(USER)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("pause").alias("longest_pause"),
        )
    )

    def summarize_horizon(hours: int) -> Column:
        horizon = hours * HOUR
        eligible = col("first") <= micros(end_time - horizon)
        churned = col("last") <= micros(end_time - horizon)
        refreshed = col("last") > micros(end_time - lookback)
        return struct(
            lit(hours).alias("horizon_hours"),
            count_if(eligible).alias("users"),
            count_if(churned).alias("churned_users"),
            try_divide(count_if(churned), count_if(eligible)).alias("churn_rate"),
            count_if(eligible & refreshed).alias("refreshed_users"),
            count_if(churned & refreshed).alias("refreshed_churned"),
            count_if(col("longest_pause") > micros(horizon)).alias("returned_users"),
        )

    return users.agg(
        array(*map(summarize_horizon, horizons_hours)).alias("horizons")
    ).select(inline("horizons"))


def _gap_before() -> Column:
    preceding_window = (
        Window.partitionBy(USER)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return col("first") - F.max("last").over(preceding_window)
