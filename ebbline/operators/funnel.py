"""Ordered funnel analysis and deposit conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    desc,
    element_at,
    inline,
    lag,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from ebbline.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    micros,
    week_start,
    utc_date,
)
from ebbline.functions.events import is_deposit
from ebbline.names import ACTION, DEPOSIT, PRODUCT_STEPS, START_VERIFICATION, TIME, USER
from ebbline.operators import ordered

VERIFY_THEN_DEPOSIT = (START_VERIFICATION, DEPOSIT)

# A verification start counts as abandoned if no deposit follows within this window.
CONVERSION_WINDOW_HOURS = 24

_TIME_BUCKET = 10 * MINUTE


def select_step_events(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """The distinct user, time and business name of the events that are one of `steps`."""
    is_step_event = (
        col(ACTION).isin(*steps) & col(USER).isNotNull() & col(TIME).isNotNull()
    )
    return events.filter(is_step_event).select(USER, TIME, ACTION).distinct()


def compute_step_times(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return one row per user who took the first step. `reached` lists when each step was completed in order.

    A user enters each time bucket at some step, and each entry step determines a single chain of earliest events.
    All other events are pruned per bucket to avoid skew, so no task receives every event of a high-volume user.
    """
    step_indices = range(len(steps))
    bucket_window = Window.partitionBy(USER, "block")
    bucketed = select_step_events(events, steps).withColumn(
        "block", floor_to(col(TIME), _TIME_BUCKET)
    )
    bucket_times = _add_step_times(bucketed, steps, step_indices, bucket_window)
    step_cols = [
        _step_column_name(entry, step)
        for entry in step_indices
        for step in step_indices[entry:]
    ]
    candidates = bucket_times.filter(
        array_contains(array(*step_cols), col(TIME))
    ).select(USER, TIME, ACTION)

    user_times = _add_step_times(candidates, steps, [0], Window.partitionBy(USER))
    users = user_times.groupBy(USER).agg(
        array(*(F.min(_step_column_name(0, step)) for step in step_indices)).alias(
            "reached"
        )
    )
    return users.filter(col("reached")[0].isNotNull())


def weekly_funnel(events: DataFrame, steps: Sequence[str] = PRODUCT_STEPS) -> DataFrame:
    """Compute user count, conversion rate and exact median delay per step, by UTC week of the first step."""
    step_times = col("reached")

    def build_step_struct(index: int) -> Column:
        delay = (
            step_times[index] - step_times[index - 1]
            if index
            else lit(None).cast("long")
        )
        return struct(
            lit(index + 1).alias("step"),
            step_times[index].isNotNull().alias("arrived"),
            delay.alias("delay"),
        )

    delay_histogram = (
        compute_step_times(events, steps)
        .select(
            week_start(utc_date(step_times[0])).alias("cohort_week"),
            inline(array(*map(build_step_struct, range(len(steps))))),
        )
        .groupBy("cohort_week", "step", "delay")
        .agg(count_if("arrived").alias("arrivals"))
    )
    user_count = F.sum("arrivals")
    previous_user_count = lag(user_count).over(
        Window.partitionBy("cohort_week").orderBy("step")
    )
    return (
        ordered.rank_values(
            delay_histogram, ["cohort_week", "step"], "delay", "arrivals"
        )
        .groupBy("cohort_week", "step")
        .agg(
            element_at(lit(list(steps)), col("step")).alias("step_name"),
            user_count.alias("users"),
            try_divide(user_count, previous_user_count).alias("step_rate"),
            (ordered.median("delay") / SECOND).alias("median_seconds"),
        )
    )


def match_deposits(
    events: DataFrame,
    end_time: int,
    conversion_window: int = CONVERSION_WINDOW_HOURS * HOUR,
) -> DataFrame:
    """Match each verification start to the user's next deposit within `conversion_window`, as of `end_time`."""
    latest_first = [desc(TIME), is_deposit().desc()]
    with_next_deposit = ordered.add_window_aggregates(
        select_step_events(events, VERIFY_THEN_DEPOSIT),
        [USER],
        latest_first,
        next_deposit=ordered.min_before(when(is_deposit(), col(TIME))),
    )
    deadline = col(TIME) + micros(conversion_window)
    is_converted = col("next_deposit") <= deadline
    status = (
        when(is_converted, "converted")
        .when(deadline <= micros(end_time), "abandoned")
        .otherwise("pending")
    )
    return with_next_deposit.filter(~is_deposit()).select(
        USER,
        timestamp_micros(TIME).alias("started_at"),
        when(is_converted, timestamp_micros("next_deposit")).alias("deposited_at"),
        status.alias("status"),
    )


def _step_column_name(entry_step: int, step: int) -> str:
    return f"from_{entry_step}_reaches_{step}"


def _add_step_times(
    df: DataFrame, steps: Sequence[str], entry_steps: Sequence[int], window: WindowSpec
) -> DataFrame:
    """Add a column per (entry step, step) pair with the earliest time the step is reached in order within `window`."""
    for step, step_name in enumerate(steps):
        step_times = {}
        for entry in (entry for entry in entry_steps if entry <= step):
            is_in_order = (
                lit(True)
                if entry == step
                else col(TIME) >= col(_step_column_name(entry, step - 1))
            )
            step_times[_step_column_name(entry, step)] = F.min(
                when((col(ACTION) == step_name) & is_in_order, col(TIME))
            ).over(window)
        df = df.withColumns(step_times)
    return df
