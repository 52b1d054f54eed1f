"""User activity metrics: login frequency, active users and dormancy."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from ebbline.functions.clock import DAY, WEEK, micros, week_start, whole_units
from ebbline.functions.events import sum_amount_where, is_deposit
from ebbline.names import DATE, TIME, USER
from ebbline.operators.series import fill_gaps, latest_date, global_window


def filter_dated_user_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null user and date."""
    return events.filter(col(USER).isNotNull() & col(DATE).isNotNull())


def count_recent_and_prior(
    condition: Column, end: int, days: int = 7
) -> tuple[Column, Column]:
    """Return aggregates counting events that match `condition` in the `days` up to `end` and in the prior period."""

    def count_in_period(period_end: int) -> Column:
        return count_if(
            condition
            & (col(TIME) > micros(period_end - days * DAY))
            & (col(TIME) <= micros(period_end))
        )

    return count_in_period(end), count_in_period(end - days * DAY)


def frequency_drop(
    events: DataFrame,
    condition: Column,
    metric_name: str,
    end: int,
    days: int = 7,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compare matching event counts in the `days` up to `end` with the prior period, per user and `group_cols`."""
    in_range = (col(TIME) > micros(end - 2 * days * DAY)) & (col(TIME) <= micros(end))
    recent, prior = count_recent_and_prior(condition, end, days)
    return (
        events.filter(condition & in_range & col(USER).isNotNull())
        .groupBy(USER, *group_cols)
        .agg(
            recent.alias(f"recent_{metric_name}"),
            prior.alias(f"prior_{metric_name}"),
            (recent / days).alias("recent_per_day"),
            (prior / days).alias("prior_per_day"),
            ((prior - recent) / days).alias("drop_per_day"),
            try_divide(prior - recent, prior).alias("drop_share"),
        )
    )


def count_active_users(events: DataFrame) -> DataFrame:
    """Compute exact distinct user counts over trailing 1-, 7- and 28-day windows for each day.

    For any given day, only a user's most recent active day is counted. This turns the distinct counts into
    sums, which can be pre-aggregated across users before being exploded over the days of each window.
    """
    day = col("day")
    next_active_day = lead(day).over(Window.partitionBy(USER).orderBy(day))
    interval_counts = (
        filter_dated_user_events(events)
        .select(USER, col(DATE).alias("day"))
        .distinct()
        .select(day, least(datediff(next_active_day, day), lit(28)).alias("for_days"))
        .groupBy(day, "for_days")
        .count()
    )
    age = col("age")
    daily = (
        interval_counts.withColumn(
            "age", explode(sequence(lit(0), col("for_days") - 1))
        )
        .groupBy(date_add(day, age).alias("day"))
        .agg(
            *(
                F.sum(when(age < n, col("count")).otherwise(0)).alias(f"active_{n}d")
                for n in (1, 7, 28)
            )
        )
    )
    last_day = F.max(when(col("active_1d") > 0, day)).over(global_window())
    observed_days = (
        daily.withColumn("last_day", last_day)
        .filter(day <= col("last_day"))
        .drop("last_day")
    )
    return fill_gaps(observed_days, [], "day").withColumns(
        {
            "stickiness": try_divide("active_1d", "active_28d"),
            "weekly_growth": col("active_7d")
            - lag("active_7d", 7).over(global_window().orderBy(day)),
        }
    )


def weekly_dormancy(events: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and newly dormant users per calendar week."""
    week = col("week_start")
    gap_days = datediff(week, lag(week).over(Window.partitionBy(USER).orderBy(week)))
    weekly = (
        filter_dated_user_events(events)
        .select(USER, week_start(DATE).alias("week_start"))
        .distinct()
        .withColumn("days_away", gap_days)
        .groupBy(week)
        .agg(
            count("*").alias("active_users"),
            count_if(col("days_away").isNull()).alias("new_users"),
            count_if(col("days_away") == 7).alias("retained_users"),
            count_if(col("days_away") > 7).alias("reactivated_users"),
        )
    )
    by_week = global_window().orderBy(week)
    previously_active = lag("active_users", default=0).over(by_week)
    dormant = previously_active - col("retained_users")
    return (
        fill_gaps(weekly, [], "week_start", step=7)
        .withColumns(
            {
                "newly_dormant_users": dormant,
                "dormancy_rate": try_divide(dormant, previously_active),
            }
        )
        .withColumn(
            "dormancy_rate_change",
            col("dormancy_rate") - lag("dormancy_rate").over(by_week),
        )
    )


def forecast_dormancy(
    events: DataFrame, end: int, weeks: int = 12, max_inactive_weeks: int = 4
) -> DataFrame:
    """Forecast user counts by weeks of inactivity, using a Markov chain with the observed weekly return rates."""
    weeks_back = col("weeks_back")
    next_active = lag(weeks_back).over(Window.partitionBy(USER).orderBy(weeks_back))
    # Each active week starts an interval that ends when the user returns or is right-censored at the latest week.
    intervals = (
        events.filter(col(USER).isNotNull() & (col(TIME) <= micros(end)))
        .select(USER, whole_units(micros(end) - col(TIME), WEEK).alias("weeks_back"))
        .distinct()
        .select(
            (weeks_back - zeroifnull(next_active)).alias("length"),
            next_active.isNotNull().alias("ended"),
        )
    )
    length = col("length")
    has_ended = col("ended")

    def estimate_return_rate(state: int) -> Column:
        weeks_at_risk = when(
            length > state, length - state if state == max_inactive_weeks else 1
        )
        returned = has_ended & (least(length - 1, lit(max_inactive_weeks)) == state)
        return zeroifnull(try_divide(count_if(returned), F.sum(weeks_at_risk)))

    def count_current_users(state: int) -> Column:
        return count_if(
            ~has_ended & (least(length, lit(max_inactive_weeks)) == state)
        ).cast("double")

    def advance_one_week(users: Column, _: Column) -> Column:
        returning = [users[state] * col("rates")[state] for state in states]
        inactive = [users[state] - returning[state] for state in states]
        return array(sum(returning), *inactive[:-2], inactive[-2] + inactive[-1])

    states = range(max_inactive_weeks + 1)
    chain = intervals.agg(
        array(*map(estimate_return_rate, states)).alias("rates"),
        array(*map(count_current_users, states)).alias("now"),
    )
    forecast = chain.withColumn(
        "weeks_ahead", explode(sequence(lit(0), lit(weeks)))
    ).withColumn(
        "users",
        aggregate(array_repeat(lit(0), col("weeks_ahead")), "now", advance_one_week),
    )
    return forecast.select(
        "*", posexplode("rates").alias("silent_weeks", "return_rate")
    ).select(
        "weeks_ahead",
        "silent_weeks",
        "return_rate",
        get("users", "silent_weeks").alias("expected_users"),
    )


def deceleration_by_drop(events: DataFrame, signals: Mapping[str, Column]) -> DataFrame:
    """Compute how often deposits fall in the two weeks after a signal's weekly event count drops, by drop size."""
    user_weeks = (
        filter_dated_user_events(events)
        .filter(reduce(or_, signals.values(), is_deposit()))
        .groupBy(USER, unix_date(week_start(DATE)).alias("monday"))
        .agg(
            sum_amount_where(is_deposit()).alias("usd"),
            *(count_if(condition).alias(name) for name, condition in signals.items()),
        )
    )

    def sum_weeks_ahead(metric: str, first_week: int, last_week: int) -> Column:
        window = (
            Window.partitionBy(USER)
            .orderBy("monday")
            .rangeBetween(7 * first_week, 7 * last_week)
        )
        return zeroifnull(F.sum(metric).over(window))

    # Anchor each case on the week before the drop: it has signal events, so it is guaranteed to have a row.
    def classify_drop(signal: str) -> Column:
        current_count = col(signal)
        next_count = sum_weeks_ahead(signal, 1, 1)
        band = (
            when(next_count >= current_count, "no_drop")
            .when(2 * next_count >= current_count, "up_to_half")
            .when(next_count > 0, "over_half")
            .otherwise("stopped")
        )
        return struct(
            lit(signal).alias("signal"), when(current_count > 0, band).alias("band")
        )

    cases = user_weeks.withColumns(
        {
            "drops": array(*map(classify_drop, signals)),
            "before": sum_weeks_ahead("usd", 0, 1),
            "after": sum_weeks_ahead("usd", 2, 3),
        }
    )
    is_fully_observed = col("monday") + 27 <= unix_date(latest_date(events))
    decelerated_count = count_if(col("after") < col("before"))
    return (
        cases.filter((col("before") > 0) & is_fully_observed)
        .select("before", "after", inline("drops"))
        .filter(col("band").isNotNull())
        .groupBy("signal", "band")
        .agg(
            count("*").alias("cases"),
            decelerated_count.alias("decelerated"),
            (decelerated_count / count("*")).alias("deceleration_rate"),
            F.sum("before").alias("usd_before"),
            F.sum("after").alias("usd_after"),
        )
    )
