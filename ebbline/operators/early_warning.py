"""Accuracy and lead time of behavioural early-warning signals for capital flight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from ebbline.functions.events import sum_amount_where, is_deposit, is_login
from ebbline.names import ACTION, DATE, OUTFLOWS, USER
from ebbline.operators.activity import filter_dated_user_events
from ebbline.operators.deposits import has_halved
from ebbline.operators.series import fill_gaps, latest_date

WARNING_DAYS = 14
SIGNALS = ("login_drop", "deposit_slowdown", "silence")


def daily_signals(events: DataFrame, days: int = WARNING_DAYS) -> DataFrame:
    """Return one row per user and day with capital at risk, with a flag per signal and the days `until_flight`.

    Rows run from the user's first positive balance until capital flight (a drawdown of at least 50%). The last
    `days` of the data are excluded so that every row's outcome is known. Events are pre-aggregated per user and
    day, and all windows then share a single shuffle by user.
    """
    day = col(DATE)
    by_user = Window.partitionBy(USER)
    by_day = by_user.orderBy(DATE)
    net_flow = sum_amount_where(is_deposit()) - sum_amount_where(
        col(ACTION).isin(*OUTFLOWS)
    )
    milestones = {
        "funded_day": col("balance") > 0,
        "first_deposit_day": col("deposits") > 0,
        "flight_day": has_halved(col("balance"), col("peak")),
    }
    last_day = least(date_sub(latest_date(events), days), date_sub("flight_day", 1))
    active_days = (
        filter_dated_user_events(events)
        .groupBy(USER, DATE)
        .agg(
            count("*").alias("events"),
            count_if(is_login()).alias("logins"),
            count_if(is_deposit()).alias("deposits"),
            sum_amount_where(is_deposit()).alias("deposit_usd"),
            F.sum(net_flow).over(by_day).alias("balance"),
        )
        .withColumn("peak", F.max("balance").over(by_day))
        .withColumns(
            {
                name: F.min(when(condition, day)).over(by_user)
                for name, condition in milestones.items()
            }
        )
        .filter((col("funded_day") <= last_day) & (day <= last_day))
    )

    def rolling_sum(metric: str, start_offset: int, end_offset: int) -> Column:
        return zeroifnull(
            F.sum(metric).over(by_day.rowsBetween(start_offset, end_offset))
        )

    def has_weekly_drop(metric: str) -> Column:
        return rolling_sum(metric, -6, 0) < rolling_sum(metric, -13, -7)

    has_slowdown = has_weekly_drop("deposit_usd") & coalesce(
        datediff(day, "first_deposit_day") >= 7, lit(False)
    )
    signals = dict(
        zip(
            SIGNALS,
            (
                has_weekly_drop("logins"),
                has_slowdown,
                rolling_sum("events", -1, 0) == 0,
            ),
        )
    )
    return (
        fill_gaps(active_days, [USER, *milestones], DATE, stop=last_day)
        .withColumns(signals)
        .filter(day >= col("funded_day"))
        .select(
            USER,
            day.alias("day"),
            datediff("flight_day", day).alias("until_flight"),
            *SIGNALS,
        )
    )


def evaluate_signals(events: DataFrame, days: int = WARNING_DAYS) -> DataFrame:
    """Compute alert counts, true positives and mean lead time per signal.

    An alert is a true positive if capital flight follows within `days`. Lead time is measured from each user's
    first true positive.
    """
    within_horizon = col("until_flight") <= days

    def aggregate_user_alerts(signal: str) -> Column:
        is_true_positive = col(signal) & within_horizon
        lead_days = F.max(when(is_true_positive, col("until_flight")))
        return struct(
            count_if(signal).alias("alerts"),
            count_if(is_true_positive).alias("right"),
            lead_days.alias("lead"),
        )

    def summarize_signal(signal: str) -> Column:
        return struct(
            lit(signal).alias("signal"),
            zeroifnull(F.sum("cases")).alias("cases"),
            zeroifnull(F.sum("critical")).alias("critical_cases"),
            zeroifnull(F.sum(f"{signal}.alerts")).alias("alerts"),
            zeroifnull(F.sum(f"{signal}.right")).alias("true_alerts"),
            count_if(col("critical") > 0).alias("flight_users"),
            count(f"{signal}.lead").alias("warned_users"),
            avg(f"{signal}.lead").alias("mean_lead_days"),
        )

    counts = count("*").alias("cases"), count_if(within_horizon).alias("critical")
    users = (
        daily_signals(events, days)
        .groupBy(USER)
        .agg(*counts, *(aggregate_user_alerts(name).alias(name) for name in SIGNALS))
    )
    return users.agg(array(*map(summarize_signal, SIGNALS)).alias("ratings")).select(
        inline("ratings")
    )
