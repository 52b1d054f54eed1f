"""Deposit velocity, cohorts and net flows.

Events are aggregated per user and day before applying window functions, so each user's partition has one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    first,
    greatest,
    lag,
    lit,
    max_by,
    sha2,
    struct,
    timestamp_micros,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from ebbline.functions.clock import HOUR, floor_to, week_start, whole_units
from ebbline.functions.events import sum_amount_where, is_deposit
from ebbline.names import ACTION, AMOUNT, DATE, INFLOWS, OUTFLOWS, TIME, USER
from ebbline.operators.activity import filter_dated_user_events
from ebbline.operators.joins import deduplicate_by_keys
from ebbline.operators.series import fill_gaps, latest_date, global_window


def compute_velocity(events: DataFrame, days: int = 7) -> DataFrame:
    """Compute each depositor's daily deposits and their trailing mean, from the first deposit to the latest date."""
    return _trailing_sums(events, days).select(
        USER,
        "day",
        "deposits",
        "deposit_usd",
        (col("trailing_deposits") / days).alias("count_velocity"),
        (col("trailing_usd") / days).alias("usd_velocity"),
    )


def compute_deceleration(events: DataFrame, days: int = 7) -> DataFrame:
    """Compare each depositor's velocity with the prior window and count the consecutive days it has been lower."""
    by_day = Window.partitionBy(USER).orderBy("day")
    current_usd = col("trailing_usd")
    prior_usd = col("prior_usd")
    last_non_slowing_day = F.max(
        when(prior_usd.isNull() | (current_usd >= prior_usd), col("day"))
    ).over(by_day)
    with_prior = _trailing_sums(events, days).withColumn(
        "prior_usd", lag(current_usd, days).over(by_day)
    )
    return with_prior.select(
        USER,
        "day",
        (current_usd / days).alias("usd_velocity"),
        (prior_usd / days).alias("prior_usd_velocity"),
        ((current_usd - prior_usd) / days).alias("velocity_change"),
        datediff("day", last_non_slowing_day).cast("long").alias("slowing_days"),
    ).filter(col("prior_usd_velocity").isNotNull())


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly user and dollar retention for cohorts defined by the week of first deposit."""
    user_weeks = (
        filter_dated_user_events(events)
        .filter(is_deposit())
        .groupBy(USER, week_start(DATE).alias("week"))
        .agg(zeroifnull(F.sum(AMOUNT)).alias("usd"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(USER)))
    )
    cohort_weeks = user_weeks.groupBy("cohort_week", "week").agg(
        count("*").alias("depositors"), F.sum("usd").alias("deposit_usd")
    )
    by_cohort = Window.partitionBy("cohort_week").orderBy("week")
    cohort_size = first("depositors").over(by_cohort)
    initial_usd = first("deposit_usd").over(by_cohort)
    return fill_gaps(
        cohort_weeks, ["cohort_week"], "week", step=7, stop=latest_date(events)
    ).select(
        "cohort_week",
        whole_units(datediff("week", "cohort_week"), 7)
        .cast("int")
        .alias("weeks_since"),
        cohort_size.alias("cohort_users"),
        "depositors",
        (col("depositors") / cohort_size).alias("user_retention"),
        "deposit_usd",
        when(initial_usd > 0, col("deposit_usd") / initial_usd).alias("usd_retention"),
    )


def daily_net_flow(
    events: DataFrame,
    inflows: Sequence[str] = INFLOWS,
    outflows: Sequence[str] = OUTFLOWS,
) -> DataFrame:
    """Compute inflow, outflow and cumulative net flow for every day in the event history."""
    is_inflow = col(ACTION).isin(*inflows)
    is_outflow = col(ACTION).isin(*outflows)
    daily = (
        events.filter(col(DATE).isNotNull())
        .groupBy(col(DATE).alias("day"))
        .agg(
            sum_amount_where(is_inflow).alias("inflow_usd"),
            sum_amount_where(is_outflow).alias("outflow_usd"),
            count_if((is_inflow | is_outflow) & col(AMOUNT).isNull()).alias(
                "unpriced_events"
            ),
        )
    )
    net_flow = col("inflow_usd") - col("outflow_usd")
    return fill_gaps(daily, [], "day").select(
        "day",
        "inflow_usd",
        "outflow_usd",
        net_flow.alias("net_usd"),
        F.sum(net_flow).over(global_window().orderBy("day")).alias("running_net_usd"),
        "unpriced_events",
    )


def hourly_net_flow(
    events: DataFrame,
    inflows: Sequence[str] = INFLOWS,
    outflows: Sequence[str] = OUTFLOWS,
) -> DataFrame:
    """Aggregate inflows and outflows per UTC hour and country, deduplicating identical rows. Supports streaming."""
    is_inflow = col(ACTION).isin(*inflows)
    is_outflow = col(ACTION).isin(*outflows)
    transactions = _deduplicate(
        events.filter((is_inflow | is_outflow) & col(TIME).isNotNull())
    )
    return transactions.groupBy(
        timestamp_micros(floor_to(col(TIME), HOUR)).alias("hour_start"), "country"
    ).agg(
        count_if(is_inflow).alias("inflows"),
        count_if(is_outflow).alias("outflows"),
        sum_amount_where(is_inflow).alias("inflow_usd"),
        sum_amount_where(is_outflow).alias("outflow_usd"),
        (sum_amount_where(is_inflow) - sum_amount_where(is_outflow)).alias("net_usd"),
    )


def track_balances(
    events: DataFrame,
    inflows: Sequence[str] = INFLOWS,
    outflows: Sequence[str] = OUTFLOWS,
) -> DataFrame:
    """Compute each user's final and peak end-of-day balance, max drawdown, and first day at least 50% below peak."""
    signed_amount = when(col(ACTION).isin(*inflows), col(AMOUNT)).otherwise(
        -col(AMOUNT)
    )
    by_day = Window.partitionBy(USER).orderBy(DATE)
    balances = (
        filter_dated_user_events(events)
        .filter(col(ACTION).isin(*inflows, *outflows) & col(AMOUNT).isNotNull())
        .groupBy(USER, DATE)
        .agg(F.sum(F.sum(signed_amount)).over(by_day).alias("balance"))
        .withColumn(
            "earlier_peak",
            F.max("balance").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    day = col(DATE)
    balance = col("balance")
    peak = col("earlier_peak")
    return balances.groupBy(USER).agg(
        max_by(balance, day).alias("net_usd"),
        F.max(balance).alias("peak_usd"),
        F.max(when(peak.isNull() | (balance > peak), day)).alias("peak_day"),
        greatest(F.max(peak - balance), lit(0)).alias("max_drawdown_usd"),
        F.min(when(has_halved(balance, peak), day)).alias("flight_day"),
    )


def has_halved(balance: Column, peak: Column) -> Column:
    """Check whether `balance` is at most half of a positive `peak`."""
    return (peak > 0) & (balance <= whole_units(peak, 2))


def _deduplicate(events: DataFrame) -> DataFrame:
    """Deduplicate by row hash, so streaming state stores a digest instead of the full event."""
    digest = unhex(sha2(to_json(struct(*events.columns)), 256))
    return deduplicate_by_keys(events.withColumn("digest", digest), "digest")


def _trailing_sums(events: DataFrame, days: int) -> DataFrame:
    daily = (
        filter_dated_user_events(events)
        .filter(is_deposit())
        .groupBy(USER, col(DATE).alias("day"))
        .agg(
            count("*").alias("deposits"), zeroifnull(F.sum(AMOUNT)).alias("deposit_usd")
        )
    )
    window = Window.partitionBy(USER).orderBy("day").rowsBetween(1 - days, 0)
    return fill_gaps(daily, [USER], "day", stop=latest_date(events)).withColumns(
        {
            "trailing_deposits": F.sum("deposits").over(window),
            "trailing_usd": F.sum("deposit_usd").over(window),
        }
    )
