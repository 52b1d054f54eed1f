"""Discrete-time survival analysis: lifespans in weeks, life tables, and user-week rows for hazard models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lit,
    product,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from ebbline.functions.clock import DAY, WEEK, micros, whole_units
from ebbline.functions.events import sum_amount_where, is_deposit, is_login
from ebbline.names import ACTION, AMOUNT, COUNTRY, TIME, UNKNOWN, USER
from ebbline.operators.funnel import VERIFY_THEN_DEPOSIT, compute_step_times
from ebbline.operators.joins import salted_join
from ebbline.operators.series import fill_gaps
from ebbline.sources.scratch import checkpoint

# The 95th percentile of the chi-square distribution with one degree of freedom.
CHI_SQUARE_95 = 3.841459


def duration() -> Column:
    """Return a mart user's last week at risk: the week of their last event if churned, otherwise the cutoff week."""
    until_churn = whole_units(col("last_seen") - col("first_seen"), WEEK) + 1
    until_cutoff = ceil(col("days_since_first_visit") / 7)
    weeks = when(col("churned") == 1, until_churn).otherwise(until_cutoff)
    return greatest(weeks, lit(1)).cast("int").alias("duration")


def expand_periods(mart: DataFrame) -> DataFrame:
    """Expand the mart to one row per user and week at risk, with the outcome on each user's last row."""
    periods = _mart_lifespans(mart).withColumn(
        "period", explode(sequence(lit(1), "duration"))
    )
    is_last = col("period") == col("duration")
    churned = col("churned") == 1
    return periods.select(
        USER,
        "period",
        timestamp_micros(col("first_seen") + (col("period") - 1) * micros(WEEK)).alias(
            "period_start"
        ),
        (is_last & churned).cast("int").alias("churn_event"),
        (is_last & ~churned).alias("censored"),
        COUNTRY,
    )


def life_table(
    lifespans: DataFrame, group_key: str, event_observed: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute Kaplan-Meier estimates per `group_key` and period. Each `duration` is censored unless `event_observed`.

    At-risk counts are a reverse cumulative sum of exits per period, which avoids exploding users into
    periods. `extra_aggs` are computed over the users who exit in each period.
    """
    exits = lifespans.groupBy(group_key, col("duration").alias("period")).agg(
        count_if(event_observed).alias("events"),
        count_if(~event_observed).alias("censored_users"),
        *extra_aggs,
    )
    ascending_window = Window.partitionBy(group_key).orderBy("period")
    descending_window = Window.partitionBy(group_key).orderBy(desc("period"))
    return (
        fill_gaps(exits, [group_key], "period", start=lit(1))
        .withColumn(
            "at_risk",
            F.sum(col("events") + col("censored_users")).over(descending_window),
        )
        .withColumn("hazard", col("events") / col("at_risk"))
        .withColumn("survival", product(1 - col("hazard")).over(ascending_window))
    )


def country_curves(mart: DataFrame) -> DataFrame:
    """Compute survival curves per country and overall (null country), with Greenwood standard errors."""
    with_overall = _mart_lifespans(mart).withColumn(
        COUNTRY, explode(array(COUNTRY, lit(None)))
    )
    at_risk = col("at_risk")
    events = col("events")
    survival = col("survival")
    greenwood_sum = F.sum(try_divide("hazard", at_risk - events)).over(
        Window.partitionBy(COUNTRY).orderBy("period")
    )
    return life_table(with_overall, COUNTRY, col("churned") == 1).select(
        COUNTRY,
        "period",
        at_risk,
        events.alias("churn_events"),
        "censored_users",
        "hazard",
        survival,
        when(survival > 0, survival * sqrt(greenwood_sum)).alias("standard_error"),
    )


def logrank_by_country(mart: DataFrame) -> DataFrame:
    """Run a log-rank test of each country against all other users."""
    period_window = Window.partitionBy("period")
    table = life_table(_mart_lifespans(mart), COUNTRY, col("churned") == 1).withColumns(
        {
            "all_at_risk": F.sum("at_risk").over(period_window),
            "all_events": F.sum("events").over(period_window),
        }
    )
    at_risk = col("all_at_risk")
    events = col("all_events")
    share = col("at_risk") / at_risk
    variance = try_divide(
        events * share * (1 - share) * (at_risk - events), at_risk - 1
    )
    return (
        table.groupBy(COUNTRY)
        .agg(
            F.max("at_risk").alias("users"),
            F.sum("events").alias("observed"),
            F.sum(events * share).alias("expected"),
            zeroifnull(F.sum(variance)).alias("variance"),
        )
        .withColumn(
            "chi_square",
            try_divide((col("observed") - col("expected")) ** 2, "variance"),
        )
        .withColumn("significant", col("chi_square") > CHI_SQUARE_95)
    )


def funding_curve(
    events: DataFrame, end_time: int, steps: Sequence[str] = VERIFY_THEN_DEPOSIT
) -> DataFrame:
    """Estimate the cumulative conversion rate to the last of `steps`, by days since the first step."""
    started_at = col("reached")[0]
    funded_at = col("reached")[len(steps) - 1]
    days = whole_units(coalesce(funded_at, micros(end_time)) - started_at, DAY) + 1
    durations = compute_step_times(events, steps).withColumns(
        {"everyone": lit(0), "duration": days.cast("int")}
    )
    return life_table(durations, "everyone", funded_at.isNotNull()).select(
        col("period").alias("day_number"),
        "at_risk",
        col("events").alias("funded_users"),
        "censored_users",
        (1 - col("survival")).alias("funded_share"),
    )


def value_by_medium(events: DataFrame, end_time: int, horizon: int) -> DataFrame:
    """Estimate user lifetime value by acquisition medium: USD deposited per week at risk times expected weeks."""
    cutoff = micros(end_time - horizon)
    deposit_usd = sum_amount_where(is_deposit() & (col(TIME) <= cutoff)).alias("usd")
    users = _lifespans(
        _event_spans(events, end_time, cutoff, ["traffic_medium"], deposit_usd),
        cutoff,
        F.min(struct("first_seen", "traffic_medium"))["traffic_medium"].alias(
            "segment"
        ),
        F.sum("usd").alias("usd"),
    )
    table = life_table(
        users.fillna({"segment": UNKNOWN}),
        "segment",
        col("churned") == 1,
        F.sum("usd").alias("usd"),
    )
    prior_survival = lag("survival", default=1.0).over(
        Window.partitionBy("segment").orderBy("period")
    )
    usd_per_week = F.sum("usd") / F.sum("at_risk")
    return (
        table.withColumn("entering", prior_survival)
        .groupBy("segment")
        .agg(
            F.max("at_risk").alias("users"),
            F.sum("at_risk").alias("weeks_at_risk"),
            F.sum("usd").alias("deposit_usd"),
            usd_per_week.alias("usd_per_week"),
            F.sum("entering").alias("expected_weeks"),
            (usd_per_week * F.sum("entering")).alias("lifetime_value_usd"),
        )
    )


def covariate_panel(events: DataFrame, end_time: int, horizon: int) -> DataFrame:
    """Build one row per user and tenure week, with the outcome and lagged login and deposit covariates."""
    cutoff = micros(end_time - horizon)
    is_relevant = (is_login() | is_deposit()) & (col(TIME) <= cutoff)
    spans = _event_spans(
        events, end_time, cutoff, [], count_if(is_relevant).alias("rows")
    )
    users = checkpoint(_lifespans(spans, cutoff, F.sum("rows").alias("rows")))

    # Weeks are relative to each user's first event, so events must be joined to users before aggregation.
    user_events = events.filter(is_relevant & col(USER).isNotNull()).select(
        USER, TIME, "event_name", ACTION, AMOUNT
    )
    tenure_week = zeroifnull(whole_units(col(TIME) - col("first_seen"), WEEK)) + 1
    user_keys = [USER, "duration", "churned"]
    weekly = (
        salted_join(user_events, users, USER, size="rows", how="right")
        .groupBy(*user_keys, tenure_week.cast("int").alias("period"))
        .agg(
            count_if(is_login()).alias("logins"),
            count_if(is_deposit()).alias("deposits"),
            sum_amount_where(is_deposit()).alias("usd"),
        )
    )

    def lag_measure(measure: str, weeks: int = 1) -> Column:
        return lag(measure, weeks, 0).over(
            Window.partitionBy(*user_keys).orderBy("period")
        )

    is_last = col("period") == col("duration")
    churned = col("churned") == 1
    return fill_gaps(
        weekly, user_keys, "period", start=lit(1), stop=col("duration")
    ).select(
        USER,
        "period",
        (is_last & churned).cast("int").alias("churn_event"),
        lag_measure("logins").alias("prior_logins"),
        lag_measure("deposits").alias("prior_deposits"),
        lag_measure("usd").alias("prior_deposit_usd"),
        (lag_measure("logins") < lag_measure("logins", 2))
        .cast("int")
        .alias("login_dropped"),
        (is_last & ~churned).alias("censored"),
    )


def _mart_lifespans(mart: DataFrame) -> DataFrame:
    return mart.select(USER, "first_seen", "churned", COUNTRY, duration()).fillna(
        {COUNTRY: UNKNOWN}
    )


def _event_spans(
    events: DataFrame,
    end_time: int,
    cutoff: Column,
    keys: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    event_time = col(TIME)
    return (
        events.filter(col(USER).isNotNull() & (event_time <= micros(end_time)))
        .groupBy(USER, *keys)
        .agg(
            F.min(event_time).alias("first_seen"),
            F.max(when(event_time <= cutoff, event_time)).alias("last_seen"),
            F.max(event_time).alias("last_active"),
            *extra_aggs,
        )
    )


def _lifespans(spans: DataFrame, cutoff: Column, *extra_aggs: Column) -> DataFrame:
    """Compute user lifespans as of `cutoff`, skipping the expensive distinct counts of a full snapshot."""
    users = spans.groupBy(USER).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        (whole_units(cutoff - F.min("first_seen"), DAY) + 1).alias(
            "days_since_first_visit"
        ),
        (F.max("last_active") <= cutoff).cast("long").alias("churned"),
        *extra_aggs,
    )
    return users.filter(col("last_seen").isNotNull()).select("*", duration())
