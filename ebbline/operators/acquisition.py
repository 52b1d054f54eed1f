"""Traffic metrics by acquisition channel, landing page and exit page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from ebbline.functions.clock import micros
from ebbline.functions.events import is_deposit
from ebbline.names import AMOUNT, TIME, USER
from ebbline.operators import ordered
from ebbline.operators.sessions import filter_session_events, summarize_sessions
from ebbline.sources.scratch import checkpoint


def summarize_channels(events: DataFrame) -> DataFrame:
    """Aggregate sessions, users, deposits and bounce rate per first-touch source and medium."""
    sessions = summarize_sessions(
        filter_session_events(events),
        deposit_usd=zeroifnull(when(is_deposit(), col(AMOUNT))),
    )
    return sessions.groupBy("first_touch_source", "first_touch_medium").agg(
        count("*").alias("sessions"),
        count_distinct(USER).alias("users"),
        count_if("had_deposit").alias("deposit_sessions"),
        (count_if("had_deposit") / count("*")).alias("deposit_rate"),
        F.sum("deposit_usd").alias("deposit_usd"),
        try_divide(count_if("is_bounce"), count("is_bounce")).alias("bounce_rate"),
    )


def summarize_landing_pages(events: DataFrame) -> DataFrame:
    """Compute bounce rate, deposit rate and exact median duration per landing page, ignoring URL query and fragment."""
    duration_counts = (
        summarize_sessions(filter_session_events(events))
        .groupBy(
            _normalize_page_url("landing_page"),
            col("session_duration_seconds").alias("seconds"),
        )
        .agg(
            count("*").alias("all"),
            count("session_duration_seconds").alias("timed"),
            count("is_bounce").alias("measured"),
            count_if("is_bounce").alias("bounced"),
            count_if("had_deposit").alias("funded"),
        )
    )
    sessions = F.sum("all")
    measured_sessions = F.sum("measured")
    bounces = F.sum("bounced")
    return (
        ordered.rank_values(duration_counts, ["page"], "seconds", "timed")
        .groupBy("page")
        .agg(
            sessions.alias("sessions"),
            bounces.alias("bounces"),
            (sessions - measured_sessions).alias("unmeasured"),
            try_divide(bounces, measured_sessions).alias("bounce_rate"),
            (F.sum("funded") / sessions).alias("deposit_rate"),
            ordered.median("seconds").alias("median_duration_seconds"),
        )
    )


def summarize_exit_pages(events: DataFrame, cutoff: int) -> DataFrame:
    """Compute churn rate and lift by each user's last page up to `cutoff`. The page is null if none was viewed."""
    event_time = col(TIME)
    page = col("page_location")
    within_cutoff = event_time <= micros(cutoff)
    users = (
        events.filter(col(USER).isNotNull())
        .groupBy(USER)
        .agg(
            F.max(when(within_cutoff & page.isNotNull(), struct(event_time, page)))[
                "page_location"
            ].alias("last_page"),
            bool_or(within_cutoff).alias("known"),
            bool_and(within_cutoff).alias("churned"),
        )
        .filter("known")
    )
    counts = count("*").alias("users"), count_if("churned").alias("churned_users")
    pages = checkpoint(users.groupBy(_normalize_page_url("last_page")).agg(*counts))
    overall_rate = pages.agg(F.sum("churned_users") / F.sum("users")).scalar()
    churn_rate = col("churned_users") / col("users")
    return pages.withColumns(
        {"churn_rate": churn_rate, "lift": try_divide(churn_rate, overall_rate)}
    )


def _normalize_page_url(url_col: str) -> Column:
    return substring_index(substring_index(url_col, "?", 1), "#", 1).alias("page")
