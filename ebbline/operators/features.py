"""Point-in-time features and churn labels per user.

Events are first aggregated into a ledger, with one row per user and distinct item:

* a `session`, `purchase` session, `cart` session or `page`, with the time it was first seen;
* a `country` (including null), with the count, engagement and time span of its events.

Every feature derives from a sum, min or max over the ledger rows up to a cutoff. As a result, one scan serves any
number of cutoffs, a stream can update a stored ledger incrementally, and the rows of a high-volume user are
distributed across tasks, which limits skew.

Rows that no cutoff will separate can be pre-aggregated with `aggregate_subtotals` and replaced by the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from ebbline.functions.clock import DAY, micros, whole_units
from ebbline.functions.numbers import bin_index
from ebbline.names import COUNTRY, SESSION, TIME, USER
from ebbline.operators.series import latest_time
from ebbline.sources import schemas

# A user who is inactive for this long is labelled as churned.
HORIZON_HOURS = 48

# Flattened event columns required to compute features.
INPUT_SCHEMA = """
    user_pseudo_id STRING, event_timestamp BIGINT, event_name STRING, ga_session_id BIGINT,
    page_location STRING, engagement_time_msec BIGINT, country STRING"""

LEDGER_SCHEMA = """
    user_pseudo_id STRING, kind STRING, item STRING, first_seen BIGINT, last_seen BIGINT,
    total_events BIGINT, total_engagement_ms BIGINT"""

SUBTOTALS_SCHEMA = """
    user_pseudo_id STRING, country STRING, first_seen BIGINT, last_seen BIGINT, total_events BIGINT,
    total_engagement_ms BIGINT, total_sessions BIGINT, purchase_sessions BIGINT, cart_sessions BIGINT,
    unique_pages_viewed BIGINT"""

# Maps each ledger `kind` to its distinct-count feature.
DISTINCT_COUNTS = {
    "session": "total_sessions",
    "purchase": "purchase_sessions",
    "cart": "cart_sessions",
    "page": "unique_pages_viewed",
}

_SUM_COLUMNS = ("total_events", "total_engagement_ms", *DISTINCT_COUNTS.values())


def build_snapshot(
    events: DataFrame, horizon: int, as_of: int | None = None
) -> DataFrame:
    """Build a mart row for every user seen by `as_of - horizon`. `as_of` defaults to the latest event time."""
    as_of = latest_time(events) if as_of is None else as_of
    return select_mart_columns(snapshots(events, [as_of], horizon))


def snapshots(events: DataFrame, as_of_times: Sequence[int], horizon: int) -> DataFrame:
    """Build mart rows for multiple as-of times in a single scan; see `features_as_of`."""
    observed_events = events.filter(col(TIME) <= micros(max(as_of_times)))
    return features_as_of(
        ledger(observed_events, _epoch(col(TIME), as_of_times, horizon)),
        as_of_times,
        horizon,
    )


def select_mart_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the user mart columns and any `extra_cols`."""
    return df.select(*schemas.column_names(schemas.USER_MART_SCHEMA), *extra_cols)


def ledger(events: DataFrame, epoch: Column | None = None) -> DataFrame:
    """Aggregate `events` into ledger rows. Country rows are split by `epoch` so that none spans a cutoff."""
    event_name = col("event_name")
    session_id = col(SESSION).cast("string")
    session_kind = when(event_name == "purchase", "purchase").when(
        event_name == "add_to_cart", "cart"
    )
    kind_item_pairs = [
        (lit("country"), col("country")),
        (lit("page"), col("page_location")),
        (lit("session"), session_id),
        (session_kind, when(session_kind.isNotNull(), session_id)),
    ]
    exploded = events.filter(col(USER).isNotNull() & col(TIME).isNotNull()).select(
        USER,
        TIME,
        "engagement_time_msec",
        inline(
            array(
                *(
                    struct(kind.alias("kind"), item.alias("item"))
                    for kind, item in kind_item_pairs
                )
            )
        ),
    )
    is_country = col("kind") == "country"
    return (
        exploded.filter(is_country | col("item").isNotNull())
        .groupBy(
            USER,
            "kind",
            "item",
            when(is_country, 0 if epoch is None else epoch).alias("epoch"),
        )
        .agg(
            F.min(TIME).alias("first_seen"),
            F.max(when(is_country, col(TIME))).alias("last_seen"),
            count_if(is_country).alias("total_events"),
            F.sum(when(is_country, col("engagement_time_msec"))).alias(
                "total_engagement_ms"
            ),
        )
        .drop("epoch")
    )


def aggregate_subtotals(
    ledger_df: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Aggregate ledger rows and any `previous` subtotals into one row per user and country."""
    return _aggregate_by_user_country(
        ledger_df if previous is None else previous.unionByName(as_subtotals(ledger_df))
    )


def as_subtotals(ledger_df: DataFrame) -> DataFrame:
    """Convert each ledger row to the subtotals schema. Session and page rows get a null country."""
    kind = col("kind")
    counts = {
        feature: (kind == kind_name).cast("long")
        for kind_name, feature in DISTINCT_COUNTS.items()
    }
    return ledger_df.withColumns(
        {"country": when(kind == "country", col("item")), **counts}
    ).drop("kind", "item")


def features_as_of(
    ledger_df: DataFrame, as_of_times: Sequence[int], horizon: int
) -> DataFrame:
    """Compute the mart columns per user and `as_of`, plus `last_active`, the user's latest event time up to `as_of`.

    Features use only events up to `feature_cutoff` (`as_of - horizon`). Later events affect only the label.
    """
    as_of_col = explode(array(*map(micros, sorted(set(as_of_times)))))
    return features_at(
        ledger_df, as_of_col, _epoch(col("first_seen"), as_of_times, horizon), horizon
    )


def features_at(
    ledger_df: DataFrame, as_of_col: Column, epoch: Column, horizon: int
) -> DataFrame:
    """Compute `features_as_of` with as-of times that may vary by user. Rows in one `epoch` must not span a cutoff."""
    first_seen = col("first_seen")
    as_of = col("as_of")
    cutoff = as_of - micros(horizon)
    # Subtotals have at most one row per user, country and epoch, so repartitioning by user does not risk skew.
    subtotals = (
        ledger_df
        if _are_subtotals(ledger_df)
        else _aggregate_by_user_country(ledger_df, epoch.alias("epoch"))
    ).repartition(USER)
    country_totals = (
        subtotals.withColumn("as_of", as_of_col)
        .filter(first_seen <= as_of)
        .groupBy(USER, "as_of", "country")
        .agg(
            *_total_aggregates(first_seen <= cutoff),
            F.max("last_seen").alias("last_active")
        )
    )
    users = country_totals.groupBy(USER, "as_of").agg(
        *_total_aggregates(lit(True)),
        _most_frequent_country(),
        F.max("last_active").alias("last_active")
    )
    labelled = users.withColumns(
        {
            "churned": (col("last_active") <= cutoff).cast("long"),
            "feature_cutoff": cutoff,
        }
    )
    return _add_derived_features(labelled.filter(first_seen.isNotNull()), cutoff)


def features_to_date(ledger_df: DataFrame) -> DataFrame:
    """Compute features as of each user's latest event. There are no later events, so no label is produced."""
    users = (
        _aggregate_by_user_country(ledger_df)
        .groupBy(USER)
        .agg(*_total_aggregates(lit(True)), _most_frequent_country())
    )
    return _add_derived_features(users, col("last_seen"))


def _epoch(timestamp: Column, as_of_times: Sequence[int], horizon: int) -> Column:
    """Return the index of the interval containing `timestamp`, using the cutoffs and as-of times as boundaries."""
    return bin_index(
        timestamp, sorted({*as_of_times, *(as_of - horizon for as_of in as_of_times)})
    )


def _are_subtotals(df: DataFrame) -> bool:
    return "kind" not in df.columns


def _aggregate_by_user_country(df: DataFrame, *extra_keys: Column) -> DataFrame:
    subtotals = df if _are_subtotals(df) else as_subtotals(df)
    return subtotals.groupBy(USER, "country", *extra_keys).agg(
        *_total_aggregates(lit(True))
    )


def _total_aggregates(condition: Column) -> list[Column]:
    agg_funcs = {
        "first_seen": F.min,
        "last_seen": F.max,
        **dict.fromkeys(_SUM_COLUMNS, F.sum),
    }
    return [
        agg_func(when(condition, col(name))).alias(name)
        for name, agg_func in agg_funcs.items()
    ]


def _most_frequent_country() -> Column:
    """Select the country with the most events, breaking ties by ascending name. Expects one row per country."""
    event_count = col("total_events")
    candidate = when(
        col("country").isNotNull() & (event_count > 0), struct(-event_count, "country")
    )
    return F.min(candidate)["country"].alias(COUNTRY)


def _add_derived_features(users: DataFrame, cutoff: Column) -> DataFrame:
    first_seen = col("first_seen")
    last_seen = col("last_seen")
    sessions = col("total_sessions")
    return users.withColumns(
        {
            "days_since_last_visit": whole_units(cutoff - last_seen, DAY),
            "days_since_first_visit": whole_units(cutoff - first_seen, DAY) + 1,
            "avg_session_duration_seconds": try_divide("total_engagement_ms", sessions)
            / 1000,
            "purchase_rate": try_divide("purchase_sessions", sessions),
            "cart_rate": try_divide("cart_sessions", sessions),
            "sessions_per_day": sessions
            / (whole_units(last_seen - first_seen, DAY) + 1),
        }
    )
