"""Sessionize flat events by client session id or by inactivity timeout."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from ebbline.functions.batches import rebatch_by_bytes, group_start_mask
from ebbline.functions.clock import MINUTE, SECOND, floor_to, whole_units
from ebbline.functions.events import is_deposit
from ebbline.names import SESSION, TIME, USER
from ebbline.operators import ordered
from ebbline.operators.joins import deduplicate_by_keys
from ebbline.operators.silence import add_spell_start
from ebbline.session import register_pickle_by_value
from ebbline.sources import schemas

register_pickle_by_value(__name__)

# A single-page session with less engagement time than this is a bounce.
BOUNCE_MS = 1000

# The most frequent event names. This list is only an optimization; other names are still counted exactly.
COMMON_EVENTS = [
    "session_start",
    "first_visit",
    "login",
    "page_view",
    "scroll",
    "user_engagement",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "purchase",
    "withdraw_money",
    "refund",
]

# Number of salt buckets for each user's session ids, to spread a skewed (e.g. cloned) user id across tasks.
_SESSION_SALTS = 256

# Approximate number of bytes a scan task sorts at a time, regardless of its total input size.
_BLOCK_BYTES = 16 * 1024**2

# Sort order (nulls first) that determines the first event of a session.
_FIRST_EVENT_COLUMNS = [TIME, "page_location", "traffic_source", "traffic_medium"]


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null user id and session id."""
    return events.filter(col(USER).isNotNull() & col(SESSION).isNotNull())


def sessionize(events: DataFrame, bounce_ms: int = BOUNCE_MS) -> DataFrame:
    """Build the sessions table: `summarize_sessions` plus an exact distinct count of event names. Supports streaming.

    A plain distinct count would shuffle the wide rows a second time, so common names are encoded in a bitmask.
    Other names are deduplicated separately, unioned with the partial aggregates as narrow rows, and counted.
    """
    position = array_position(lit(COMMON_EVENTS), col("event_name")).cast("int")
    uncommon = deduplicate_by_keys(
        events.filter(position == 0).select(SESSION, USER, "event_name"),
        SESSION,
        USER,
        "event_name",
    )
    event_bit = when(
        position > 0, call_function("shiftleft", lit(1), position)
    ).otherwise(0)
    partials = _preaggregate_sessions(events, event_bit, {}).unionByName(
        uncommon, allowMissingColumns=True
    )
    event_type_count = (bit_count(bit_or("bits")) + count("event_name")).alias(
        "unique_event_types"
    )
    return _merge_partial_sessions(partials, bounce_ms, event_type_count).select(
        schemas.column_names(schemas.SESSIONS_SCHEMA)
    )


def summarize_sessions(
    events: DataFrame, *, bounce_ms: int = BOUNCE_MS, **amounts: Column
) -> DataFrame:
    """Aggregate events by user and session id, including null keys, and sum any integer-valued `amounts`.

    Every metric supports partial aggregation, so even the group of all anonymous events is reduced map-side.
    The landing page and first-touch fields all come from the same earliest event.
    """
    sums = (F.sum(name).alias(name) for name in amounts)
    return _merge_partial_sessions(
        _preaggregate_sessions(events, lit(0), amounts), bounce_ms, *sums
    )


def sequence_sessions(events: DataFrame) -> DataFrame:
    """Number each user's sessions by start time, with the preceding gap and the count of prior deposit sessions."""
    sessions = (
        filter_session_events(events)
        .filter(col(TIME).isNotNull())
        .groupBy(USER, SESSION)
        .agg(
            F.min(TIME).alias("start"),
            F.max(TIME).alias("end"),
            bool_or(is_deposit()).alias("funded"),
        )
    )
    windowed = ordered.add_window_aggregates(
        sessions,
        [USER],
        ["start", SESSION],
        earlier=ordered.sum_before(lit(1)),
        previous=ordered.max_before(struct("start", SESSION, "end")),
        prior_deposit_sessions=ordered.sum_before(col("funded").cast("int")),
    )
    return windowed.select(
        USER,
        SESSION,
        (col("earlier") + 1).alias("session_number"),
        timestamp_micros("start").alias("session_start"),
        timestamp_micros("end").alias("session_end"),
        whole_units(col("start") - col("previous.end"), SECOND).alias("gap_seconds"),
        "prior_deposit_sessions",
    )


def sessionize_by_inactivity(
    events: DataFrame, max_gap: int = 30 * MINUTE
) -> DataFrame:
    """Return one row per visit: a user's consecutive events with no gap longer than `max_gap` microseconds.

    A time bucket of width `max_gap` cannot span two visits, so events are first pre-aggregated into such
    buckets. This bounds a task's rows per user by the time range rather than by that user's event volume.
    """
    valid_events = events.filter(col(USER).isNotNull() & col(TIME).isNotNull())
    partials = valid_events.groupBy(
        USER, SESSION, floor_to(col(TIME), max_gap).alias("block")
    ).agg(
        F.min(TIME).alias("first"),
        F.max(TIME).alias("last"),
        count("*").alias("events"),
        count_if(is_deposit()).alias("deposits"),
    )
    # A session id is new to a visit unless its previous time bucket is in the same visit. Tracking that bucket instead
    # of the id turns the distinct count into a sum. The window and the aggregation share one salted shuffle.
    previous_bucket = lag("block").over(
        Window.partitionBy(USER, "lane", SESSION).orderBy("block")
    )
    buckets = (
        partials.withColumn("lane", pmod(xxhash64(SESSION), _SESSION_SALTS))
        .repartition(USER, "lane")
        .withColumn("seen_in", previous_bucket)
        .groupBy(USER, "lane", "block", "seen_in")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
            F.sum("deposits").alias("deposits"),
            count(SESSION).alias("ids"),
            F.sum(when(col(SESSION).isNull(), col("events")).otherwise(0)).alias(
                "orphans"
            ),
        )
    )
    start = col("spell_start")
    already_counted = col("seen_in") >= floor_to(start, max_gap)
    return (
        add_spell_start(buckets, max_gap)
        .groupBy(USER, start)
        .agg(
            row_number()
            .over(Window.partitionBy(USER).orderBy(start))
            .cast("long")
            .alias("visit_number"),
            timestamp_micros(start).alias("visit_start"),
            timestamp_micros(F.max("last")).alias("visit_end"),
            F.sum("events").alias("total_events"),
            F.sum(when(already_counted, 0).otherwise(col("ids"))).alias("session_ids"),
            F.sum("orphans").alias("orphan_events"),
            (F.sum("deposits") > 0).alias("had_deposit"),
        )
        .drop("spell_start")
    )


def _preaggregate_sessions(
    events: DataFrame, bits: Column, amounts: dict[str, Column]
) -> DataFrame:
    """Return one row per session and Arrow batch, with the bitwise OR of `bits` and the sums of `amounts`.

    Spark cannot hash-aggregate a minimum over strings, so its own partial aggregate would sort a task's entire input.
    """
    amounts = {"engagement": col("engagement_time_msec"), **amounts}
    sum_columns = list(amounts)
    batch_bytes = _BLOCK_BYTES
    projected = events.select(
        SESSION,
        USER,
        *_FIRST_EVENT_COLUMNS,
        is_deposit().alias("funded"),
        bits.alias("bits"),
        *(amount.alias(name) for name, amount in amounts.items()),
    )
    output_fields = [
        projected.select(SESSION, USER, *_FIRST_EVENT_COLUMNS).schema.toDDL(),
        "events BIGINT, bits INT, first BIGINT, last BIGINT, least_page STRING, greatest_page STRING, funded BOOLEAN",
        *(f"`{name}` DECIMAL(38, 0)" for name in sum_columns),
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            yield from _aggregate_block(batch, sum_columns).to_batches()

    partials = projected.mapInArrow(aggregate_batches, ", ".join(output_fields))
    sums = {name: col(name).cast("long") for name in sum_columns}
    return partials.withColumns(
        {"opening": struct(*_FIRST_EVENT_COLUMNS), **sums}
    ).drop(*_FIRST_EVENT_COLUMNS)


def _aggregate_block(batch: pa.RecordBatch, sum_columns: list[str]) -> pa.Table:
    sort_keys = [SESSION, USER, *_FIRST_EVENT_COLUMNS]
    batch = batch.sort_by(
        [(name, "ascending") for name in sort_keys], null_placement="at_start"
    )
    is_group_start = group_start_mask(batch, [SESSION, USER])
    group_offsets = np.flatnonzero(is_group_start)
    # Arrow's grouped `any` can miss a true value among nulls, and its int64 sum overflows silently.
    columns = {
        "run": np.cumsum(is_group_start),
        "time": batch[TIME],
        "page": batch["page_location"],
        "funded": batch["funded"].cast(pa.int8()),
        **{name: batch[name].cast(pa.decimal128(38, 0)) for name in sum_columns},
    }
    aggs = [
        ("time", "min_max"),
        ("page", "min_max"),
        ("funded", "max"),
        *((name, "sum") for name in sum_columns),
    ]
    grouped = (
        pa.table(columns)
        .group_by("run", use_threads=False)
        .aggregate(aggs)
        .flatten()
        .sort_by("run")
    )
    return pa.table(
        {
            **{name: batch[name].take(group_offsets) for name in sort_keys},
            "events": np.diff(group_offsets, append=len(batch)),
            "bits": np.bitwise_or.reduceat(batch["bits"].to_numpy(), group_offsets),
            "first": grouped["time_min_max.min"],
            "last": grouped["time_min_max.max"],
            "least_page": grouped["page_min_max.min"],
            "greatest_page": grouped["page_min_max.max"],
            "funded": grouped["funded_max"].cast(pa.bool_()),
            **{name: grouped[f"{name}_sum"] for name in sum_columns},
        }
    )


def _merge_partial_sessions(
    partials: DataFrame, bounce_ms: int, *extra_aggs: Column
) -> DataFrame:
    start = F.min("first")
    end = F.max("last")
    engagement = F.sum("engagement")
    first_event = F.min("opening")
    is_single_page = coalesce(F.min("least_page") == F.max("greatest_page"), lit(False))
    # The aggregate sorts by its keys, and the numeric session id compares much faster than the user id.
    # Repartitioning first keeps that sort out of the scan tasks.
    by_session = partials.repartition(SESSION, USER).groupBy(SESSION, USER)
    return by_session.agg(
        timestamp_micros(start).alias("session_start"),
        timestamp_micros(end).alias("session_end"),
        engagement.alias("total_engagement_ms"),
        F.sum("events").alias("total_events"),
        first_event["page_location"].alias("landing_page"),
        first_event["traffic_source"].alias("first_touch_source"),
        first_event["traffic_medium"].alias("first_touch_medium"),
        bool_or("funded").alias("had_deposit"),
        (is_single_page & (engagement < bounce_ms)).alias("is_bounce"),
        whole_units(end - start, SECOND).alias("session_duration_seconds"),
        *extra_aggs,
    )
