"""Flatten nested raw events and quarantine invalid records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    raise_error,
    struct,
    try_to_date,
    when,
)

from ebbline.functions.params import count_key_occurrences, get_param_value
from ebbline.names import ACTION, DATE, SHARD, TIME, USER
from ebbline.sources import schemas

# Maps tracked event names to business names. Unmapped names pass through unchanged.
BUSINESS_NAMES = {
    "purchase": "deposit_money",
    "begin_checkout": "start_kyc_verification",
    "view_item": "view_yield_rates",
    "add_to_cart": "initiate_crypto_buy",
}

# Columns extracted from event parameters: output column -> (parameter key, typed value field).
PARAMETERS = {
    "page_location": ("page_location", "string_value"),
    "ga_session_id": ("ga_session_id", "int_value"),
    "engagement_time_msec": ("engagement_time_msec", "int_value"),
    "deposit_amount_usd": ("value", "int_value"),
}


def flatten_and_validate(
    raw_events: DataFrame,
    business_names: Mapping[str, str] = BUSINESS_NAMES,
    strict: bool = False,
) -> DataFrame:
    """Flatten all events and flag invalid ones, preserving their nested record in `raw_event`.

    Valid and invalid rows share one projection, so a write partitioned by `quarantined` populates the flat table
    and the quarantine in a single pass over the export. With `strict`, the first validation error fails the job.
    """
    is_invalid = col("faults") != ""
    if strict:
        error_message = format_string("rejected event in shard %s: %s", SHARD, "faults")
        is_invalid = when(is_invalid, raise_error(error_message)).otherwise(False)

    event_name = col("event_name")
    business_name = event_name
    for tracked_name, mapped_name in business_names.items():
        business_name = when(event_name == tracked_name, mapped_name).otherwise(
            business_name
        )

    params = col("event_params")
    keys = col("keys")
    return _add_validation_errors(raw_events).select(
        SHARD,
        "event_date",
        DATE,
        TIME,
        event_name,
        business_name.alias(ACTION),
        USER,
        "user_id",
        *(
            get_param_value(params, keys, key)[field].alias(column)
            for column, (key, field) in PARAMETERS.items()
        ),
        col("traffic_source.source").alias("traffic_source"),
        col("traffic_source.medium").alias("traffic_medium"),
        col("geo.country").alias("country"),
        when(is_invalid, col("faults")).alias("faults"),
        when(
            is_invalid, struct(*schemas.column_names(schemas.SHARD_EVENTS_SCHEMA))
        ).alias("raw_event"),
        is_invalid.alias("quarantined"),
    )


def select_valid_events(validated_events: DataFrame, *leading_cols: str) -> DataFrame:
    """Return the valid events, with any `leading_cols` placed before the flat schema columns."""
    return validated_events.filter(~col("quarantined")).select(
        *leading_cols, *schemas.column_names(schemas.FLAT_EVENTS_SCHEMA)
    )


def select_quarantined_events(validated_events: DataFrame) -> DataFrame:
    """Return the full raw record of each quarantined event, with its validation errors in `faults`."""
    return validated_events.filter("quarantined").select(SHARD, "raw_event.*", "faults")


def find_invalid_events(raw_events: DataFrame) -> DataFrame:
    """Return the raw events that fail validation, with their errors in `faults`."""
    return (
        _add_validation_errors(raw_events)
        .filter(col("faults") != "")
        .select(*raw_events.columns, "faults")
    )


def _add_validation_errors(raw_events: DataFrame) -> DataFrame:
    """Add the parsed date, the parameter `keys`, and comma-separated validation errors for both in `faults`."""
    date_str = col("event_date")
    has_valid_format = date_str.rlike(r"\A(?!0000)[0-9]{8}\z")
    parsed_date = when(has_valid_format, try_to_date(date_str, "yyyyMMdd"))
    extracted_keys = sorted(key for key, _ in PARAMETERS.values())
    errors = concat_ws(
        ",",
        when(date_str.isNotNull() & col(DATE).isNull(), "bad_date"),
        *(
            when(count_key_occurrences(col("keys"), key) > 1, f"repeated_{key}")
            for key in extracted_keys
        ),
    )
    return raw_events.withColumns(
        {DATE: parsed_date, "keys": col("event_params.key")}
    ).withColumn("faults", errors)
