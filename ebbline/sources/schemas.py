"""Schemas of the input and output tables. Times are epoch microseconds."""

from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, StructType

_ENTRIES_TYPE = """ARRAY<STRUCT<
    key: STRING, value: STRUCT<string_value: STRING, int_value: BIGINT, double_value: DOUBLE>>>"""

SHARD_EVENTS_SCHEMA = f"""
    event_date STRING, event_timestamp BIGINT, event_name STRING, user_pseudo_id STRING, user_id STRING,
    event_params {_ENTRIES_TYPE}, user_properties {_ENTRIES_TYPE},
    traffic_source STRUCT<source: STRING, medium: STRING>, geo STRUCT<country: STRING>"""

RAW_EVENTS_SCHEMA = f"table_suffix STRING, {SHARD_EVENTS_SCHEMA}"

FLAT_EVENTS_SCHEMA = """
    event_date STRING, event_date_parsed DATE, event_timestamp BIGINT, event_name STRING,
    fintech_event_name STRING, user_pseudo_id STRING, user_id STRING, page_location STRING,
    ga_session_id BIGINT, engagement_time_msec BIGINT, deposit_amount_usd BIGINT,
    traffic_source STRING, traffic_medium STRING, country STRING"""

VALIDATED_EVENTS_SCHEMA = f"""
    table_suffix STRING, {FLAT_EVENTS_SCHEMA}, faults STRING, raw_event STRUCT<{SHARD_EVENTS_SCHEMA}>,
    quarantined BOOLEAN"""

SESSIONS_SCHEMA = """
    user_pseudo_id STRING, ga_session_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP,
    total_engagement_ms BIGINT, unique_event_types BIGINT, total_events BIGINT, landing_page STRING,
    first_touch_source STRING, first_touch_medium STRING, had_deposit BOOLEAN, is_bounce BOOLEAN,
    session_duration_seconds BIGINT"""

USER_MART_SCHEMA = """
    user_pseudo_id STRING, first_seen BIGINT, last_seen BIGINT, total_sessions BIGINT, total_events BIGINT,
    total_engagement_ms BIGINT, purchase_sessions BIGINT, cart_sessions BIGINT, unique_pages_viewed BIGINT,
    primary_country STRING, days_since_last_visit BIGINT, days_since_first_visit BIGINT,
    avg_session_duration_seconds DOUBLE, purchase_rate DOUBLE, cart_rate DOUBLE, sessions_per_day DOUBLE,
    churned BIGINT"""

MODEL_WEIGHTS_SCHEMA = "model_version BIGINT, processed_input STRING, category STRING, weight DOUBLE, p_value DOUBLE"

# A trained model also stores each weight's standard error, or a note explaining why the weight is missing.
TRAINED_WEIGHTS_SCHEMA = f"{MODEL_WEIGHTS_SCHEMA}, standard_error DOUBLE, note STRING"

HAZARD_WEIGHTS_SCHEMA = (
    "term STRING, weight DOUBLE, p_value DOUBLE, standard_error DOUBLE, note STRING"
)


class SchemaError(ValueError):
    """Raised when a required input field is missing or has the wrong type."""


def column_names(schema: str) -> list[str]:
    """Return the top-level column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).fieldNames()


def require_fields(
    actual_schema: StructType,
    expected_ddl: str,
    source: str,
    optional: tuple[str, ...] = (),
) -> None:
    """Raise `SchemaError` if a leaf field of `expected_ddl` is missing or has the wrong type in `actual_schema`.

    Fields whose path starts with an `optional` prefix may be absent.
    """
    actual_types = dict(_iter_leaf_fields(actual_schema))
    errors = []
    for path, expected_type in _iter_leaf_fields(StructType.fromDDL(expected_ddl)):
        if path not in actual_types and not path.startswith(optional):
            errors.append(f"{path} is missing")
        elif actual_types.get(path, expected_type) != expected_type:
            errors.append(f"{path} is {actual_types[path]}, not {expected_type}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def _iter_leaf_fields(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type.simpleString()
