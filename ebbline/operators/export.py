"""Raw export transformations: shard profiling, deduplication, nested parameters and exact amounts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    right,
    size,
    sort_array,
    stack,
    struct,
    timestamp_micros,
    when,
)

from ebbline.functions.params import count_key_occurrences, get_param_value
from ebbline.names import AMOUNT, DEPOSIT, SHARD, TIME, USER

VALUE_FIELDS = ("string_value", "int_value", "double_value")

# Maps each user property set by the app to its typed value field.
USER_PROPERTIES = {
    "plan": "string_value",
    "kyc_level": "int_value",
    "target_yield": "double_value",
}

MONEY_TYPE = "decimal(18,2)"


def describe_shards(raw: DataFrame, first_shard: str, last_shard: str) -> DataFrame:
    """Summarize each shard's size, users, late events and time span, and flag shards in the given inclusive range."""
    event_date = col("event_date")
    is_late = (event_date < right(SHARD, lit(8))) & event_date.rlike(r"\A[0-9]{8}\z")
    return raw.groupBy(SHARD).agg(
        col(SHARD).between(first_shard, last_shard).alias("in_range"),
        count("*").alias("events"),
        count_distinct(USER).alias("users"),
        count_if(col(USER).isNull()).alias("anonymous_events"),
        count_if(is_late).alias("late_events"),
        timestamp_micros(F.min(TIME)).alias("first_event"),
        timestamp_micros(F.max(TIME)).alias("last_event"),
    )


def deduplicate_events(raw: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the minimum shard suffix and adding `copies` and `shards` counts.

    Events have no ID, so the key is every column except the shard. The timestamp comes first because it resolves
    almost every comparison. Aggregation state holds one suffix per shard, regardless of the number of duplicates.
    """
    key_cols = [TIME, *(name for name in raw.columns if name not in (SHARD, TIME))]
    grouped = raw.groupBy(key_cols).agg(
        count("*").alias("copies"), collect_set(SHARD).alias("suffixes")
    )
    deduplicated = grouped.withColumns(
        {SHARD: array_min("suffixes"), "shards": size("suffixes").cast("long")}
    )
    return deduplicated.select(*raw.columns, "copies", "shards")


def unnest_entries(raw: DataFrame) -> DataFrame:
    """Explode event parameters and user properties into rows. An event with neither gets one row with a null entry."""
    params, properties = (
        coalesce(name, array()) for name in ("event_params", "user_properties")
    )
    passthrough_cols = [SHARD, TIME, "event_name", USER]
    entries = raw.withColumn("params", size(params)).select(
        *passthrough_cols,
        "params",
        posexplode_outer(concat(params, properties)).alias("at", "entry"),
    )
    position = col("at")
    property_offset = col("params")
    return entries.select(
        *passthrough_cols,
        when(position < property_offset, "event")
        .when(position >= property_offset, "user")
        .alias("scope"),
        when(position < property_offset, position)
        .otherwise(position - property_offset)
        .alias("entry_position"),
        col("entry.key").alias("param_key"),
        *(col("entry.value")[field].alias(field) for field in VALUE_FIELDS),
    )


def catalog_keys(raw: DataFrame) -> DataFrame:
    """Count occurrences, events with duplicates, and populated value fields per scope, event name and key."""
    stacked = raw.select(
        "event_name",
        stack(
            lit(2), lit("event"), "event_params", lit("user"), "user_properties"
        ).alias("scope", "list"),
    )
    # Sorting makes duplicate keys adjacent, so events can be counted without assigning IDs.
    sorted_arrays = stacked.withColumn("list", sort_array("list"))
    entries = sorted_arrays.select("*", posexplode("list").alias("at", "entry"))
    key = col("entry.key")
    value = col("entry.value")

    def matches_prior_key(offset: int) -> Column:
        return get("list", col("at") - offset)["key"].eqNullSafe(key)

    is_string, is_int, is_double = (value[field].isNotNull() for field in VALUE_FIELDS)
    key_stats = (
        entries.filter(key.isNotNull())
        .groupBy("scope", "event_name", key.alias("param_key"))
        .agg(
            count("*").alias("entries"),
            count_if(~matches_prior_key(1)).alias("events"),
            count_if(matches_prior_key(1) & ~matches_prior_key(2)).alias(
                "repeating_events"
            ),
            count_if(is_string).alias("string_entries"),
            count_if(is_int).alias("int_entries"),
            count_if(is_double).alias("double_entries"),
            count_if(~(is_string | is_int | is_double)).alias("empty_entries"),
        )
    )
    event_counts = raw.groupBy(col("event_name").alias("name")).count()
    joined = key_stats.join(event_counts, col("event_name").eqNullSafe(col("name")))
    return joined.select(
        *key_stats.columns, (col("events") / col("count")).alias("coverage")
    )


def latest_properties(
    raw: DataFrame, properties: Mapping[str, str] = USER_PROPERTIES
) -> DataFrame:
    """Return the latest value of each property per user, breaking timestamp ties by the greatest value."""
    entries = raw.dropna(subset=USER).select(
        USER, TIME, inline_outer("user_properties")
    )

    def get_latest_entry(key: str, field: str) -> Column:
        value = col("value")[field]
        is_candidate = (col("key") == key) & value.isNotNull() & col(TIME).isNotNull()
        return F.max(when(is_candidate, struct(TIME, value.alias("value")))).alias(key)

    latest_entries = entries.groupBy(USER).agg(
        *(get_latest_entry(key, field) for key, field in properties.items())
    )
    updated_at = array_max(array(*(col(key)[TIME] for key in properties)))
    return latest_entries.select(
        USER,
        *(col(key)["value"].alias(key) for key in properties),
        timestamp_micros(updated_at).alias("updated_at"),
    )


def extract_exact_amounts(raw: DataFrame) -> DataFrame:
    """Return events with exactly one `value` parameter, casting its int or double field to a two-place decimal."""
    params = col("event_params")
    keys = col("event_params.key")
    with_value = raw.filter(count_key_occurrences(keys, "value") == 1).withColumn(
        "value", get_param_value(params, keys, "value")
    )
    int_value = col("value.int_value")
    double_value = col("value.double_value")
    is_int = int_value.isNotNull()
    amount = when(is_int, int_value.try_cast(MONEY_TYPE)).otherwise(
        double_value.try_cast(MONEY_TYPE)
    )
    return with_value.select(
        SHARD,
        TIME,
        "event_name",
        USER,
        coalesce(col("event_name").isin("purchase", DEPOSIT), lit(False)).alias(
            "is_deposit"
        ),
        int_value.alias(AMOUNT),
        amount.alias("amount"),
        when(amount.isNull(), "none")
        .when(is_int, "int")
        .otherwise("double")
        .alias("amount_slot"),
    )
