"""Jobs that ingest and profile the raw export."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.names import SHARD, TIME, USER
from ebbline.operators import export, flatten
from ebbline.plans.history import EventHistory
from ebbline.plans.stages import PipelineRun
from ebbline.sources import inputs, shards
from ebbline.sources.shards import FIRST_SHARD, LAST_SHARD
from ebbline.sources.warehouse import Warehouse


def flatten_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_shard: str = FIRST_SHARD,
    last_shard: str = LAST_SHARD,
    strict: bool = False,
) -> DataFrame:
    """Flatten a range of shards and overwrite the flat events table.

    Events with an invalid date or a duplicate parameter are quarantined, or fail the job if `strict` is set.
    """
    raw = inputs.raw_events(spark, data_dir, first_shard, last_shard)
    return PipelineRun(Warehouse(spark, out_dir)).flatten(raw, strict)


def append_new_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new and changed daily shards into the event history, and count seeded and added events per day.

    The latest of these shards is then reloaded, because the export may still have been writing it.
    """
    history = EventHistory(Warehouse(spark, out_dir))
    history.adopt(inputs.flat_events(spark, data_dir))
    if outdated := history.outdated(inputs.shard_signatures(spark, data_dir)):
        latest = max(outdated)
        history.load(
            inputs.raw_events(spark, data_dir, min(outdated), latest), outdated
        )
        history.load(
            inputs.raw_events(spark, data_dir, latest, latest),
            {latest: outdated[latest]},
        )
    return history.daily_counts()


def shard_inventory(
    spark: SparkSession,
    data_dir: str,
    first_shard: str = FIRST_SHARD,
    last_shard: str = LAST_SHARD,
) -> DataFrame:
    """Report the size, time range and late-arriving events of each shard directory."""
    raw = shards.read_shards(spark, inputs.shard_folders(spark, data_dir))
    return export.describe_shards(raw, first_shard, last_shard)


def quarantine_bad_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the full raw records that flattening would reject from any shard, and list their validation errors."""
    stored = Warehouse(spark, out_dir).replace(
        "quarantine", flatten.find_invalid_events(inputs.raw_events(spark, data_dir))
    )
    return stored.select(SHARD, "event_date", TIME, "event_name", USER, "faults")


def drop_resent_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and write the raw events, and return each event's delivery count and shard count."""
    deduplicated = export.deduplicate_events(inputs.raw_events(spark, data_dir))
    stored = Warehouse(spark, out_dir).replace("unique_events", deduplicated)
    return stored.select(
        SHARD, "event_date", TIME, "event_name", USER, "user_id", "copies", "shards"
    )


def unnest_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest all event parameters and user properties into one long-format table."""
    return export.unnest_entries(inputs.raw_events(spark, data_dir))


def param_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event type's keys and the value fields they populate, to show what flattening misses."""
    return export.catalog_keys(inputs.raw_events(spark, data_dir))


def latest_user_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest plan, verification level and target yield."""
    return export.latest_properties(inputs.raw_events(spark, data_dir))


def recover_fractional_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract amounts with cent precision, including fractional amounts that are null in the flat table."""
    return export.extract_exact_amounts(inputs.raw_events(spark, data_dir))
