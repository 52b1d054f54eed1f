"""Readers that load the input tables of a data directory with their declared schemas.

Each table is a file or directory named `<name>.parquet`. A version published by a job in the same data
directory takes precedence, so one job's `out_dir` can be the next job's `data_dir`.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.names import SHARD
from ebbline.sources import schemas, shards
from ebbline.sources.catalog import quoted
from ebbline.sources.files import Folder
from ebbline.sources.scratch import scratch_path
from ebbline.sources.tables import MARKER_GLOB, Table, latest_version_sql
from ebbline.sources.warehouse import (
    CHURN_MODEL,
    LIVE_FLAT_EVENTS,
    LIVE_HISTORY,
    Warehouse,
    live_history,
)


class Source(NamedTuple):
    """A table's files, directories or glob patterns, and its base path for partition discovery."""

    paths: list[str]
    base_path: str | None = None

    @classmethod
    def of(cls, table: Table) -> "Source":
        return cls(table.paths(), table.root.path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def raw_events(
    spark: SparkSession,
    data_dir: str,
    first_shard: str | None = None,
    last_shard: str | None = None,
) -> DataFrame:
    """Read nested events for an inclusive shard range from the raw table, falling back to shard directories."""
    if is_sharded(spark, data_dir):
        return shards.read_shards(spark, data_dir, first_shard, last_shard)
    path = table_path(data_dir, "raw_events")
    shards.require_raw_fields(spark, path, schemas.RAW_EVENTS_SCHEMA)
    raw_df = spark.read.schema(schemas.RAW_EVENTS_SCHEMA).parquet(path)
    if first_shard is not None:
        raw_df = raw_df.filter(col(SHARD) >= first_shard)
    if last_shard is not None:
        raw_df = raw_df.filter(col(SHARD) <= last_shard)
    return raw_df


def raw_event_files(spark: SparkSession, data_dir: str) -> Source:
    """Return the raw event source: either shard directories or a single table."""
    sharded = is_sharded(spark, data_dir)
    return Source(
        [
            (
                f"{data_dir}/{shards.PREFIX}*"
                if sharded
                else table_path(data_dir, "raw_events")
            )
        ]
    )


def shard_signatures(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return a fingerprint of each daily shard for change detection."""
    if is_sharded(spark, data_dir):
        return shards.folder_signatures(spark, data_dir)
    return shards.content_signatures(raw_events(spark, data_dir))


def shard_folders(spark: SparkSession, data_dir: str) -> str:
    """Return the root of the shard directories. A single raw table is first split into shards in scratch space."""
    if is_sharded(spark, data_dir):
        return data_dir
    root = scratch_path(spark, "shards")
    shards.write_shards(raw_events(spark, data_dir), root)
    return root


def flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat events located by `flat_event_files`, excluding quarantined rows."""
    source = flat_event_files(spark, data_dir)
    if source.base_path is None:
        return spark.read.schema(schemas.FLAT_EVENTS_SCHEMA).parquet(*source.paths)
    validated_events = (
        spark.read.schema(schemas.VALIDATED_EVENTS_SCHEMA)
        .option("basePath", source.base_path)
        .parquet(*source.paths)
    )
    return validated_events.filter(~col("quarantined")).select(
        schemas.column_names(schemas.FLAT_EVENTS_SCHEMA)
    )


def flat_event_files(spark: SparkSession, data_dir: str) -> Source:
    """Return the most complete source available: incremental history, then the input table, then flattened shards."""
    warehouse = Warehouse(spark, data_dir)
    input_path = table_path(data_dir, "flat_events")
    for history in (
        warehouse.event_history(),
        live_history(spark, warehouse.path(LIVE_HISTORY)),
    ):
        if history.versions():
            return Source.of(history)
    if not Folder(spark, input_path).exists():
        stream_path = warehouse.path(LIVE_FLAT_EVENTS)
        if Folder(spark, stream_path).exists():
            return Source([stream_path], stream_path)
        if warehouse.latest_load().versions():
            return Source.of(warehouse.latest_load())
    return Source([input_path])


def user_mart(
    spark: SparkSession, data_dir: str, missing_ok: bool = False
) -> DataFrame:
    """Read the per-user features and churn labels written by previous runs."""
    table = Warehouse(spark, data_dir).user_mart()
    path = table_path(data_dir, "user_mart")
    if table.versions() or (missing_ok and not Folder(spark, path).exists()):
        return table.read().select(schemas.column_names(schemas.USER_MART_SCHEMA))
    return spark.read.schema(schemas.USER_MART_SCHEMA).parquet(path)


def model_weights(
    spark: SparkSession, data_dir: str, missing_ok: bool = False
) -> DataFrame:
    """Read the stored churn model coefficients. Externally trained models have no standard errors or notes."""
    table = Warehouse(spark, data_dir).churn_model()
    path = table_path(data_dir, "model_weights")
    if table.versions() or (missing_ok and not Folder(spark, path).exists()):
        return table.read()
    return spark.read.schema(schemas.TRAINED_WEIGHTS_SCHEMA).parquet(path)


def model_weights_query(spark: SparkSession, data_dir: str) -> str:
    """Build SQL that resolves the `model_weights` source at query time, even if the first model is trained later."""

    def build_weights_glob(model_pattern: str) -> str:
        return f"{Folder(spark, data_dir).absolute_path()}/{{model_weights.parquet,{CHURN_MODEL}/{model_pattern}}}"

    version_expr = f"try_cast(regexp_extract(_metadata.file_path, '/{CHURN_MODEL}/version=([0-9]+)/[^/]*$') AS BIGINT)"
    return (
        f"WITH published AS ({latest_version_sql(build_weights_glob(MARKER_GLOB))}) "
        f"SELECT {', '.join(schemas.column_names(schemas.MODEL_WEIGHTS_SCHEMA))} FROM parquet.{quoted(build_weights_glob('version=*'))} "
        f"WHERE {version_expr} <=> (SELECT number FROM published)"
    )


def is_sharded(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the raw events are stored in one directory per shard rather than in a single table."""
    if Folder(spark, table_path(data_dir, "raw_events")).exists():
        return False
    if not shards.list_shards(spark, data_dir):
        raise FileNotFoundError(
            f"{data_dir} holds neither raw_events.parquet nor {shards.PREFIX}* folders"
        )
    return True
