"""Read and write the raw export as daily shards: one folder per shard, named `events_<suffix>`."""

import re
from collections.abc import Sequence
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    replace,
    struct,
    substr,
    substring_index,
    to_json,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from ebbline.names import SHARD
from ebbline.sources import schemas
from ebbline.sources.files import Folder
from ebbline.sources.frames import create_small_df

PREFIX = "events_"

# Default shard range to load (one week).
FIRST_SHARD = "20210101"
LAST_SHARD = "20210107"

_DAILY_SUFFIX_PATTERN = "[0-9]{8}"


def is_daily_shard() -> Column:
    """Return a predicate that matches rows from finalized daily shards, excluding provisional ones."""
    return col(SHARD).rlike(rf"\A{_DAILY_SUFFIX_PATTERN}\z")


def list_shards(spark: SparkSession, root: str) -> dict[str, str]:
    """Return a mapping of suffix to folder path for the shards under `root`."""
    folder = Folder(spark, root)
    names = folder.names(f"{PREFIX}*")
    return {
        unquote_plus(name.removeprefix(PREFIX)): f"{folder.path}/{name}"
        for name in names
    }


def read_shards(
    spark: SparkSession, root: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Read the shards whose suffix is lexicographically between `first` and `last`, inclusive.

    Folders outside the range are never opened.
    """
    paths = [
        path
        for suffix, path in list_shards(spark, root).items()
        if (first is None or suffix >= first) and (last is None or suffix <= last)
    ]
    return read_folders(spark, paths)


def read_folders(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Validate the schema of each shard folder and read them into a single DataFrame of raw events."""
    if not paths:
        return create_small_df(spark, [], schemas.RAW_EVENTS_SCHEMA)
    for path in paths:
        require_raw_fields(spark, path, schemas.SHARD_EVENTS_SCHEMA)
    return (
        spark.read.schema(schemas.SHARD_EVENTS_SCHEMA)
        .parquet(*paths)
        .select(shard_suffix_from_path().alias(SHARD), "*")
    )


def shard_suffix_from_path() -> Column:
    """Extract the shard suffix from each row's file path, or null if the file is not in a shard folder."""
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    # The suffix is URL-encoded twice: once in the folder name and again in the file URI.
    return when(
        folder.startswith(PREFIX),
        url_decode(url_decode(substr(folder, lit(len(PREFIX) + 1)))),
    )


def folder_signatures(spark: SparkSession, root: str) -> dict[str, str]:
    """Return a digest of each daily shard's file listing, without opening any files."""
    daily_paths = {
        suffix: path
        for suffix, path in list_shards(spark, root).items()
        if re.fullmatch(_DAILY_SUFFIX_PATTERN, suffix)
    }
    return {
        suffix: Folder(spark, path).signature() for suffix, path in daily_paths.items()
    }


def content_signatures(raw_df: DataFrame) -> dict[str, str]:
    """Return a signature for each daily shard, built from its row count and the sum of its row hashes.

    Only one row per day is collected to the driver.
    """
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38)")
    totals_df = (
        raw_df.filter(is_daily_shard()).groupBy(SHARD).agg(count("*"), F.sum(row_hash))
    )
    return {
        suffix: f"{row_count}-rows-{checksum}"
        for suffix, row_count, checksum in totals_df.collect()
    }


def write_shards(raw_df: DataFrame, root: str) -> None:
    """Write raw events to shard folders in a single pass, without a shuffle. `root` must not exist yet."""
    folder_name = concat(lit(PREFIX), replace(url_encode(SHARD), lit("*"), lit("%2A")))
    raw_df.withColumn("folder", folder_name).drop(SHARD).write.partitionBy(
        "folder"
    ).parquet(root)
    folder = Folder(raw_df.sparkSession, root)
    for partition in folder.names("folder=*"):
        folder.rename(partition, unquote(partition.removeprefix("folder=")))


def require_raw_fields(spark: SparkSession, path: str, expected_ddl: str) -> None:
    """Raise on missing or mistyped fields, which a read with an explicit schema would turn into nulls."""
    optional_fields = ("user_properties", "event_params[].value.double_value")
    schemas.require_fields(
        spark.read.parquet(path).schema, expected_ddl, path, optional_fields
    )
