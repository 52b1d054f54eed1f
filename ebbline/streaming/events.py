"""Streams that ingest raw events from a single table or from per-shard folders."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter

from ebbline.names import SHARD
from ebbline.operators import flatten
from ebbline.sources import schemas, shards
from ebbline.sources.files import Folder
from ebbline.sources.warehouse import live_history
from ebbline.streaming.base import BatchStream, Stream


class _RawStream(Stream):
    reads = schemas.RAW_EVENTS_SCHEMA

    def prepare(self, input_df: DataFrame) -> DataFrame:
        return super().prepare(
            input_df.withColumn(SHARD, coalesce(shards.shard_suffix_from_path(), SHARD))
        )


class FlatEventsStream(_RawStream):
    """Flattens events from daily shards and appends each to the valid or the quarantined partition.

    Both partitions share one file sink, whose commit log guarantees exactly-once writes across them. Downstream
    streams can consume that log by using this stream's path as their source.
    """

    def sink(self, events_df: DataFrame) -> DataStreamWriter:
        return (
            _flatten_daily_events(events_df)
            .writeStream.format("parquet")
            .partitionBy("quarantined")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        return flatten.select_valid_events(self._screened(), SHARD)

    def read_quarantine(self) -> DataFrame:
        return flatten.select_quarantined_events(self._screened())

    def _screened(self) -> DataFrame:
        return self.spark.read.schema(schemas.VALIDATED_EVENTS_SCHEMA).parquet(
            self.path
        )


class HistoryStream(_RawStream, BatchStream):
    """Like `FlatEventsStream`, but appends to a table seeded by a batch load, which a file sink does not support."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.history = live_history(spark, path)

    def load(self, flat_events_df: DataFrame) -> None:
        """Seed the table with already flattened events. Does nothing if it has been seeded before."""
        self.history.write(
            flat_events_df.withColumn("quarantined", lit(False)).to(
                self.history.schema
            ),
            "history",
        )

    def process(self, batch_df: DataFrame, tag: str) -> None:
        self.history.write(_flatten_daily_events(batch_df), tag)

    def read(self) -> DataFrame:
        return flatten.select_valid_events(self.history.read(), SHARD)


class ShardDeliveryStream(_RawStream, BatchStream):
    """Splits incoming rows from a single raw table into shard folders, matched by the `folders` glob."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._root = Folder(spark, path)
        self.folders = f"{self._root.path}/delivery-*/{shards.PREFIX}*"

    def process(self, batch_df: DataFrame, tag: str) -> None:
        if not self._root.names(f"delivery-{tag}"):
            staging_folder = f"attempt-{uuid.uuid4().hex}"
            shards.write_shards(batch_df, f"{self._root.path}/{staging_folder}")
            self._root.rename(staging_folder, f"delivery-{tag}")

    def read(self) -> DataFrame:
        return shards.read_folders(
            self.spark,
            [self.folders] if Folder(self.spark, self.folders).size() else [],
        )


def _flatten_daily_events(events_df: DataFrame) -> DataFrame:
    return flatten.flatten_and_validate(events_df.filter(shards.is_daily_shard()))
