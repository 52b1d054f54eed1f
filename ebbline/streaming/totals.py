"""Streaming aggregations backed by Spark's state store. Changed rows are upserted after each micro-batch.

There is no watermark, so an event updates its session or hourly total no matter how late it arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ebbline.names import SESSION, USER
from ebbline.operators.deposits import hourly_net_flow
from ebbline.operators.sessions import sessionize
from ebbline.sources import schemas
from ebbline.sources.tables import UpsertTable
from ebbline.streaming.base import Stream, foreach_batch

HOURLY_FLOWS_SCHEMA = """
    hour_start TIMESTAMP, country STRING, inflows BIGINT, outflows BIGINT,
    inflow_usd BIGINT, outflow_usd BIGINT, net_usd BIGINT"""


class SessionsStream(Stream):
    """Sessionizes incoming events and upserts the results into the sessions table."""

    reads = """
        user_pseudo_id STRING, ga_session_id BIGINT, event_timestamp BIGINT, event_name STRING,
        fintech_event_name STRING, page_location STRING, engagement_time_msec BIGINT,
        traffic_source STRING, traffic_medium STRING"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.sessions = UpsertTable(
            spark, path, schemas.SESSIONS_SCHEMA, [SESSION, USER]
        )

    def sink(self, events_df: DataFrame) -> DataStreamWriter:
        return _upsert_changes(sessionize(events_df), self.sessions)

    def read(self) -> DataFrame:
        return self.sessions.read()


class HourlyFlowStream(Stream):
    """Maintains hourly inflow and outflow totals per country, deduplicating redelivered events."""

    reads = schemas.FLAT_EVENTS_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.totals = UpsertTable(
            spark, path, HOURLY_FLOWS_SCHEMA, ["hour_start", "country"]
        )

    def sink(self, events_df: DataFrame) -> DataStreamWriter:
        return _upsert_changes(hourly_net_flow(events_df), self.totals)

    def read(self) -> DataFrame:
        return self.totals.read()


def _upsert_changes(aggregated_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    def upsert_batch(changes_df: DataFrame, tag: str) -> None:
        if table.find(tag):
            # The batch is already written, but Spark commits its state only if the batch is fully consumed.
            changes_df.write.format("noop").mode("append").save()
        else:
            table.write(changes_df, tag)

    return foreach_batch(aggregated_df, upsert_batch)
