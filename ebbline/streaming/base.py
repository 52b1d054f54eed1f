"""Base classes and helpers for file-source streams that can be safely stopped and restarted at any time."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbline.session import overridden
from ebbline.sources.files import Folder
from ebbline.sources.schemas import column_names

MAX_BATCH_BYTES = 256 * 1024**3

# Late events are always accepted, so state is never evicted. Use RocksDB to keep it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_CHECKPOINT = "_stream"
_BATCH_TAG = "batch-"


class Stream(ABC):
    """Maintains a table from incoming Parquet files. The table and its checkpoint are both stored under `path`."""

    # DDL schema of the required input columns.
    reads: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)

    @abstractmethod
    def sink(self, events_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a streaming DataFrame from any source, without starting it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""

    def prepare(self, input_df: DataFrame) -> DataFrame:
        """Filter out any quarantined rows and select the required input columns."""
        return input_df.filter("quarantined IS NOT TRUE").select(
            column_names(self.reads)
        )

    def settle(self) -> None:
        """Apply changes to inputs other than the events. Called after the stream has caught up and stopped."""

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        *,
        max_bytes: int = MAX_BATCH_BYTES,
        max_files: int | None = None,
        partitions: int | None = None,
        base_path: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on `input_path`, triggering every `interval`, or with `availableNow` if unset.

        Micro-batch size is limited by `max_files` if given, otherwise by `max_bytes`; neither affects the results.
        `base_path` is the root for partition discovery. `partitions` and the state store settings are defaults
        that do not override values already set on the session.
        """
        folder = Folder(self.spark, self.path)
        if not folder.names(_CHECKPOINT) and folder.names(
            f"_published/*-{_BATCH_TAG}*"
        ):
            # Batch IDs would restart at 0, so new batches would be skipped as already written.
            raise RuntimeError(
                f"{self.path} has lost its checkpoint; build the table again in a new folder"
            )
        options = (
            {"maxFilesPerTrigger": max_files}
            if max_files
            else {"maxBytesPerTrigger": max_bytes}
        )
        # By default Spark ignores files over a week older than the newest one, which could skip backfilled files.
        options |= {"maxFileAge": "36500d"} | (
            {"basePath": base_path} if base_path else {}
        )
        reader = self.spark.readStream.schema(
            f"{self.reads}, quarantined BOOLEAN"
        ).options(**options)
        events_df = self.prepare(reader.parquet(input_path))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.sink(events_df)
            .option("checkpointLocation", f"{self.path}/{_CHECKPOINT}")
            .trigger(**trigger)
        )
        defaults = STATE_SETTINGS | (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        missing_conf = {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }
        with overridden(self.spark, missing_conf):
            return writer.start()


class BatchStream(Stream):
    """A `foreachBatch` stream that keeps its state in its own tables, updated by `process` on each micro-batch."""

    @abstractmethod
    def process(self, batch_df: DataFrame, tag: str) -> None:
        """Process one micro-batch, using `tag` for every table write."""

    def sink(self, events_df: DataFrame) -> DataStreamWriter:
        return foreach_batch(events_df.select(column_names(self.reads)), self.process)


def previous_tag(tag: str) -> str:
    """Return the tag of the preceding micro-batch."""
    return f"{_BATCH_TAG}{int(tag.removeprefix(_BATCH_TAG)) - 1}"


def foreach_batch(
    df: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its tag.

    An interrupted batch is replayed with the same tag, so tables skip the writes it had already committed.
    """
    writer = df.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{_BATCH_TAG}{batch_id}")
    )
