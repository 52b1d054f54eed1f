"""Backfill a stream from the input files that are currently available."""

import math
import uuid
from hashlib import sha256

from pyspark.sql import DataFrame

from ebbline.sources.files import Folder
from ebbline.sources.inputs import Source
from ebbline.streaming.base import MAX_BATCH_BYTES, Stream

BATCHES = 3

_INPUT_BYTES_PER_PARTITION = 1024**3


class ReplacedInputError(RuntimeError):
    """Raised when input that a stream has already processed was replaced or removed."""


def catch_up(stream: Stream, source: Source, batches: int = BATCHES) -> DataFrame:
    """Run `stream` on the unprocessed files in `source`, using about `batches` micro-batches on the first run.

    Folders are read in place. Spark never splits a file across micro-batches, so a single-file source is first
    split into several files next to the stream's output table.
    """
    folders = [Folder(stream.spark, path) for path in source.paths]
    total_bytes = sum(folder.size() for folder in folders)
    _require_append_only(stream, folders)
    # The state partition count is fixed on the first run and every batch commits each one, so size it to the input.
    num_partitions = max(
        stream.spark.sparkContext.defaultParallelism,
        total_bytes // _INPUT_BYTES_PER_PARTITION,
    )
    if folders[0].is_file():
        split_folder = _split_into_files(stream, folders[0].path, batches)
        max_files = math.ceil(len(split_folder.names("*.parquet")) / batches)
        query = stream.start(
            split_folder.path, max_files=max_files, partitions=num_partitions
        )
    else:
        max_bytes = min(math.ceil(total_bytes / batches) or 1, MAX_BATCH_BYTES)
        input_path = _to_glob_path(source)
        query = stream.start(
            input_path,
            max_bytes=max_bytes,
            partitions=num_partitions,
            base_path=source.base_path,
        )
    query.awaitTermination()
    stream.settle()
    return stream.read()


def _require_append_only(stream: Stream, folders: list[Folder]) -> None:
    """Raise if a previously recorded input was replaced or removed, then record any new inputs.

    A stream cannot retract rows: it would double-count a replaced folder and miss the rows of a replaced file.
    """
    manifest = Folder(stream.spark, f"{stream.path}/_inputs")
    input_ids = (
        folder.absolute_path() + (folder.signature() if folder.is_file() else "")
        for folder in folders
    )
    current = {sha256(input_id.encode()).hexdigest() for input_id in input_ids}
    recorded = set(manifest.names())
    if recorded - current:
        raise ReplacedInputError(
            f"input that {stream.path} has counted was replaced; build it again in a new folder"
        )
    for digest in current - recorded:
        manifest.make_marker(digest)


def _split_into_files(stream: Stream, file: str, num_files: int) -> Folder:
    folder = Folder(stream.spark, f"{stream.path}-input")
    if not folder.names("complete/*"):
        df = stream.spark.read.schema(stream.reads).parquet(file)
        attempt_id = uuid.uuid4().hex
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            f"{folder.path}/{attempt_id}"
        )
        folder.make_marker(f"complete/{attempt_id}")
    (attempt_id,) = folder.names("complete/*")
    return Folder(stream.spark, f"{folder.path}/{attempt_id}")


def _to_glob_path(source: Source) -> str:
    """Return a single path or glob for `source`.

    Table versions always use a glob, even if there is only one; otherwise Spark would ignore the base path.
    """
    if source.base_path in (None, *source.paths):
        return source.paths[0]
    relative_paths = (
        path.removeprefix(f"{source.base_path}/") for path in source.paths
    )
    return f"{source.base_path}/{{{','.join(relative_paths)}}}"
