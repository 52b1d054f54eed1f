"""Versioned Parquet tables with atomic, idempotent writes.

Parquet has no transactions, so each write is staged in a new `version=<n>` folder and becomes visible only once
the commit marker `_published/<n>-<tag>` exists. The tag identifies the run or micro-batch that wrote it. A write
whose tag is already published is skipped, which makes restarts safe.

Concurrent writers are not supported. This module never deletes data; `obsolete` lists what can be cleaned up.
"""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, desc, rank, struct
from pyspark.sql.types import StructType

from ebbline.operators.joins import sparse_join
from ebbline.sources.catalog import quoted
from ebbline.sources.files import Folder
from ebbline.sources.frames import create_small_df

Audit = Callable[[DataFrame], None]

MARKER_GLOB = "_published/[0-9]*"

_COMPACTION_PREFIX = "compaction-before-"
_SIGNATURE_PREFIX = "_made-from-"


class Version(NamedTuple):
    number: int
    tag: str

    @property
    def folder(self) -> str:
        return f"version={self.number}"

    @property
    def marker(self) -> str:
        return f"_published/{self.number}-{quote(self.tag, safe='')}"


def latest_version_sql(marker_glob: str) -> str:
    """Return SQL that selects the highest version `number` in `marker_glob`, or null if no match is a marker."""
    version_expr = (
        "try_cast(regexp_extract(path, '/_published/([0-9]+)-[^/]*$') AS BIGINT)"
    )
    return f"SELECT max({version_expr}) AS number FROM binaryFile.{quoted(marker_glob)}"


class Table:
    """A versioned table in which every write is a full overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)

    def versions(self, before: str | None = None) -> list[Version]:
        """Return the published versions, oldest first, up to but excluding the one tagged `before`."""
        markers = (name.split("-", 1) for name in self.root.names(MARKER_GLOB))
        published = sorted(
            Version(int(number), unquote(tag)) for number, tag in markers
        )
        return list(takewhile(lambda version: version.tag != before, published))

    def find(self, tag: str | None) -> Version | None:
        """Return the version published with `tag`, or None if there is none."""
        return next(
            (version for version in self.versions() if version.tag == tag), None
        )

    def paths(self, before: str | None = None) -> list[str]:
        """Return the paths of the Parquet folders that make up the table."""
        return [
            f"{self.root.path}/{folder}"
            for folder in self._live_folders(self.versions(before))
        ]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding the write tagged `before`. A new table is empty."""
        return self._scan(self.paths(before)).drop("version")

    def latest_row(self) -> Row | None:
        """Return an arbitrary row from the latest non-empty write that is still visible, or None."""
        return next(
            filter(
                None, (self._scan([path]).first() for path in reversed(self.paths()))
            ),
            None,
        )

    def write(
        self, df: DataFrame, tag: str | None = None, audit: Audit | None = None
    ) -> DataFrame:
        """Publish `df` as a new version and return the stored rows.

        `audit` runs on the staged rows before they are published; if it raises, the table is unchanged.
        """
        version = self.find(tag)
        if version is None:
            version = self._stage(df, tag)
            if audit:
                audit(self._rows_of(version))
            self._publish(version)
        return self._rows_of(version)

    def obsolete(self) -> list[str]:
        """Return superseded and orphaned folders, which can be deleted once no running query reads them.

        The snapshot preceding the latest write is excluded, since a stream may have to replay that write.
        """
        versions = self.versions()
        retained_folders = self._needed_folders(versions)
        older_folders = (
            f"version={n}"
            for n in self._numbers()
            if versions and n < versions[-1].number
        )
        return [
            f"{self.root.path}/{folder}"
            for folder in older_folders
            if folder not in retained_folders
        ]

    def obsolete_markers(self) -> list[str]:
        """Return the markers of obsolete versions. Every read lists all markers, so deleting these keeps reads fast."""
        versions = self.versions()
        retained_folders = self._needed_folders(versions)
        return [
            f"{self.root.path}/{version.marker}"
            for version in versions
            if version.folder not in retained_folders
        ]

    def _needed_folders(self, versions: list[Version]) -> set[str]:
        return {
            folder.split("/")[0]
            for folder in self._live_folders(versions)
            + self._live_folders(versions[:-1])
        }

    def _live_folders(self, versions: list[Version]) -> list[str]:
        return [version.folder for version in versions[-1:]]

    def _numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix("version=")) for name in self.root.names("version=*")
        )

    def _stage(self, df: DataFrame, tag: str | None) -> Version:
        version = Version(max(self._numbers(), default=0) + 1, tag or uuid.uuid4().hex)
        typed_df = df.selectExpr(
            *(f"cast(`{f.name}` AS {f.dataType.simpleString()})" for f in self.schema)
        )
        typed_df.write.partitionBy(*self.partition_by).parquet(
            f"{self.root.path}/{version.folder}"
        )
        return version

    def _publish(self, version: Version) -> None:
        self.root.make_marker(version.marker)

    def _rows_of(self, version: Version) -> DataFrame:
        return self._scan([f"{self.root.path}/{version.folder}"]).drop("version")

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("version", "long")
        if not paths:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        return reader.parquet(*paths).select(schema.fieldNames())


class QueryableTable(Table):
    """A full-overwrite table whose latest version can be exposed through a SQL view."""

    def query(self) -> str:
        """Return SQL that reads the latest published version at query time, without opening other versions' files."""
        columns = ", ".join(
            f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        )
        root = self.root.absolute_path()
        # Reference the commit markers first so that they are listed before their data files.
        return (
            f"WITH published AS ({latest_version_sql(f'{root}/{MARKER_GLOB}')}) "
            f"SELECT {columns} FROM parquet.{quoted(root)} WHERE version = (SELECT int(number) FROM published)"
        )

    def _stage(self, df: DataFrame, tag: str | None) -> Version:
        version = super()._stage(df, tag)
        # SQL needs a data file to infer the schema, and an empty partitioned write produces none.
        if not self.root.names(f"{version.folder}/[^_.]*"):
            default_partition = "".join(
                f"/{name}=__HIVE_DEFAULT_PARTITION__" for name in self.partition_by
            )
            empty_df = create_small_df(self.spark, [], self.schema).drop(
                *self.partition_by
            )
            empty_df.write.parquet(
                f"{self.root.path}/{version.folder}{default_partition}"
            )
        return version


class PartitionOverwriteTable(Table):
    """A table that overwrites individual partitions (slices), identified by the first partition column."""

    def slices(self) -> list[str]:
        """Return the table's top-level partition values."""
        return [path.rsplit("=", 1)[1] for path in self.paths()]

    def signatures(self) -> dict[str, str]:
        """Return the source signature of each partition that was written with one."""
        return {
            path.rsplit("=", 1)[1]: name.removeprefix(_SIGNATURE_PREFIX)
            for path in self.paths()
            for name in Folder(self.spark, path).names(f"{_SIGNATURE_PREFIX}*")
        }

    def write_slices(
        self,
        df: DataFrame,
        partition_values: Sequence[str | int],
        signatures: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically overwrite the given partitions. Any that have no rows in `df` become empty."""
        version = self._stage(df, None)
        for value in partition_values:
            folder = f"{version.folder}/{self.partition_by[0]}={value}"
            self.root.make_folder(folder)
            if signatures:
                self.root.make_marker(
                    f"{folder}/{_SIGNATURE_PREFIX}{signatures[value]}"
                )
        self._publish(version)

    def _live_folders(self, versions: list[Version]) -> list[str]:
        latest_by_partition = {
            name: f"{version.folder}/{name}"
            for version in versions
            for name in self.root.names(f"{version.folder}/{self.partition_by[0]}=*")
        }
        return list(latest_by_partition.values())


class AppendTable(Table):
    """An append-only table that is compacted into one version once it exceeds `compact_after` live versions."""

    compact_after = 64

    def _stage(self, df: DataFrame, tag: str | None) -> Version:
        # Compact before the write, never after, so that a replayed batch reads the same data as its first attempt.
        if len(self.paths()) > self.compact_after:
            self._publish(super()._stage(self.read(), f"{_COMPACTION_PREFIX}{tag}"))
        return super()._stage(df, tag)

    def _live_folders(self, versions: list[Version]) -> list[str]:
        compaction_indices = [
            i
            for i, version in enumerate(versions)
            if version.tag.startswith(_COMPACTION_PREFIX)
        ]
        return [
            version.folder for version in versions[max(compaction_indices, default=0) :]
        ]


class LogTable(AppendTable):
    """An append-only table that is never compacted, so that its files can be used as a streaming source."""

    compact_after = math.inf


class UpsertTable(AppendTable):
    """A merge-on-read table in which each write replaces all rows for its keys. Key matching is null-safe.

    Only changed rows are written, so the cost of a write does not depend on table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self, before: str | None = None) -> DataFrame:
        """Merge later changes into the base version and return the latest rows for each key.

        The base (oldest) version holds most of the data, so its rows are shuffled only if they may have been replaced.
        """
        paths = self.paths(before)
        base_df = self._scan(paths[:1])
        changes_df = self._scan(paths[1:])
        if len(paths) <= 1:
            return base_df.drop("version")
        key = struct(*self.keys).alias("_key")
        unchanged_df = sparse_join(
            base_df.select("*", key), changes_df.select(key), ["_key"], "left_anti"
        ).drop("_key")
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        latest_df = (
            changes_df.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )
        return unchanged_df.unionByName(latest_df).drop("version")

    def read_with_superseded(self, before: str | None = None) -> DataFrame:
        """Read without merging versions to avoid a shuffle. The result may include superseded rows."""
        return super().read(before)
