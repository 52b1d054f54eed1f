"""A minimal Hadoop FileSystem wrapper that works on any file system Spark can read."""

import uuid
from hashlib import sha256

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute_path(self) -> str:
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def size(self) -> int:
        """Return the total file size in bytes, recursively. The path may be a glob; one with no matches returns 0."""
        statuses = self._system.globStatus(self._location)
        if statuses is None:
            raise FileNotFoundError(f"{self.path} does not exist")
        return sum(
            self._system.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def signature(self) -> str:
        """Hash the name, size and modification time of each directory entry, or of the path itself if it is a file."""
        entries = self._system.listStatus(self._location)
        listing = sorted(
            (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
            for entry in entries
        )
        return sha256(repr(listing).encode()).hexdigest()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the directory is missing."""
        return sorted(
            entry.getPath().getName()
            for entry in self._system.globStatus(self._entry(pattern)) or ()
        )

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._entry(name))

    def make_marker(self, name: str) -> None:
        """Create a marker file by renaming a temporary file. It holds one byte because Spark SQL skips empty files."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        output_stream = self._system.create(self._entry(temp_name), False)
        output_stream.writeByte(0)
        output_stream.close()
        self._system.mkdirs(self._entry(name).getParent())
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        target = self._entry(new_name)
        if self._system.exists(target) or not self._system.rename(
            self._entry(old_name), target
        ):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.path}")

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")
