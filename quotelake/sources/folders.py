"""Directory operations on the Hadoop file system that Spark uses for a path."""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class Folder:
    """A directory on local disk, HDFS or an object store. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, _HADOOP_PATH)
        location = self._hadoop_path(path)
        self._files = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._files.makeQualified(location).toString().removesuffix("/")
        self._own: set[str] = set()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._resolve(name))

    def create(self, name: str = "") -> None:
        """Create the directory, or the named subdirectory, if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def create_own(self, name: str) -> str:
        """Create a new subdirectory, track it for `remove_own`, and return its URI."""
        if self.exists(name):
            raise FileExistsError(f"{self.uri}/{name}")
        self.create(name)
        self._own.add(name)
        return f"{self.uri}/{name}"

    def remove_own(self, is_expired: Callable[[str], bool]) -> None:
        """Delete the subdirectories tracked by this instance whose names satisfy `is_expired`."""
        for name in list(filter(is_expired, self._own)):
            self._files.delete(self._resolve(name), True)
            self._own.remove(name)

    def create_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its URI."""
        uri = self.create_own(name)
        self._files.deleteOnExit(self._resolve(name))
        return uri

    def remove_temporary(self, name: str) -> None:
        """Delete a subdirectory early, but only if `create_temporary` created it in this run."""
        path = self._resolve(name)
        if self._files.cancelDeleteOnExit(path):
            self._files.delete(path, True)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names matching `pattern`, or an empty list if the directory is missing."""
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        matches = (
            self._files.globStatus(self._hadoop_path(f"{escaped_uri}/{pattern}")) or []
        )
        return sorted(
            match.getPath().toString()[len(self.uri) + 1 :] for match in matches
        )

    def partitions(self, column: str, values: Iterable[object]) -> list[str]:
        """Return the URIs of existing partitions for `values`, without listing files in others."""
        requested = {f"{column}={value}" for value in values}
        return [
            f"{self.uri}/{name}"
            for name in self.glob(f"{column}=*")
            if name in requested
        ]

    def size(self, name: str = "") -> int:
        """Return the size in bytes of the directory, or of the named entry in it."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry within the directory."""
        if not self._files.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.uri}")

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")
