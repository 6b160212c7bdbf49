"""Directory listings, marker files and temporary directories on any file system Spark can use."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._path = self._path_of(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if no scheme was given."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, excluding hidden entries."""
        if not self._system.exists(self._path):
            return []
        names = map(
            posixpath.basename, self._paths(self._system.listStatus(self._path))
        )
        return sorted(name for name in names if not name.startswith("."))

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a glob pattern."""
        statuses = self._system.globStatus(self._path_of(self._path, pattern))
        return [] if statuses is None else self._paths(statuses)

    def add_marker(self, name: str) -> None:
        """Atomically create a marker file. It contains a newline, as streams skip empty files."""
        temp_path = self._path_of(self._path, f".draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(b"\n")
        if not self._system.rename(temp_path, self._path_of(self._path, name)):
            raise OSError(f"could not create {name} in {self.uri()}")

    def _paths(self, statuses) -> list[str]:
        """Fetch the paths from the JVM as a single string to avoid a Py4J call per entry."""
        listing = self._as_sequence(self._paths_of(statuses)).mkString("\n")
        return listing.split("\n") if listing else []


@contextmanager
def temporary_folder(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Create a randomly named directory under `parent_dir` and delete it on exit."""
    path = f"{parent_dir}/temporary-{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    folder.create()
    try:
        yield path
    finally:
        folder._system.delete(folder._path, True)
