"""Directory operations on the cluster's shared file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every session."""
        return self._system.makeQualified(self._at("")).toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._system.exists(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to its final name, which must not already exist."""
        if self.has(name) or not self._system.rename(
            self._at(staging_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, so that readers never see a partial write."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield the path of a new, randomly named subdirectory, and delete only that subdirectory on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._system.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._at(name), True)
