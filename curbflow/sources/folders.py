"""A minimal wrapper around the Hadoop FileSystem API, used by tables and replays."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on storage shared by the cluster. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not path:
            raise ValueError("a path must not be empty")
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def exists(self) -> bool:
        """Return whether this path exists. Glob patterns are supported."""
        return bool(self._files.globStatus(self._hadoop_path(self.path)))

    def has_data(self) -> bool:
        """Return whether any file visible to Spark's readers exists at or under this path."""
        stack = list(self._files.globStatus(self._hadoop_path(self.path)) or ())
        while stack:
            status = stack.pop()
            if status.isFile():
                return True
            children = self._files.globStatus(
                self._hadoop_path(status.getPath(), "[^_.]*")
            )
            stack += children or ()
        return False

    def create(self, name: str = "") -> None:
        """Create a subdirectory if it does not exist."""
        if not self._files.exists(self._child(name)) and self._files.mkdirs(
            self._child(name)
        ):
            self._made.add(name)

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self._files.exists(self._child(name)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        )

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def publish(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged file or subdirectory, failing if the target exists."""
        target = self._child(name)
        if self._files.exists(target) or not self._files.rename(
            self._child(staging_name), target
        ):
            raise OSError(f"could not publish {self.path}/{name}")
        self._made.add(name)

    def publish_text(self, subdir: str, text: str, name: str | None = None) -> None:
        """Atomically write a text file to a subdirectory, unless the file already exists."""
        attempt_id = uuid.uuid4().hex
        if not self._files.exists(
            self._child(target := f"{subdir}/{name or attempt_id}")
        ):
            self.write_text(f"{subdir}/_{attempt_id}", text)
            self.publish(f"{subdir}/_{attempt_id}", target)

    def withdraw(self, name: str) -> None:
        """Delete a subdirectory only if this instance created or published it."""
        if name in self._made:
            self._files.delete(self._child(name), True)
            self._made.remove(name)

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
