"""Small-file I/O and directory listings on Spark's configured file system."""

import json
import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._location = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that don't know Spark's default file system."""
        return self._files.makeQualified(self._location).toUri().toString()

    def names(self, subdir: str = ".") -> list[str]:
        """List the entries of this directory or a subdirectory. Return an empty list if it doesn't exist."""
        if not self.holds(subdir):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(subdir))
        ]

    def holds(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a new small file."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.holds(dst) or not self._files.rename(
            self._child(src), self._child(dst)
        ):
            raise FileExistsError(f"{self.path}/{dst} already exists")

    def add_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._location, name)


def check_replaceable(
    spark: SparkSession, path: str, partition_columns: Sequence[str]
) -> None:
    """Raise if ``path`` contains anything but previous output of a table partitioned by ``partition_columns``."""
    allowed_prefixes = (
        "_",
        ".",
        f"{partition_columns[0]}=" if partition_columns else "part-",
    )
    if unexpected_names := [
        name
        for name in Folder(spark, path).names()
        if not name.startswith(allowed_prefixes)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is not earlier output of this job"
        )


class Journal:
    """A commit log that persists job state as numbered JSON files. The latest entry is the current state.

    Data is written before its entry is committed, so the journal only references complete data. It
    assumes a single writer at a time and rejects commits from a stale writer.
    """

    _ENTRY = re.compile(r"(\d+)\.json")

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        entries = filter(None, map(self._ENTRY.fullmatch, self._folder.names()))
        self._last = max((int(entry[1]) for entry in entries), default=0)
        self.state: dict[str, Any] = (
            json.loads(self._folder.read_text(self._name(0))) if self._last else {}
        )

    def record(self, state: dict[str, Any]) -> None:
        """Commit ``state`` as the latest journal entry."""
        state_json = json.dumps(state, indent=1)
        self._folder.add_bytes(self._name(1), state_json.encode("utf-8"))
        self._last += 1
        self.state = json.loads(state_json)

    def _name(self, offset: int) -> str:
        return f"{self._last + offset:08d}.json"
