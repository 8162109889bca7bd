"""A mutable Parquet table with atomic, idempotent commits."""

import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.storage import Folder, Journal

_PARTITION_COLUMN = "part"


class ChangeId(NamedTuple):
    """Idempotency key for a change: a one-off load, or one step of a source with increasing step numbers."""

    source: str
    step: int = 0


class VersionedTable:
    """Writes each commit to a new directory before journaling it, so readers only see complete snapshots.

    ``part`` is an integer partition expression, such as a fiscal period; a commit rewrites only the
    partitions it specifies. The journal lists every partition, so there should be at most a few
    thousand. Data is never deleted: ``unused_folders`` lists what a retention job can remove.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, part: Column):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._part = coalesce(part, lit(0)).cast("bigint")
        self._journal = Journal(spark, f"{path}/journal")

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions, or of the whole table by default."""
        paths = [
            f"{self._path}/data/{commit_dir}/{_PARTITION_COLUMN}={part}"
            for part, commit_dir in self._folders.items()
            if parts is None or part in parts
        ]
        if not paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    @property
    def parts(self) -> set[int]:
        """The non-empty partitions."""
        return set(self._folders)

    @property
    def sources(self) -> set[str]:
        """The sources of all committed changes."""
        return set(self._applied)

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``."""
        return {part for (part,) in df.select(self._part).distinct().collect()}

    def has_applied(self, change_id: ChangeId) -> bool:
        """Return whether this change has already been committed."""
        return change_id.step <= self._applied.get(change_id.source, -1)

    def commit(
        self, df: DataFrame, change_id: ChangeId, parts: Collection[int] | None = None
    ) -> bool:
        """Overwrite the given partitions, or the whole table by default, with ``df``.

        Return False without evaluating ``df`` if the change was already applied.
        """
        if self.has_applied(change_id):
            return False
        commit_dir = uuid.uuid4().hex
        commit_path = f"{self._path}/data/{commit_dir}"
        output_df = df.to(StructType.fromDDL(self._schema)).withColumn(
            _PARTITION_COLUMN, self._part
        )
        output_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(commit_path)

        names = Folder(self._spark, commit_path).names()
        written_partitions = {
            int(name.partition("=")[2]): commit_dir
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }
        if parts is not None and (
            unexpected_partitions := written_partitions.keys() - set(parts)
        ):
            raise ValueError(
                f"rows fall in parts {sorted(unexpected_partitions)}, which this commit does not replace"
            )
        unchanged_partitions = (
            {}
            if parts is None
            else {
                part: existing_dir
                for part, existing_dir in self._folders.items()
                if part not in parts
            }
        )
        self._journal.record(
            {
                "parts": unchanged_partitions | written_partitions,
                "applied": self._applied | {change_id.source: change_id.step},
            }
        )
        return True

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or incomplete commits that the current snapshot doesn't reference."""
        unreferenced_dirs = set(Folder(self._spark, self._path).names("data")) - set(
            self._folders.values()
        )
        return [
            f"{self._path}/data/{commit_dir}"
            for commit_dir in sorted(unreferenced_dirs)
        ]

    @property
    def _folders(self) -> dict[int, str]:
        return {
            int(part): commit_dir
            for part, commit_dir in self._journal.state.get("parts", {}).items()
        }

    @property
    def _applied(self) -> dict[str, int]:
        return self._journal.state.get("applied", {})
