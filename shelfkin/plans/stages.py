"""Checkpointing for multi-stage jobs, so that an interrupted run can resume."""

import logging
import threading
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from shelfkin.sources.scratch import observe_metrics, write_table
from shelfkin.sources.storage import Journal

log = logging.getLogger(__name__)


class StageRunner:
    """Writes each stage to its own directory under ``out_dir`` and records its completion.

    With ``resume``, a run that was never closed and had the same ``settings`` is resumed, and its
    finished stages are reused. Otherwise every stage is recomputed and overwrites the previous output.
    Independent stages may run concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        settings: object = None,
        resume: bool = False,
    ):
        self.spark = spark
        self._out_dir = out_dir
        self._journal = Journal(spark, f"{out_dir}/progress")
        self._journal_lock = threading.Lock()
        last_run = self._journal.state
        if not (
            resume
            and last_run.get("is_open")
            and last_run["settings"] == repr(settings)
        ):
            self._journal.record(
                {"settings": repr(settings), "is_open": True, "finished": {}}
            )

    @property
    def row_counts(self) -> dict[str, int]:
        """The row count of each finished stage, in completion order."""
        return {name: metadata["rows"] for name, metadata in self._finished.items()}

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Run a stage that writes a Parquet table, and return the stored table."""

        def write(path: str) -> dict[str, Any]:
            df, observation = observe_metrics(build(), rows=count("*"))
            stored_df = write_table(df, path, partition_columns)
            return {
                "schema": stored_df.schema.jsonValue(),
                "rows": observation.get["rows"],
            }

        path = self._run(name, write)
        schema = StructType.fromJson(self._finished[name]["schema"])
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def files(self, name: str, write: Callable[[str], int]) -> str:
        """Run a stage and return its output path. ``write`` takes that path and returns the row count."""
        return self._run(name, lambda path: {"rows": write(path)})

    def close(self) -> None:
        """Mark the run as complete, so that the next one starts from the beginning."""
        self._journal.record(self._journal.state | {"is_open": False})

    def _run(self, name: str, write: Callable[[str], dict[str, Any]]) -> str:
        path = f"{self._out_dir}/{name}"
        is_reused = name in self._finished
        if not is_reused:
            metadata = write(path)
            with self._journal_lock:
                self._journal.record(
                    self._journal.state
                    | {"finished": self._finished | {name: metadata}}
                )
        log.info(
            "%s: %d rows%s",
            name,
            self.row_counts[name],
            ", kept from the last run" if is_reused else "",
        )
        return path

    @property
    def _finished(self) -> dict[str, dict[str, Any]]:
        return self._journal.state["finished"]
