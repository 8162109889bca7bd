"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, protects it from executor loss, and gives the planner
accurate size statistics for choosing broadcast joins.
"""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfkin.sources.storage import Folder, check_replaceable

# Scratch root for each (application ID, shared directory) used so far.
_scratch_roots: dict[tuple[str, str], str] = {}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is accessible to all executors and deleted when the application exits."""
    shared_dir = _get_shared_dir(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _scratch_roots:
        _scratch_roots[key] = Folder(spark, shared_dir).add_temporary_folder("shelfkin")
    return f"{_scratch_roots[key]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so it is computed only once."""
    path = new_scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute the named aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(frame, **metrics)
    return materialize(observed_df, label), observation.get


def observe_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to ``frame`` that are collected during its next action."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        observation,
    )


def write_table(frame: DataFrame, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path``, partitioned by the ``folders`` columns, and read it back."""
    check_replaceable(frame.sparkSession, path, folders)
    frame.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*folders).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


class IterationCheckpoint:
    """Checkpoints iteration state to two alternating tables to keep disk usage bounded.

    A state may depend on the previous checkpoint, but not on any earlier one.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._path = new_scratch_path(spark, label)
        self._saves = 0

    def save(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint the next state and compute the named aggregate metrics over it."""
        self._saves += 1
        path = f"{self._path}/{self._saves % 2}"
        if not metrics:
            return write_table(frame, path), {}
        observed_df, observation = observe_metrics(frame, **metrics)
        return write_table(observed_df, path), observation.get


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
