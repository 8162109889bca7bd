"""A checkpointed sweep that processes slices in batches and can resume after any interruption."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    lit,
    struct,
)

from shelfkin.operators.sets.minhash import MinHash
from shelfkin.plans.distances import edge_lines
from shelfkin.similarity.sets import (
    filter_set_features,
    build_sets_from_stored_features,
)
from shelfkin.slices import SLICE_COLUMNS, SLICE_SCHEMA, SliceKey
from shelfkin.sources.layouts import EDGE_FILES, FROM_HEADERS
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.scratch import materialize, write_table
from shelfkin.sources.storage import Journal

log = logging.getLogger(__name__)

_FINISHED_SLICES_SCHEMA = f"{SLICE_SCHEMA}, finished_in_run int"


class ResumableSweep:
    """Writes edge files per slice under ``out_dir/edges`` and tracks finished slices in a table.

    The journal records that table's latest commit and the slices still in progress. Files of in-progress
    slices are ignored by readers and overwritten by the next run. Each instance counts as one run.
    ``gzip`` compresses the output shards and may differ between runs.
    """

    def __init__(self, spark: SparkSession, out_dir: str, gzip: bool = False):
        self._spark = spark
        # Set the line separator explicitly so the reader never inspects a partially written shard.
        self._layout = replace(EDGE_FILES, gzip=gzip, line_end="\n")
        self._journal = Journal(spark, f"{out_dir}/journal")
        self._finished_dir = f"{out_dir}/finished"
        self._run = self._state["runs"] + 1
        self.edges_dir = f"{out_dir}/edges"

    def finished(self) -> DataFrame:
        """Return the finished slices, each with the number of the run that finished it."""
        if not (commits := self._state["commits"]):
            return create_literal_df(self._spark, [], _FINISHED_SLICES_SCHEMA)
        stored_slices = self._spark.read.schema(
            f"{_FINISHED_SLICES_SCHEMA}, commit int"
        ).parquet(self._finished_dir)
        return stored_slices.where(col("commit") <= commits).drop("commit")

    def run(
        self,
        features: DataFrame,
        slices_per_commit: int = 30,
        minhash: MinHash | None = None,
        max_distance: float | None = None,
        before_commit: Callable[[list[SliceKey]], None] | None = None,
    ) -> int:
        """Process all pending slices that have at least one member feature, and return the number processed.

        An interruption loses at most one batch. ``before_commit`` is called with each batch's slices after
        their files are written; if it raises, they stay uncommitted. Raises ``ValueError`` if the settings
        differ from those of the finished slices, since the output would mix results from different methods.
        """
        settings = repr((minhash, max_distance))
        run_number = self._run
        processed_count = 0
        if (previous_settings := self._state.get("settings", settings)) != settings:
            raise ValueError(
                f"the finished slices were made with the settings {previous_settings}; use those or another folder"
            )
        slices = materialize(
            filter_set_features(features).select(*SLICE_COLUMNS).dropna().distinct(),
            "slices",
        )
        while batch := self._next_wave(slices, slices_per_commit):
            other_in_progress = [key for key in self._begun if key not in batch]
            self._journal.record(
                self._state | {"runs": run_number, "begun": other_in_progress + batch}
            )
            sets = build_sets_from_stored_features(
                features.where(_build_partition_filter(batch))
            )
            lines = edge_lines(sets, self._layout, minhash, max_distance)
            edge_count = self._layout.replace(lines, self.edges_dir, is_balanced=True)
            if before_commit:
                before_commit(batch)

            commit = self._state["commits"] + 1
            finished_slices = create_literal_df(
                self._spark,
                [(*key, run_number) for key in batch],
                _FINISHED_SLICES_SCHEMA,
            )
            write_table(finished_slices, f"{self._finished_dir}/commit={commit}")
            self._journal.record(
                {
                    "settings": settings,
                    "runs": run_number,
                    "commits": commit,
                    "begun": other_in_progress,
                }
            )
            log.info(
                "run %d finished %d slices with %d edges",
                run_number,
                len(batch),
                edge_count,
            )
            processed_count += len(batch)
        return processed_count

    def edges(self) -> DataFrame:
        """Read the edges of the finished slices, with a ``finished_in_run`` column."""
        spark = self._spark
        stored_edges = (
            self._layout.read(spark, self.edges_dir)
            if self._state["commits"]
            else self._layout.empty(spark)
        )
        committed_edges = stored_edges.where(~_build_partition_filter(self._begun))
        return committed_edges.withColumnsRenamed(FROM_HEADERS).join(
            self.finished(), list(SLICE_COLUMNS)
        )

    def summary(self) -> DataFrame:
        """Return the member count, edge count and total distance of each finished slice's stored edges."""
        # Every member has exactly one self-pair, so counting those avoids a distinct count.
        member_count = count_if(col("entity_a") == col("entity_b"))
        return (
            self.edges()
            .groupBy(*SLICE_COLUMNS)
            .agg(
                member_count.alias("member_count"),
                count("*").alias("edge_count"),
                F.sum("jaccard_distance").alias("distance_sum"),
                F.max("finished_in_run").alias("finished_in_run"),
            )
        )

    def _next_wave(self, slices: DataFrame, batch_size: int) -> list[SliceKey]:
        return list(
            map(
                tuple,
                slices.join(self.finished(), list(SLICE_COLUMNS), "left_anti")
                .orderBy(*SLICE_COLUMNS)
                .take(batch_size),
            )
        )

    @property
    def _state(self) -> dict:
        return {"runs": 0, "commits": 0, "begun": []} | self._journal.state

    @property
    def _begun(self) -> list[SliceKey]:
        return list(map(tuple, self._state["begun"]))


def _build_partition_filter(slices: list[SliceKey]) -> Column:
    """Build a predicate matching ``slices`` that lets Spark prune all other partitions."""
    keys = [
        struct(lit(level), lit(unit).cast("bigint"), lit(season))
        for level, unit, season in slices
    ]
    return array_contains(
        array(*keys).cast(f"array<struct<{SLICE_SCHEMA}>>"), struct(*SLICE_COLUMNS)
    )
