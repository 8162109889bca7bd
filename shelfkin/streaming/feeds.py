"""Structured Streaming file sources and helpers for starting queries on them.

These streams use no watermark because corrections can arrive months late and must still be applied. A query
can be stopped at any time and restarted on the same output directory without losing or duplicating rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfkin.session import configured
from shelfkin.sources.tables import SCHEMAS
from shelfkin.sources.versioned import ChangeId

MergeFunction = Callable[[DataFrame, ChangeId], None]

_WEEKS_PER_PARTITION = 4

# State is never evicted, so store it on disk with RocksDB rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A landing directory for the Parquet files of one source table.

    Attributes:
        path: The directory to monitor.
        files_per_batch: The maximum number of files per micro-batch.
        interval: The trigger interval, such as ``"5 minutes"``. If unset, the query processes all
            available files and then stops.
        partitions: The number of state and shuffle partitions; defaults to the session setting. Each
            partition adds a state store commit per batch, and the number is fixed on the first start.
    """

    path: str
    files_per_batch: int = 1000
    interval: str | None = None
    partitions: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the directory as a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.path)

    def start(self, writer: DataStreamWriter, out_dir: str) -> StreamingQuery:
        """Start a query with this feed's trigger, checkpointing to ``out_dir/checkpoint``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def start_merging(
        self, updates: DataFrame, merge_fn: MergeFunction, out_dir: str
    ) -> StreamingQuery:
        """Start a query that calls ``merge_fn`` on each micro-batch of new or updated rows.

        A batch that is retried after a failure has the same ``ChangeId``.
        """

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                # Spark commits state only after every row is consumed, so materialize the batch even if it is unused.
                batch_df.count()
                merge_fn(batch_df, ChangeId("stream", batch_id))
            finally:
                batch_df.unpersist()

        spark = updates.sparkSession
        settings = {
            name: value
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session config at startup, so a temporary override is enough.
        with configured(spark, settings):
            return self.start(
                updates.writeStream.outputMode("update").foreachBatch(merge_batch),
                out_dir,
            )


def week_partition(week_col: str) -> Column:
    """Return the table partition for a week, so that a batch rewrites only the affected partitions."""
    return floor(col(week_col) / _WEEKS_PER_PARTITION)
