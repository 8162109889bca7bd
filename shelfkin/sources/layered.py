"""A keyed merge-on-read table where each change appends only its own rows, regardless of table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, min_by, struct
from pyspark.sql.types import StructType

from shelfkin.operators.joins import filter_by_keys, union_by_name
from shelfkin.sources.scratch import materialize_with_metrics
from shelfkin.sources.versioned import ChangeId, VersionedTable


class LayeredTable:
    """Stores changes as layers and merges the rows for each ``key`` on read using ``aggregates``.

    Without aggregates, the latest row per key is used, and a row whose non-key columns are all null is a
    tombstone. Compaction is size-tiered: a layer in ``tier`` t has fewer than 2^t rows and is merged with all
    layers in the same or a lower tier. This keeps both the layer count and write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        aggregates: Sequence[Column] = (),
    ):
        self.layers = VersionedTable(spark, path, f"{schema}, tier int", col("tier"))
        self._key = list(key)
        self._columns = StructType.fromDDL(schema).names
        self._values = [name for name in self._columns if name not in key]
        self._aggregates = aggregates or [
            min_by(name, "tier").alias(name) for name in self._values
        ]
        self._is_present = greatest(
            lit(bool(aggregates)), *map(isnotnull, self._values)
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a null-safe semi join on the columns of ``keys``."""
        df = self.layers.read()
        return self._fold(
            df if keys is None else filter_by_keys(df, keys, "left_semi")
        ).where(self._is_present)

    def add(self, df: DataFrame, change_id: ChangeId) -> bool:
        """Merge ``df`` into the table. Return False without evaluating it if the change was already applied."""
        if self.layers.has_applied(change_id):
            return False
        incoming_tier = lit(-1)
        layer, metrics = materialize_with_metrics(
            self._fold(df.withColumn("tier", incoming_tier)), "layer", rows=count("*")
        )
        estimated_rows = metrics["rows"]
        tiers_to_compact = set()
        for tier in sorted(self.layers.parts):
            if tier <= estimated_rows.bit_length():
                estimated_rows += 2 ** (tier - 1)
                tiers_to_compact.add(tier)
        if tiers_to_compact:
            layer = self._fold(
                self.layers.read(tiers_to_compact).unionByName(
                    layer.withColumn("tier", incoming_tier)
                )
            )
        if tiers_to_compact == self.layers.parts:
            layer = layer.where(self._is_present)
        tier = estimated_rows.bit_length()
        return self.layers.commit(
            layer.withColumn("tier", lit(tier)), change_id, tiers_to_compact | {tier}
        )

    def replace(self, keys: DataFrame, df: DataFrame, change_id: ChangeId) -> bool:
        """Replace the rows matching ``keys`` with ``df`` by writing the diff. Only for tables without aggregates."""
        versions = {"old": self.read(keys), "new": df}
        combined = union_by_name(
            *(
                version_df.select(*self._key, struct(*self._values).alias(version))
                for version, version_df in versions.items()
            )
        )
        versions_by_key = combined.groupBy(*self._key).agg(
            *(F.max(version).alias(version) for version in versions)
        )
        return self.add(
            versions_by_key.where(~col("old").eqNullSafe(col("new"))).select(
                *self._key, "new.*"
            ),
            change_id,
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._key).agg(*self._aggregates).select(*self._columns)
