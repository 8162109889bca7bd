"""Idempotent merge operations for a ``VersionedTable``. Each rewrites only the affected partitions.

All return False and leave the table unchanged if the change has already been applied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from shelfkin.operators.joins import filter_by_keys
from shelfkin.sources.versioned import ChangeId, VersionedTable


def replace_keys(
    table: VersionedTable, keys_df: DataFrame, source_df: DataFrame, change_id: ChangeId
) -> bool:
    """Delete existing rows that match ``keys_df`` (null-safe) and insert ``source_df``."""
    if table.has_applied(change_id):
        return False
    partitions = table.parts_of(keys_df)
    return table.commit(
        filter_by_keys(table.read(partitions), keys_df, "left_anti").unionByName(
            source_df
        ),
        change_id,
        partitions,
    )


def upsert(
    table: VersionedTable,
    source_df: DataFrame,
    key_columns: Sequence[str],
    change_id: ChangeId,
) -> bool:
    """Update existing rows that match ``source_df`` on ``key_columns`` and insert the unmatched source rows."""
    return replace_keys(table, source_df.select(*key_columns), source_df, change_id)


def merge_aggregates(
    table: VersionedTable,
    source_df: DataFrame,
    key_columns: Sequence[str],
    aggregates: Sequence[Column],
    change_id: ChangeId,
) -> bool:
    """Merge ``source_df``, which must have the table's columns, by re-aggregating on ``key_columns``."""
    if table.has_applied(change_id):
        return False
    partitions = table.parts_of(source_df)
    return table.commit(
        table.read(partitions)
        .unionByName(source_df)
        .groupBy(*key_columns)
        .agg(*aggregates),
        change_id,
        partitions,
    )
