"""Incremental preparation: label sales from the persisted register so labels stay stable across runs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelfkin.assortments.tagging import enrich_member_sales
from shelfkin.assortments.weekly import labels_of, number_from_ids
from shelfkin.plans.assortment_register import read_register, register_assortments
from shelfkin.plans.preparation import store_assortments
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.scratch import new_scratch_path
from shelfkin.sources.sliced import Layout
from shelfkin.sources.tables import TableLocations


class IncrementalRun(NamedTuple):
    """A week range from ``after`` (exclusive) to ``through`` (inclusive), identified in the register by ``load``."""

    load: int
    after: int | None = None
    through: int | None = None

    def covers(self, week_column: str) -> Column:
        """Return a predicate matching the run's weeks. A null week is treated as later than all others."""
        is_after_start = coalesce(col(week_column) > lit(self.after), lit(True))
        return (
            is_after_start
            if self.through is None
            else is_after_start & (col(week_column) <= self.through)
        )


def label_sales(
    assortments: DataFrame,
    tables: TableLocations,
    register_dir: str,
    out_dir: str,
    run: IncrementalRun,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Register the run's new ``assortments``, overwrite its weekly sales partitions, and return sales for all weeks.

    Idempotent: repeating a run adds no IDs or rows.
    """
    spark = assortments.sparkSession
    run_assortments = assortments.where(run.covers("wk_nbr"))
    register_assortments(run_assortments, register_dir, run.load)
    labels = labels_of(
        number_from_ids(run_assortments, read_register(spark, register_dir))
    )
    sales = enrich_member_sales(labels, tables, scope).where(run.covers("wknbr"))
    weekly_layout = Layout(
        "parquet", dict(sales.drop("wknbr").dtypes), {"wknbr": "int"}
    )
    weekly_layout.replace(sales, out_dir)
    return weekly_layout.read(spark, out_dir).select(*sales.columns)


def registered_sales_labels(
    spark: SparkSession,
    tables: TableLocations,
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return a year of enriched sales, labelled in two half-year runs that share one register."""
    out_dir = out_dir or new_scratch_path(spark, "registered")
    midyear_week = scope.fiscal_year * 100 + 26
    assortments = store_assortments(spark, tables, scope=scope)
    output_dirs = (f"{out_dir}/register", f"{out_dir}/sales")
    label_sales(
        assortments,
        tables,
        *output_dirs,
        IncrementalRun(1, through=midyear_week),
        scope,
    )
    return label_sales(
        assortments, tables, *output_dirs, IncrementalRun(2, after=midyear_week), scope
    )
