"""Fiscal calendar lookups. Week numbers are encoded as fiscal year * 100 + week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, row_number

from shelfkin.sources.tables import TableLocations, read_table


def read_fiscal_days(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return the mapping from ``day_nbr`` to ``wk_nbr``."""
    week_number = col("acctg_yr") * 100 + col("acctg_wk")
    calendar = read_table(spark, tables, "fiscal_calendar")
    return calendar.select(
        col("acctg_dt").alias("day_nbr"), week_number.alias("wk_nbr")
    )


def read_fiscal_weeks(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return each ``wk_nbr`` with its ``next_week`` and a ``week_index`` that is consecutive across years."""
    # This unpartitioned window runs in a single task, but there are at most 53 rows per year.
    week_window = Window.orderBy("wk_nbr")
    weeks = read_fiscal_days(spark, tables).select("wk_nbr").distinct()
    return weeks.withColumns(
        {
            "week_index": row_number().over(week_window),
            "next_week": lead("wk_nbr").over(week_window),
        }
    )
