"""Referential integrity checks and validation for the inventory, receipt and POS fact tables."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from shelfkin.functions.sums import total
from shelfkin.operators.joins import lookup_join, union_by_name
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.scratch import new_scratch_path, write_table
from shelfkin.sources.tables import TableLocations, check_schema, read_table
from shelfkin.supply.calendar import read_fiscal_days

# The master table and column that each foreign key references.
_FOREIGN_KEY_TARGETS = {
    "sku": ("merch_hierarchy", "sku_id"),
    "store": ("facilities", "fty_id_no"),
    "date": ("fiscal_calendar", "acctg_dt"),
}
# The foreign key columns of each fact table.
_FOREIGN_KEY_COLUMNS = {
    "weekly_inventory": {"sku": "sku_id", "store": "locn_nbr", "date": "wk_end_dt"},
    "daily_receipts": {"sku": "sku_id", "store": "locn_nbr", "date": "day_nbr"},
    "pos_detail": {"sku": "skuid", "store": "locnnbr", "date": "trandt"},
}
_POS_KEY_COLUMNS = ("wknbr", "trandt", "locnnbr", "skuid", "prodirlnbr")


def source_orphan_audit(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Count the rows with a null or orphaned SKU, store or date, per fact table and foreign key.

    Each fact table is scanned once and pre-aggregated to counts per key value before any join.
    """

    def unpivot_keys(table_name: str, key_columns: dict[str, str]) -> DataFrame:
        def key_as_bigint(key_name: str) -> Column:
            return (
                unix_date(key_columns[key_name])
                if key_name == "date"
                else col(key_columns[key_name])
            ).cast("bigint")

        key_structs = [
            struct(lit(key_name).alias("link"), key_as_bigint(key_name).alias("value"))
            for key_name in key_columns
        ]
        return read_table(spark, tables, table_name).select(
            lit(table_name).alias("table_name"), inline(array(*key_structs))
        )

    fact_keys = union_by_name(
        *(unpivot_keys(name, columns) for name, columns in _FOREIGN_KEY_COLUMNS.items())
    )
    master_keys = union_by_name(
        *(
            unpivot_keys(name, {key_name: column})
            for key_name, (name, column) in _FOREIGN_KEY_TARGETS.items()
        )
    )
    known_keys = master_keys.select(
        "link", "value", lit(True).alias("is_known")
    ).distinct()

    is_orphan = col("value").isNotNull() & col("is_known").isNull()
    audit_counts = (
        fact_keys.groupBy("table_name", "link", "value")
        .count()
        .join(known_keys, ["link", "value"], "left")
        .groupBy("table_name", "link")
        .agg(
            total("count").alias("row_count"),
            total(when(col("value").isNull(), col("count"))).alias("null_rows"),
            total(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    all_foreign_keys = create_literal_df(
        spark,
        product(_FOREIGN_KEY_COLUMNS, _FOREIGN_KEY_TARGETS),
        "table_name string, link string",
    )
    return all_foreign_keys.join(audit_counts, ["table_name", "link"], "left").fillna(0)


def with_validation_status(lines: DataFrame, tables: TableLocations) -> DataFrame:
    """Add a ``verdict`` column holding each POS line's first failed check, or ``ok``."""
    spark = lines.sparkSession
    days = read_fiscal_days(spark, tables).toDF("trandt", "calendar_week")
    items = read_table(spark, tables, "item_master")
    products = items.select(
        col("prd_irl_no").alias("prodirlnbr"), lit(True).alias("is_known")
    ).distinct()
    validation_status = (
        when(greatest(*(col(key).isNull() for key in _POS_KEY_COLUMNS)), "missing_key")
        .when(col("unitqty").isNull(), "missing_quantity")
        .when(~col("wknbr").eqNullSafe(col("calendar_week")), "wrong_week")
        .when(col("is_known").isNull(), "unknown_product")
        .otherwise("ok")
    )
    joined_lines = lookup_join(
        lines.join(days, "trandt", "left"), products, ["prodirlnbr"]
    )
    return joined_lines.select(*lines.columns, validation_status.alias("verdict"))


def pos_validation(
    spark: SparkSession, tables: TableLocations, out_dir: str | None = None
) -> DataFrame:
    """Validate the POS lines, quarantine invalid ones, and count lines and units per store and verdict.

    A single pass writes all lines, unchanged except for the added verdict, to the ``status=accepted`` and
    ``status=quarantined`` partitions under ``out_dir``. Raises if the table fails schema validation.
    """
    check_schema(spark, tables, "pos_detail")
    out_dir = out_dir or new_scratch_path(spark, "till-lines")
    validated_lines = with_validation_status(
        read_table(spark, tables, "pos_detail"), tables
    )
    status = when(col("verdict") == "ok", "accepted").otherwise("quarantined")
    return (
        write_table(
            validated_lines.withColumn("status", status), out_dir, folders=["status"]
        )
        .groupBy(col("locnnbr").alias("store"), "verdict")
        .agg(count("*").alias("line_count"), total("unitqty").alias("units"))
    )
