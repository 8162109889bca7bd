"""An append-only register of assortment ids, loaded incrementally without renumbering existing entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfkin.assortments.levels import FAMILY
from shelfkin.assortments.weekly import number_assortments
from shelfkin.operators.joins import lookup_join
from shelfkin.sources.versioned import ChangeId, VersionedTable

_REGISTER_KEY = (*FAMILY, "assortment_id")
_SCHEMA = """
    assortment_level string, div_nbr bigint, product_type string, level_key string, season string,
    season_correspondence string, assortment_id string, prefix string, unique_id bigint, first_load int
"""


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """Read all registered assortments with their ``prefix``, ``unique_id`` and ``first_load``."""
    return _get_register_table(spark, path).read()


def register_assortments(assortments: DataFrame, path: str, load_id: int) -> bool:
    """Register new weekly assortments, assigning the next sequential ids within each family.

    Each load only appends its own partition. Returns False without writing if the load was already applied.
    """
    register = _get_register_table(assortments.sparkSession, path)
    change_id = ChangeId(f"load {load_id}")
    if register.has_applied(change_id):
        return False
    existing = register.read()
    new_assortments = (
        assortments.select(*_REGISTER_KEY)
        .distinct()
        .join(existing, list(_REGISTER_KEY), "left_anti")
    )
    max_ids = existing.groupBy(*FAMILY).agg(F.max("unique_id").alias("taken"))
    new_rows = lookup_join(
        number_assortments(new_assortments), max_ids, FAMILY
    ).withColumns(
        {
            "unique_id": col("unique_id") + coalesce("taken", lit(0)),
            "first_load": lit(load_id),
        }
    )
    return register.commit(new_rows, change_id, parts={load_id})


def _get_register_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, _SCHEMA, part=col("first_load"))
