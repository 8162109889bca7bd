"""A table of similar member pairs per division, updated incrementally from purchases and returns.

Members are compared on the products for which they have positive net units. Net units are stored alongside the
pairs, so each batch only recomputes pairs for members whose product set changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from shelfkin.functions.jaccard import DistanceLimit
from shelfkin.functions.sums import sum_columns
from shelfkin.operators.joins import lookup_join
from shelfkin.operators.sets.close_pairs import close_pairs
from shelfkin.operators.sets.item_sets import ItemSets
from shelfkin.sources.layered import LayeredTable
from shelfkin.sources.scratch import materialize
from shelfkin.sources.storage import Journal
from shelfkin.sources.versioned import ChangeId

_EDGE_KEY = ("div_no", "entity_a", "entity_b")
_MEMBER_KEY = ["div_no", "member_id"]
_PRODUCT_KEY = ["div_no", "prodirlnbr"]
_MEMBER_PRODUCT_KEY = [*_MEMBER_KEY, "prodirlnbr"]


def update_edges(
    purchases: DataFrame, path: str, batch_id: str, at_most: float = 0.8
) -> DataFrame:
    """Apply a batch of ``purchases`` to the table and return the ``edge_changes``, which are empty on a replay.

    A partially applied batch must be retried before any other. ``at_most`` cannot change after the first batch.
    """
    spark = purchases.sparkSession
    change_id = ChangeId(batch_id)
    holdings = _holdings_table(spark, path)
    edges = _edges_table(spark, path)
    settings = Journal(spark, f"{path}/settings")
    if not settings.state:
        settings.record({"at_most": at_most})
    if settings.state["at_most"] != at_most:
        raise ValueError(
            f"the pairs at {path} were made with at_most={settings.state['at_most']}"
        )
    if edges.layers.has_applied(change_id):
        return edge_changes(edges.read().limit(0), edges.read().limit(0))
    if (
        incomplete_batches := holdings.layers.sources
        - edges.layers.sources
        - {batch_id}
    ):
        raise ValueError(
            f"delivery {min(incomplete_batches)!r} was stopped halfway and must be sent again first"
        )

    unit_deltas = (
        purchases.select(*_MEMBER_PRODUCT_KEY, "unitqty")
        .dropna()
        .groupBy(*_MEMBER_PRODUCT_KEY)
        .agg(*sum_columns("unitqty"))
    )
    holdings.add(unit_deltas, change_id)
    updated_holdings = holdings.read(unit_deltas.select(*_MEMBER_PRODUCT_KEY)).join(
        unit_deltas.withColumnRenamed("unitqty", "arrived"), _MEMBER_PRODUCT_KEY
    )
    changed = materialize(
        updated_holdings.where("(unitqty > 0) != (unitqty - arrived > 0)")
        .select(*_MEMBER_KEY)
        .distinct(),
        "changed",
    )

    old_edges_a, old_edges_b = (
        edges.read(changed.toDF("div_no", entity_col)) for entity_col in _EDGE_KEY[1:]
    )
    new_edges = _compute_changed_member_edges(
        changed, holdings, DistanceLimit.at_most(at_most)
    )
    changes = materialize(
        edge_changes(old_edges_a.union(old_edges_b).distinct(), new_edges),
        "edge-changes",
    )
    merge_edge_changes(changes, path, batch_id)
    return changes


def edge_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff the old and new edges into ``insert``, ``update`` and ``delete`` rows."""
    old_distance = col("old_distance")
    new_distance = col("new_distance")
    change_type = (
        when(old_distance.isNull(), "insert")
        .when(new_distance.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old.withColumnRenamed("jaccard_distance", "old_distance")
        .join(
            new.withColumnRenamed("jaccard_distance", "new_distance"),
            list(_EDGE_KEY),
            "full",
        )
        .where(~old_distance.eqNullSafe(new_distance))
        .select(
            *_EDGE_KEY, change_type.alias("change_type"), "old_distance", "new_distance"
        )
    )


def merge_edge_changes(changes: DataFrame, path: str, batch_id: str) -> bool:
    """Merge ``edge_changes`` into the table as ``batch_id``. Idempotent, even if reapplied under a different id."""
    rows = changes.select(*_EDGE_KEY, col("new_distance").alias("jaccard_distance"))
    return _edges_table(changes.sparkSession, path).add(rows, ChangeId(batch_id))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored edges."""
    return _edges_table(spark, path).read()


def _compute_changed_member_edges(
    changed: DataFrame, holdings: LayeredTable, limit: DistanceLimit
) -> DataFrame:
    """Compute the edges of changed members, considering only members who ever bought one of their products."""
    products = (
        holdings.read(changed).where("unitqty > 0").select(*_PRODUCT_KEY).distinct()
    )
    candidate_members = (
        lookup_join(holdings.layers.read(), products, _PRODUCT_KEY, "left_semi")
        .select(*_MEMBER_KEY)
        .distinct()
    )
    positive_holdings = lookup_join(
        holdings.read(candidate_members).where("unitqty > 0"),
        changed.withColumn("changed", lit(True)),
        _MEMBER_KEY,
    )
    sets = ItemSets.of(
        materialize(positive_holdings, "kept"),
        ["div_no"],
        "member_id",
        "prodirlnbr",
        changed=count("changed") > 0,
    )
    return close_pairs(sets, limit, focus=col("changed")).select(
        *_EDGE_KEY, "jaccard_distance"
    )


def _holdings_table(spark: SparkSession, path: str) -> LayeredTable:
    schema = "div_no bigint, member_id string, prodirlnbr bigint, unitqty bigint"
    return LayeredTable(
        spark, f"{path}/holdings", schema, _MEMBER_PRODUCT_KEY, sum_columns("unitqty")
    )


def _edges_table(spark: SparkSession, path: str) -> LayeredTable:
    schema = "div_no bigint, entity_a string, entity_b string, jaccard_distance double"
    return LayeredTable(spark, f"{path}/edges", schema, _EDGE_KEY)
