"""Maximum coverage: select a few items that together cover as many entities as possible.

The greedy algorithm achieves at least 1 - 1/e of the optimal coverage (Nemhauser, Wolsey and Fisher, 1978).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from shelfkin.operators.joins import lookup_join, union_by_name
from shelfkin.operators.ranking import top_k
from shelfkin.sources.scratch import IterationCheckpoint, materialize


def greedy_cover(
    df: DataFrame, group: Sequence[str], entity: str, item: str, k: int
) -> DataFrame:
    """Select up to ``k`` items per group, ordered by ``rank_no``, each covering the most uncovered entities.

    ``gain`` counts the newly covered entities, ``covered`` is its running total, and ``share`` is the fraction
    of the group's entities covered. Ties go to the smallest item, and selection stops once a group is fully
    covered. Duplicate rows and rows with a null are ignored.

    All groups are processed together, and each iteration reads only the entities that are still uncovered.
    """
    if k < 1:
        raise ValueError(f"at least one item must be picked, got {k}")
    entity_key = [entity, *group]
    entity_items = materialize(
        df.select(*entity_key, item).dropna().distinct(), "holdings"
    )
    checkpoint = IterationCheckpoint(df.sparkSession, "uncovered")
    uncovered = entity_items
    selections = []
    for rank in range(1, k + 1):
        gains = uncovered.groupBy(*group, item).agg(count("*").alias("gain"))
        best_items = materialize(
            top_k(gains, group, [desc("gain"), item], 1).withColumn(
                "rank_no", lit(rank)
            ),
            "picks",
        )
        selections.append(best_items)
        if rank == k:
            break
        newly_covered = lookup_join(
            uncovered, best_items, [item, *group], "left_semi"
        ).select(*entity_key)
        uncovered, metrics = checkpoint.save(
            lookup_join(uncovered, newly_covered, entity_key, "left_anti"),
            rows=count("*"),
        )
        if not metrics["rows"]:
            break

    totals = entity_items.groupBy(*group).agg(count_distinct(entity).alias("entities"))
    ranked = union_by_name(*selections).withColumn(
        "covered", F.sum("gain").over(Window.partitionBy(*group).orderBy("rank_no"))
    )
    share = (col("covered") / col("entities")).alias("share")
    return ranked.join(totals, list(group)).select(
        *group, "rank_no", item, "gain", "covered", share
    )
