"""Extract the highest-scoring conversations from message reply trees.

Ancestors are resolved by pointer doubling, so a thread of n turns takes log n self-joins. The joins carry only
ids and scores. The texts are shuffled once, by tree, and keep that partitioning until they are formatted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    md5,
    nanvl,
    nullif,
    row_number,
    struct,
    unhex,
)

from shelfkin.llm.chat_template import format_conversations
from shelfkin.llm.corpus import deduplicate_by_key, text_or_empty
from shelfkin.operators.joins import lookup_join, union_by_name
from shelfkin.operators.ranking import top_k
from shelfkin.sources.scratch import materialize, materialize_with_metrics

_MESSAGE_KEY = ["tree_id", "message_id"]
_ANCESTOR_KEY = ["tree_id", "ancestor"]
_PATH_COLUMNS = ["tree_id", "leaf_id", "rank_no", "score"]
# Trees with more messages than this are pruned to their selected paths before being shuffled to a single task.
LARGE_TREE_THRESHOLD = 10_000


def format_reply_trees(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Render each path from ``select_best_paths`` as one ``formatted`` conversation with its ``loss_spans``."""
    return format_conversations(
        select_best_paths(messages, paths_per_tree), _PATH_COLUMNS
    )


def select_best_paths(
    messages: DataFrame, paths_per_tree: int = 1, large_tree: int = LARGE_TREE_THRESHOLD
) -> DataFrame:
    """Return the turns of each tree's highest-scoring root-to-leaf paths.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns
    are ignored. Each output row is one turn: its ``position``, ``role`` and ``text``, plus the path's ``tree_id``,
    ``leaf_id``, ``rank_no`` and mean ``score``. Ties are broken by longest path, then by smallest leaf id.

    A message whose parent is null or missing is a root. Messages in or below a cycle have no root and are
    dropped, as are those with a null ``tree_id`` or ``message_id``. Duplicates on that key resolve to the maximum
    row. Null and NaN scores count as 0, and empty input returns no rows. ``large_tree`` doesn't affect the result.
    """
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    messages = deduplicate_by_key(
        messages.select(*_MESSAGE_KEY, "parent_id", "role", "text", score),
        *_MESSAGE_KEY,
    )
    levels = _build_ancestor_levels(
        messages.select(
            *_MESSAGE_KEY,
            col("parent_id").alias("ancestor"),
            lit(1).alias("turns"),
            "score",
        )
    )

    parents = (
        levels[0].select("tree_id", col("ancestor").alias("message_id")).distinct()
    )
    leaves = _get_rooted_messages(levels).join(parents, _MESSAGE_KEY, "left_anti")
    leaves = leaves.withColumns(
        {"leaf_id": col("message_id"), "score": col("score") / col("turns")}
    )
    top_leaves = top_k(
        leaves, ["tree_id"], [desc("score"), desc("turns"), "leaf_id"], paths_per_tree
    )
    path_nodes = materialize(
        _expand_paths(
            materialize(top_leaves.select(*_PATH_COLUMNS, "turns"), "leaves"), levels
        ),
        "steps",
    )

    texts = messages.select(*_MESSAGE_KEY, "role", "text")
    large_tree_ids = (
        levels[0]
        .groupBy("tree_id")
        .count()
        .where(col("count") > large_tree)
        .select("tree_id")
    )
    large_tree_ids, metrics = materialize_with_metrics(
        large_tree_ids, "large-trees", trees=count("*")
    )
    if metrics["trees"]:
        path_texts = lookup_join(
            lookup_join(texts, large_tree_ids, ["tree_id"], "left_semi"),
            path_nodes,
            _MESSAGE_KEY,
            "left_semi",
        )
        texts = lookup_join(
            texts, large_tree_ids, ["tree_id"], "left_anti"
        ).unionByName(path_texts)
    return _with_texts(path_nodes, texts)


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to trees where each turn replies to the previous one.

    Duplicate rows are kept as separate turns. Null turns sort last; ties are broken by role, then by the text's MD5.
    """
    role = coalesce("role", lit(""))
    digest = unhex(md5(text_or_empty())).alias("digest")
    valid_rows = conversations.where(col("conv_id").isNotNull())
    turns = valid_rows.select(
        col("conv_id").alias("tree_id"), "turn", "role", "text", digest
    )
    turn_number = row_number().over(
        Window.partitionBy("tree_id").orderBy(asc_nulls_last("turn"), role, "digest")
    )
    numbered = turns.select("tree_id", turn_number.alias("message_id"), "role", "text")
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def _build_ancestor_levels(edges: DataFrame) -> list[DataFrame]:
    """Build levels where level k has each message's 2^k-th ``ancestor``, or null, and cumulative ``turns`` and ``score``.

    Messages resolved to a root are excluded from later levels, so a few long threads add no work for the others.
    """
    levels, n_unresolved = [], None
    while True:
        level, metrics = materialize_with_metrics(
            edges, "ancestors", climbing=count("ancestor")
        )
        levels.append(level)
        # In a tree every iteration resolves at least one message, so an unchanged count indicates a cycle.
        if metrics["climbing"] in (0, n_unresolved):
            return levels
        n_unresolved = metrics["climbing"]
        unresolved = level.where(col("ancestor").isNotNull())
        ancestor_lookup = unresolved.union(_get_rooted_messages(levels)).toDF(
            *_ANCESTOR_KEY, "further", "turns_above", "score_above"
        )
        ancestors = ancestor_lookup.join(
            unresolved.select(*_ANCESTOR_KEY).distinct(), _ANCESTOR_KEY, "left_semi"
        )
        edges = lookup_join(unresolved, ancestors, _ANCESTOR_KEY).select(
            *_MESSAGE_KEY,
            col("further").alias("ancestor"),
            (col("turns") + coalesce("turns_above", lit(0))).alias("turns"),
            (col("score") + coalesce("score_above", lit(0.0))).alias("score"),
        )


def _get_rooted_messages(levels: list[DataFrame]) -> DataFrame:
    """Return the messages resolved to a root, with the total ``turns`` and ``score`` of their path."""
    return union_by_name(*levels).where(col("ancestor").isNull())


def _expand_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the ``message_id`` at each ``position`` of the paths that end in ``leaves``.

    Each level adds the midpoints between the messages found so far. A path is included starting at the highest
    level whose stride is less than the path's length.
    """
    leaf_nodes = leaves.select(
        *_PATH_COLUMNS,
        col("leaf_id").alias("message_id"),
        (col("turns") - 1).alias("position"),
    )
    path_nodes = leaf_nodes.limit(0)
    for level_index, level in reversed(list(enumerate(levels[:-1]))):
        stride = 2**level_index
        path_nodes = path_nodes.union(
            leaf_nodes.where(col("position").between(stride, 2 * stride - 1))
        )
        path_nodes = lookup_join(
            path_nodes,
            level.select(*_MESSAGE_KEY, "ancestor").where(col("ancestor").isNotNull()),
            _MESSAGE_KEY,
        )
        ancestor_node = struct(
            col("ancestor").alias("message_id"),
            (col("position") - stride).alias("position"),
        )
        path_nodes = path_nodes.select(
            *_PATH_COLUMNS,
            inline(array(struct("message_id", "position"), ancestor_node)),
        )
        path_nodes = path_nodes.where(col("position") >= 0)
    return path_nodes.union(leaf_nodes.where(col("position") == 0))


def _with_texts(path_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the message's ``role`` and ``text`` to each path node, leaving the rows partitioned by tree.

    A join would reshuffle the texts on the full join key, whereas a window can reuse partitioning on a subset of it.
    """
    path_positions = path_nodes.select(
        *_MESSAGE_KEY, struct("leaf_id", "rank_no", "score", "position").alias("place")
    )
    combined = union_by_name(
        texts.repartition("tree_id"), path_positions.repartition("tree_id")
    )
    with_positions = combined.withColumn(
        "places", collect_list("place").over(Window.partitionBy(*_MESSAGE_KEY))
    )
    return with_positions.where(col("place").isNull()).select(
        "tree_id", inline("places"), "role", "text"
    )
