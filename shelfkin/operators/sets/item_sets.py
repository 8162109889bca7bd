"""Per-entity item sets, stored as the postings table that all set comparisons take as input."""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfkin.operators.joins import TILE_ROWS, lookup_join, union_by_name, tiled_join
from shelfkin.sources.scratch import materialize_with_metrics

# Two independent 64-bit hashes identify an item within its group. They are much cheaper to shuffle than
# its text, and the probability of any collision among a trillion items is below 1e-14.
TOKEN_COLUMNS = ("token", "token_check")
# The cost of ``companions`` is quadratic in set size, and the tags of larger sets collide too often to be useful.
_MAX_COMPANIONS = 128
# Expected number of sampled rows for a key with ``task_rows`` rows during hot key detection.
_SAMPLES_PER_TASK = 200
# Above this frequency, an item generates far more pairs than it has postings.
_LOW_FREQUENCY_THRESHOLD = 16


def hash_item_tokens(*columns: str) -> list[Column]:
    """Hash the columns that identify an item into its ``TOKEN_COLUMNS``."""
    return [
        xxhash64(lit(seed), *columns).alias(name)
        for seed, name in enumerate(TOKEN_COLUMNS)
    ]


def short_tag() -> Column:
    """Return a 16-bit fingerprint of an item's token. Items with different tags are guaranteed to differ."""
    return shiftright("token", 48).cast("smallint")


def distinct_postings(
    rows: DataFrame, group: Sequence[str], entity: str, item: str, **aggregates: Column
) -> DataFrame:
    """Deduplicate to one row (a posting) per group, ``entity`` and ``TOKEN_COLUMNS``, with optional ``aggregates``."""
    posting_key = [*group, col(entity).alias("entity"), *hash_item_tokens(*group, item)]
    if not aggregates:
        return rows.select(*posting_key).distinct()
    return rows.groupBy(*posting_key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


@dataclass(frozen=True)
class Tuning:
    """Thresholds that select the execution strategy for set comparisons. They never affect results.

    Attributes:
        tile_rows: Rows per side in each tile when pairing the entities that share an item.
        popular_holders: An item in more sets than this is popular. Its entities are compared as groups,
            unless the result has to list every pair.
        large_set: A set with more items than this is never collected into one array or one task.
        wide_profile: The maximum number of popular items in a set for which combinations are enumerated.
        task_rows: Items or sets with about this many rows or more are counted across several tasks.
    """

    tile_rows: int = TILE_ROWS
    popular_holders: int = 300
    large_set: int = 500
    wide_profile: int = 8
    task_rows: int = 1_000_000

    @property
    def compact_set(self) -> int:
        """The maximum size of a set whose tags are attached to its postings."""
        return min(self.large_set, _MAX_COMPANIONS)

    @property
    def few_holders(self) -> int:
        """The maximum ``holders`` count of a low-frequency item."""
        return min(self.popular_holders, _LOW_FREQUENCY_THRESHOLD)

    @classmethod
    def of(cls, spark: SparkSession) -> "Tuning":
        """The defaults, unless the session has settings such as ``spark.shelfkin.popular_holders``."""
        return cls(
            *(
                int(spark.conf.get(f"spark.shelfkin.{field.name}", str(field.default)))
                for field in fields(cls)
            )
        )


@dataclass(frozen=True)
class ItemSets:
    """A materialized table of ``distinct_postings`` with the counts needed to compare sets.

    Attributes:
        postings: The ``group`` columns, ``entity``, the item's ``TOKEN_COLUMNS``, the ``size`` of the
            entity's set and ``holders``, the item's frequency (the number of sets that contain it).
        group: Entities are compared only with those that have the same values in these columns.
        largest_set: An upper bound on ``size``.
        most_holders: An upper bound on ``holders``.
        accompanied: The same postings with their ``companions`` column, if it was precomputed.
    """

    postings: DataFrame
    group: tuple[str, ...]
    largest_set: int
    most_holders: int
    tuning: Tuning
    accompanied: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        entity: str,
        item: str,
        *,
        max_holders: int | None = None,
        tuning: Tuning | None = None,
        **aggregates: Column,
    ) -> "ItemSets":
        """Build item sets from ``rows``, which may contain duplicates but no null group, entity or item.

        Items in more than ``max_holders`` sets are excluded from all of them. ``aggregates`` are
        computed over each posting's source rows and added as columns.
        """
        entity_key = ["entity", *group]
        base_postings = distinct_postings(rows, group, entity, item, **aggregates)
        postings = lookup_join(
            base_postings,
            base_postings.groupBy(*TOKEN_COLUMNS).agg(count("*").alias("holders")),
            TOKEN_COLUMNS,
        )
        if max_holders is not None:
            base_postings = postings = postings.where(col("holders") <= max_holders)
        postings = lookup_join(
            postings,
            base_postings.groupBy(*entity_key).agg(count("*").alias("size")),
            entity_key,
        )
        postings, maxima = materialize_with_metrics(
            postings, "postings", size=F.max("size"), holders=F.max("holders")
        )
        tuning = tuning or Tuning.of(rows.sparkSession)
        return cls(
            postings, tuple(group), maxima["size"] or 0, maxima["holders"] or 0, tuning
        )

    @classmethod
    def of_stored(
        cls, rows: DataFrame, group: Sequence[str], entity: str, item: str
    ) -> "ItemSets":
        """Build item sets like ``of``, with far less shuffling, from ``rows`` that are cheap to read twice.

        Postings are shuffled once by item and once by set, and window functions add the counts and ``companions``.
        That puts each key in a single task, so this samples for hot keys first and falls back to ``of`` if any exist.
        """
        tuning = Tuning.of(rows.sparkSession)
        entity_key = ["entity", *group]
        tokenized = rows.select(
            *group, col(entity).alias("entity"), *hash_item_tokens(*group, item)
        )
        if _has_hot_key(tokenized, [TOKEN_COLUMNS, entity_key], tuning.task_rows):
            return cls.of(rows, group, entity, item, tuning=tuning)
        postings = (
            tokenized.repartition(*TOKEN_COLUMNS)
            .distinct()
            .withColumn("holders", count("*").over(Window.partitionBy(*TOKEN_COLUMNS)))
            .repartition(*entity_key)
            .select(
                *entity_key,
                *TOKEN_COLUMNS,
                "holders",
                count("*").over(Window.partitionBy(*entity_key)).alias("size"),
            )
        )
        postings = _add_companions(postings, entity_key, TOKEN_COLUMNS, tuning)
        materialized, maxima = materialize_with_metrics(
            postings, "postings", size=F.max("size"), holders=F.max("holders")
        )
        return cls(
            materialized.drop("companions"),
            tuple(group),
            maxima["size"] or 0,
            maxima["holders"] or 0,
            tuning,
            materialized,
        )

    @property
    def owner(self) -> tuple[str, ...]:
        """The columns that identify a set, with the highest-cardinality one first, which Spark sorts fastest."""
        return ("entity", *self.group)

    @property
    def pair(self) -> tuple[str, ...]:
        """The columns that identify a pair of sets."""
        return (*self.group, "entity_a", "entity_b")

    @property
    def has_popular_items(self) -> bool:
        """Whether any posting may satisfy ``is_popular``."""
        return self.most_holders > self.tuning.popular_holders

    @property
    def has_crowds(self) -> bool:
        """Whether any item's frequency may exceed ``tuning.few_holders``."""
        return self.most_holders > self.tuning.few_holders

    def is_popular(self) -> Column:
        """Return a predicate matching the postings of popular items."""
        return col("holders") > self.tuning.popular_holders

    def is_compact(self) -> Column:
        """Return a predicate matching the postings of sets small enough to attach their tags to each posting."""
        return col("size") <= self.tuning.compact_set

    def entities(self) -> DataFrame:
        """Return one row per set, with its ``size``."""
        return self.postings.select(*self.owner, "size").distinct()

    def where(self, condition: Column) -> "ItemSets":
        """Filter the postings; ``size`` and ``holders`` still describe the unfiltered data."""
        return self.with_postings(self.postings.where(condition))

    def with_postings(self, postings: DataFrame) -> "ItemSets":
        """Return a copy with the given subset of the postings, which may have extra columns."""
        return replace(self, postings=postings, accompanied=None)

    def rare(self) -> "ItemSets":
        """Keep only the postings of items that aren't popular."""
        return replace(
            self.where(~self.is_popular()),
            most_holders=min(self.most_holders, self.tuning.popular_holders),
        )

    def uncrowded(self) -> "ItemSets":
        """Keep only the postings of items with a frequency of at most ``tuning.few_holders``."""
        max_frequency = self.tuning.few_holders
        return replace(
            self.where(col("holders") <= max_frequency),
            most_holders=min(self.most_holders, max_frequency),
        )

    def with_companions(self, distinct_by: Sequence[str] = TOKEN_COLUMNS) -> "ItemSets":
        """Return the postings of shared items, each with the ``short_tag`` of every other shared item in its set.

        When two sets match on an item, these ``companions`` show whether they may overlap further. They include
        only items that differ from the posting's in ``distinct_by``, and are null unless the set ``is_compact``.
        """
        is_shareable = col("holders") > 1
        if self.accompanied is not None and tuple(distinct_by) == TOKEN_COLUMNS:
            return self.with_postings(self.accompanied.where(is_shareable))
        large_set_postings = self.postings.where(is_shareable & ~self.is_compact())
        return self.with_postings(
            union_by_name(self.compact_with_companions(distinct_by), large_set_postings)
        )

    def compact_with_companions(
        self, distinct_by: Sequence[str] = TOKEN_COLUMNS
    ) -> DataFrame:
        """Return the ``with_companions`` postings for compact sets only."""
        compact_postings = self.postings.where((col("holders") > 1) & self.is_compact())
        return _add_companions(compact_postings, self.owner, distinct_by, self.tuning)

    def co_holders(
        self, other: "ItemSets | None" = None, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per item and ordered pair of entities sharing it, the second from ``other`` if given.

        The output has the group columns plus each side's ``entity``, ``size`` and, where present, ``companions``
        and ``carry`` columns, suffixed with ``_a`` and ``_b``.
        """

        def select_with_suffix(
            postings: DataFrame, suffix: str, *key_columns: str
        ) -> DataFrame:
            side_columns = [
                name
                for name in ("entity", "size", "companions", *carry)
                if name in postings.columns
            ]
            return postings.select(
                *key_columns,
                *(col(name).alias(f"{name}_{suffix}") for name in side_columns),
            )

        # A token implies its group, but identical columns on both sides let a self-join reuse one shuffle.
        join_keys = TOKEN_COLUMNS if other else (*TOKEN_COLUMNS, *self.group)
        other = other or self
        left = select_with_suffix(self.postings, "a", *TOKEN_COLUMNS, *self.group)
        right = select_with_suffix(other.postings, "b", *join_keys)
        max_frequency = max(self.most_holders, other.most_holders)
        return tiled_join(
            left, right, join_keys, max_frequency, self.tuning.tile_rows
        ).drop(*TOKEN_COLUMNS)


def _add_companions(
    postings: DataFrame,
    entity_key: Sequence[str],
    distinct_by: Sequence[str],
    tuning: Tuning,
) -> DataFrame:
    """Add the ``companions`` column, which is null for non-compact sets and for items in only one set."""
    is_eligible = (col("holders") > 1) & (col("size") <= tuning.compact_set)
    set_window = Window.partitionBy(*entity_key)
    if tuple(distinct_by) == TOKEN_COLUMNS:
        # Slice out the posting's own tag, because slicing supports codegen and ``F.filter`` doesn't.
        collected = postings.withColumn(
            "tags", collect_list(when(is_eligible, short_tag())).over(set_window)
        )
        tag_position = array_position("tags", short_tag()).cast("int")
        other_tags = concat(
            F.slice("tags", 1, tag_position - 1),
            F.slice("tags", tag_position + 1, size("tags")),
        )
    else:
        key_hash = xxhash64(*distinct_by).alias("part")
        items = collect_list(
            when(is_eligible, struct(key_hash, short_tag().alias("tag")))
        ).over(set_window)
        collected = postings.select("*", key_hash, items.alias("items"))
        other_tags = F.filter("items", lambda item: item["part"] != col("part"))["tag"]
    return collected.select(
        *postings.columns, when(is_eligible, sort_array(other_tags)).alias("companions")
    )


def _has_hot_key(
    rows: DataFrame, keys: Sequence[Sequence[str]], task_rows: int
) -> bool:
    """Estimate from a sample whether any of the ``keys`` has a value with at least ``task_rows`` rows."""
    fraction = min(1.0, _SAMPLES_PER_TASK / task_rows)
    sampled_keys = rows.sample(fraction, seed=0).select(
        explode(array(*(xxhash64(*key) for key in keys))).alias("value")
    )
    return (
        not sampled_keys.groupBy("value")
        .count()
        .where(col("count") >= fraction * task_rows)
        .isEmpty()
    )
