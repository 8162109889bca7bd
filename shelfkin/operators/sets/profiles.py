"""Deduplicate identical item sets into profiles, each with one representative entity."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline_outer,
    lit,
    struct,
    transform,
)

from shelfkin.operators.joins import lookup_join
from shelfkin.operators.ranking import top_k
from shelfkin.operators.sets.item_sets import TOKEN_COLUMNS, ItemSets
from shelfkin.sources.scratch import materialize


def fingerprint() -> Column:
    """Return an aggregate that computes an order-independent 128-bit hash of distinct tokens in constant space."""
    return concat_ws(":", *(F.hex(bit_xor(token_col)) for token_col in TOKEN_COLUMNS))


@dataclass(frozen=True)
class Profiles:
    """Entities grouped by identical item sets.

    Attributes:
        members: One row per entity that has postings, with its ``size``, ``profile`` and ``width``
            (the number of items in the profile).
        sets: The postings of one representative per profile, with its ``width`` and the profile as ``entity``.
    """

    members: DataFrame
    sets: ItemSets

    @classmethod
    def of(cls, sets: ItemSets, also_alike: Sequence[str] = ()) -> "Profiles":
        """Group entities with the same items and the same values in the ``also_alike`` columns."""
        by_entity = sets.postings.groupBy(
            *dict.fromkeys([*sets.owner, "size", *also_alike])
        )
        profile = concat_ws(":", fingerprint(), *also_alike)
        members = materialize(
            by_entity.agg(profile.alias("profile"), count("*").alias("width")),
            "profiles",
        )
        representatives = members.groupBy(*sets.group, "profile", "width").agg(
            F.min("entity").alias("entity")
        )
        postings = lookup_join(sets.postings, representatives, sets.owner, "inner")
        postings = postings.withColumn("entity", col("profile")).drop("profile")
        return cls(
            members, sets.with_postings(materialize(postings, "profile-postings"))
        )

    def side(self, suffix: str) -> DataFrame:
        """Return the members as one side of a pair, suffixing the entity, size, profile and width columns."""
        side_cols = ("entity", "size", "profile", "width")
        return self.members.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in side_cols}
        )

    def narrow(self) -> "Profiles":
        """Return the profiles with few enough items to enumerate all their ``subsets``."""
        return self._where(col("width") <= self.sets.tuning.wide_profile)

    def wide(self) -> "Profiles":
        """Return the profiles with too many items to enumerate all their ``subsets``."""
        return self._where(col("width") > self.sets.tuning.wide_profile)

    def subsets(self, suffix: str) -> DataFrame:
        """Enumerate each profile's non-empty subsets, keyed by ``TOKEN_COLUMNS``, with their size as ``shared_count``.

        Wide profiles are first truncated to their ``wide_profile`` rarest items.
        """

        def extend_subsets(acc: Column, item: Column) -> Column:
            def with_item(subset: Column) -> Column:
                hash_cols = (
                    subset[token_col].bitwiseXOR(item[token_col]).alias(token_col)
                    for token_col in TOKEN_COLUMNS
                )
                return struct(
                    *hash_cols, (subset["shared_count"] + 1).alias("shared_count")
                )

            return concat(acc, transform(acc, with_item))

        rarest_items = top_k(
            self.sets.postings,
            ["entity"],
            ["holders", *TOKEN_COLUMNS],
            self.sets.tuning.wide_profile,
        )
        profile = col("entity").alias(f"profile_{suffix}")
        items = rarest_items.groupBy("entity").agg(
            collect_list(struct(*TOKEN_COLUMNS)).alias("items")
        )
        initial_subsets = array(
            struct(
                *(
                    lit(0).cast("bigint").alias(name)
                    for name in (*TOKEN_COLUMNS, "shared_count")
                )
            )
        )
        return items.select(
            profile, inline_outer(aggregate("items", initial_subsets, extend_subsets))
        ).where("shared_count > 0")

    def _where(self, condition: Column) -> "Profiles":
        return Profiles(self.members.where(condition), self.sets.where(condition))
