"""Exact counts over all overlapping pairs, without enumerating pairs that share only popular items.

An item in n sets produces n squared pairs, so only pairs that share a rare item are enumerated. For all other
pairs, the overlap equals that of their *profiles*, the popular items of each set. Pairs of narrow profiles are
counted in linear time by inclusion-exclusion over item subsets (following Deng, Tao and Li, 2018). Only wide
profiles, which have too many subsets, are joined directly with the others.
"""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, expr, lit, posexplode, when

from shelfkin.operators.joins import lookup_join, union_by_name
from shelfkin.operators.sets.item_sets import TOKEN_COLUMNS, ItemSets
from shelfkin.operators.sets.pairs import (
    count_item_matches,
    add_mirrored_pairs,
    is_canonical_order,
    join_shared_items,
    split_item_matches,
    swap_sides,
    aggregate_item_matches,
)
from shelfkin.operators.sets.profiles import Profiles
from shelfkin.sources.scratch import materialize


class Overlaps:
    """Overlaps within ``sets``, or between ``sets`` (side a) and other entities' sets (side b).

    Attributes:
        rare: Rare-item postings for both sides, including the columns added by ``with_companions``.
        profiles: Profiles for both sides, or None if there are no popular items.
    """

    def __init__(self, sets: ItemSets, others: ItemSets | None = None):
        self.left = sets
        self.right = others or sets
        self._is_self_join = others is None
        self.both_sides = (
            sets.with_postings(sets.postings.unionByName(others.postings))
            if others
            else sets
        )
        self.rare = left, right = tuple(
            side.with_companions().rare() for side in (self.left, self.right)
        )
        self._meetings = (
            left.co_holders(right)
            if others
            else left.co_holders().where(is_canonical_order())
        )
        self._single_pairs, self._further_meetings = split_item_matches(self._meetings)
        self.profiles: tuple[Profiles, Profiles] | None = None
        if sets.has_popular_items:
            left_profiles = Profiles.of(sets.where(sets.is_popular()))
            self.profiles = left_profiles, (
                Profiles.of(others.where(others.is_popular()))
                if others
                else left_profiles
            )

    def from_each_side(self, pairs: DataFrame) -> DataFrame:
        """Mirror the pairs of a self-join so that both entities appear as ``entity_a``; otherwise return them as is."""
        return add_mirrored_pairs(pairs) if self._is_self_join else pairs

    def partner_counts(self) -> DataFrame:
        """Count the overlapping ``partners`` of each ``entity_a``, omitting entities with none."""
        counts = (
            self.from_each_side(self._listed)
            .where(col("shared_popular") == 0)
            .withColumn("partners", lit(1))
        )
        if self.profiles:
            left, right = self.profiles
            profile_counts = (
                right.side("b").groupBy("profile_b").agg(F.count("*").alias("partners"))
            )
            subset_counts = (
                right.narrow()
                .subsets("b")
                .join(profile_counts, "profile_b")
                .groupBy(*TOKEN_COLUMNS)
                .agg(_sum("partners"))
            )
            signed_count = when(
                col("shared_count") % 2 == 1, col("partners")
            ).otherwise(-col("partners"))
            narrow_counts = lookup_join(
                left.narrow().subsets("a"), subset_counts, TOKEN_COLUMNS, "inner"
            ).withColumn("partners", signed_count)
            profile_partners = union_by_name(
                narrow_counts,
                lookup_join(self._wide_pairs(), profile_counts, ["profile_b"]),
            ).groupBy("profile_a")
            profile_partners = profile_partners.agg(
                (F.sum("partners") - int(self._is_self_join)).alias("partners")
            )
            counts = union_by_name(
                counts,
                lookup_join(
                    left.side("a"),
                    profile_partners.where("partners > 0"),
                    ["profile_a"],
                    "inner",
                ),
            )
        return counts.groupBy(*self.left.group, "entity_a").agg(_sum("partners"))

    def histogram(self) -> DataFrame:
        """Count distinct ``pairs`` per group, ``shared_count`` and ``union_count``.

        Item matches count each pair by its rare items only, and profiles count it by its popular items only.
        Pairs that share both kinds are then moved from those two bins to the correct one, and self-pairs are
        subtracted.
        """
        group_cols = self.left.group

        def to_histogram_rows(
            pairs: DataFrame, shared_col: str, count: Column
        ) -> DataFrame:
            union_count = col("size_a") + col("size_b") - col(shared_col)
            return pairs.select(
                *group_cols,
                col(shared_col).alias("shared_count"),
                union_count.alias("union_count"),
                count,
            )

        # In a self-join, profiles count each pair in both orders, so double the other counts and halve the total.
        multiplicity = 2 if self._is_self_join else 1
        rare_pairs = aggregate_item_matches(self._meetings)
        if self.profiles:
            rare_pairs = materialize(rare_pairs, "rare-pairs")
        counts = to_histogram_rows(
            rare_pairs, "shared_count", (multiplicity * col("pairs")).alias("pairs")
        )
        if self.profiles:
            counts = counts.union(
                to_histogram_rows(
                    self._pair_counts_by_profile(), "shared_count", col("pairs")
                )
            )
            counts = counts.union(
                to_histogram_rows(
                    self._moves(rare_pairs), "shared", multiplicity * col("change")
                )
            )
            if self._is_self_join:
                self_pairs = (
                    self.profiles[0].side("a").withColumn("size_b", col("size_a"))
                )
                counts = counts.union(to_histogram_rows(self_pairs, "width_a", lit(-1)))
        return (
            counts.groupBy(*group_cols, "shared_count", "union_count")
            .agg(expr(f"sum(pairs) div {multiplicity}").alias("pairs"))
            .where(col("pairs") > 0)
        )

    @cached_property
    def counted_pairs(self) -> DataFrame:
        """Pairs that share a rare item and possibly others, with ``shared_count`` and ``shared_popular``."""
        pairs = count_item_matches(self._further_meetings)
        if not self.profiles:
            return pairs.withColumn("shared_popular", lit(0))
        pairs = materialize(pairs, "rare-pairs")
        pairs_with_sizes = pairs.drop("shared_count")
        popular_matches = self._shared_popular_items(pairs_with_sizes)
        shared_count = (F.sum("shared_count") + F.count("swapped")).alias(
            "shared_count"
        )
        return (
            union_by_name(pairs, popular_matches)
            .groupBy(*pairs_with_sizes.columns)
            .agg(shared_count, F.count("swapped").alias("shared_popular"))
        )

    @property
    def _listed(self) -> DataFrame:
        """All pairs that share a rare item, with the same columns as ``counted_pairs``."""
        return union_by_name(
            self._single_pairs.withColumn("shared_popular", lit(0)), self.counted_pairs
        )

    def _shared_popular_items(self, pairs: DataFrame) -> DataFrame:
        """Return one row per pair and shared popular item. ``swapped`` is true if set b's items were looked up."""
        popular_sets = self.both_sides.where(self.left.is_popular())
        size_ordered_pairs = swap_sides(
            pairs.withColumn("swapped", col("size_a") > col("size_b")), col("swapped")
        )
        return swap_sides(
            join_shared_items(size_ordered_pairs, popular_sets, popular_sets),
            col("swapped"),
        )

    def _moves(self, rare_pairs: DataFrame) -> DataFrame:
        """Return three histogram corrections (``shared``, ``change``) per pair sharing both rare and popular items."""
        pairs = rare_pairs.where(col("entity_a").isNotNull()).drop("pairs")
        mixed_pairs = (
            self._shared_popular_items(pairs)
            .groupBy(*pairs.columns)
            .agg(F.count("*").alias("popular"))
        )
        corrections_expr = "stack(3, shared_count, -1, popular, -1, shared_count + popular, 1) AS (shared, change)"
        return mixed_pairs.selectExpr("*", corrections_expr)

    def _wide_pairs(self) -> DataFrame:
        """Compute ``shared_count`` for each overlapping ``profile_a`` and ``profile_b`` where at least one is wide."""
        left, right = self.profiles
        matches = union_by_name(
            left.wide().sets.co_holders(right.sets),
            left.narrow().sets.co_holders(right.wide().sets),
        )
        return count_item_matches(
            matches.select("entity_a", "entity_b").toDF("profile_a", "profile_b")
        )

    def _pair_counts_by_profile(self) -> DataFrame:
        """Count ordered entity ``pairs`` by number of shared popular items and by set sizes."""
        (left, right), group_cols = self.profiles, self.left.group
        profile_counts_a = (
            left.side("a")
            .groupBy("profile_a", "size_a")
            .agg(F.count("*").cast("decimal(20)").alias("pairs"))
        )
        profile_counts_b = (
            right.side("b").groupBy(*group_cols, "profile_b", "size_b").count()
        )
        pair_count = col("pairs") * col("count")
        wide_counts = lookup_join(
            self._wide_pairs(), profile_counts_a, ["profile_a"]
        ).groupBy("profile_b", "size_a", "shared_count")
        wide_counts = (
            wide_counts.agg(_sum("pairs"))
            .join(profile_counts_b, "profile_b")
            .withColumn("pairs", pair_count)
        )

        subsets_a = (
            left.narrow()
            .subsets("a")
            .join(profile_counts_a, "profile_a")
            .groupBy(*TOKEN_COLUMNS, "shared_count", "size_a")
        )
        subsets_b = (
            right.narrow()
            .subsets("b")
            .join(profile_counts_b, "profile_b")
            .groupBy(*TOKEN_COLUMNS, *group_cols, "size_b")
        )
        # A pair sharing n items matches on every subset of them. These inclusion-exclusion coefficients count it only at n.
        widths = range(1, self.left.tuning.wide_profile + 1)
        coefficients = array(
            *(
                lit(
                    [
                        (-1) ** (subset_size - n) * math.comb(subset_size, n)
                        for n in widths[:subset_size]
                    ]
                )
                for subset_size in widths
            )
        )
        narrow_counts = (
            subsets_a.agg(_sum("pairs"))
            .join(subsets_b.agg(_sum("count")), list(TOKEN_COLUMNS))
            .select(
                "*",
                posexplode(
                    element_at(coefficients, col("shared_count").cast("int"))
                ).alias("n", "factor"),
            )
            .withColumns(
                {"shared_count": col("n") + 1, "pairs": pair_count * col("factor")}
            )
        )
        return union_by_name(wide_counts, narrow_counts)


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)
