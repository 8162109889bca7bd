"""Everything that can be run from the source tables alone, by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfkin.assortments import choices, offers, planning, tagging, weekly
from shelfkin.assortments import reports as range_reports
from shelfkin.features import ratings
from shelfkin.features import tables as feature_tables
from shelfkin.models import choice, factors, product_types, recommendations, segments
from shelfkin.network import members as network
from shelfkin.plans import distances, end_to_end, preparation, registered_sales
from shelfkin.plans import features as feature_job
from shelfkin.plans import ratings as rating_job
from shelfkin.quality import facts, masters
from shelfkin.sales import members as member_sales
from shelfkin.sales import reports as sales_reports
from shelfkin.sales import till
from shelfkin.similarity import across_slices, backtest, neighbours, pairs, sizing
from shelfkin.supply import hierarchy, inventory, products, receipts
from shelfkin.supply import reports as supply_reports

# Takes a session and the tables; any further parameter has a default.
Query = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Query, ...]] = {
    "Whole jobs": (
        preparation.member_sales_enriched,
        preparation.store_assortments,
        preparation.assortment_ids,
        registered_sales.registered_sales_labels,
        feature_job.feature_tables_sweep,
        feature_job.feature_csv_export,
        rating_job.rating_index_etl,
        distances.jaccard_lsh_edges,
        distances.jaccard_sweep,
        distances.minhash_signatures,
        end_to_end.sources_to_edges,
    ),
    "Supply": (
        hierarchy.hierarchy_select,
        hierarchy.sku_hierarchy,
        receipts.distinct_receipts,
        receipts.receipts_weekly,
        receipts.receipts_store_week_sku,
        inventory.inventory_buckets,
        products.season_decode,
        supply_reports.product_sell_through,
        supply_reports.stock_reconciliation,
    ),
    "Sales": (
        till.sales_by_store_week,
        member_sales.member_sales_agg,
        sales_reports.sales_trips,
        sales_reports.approx_member_reach,
    ),
    "Assortments": (
        offers.inventory_week_product,
        offers.assortment_eligible,
        offers.offered_products,
        weekly.store_assortment_labels,
        tagging.enrichment_loss_report,
        choices.member_choice_sets,
        range_reports.assortment_week_changes,
        range_reports.assortment_spells,
        range_reports.nearest_store_by_range,
        range_reports.assortment_performance,
        range_reports.aged_range_share,
        planning.product_substitution,
        planning.store_core_range,
    ),
    "Features and ratings": (
        feature_tables.member_features,
        feature_tables.single_feature_members,
        feature_tables.feature_filter_funnel,
        ratings.rating_extract,
        ratings.rating_division_filter,
        ratings.sample_ratings,
        ratings.store_feature_ratings,
        ratings.index_mapping,
        ratings.feature_dimension,
        ratings.member_sparse_vectors,
    ),
    "Similarity": (
        pairs.jaccard_exact_pairs,
        pairs.jaccard_lsh_pairs,
        pairs.jaccard_close_pairs,
        pairs.jaccard_without_common_features,
        pairs.weighted_jaccard_pairs,
        pairs.approx_close_pairs,
        pairs.store_jaccard_pairs,
        pairs.product_jaccard_pairs,
        pairs.identical_member_groups,
        across_slices.level_distance_comparison,
        across_slices.recurring_pairs,
        neighbours.member_top_neighbours,
        neighbours.approx_top_neighbours,
        neighbours.neighbour_recommendations,
        neighbours.lookalike_audience,
        sizing.feature_popularity,
        sizing.distance_histogram,
        sizing.approx_distance_quantiles,
        sizing.lsh_recall_report,
        sizing.lsh_recall_estimate,
        backtest.similarity_backtest,
    ),
    "Member network": (
        network.member_components,
        network.member_density_clusters,
        network.member_communities,
        network.member_centrality,
        network.audience_hops,
    ),
    "Audits": (
        facts.pos_validation,
        facts.source_orphan_audit,
        masters.source_key_audit,
        masters.sales_fanout_audit,
        masters.hierarchy_conflicts,
    ),
    "Models": (
        factors.rating_factors,
        recommendations.learned_recommendations,
        segments.member_segments,
        product_types.product_type_imputation,
        choice.assortment_choice_model,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for topic in TOPICS.values() for query in topic
}
