"""Test that queries return the same results as their reference SQL definitions."""

from dataclasses import asdict

import pytest

from shelfkin.catalog import QUERIES
from shelfkin.definitions import list_definition_names
from shelfkin.operators.sets.item_sets import Tuning
from shelfkin.session import configured
from tests.brute_force import STRESS_TUNING
from tests.support import assert_tables_equal, run_reference_query

QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if name in list_definition_names()
]
SKEW_PRONE_QUERIES = [
    "weighted_jaccard_pairs",
    "product_jaccard_pairs",
    "level_distance_comparison",
    "recurring_pairs",
    "lookalike_audience",
    "neighbour_recommendations",
    "nearest_store_by_range",
    "similarity_backtest",
    "lsh_recall_estimate",
]


@pytest.mark.parametrize("name", SKEW_PRONE_QUERIES)
def test_query_matches_reference_sql_with_skew_handling(spark, odd_tables, name):
    with configured(
        spark,
        {
            f"spark.shelfkin.{setting}": str(value)
            for setting, value in asdict(STRESS_TUNING).items()
        },
    ):
        assert Tuning.of(spark) == STRESS_TUNING
        assert_tables_equal(
            QUERIES[name](spark, odd_tables), run_reference_query(odd_tables, name)
        )


@pytest.mark.parametrize(
    "name", ["member_sales_enriched", "feature_tables_sweep", "jaccard_exact_pairs"]
)
def test_main_job_matches_reference_sql_on_sample_tables_with_whole_stage_codegen(
    spark, sample_tables, name
):
    with configured(spark, {"spark.sql.codegen.wholeStage": "true"}):
        assert_tables_equal(
            QUERIES[name](spark, sample_tables),
            run_reference_query(sample_tables, name),
        )
