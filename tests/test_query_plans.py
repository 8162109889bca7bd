"""Test the physical plans of the main queries with automatic broadcast joins disabled."""

import re

import pytest

from shelfkin.assortments.offers import offered_products
from shelfkin.features.tables import filter_features, member_features
from shelfkin.operators.graphs.graph import Graph
from shelfkin.operators.graphs.messages import send_messages, materialize_routes
from shelfkin.plans.features import feature_csv_export
from shelfkin.sales.reports import sales_trips
from shelfkin.session import configured
from shelfkin.similarity.pairs import jaccard_lsh_pairs
from tests.support import LARGE_SCALE_SETTINGS, get_final_plan


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def find_file_scans(plan, table):
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_tables):
    (scan,) = find_file_scans(
        get_final_plan(sales_trips(spark, odd_tables)), "pos_detail"
    )
    assert "GreaterThan(wknbr,201700)" in scan and "EqualTo(trantypeind,S)" in scan
    assert "skuid" not in scan


def test_offers_scan_each_fact_table_once(spark, odd_tables):
    plan = get_final_plan(offered_products(spark, odd_tables))
    assert [
        len(find_file_scans(plan, table))
        for table in ("weekly_inventory", "daily_receipts", "pos_detail")
    ] == [1, 1, 1]
    assert "prd_ds" not in plan
    assert not re.search("Cartesian|NestedLoop", plan)


def test_all_feature_slices_come_from_one_scan(spark, odd_tables):
    plan = get_final_plan(filter_features(member_features(spark, odd_tables)))
    assert len(find_file_scans(plan, "member_purchases")) == 1


def test_lsh_pairs_avoid_python_udfs_broadcasts_and_single_partitions(
    spark, odd_tables
):
    assert not re.search(
        "Python|Pandas|Broadcast|SinglePartition",
        get_final_plan(jaccard_lsh_pairs(spark, odd_tables)),
    )


def test_slice_filter_prunes_partitions(spark, odd_tables):
    (scan,) = find_file_scans(
        get_final_plan(
            feature_csv_export(spark, odd_tables).where("feature_level = 'na'")
        ),
        "csv",
    )
    assert re.search(r"PartitionFilters: \[[^]]*= na", scan)


def test_hub_node_routes_use_skew_join(spark):
    edges_df = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id % 9 > 0, 0, id) AS src", "xxhash64(id) AS dst"
    )
    graph = Graph((), spark.range(20_000).toDF("node"), edges_df)
    with configured(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_final_plan(
            send_messages(graph, materialize_routes(graph), graph.nodes)
        )
