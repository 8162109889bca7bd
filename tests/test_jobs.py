"""Test batch job outputs, including after reruns and restarts."""

import csv
from dataclasses import replace

import pytest
from pyspark.sql.functions import col
from shelfkin.cli import main
from shelfkin.plans import end_to_end
from shelfkin.plans.features import feature_tables_sweep
from shelfkin.plans.load import load_edge_paths, load_edges
from shelfkin.plans.plain_paths import build_edges_from_paths
from shelfkin.plans.preparation import member_sales_enriched
from shelfkin.plans.stages import StageRunner
from shelfkin.quality.facts import pos_validation
from shelfkin.sources.storage import Journal
from shelfkin.sources.tables import read_table
from tests import brute_force
from tests.odd_retailer import generate_edge_case_rows
from tests.support import (
    to_multiset,
    run_reference_query,
    get_data_file_mtimes,
    run_sql,
    to_tuples,
    write_tables,
)

SLICE_PARTITION_PATH = "feature_level=class/soar_no=101/season1=fw"
EDGE_HEADER = "entityA,entityB,JaccardDistance\n"


def compute_expected_edges(sets):
    return to_multiset(
        (*pair, 1 - intersection / union)
        for pair, (intersection, union) in brute_force.compute_overlaps(sets).items()
    )


def write_text_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def read_csv_headers(folder):
    return {
        tuple(next(csv.reader(shard.read_text().splitlines())))
        for shard in folder.rglob("*.csv")
    }


def test_end_to_end_pipeline_resumes_after_interruption(
    spark, odd_tables, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "write_slice_edges", interrupt)
        end_to_end.sources_to_edges(spark, odd_tables, str(output_dir))
    mtimes_before = get_data_file_mtimes(output_dir)
    edges = end_to_end.sources_to_edges(spark, odd_tables, str(output_dir))
    assert mtimes_before.items() < get_data_file_mtimes(output_dir).items()

    season_groups = {
        "basic": "basic",
        "spring": "ss",
        "summer": "ss",
        "fall": "fw",
        "winter": "fw",
    }
    enriched = run_reference_query(odd_tables, "member_sales_enriched").to_pylist()
    sales = [row | {"season1": season_groups.get(row["season"])} for row in enriched]
    reference_tables = write_tables(
        tmp_path / "archive",
        member_purchases=sales,
        business_units=generate_edge_case_rows(1)["business_units"],
    )
    features = to_tuples(run_reference_query(reference_tables, "feature_tables_sweep"))
    sets = {}
    for *member_key, feature, _, _ in features:
        if member_key[0] in ("class", "line") and feature is not None:
            sets.setdefault(tuple(member_key), set()).add(feature)
    assert sets
    brute_force.assert_minhash_accuracy(to_multiset(edges), sets)

    row_counts = {
        stage: metadata["rows"]
        for stage, metadata in Journal(spark, f"{output_dir}/progress")
        .state["finished"]
        .items()
    }
    assert row_counts["member_sales_enriched"] == len(sales)
    assert row_counts["features"] == row_counts["feature_files"] == len(features)
    assert row_counts["edge_files"] == row_counts["edges"] == edges.count()
    query_by_stage = {
        "receipts": "receipts_weekly",
        "inventory": "inventory_buckets",
        "assortments": "store_assortments",
    }
    for stage in (*query_by_stage, "inventory_week_product", "assortment_ids"):
        expected = run_reference_query(odd_tables, query_by_stage.get(stage, stage))
        assert to_multiset(
            spark.read.parquet(f"{output_dir}/{stage}").select(expected.column_names)
        ) == to_multiset(expected)


def test_sales_enrichment_accepts_external_assortment_ids(spark, odd_tables):
    ids = spark.createDataFrame(
        run_reference_query(odd_tables, "assortment_ids")
    ).withColumn("unique_id", col("unique_id") * 10)
    expected = run_reference_query(odd_tables, "member_sales_enriched").select(
        ["member_id", "assortment_id_cls"]
    )
    enriched = member_sales_enriched(spark, odd_tables, ids=ids).select(
        expected.column_names
    )
    assert to_multiset(enriched) == to_multiset(
        (member, f"{label}0") for member, label in to_tuples(expected)
    )


def test_stages_are_reused_only_from_unfinished_run_with_same_settings(spark, tmp_path):
    def run_stage(num_rows, settings, resume):
        return (
            StageRunner(spark, str(tmp_path), settings, resume)
            .table("numbers", lambda: spark.range(num_rows))
            .count()
        )

    assert run_stage(1, "2017", resume=True) == 1
    assert run_stage(2, "2017", resume=True) == 1
    assert run_stage(3, "2016", resume=True) == 3
    assert run_stage(4, "2016", resume=False) == 4
    StageRunner(spark, str(tmp_path), "2016", resume=True).close()
    assert run_stage(5, "2016", resume=True) == 5


def test_explicit_paths_with_mixed_line_endings_overwrite_only_their_partitions(
    spark, tmp_path
):
    header = "member_id,product_assortment_feature,UnitQty,MemberCount"
    edge_case_id = ' a,"b"\r\n\\c\n'
    escaped_id = edge_case_id.replace('"', '""')
    write_text_file(
        tmp_path / "cls_105.csv",
        f'{header}\r\n007,f,1,1\r\n"{escaped_id}",f,2,1\r\n007,g,1,\r\n',
    )
    write_text_file(tmp_path / "other/0.csv", f"{header}\nx,f,1,1\n")
    class_inputs = {f"{tmp_path}/cls_105.csv": ("cls", 105, "fw")}
    other_dir = f"{tmp_path}/other"
    output_dir = f"{tmp_path}/out"
    sets = {
        ("class", 105, "fw", "007"): {"f", "g"},
        ("class", 105, "fw", edge_case_id): {"f"},
    }
    expected = compute_expected_edges(sets | {("na", 101, "ss", "x"): {"f"}})
    assert (
        to_multiset(
            build_edges_from_paths(
                spark,
                class_inputs | {other_dir: ("na", 101, "ss")},
                output_dir,
                minhash=None,
            )
        )
        == expected
    )

    mtimes_before = get_data_file_mtimes(tmp_path / "out")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        build_edges_from_paths(
            spark,
            class_inputs | {f"{tmp_path}/missing.csv": ("na", 101, "ss")},
            output_dir,
        )
    with pytest.raises(ValueError, match="season"):
        load_edge_paths(spark, {other_dir: ("na", 101, None)}, f"{output_dir}/edges")
    assert get_data_file_mtimes(tmp_path / "out") == mtimes_before
    assert to_multiset(
        build_edges_from_paths(spark, class_inputs, output_dir, max_distance=0.5)
    ) == to_multiset(edge for edge in expected if edge[-1] == 0)


@pytest.mark.parametrize("command", ["load", "sweep", "export", "ratings"])
@pytest.mark.parametrize(
    "stray", ["class_101_fw_jaccard.csv/0.csv", "0.csv", "feature_level=class/0.csv"]
)
def test_rejects_files_outside_slice_partitions_before_writing(
    spark, tmp_path, command, stray
):
    write_text_file(tmp_path / "files" / stray, f"{EDGE_HEADER}a,a,0.0\n")
    write_text_file(
        tmp_path / "out" / SLICE_PARTITION_PATH / "part-0", "earlier output"
    )
    mtimes_before = get_data_file_mtimes(tmp_path / "out")
    with pytest.raises(ValueError, match="give its slice"):
        main([command, "--source", f"{tmp_path}/files", "--out", f"{tmp_path}/out"])
    assert get_data_file_mtimes(tmp_path / "out") == mtimes_before


def test_pos_validation_preserves_all_input_rows(spark, odd_tables, tmp_path):
    pos_validation(spark, odd_tables, str(tmp_path))
    accepted, quarantined = (
        spark.read.parquet(f"{tmp_path}/status={status}")
        for status in ("accepted", "quarantined")
    )
    assert to_tuples(accepted.select("verdict").distinct()) == [("ok",)]
    assert quarantined.where(col("verdict") == "ok").isEmpty()
    assert to_multiset(accepted.union(quarantined).drop("verdict")) == to_multiset(
        run_sql(odd_tables, "FROM pos_detail")
    )
