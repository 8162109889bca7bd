"""Test that incremental merge jobs match a single full load and are idempotent when batches are replayed."""

import pyarrow.parquet as pq
import pytest

from shelfkin.plans import edge_updates
from shelfkin.plans.assortment_register import read_register, register_assortments
from shelfkin.plans.edge_updates import merge_edge_changes, read_edges, update_edges
from shelfkin.plans.feature_totals import merge_delivery, read_totals
from shelfkin.plans.registered_sales import IncrementalRun, label_sales
from shelfkin.sources.layered import LayeredTable
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.tables import read_table
from shelfkin.sources.versioned import ChangeId
from tests.support import (
    to_multiset,
    run_reference_query,
    get_data_file_mtimes,
    to_tuples,
)


def test_incremental_totals_match_full_load(spark, odd_tables, tmp_path):
    purchases = read_table(spark, odd_tables, "member_purchases")
    path = str(tmp_path)
    assert merge_delivery(purchases.where("wknbr > 201620"), path, "autumn")
    assert merge_delivery(
        purchases.where("wknbr <= 201620 OR wknbr IS NULL"), path, "spring, late"
    )
    assert not merge_delivery(purchases.where("wknbr > 201620"), path, "autumn")

    groups = {}
    for row in run_reference_query(odd_tables, "purchase_features").to_pylist():
        key = (row["member_id"], row["product_assortment_feature"])
        if row["feature_level"] == "class" and None not in key:
            groups.setdefault(key, []).append(row)
    expected = []
    for key, rows in groups.items():
        weeks = [row["wknbr"] for row in rows if row["wknbr"]] or [None]
        expected.append(
            (
                *key,
                len(rows),
                sum(row["unitqty"] or 0 for row in rows),
                min(weeks),
                max(weeks),
            )
        )
    assert to_multiset(read_totals(spark, path)) == to_multiset(expected)


def test_registered_ids_are_stable_across_loads(spark, tmp_path):
    def register_batch(load_number, *assortments):
        schema = """
            assortment_level string, div_nbr bigint, level_key string, season string,
            season_correspondence string, product_type string, assortment_id string
        """
        rows = [
            ("prod", 5, "", "fall", "aged", *assortment) for assortment in assortments
        ]
        return register_assortments(
            create_literal_df(spark, rows, schema), str(tmp_path), load_number
        )

    assert register_batch(
        1, ("Tees", "m"), ("Tees", "z"), ("Tees", "m"), ("Tees", None), (None, "m")
    )
    assert register_batch(
        2, ("Tees", "z"), ("Tees", "b"), ("Tees", "a"), ("Jeans", "z")
    )
    assert not register_batch(2, ("Tees", "never seen"))
    assert register_batch(3, ("Tees", "a"))
    register = read_register(spark, str(tmp_path)).select(
        "prefix", "assortment_id", "unique_id", "first_load"
    )
    expected_tees = [
        ("prd_5_Tees_fall_aged", *entry)
        for entry in [("m", 1, 1), ("z", 2, 1), ("a", 3, 2), ("b", 4, 2)]
    ]
    assert to_multiset(register) == to_multiset(
        [*expected_tees, ("prd_5_Jeans_fall_aged", "z", 1, 2)]
    )


def test_label_sales_is_idempotent(spark, odd_tables, tmp_path):
    assortments = spark.createDataFrame(
        run_reference_query(odd_tables, "store_assortments")
    )
    register_path = f"{tmp_path}/register"
    expected = [
        row
        for row in to_tuples(run_reference_query(odd_tables, "registered_sales_labels"))
        if row[1] <= 201726
    ]
    register_sizes = set()
    for _ in ("once", "again"):
        sales = label_sales(
            assortments,
            odd_tables,
            register_path,
            f"{tmp_path}/sales",
            IncrementalRun(1, through=201726),
        )
        assert expected and to_multiset(sales) == to_multiset(expected)
        register_sizes.add(read_register(spark, register_path).count())
    assert len(register_sizes) == 1


def purchases(spark, rows):
    schema = "div_no bigint, member_id string, prodirlnbr bigint, unitqty bigint"
    return create_literal_df(spark, [(5, *row) for row in rows], schema)


def rows_written_since(mtimes_before, folder):
    """Count the rows in new Parquet files, asserting that existing data files are unmodified."""
    mtimes_after = get_data_file_mtimes(folder)
    assert mtimes_before.items() <= mtimes_after.items()
    return sum(
        pq.read_metadata(folder / name).num_rows
        for name in mtimes_after.keys() - mtimes_before
        if name.endswith("parquet")
    )


def test_small_updates_keep_write_amplification_and_layer_count_bounded(
    spark, tmp_path
):
    def open_table():
        return LayeredTable(
            spark,
            str(tmp_path),
            "member bigint, item bigint, units bigint",
            ["member", "item"],
        )

    def make_df(*rows):
        return create_literal_df(
            spark, rows, "member bigint, item bigint, units bigint"
        )

    open_table().add(
        make_df((None, 0, 1), *((i // 2, i % 2, 1) for i in range(1000))),
        ChangeId("feed", 0),
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    members = make_df((7, 0, 0), (None, 0, 0)).select("member")
    open_table().replace(members, make_df((7, 0, 1), (7, 5, 2)), ChangeId("feed", 1))
    assert rows_written_since(mtimes_before, tmp_path) == 3
    for batch_id in range(2, 6):
        open_table().add(make_df((7, 5, batch_id)), ChangeId("feed", batch_id))
    assert not open_table().add(make_df((7, 5, 99)), ChangeId("feed", 3))
    assert sorted(to_tuples(open_table().read(members))) == [(7, 0, 1), (7, 5, 5)]
    assert open_table().read().count() == 1000 and len(open_table().layers.parts) <= 4
    assert rows_written_since(mtimes_before, tmp_path) < 20


def test_purchases_and_returns_insert_update_and_delete_only_affected_edges(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    first_batch = [
        ("a", 1, 1),
        ("b", 1, 1),
        ("c", 2, 1),
        ("d", 2, 1),
        ("x", 9, 1),
        ("y", 9, 2),
        (None, 1, 1),
    ]
    first_batch += [(f"idle{i}", 100 + i // 2, 1) for i in range(200)]
    second_batch = [
        ("b", 3, 1),
        ("d", 2, -1),
        ("e", 2, 1),
        ("y", 9, -1),
        ("e", 4, None),
    ]
    path = str(tmp_path)
    assert update_edges(purchases(spark, first_batch), path, "summer").count() == 103

    mtimes_before = get_data_file_mtimes(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(edge_updates, "close_pairs", interrupt)
        update_edges(purchases(spark, second_batch), path, "winter")
    with pytest.raises(ValueError, match="winter"):
        update_edges(purchases(spark, second_batch), path, "spring")
    changes = update_edges(purchases(spark, second_batch), path, "winter")
    assert to_multiset(changes) == to_multiset(
        [
            (5, "a", "b", "update", 0.0, 0.5),
            (5, "c", "d", "delete", 0.0, None),
            (5, "c", "e", "insert", None, 0.0),
        ]
    )
    assert rows_written_since(mtimes_before, tmp_path) == 4 + 3

    assert update_edges(purchases(spark, first_batch), path, "summer").isEmpty()
    with pytest.raises(ValueError, match="at_most"):
        update_edges(purchases(spark, second_batch), path, "spring", at_most=0.5)
    for batch_name in ("winter", "winter, sent again"):
        merge_edge_changes(changes, path, batch_name)
        active_edges = read_edges(spark, path).where("entity_a NOT LIKE 'idle%'")
        assert to_multiset(active_edges) == to_multiset(
            [(5, "a", "b", 0.5), (5, "c", "e", 0.0), (5, "x", "y", 0.0)]
        )
