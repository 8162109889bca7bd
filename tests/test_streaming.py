"""Test that each stream matches its batch result after late data, a restart and a replayed micro-batch."""

from functools import partial

import pytest

from shelfkin.streaming import (
    assortment_sales,
    member_features,
    receipts,
    store_range,
    store_sales,
)
from shelfkin.streaming.feeds import Feed
from tests.odd_retailer import generate_edge_case_rows
from tests.support import (
    assert_tables_equal,
    to_multiset,
    run_reference_query,
    to_tuples,
    write_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one landing file per batch of rows and runs a stream until all are processed."""

    def run_stream(start_stream, table, *batches):
        landing_dir = tmp_path / "landing"
        for rows in batches:
            write_rows(
                landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", table, rows
            )
        start_stream(
            spark, Feed(str(landing_dir), files_per_batch=1), f"{tmp_path}/out"
        ).awaitTermination()
        return f"{tmp_path}/out"

    return run_stream


@pytest.mark.parametrize(
    ("job", "table", "definition"),
    [
        (store_sales, "pos_detail", "running_store_sales"),
        (receipts, "daily_receipts", "running_receipts"),
        (store_range, "weekly_inventory", "running_store_range"),
        (assortment_sales, "pos_detail", "running_assortment_sales"),
        (member_features, "member_purchases", "running_member_features"),
    ],
)
def test_stream_recovers_from_crash_before_commit(
    spark, odd_tables, tmp_path, deliver, job, table, definition
):
    start_stream = (
        job.start
        if job in (store_sales, store_range)
        else partial(job.start, tables=odd_tables)
    )
    rows = generate_edge_case_rows(seed=1)[table]
    deliver(start_stream, table, rows[0::3], rows[1::3])
    # Simulate a crash before the commit: Spark replays the last micro-batch if its commit log entry is missing.
    for filename in ("1", ".1.crc"):
        (tmp_path / "out/checkpoint/commits" / filename).unlink()
    assert_tables_equal(
        job.read(spark, deliver(start_stream, table, rows[2::3])),
        run_reference_query(odd_tables, definition),
    )


def test_late_corrections_remove_product_then_store_range_row(spark, deliver):
    def apply_stock_changes(*changes):
        base_row = {
            "locn_nbr": 9,
            "wk_nbr": 201701,
            "ins_typ_cd": "H",
            "ins_sub_typ_cd": "A",
        }
        rows = [
            base_row | {"sku_id": sku, "ttl_un_qt": units} for sku, units in changes
        ]
        return to_tuples(
            store_range.read(
                spark, deliver(store_range.start, "weekly_inventory", rows)
            )
        )

    assert apply_stock_changes((9001, 2), (10001, 1), (10002, 1)) == [
        (9, 201701, 2, "10,9")
    ]
    assert apply_stock_changes((9001, -2), (10001, -5)) == [(9, 201701, 1, "10")]
    assert apply_stock_changes((10002, -1)) == []


def test_features_are_output_only_while_member_has_at_least_two(
    spark, odd_tables, deliver
):
    def apply_purchase(product, units):
        row = {
            "member_id": "m",
            "div_no": 120,
            "ln_no": 1,
            "product_type": "Tees",
            "season": "fall",
            "season1": "fw",
        }
        row |= {
            "season_correspondence": "aged",
            "assortment_id_cls": "a",
            "prodirlnbr": product,
            "unitqty": units,
        }
        out_dir = deliver(
            partial(member_features.start, tables=odd_tables), "member_purchases", [row]
        )
        return to_multiset(member_features.read(spark, out_dir).select("unitqty"))

    assert apply_purchase(1, 3) == to_multiset([])
    assert apply_purchase(2, 5) == to_multiset([(3,), (5,)])
    assert apply_purchase(2, 16) == to_multiset([(3,)])
    assert apply_purchase(2, -21) == to_multiset([])
