import pytest

from shelfkin.cli import main
from shelfkin.streaming import store_range
from tests.odd_retailer import generate_edge_case_rows
from tests.support import (
    assert_tables_equal,
    to_multiset,
    run_reference_query,
    to_tuples,
    write_rows,
)


def shelfkin(command: str) -> None:
    main(command.split())


def test_query_accepts_parameters(spark, odd_tables, tmp_path):
    shelfkin(
        f"query member_top_neighbours --tables {odd_tables} --out {tmp_path} --set k=2"
    )
    expected = [
        row
        for row in to_tuples(run_reference_query(odd_tables, "member_top_neighbours"))
        if row[5] <= 2
    ]
    assert to_multiset(spark.read.parquet(str(tmp_path))) == to_multiset(expected)


def test_stream_processes_available_files(spark, odd_tables, tmp_path):
    write_rows(
        tmp_path / "landing/0.parquet",
        "weekly_inventory",
        generate_edge_case_rows(seed=1)["weekly_inventory"],
    )
    shelfkin(
        f"stream store-range --tables {odd_tables} --source {tmp_path}/landing --out {tmp_path}/out"
    )
    assert_tables_equal(
        store_range.read(spark, f"{tmp_path}/out"),
        run_reference_query(odd_tables, "running_store_range"),
    )


def test_rejects_unknown_level(capsys):
    with pytest.raises(SystemExit):
        shelfkin("sweep --source in --out out --levels ima")
    assert "--levels" in capsys.readouterr().err


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        shelfkin("query --help")
    assert "nearest_store_by_range" in capsys.readouterr().out
