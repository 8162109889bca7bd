"""Test partitioned outputs, versioned tables, journals, scratch storage and schema validation."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from shelfkin.operators.merges import merge_aggregates, replace_keys, upsert
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.scratch import (
    IterationCheckpoint,
    materialize,
    new_scratch_path,
    write_table,
)
from shelfkin.sources.sliced import Layout
from shelfkin.sources.storage import Journal
from shelfkin.sources.tables import check_schema, read_table, resolve_table_locations
from shelfkin.sources.versioned import ChangeId, VersionedTable
from tests.support import to_multiset, get_data_file_mtimes, to_tuples, write_rows

STOCK_SCHEMA = "week int, sku string, units bigint"


def make_stock_table(spark, path):
    return VersionedTable(spark, str(path), STOCK_SCHEMA, part=col("week"))


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    # Synthetic fuzz strings built from special characters and null markers.
    rng, fragments = random.Random(1), [
        *'",\\ \t\n\r#\0\ufeffa0é浴',
        "\r\n",
        '""',
        "\U0001f455",
        "null",
        "\\N",
    ]
    texts = [
        *fragments,
        "x" * 100_000,
        *("".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(3000)),
    ]
    rows = [
        (rng.choice(["007", "a/b", ""]), rng.choice([text, None]), text)
        for text in texts
    ]
    rows += [("007", text, None) for text in [None, *fragments]]
    layout = Layout("csv", {"first": "string", "last": "string"}, {"folder": "string"})
    df = create_literal_df(spark, rows, "folder string, first string, last string")
    assert layout.write(df, str(tmp_path)) == len(rows)
    assert to_multiset(layout.read(spark, str(tmp_path))) == to_multiset(rows)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_replace_clears_target_partitions_without_new_rows_and_preserves_others(
    spark, tmp_path, file_format
):
    layout = Layout(file_format, {"sku": "string", "units": "bigint"}, {"week": "int"})
    path = str(tmp_path)
    layout.write(
        create_literal_df(spark, [(1, "a", 1), (2, "b", 2), (3, "c", 3)], STOCK_SCHEMA),
        path,
    )
    original_mtimes = get_data_file_mtimes(tmp_path / "week=3")

    layout.replace(
        create_literal_df(spark, [(1, "d", 4)], STOCK_SCHEMA),
        path,
        keys=[(1,), (2,), (9,)],
    )
    assert to_multiset(layout.read(spark, path)) == to_multiset(
        [(1, "d", 4), (3, "c", 3)]
    )
    assert get_data_file_mtimes(tmp_path / "week=3") == original_mtimes

    layout.write(create_literal_df(spark, [(5, "e", 5)], STOCK_SCHEMA), path)
    assert to_tuples(layout.read(spark, path)) == [(5, "e", 5)]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    df = create_literal_df(spark, [(1, "a", 1)], STOCK_SCHEMA)
    for write in (write_table, Layout("csv", {"sku": "string"}, {"week": "int"}).write):
        for path in (tmp_path, tmp_path / "notes.txt"):
            with pytest.raises(FileExistsError, match="notes.txt"):
                write(df, str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_merges_rewrite_only_affected_partitions(spark, tmp_path):
    def make_df(*rows):
        return create_literal_df(spark, rows, STOCK_SCHEMA)

    table = make_stock_table(spark, tmp_path)
    merge_keys = ["week", "sku"]
    assert to_tuples(table.read()) == []
    upsert(
        table,
        make_df((1, "a", 1), (2, None, 2), (None, "c", 3), (4, "d", 4)),
        merge_keys,
        ChangeId("feed", 0),
    )
    original_files = table.read([1]).inputFiles()
    upsert(table, make_df((2, None, 20), (2, "e", 5)), merge_keys, ChangeId("feed", 1))
    merge_aggregates(
        table,
        make_df((None, "c", 30)),
        merge_keys,
        [F.sum("units").alias("units")],
        ChangeId("feed", 2),
    )
    replace_keys(
        table,
        make_df((4, "d", 0)).select(*merge_keys),
        make_df(),
        ChangeId("correction"),
    )

    reopened = make_stock_table(spark, tmp_path)
    assert to_multiset(reopened.read()) == to_multiset(
        [(1, "a", 1), (2, None, 20), (2, "e", 5), (None, "c", 33)]
    )
    assert reopened.read([1]).inputFiles() == original_files
    assert not upsert(reopened, make_df((1, "a", 99)), merge_keys, ChangeId("feed", 1))


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    table = make_stock_table(spark, tmp_path)
    table.commit(
        create_literal_df(spark, [(1, "a", 1)], STOCK_SCHEMA), ChangeId("first")
    )
    with pytest.raises(Exception, match="power cut"):
        table.commit(
            table.read().withColumn("units", raise_error("power cut").cast("bigint")),
            ChangeId("second"),
        )
    with pytest.raises(ValueError, match="does not replace"):
        table.commit(
            create_literal_df(spark, [(2, "b", 1)], STOCK_SCHEMA),
            ChangeId("second"),
            parts={1},
        )

    reopened = make_stock_table(spark, tmp_path)
    assert to_tuples(reopened.read()) == [(1, "a", 1)]
    assert not reopened.has_applied(ChangeId("second"))
    assert reopened.unused_folders()
    assert not any(
        folder in file
        for folder in reopened.unused_folders()
        for file in reopened.read().inputFiles()
    )


def test_journal_rejects_stale_writer(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.record({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.record({"by": "second"})
    assert Journal(spark, str(tmp_path)).state == {"by": "first"}


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_iteration_checkpoint_retains_two_states_on_disk(spark):
    checkpoint = IterationCheckpoint(spark, "loop")
    state_df = spark.range(3)
    for _ in range(4):
        state_df, metrics = checkpoint.save(
            state_df.withColumn("id", col("id") + 1), total=F.sum("id")
        )
    assert metrics == {"total": 15}
    assert (
        len(
            list(
                Path(state_df.inputFiles()[0].removeprefix("file://"))
                .parents[1]
                .iterdir()
            )
        )
        == 2
    )


def test_table_locations_can_be_overridden(spark, empty_tables, tmp_path):
    write_rows(tmp_path / "stores", "facilities", [{"fty_id_no": 7}])
    tables = resolve_table_locations(empty_tables, facilities=str(tmp_path / "stores"))
    assert to_tuples(read_table(spark, tables, "facilities")) == [(7,)]
    with pytest.raises(ValueError, match="facility"):
        resolve_table_locations(empty_tables, facility="anywhere")


def test_schema_check_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table(
            {"acctg_dt": ["2017-01-01"], "acctg_yr": pa.array([2017], pa.int32())}
        ),
        tmp_path / "days",
    )
    with pytest.raises(
        ValueError, match="acctg_dt is string, expected date; acctg_wk is missing"
    ):
        check_schema(
            spark, {"fiscal_calendar": str(tmp_path / "days")}, "fiscal_calendar"
        )
