"""Test that compactly stored sets and edges match their standard representations."""

import gzip

import pytest

from shelfkin.operators.sets.item_sets import TOKEN_COLUMNS, ItemSets
from shelfkin.session import configured
from tests.support import to_multiset, get_shuffle_bytes

COLUMNS = ("entity", *TOKEN_COLUMNS, "size", "holders")


@pytest.fixture
def rows(spark):
    """Return member-item rows with duplicates, one large set, many small sets, and both unique and shared items."""
    df = spark.range(6000).selectExpr(
        "if(id < 200, 0, id % 901) AS member", "pmod(xxhash64(id), 3000) AS item"
    )
    return df.union(df.where("item < 100"))


def test_of_stored_produces_same_companions_with_less_shuffle(spark, rows):
    results, shuffle_bytes = [], []
    for build_sets in (ItemSets.of_stored, ItemSets.of):
        bytes_before = get_shuffle_bytes(spark)
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            sets = build_sets(rows, [], "member", "item")
        companions_df = sets.with_companions().postings.select(*COLUMNS, "companions")
        results.append(
            (to_multiset(sets.postings.select(*COLUMNS)), to_multiset(companions_df))
        )
        shuffle_bytes.append(get_shuffle_bytes(spark) - bytes_before)
    assert results[0] == results[1]
    assert shuffle_bytes[0] < 0.6 * shuffle_bytes[1]


def test_set_exceeding_task_row_limit_is_counted_across_tasks(spark, rows):
    with configured(spark, {"spark.shelfkin.task_rows": "150"}):
        distributed_sets = ItemSets.of_stored(rows, [], "member", "item")
    default_sets = ItemSets.of_stored(rows, [], "member", "item")
    assert distributed_sets.accompanied is None and default_sets.accompanied is not None
    assert to_multiset(distributed_sets.postings.select(*COLUMNS)) == to_multiset(
        default_sets.postings.select(*COLUMNS)
    )
