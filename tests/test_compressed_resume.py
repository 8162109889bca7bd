import pytest

from shelfkin.features.tables import FEATURE_COLUMN
from shelfkin.plans.resumable_sweep import ResumableSweep
from shelfkin.slices import SLICE_SCHEMA
from shelfkin.sources.literal import create_literal_df
from tests.support import to_multiset


def test_resume_overwrites_truncated_gzip_shards_without_reading_them(spark, tmp_path):
    def make_sweep():
        return ResumableSweep(spark, str(tmp_path), gzip=True)

    def interrupt(_):
        raise InterruptedError

    rows = [
        (level, 101, "fw", member, "f", 1)
        for level in ("class", "line", "na")
        for member in "ab"
    ]
    features = create_literal_df(
        spark,
        rows,
        f"{SLICE_SCHEMA}, member_id string, {FEATURE_COLUMN} string, unitqty bigint",
    )
    initial_sweep = make_sweep()
    initial_sweep.run(features.where("feature_level = 'line'"))
    committed_shards = set(tmp_path.rglob("part-*.csv.gz"))
    with pytest.raises(InterruptedError):
        initial_sweep.run(features, before_commit=interrupt)
    # Deliberately truncate the uncommitted shards to simulate partial writes.
    uncommitted_shards = set(tmp_path.rglob("part-*.csv.gz")) - committed_shards
    for shard in uncommitted_shards:
        shard.write_bytes(shard.read_bytes()[:5])
    assert len(uncommitted_shards) == 2
    assert to_multiset(make_sweep().summary()) == to_multiset(
        [("line", 101, "fw", 2, 4, 0.0, 1)]
    )

    assert make_sweep().run(features) == 2
    run_by_level = {"class": 2, "line": 1, "na": 2}
    assert to_multiset(make_sweep().summary()) == to_multiset(
        (level, 101, "fw", 2, 4, 0.0, run) for level, run in run_by_level.items()
    )
