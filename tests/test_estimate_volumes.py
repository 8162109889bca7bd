from shelfkin.features.tables import FEATURE_COLUMN
from shelfkin.session import configured
from shelfkin.similarity.sets import read_feature_postings
from shelfkin.similarity.sizing import lsh_recall_estimate
from tests.support import get_shuffle_bytes, to_tuples, write_tables


def test_recall_estimate_shuffles_each_posting_only_three_times(spark, tmp_path):
    base_row = {"feature_level": "na", "soar_no": 101, "season1": "fw", "unitqty": 1}
    ring_rows = [
        base_row | {"member_id": f"m{n}", FEATURE_COLUMN: f"f{(n + offset) % 5000}"}
        for n in range(5000)
        for offset in (0, 1)
    ]
    tables = write_tables(tmp_path, feature_extracts=ring_rows)
    initial_bytes = get_shuffle_bytes(spark)
    to_tuples(read_feature_postings(spark, tables))
    single_shuffle_bytes = get_shuffle_bytes(spark) - initial_bytes
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_tuples(lsh_recall_estimate(spark, tables)) == [
            ("na", 6, 5000, 5000, 1.0)
        ]
    # Allow more than 3x because the later shuffles also include counts and paired members.
    assert (
        get_shuffle_bytes(spark) - initial_bytes - single_shuffle_bytes
        < 5 * single_shuffle_bytes
    )
