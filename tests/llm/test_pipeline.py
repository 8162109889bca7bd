import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from shelfkin.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from shelfkin.llm.embedding_dedup import embedding_duplicate_groups
from shelfkin.llm.exact_dedup import exact_duplicate_groups
from shelfkin.llm.mixing import source_mix
from shelfkin.llm.pii import personal_data_report
from shelfkin.llm.reply_trees import to_reply_chains, format_reply_trees
from shelfkin.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_df, generate_prose
from tests.llm.test_quality import example
from tests.support import to_tuples


def formatted_conversations(spark, tables):
    return format_reply_trees(
        to_reply_chains(spark.read.parquet(f"{tables}/conversations.parquet"))
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        make_df(spark, [], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(13)
    texts = {doc_id: example(rng, doc_id % 4) for doc_id in range(80)}
    original = generate_prose(rng, 300)
    footer = generate_prose(rng, 8)
    texts |= {
        100: f"{original}\n{footer}",
        101: f"{original} more\n{footer}",
        102: f"{generate_prose(rng, 30_000)}\n{footer}",
    }
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], len(text))
        for doc_id, text in texts.items()
    ]
    edge_cases_df = make_df(
        spark,
        [(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS],
        SCHEMAS["documents"],
    )
    documents_df = make_df(spark, rows, SCHEMAS["documents"])
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, min(doc_id % 4, 1), 0) for doc_id in range(80)]
    make_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(
            stage(
                spark,
                documents_df.unionByName(edge_cases_df, allowMissingColumns=True),
                str(tmp_path),
            ),
            name,
        )
        stage_dfs.append(documents_df := documents_df.where("doc_id >= 0"))
    assert [df.columns for df in stage_dfs[:-1]] == [DOCUMENT_COLUMNS] * 4
    filtered, line_deduped, near_deduped, mixed = (
        to_tuples(df.select("doc_id", "text", "n_chars")) for df in stage_dfs[:-1]
    )

    assert sorted(filtered) == [
        (n, text, len(text)) for n, text in texts.items() if n % 4 or n >= 100
    ]
    expected_texts = {
        n: text if n == 100 else text.removesuffix(f"\n{footer}")
        for n, text, _ in sorted(filtered)
    }
    assert sorted(line_deduped) == [
        (n, text, len(text)) for n, text in expected_texts.items()
    ]
    assert sorted(near_deduped) == [
        row for row in sorted(line_deduped) if row[0] != 101
    ]
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    packed_counts = Counter(
        doc_id
        for (doc_id,) in to_tuples(stage_dfs[-1].where("piece = 0").select("doc_id"))
    )
    assert packed_counts == Counter(doc_id for doc_id, *_ in mixed)


@pytest.mark.parametrize("query", [corpus_pipeline.run, embedding_duplicate_groups])
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query",
    [exact_duplicate_groups, formatted_conversations, personal_data_report, source_mix],
)
def test_native_operators_avoid_python_udfs_and_accept_empty_tables(
    spark, empty_corpus, monkeypatch, query
):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    result_df = query(spark, empty_corpus)
    assert result_df.collect() == []
    for df in [*written_dfs, result_df]:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not any(
            operator in plan
            for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        )
