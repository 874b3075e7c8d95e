"""Test the end-to-end pipeline and behaviour shared by all queries. The password is fake."""

import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.corpus import prose, with_conflicting_columns, random_words, write_corpus
from tests.support import assert_rows_equal
from tillroll.llm import queries
from tillroll.plans.scratch import materialize

NATIVE_QUERIES = [
    queries.benchmark_overlap,
    queries.url_verdicts,
    queries.shuffled_shards,
]
NON_NATIVE_QUERIES = [
    queries.duplicate_groups,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.token_digests,
    queries.archived_pages,
    queries.page_texts,
    queries.quality_verdicts,
    corpus_pipeline.run,
]


def junk(seed):
    return "### | ".join(random_words(seed, 60))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = prose("question", 15)
    texts = {doc_id: (prose, junk)[doc_id % 2](doc_id) for doc_id in range(100, 140)}
    texts |= {1: None, 2: "", 3: "too short", 4: junk(4), 5: "again and " * 50}
    texts |= {6: prose(6, 300), 7: prose(6, 299), 8: f"{prose(8)} {question}"}
    texts |= {9: f"{prose(9)} password = hunter2hunter2", None: prose("long", 100_000)}
    data_dir = write_corpus(
        tmp_path,
        documents=[(*row, None, None, None) for row in [*texts.items(), (6, texts[6])]],
        labels=[(doc_id, 1 - doc_id % 2, None) for doc_id in range(100, 140)],
        benchmark=[(1, question)],
    )
    df = with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents"), "kept", "key", "digest"
    )
    columns = df.columns
    final_ids = [*range(100, 140, 2), 6, 9, None]
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = materialize(stage(spark, df, data_dir))
        ids_by_stage.append(
            sorted((row.doc_id for row in df.select("doc_id").collect()), key=str)
        )
    expected = [[*final_ids, 6, 7, 8], [*final_ids, 8], final_ids, final_ids, final_ids]
    assert ids_by_stage == [sorted(ids, key=str) for ids in expected]
    redacted = f"{prose(9)} password = [REDACTED]"
    assert_rows_equal(
        df.where("doc_id = 9").select("text", "n_chars"), [(redacted, len(redacted))]
    )
    assert df.where("lossless AND size(token_ids) = n_tokens").count() == len(final_ids)


def test_retains_most_sample_documents_without_duplicates(spark, sample):
    result_df = corpus_pipeline.run(spark, sample)
    assert 600 < result_df.count() == result_df.select("text").distinct().count() < 900


@pytest.mark.parametrize("query", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, data_root, monkeypatch, capsys, query
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    materialize(query(spark, str(data_root / "sf0.001")))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
