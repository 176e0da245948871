"""Test each pipeline stage's output, and check the jobs against reference SQL and labels on the sample tables."""

import random

import duckdb
import pytest

import corpus_pipeline
from playlens.llm import jobs, jobs_sql
from playlens.llm.tables import read_corpus_table
from playlens.sources.scratch import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_documents, apply_random_edits, random_text


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    make_documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path, tokenizer_path):
    rng = random.Random(16)
    clean_texts = [random_text(rng, 100) for _ in range(120)]
    duplicate_line = random_text(rng, 8)
    benchmark_text = random_text(rng, 20)
    rows = [
        *enumerate(clean_texts),
        (0, clean_texts[0]),
        (None, clean_texts[1]),
        (200, None),
        (201, ""),
    ]
    rows += [(doc_id, random_text(rng, 100).upper()) for doc_id in range(210, 240)]
    rows += [
        (doc_id, f"{duplicate_line}\n{random_text(rng, 100)}")
        for doc_id in (300, 301, 302)
    ]
    rows += [
        (400, apply_random_edits(rng, clean_texts[2], 1)),
        (500, f"{random_text(rng, 30_000)} {benchmark_text}"),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id < 200)) for doc_id in range(230)],
        [(1, benchmark_text)],
    )

    docs, texts_by_stage = read_corpus_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        texts_by_stage.append(dict(docs.select("doc_id", "text").collect()))
    expected_ids = {*range(120), 300, 301, 302}
    assert [set(texts_by_id) - expected_ids for texts_by_id in texts_by_stage] == [
        {None, 400, 500},
        {None, 400, 500},
        {500},
        set(),
    ]
    assert [
        duplicate_line in texts_by_stage[1][doc_id] for doc_id in (300, 301, 302)
    ] == [False, False, True]
    assert docs.filter("n_chars = length(text)").count() == len(expected_ids)
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    } == expected_ids


def test_decontamination_detects_partial_benchmark_item_after_line_dedup(
    spark, tmp_path
):
    rng = random.Random(17)
    first_line, middle_line, last_line = (
        random_text(rng, size) for size in (10, 25, 17)
    )
    benchmark_text = f"{first_line}\n{middle_line}\n{last_line}"
    rows = [
        *(
            (doc_id, f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}")
            for doc_id in range(3)
        ),
        (3, random_text(rng, 100)),
    ]
    data_dir = write_tables(spark, tmp_path, rows, [], [(1, benchmark_text)])
    docs = materialize(
        corpus_pipeline.dedup_lines(
            spark, read_corpus_table(spark, data_dir, "documents"), data_dir
        )
    )
    assert (
        sum(
            last_line in row.text and middle_line not in row.text
            for row in docs.collect()
        )
        >= 2
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.decontaminate(spark, docs, data_dir).collect()
    ] == [3]


def test_pipeline_handles_empty_tables(spark, tmp_path, tokenizer_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.archive_pages, jobs_sql.ARCHIVED_PAGES_SQL),
        (jobs.dedup_lines, jobs_sql.DEDUPED_LINES_SQL),
    ],
    ids=["archive", "lines"],
)
def test_jobs_match_reference_sql(spark, sample_tables, job, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_tables}/{table}.parquet'"
            )
        assert_same_rows(
            job(spark, sample_tables), connection.sql(sql).to_arrow_table()
        )


def test_quality_predictions_match_labels(spark, sample_tables):
    labeled_df = jobs.judge_quality(spark, sample_tables).join(
        read_corpus_table(spark, sample_tables, "labels"), "doc_id"
    )
    predictions_df = labeled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rate_by_label = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1
