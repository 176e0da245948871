"""Tests for the command-line interface of the corpus jobs."""

from playlens.llm.__main__ import main
from playlens.sources.stages import read_stage
from tests.llm.corpus import make_documents, sorted_rows


def test_job_writes_report(spark, tmp_path):
    rows = [
        (doc_id, f"a line that all of the documents share\n{doc_id}")
        for doc_id in range(3)
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        main(
            ["dedup_lines", "--data-dir", str(tmp_path), "--result-dir", str(tmp_path)]
        )
        == 0
    )
    report_df = read_stage(spark, str(tmp_path / "dedup_lines_result"))
    assert sorted_rows(report_df.select("doc_id", "n_dropped").collect()) == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]


def test_error_message_names_missing_table(spark, tmp_path, capsys):
    assert main(["extract_articles", "--data-dir", str(tmp_path)]) == 1
    assert "no pages table" in capsys.readouterr().err
