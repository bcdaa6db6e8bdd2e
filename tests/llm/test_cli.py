"""Tests for running corpus jobs from the command line."""

from spendlens import cli
from spendlens.llm import queries
from tests.llm.corpus import write_documents
from tests.support import collect_sorted_rows


def test_cli_passes_options_to_corpus_job(spark, tmp_path):
    write_documents(tmp_path / "documents.parquet", [(1, "a\nb"), (2, "a\nb\nc")])
    options = [f"--data={tmp_path}", f"--output={tmp_path}/result", "--window=2"]
    cli.main(["repeated_lines", *options], [queries])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"), "text") == [
        ("a\nb",),
        ("c",),
    ]
