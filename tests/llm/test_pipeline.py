"""Each pipeline stage applies its filter, and edge-case rows pass through every stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents_to_arrow,
    assert_columns_preserved,
    replace_words,
    generate_text,
    write_documents,
)
from tests.support import collect_sorted_rows, collect_sorted_values

QUESTION = generate_text(12, 1)


@pytest.fixture
def run_on(spark, tmp_path, workspace):
    def run_pipeline(rows, labels):
        write_documents(tmp_path / "documents.parquet", rows)
        benchmark = documents_to_arrow([(1, QUESTION)]).rename_columns(
            ["item_id", "text"]
        )
        pq.write_table(benchmark, tmp_path / "benchmark.parquet")
        columns = {"doc_id": list(labels), "toxic": list(labels.values())}
        schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
        pq.write_table(pa.table(columns, schema), tmp_path / "labels.parquet")
        return corpus_pipeline.run(spark, str(tmp_path), workspace)

    return run_pipeline


def test_each_stage_removes_expected_rows(spark, workspace, run_on):
    # "zarnak" is a made-up insult.
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(100, 180)}
    labelled_rows = [
        (doc_id, generate_text(20, doc_id) + " zarnak" * label)
        for doc_id, label in labels.items()
    ]
    footer = "one\ntwo\nthree"
    article = generate_text(200, 2)
    rows = [(None, "unnamed"), (1, None), (2, ""), *[(3, generate_text(30_000, 3))] * 2]
    rows += [(4, footer), (5, footer), (6, f"own line\n{footer}")]
    rows += [(7, article), (8, replace_words(article, 99)), (9, f"Quiz: {QUESTION}?")]

    encoded_df = run_on(rows + labelled_rows, labels)

    def read_stage(stage):
        return spark.read.parquet(workspace.path("stages", stage))

    non_toxic_ids = [doc_id for doc_id, label in labels.items() if not label]
    for stage, expected_ids in {
        "toxicity": [None, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9],
        "line_dedup": [None, 1, 2, 3, 3, 4, 6, 7, 8, 9],
        "near_duplicates": [None, 1, 2, 3, 4, 6, 7, 9],
        "decontamination": [None, 1, 2, 3, 4, 6, 7],
    }.items():
        assert (
            collect_sorted_values(read_stage(stage), "doc_id")
            == expected_ids + non_toxic_ids
        )
        assert_columns_preserved(read_stage(stage))
    shortened_df = read_stage("decontamination").where("doc_id = 6")
    assert collect_sorted_rows(shortened_df, "text", "n_chars") == [("own line", 8)]
    assert collect_sorted_values(encoded_df, "doc_id") == expected_ids + non_toxic_ids
    assert collect_sorted_rows(encoded_df.where("doc_id IN (1, 6)"), "n_tokens") == [
        (0,),
        (2,),
    ]


def test_handles_empty_tables(run_on):
    assert run_on([], {}).collect() == []
