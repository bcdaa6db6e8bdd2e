"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate and tokenize.

Each stage reads the previous stage's output. Results are written to Parquet and read back, so a
lost executor costs at most one stage's work, and every stage's output can be inspected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spendlens.llm import toxicity
from spendlens.llm.batches import with_small_arrow_batches
from spendlens.llm.bpe import Tokenizer, encode_documents, read_ranks
from spendlens.llm.columns import in_fold
from spendlens.llm.decontamination import drop_contaminated
from spendlens.llm.jaccard_join import drop_near_duplicates
from spendlens.llm.line_dedup import remove_repeated_lines
from spendlens.llm.tables import read_table
from spendlens.sources.workspace import Workspace


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Null text is treated as empty."""
    train_labels = read_table(spark, sf_dir, "labels").where(
        ~in_fold(*toxicity.HELD_OUT_FOLD)
    )
    labelled_docs = with_small_arrow_batches(read_table(spark, sf_dir, "documents"))
    model = toxicity.fit_toxicity(labelled_docs, train_labels)
    return toxicity.drop_toxic(with_small_arrow_batches(docs), model)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents this leaves empty."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Documents with no words are kept."""
    return drop_near_duplicates(with_small_arrow_batches(docs))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Documents with no words are kept."""
    return drop_contaminated(
        with_small_arrow_batches(docs), read_table(spark, sf_dir, "benchmark")
    )


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, with a round-trip decode check. Null text yields no token ids."""
    return encode_documents(
        with_small_arrow_batches(docs), Tokenizer(spark, read_ranks())
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("byte_bpe", as_token_ids),
]


def run(
    spark: SparkSession, sf_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Outputs are written under ``stages/`` in the workspace and must not already exist.
    """
    workspace = workspace or Workspace.scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = workspace.path("stages", name)
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
