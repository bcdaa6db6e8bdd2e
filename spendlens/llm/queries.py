"""Ready-to-run corpus jobs. Each applies one operator to a data directory's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, size, transform

from spendlens.functions.columns import evaluate_once
from spendlens.llm import context_tree, decontamination, line_dedup, sharding, toxicity
from spendlens.llm.bpe import Tokenizer, encode_documents, read_ranks
from spendlens.llm.columns import doc_id, in_fold, list_sha256, sha256
from spendlens.llm.compact_windows import PassageSearch
from spendlens.llm.exact_dedup import ExactDeduplicator
from spendlens.llm.jaccard_join import JaccardJoin, find_near_duplicate_groups
from spendlens.llm.personal_data import DETECTORS, personal_data_spans
from spendlens.llm.substring_dedup import find_passages, passage_report
from spendlens.llm.tables import read_table, table_path
from spendlens.llm.unigram_model import unigram_scores
from spendlens.scaling.joins import lookup_join
from spendlens.sources.workspace import Workspace


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    min_words: int = PassageSearch.min_words,
    similarity: float = PassageSearch.similarity,
) -> DataFrame:
    """Return each document's text without the passages repeated from earlier documents."""
    docs = read_table(spark, data_dir, "documents")
    return passage_report(
        docs, find_passages(docs, PassageSearch(min_words, similarity))
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    percent: int = JaccardJoin.percent,
    shingle_words: int = JaccardJoin.shingle_words,
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group and count its links."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, JaccardJoin(percent, shingle_words), count_links=True
    )


def corpus_shards(
    spark: SparkSession,
    data_dir: str,
    max_bytes: int = sharding.MAX_SHARD_BYTES,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write the corpus as shards of bounded size and return each document's shard."""
    output_dir = (workspace or Workspace.scratch(spark)).path("shards")
    sharded_docs = sharding.write_shards(
        read_table(spark, data_dir, "documents"), output_dir, max_bytes
    )
    assignments = sharded_docs.select(
        doc_id(), "shard", sharding.text_bytes().alias("n_bytes")
    )
    with_manifest = lookup_join(
        assignments, sharding.build_shard_manifest(sharded_docs), ["shard"]
    )
    return with_manifest.select(*assignments.columns, "shard_rows", "shard_bytes")


def exact_copies(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Map each document to the copy kept by exact deduplication. Reuse a workspace to resume."""
    source = table_path(data_dir, "documents")
    deduplicator = ExactDeduplicator(workspace or Workspace.scratch(spark), source)
    deduplicator.catch_up()
    return (
        deduplicator.verdicts()
        .drop("locator")
        .withColumnRenamed("digest", "text_sha256")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, depth: int = context_tree.DEPTH
) -> DataFrame:
    """Score every document with a context-tree model and a unigram baseline.

    Both are trained on all documents except one held-out fold of seven.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    baseline = unigram_scores(docs, ~held_out).dropDuplicates(["document"])
    tree_scores = context_tree.context_tree_scores(docs, ~held_out, depth)
    joined = lookup_join(tree_scores, baseline, ["document"]).select(
        "document.doc_id", "*"
    )
    metric_cols = [*baseline.columns[1:], *tree_scores.columns[1:]]
    return joined.select("doc_id", held_out.alias("held_out"), *metric_cols)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, both plain and obfuscated.

    The counts by kind and ``base_sha256`` cover only the plain spans; ``spans`` lists all spans.
    """
    docs = read_table(spark, data_dir, "documents")
    with_spans = docs.select(
        doc_id(), evaluate_once(personal_data_spans()).alias("spans")
    )
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(plain_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return with_spans.select(
        "doc_id",
        *map(count_spans, DETECTORS),
        sha256(format_spans(plain_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("bigint").alias("n_disguised"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    tokenizer = Tokenizer(spark, read_ranks(vocabulary))
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer).drop(
        "ids"
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count the words in each document that belong to a passage shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        list_sha256(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(
    spark: SparkSession, data_dir: str, window: int = line_dedup.WINDOW_LINES
) -> DataFrame:
    """Return each document's text without the runs of lines that occur earlier in the corpus."""
    return line_dedup.line_dedup_report(
        read_table(spark, data_dir, "documents"), window
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    max_training_docs: int = toxicity.MAX_TRAINING_DOCS,
) -> DataFrame:
    """Score every document for toxicity. One fifth of the labels are held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(*toxicity.HELD_OUT_FOLD)
    model = toxicity.fit_toxicity(docs, labels.where(~held_out), max_training_docs)
    scored = docs.select(
        doc_id(), held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )
