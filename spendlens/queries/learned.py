"""Jobs that train models, run inference and report metrics on holdout data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, substring

from spendlens.functions.dates import Periods
from spendlens.functions.measures import safe_divide, total
from spendlens.learning import (
    baseline,
    discovery,
    risk,
    rule_proposal,
    segments,
    tagger,
    verdicts,
)
from spendlens.operators.capture import prepare_transactions, filter_tagged
from spendlens.operators.dropoff import compute_period_activity
from spendlens.queries.defaults import AUDIT_START, PERIODS
from spendlens.scaling.lineage import pin
from spendlens.sources.settings import load_filters
from spendlens.sources.tables import read_repartitioned, read_table
from spendlens.sources.workspace import Workspace


def learned_merchant_tagger(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Predict a merchant for each untagged description, and evaluate on a 20% holdout."""
    workspace = workspace or Workspace.scratch(spark)
    examples = tagger.labelled_descriptions(read_table(spark, data_dir, "panel_txns"))
    is_labelled = col("label").isNotNull()
    is_train = (is_labelled & (col("txn_id") % 5 != 0)).alias("trains")
    text_counts = pin(examples.groupBy("description", "label", is_train).count())
    model = workspace.overwrite(
        "merchant_tagger", tagger.train_tagger(text_counts.where("trains"))
    )

    non_training = text_counts.where(~col("trains"))
    to_score = non_training.groupBy("description").agg(
        total("count", where=is_labelled).alias("held_out_rows"),
        total("count", where=~is_labelled).alias("unlabelled_rows"),
    )
    predictions = pin(tagger.predict_merchants(to_score, model))
    correct_count = total("count", where=col("label") == col("predicted_merchant"))
    holdout_predictions = non_training.where(is_labelled).join(
        predictions, "description"
    )
    evaluation = holdout_predictions.agg(
        total("count").alias("held_out_rows"),
        safe_divide(correct_count, total("count")).alias("accuracy"),
    )
    workspace.report("merchant_tagger", **evaluation.first().asDict())
    return predictions


def learned_capture_verdicts(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    hashed_features: int = verdicts.FEATURES,
) -> DataFrame:
    """Predict verdicts for unlabelled reviews and for a 20% holdout used for evaluation."""
    workspace = workspace or Workspace.scratch(spark)
    model_path = workspace.new_model_path("capture_verdicts")
    reviews = read_table(spark, data_dir, "description_reviews")
    reviews = reviews.dropna(subset=["filter_id", "description"])
    is_train = col("belongs").isNotNull() & (col("review_id") % 5 != 0)
    iterations = verdicts.train_verdicts(
        reviews.where(is_train), model_path, hashed_features
    )

    scored = pin(
        verdicts.score_verdicts(reviews.where(~is_train), model_path).drop(
            "description"
        )
    )
    is_correct = (col("predicted") == col("belongs")).cast("int")
    evaluation = scored.agg(
        count("belongs").alias("held_out_rows"), avg(is_correct).alias("accuracy")
    )
    metrics = evaluation.first().asDict()
    workspace.report(
        "capture_verdicts", model=model_path, iterations=iterations, **metrics
    )
    return scored


def learned_dropoff_risk(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = PERIODS,
    workspace: Workspace | None = None,
    hashed_features: int = risk.FEATURES,
) -> DataFrame:
    """Train a drop-off risk model and score the holdout members, whose IDs end in 0 or 5."""
    workspace = workspace or Workspace.scratch(spark)
    model_path = workspace.new_model_path("dropoff_risk")
    examples = pin(
        risk.build_risk_examples(read_table(spark, data_dir, "panel_txns"), periods)
    )
    is_held_out = substring("unique_mem_id", -1, 1).isin("0", "5")
    iterations = risk.train_risk(
        examples.where(~is_held_out), model_path, hashed_features
    )

    scored = pin(risk.score_risk(examples.where(is_held_out), model_path))
    auc = risk.compute_auc(scored)
    workspace.report(
        "dropoff_risk", model=model_path, iterations=iterations, area_under_roc=auc
    )
    return scored


def learned_customer_segments(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = PERIODS,
    max_segments: int = 5,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Cluster each merchant's customers by activity, and save the segment centroids and sizes."""
    workspace = workspace or Workspace.scratch(spark)
    tagged = filter_tagged(read_table(spark, data_dir, "panel_txns")).dropna(
        subset="unique_mem_id"
    )
    activity = pin(
        compute_period_activity(tagged, periods, ["merchant", "unique_mem_id"])
    )
    model = segments.fit_segments(activity, max_segments)
    workspace.overwrite("customer_segments", model.as_table(spark))
    workspace.report(
        "customer_segments", iterations=model.iterations, sizes=model.sizes
    )
    return activity.withColumn("segment", model.nearest())


def learned_weekly_baseline(
    spark: SparkSession,
    data_dir: str,
    cut: str = "2023-06-12",
    weeks: int = 16,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Forecast weekly merchant baselines from ``cut`` (a Monday) to measure drop-off shortfall."""
    workspace = workspace or Workspace.scratch(spark)
    forecast = baseline.weekly_baseline(
        read_table(spark, data_dir, "panel_txns"), cut, weeks
    )
    result = pin(forecast.weeks)
    error_aggs = [
        F.sum(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("expected", "recent_mean")
    ]
    metrics = result.agg(*error_aggs).first().asDict()
    workspace.report("weekly_baseline", half_life=forecast.half_life, **metrics)
    return result


def learned_rule_proposal(
    spark: SparkSession, data_dir: str, start: str = AUDIT_START, max_words: int = 8
) -> DataFrame:
    """Learn a short rule per filter, and evaluate it on a 20% review holdout and on the panel."""
    filters = load_filters(read_table(spark, data_dir, "tag_filters"))
    reviews = read_table(spark, data_dir, "description_reviews")
    is_held_out = col("review_id") % 5 == 0
    proposals = rule_proposal.propose_rules(
        reviews.where(~is_held_out), filters, max_words
    )
    prepared = prepare_transactions(
        read_repartitioned(spark, data_dir, "panel_txns"), start
    )
    return rule_proposal.evaluate_proposals(
        proposals, reviews.where(is_held_out), prepared
    )


def learned_merchant_discovery(
    spark: SparkSession,
    data_dir: str,
    min_transactions: int = 3,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Cluster debits with no tag or matching filter into new, named merchants.

    The method is evaluated by masking the tags of some known merchants and rediscovering them.
    """
    filters = load_filters(read_table(spark, data_dir, "tag_filters"))
    prepared = prepare_transactions(read_repartitioned(spark, data_dir, "panel_txns"))
    metrics = discovery.evaluate_discovery(prepared, min_transactions).first().asDict()
    (workspace or Workspace.scratch(spark)).report("merchant_discovery", **metrics)
    return discovery.discover_merchants(prepared, filters, min_transactions)
