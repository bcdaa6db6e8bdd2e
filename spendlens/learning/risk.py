"""Predict churn among frequent customers using features from the good period only."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    datediff,
    lit,
    transform,
    when,
)

from spendlens.functions.activity import Activity, Thresholds
from spendlens.functions.dates import Periods, date_literal
from spendlens.functions.text import merchant_tag
from spendlens.learning.classifier import train_classifier, with_probability

FEATURES = 1 << 14

_DAY_THRESHOLDS = (3, 7, 14, 21, 30, 45, 60, 90, 120)
_COUNT_THRESHOLDS = (2, 4, 6, 9, 14, 20, 30)
_GAP_THRESHOLDS = (1, 2, 3, 5, 8)


def build_risk_examples(
    txns: DataFrame,
    periods: Periods,
    min_good_txns: int = 5,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each merchant's frequent members with a ``dropped`` label and feature ``tokens``.

    Features use good-period rows only: purchase frequency and recency, idle time relative to the
    member's typical purchase interval, recency across all merchants, and the merchant and cobrand.
    """
    is_good = periods.is_good()
    age = when(is_good, datediff(date_literal(periods.good.end), "ir_date"))
    # The window runs after aggregation, over one row per member and merchant, not per transaction.
    idle_anywhere = F.min("idle").over(Window.partitionBy("unique_mem_id"))
    member_stats = (
        txns.where(periods.holds() & col("unique_mem_id").isNotNull())
        .groupBy(merchant_tag(), "unique_mem_id")
        .agg(
            *Activity.aggregate(is_good, periods.longest).named(),
            F.min(age).alias("idle"),
            avg(age).alias("mean_age"),
            F.max(age).alias("tenure"),
            F.min(when(is_good, col("cobrand_id"))).alias("cobrand_id"),
        )
        .withColumn("idle_anywhere", idle_anywhere)
        .where(
            col("merchant").isNotNull() & (col("txns_good") >= max(min_good_txns, 1))
        )
    )
    purchase_interval = (col("tenure") - col("idle") + 7) / col("weeks_good")
    tokens = concat(
        *(
            _threshold_tokens(name, col(name), _DAY_THRESHOLDS)
            for name in ("idle", "idle_anywhere", "mean_age")
        ),
        *(
            _threshold_tokens(name, col(name), _COUNT_THRESHOLDS)
            for name in ("txns_good", "weeks_good")
        ),
        _threshold_tokens(
            "gaps_missed", col("idle") / purchase_interval, _GAP_THRESHOLDS
        ),
        array(_categorical_token("merchant"), _categorical_token("cobrand_id")),
        array(_categorical_token("merchant", "cobrand_id")),
    )
    dropped = thresholds.went_quiet(Activity.columns()).alias("dropped")
    return member_stats.select(
        "merchant", "unique_mem_id", "txns_good", dropped, tokens.alias("tokens")
    )


def train_risk(examples: DataFrame, path: str, num_features: int = FEATURES) -> int:
    """Fit and save a model on ``build_risk_examples`` output and return the iteration count."""
    return train_classifier(
        examples.withColumnRenamed("dropped", "label"), path, 5.0, num_features
    )


def score_risk(examples: DataFrame, path: str) -> DataFrame:
    """Score the examples with the saved model, replacing ``tokens`` with ``risk``."""
    return with_probability(examples, path, "risk")


def compute_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of the risk scores, or None unless both classes are present."""
    if scored.select("dropped").distinct().count() < 2:
        return None
    labelled = scored.select("risk", col("dropped").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)


def _threshold_tokens(name: str, value: Column, thresholds: tuple[int, ...]) -> Column:
    """Emit a token for each threshold reached, so a linear model can fit non-linear effects."""
    reached = F.filter(lit(list(thresholds)), lambda threshold: value >= threshold)
    return transform(reached, lambda threshold: concat(lit(f"{name}>="), threshold))


def _categorical_token(*col_names: str) -> Column:
    return concat_ws("|", lit("+".join(col_names)), *col_names)
