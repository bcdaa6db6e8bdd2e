"""Logistic regression on hashed text tokens, shared by the models that predict a probability."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendlens.functions.constants import constant_frame
from spendlens.scaling.lineage import pin

# Spark estimators require an iteration limit. This one lets training run until convergence.
UNLIMITED_ITERATIONS = 2**31 - 1


def train_classifier(
    examples: DataFrame, path: str, penalty: float, features: int
) -> int:
    """Fit a model on ``tokens`` and a boolean ``label``, and save it to a new ``path``.

    Duplicate examples are first aggregated into one weighted row. ``penalty`` is the L2 penalty,
    divided by the example count so that regularization weakens as the data grows. Returns the
    number of iterations to convergence.
    """
    # Add one empty example per class so that training works on empty or single-class data.
    dummy_rows = [[[], False, 1], [[], True, 1]]
    prior_df = constant_frame(
        examples.sparkSession, dummy_rows, "t array<string>, l boolean, n bigint"
    )
    weighted_df = examples.groupBy("tokens", "label").count().union(prior_df)
    train_df = pin(weighted_df.withColumn("label", col("label").cast("double")))
    estimator = LogisticRegression(
        weightCol="count",
        regParam=penalty / train_df.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(_hash_features(train_df, features))
    model.save(path)
    return model.summary.totalIterations


def with_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Score rows with the saved model, replacing ``tokens`` with the positive-class probability."""
    model = LogisticRegressionModel.load(path)
    scored_df = model.transform(_hash_features(df, model.numFeatures))
    probability = vector_to_array("probability")[1].alias(output_col)
    return scored_df.select(*df.columns, probability).drop("tokens")


def _hash_features(df: DataFrame, features: int) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=features, binary=True
    )
    return hasher.transform(df)
