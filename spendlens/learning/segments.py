"""Segment customers by activity using k-means."""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    lit,
    log1p,
)

from spendlens.functions.activity import Activity
from spendlens.functions.constants import constant_frame
from spendlens.learning.classifier import UNLIMITED_ITERATIONS
from spendlens.scaling.concurrency import run_concurrently
from spendlens.scaling.lineage import pin

_CONVERGENCE_TOLERANCE = 0.001


class Segments(NamedTuple):
    """Segment centres, as ln(1 + x) of the four activity counts, and row counts per segment."""

    centres: np.ndarray
    sizes: list[int]
    iterations: int = 0

    def nearest(self) -> Column:
        """Return the index of the segment whose centre is closest to each row's activity."""
        if len(self.centres) == 0:
            return lit(None).cast("int")
        distances = array(*map(_squared_distance, self.centres))
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per segment with its size and centre."""
        centre_schema = ", ".join(f"ln_{name} double" for name in Activity._fields)
        rows = (
            [index, size, *self.centres[index]] for index, size in enumerate(self.sizes)
        )
        return constant_frame(spark, rows, f"segment int, size bigint, {centre_schema}")


def fit_segments(activity: DataFrame, k: int = 5, num_runs: int = 8) -> Segments:
    """Fit at most ``k`` segments to all rows.

    Customers with identical counts are aggregated into one weighted point. The weights are highly
    skewed, which can trap k-means in a poor local minimum, so it runs to convergence from
    ``num_runs`` different seeds and the lowest-cost model is kept.
    """
    log_features = [log1p(name) for name in Activity._fields]
    point_counts = activity.groupBy(*Activity._fields).count()
    points = pin(
        point_counts.withColumn("features", array_to_vector(array(*log_features)))
    )
    k = min(k, points.count())
    if k < 2:
        size, *mean = activity.agg(count("*"), *map(avg, log_features)).first()
        return Segments(np.array([mean] * k), [size] * k)

    def fit(seed: int) -> KMeansModel:
        stop_criteria = {"maxIter": UNLIMITED_ITERATIONS, "tol": _CONVERGENCE_TOLERANCE}
        return KMeans(
            k=k, initSteps=k, weightCol="count", seed=seed, **stop_criteria
        ).fit(points)

    models = run_concurrently(
        points.sparkSession, (partial(fit, seed) for seed in range(num_runs))
    )
    best = min(models, key=lambda model: model.summary.trainingCost)
    centres = np.array(best.clusterCenters())
    sizes = dict(points.groupBy(Segments(centres, []).nearest()).sum("count").collect())
    non_empty = sorted(sizes)
    return Segments(
        centres[non_empty], [sizes[index] for index in non_empty], best.summary.numIter
    )


def _squared_distance(centre: np.ndarray) -> Column:
    coordinates = zip(Activity._fields, centre.tolist())
    terms = (f"pow(log1p({name}) - {value!r}D, 2)" for name, value in coordinates)
    return expr(" + ".join(terms))
