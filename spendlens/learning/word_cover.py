"""Select the words that best separate a filter's true and false matches, using greedy set cover."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, sort_array, struct

from spendlens.functions.text import distinct_words
from spendlens.scaling.joins import Lookup
from spendlens.scaling.lineage import checkpoint_iteration


def aggregate_word_sets(reviews: DataFrame, min_length: int = 3) -> DataFrame:
    """Count positive (``right``) and negative (``wrong``) verdicts per filter and word set."""
    return (
        reviews.dropna(subset=["filter_id", "description", "belongs"])
        .groupBy("filter_id", sort_array(distinct_words(min_length)).alias("words"))
        .agg(
            count_if("belongs").alias("right"), count_if(~col("belongs")).alias("wrong")
        )
    )


def greedy_cover(word_sets: DataFrame, gain_expr: str, steps: int) -> DataFrame:
    """Repeatedly select the best word and drop the sets containing it, for all filters at once.

    ``gain_expr`` is a SQL expression over a word's ``right`` and ``wrong`` counts in the remaining
    sets. Ties are broken alphabetically, and a filter stops when no gain is positive. The result
    has the columns ``filter_id``, ``step``, ``word``, ``wrong`` and ``right``.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    remaining, selected = word_sets, []
    for step in range(1, steps + 1):
        remaining = checkpoint_iteration(remaining, step)
        best = Lookup(_select_best_words(remaining, gain_expr))
        selected.append(best.frame.selectExpr("filter_id", f"{step} AS step", "best.*"))
        if best.is_empty:
            break
        active_sets = best.join(remaining, ["filter_id"])
        remaining = active_sets.where("NOT array_contains(words, best.word)").drop(
            "best"
        )
    return reduce(DataFrame.union, selected).drop("loss")


def select_exclusion_words(reviews: DataFrame, steps: int = 10) -> DataFrame:
    """Select the words per filter that exclude the most false matches and the fewest true ones."""
    selected = greedy_cover(aggregate_word_sets(reviews), "wrong - right", steps)
    return selected.toDF(
        "filter_id", "round_number", "word", "wrong_removed", "right_removed"
    )


def _select_best_words(word_sets: DataFrame, gain_expr: str) -> DataFrame:
    sort_key = struct((-expr(gain_expr)).alias("loss"), "word", "wrong", "right")
    return (
        word_sets.withColumn("word", explode("words"))
        .groupBy("filter_id", "word")
        .agg(F.sum("right").alias("right"), F.sum("wrong").alias("wrong"))
        .where(expr(gain_expr) > 0)
        .groupBy("filter_id")
        .agg(F.min(sort_key).alias("best"))
    )
