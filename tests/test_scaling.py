"""Tests for the skew-handling utilities that distribute hot keys across tasks."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    rank,
    row_number,
    spark_partition_id,
)

from spendlens.scaling import ranking
from spendlens.scaling.components import connected_components
from spendlens.scaling.joins import (
    MAX_BROADCAST_BYTES,
    ROWS_PER_SALT_BUCKET,
    lookup_join,
)
from spendlens.scaling.lineage import (
    CHECKPOINT_SETTING,
    checkpoint_iteration,
    get_checkpoint_dir,
)
from tests.support import physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark, configure):
    """Return 6,000 rows in 12 partitions: a third each with one hot key, null keys and uniform keys."""
    configure("spark.sql.shuffle.partitions", 24)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    value_expr = "IF(id % 7 = 0, NULL, pmod(hash(id), 9) * (id % 2)) AS value"
    return spark.range(0, 6000, numPartitions=12).selectExpr("id", key_expr, value_expr)


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_on_large_lookup_matches_plain_join(spark, configure, skewed, how):
    configure(MAX_BROADCAST_BYTES[0], 1000)
    configure(ROWS_PER_SALT_BUCKET[0], 100)
    lookup_df = spark.range(300).selectExpr("nullif(id % 290, 5) AS key", "id AS extra")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    expected = collect_sorted_rows(skewed.join(lookup_df, "key", how))
    assert collect_sorted_rows(joined_df) == expected
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert max_partition_rows(joined_df) < len(expected) / 3


def test_hot_key_on_lookup_side_is_salted(spark, configure, skewed):
    configure(MAX_BROADCAST_BYTES[0], 1000)
    configure(ROWS_PER_SALT_BUCKET[0], 100)
    left_df = spark.range(300).selectExpr("id % 290 AS key", "id AS extra")
    joined_df = lookup_join(left_df, skewed, ["key"])
    expected = collect_sorted_rows(left_df.join(skewed, "key"))
    assert collect_sorted_rows(joined_df) == expected
    assert max_partition_rows(joined_df) < len(expected) / 3


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    plan = physical_plan(lookup_join(skewed, spark.range(9).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_position_matches_window_row_number_without_skew(skewed):
    order_by = [desc("value"), "id"]
    numbered_df = ranking.with_position(skewed, ["key"], order_by)
    window = Window.partitionBy("key").orderBy(*order_by)
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        skewed.withColumn("n", row_number().over(window))
    )
    assert max_partition_rows(numbered_df) < 1500


def test_rank_matches_window_rank_with_ties_split_across_partitions(skewed):
    ranked_df = ranking.with_descending_rank(skewed, "value", ["id"])
    window = Window.orderBy(desc("value"))
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        skewed.withColumn("n", rank().over(window))
    )
    assert max_partition_rows(ranked_df) < 1500


def test_top_n_limits_before_shuffle_for_small_n_and_is_complete_for_large_n(skewed):
    assert "Partial" in physical_plan(
        ranking.get_top_n_per_group(skewed, ["key"], ["id"], 3)
    )
    top_n_df = ranking.get_top_n_per_group(skewed, ["key"], ["id"], 1500).where(
        "key IS NULL"
    )
    assert collect_sorted_rows(top_n_df, "id", "position") == [
        (3 * n + 2, n + 1) for n in range(1500)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1300)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ]
    expected_by_node: dict[int, frozenset[int]] = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        merged = frozenset({a, b}).union(
            expected_by_node.get(a, ()), expected_by_node.get(b, ())
        )
        expected_by_node |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        spark.createDataFrame([*edges, (7, 6), (5000, 5000)], ["a", "b"])
    )
    components = result_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(row[1]) for row in components) == sorted(
        map(sorted, set(expected_by_node.values()))
    )


def test_checkpointing_bounds_size_estimate_of_iterative_joins(spark):
    state_df = spark.range(3)
    for iteration in range(1, 12):
        marked_df = state_df.withColumn("mark", col("id") + 1)
        state_df = checkpoint_iteration(
            state_df.join(marked_df, "id").drop("mark"), iteration
        )
    estimated_bytes = (
        state_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert len(str(estimated_bytes)) < 100
    assert collect_sorted_rows(state_df) == [(0,), (1,), (2,)]


def make_stub_session(master, conf):
    """Build a stub SparkSession, since settings on a running session cannot be reverted."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_checkpoint_dir_uses_cluster_config():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_stub_session("yarn", {})[0])
