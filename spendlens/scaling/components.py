"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020): each
iteration ranks the nodes pseudo-randomly and merges every node into the lowest-ranked of itself and
its neighbours. The graph shrinks by a constant fraction per iteration, so even long chains converge
quickly, and no iteration collects a whole component or adjacency list in one task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from spendlens.scaling.joins import Lookup
from spendlens.scaling.lineage import pin, checkpoint_iteration


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge ``(a, b)`` to another node.

    The component ID is one of its nodes; the choice is arbitrary but deterministic.
    """
    merge_lookups: list[Lookup] = []
    for iteration in count(1):
        edges_df = checkpoint_iteration(_deduplicate_edges(edges_df), iteration)
        if edges_df.isEmpty():
            break
        merge_lookups.append(Lookup(_find_merge_targets(edges_df, iteration)))
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", merge_lookups[-1]), "b", merge_lookups[-1]
        )
    if not merge_lookups:
        return edges_df.toDF("node", "component")
    components_df = merge_lookups[0].frame
    for merge_lookup in merge_lookups[1:]:
        components_df = _relabel_nodes(components_df, "component", merge_lookup)
        if not merge_lookup.is_small:
            components_df = pin(components_df)
    return components_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_df = edges_df.where(col("a") != col("b"))
    return non_loop_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges_df: DataFrame, iteration: int) -> DataFrame:
    ranked_nodes = [
        struct(
            xxhash64(lit(iteration), node_col).alias("rank"),
            col(node_col).alias("name"),
        )
        for node_col in ("a", "b")
    ]
    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"), least(*ranked_nodes).alias("best")
    )
    return endpoints_df.groupBy("node").agg(F.min("best")["name"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, merge_lookup: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` of a two-column DataFrame with its merge target, if any."""
    [other_col] = set(df.columns) - {node_col}
    joined_df = merge_lookup.join(
        df.select(node_col, other_col).toDF("node", "other"), ["node"], "left"
    )
    relabelled_df = joined_df.select(coalesce("component", "node"), "other").toDF(
        node_col, other_col
    )
    return relabelled_df.select(*df.columns)
