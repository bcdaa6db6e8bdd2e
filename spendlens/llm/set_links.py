"""Exact comparison of sets that share a signature, without materializing candidate pairs as rows.

Signature buckets are merged into neighbourhoods (the ``home`` column), so a set is shuffled once or
twice rather than once per signature. Each task compares a bounded block of a neighbourhood's sets
and returns a spanning forest: at most one link per set, with the same connected components as the
block's full similarity graph.

A large neighbourhood is partitioned into tiles, and each tile is first compared with tile 0. Sets
that connect to the hub (tile 0's highest-degree set) are in the same component and need no further
comparison with each other, so a large group of near duplicates takes linear work. The remaining
sets are outliers. Those with too many unique features cannot match any set and are pruned. Only
the rest are compared with every tile.

This optimization does not apply to counting links: every pair of tiles in a neighbourhood is
compared, which is quadratic work spread over bounded tasks. Each task returns one count per set.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from spendlens.llm.words import run_starts
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import checkpoint_and_release

_FEATURES_PER_PRODUCT = 4096
_BLOCK_KEYS = ["home", "row", "column"]


@dataclass(frozen=True)
class TileSize:
    """Target average number of sets and features per tile. Each task compares two tiles."""

    sets: int = 512
    features: int = 1 << 19


def assign_neighbourhoods(signatures: DataFrame) -> DataFrame:
    """Return ``(set_id, home)`` pairs such that all sets sharing a ``key`` share a neighbourhood.

    Each bucket is first labelled with its smallest set id, then relabelled with the smallest
    ``home`` of any of its sets.
    """

    def propagate_min_label(members: DataFrame, label: Column) -> DataFrame:
        grouped = members.withColumn("label", label).groupBy("home")
        min_labels = grouped.agg(
            F.min("label").alias("new"), count("*").alias("sets")
        ).where("sets > 1")
        relabelled = lookup_join(members, min_labels, ["home"])
        return checkpoint_and_release(
            relabelled.select("set_id", col("new").alias("home")).distinct()
        )

    initial_members = propagate_min_label(
        signatures.withColumnRenamed("key", "home"), col("set_id")
    )
    return propagate_min_label(
        initial_members, F.min("home").over(Window.partitionBy("set_id"))
    )


def find_spanning_links(
    members: DataFrame, percent: int, tile_size: TileSize
) -> DataFrame:
    """Return links ``(a, b)`` with the same connected components as the full similarity graph.

    ``members`` has a ``home``, a ``set_id`` and that set's distinct ``features``.
    """
    tiled = _assign_tiles(members, tile_size)
    other_tiles = sequence(lit(1), greatest(col("tiles") - 1, lit(1)))
    block_columns = when(col("tile") == 0, other_tiles).otherwise(array("tile"))
    links = _compare_blocks(
        _assign_blocks(tiled, array(lit(0)), block_columns), percent
    )
    outliers = links.where("is_stray").select("home", col("a").alias("set_id"))
    if not outliers.isEmpty():
        blocks = _build_outlier_blocks(
            tiled.where("tiles > 2 AND tile > 0"), outliers, percent, tile_size
        )
        links = links.unionByName(_compare_blocks(blocks, percent))
    return links.where("a != b").select("a", "b")


def count_set_links(members: DataFrame, percent: int, tile_size: TileSize) -> DataFrame:
    """For each ``set_id`` with similar sets, return the sum of their copies as ``n_links``.

    ``members`` has the columns required by ``find_spanning_links``, plus each set's ``copies`` and
    all its ``homes``. A pair is counted only in the shared neighbourhood with the smallest id.
    """

    def count_block_links(block: pa.Table) -> pa.Table:
        adjacency = similarity_mask(block["features"], percent) & (
            _intersection_sizes(block["smaller"]) == 0
        )
        np.fill_diagonal(adjacency, False)
        if block["row"][0] != block["column"][0]:
            tiles = block["tile"].to_numpy()
            adjacency &= tiles[:, None] != tiles
        counts = adjacency @ block["copies"].to_numpy()
        return pa.table({"set_id": block["set_id"], "n_links": counts}).filter(
            counts > 0
        )

    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    replicated = _assign_tiles(members, tile_size).withColumn("other", all_tiles)
    row = least("tile", "other").alias("row")
    column = greatest("tile", "other").alias("column")
    lower_home_ids = F.filter("homes", lambda home_id: home_id < col("home")).alias(
        "smaller"
    )
    blocks = replicated.select(
        "home", row, column, "set_id", "features", "tile", "copies", lower_home_ids
    )
    block_counts = blocks.groupBy(*_BLOCK_KEYS).applyInArrow(
        count_block_links, "set_id bigint, n_links bigint"
    )
    return checkpoint_and_release(
        block_counts.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    )


def similarity_mask(sets: pa.ChunkedArray, percent: int) -> np.ndarray:
    """Return a boolean matrix marking pairs with Jaccard similarity of at least ``percent``/100."""
    intersections = _intersection_sizes(sets)
    sizes = intersections.diagonal()
    return 100 * intersections >= percent * (sizes[:, None] + sizes - intersections)


def _intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes."""
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    features = pc.list_flatten(sets).to_numpy()
    order = np.argsort(features)
    freqs = np.diff(run_starts(features[order]), append=len(order))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][np.repeat(freqs > 1, freqs)]
    columns = np.repeat(np.arange(np.count_nonzero(freqs > 1)), freqs[freqs > 1])

    intersections = np.zeros((len(sizes), len(sizes)))
    for start, end in pairwise(
        [*run_starts(columns // _FEATURES_PER_PRODUCT), len(columns)]
    ):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections


def _assign_tiles(members: DataFrame, tile_size: TileSize) -> DataFrame:
    tiles_needed = greatest(
        count("*") / tile_size.sets, F.sum(size("features")) / tile_size.features
    )
    tile_counts = members.groupBy("home").agg(ceil(tiles_needed).alias("tiles"))
    tile = pmod(xxhash64("set_id"), col("tiles"))
    return lookup_join(members, tile_counts, ["home"]).withColumn("tile", tile)


def _assign_blocks(tiled: DataFrame, rows: Column, columns: Column) -> DataFrame:
    replicated = tiled.withColumn("row", explode(rows)).withColumn(
        "column", explode(columns)
    )
    return replicated.select(*_BLOCK_KEYS, "set_id", "features", "tile", "tiles")


def _build_outlier_blocks(
    tiled: DataFrame, outliers: DataFrame, percent: int, tile_size: TileSize
) -> DataFrame:
    """Build blocks pairing each outlier that could match with each tile of its neighbourhood."""
    features = tiled.select("home", "set_id", explode("features").alias("feature"))
    feature_counts = features.groupBy("home", "feature").agg(
        F.min("set_id").alias("set_id"), count("*").alias("holders")
    )
    unique_feature_counts = (
        feature_counts.where("holders = 1").groupBy("home", "set_id").count()
    )
    outlier_stats = outliers.join(
        unique_feature_counts, ["home", "set_id"], "left"
    ).fillna(0)
    is_candidate = 100 * col("count") <= (100 - percent) * size("features").cast("long")
    candidates = lookup_join(tiled, outlier_stats, ["home", "set_id"]).where(
        is_candidate
    )
    row_sets = _assign_tiles(
        checkpoint_and_release(
            candidates.drop("tile").withColumnRenamed("tiles", "width")
        ),
        tile_size,
    )

    grid_heights = row_sets.select("home", col("tiles").alias("height")).distinct()
    column_sets = lookup_join(tiled, grid_heights, ["home"])
    own_tile = array("tile")
    row_blocks = _assign_blocks(row_sets, own_tile, sequence(lit(1), col("width") - 1))
    return row_blocks.unionByName(
        _assign_blocks(column_sets, sequence(lit(0), col("height") - 1), own_tile)
    )


def _compare_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    def build_spanning_forest(block: pa.Table) -> pa.Table:
        block = block.sort_by("set_id")
        adjacency = similarity_mask(block["features"], percent)
        roots = _find_component_roots(adjacency)
        in_first_tile = block["tile"].to_numpy() == 0
        # The hub depends only on tile 0, so every block of a neighbourhood selects the same one.
        hub = np.argmax((adjacency[:, in_first_tile].sum(axis=1) + 1) * in_first_tile)
        is_resolved = in_first_tile | (in_first_tile[hub] & (roots == roots[hub]))
        return pa.table(
            {
                "home": block["home"],
                "a": block["set_id"],
                "b": block["set_id"].take(roots),
                "is_stray": ~is_resolved & (block["tiles"].to_numpy() > 2),
            }
        )

    schema = "home bigint, a bigint, b bigint, is_stray boolean"
    return checkpoint_and_release(
        blocks.groupBy(*_BLOCK_KEYS).applyInArrow(build_spanning_forest, schema)
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.full(len(adjacency), -1)
    for seed in range(len(adjacency)):
        frontier = [seed] if roots[seed] < 0 else []
        while len(frontier):
            roots[frontier] = seed
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
