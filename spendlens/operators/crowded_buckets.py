"""Generate untagged/tagged candidate pairs per bucket, avoiding a cross join on skewed buckets.

Stems with a long common prefix land in the same buckets without meeting the similarity threshold.
Skewed buckets are therefore split by prefix filtering: with trigrams sorted by ascending global
frequency, two similar stems share one of their first few, so each stem is assigned to a sub-bucket
for each of those. Sub-buckets that are still skewed are split on the next shared trigram, as long
as that prunes enough pairs. No similar pair is lost. Buckets that remain skewed contain truly
similar stems and are joined in tiles.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from spendlens.functions.measures import zero_if_null, total
from spendlens.scaling.joins import Lookup, lookup_join
from spendlens.scaling.lineage import pin, checkpoint_iteration

# A bucket is considered skewed if it has more than this many pairs per stem.
PAIRS_PER_STEM = 16
# Splitting replicates entries, so it must cut the pair count by at least this factor to be worthwhile.
_MIN_SPLIT_GAIN = 8
# Sample one in this many stems to plan the partitioning. The actual counts use every stem.
_STEMS_PER_PROBE = 256
# Buckets with an estimated size of at least this many stems are not shuffled to a single task.
_LARGE_BUCKET = 2048
# Sorting this many entries takes a few hundred megabytes of memory.
_ENTRIES_PER_TASK = 2_000_000


def generate_candidate_pairs(
    entries: DataFrame,
    bitmaps: DataFrame,
    trigrams: DataFrame,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Return (``untagged``, ``tagged``) candidate pairs covering all similar pairs in each bucket.

    Each entry has a ``bucket`` and a stem's ``id``, ``is_tagged`` and ``size``. Most entries have no
    candidate, so ``bitmap`` is joined from ``bitmaps`` on ``id`` only for those that do.
    ``trigrams`` has one row per ``id`` and distinct ``trigram``, i.e. ``size`` rows per ``id``.
    """
    bucketed = pin(
        _split_skewed_buckets(entries, trigrams, threshold).join(
            bitmaps.hint("merge"), "id"
        )
    )
    row_tiles, column_tiles = (
        ceil(col(side) / tile_size) for side in ("untagged", "tagged")
    )

    def assign_tile(num_tiles: Column) -> Column:
        return pmod(xxhash64("id"), num_tiles)

    def explode_tiles(num_tiles: Column) -> Column:
        return explode(sequence(lit(0), num_tiles - 1))

    join_keys = ["bucket", "row", "column"]
    stem = struct("id", "size", "bitmap")
    untagged = bucketed.where(~col("is_tagged")).select(
        "bucket", assign_tile(row_tiles), explode_tiles(column_tiles), stem
    )
    tagged = bucketed.where("is_tagged").select(
        "bucket", explode_tiles(row_tiles), assign_tile(column_tiles), stem
    )
    return (
        untagged.toDF(*join_keys, "untagged")
        .join(tagged.toDF(*join_keys, "tagged"), join_keys)
        .drop(*join_keys)
    )


def _split_skewed_buckets(
    entries: DataFrame, trigrams: DataFrame, threshold: float
) -> DataFrame:
    pair_count = col("untagged") * col("tagged")
    is_skewed = pair_count > PAIRS_PER_STEM * (col("untagged") + col("tagged"))
    pending = _filter_mixed_buckets(entries.withColumn("place", lit(-1)), step=1)
    finalized, trigram_lookup = [], None
    for shared_count in count():
        finalized.append(pending.where(~is_skewed))
        skewed = pending.where(is_skewed).withColumns(
            {"parent": col("bucket"), "pairs": pair_count}
        )
        if skewed.isEmpty():
            break
        if trigram_lookup is None:
            trigram_lookup = Lookup(
                _sort_trigrams_by_frequency(trigrams, skewed.select("id").distinct())
            )
        split = _split_by_next_trigram(
            trigram_lookup.join(skewed, ["id"]), shared_count, threshold
        )
        children = _filter_mixed_buckets(split, step=shared_count + 2)
        by_parent = children.where("is_tagged").groupBy("parent", "pairs")
        remaining_pairs = by_parent.agg(F.sum("untagged").alias("left"))
        low_gain_parents = Lookup(
            remaining_pairs.where(_MIN_SPLIT_GAIN * col("left") > col("pairs")).select(
                "parent"
            )
        )
        finalized.append(low_gain_parents.join(skewed, ["parent"], "left_semi"))
        pending = low_gain_parents.join(children, ["parent"], "left_anti")
    columns = [*entries.columns, "untagged", "tagged"]
    return reduce(DataFrame.union, (df.select(*columns) for df in finalized))


def _filter_mixed_buckets(entries: DataFrame, step: int) -> DataFrame:
    """Keep buckets with both tagged and untagged entries, adding their counts and ``smallest`` size.

    There are nearly as many buckets as entries, so aggregating and joining the counts back would
    shuffle all entries several times. Only large buckets are handled that way; the rest are counted
    with a window function after a single shuffle.
    """
    aggregates = {
        "untagged": count_if(~col("is_tagged")),
        "tagged": count_if("is_tagged"),
        "smallest": F.min("size"),
    }
    sample = entries.where(pmod(F.hash("id"), lit(_STEMS_PER_PROBE)) == 0)
    size_estimates = sample.groupBy("bucket").agg(
        (F.count("*") * _STEMS_PER_PROBE).alias("stems")
    )
    max_bucket_size, total_entries = size_estimates.agg(
        zero_if_null(F.max("stems")), total("stems")
    ).first()
    num_partitions = max(
        total_entries // _ENTRIES_PER_TASK,
        entries.sparkSession.sparkContext.defaultParallelism,
    )

    def with_window_stats(df: DataFrame) -> DataFrame:
        bucket_window = Window.partitionBy("bucket")
        window_cols = {
            name: agg.over(bucket_window) for name, agg in aggregates.items()
        }
        return df.repartition(num_partitions, "bucket").withColumns(window_cols)

    if max_bucket_size < _LARGE_BUCKET:
        with_stats = with_window_stats(entries)
    else:
        large_buckets = Lookup(
            size_estimates.where(col("stems") >= _LARGE_BUCKET).select("bucket")
        )
        small_df, large_df = (
            large_buckets.join(entries, ["bucket"], how)
            for how in ("left_anti", "left_semi")
        )
        large_stats = large_df.groupBy("bucket").agg(
            *(aggregates[name].alias(name) for name in aggregates)
        )
        with_stats = with_window_stats(small_df).unionByName(
            lookup_join(large_df, large_stats, ["bucket"])
        )
    return checkpoint_iteration(with_stats.where(least("untagged", "tagged") > 0), step)


def _sort_trigrams_by_frequency(trigrams: DataFrame, ids: DataFrame) -> DataFrame:
    selected = lookup_join(trigrams, ids, ["id"], "left_semi")
    with_frequency = lookup_join(
        selected, trigrams.groupBy("trigram").count(), ["trigram"]
    )
    sorted_trigrams = sort_array(collect_list(struct("count", "trigram")))["trigram"]
    return with_frequency.groupBy("id").agg(sorted_trigrams.alias("trigrams"))


def _split_by_next_trigram(
    skewed: DataFrame, shared_count: int, threshold: float
) -> DataFrame:
    """Emit one entry per index (``place``) at which a stem's next shared trigram could occur."""
    size = col("size")
    combined_size = size + greatest("smallest", threshold * size)
    # The epsilon prevents floating-point error from raising the required overlap by one trigram.
    min_overlap = ceil(combined_size * threshold / (1 + threshold) - 1e-9)
    first = col("place") + 1
    last = (size - min_overlap + shared_count).cast("int")
    return (
        skewed.where(first <= last)
        .withColumn("place", explode(sequence(first, last)))
        .withColumn("bucket", xxhash64("parent", get("trigrams", "place")))
        .drop("trigrams", "untagged", "tagged", "smallest")
    )
