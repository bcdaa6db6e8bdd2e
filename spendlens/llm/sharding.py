"""Split a corpus into size-bounded shards by extendible hashing, using DataFrame functions.

Rows are hashed on id and text, so duplicate texts and large sources are distributed evenly. A
bucket holds the rows whose hashes start with its prefix, and is split on the next bit only while it
exceeds the size limit. Shards are named after that prefix, such as ``b0110``, so when a corpus
grows, only the shards that overflow are renamed.

A row's size is the UTF-8 byte length of its text, or 0 for a null text. Null ids are hashed like
any other. Rows with the same id and text share a hash and cannot be split, so they go into a chain
of overflow pages, such as ``b0110-2``. A shard exceeds the limit only if a single text does.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from spendlens.llm.columns import doc_id, empty_if_null
from spendlens.scaling.joins import Lookup
from spendlens.scaling.lineage import pin
from spendlens.scaling.ranking import with_position

MAX_SHARD_BYTES = 32 << 20

_HASH_BITS = 60
# Each pass over the hashes resolves this many more bits and adds a level to the directory.
_BITS_PER_LEVEL = 12


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add a ``shard`` column to the documents, replacing any existing column of that name."""
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    hashed = docs.select(
        struct("*").alias("row"),
        shiftrightunsigned(xxhash64(doc_id(), "text"), 64 - _HASH_BITS).alias("hash"),
        text_bytes().alias("bytes"),
    )
    levels = _build_hash_directory(pin(hashed.drop("row")), max_bytes)
    bucketed = hashed.withColumn("bucket", lit(None))
    for depth, level in levels.items():
        joined = level.join(
            bucketed.withColumn("slot", _hash_prefix(depth)), ["slot"], "left"
        )
        bucketed = joined.select(
            *hashed.columns, coalesce("bucket", "entry").alias("bucket")
        )

    sharded = bucketed.withColumn("shard", col("bucket.name"))
    oversized = (
        level.frame.where(col("entry.bytes") > max_bytes) for level in levels.values()
    )
    if not all(buckets.isEmpty() for buckets in oversized):
        within_limit = col("bucket.bytes") <= max_bytes
        sharded = sharded.where(within_limit).unionByName(
            _assign_overflow_pages(sharded.where(~within_limit), max_bytes)
        )
    row = col("row").withField("shard", col("shard"))
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to a new directory and return the data read back from it."""
    sharded = assign_shards(docs, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def build_shard_manifest(sharded: DataFrame) -> DataFrame:
    """Return the row count (``shard_rows``) and size (``shard_bytes``) of each ``shard``."""
    return sharded.groupBy("shard").agg(
        count("*").alias("shard_rows"), F.sum(text_bytes()).alias("shard_bytes")
    )


def text_bytes() -> Column:
    """Return the byte length of a row's text, which counts towards its shard's size."""
    return octet_length(empty_if_null()).cast("bigint")


def _build_hash_directory(hashes: DataFrame, max_bytes: int) -> dict[int, Lookup]:
    """Build a lookup per depth from hash prefix (``slot``) to leaf bucket (``entry``)."""
    levels = {}
    for depth in range(_BITS_PER_LEVEL, _HASH_BITS + 1, _BITS_PER_LEVEL):
        with_slots = hashes.withColumn("slot", _hash_prefix(depth))
        levels[depth] = Lookup(_find_leaf_buckets(with_slots, depth, max_bytes))
        hashes = pin(levels[depth].join(with_slots, ["slot"], "left_anti"))
        if hashes.isEmpty():
            break
    return levels


def _find_leaf_buckets(with_slots: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Find each slot's shortest prefix whose rows fit in a shard or all share one hash."""
    slot_stats = with_slots.groupBy("slot").agg(
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    prefix_lengths = explode(sequence(lit(depth - _BITS_PER_LEVEL), lit(depth)))
    bucket_name = concat(lit("b"), left(lpad(F.bin("slot"), depth, "0"), col("length")))
    by_bucket = Window.partitionBy("name")
    prefixes = slot_stats.withColumn("length", prefix_lengths).withColumn(
        "name", bucket_name
    )
    prefix_stats = prefixes.select(
        "slot",
        struct("length", "name", F.sum("bytes").over(by_bucket).alias("bytes")).alias(
            "entry"
        ),
        (F.min("low").over(by_bucket) == F.max("high").over(by_bucket)).alias(
            "has_one_hash"
        ),
    )
    leaf_candidates = prefix_stats.where(
        (col("entry.bytes") <= max_bytes) | col("has_one_hash")
    )
    return leaf_candidates.groupBy("slot").agg(F.min("entry").alias("entry"))


def _assign_overflow_pages(sharded: DataFrame, max_bytes: int) -> DataFrame:
    # A unique row id lets even a very long overflow chain be numbered across many tasks.
    with_row_ids = pin(sharded.withColumn("serial", monotonically_increasing_id()))
    numbered = with_position(with_row_ids, ["shard"], ["bytes", "serial"], "copy")
    rows_per_page = greatest(floor(try_divide(lit(max_bytes), "bytes")), lit(1))
    page = ceil(col("copy") / rows_per_page)
    return numbered.withColumn("shard", concat_ws("-", "shard", page)).select(
        *sharded.columns
    )


def _hash_prefix(depth: int) -> Column:
    return shiftright("hash", _HASH_BITS - depth)
