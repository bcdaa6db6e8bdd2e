"""Fuzzy matching of untagged transaction descriptions against tagged ones.

Similarity is the Jaccard index of two stems' character trigrams. MinHash LSH generates candidate
pairs, which are then scored exactly, so there are no false positives and the false negative rate
is small and configurable. The stem text is joined back only for the final scoring step.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    col,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    when,
)

from spendlens.functions.columns import evaluate_once
from spendlens.functions.text import merchant_tag, stem
from spendlens.operators.crowded_buckets import generate_candidate_pairs
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import pin
from spendlens.scaling.partitions import ensure_min_partitions

_BITMAP_WORDS = 4


def get_stem_tags(txns: DataFrame) -> DataFrame:
    """Return each non-empty ``stem`` with its most frequent tag as ``merchant``, or null if none."""
    stemmed = txns.select(evaluate_once(stem()).alias("stem"), merchant_tag()).where(
        col("stem") != ""
    )
    sort_key = struct((-col("count")).alias("rarity"), "merchant")
    top_merchant = F.min(when(col("merchant").isNotNull(), sort_key))["merchant"]
    return (
        stemmed.groupBy("stem", "merchant")
        .count()
        .groupBy("stem")
        .agg(top_merchant.alias("merchant"))
    )


def find_similar_stems(
    stems: DataFrame,
    threshold: float = 0.8,
    miss_rate: float = 0.01,
    bands: int = 26,
    stems_per_tile: int = 2000,
) -> DataFrame:
    """Return the (untagged, tagged) stem pairs with a similarity of at least ``threshold``.

    ``miss_rate`` bounds the false negative rate for pairs exactly at the threshold; more similar
    pairs are missed far less often. More ``bands`` allow more hashes per band, so smaller buckets.
    """
    stems_with_id = pin(stems.withColumn("id", monotonically_increasing_id()))
    candidates = candidate_pairs(
        stems_with_id, threshold, miss_rate, bands, stems_per_tile
    )
    id_pairs = (
        candidates.where(_bitmap_prefilter(threshold))
        .select("untagged.id", "tagged.id")
        .distinct()
    )
    untagged = stems_with_id.select("id", col("stem").alias("untagged_stem"))
    tagged = stems_with_id.select("id", "stem", "merchant").toDF(
        "tagged_id", "tagged_stem", "merchant"
    )
    untagged_candidates = lookup_join(
        untagged, id_pairs.toDF("id", "tagged_id"), ["id"]
    )
    pairs = lookup_join(tagged, untagged_candidates, ["tagged_id"])

    with_trigrams = pairs.withColumns(
        {"a": _trigrams("untagged_stem"), "b": _trigrams("tagged_stem")}
    )
    with_overlap = with_trigrams.withColumn(
        "shared", evaluate_once(size(array_intersect("a", "b")))
    )
    similarity = col("shared") / (size("a") + size("b") - col("shared"))
    matches = with_overlap.withColumn("similarity", similarity).where(
        col("similarity") >= threshold
    )
    return matches.select("untagged_stem", "tagged_stem", "merchant", "similarity")


def candidate_pairs(
    stems: DataFrame,
    threshold: float,
    miss_rate: float,
    bands: int,
    stems_per_tile: int,
) -> DataFrame:
    """Pair ``untagged`` and ``tagged`` stems once per shared LSH bucket. Stems need an ``id``."""
    if not (0 < threshold < 1 and (1 - threshold) ** bands <= miss_rate < 1):
        raise ValueError(f"{bands} bands cannot meet that threshold and miss rate")
    hashes_per_band = math.floor(math.log(1 - miss_rate ** (1 / bands), threshold))
    eligible_stems = ensure_min_partitions(stems).where(length("stem") >= 3)
    signatures = eligible_stems.select(
        "id",
        isnotnull("merchant").alias("is_tagged"),
        size(_trigrams("stem")).alias("size"),
        _minhash_signature("stem", bands, hashes_per_band).alias("signature"),
    )
    signatures = pin(signatures)
    bucket = explode("signature.buckets").alias("bucket")
    bucket_entries = signatures.select("id", "is_tagged", "size", bucket)
    bitmaps = signatures.select("id", "signature.bitmap")
    trigrams = eligible_stems.select("id", explode(_trigrams("stem")).alias("trigram"))
    return generate_candidate_pairs(
        bucket_entries, bitmaps, trigrams, threshold, stems_per_tile
    )


def _bitmap_prefilter(threshold: float) -> Column:
    """Build a cheap join predicate that never rejects a pair at or above the threshold.

    Each bit that differs between two bitmaps implies a trigram that only one of the stems has.
    """
    hamming_distance_sql = " + ".join(
        f"bit_count(untagged.bitmap[{n}] ^ tagged.bitmap[{n}])"
        for n in range(_BITMAP_WORDS)
    )
    # Add one to the combined trigram count to allow for floating-point error.
    trigram_count = col("untagged.size") + col("tagged.size") + 1
    return expr(hamming_distance_sql) <= trigram_count * (
        (1 - threshold) / (1 + threshold)
    )


def _trigrams(stem_col: str) -> Column:
    return array_distinct(regexp_extract_all(stem_col, lit("(?=(...))"), 1))


def _minhash_signature(stem_col: str, bands: int, hashes_per_band: int) -> Column:
    """Compute one MinHash bucket per band and a trigram bitmap. Stems need at least one trigram."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    @arrow_udf("buckets array<bigint>, bitmap array<bigint>")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The low five bits distinguish A-Z and space, so a trigram is encoded as a 15-bit integer.
        shape = (bands, hashes_per_band, 1 << 15)
        hash_tables = np.random.default_rng(0).integers(
            1 << 16, size=shape, dtype=np.uint16
        )
        for batch in batches:
            texts = batch.to_pylist()
            char_codes = (
                np.frombuffer("".join(texts).encode(), np.uint8).astype(np.intp) & 31
            )
            counts = np.array([len(text) - 2 for text in texts], dtype=np.intp)
            starts = np.arange(counts.sum()) + np.repeat(
                2 * np.arange(len(texts)), counts
            )
            trigrams = (
                char_codes[starts] << 10
                | char_codes[starts + 1] << 5
                | char_codes[starts + 2]
            )
            stem_offsets = counts.cumsum() - counts

            buckets = np.repeat(
                np.arange(bands, dtype=np.int64)[:, None], len(texts), axis=1
            )
            for bucket, band_tables in zip(buckets, hash_tables):
                for hash_table in band_tables:
                    bucket[:] = bucket * 1_000_003 + np.minimum.reduceat(
                        hash_table[trigrams], stem_offsets
                    )

            word, bit = np.divmod(
                hash_tables[0, 0, trigrams].astype(np.int64) % (64 * _BITMAP_WORDS), 64
            )
            bits = np.where(word == np.arange(_BITMAP_WORDS)[:, None], 1 << bit, 0)
            bitmap = np.bitwise_or.reduceat(bits, stem_offsets, axis=1)

            row_offsets = np.arange(len(texts) + 1, dtype=np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(row_offsets * len(matrix), matrix.T.ravel())
                for matrix in (buckets, bitmap)
            ]
            yield pa.StructArray.from_arrays(list_arrays, names=["buckets", "bitmap"])

    return compute_signatures(stem_col)
