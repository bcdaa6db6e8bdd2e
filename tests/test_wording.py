"""Tests for spelling and similarity search against brute force, using perturbed synthetic words."""

import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, floor, lit, when

from spendlens.operators import crowded_buckets, similarity
from spendlens.scaling.joins import MAX_BROADCAST_BYTES
from tests.support import collect_sorted_rows, collect_stage_metrics


def apply_random_edits(rng: random.Random, word: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(word) + 1)
        word = (
            word[:position]
            + rng.choice(["", "A", "B"])
            + word[position + rng.randrange(2) :]
        )
    return word


def brute_force_similar_pairs(merchant_by_stem: dict[str, str | None]) -> set[tuple]:
    trigrams = {
        stem: {stem[i : i + 3] for i in range(len(stem) - 2)}
        for stem in merchant_by_stem
    }
    tagged_stems = [
        stem for stem in merchant_by_stem if merchant_by_stem[stem] is not None
    ]
    trigram_counts = np.array([len(trigrams[stem]) for stem in tagged_stems])
    inverted_index = defaultdict(lambda: np.zeros(len(tagged_stems), dtype=np.int16))
    for index, stem in enumerate(tagged_stems):
        for trigram in trigrams[stem]:
            inverted_index[trigram][index] = 1
    pairs = set()
    for stem in (
        stem
        for stem in merchant_by_stem
        if merchant_by_stem[stem] is None and trigrams[stem]
    ):
        intersection_sizes = sum(inverted_index[trigram] for trigram in trigrams[stem])
        union_sizes = len(trigrams[stem]) + trigram_counts - intersection_sizes
        for n in np.flatnonzero(5 * intersection_sizes >= 4 * union_sizes):
            pairs.add(
                (
                    stem,
                    tagged_stems[n],
                    merchant_by_stem[tagged_stems[n]],
                    intersection_sizes[n] / union_sizes[n],
                )
            )
    return pairs


def test_tiling_skewed_bucket_preserves_all_pairs(spark):
    prefix = "THE QUICK BROWN FOX JUMPS OVER THE LAZY DOG AND RUNS FAR AWAY"
    stems = [f"{prefix} {a}{b}" for a in "ABCDEFGH" for b in "ABCDEFGH"]
    stems += ["AB", "AAA", "AAAA", "A"]
    merchant_by_stem = {
        stem: "ACME" if index % 2 else None for index, stem in enumerate(stems)
    }
    stems_df = spark.createDataFrame(
        list(merchant_by_stem.items()), "stem string, merchant string"
    )
    pairs_df = similarity.find_similar_stems(stems_df, stems_per_tile=5)
    assert collect_sorted_rows(pairs_df) == sorted(
        brute_force_similar_pairs(merchant_by_stem)
    )


def test_shared_prefix_yields_bounded_candidate_pairs_per_stem(spark):
    rng = random.Random(1)
    prefix = "PURCHASE AUTHORIZED WITH MY KEY"
    names = ["".join(rng.choices(string.ascii_uppercase, k=8)) for _ in range(8000)]
    # Give every hundredth name exactly one near-duplicate, differing only in the last letter.
    names[1::100] = [name[:-1] + "AB"[name.endswith("A")] for name in names[::100]]
    rows = [
        (n, f"{prefix} {name}", "ACME" if n % 2 else None)
        for n, name in enumerate(names)
    ]
    stems_df = spark.createDataFrame(rows, "id bigint, stem string, merchant string")
    for num_stems in (4000, 8000):
        pairs_df = similarity.candidate_pairs(
            stems_df.where(col("id") < num_stems), 0.8, 0.01, 26, 2000
        )
        actual_pairs = collect_sorted_rows(pairs_df, "untagged.id", "tagged.id")
        assert len(actual_pairs) < 30 * num_stems
        assert {(n, n + 1) for n in range(0, num_stems, 100)} <= set(actual_pairs)


def test_unmatched_stem_is_shuffled_once_per_band(spark, configure):
    configure(MAX_BROADCAST_BYTES[0], 100)
    rng = random.Random(2)
    texts = ["".join(rng.choices(string.ascii_uppercase, k=30)) for _ in range(2000)]
    texts[1::100] = [text + "A" for text in texts[::100]]
    rows = [(n, text, "ACME" if n % 2 else None) for n, text in enumerate(texts)]
    stems_df = spark.createDataFrame(rows, "id bigint, stem string, merchant string")
    actual_pairs = set()

    def collect_pairs():
        pairs_df = similarity.candidate_pairs(stems_df, 0.8, 0.01, 26, 2000)
        actual_pairs.update(collect_sorted_rows(pairs_df, "untagged.id", "tagged.id"))

    stages = collect_stage_metrics(spark, collect_pairs)
    assert actual_pairs == {(n, n + 1) for n in range(0, len(texts), 100)}
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.2 * 26 * len(texts)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 30 * 26 * len(texts)


def test_generates_candidate_pairs_for_large_and_small_buckets(spark):
    entries_df = spark.range(10_006).select(
        "id",
        col("id").isin(0, 10_000, 10_004, 10_005).alias("is_tagged"),
        lit(1).alias("size"),
        when(col("id") < 10_000, 0).otherwise(floor(col("id") / 2)).alias("bucket"),
    )
    bitmaps_df = entries_df.select("id", array("id").alias("bitmap"))
    trigrams_df = entries_df.select("id", lit("AAA").alias("trigram"))
    pairs_df = crowded_buckets.generate_candidate_pairs(
        entries_df, bitmaps_df, trigrams_df, 0.8, 2000
    )
    expected = [*((n, 0) for n in range(1, 10_000)), (10_001, 10_000)]
    assert collect_sorted_rows(pairs_df, "untagged.id", "tagged.id") == expected
