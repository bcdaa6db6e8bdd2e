"""PartEnum signatures: any two sets that meet the Jaccard threshold share at least one.

Follows Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (2006). Sets are assigned
to bands by size, and within a band similar sets differ in at most k features. The feature domain
is partitioned into more than k/2 groups, so some group contains at most one difference. Each group
is partitioned again, and every subset of all but one of its parts yields a signature: the hash of
the set's features in those parts. The subset that omits the difference yields a matching signature.

The scheme uses slightly more groups than required, so similar sets share many signatures. Each
set's most frequent signatures, such as those from boilerplate, can then be pruned without missing
any match.
"""

import math
from bisect import bisect_left
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
)

from spendlens.llm.words import mix

_PARTS = 3
_SUBSETS = np.array(list(combinations(range(_PARTS), _PARTS - 1)))
_SPARE_SHARE, _SPARE_GROUPS = 0.1, 3
_MAX_SET_SIZE = 1 << 31


class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``percent`` / 100."""

    def __init__(self, percent: int) -> None:
        if not 0 < percent <= 100:
            raise ValueError("the similarity must be a percentage above 0")
        self.percent = percent
        # Bands are wide enough that similar sets fall in the same band or in adjacent bands.
        growth_factor = max((100 / percent) ** 2, 1.5)
        self.band_tops = [8]
        while self.band_tops[-1] < _MAX_SET_SIZE:
            self.band_tops.append(math.ceil(self.band_tops[-1] * growth_factor))
        max_distances = (
            max_size * (100 - percent) // percent for max_size in self.band_tops
        )
        self.groups = [
            int(k / 2 * (1 + _SPARE_SHARE)) + _SPARE_GROUPS for k in max_distances
        ]

    def bands_of(self, size: int) -> set[int]:
        """Return the bands of a set of this size and of its smallest possible match.

        Both are needed because a pair is matched in the band of its smaller set.
        """
        min_match_size = -(-size * self.percent // 100)
        return {
            bisect_left(self.band_tops, size),
            bisect_left(self.band_tops, min_match_size),
        }

    def signatures_per_feature(self) -> float:
        """Estimate the number of signatures generated per set feature in a corpus."""
        sizes = range(1, 1000)
        n_groups = sum(
            self.groups[band] for size in sizes for band in self.bands_of(size)
        )
        return n_groups * len(_SUBSETS) / sum(sizes)

    def signatures(self, features: np.ndarray) -> np.ndarray:
        """Compute the signatures of a set of 64-bit hashes.

        A signature's lowest bit is its band's parity, and the remaining bits modulo the band's
        group count give its group. Neither has to be shuffled as a separate column.
        """
        band_signatures = []
        for band in self.bands_of(len(features)):
            n_groups = self.groups[band]
            part_sums = np.zeros(n_groups * _PARTS, dtype=np.uint64)
            np.add.at(part_sums, (features % len(part_sums)).view(np.int64), features)
            projections = part_sums.reshape(n_groups, _PARTS)[:, _SUBSETS].sum(axis=2)
            subset_ids = np.arange(len(_SUBSETS), dtype=np.uint64) + band * len(
                _SUBSETS
            )
            hashes = (mix(projections + subset_ids) >> 3).view(np.int64)
            group_hashes = hashes // n_groups * n_groups + np.arange(n_groups)[:, None]
            band_signatures.append(group_hashes.ravel() * 2 + band % 2)
        return np.concatenate(band_signatures)


def prune_signatures(signatures: DataFrame, scheme: PartEnum) -> DataFrame:
    """Keep only the signatures that could be the rarest one a set shares with a similar set.

    ``signatures`` has a ``set_id``, its ``size``, a signature ``key`` and that key's frequency,
    ``holders``. If another set shares none of a set's rarer signatures, it differs at least once
    in each group that has one of them, and at least twice in each group that has no others. This
    lower bound must not exceed the allowed distance.
    """
    max_sizes = lit(scheme.band_tops)
    group_counts = lit(scheme.groups).cast("array<bigint>")
    size_band = sum(
        (col("size") > max_size).cast("int") for max_size in scheme.band_tops
    )
    band = size_band - pmod(size_band - col("key") % 2, lit(2)).cast("int")
    with_band = signatures.withColumn("band", band).withColumn(
        "groups", group_counts[col("band")]
    )

    by_frequency_desc = Window.orderBy(desc("holders"), desc("key"))
    group = shiftright("key", 1) % col("groups")
    group_window = by_frequency_desc.partitionBy("set_id", "band", group)
    running_window = by_frequency_desc.partitionBy("set_id", "band").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = with_band.withColumn("rank", row_number().over(group_window))
    distance_reduction = count_if(col("rank").isin(1, len(_SUBSETS))).over(
        running_window
    )
    with_lower_bound = ranked.withColumn(
        "least_distance", 2 * col("groups") - distance_reduction
    )
    smaller_size = least("size", max_sizes[col("band")])
    is_candidate = col("least_distance") * scheme.percent <= smaller_size * (
        100 - scheme.percent
    )
    return with_lower_bound.where(is_candidate).select("set_id", "key")
