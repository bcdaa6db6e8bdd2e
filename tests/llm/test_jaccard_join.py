"""The signature join finds the same groups as a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from spendlens.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from spendlens.llm.partenum import PartEnum
from spendlens.llm.set_links import TileSize, count_set_links, find_spanning_links
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    to_lowercase_bytes,
    generate_text,
    words,
)
from tests.support import collect_sorted_rows


def brute_force_groups(texts, percent, shingle_words):
    tokenized = [to_lowercase_bytes(text).split() for text in texts]
    sets = [
        {
            tuple(w[n : n + shingle_words])
            for n in range(max(len(w) - shingle_words, 0) + 1)
        }
        for w in tokenized
    ]
    sets = [shingles - {()} for shingles in sets]
    group_ids = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            merged_ids = (group_ids[a], group_ids[b])
            group_ids = [
                min(merged_ids) if group_id in merged_ids else group_id
                for group_id in group_ids
            ]
    return list(zip(range(len(sets)), map(len, sets), group_ids))


@pytest.mark.parametrize("percent", [35, 80, 100])
def test_sets_at_the_threshold_share_a_signature(percent):
    scheme = PartEnum(percent)
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 400), 5000]:
        features = rng.integers(1 << 64, size=union_size, dtype=np.uint64)
        n_differing = union_size * (100 - percent) // 100
        for n_first_only in {0, n_differing // 2, n_differing}:
            first = features[: union_size - n_differing + n_first_only]
            second = features[n_first_only:]
            assert set(scheme.signatures(first)) & set(scheme.signatures(second))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(tile_size=TileSize(sets=6)),
        JaccardJoin(50, 2, TileSize(99, 900)),
    ],
    ids=["usual", "small_tiles", "loose"],
)
def test_groups_match_brute_force(spark, join):
    rng = random.Random(1)
    base_text = generate_text(150, 1)
    boilerplate = generate_text(40, 2)
    texts = [
        *(
            replace_words(base_text, *rng.sample(range(150), 1 + n % 6), mark=n % 5)
            for n in range(90)
        ),
        *(
            replace_words(base_text, 10, 30, 50, 70, 90, 110, 120 + n)
            for n in range(12)
        ),
        *(f"{boilerplate} {generate_text(2 + n % 14, 100 + n)}" for n in range(60)),
        *(" ".join(words(400, 3)[n : n + 94]) for n in range(0, 300, 10)),
        *(generate_text(4 + 4 * n, n + 1000) for n in range(1, 60)),
        *(generate_text(4 + 5 * n + n % 2, n + 1000) for n in range(1, 60)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(120)),
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)).repartition(3), join
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(
        texts, join.percent, join.shingle_words
    )


def test_large_near_duplicate_group_produces_few_links_per_set(spark):
    members = [(0, n, [*range(50), 100 + n]) for n in range(600)]
    members_df = spark.createDataFrame(
        members, "home bigint, set_id bigint, features array<bigint>"
    )
    assert (
        599 <= find_spanning_links(members_df, 80, TileSize(sets=20)).count() < 3 * 600
    )


def test_link_counts_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text(150, 1)
    texts = [
        replace_words(base_text, *rng.sample(range(150), 1 + n % 4), mark=n % 5)
        for n in range(60)
    ]
    texts += [
        *rng.choices(texts, k=30),
        None,
        "",
        "",
        generate_text(9, 2),
        *[generate_text(9, 3)] * 3,
    ]
    tokenized = [to_lowercase_bytes(text).split() for text in texts]
    sets = [{tuple(w[n : n + 5]) for n in range(len(w) - 4)} for w in tokenized]
    expected_counts = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 if a else 0
        for a in sets
    ]
    docs_df = documents(spark, enumerate(texts))
    join = JaccardJoin(tile_size=TileSize(sets=6))
    groups_df = find_near_duplicate_groups(docs_df, join, count_links=True)
    assert collect_sorted_rows(groups_df, "doc_id", "n_links") == list(
        enumerate(expected_counts)
    )


def test_pair_sharing_multiple_buckets_is_counted_once(spark):
    buckets = {1: [7, 8, 9], 2: [7, 8], 3: [8, 9]}
    members = [
        (bucket, n, [*range(50), -n], 10**n, buckets[n])
        for n in buckets
        for bucket in buckets[n]
    ]
    schema = (
        "home long, set_id long, features array<long>, copies long, homes array<long>"
    )
    counts_df = count_set_links(spark.createDataFrame(members, schema), 80, TileSize())
    assert collect_sorted_rows(counts_df) == [(1, 1100), (2, 1010), (3, 110)]


def test_handles_edge_case_rows(spark, without_broadcasts):
    long_text = generate_text(40_000, 1)
    rows = [
        (None, "A b"),
        (None, "alone"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
    ]
    rows += [
        (5, replace_words(long_text, 7)),
        *[(6, "a\tB")] * 30,
        (7, "a b"),
        (7, "É"),
        (8, "é"),
    ]
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, rows))) == [
        (None, 1, None),
        (None, 1, 6),
        *[(doc_id, 0, doc_id) for doc_id in (1, 2, 3)],
        (4, 39_996, 4),
        (5, 39_996, 4),
        *[(6, 1, 6)] * 30,
        (7, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
    ]


def test_keeps_one_row_per_group(spark):
    text = generate_text(100, 1)
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, replace_words(text, 50)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == rows[1:4]
    assert_columns_preserved(deduplicated_df)


def test_handles_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert (
        find_near_duplicate_groups(documents(spark, []), count_links=True).collect()
        == []
    )
