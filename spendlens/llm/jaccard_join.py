"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated first. PartEnum signatures then generate all candidate pairs
(see ``partenum``), the candidates are verified exactly (see ``set_links``), and the resulting links
are grouped into connected components. The only approximation is that shingles are compared by their
64-bit hashes.

Words are split on whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a
single shingle. A null text, or one with no words, has an empty set and matches nothing. Rows with
null or duplicate ids are grouped by text like any others; a group's id is null only if all of its
ids are null.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    to_json,
)

from spendlens.functions.measures import zero_if_null
from spendlens.llm.columns import document_key, pack_rows, encode_utf8
from spendlens.llm.partenum import PartEnum, prune_signatures
from spendlens.llm.repeats import deduplicate_by_key, find_duplicate_entries
from spendlens.llm.set_links import (
    TileSize,
    count_set_links,
    assign_neighbourhoods,
    find_spanning_links,
)
from spendlens.llm.words import Words, run_starts, text_chunks
from spendlens.scaling.components import connected_components
from spendlens.scaling.joins import Lookup, lookup_join
from spendlens.scaling.lineage import pin, checkpoint_and_release


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents are linked if their Jaccard similarity is at least ``percent`` / 100."""

    percent: int = 80
    shingle_words: int = 5
    tile_size: TileSize = TileSize()


def find_near_duplicate_groups(
    docs: DataFrame, config: JaccardJoin = JaccardJoin(), count_links: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    ``count_links`` adds ``n_links``, the number of other rows directly linked to the row.
    """
    return _with_group_representatives(docs, config, count_links).select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row per near-duplicate group: the one with the smallest id."""
    duplicates = (
        _with_group_representatives(docs, config)
        .where("document != keeper")
        .select("document")
        .distinct()
    )
    retained_df = lookup_join(pack_rows(docs), duplicates, ["document"], "left_anti")
    return deduplicate_by_key(retained_df, "document", to_json("row")).select("row.*")


def shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sorted_hashes = map(np.sort, Words(texts).shingles(shingle_words))
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]


def _with_group_representatives(
    docs: DataFrame, config: JaccardJoin, count_links: bool = False
) -> DataFrame:
    """Return each row's ``document`` key, set ``size`` and ``keeper`` (its group's smallest key)."""
    texts = docs.select(document_key(), encode_utf8().alias("text"))
    summary = _set_summary(config.shingle_words).alias("set")
    rows = pin(texts.select("document", summary).select("document", "set.*"))
    by_set = rows.where("size > 0").groupBy("digest", "size")
    distinct_sets = by_set.agg(F.min("document").alias("document"))
    sets = Lookup(distinct_sets.withColumn("set_id", monotonically_increasing_id()))

    members = _members(deduplicate_by_key(texts, "document", col("text")), sets, config)
    if count_links:
        rows = _with_link_counts(rows, sets, members, config)
    links = find_spanning_links(members.drop("homes"), config.percent, config.tile_size)
    components = connected_components(links).toDF("set_id", "group")
    set_groups = lookup_join(sets.frame, components, ["set_id"], "left")
    min_keys = (
        set_groups.dropna(subset="group")
        .groupBy("group")
        .agg(F.min("document").alias("keeper"))
    )
    representative_col = coalesce("keeper", "document").alias("keeper")
    representatives = lookup_join(set_groups, min_keys, ["group"], "left").select(
        "digest", representative_col
    )
    joined_df = lookup_join(rows, representatives, ["digest"], "left")
    return joined_df.select(*rows.drop("digest").columns, representative_col)


def _with_link_counts(
    rows: DataFrame, sets: Lookup, members: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Add ``n_links``, the number of other rows with an identical or similar shingle set."""
    row_counts = rows.groupBy("digest").agg(count("*").alias("copies"))
    weights = pin(sets.frame.select("digest", "set_id").join(row_counts, "digest"))
    weighted_df = lookup_join(members, weights.drop("digest"), ["set_id"])
    link_counts = weights.join(
        count_set_links(weighted_df, config.percent, config.tile_size), "set_id", "left"
    )
    totals = link_counts.select(
        "digest", (zero_if_null("n_links") + col("copies") - 1).alias("n_links")
    )
    return lookup_join(rows, totals.where("n_links > 0"), ["digest"], "left").fillna(
        {"n_links": 0}
    )


def _members(texts: DataFrame, sets: Lookup, config: JaccardJoin) -> DataFrame:
    scheme = PartEnum(config.percent)
    shingle_words = config.shingle_words

    def compute_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = list(
            map(
                scheme.signatures,
                shingle_sets(batch["text"].to_pylist(), shingle_words),
            )
        )
        set_ids = np.repeat(batch["set_id"].to_numpy(), list(map(len, keys)))
        return pa.record_batch({"key": np.concatenate(keys), "set_id": set_ids})

    set_texts = sets.join(texts, ["document"]).select("set_id", "text")
    n_features = sets.frame.agg(F.sum("size")).first()[0] or 0
    expected_keys = scheme.signatures_per_feature() * n_features
    shared_keys = find_duplicate_entries(
        set_texts, compute_signatures, "key bigint, set_id bigint", expected_keys
    )

    frequent_keys = (
        shared_keys.groupBy("key").agg(count("*").alias("holders")).where("holders > 2")
    )
    keys_with_counts = lookup_join(shared_keys, frequent_keys, ["key"], "left").fillna(
        {"holders": 2}
    )
    keys_with_sizes = keys_with_counts.repartition("set_id").join(
        sets.frame.select("set_id", "size"), "set_id"
    )
    neighbourhoods = assign_neighbourhoods(
        checkpoint_and_release(prune_signatures(keys_with_sizes, scheme))
    )

    neighbourhoods_by_set = neighbourhoods.groupBy("set_id").agg(
        collect_list("home").alias("homes")
    )
    member_texts = lookup_join(set_texts, neighbourhoods_by_set, ["set_id"])
    members = checkpoint_and_release(
        member_texts.select("set_id", "homes", _features(shingle_words))
    )
    return members.select(explode("homes").alias("home"), "set_id", "features", "homes")


def _set_summary(shingle_words: int) -> Column:
    @arrow_udf("size bigint, digest binary")
    def summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            sets = shingle_sets(texts, shingle_words)
            digests = [
                hashlib.blake2b(features, digest_size=16).digest() for features in sets
            ]
            yield pa.StructArray.from_arrays(
                [list(map(len, sets)), digests], ["size", "digest"]
            )

    return summarise("text")


def _features(shingle_words: int) -> Column:
    @arrow_udf("array<bigint>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            yield pa.array(
                [hashes.view(np.int64) for hashes in shingle_sets(texts, shingle_words)]
            )

    return extract_features("text").alias("features")
