"""Link paragraphs that share an LSH bucket and pass the exact Jaccard similarity check.

Each bucket's members are first compared to a single pivot member. This resolves pairs and groups
of true near-duplicates of any size in linear time. A member that does not match the pivot can still
match another member, but only if they share a shingle the pivot lacks, or if the other is short.
Those groups are compared in tiles of bounded size, so no edge is missed and no task is overloaded.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wearmart.llm.batches import map_rows
from wearmart.llm.corpus import document_key, utf8_bytes
from wearmart.llm.forest import EDGE_SCHEMA, UnionFind
from wearmart.llm.hashing import distinct
from wearmart.llm.repeats.units import DedupSettings, shingle_hashes
from wearmart.operators.skew import (
    compute_skew_threshold,
    lookup_join,
    with_group_totals,
)
from wearmart.scratch import materialize

# A tile is a pair of blocks. A block holds about this many paragraphs, or fewer if they are long.
BLOCK_PARAGRAPHS = 256
_USUAL_WORDS = 1000
_COLUMNS_AT_ONCE = 4096


def find_candidate_paragraphs(units: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return each ``unit`` that shares a ``band`` with another unit, and that bucket's ``pivot``.

    The pivot is the member with the most exact duplicates, as it is likely the original.
    """
    paragraphs = units.filter(col("bands").isNotNull())
    unit_bands = paragraphs.select("unit", explode("bands").alias("band"))
    skew_threshold = compute_skew_threshold(paragraphs) * settings.banding()[0]
    min_max_aggs = {"least": F.min("unit"), "greatest": F.max("unit")}
    collisions = with_group_totals(
        unit_bands, ["band"], skew_threshold, **min_max_aggs
    ).filter("least != greatest")
    members = materialize(
        collisions.groupBy("band", "unit").count(), "members", free_shuffles=True
    )
    pivot = max_by("unit", struct("count", "unit"))
    buckets = with_group_totals(
        members, ["band"], compute_skew_threshold(members), pivot=pivot
    )
    return materialize(buckets.drop("count"), "buckets")


def with_shingles(
    docs: DataFrame, places: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Compute the distinct ``shingles`` of each ``unit`` from its location in a ``doc``."""
    doc_locations = places.groupBy("doc").agg(
        collect_list(struct("unit", "first", "end")).alias("at")
    )
    texts = docs.select(document_key().alias("doc"), utf8_bytes("text").alias("text"))
    matched_texts = texts.join(materialize(doc_locations, "wanted"), "doc")
    matched_texts = materialize(matched_texts, "texts", free_shuffles=True)
    schema = "array<struct<unit long, shingles array<long>>>"
    shingle_sets = map_rows(
        partial(_shingle_sets, settings), schema, col("text"), col("at")
    )
    return materialize(
        matched_texts.dropDuplicates(["doc"]).select(inline(shingle_sets)), "shingles"
    )


def link_similar_paragraphs(
    buckets: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return verified (``node``, ``other``) edges connecting all similar paragraphs per bucket."""
    comparisons = materialize(
        _compare_to_pivots(buckets, shingles, threshold), "checked"
    )
    tile_edges = (
        _build_tiles(materialize(_find_unresolved_groups(comparisons), "unsettled"))
        .join(shingles, "unit")
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda tile: _link_tile(tile.sort_by("unit"), threshold), EDGE_SCHEMA
        )
    )
    return tile_edges.union(comparisons.filter("alike").select("unit", "pivot"))


def _shingle_sets(
    settings: DedupSettings, text: bytes, places: list[dict]
) -> list[tuple]:
    words = text.lower().split()
    hashes = (
        shingle_hashes(words[location["first"] : location["end"]], settings)
        for location in places
    )
    shingle_sets = (distinct(shingles).view(np.int64) for shingles in hashes)
    return [
        (location["unit"], shingles)
        for location, shingles in zip(places, shingle_sets, strict=True)
    ]


def _compare_to_pivots(
    buckets: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Flag each ``unit`` matching its ``pivot`` as ``alike`` and compute filters for other matches.

    Prefix filter: ``extras`` holds the first few shingles that the pivot lacks. A similar paragraph
    can miss only a few of the unit's shingles, so if it shares any that the pivot lacks, it shares
    one in this prefix. Length filter: if it shares none, its overlap with the unit is at most the
    pivot's, so its size cannot exceed the unit's ``reach``.
    """
    pairs = buckets.select("unit", "pivot").filter("unit != pivot").distinct()
    unit_shingles = materialize(pairs.join(shingles, "unit"), "pairs")
    pair_shingles = lookup_join(
        unit_shingles, shingles.toDF("pivot", "theirs"), ["pivot"], "inner"
    )
    size = F.size("shingles")
    num_extras = F.size("extras")
    return pair_shingles.withColumn(
        "extras", array_except("shingles", "theirs")
    ).select(
        "unit",
        "pivot",
        size.alias("size"),
        ((size - num_extras) / (F.size("theirs") + num_extras) >= threshold).alias(
            "alike"
        ),
        F.slice(sort_array("extras"), 1, ceil(size * (1 - threshold)) + 1).alias(
            "extras"
        ),
        F.round((size - num_extras) / threshold - num_extras, 6).alias("reach"),
    )


def _find_unresolved_groups(comparisons: DataFrame) -> DataFrame:
    """Return each ``group`` of paragraphs that may contain edges other than those to its pivot.

    A pivot with few members forms a single group, which is cheaper than splitting it.
    """
    size = col("size")
    max_match_size = when(~col("alike"), col("reach"))
    pivot_aggs = {
        "members": count("*"),
        "smallest": F.min(size),
        "furthest": F.max(max_match_size),
    }
    passes_length_filter = (max_match_size >= col("smallest")) | (
        size <= col("furthest")
    )
    split_keys = array_compact(
        array_append("extras", when(passes_length_filter, col("pivot")))
    )
    group_keys = when(col("members") > BLOCK_PARAGRAPHS, split_keys).otherwise(
        array("pivot")
    )
    weight = least(ceil(size / _USUAL_WORDS), lit(BLOCK_PARAGRAPHS))
    return (
        with_group_totals(
            comparisons, ["pivot"], compute_skew_threshold(comparisons), **pivot_aggs
        )
        .filter(col("furthest").isNotNull())
        .withColumn("part", explode(group_keys))
        .select(
            xxhash64("pivot", "part").alias("group"),
            "unit",
            "alike",
            weight.alias("weight"),
        )
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks and pair the blocks into tiles.

    Each block of members that did not match the pivot is paired with every other block.
    """
    matches_pivot = col("alike")
    weight = col("weight")
    weight_aggs = {
        "inner": F.sum(when(matches_pivot, weight)),
        "outer": F.sum(when(~matches_pivot, weight)),
    }
    with_totals = with_group_totals(
        members,
        ["group"],
        compute_skew_threshold(members),
        size=count("*"),
        **weight_aggs
    )
    unmatched_blocks = ceil(col("outer") / BLOCK_PARAGRAPHS)
    matched_blocks = coalesce(ceil(col("inner") / BLOCK_PARAGRAPHS), lit(0))
    block = col("block")
    other_block = col("partner")
    other_blocks = sequence(
        lit(0),
        when(matches_pivot, unmatched_blocks).otherwise(
            unmatched_blocks + matched_blocks
        )
        - 1,
    )
    assigned_block = when(
        matches_pivot, unmatched_blocks + pmod("unit", matched_blocks)
    ).otherwise(pmod("unit", unmatched_blocks))
    return (
        with_totals.filter((unmatched_blocks > 0) & (col("size") > 1))
        .withColumn("block", assigned_block)
        .withColumn("partner", explode(other_blocks))
        # Tiles also compare within each block, so only single-block groups need a self-pair.
        .filter((other_block != block) | (unmatched_blocks + matched_blocks == 1))
        .select(
            "group", "unit", least(block, other_block), greatest(block, other_block)
        )
        .toDF("group", "unit", "low", "high")
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Link a tile's similar paragraphs, counting shared shingles with incidence matrix products."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy()
    _, shingle_ids, frequencies = np.unique(
        shingle_sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    row = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    chunk_ids, column = np.divmod(
        np.cumsum(frequencies > 1)[shingle_ids[is_shared]], _COLUMNS_AT_ONCE
    )
    overlap = np.zeros((len(sizes), len(sizes)))
    for mask in (chunk_ids == chunk_id for chunk_id in np.unique(chunk_ids)):
        incidence = np.zeros((len(sizes), column[mask].max() + 1), np.float32)
        incidence[row[mask], column[mask]] = 1
        overlap += incidence @ incidence.T
    union_find = UnionFind(tile["unit"].to_numpy())
    union_find.unite(
        *np.nonzero(overlap / (np.add.outer(sizes, sizes) - overlap) >= threshold)
    )
    return pa.Table.from_batches([union_find.links()])
