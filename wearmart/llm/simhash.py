"""Near-duplicate document detection using SimHash with pigeonring filtering.

The 64 bits are split into a ring of m segments. If two fingerprints differ in at most k bits, there
is a start position from which every chain of l segments differs in at most l * k / m bits (Qin and
Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). The leading
segments of such a chain must match exactly, so they serve as the bucket key. Longer chains prune
candidate pairs within a bucket before the full Hamming distance check.

Skew handling never drops a match. Identical fingerprints are deduplicated first, and oversized
buckets are recursively split by applying the same principle to their remaining bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lower,
    lpad,
    map_from_arrays,
    posexplode,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from wearmart.llm.batches import map_rows
from wearmart.llm.corpus import document_key, pack_rows, unpack_rows, utf8_bytes
from wearmart.llm.expressions import long_array
from wearmart.llm.forest import EDGE_SCHEMA, UnionFind
from wearmart.operators.components import find_connected_components
from wearmart.operators.frames import union_all
from wearmart.operators.skew import lookup_join
from wearmart.scratch import materialize

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_COLUMNS = ["start", "mask", "key"]


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Fingerprints match at a Hamming distance of at most ``max_distance``.

    Buckets larger than ``bucket_limit`` are split. The limit does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_limit: int = 256


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Only A-Z are lowercased, and every occurrence of a shingle is counted. Text shorter than
    ``shingle_words`` forms a single shingle. Null text or text with no words has fingerprint 0.
    """
    return map_rows(
        partial(_fingerprint, width=shingle_words), "long", utf8_bytes(text)
    )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the minimum id in the row's connected component, and is null only if all of
    the component's ids are null. Matching uses the text alone, so sharing an id does not connect
    rows. Texts with no words are matched like any other. No other columns are read.
    """
    members, representatives = _find_components(docs, settings)
    return lookup_join(members, representatives, ["root"], "inner").select(
        "doc.doc_id",
        lower(lpad(F.hex("fingerprint"), _BITS // 4, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the minimum id, nulls last.

    Ties between rows with the same id are broken deterministically by content.
    """
    _, representatives = _find_components(docs, settings)
    # Cast the key to the exact stored type so the join can reuse the window's shuffle of the texts.
    join_key = document_key().cast(representatives.schema["first"].dataType)
    dedup_window = Window.partitionBy("doc").orderBy("content")
    deduplicated = (
        pack_rows(docs, doc=join_key)
        .withColumn("content", xxhash64(col("row").dropFields("text").cast("string")))
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") == 1)
    )
    return unpack_rows(
        deduplicated.join(
            representatives.select(col("first").alias("doc")), "doc", "left_semi"
        )
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``node``, ``other``) between similar, distinct ``fingerprint`` values.

    At most one edge is emitted per bucket member, but the connected components are the same as
    for the full set of matching pairs.
    """
    ring_filter = _RingFilter(settings.max_distance)
    buckets = (
        _assign_buckets(fingerprints, ring_filter, settings.bucket_limit)
        .repartition(*_BUCKET_COLUMNS)
        .groupBy(_BUCKET_COLUMNS)
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
        .filter(size("members") > 1)
    )
    return buckets.select("start", "members").mapInArrow(
        ring_filter.link_members, EDGE_SCHEMA
    )


def _fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(width, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _find_components(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return (``doc``, ``fingerprint``, ``root``) per row, and each root's minimum key ``first``."""
    fingerprint = simhash("text", settings.shingle_words).alias("fingerprint")
    doc_hashes = materialize(
        docs.select(document_key().alias("doc"), fingerprint), "simhashes"
    )
    unique_hashes = materialize(
        doc_hashes.groupBy("fingerprint").agg(F.min("doc").alias("first")), "classes"
    )
    roots = find_connected_components(
        link_similar_fingerprints(unique_hashes, settings)
    ).toDF("fingerprint", "root")

    def with_root(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, roots, ["fingerprint"])
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    representatives = (
        with_root(unique_hashes).groupBy("root").agg(F.min("first").alias("first"))
    )
    return with_root(doc_hashes), materialize(representatives, "firsts")


@dataclass(frozen=True)
class _RingFilter:
    """Pigeonring filter for distance k. With 2k + 1 segments, a chain's first two must be equal."""

    distance: int

    def chains(self, fixed_mask: int = 0) -> list[list[tuple[int, int]]]:
        """Return each start position's (mask, threshold) chains over bits not in ``fixed_mask``."""
        free_bits = [1 << bit for bit in range(_BITS) if not fixed_mask >> bit & 1]
        num_segments = min(2 * self.distance + 1, len(free_bits))
        boundaries = [
            len(free_bits) * i // num_segments for i in range(num_segments + 1)
        ]
        segments = [sum(free_bits[low:high]) for low, high in pairwise(boundaries)]
        thresholds = [
            length * self.distance // num_segments
            for length in range(1, num_segments + 1)
        ]
        return [
            list(
                zip(
                    accumulate(segments[start:] + segments[:start]),
                    thresholds,
                    strict=True,
                )
            )
            for start in range(num_segments)
        ]

    def key_masks(self, fixed_mask: int = 0) -> list[int]:
        """Return each start's bucket key mask: fixed bits plus the longest zero-threshold chain."""
        masks = (
            max(mask for mask, threshold in chain if not threshold)
            for chain in self.chains(fixed_mask)
        )
        return [fixed_mask | int(np.uint64(mask).view(np.int64)) for mask in masks]

    def link_members(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield edges connecting the similar fingerprints in each bucket."""
        for batch in batches:
            for start, chain in enumerate(self.chains()):
                buckets = batch["members"].filter(batch["start"].to_numpy() == start)
                yield _link_within_buckets(buckets, [step for step in chain if step[1]])


def _link_within_buckets(
    buckets: pa.ListArray, chain: list[tuple[int, int]]
) -> pa.RecordBatch:
    """Build edges by comparing members pairwise within each bucket, vectorized across buckets.

    The chain's last step covers the whole ring, so it is the full Hamming distance check.
    """
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bits = members.view(np.uint64)
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    union_find = UnionFind(members)
    indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < bucket_end[indices]]
        candidates = indices
        diff_bits = bits[indices] ^ bits[indices + offset]
        for mask, threshold in chain:
            within_threshold = (
                np.bitwise_count(diff_bits & np.uint64(mask)) <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        union_find.unite(candidates, candidates + offset)
    return union_find.links()


def _assign_buckets(
    fingerprints: DataFrame, ring_filter: _RingFilter, bucket_limit: int
) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so every matching pair shares at least one."""
    bucket_key = col("fingerprint").bitwiseAND(col("mask"))
    # A bucket with at most k free bits cannot be split, and holds at most 2**k fingerprints.
    is_oversized = col("count") > max(bucket_limit, 2**ring_filter.distance)
    initial_masks = posexplode(long_array(ring_filter.key_masks())).alias(
        "start", "mask"
    )
    assignments = fingerprints.select("fingerprint", initial_masks).withColumn(
        "key", bucket_key
    )
    finalized = []
    while True:
        oversized = materialize(
            assignments.groupBy(_BUCKET_COLUMNS).count().filter(is_oversized), "crowded"
        )
        # Safe to collect: the number of distinct masks is bounded by the ring, not the data size.
        masks = oversized.agg(collect_set("mask")).first()[0]
        if not masks:
            return union_all(*finalized, assignments)
        finalized.append(
            lookup_join(assignments, oversized, _BUCKET_COLUMNS, "left_anti")
        )
        mask_arrays = array(
            *(long_array(ring_filter.key_masks(mask)) for mask in masks)
        )
        child_masks = map_from_arrays(long_array(masks), mask_arrays)[col("mask")]
        split_rows = lookup_join(
            assignments, oversized, _BUCKET_COLUMNS, "left_semi"
        ).withColumn("mask", explode(child_masks))
        # Different splits can produce the same bucket, so deduplicate to avoid double counting.
        assignments = materialize(
            split_rows.withColumn("key", bucket_key).distinct(), "divided"
        )
