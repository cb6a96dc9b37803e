"""Deduplicate text across a corpus, keeping the first occurrence.

Paragraphs are matched by MinHash banding, verified by exact Jaccard similarity and clustered into
connected components. Paragraph similarity misses a passage pasted into the middle of another
paragraph, so content-defined excerpts are also checked for exact matches.

Only hashes are shuffled, apart from two joins with the texts: one to verify and one to rewrite.
"""

import re
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    size,
    struct,
    when,
)

from wearmart.llm.batches import map_rows
from wearmart.llm.corpus import document_key, pack_rows, unpack_rows, refresh_char_count
from wearmart.llm.repeats.matching import (
    find_candidate_paragraphs,
    link_similar_paragraphs,
    with_shingles,
)
from wearmart.llm.repeats.units import DedupSettings, extract_units
from wearmart.operators.components import find_connected_components
from wearmart.operators.skew import (
    compute_skew_threshold,
    lookup_join,
    with_group_totals,
)
from wearmart.scratch import materialize

_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)
_REWRITE_SCHEMA = "text string, spans array<struct<start int, end int>>"


def find_duplicate_passages(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return each duplicated unit's ``doc``, word range [``first``, ``end``) and ``original``.

    ``original`` is the location of the earliest unit in the cluster, which may be the unit itself.
    """
    location = struct("doc", "first", "end")
    units = materialize(extract_units(docs, settings), "units")
    location_aggs = {"original": F.min(location), "latest": F.max(location)}
    occurrences = with_group_totals(
        units.drop("bands"), ["unit"], compute_skew_threshold(units), **location_aggs
    )
    exact_matches = occurrences.filter("original != latest").select(
        "doc", "first", "end", "original"
    )

    # From here on, a paragraph's earliest occurrence represents all its exact duplicates.
    buckets = find_candidate_paragraphs(units, settings)
    candidates = units.filter(col("bands").isNotNull()).join(
        buckets, "unit", "left_semi"
    )
    earliest = (
        candidates.groupBy("unit")
        .agg(F.min(location).alias("at"))
        .select("unit", "at.*")
    )
    earliest = materialize(earliest, "earliest", free_shuffles=True)
    shingles = with_shingles(docs, earliest, settings)
    edges = link_similar_paragraphs(buckets, shingles, settings.similarity)
    with_roots = lookup_join(
        earliest, find_connected_components(edges).toDF("unit", "root"), ["unit"]
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "unit")), "clusters"
    )
    clusters = with_group_totals(
        with_roots, ["root"], compute_skew_threshold(with_roots), **location_aggs
    )
    return exact_matches.union(
        clusters.filter("original != latest").select(exact_matches.columns)
    )


def remove_duplicate_passages(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Remove all but the first occurrence of each duplicate from ``text``, keeping every row.

    Occurrences are ordered by ID (nulls last), then by position in the text. Matching ignores
    ASCII case and differences in whitespace between words. Up to half of ``passage_words`` may
    remain at either end of a passage that is not a standalone paragraph.

    Adds ``has_repeat`` (also true for the first occurrence), ``removed_spans`` (code point offsets
    in the original text) and ``removed_chars``. Null text stays null, and a full duplicate becomes
    empty. Rows with the same ID and text count as one document and get the same result.
    """
    is_duplicate = struct("doc", "first", "end") != col("original")
    ranges_to_remove = collect_set(when(is_duplicate, array("first", "end"))).alias(
        "cuts"
    )
    removals = (
        find_duplicate_passages(docs, settings).groupBy("doc").agg(ranges_to_remove)
    )
    removals = materialize(removals, "cuts", free_shuffles=True)

    text = col("row.text")
    has_removals = size("cuts") > 0
    to_rewrite = when(has_removals, text.cast("binary"))
    rewritten = (
        pack_rows(docs, doc=document_key())
        .join(removals, "doc", "left")
        .withColumn(
            "new",
            map_rows(_remove_word_ranges, _REWRITE_SCHEMA, to_rewrite, flatten("cuts")),
        )
    )
    result = unpack_rows(
        rewritten,
        text=coalesce("new.text", text),
        has_repeat=col("cuts").isNotNull(),
        removed_spans=col("new.spans"),
        removed_chars=coalesce(length(text) - length("new.text"), lit(0)).cast("long"),
    )
    return refresh_char_count(result)


def _remove_word_ranges(
    data: bytes | None, word_ranges: np.ndarray | None
) -> tuple[str | None, list]:
    """Remove word ranges and their trailing whitespace; return the text and the removed spans."""
    if data is None:
        return None, []
    text = data.decode(errors="replace")
    lengths = np.fromiter(map(len, _WORD_AND_SPACE.findall(text)), np.int64)
    starts = np.cumulative_sum(lengths, include_initial=True) + (
        len(text) - lengths.sum()
    )
    coverage_deltas = np.zeros(len(starts), np.int64)
    np.add.at(coverage_deltas, word_ranges[0::2], 1)
    np.add.at(coverage_deltas, word_ranges[1::2], -1)
    is_removed = coverage_deltas.cumsum() > 0
    if is_removed[:-1].all():
        return "", [(0, len(text))]
    boundaries = starts[np.diff(is_removed, prepend=False)].tolist()
    kept_segments = (
        text[start:end] for start, end in batched([0, *boundaries, len(text)], 2)
    )
    return "".join(kept_segments), list(batched(boundaries, 2))
