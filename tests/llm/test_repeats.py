"""Tests for paragraph and passage deduplication."""

import random

import pytest
from pyspark.sql.types import ArrayType, StructType

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    brute_force_components,
    numbered,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)
from wearmart.llm.repeats import matching, remove_duplicate_passages
from wearmart.llm.repeats.units import DedupSettings
from wearmart.operators.frames import create_literal_df
from wearmart.schemas import LONG, required_fields

PARAGRAPHS_ONLY = DedupSettings(recall=0.99999, passage_words=10_000)


def shingles_of(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def is_similar(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


def test_lsh_banding_uses_longest_bands_that_meet_target_recall():
    bands, rows_per_band = DedupSettings().banding()
    assert (bands, rows_per_band) == (12, 5) and 1 - (
        1 - 0.8**rows_per_band
    ) ** bands >= 0.99
    with pytest.raises(ValueError, match="recall"):
        DedupSettings(max_hashes=2).banding()


def test_paragraph_clusters_match_brute_force(spark, split_hot_keys):
    rng, texts = random.Random(0), []
    for doc_id in range(150):
        words = generate_words(70, doc_id % 4)
        for position in rng.sample(range(70), rng.choice([0, 1, 1, 2, 2, 3, 6])):
            words[position] = f"edit{position % 3}"
        texts.append(" ".join(words))
    shingle_sets = list(map(shingles_of, texts))
    roots = brute_force_components(
        range(150), lambda a, b: is_similar(shingle_sets[a], shingle_sets[b])
    )
    docs = numbered(spark, [f"Title\n{text}\nEnd" for text in texts])
    remainders = [
        "" if text in texts[:doc_id] else "Title\nEnd"
        for doc_id, text in enumerate(texts)
    ]
    assert [
        row.text
        for row in sorted(remove_duplicate_passages(docs, PARAGRAPHS_ONLY).collect())
    ] == [
        f"Title\n{text}\nEnd" if roots[doc_id] == doc_id else remainders[doc_id]
        for doc_id, text in enumerate(texts)
    ]


def test_deduplicates_short_documents_and_short_lines(spark):
    short_texts = [
        "Hello",
        "a b c d",
        "d c b a",
        " \n",
        f"  {generate_prose(16, 1)}",
        "one two\nthree four\nfive",
    ]
    short_line = generate_prose(5, "line")
    long_line = generate_prose(20, "longer")
    originals = [*short_texts, f"First\n{short_line}\n{long_line} old"]
    duplicates = [*short_texts, f"Same\n{short_line}", f"Alike\n{long_line} new"]
    rows = sorted(
        remove_duplicate_passages(
            numbered(spark, [*originals, *duplicates, "", ""])
        ).collect()
    )
    assert [row.text for row in rows] == [
        *originals,
        *[""] * len(short_texts),
        "Same\n",
        "Alike\n",
        "",
        "",
    ]
    assert [row.has_repeat for row in rows] == [True] * len(originals + duplicates) + [
        False
    ] * 2


def make_single_bucket(spark, shingle_sets):
    """Build the bucket and shingle DataFrames for one LSH bucket, with its first member as pivot."""
    members = [(1, unit, 0) for unit in range(len(shingle_sets))]
    buckets_df = create_literal_df(
        spark, members, StructType(required_fields(band=LONG, unit=LONG, pivot=LONG))
    )
    schema = StructType(required_fields(unit=LONG, shingles=ArrayType(LONG)))
    return buckets_df, create_literal_df(
        spark, enumerate(map(list, shingle_sets)), schema
    )


def test_oversized_bucket_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_PARAGRAPHS", 4)
    rng = random.Random(0)
    shingle_sets = [
        set(range(start, start + 27)) for start in [60, *rng.sample(range(150), 70)]
    ]
    # Short fragments of the pivot can match each other without sharing any non-pivot shingle.
    for unique_shingle in range(1000, 1040):
        start = rng.randrange(60, 72)
        shingle_sets.append({unique_shingle, *range(start, start + rng.randint(6, 15))})
    edges_df = matching.link_similar_paragraphs(
        *make_single_bucket(spark, shingle_sets), 0.8
    )
    edges = set(map(frozenset, edges_df.collect()))
    units = range(len(shingle_sets))
    roots = brute_force_components(units, lambda a, b: frozenset((a, b)) in edges)
    assert roots == brute_force_components(
        units, lambda a, b: is_similar(shingle_sets[a], shingle_sets[b])
    )


def test_copies_with_distinct_edits_share_no_comparison_group(spark):
    original = set(range(36))
    subsets = (original - set(range(i % 31, i % 31 + 5)) for i in range(600))
    shingle_sets = [
        subset | set(range(100 + 5 * i, 105 + 5 * i))
        for i, subset in enumerate(subsets)
    ]
    compared_df = matching._compare_to_pivots(
        *make_single_bucket(spark, [original, *shingle_sets]), 0.8
    )
    groups = [
        row.group for row in matching._find_unresolved_groups(compared_df).collect()
    ]
    assert len(groups) == len(set(groups)) == 5 * 600


def test_detects_duplicate_passage_at_any_offset(spark):
    texts = []
    for doc_id in range(60):
        words = generate_words(50, f"passage {doc_id // 2}")
        separator = "\n" if doc_id % 2 else " "
        passage = separator.join(" ".join(words[i : i + 7]) for i in range(0, 50, 7))
        texts.append(
            f"  {generate_prose(doc_id * 3, doc_id)} {passage} {generate_prose(90 - doc_id, -doc_id - 1.5)}"
        )
    clean = [f"Home | About\n{generate_prose(200, f'clean {i}')}" for i in range(20)]
    rows = sorted(remove_duplicate_passages(numbered(spark, texts + clean)).collect())

    assert [row.has_repeat for row in rows] == [True] * 60 + [False] * 20
    assert [row.text for row in rows[:60:2] + rows[60:]] == texts[::2] + clean
    for row in rows[1:60:2]:
        text, ((start, end),) = texts[row.doc_id], row.removed_spans
        assert (row.text, row.removed_chars) == (text[:start] + text[end:], end - start)
        removed_words = text[start:end].split()
        assert (
            len(removed_words) > 25 and " ".join(removed_words) in texts[row.doc_id - 1]
        )


def test_preserves_edge_case_rows_and_empties_later_duplicates(spark):
    duplicates = [
        (2**62 + 1, EDGE_CASE_ROWS[9][1].replace("an", "AN"), "c"),
        (None, EDGE_CASE_ROWS[4][1], "c"),
    ]
    repetitive_row = (50, "la " * 5000, "d")
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *duplicates, repetitive_row]),
        "doc cuts new has_repeat",
    )
    rows = remove_duplicate_passages(docs).collect()
    assert sorted_rows(row[:3] for row in rows if row.source != "d") == sorted_rows(
        [*EDGE_CASE_ROWS, (2**62 + 1, "", "c"), (None, "", "c")]
    )
    assert [0 < len(row.text.split()) < 50 for row in rows if row.source == "d"] == [
        True
    ]
    assert {(row.doc, row.cuts, row.new) for row in rows} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_documents_df(spark, [])).collect() == []
