"""Tests for the quality rules: count-based metrics and compression-ratio bands."""

import base64
import random
import re
import textwrap
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    numbered,
    get_physical_plan,
    generate_prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from wearmart.llm.quality import QualityRules, assess_quality, filter_by_quality
from wearmart.llm.queries import quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD.findall(text := text or "")
    lines = list(filter(WORD.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


def random_encoded_text(size):
    """Return random bytes as line-wrapped Base85 text, resembling an encoded attachment."""
    return "\n".join(
        textwrap.wrap(base64.b85encode(random.Random(0).randbytes(size)).decode(), 60)
    )


def make_table_text(row_count):
    return "\n".join(f"row-of-the-same-table-with-number-{i}" for i in range(row_count))


def test_reports_rejection_reason_for_each_failed_rule(spark):
    phrase = "one two three four five"
    cases = {
        generate_prose(9, 1): "too_short",
        generate_prose(10, 1): None,
        generate_prose(5000, 1): None,
        f"{phrase} {generate_prose(40, 1)} {phrase}": None,
        f"{phrase} {generate_prose(39, 1)} {phrase}": "repeated_words",
        make_table_text(100): "repetitive",
        random_encoded_text(3000): "incompressible",
        f"{random_encoded_text(3000)} {make_table_text(100)}": "odd_chunks",
    }
    rows = assess_quality(numbered(spark, cases)).collect()
    assert [(row.reason, row.kept) for row in rows] == [
        (r, r is None) for r in cases.values()
    ]
    assert [row.doc_id for row in rows if row.base_failed] == [0, 4]


def test_calibration_detects_padded_text_and_is_robust_to_duplicates(spark):
    clean = [generate_prose(60 + 2 * i, i) for i in range(600)]
    padded = "*** ".join(generate_prose(300, "padded").split())
    docs = numbered(
        spark,
        [
            padded,
            *clean,
            *[f"{generate_prose(250, 1)} {random_encoded_text(200)}"] * 600,
        ],
    ).coalesce(1)
    assert assess_quality(docs, QualityRules()).first().kept
    assert [
        row.doc_id for row in assess_quality(docs).filter("NOT kept").collect()
    ] == [0]


@pytest.mark.parametrize(("step", "copies"), [(1, 0), (40, 0), (40, 600)])
def test_detects_padded_text_at_rare_lengths_and_in_small_corpora(spark, step, copies):
    # Synthetic low-quality text: generated prose with symbols between the words.
    padded = [
        "*** ".join(generate_prose(count, "padded").split()) for count in (300, 20_000)
    ]
    clean = [generate_prose(60 + 2 * i, i) for i in range(0, 600, step)]
    clean += [
        generate_prose(8000, "long"),
        generate_prose(60_000, "longer"),
        *[generate_prose(1500, "copy")] * copies,
    ]
    docs = numbered(spark, padded + clean).coalesce(1)
    assert assess_quality(docs, QualityRules()).filter("NOT kept").isEmpty()
    rejected_df = assess_quality(docs).filter("NOT kept").select("doc_id", "reason")
    assert rejected_df.collect() == [(0, "repetitive"), (1, "repetitive")]


def test_edge_case_metrics_match_reference_counts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "a <b>\n\n \n \na <b>\na <b>\r\n" + "x\x0b" * 6 + "\x1c", "a"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "measures kept")
    assessed_df = assess_quality(docs)
    counts_df = assessed_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert counts_df.collect() == [reference_counts(text) for _, text, _ in rows]
    assert "Exchange" not in get_physical_plan(assessed_df)

    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns and filtered_df.first().kept == "mine"
    assert sorted_rows(row[:3] for row in filtered_df.collect()) == sorted_rows(
        [*EDGE_CASE_ROWS[3:8], EDGE_CASE_ROWS[9]]
    )
    assert filter_by_quality(docs.limit(0)).collect() == []


def test_compression_bands_reject_only_low_quality_sample_documents(spark, sample_dir):
    results = {row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()}
    for row in read_parquet_rows(sample_dir):
        assert results[row["doc_id"]][1:6] == reference_counts(row["text"])
    band_rejected_ids = {
        row.doc_id for row in results.values() if not (row.kept or row.base_failed)
    }
    labels = read_parquet_rows(sample_dir, "labels")
    assert {row["quality"] for row in labels if row["doc_id"] in band_rejected_ids} == {
        0
    }
