"""Tests for LZ78 phrase fingerprints and fingerprint similarity."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    numbered,
    generate_prose,
    with_conflicting_columns,
)
from wearmart.llm.fingerprints import (
    compare_with_edited_and_previous,
    fingerprint,
    fingerprint_similarity,
    lz78_phrases,
    with_fingerprints,
)


def jaccard(left, right):
    return len(lz78_phrases(left) & lz78_phrases(right)) / len(
        lz78_phrases(left) | lz78_phrases(right)
    )


def test_lz78_emits_shortest_unseen_phrases():
    assert lz78_phrases("abababaä") == {"a", "b", "ab", "aba", "ä"}
    assert lz78_phrases("aa") == {"a"}


@pytest.mark.parametrize(("length", "error"), [(20, 1e-12), (3000, 0.1)])
def test_similarity_is_exact_for_short_texts_and_approximate_for_long(
    spark, length, error
):
    text = generate_prose(length, 1)
    candidates = [
        text,
        text[: len(text) // 2] + generate_prose(length // 2, 2),
        generate_prose(length, 3),
        "0123",
    ]
    similarity = fingerprint_similarity(fingerprint("text"), fingerprint(lit(text)))
    scores = [
        row[0] for row in numbered(spark, candidates).select(similarity).collect()
    ]
    assert scores == pytest.approx(
        [jaccard(text, other) for other in candidates], abs=error
    )
    assert scores == sorted(scores, reverse=True) and (scores[0], scores[-1]) == (1, 0)


def test_compares_text_with_edited_version_and_previous_row(spark):
    docs = numbered(spark, ["abc", "abd", None, ""]).coalesce(1)
    rows = compare_with_edited_and_previous(
        docs, F.left("text", lit(1)), "doc_id"
    ).collect()
    assert [row.near_previous for row in rows] == [None, 0.5, 0, 1]
    assert [row.near_edited for row in rows] == pytest.approx([1 / 3, 1 / 3, 1, 1])


def test_fingerprints_all_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "fingerprint"
    )
    rows = with_fingerprints(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and rows[0].row == "mine"
    assert [row.fingerprint for row in rows if not row.text] == ["", "", ""]
    assert (
        rows[4].fingerprint == rows[5].fingerprint
        and len(rows[9].fingerprint) == 8 * 256
    )
    assert with_fingerprints(docs.limit(0)).collect() == []
