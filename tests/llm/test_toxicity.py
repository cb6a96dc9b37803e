"""Tests for the toxicity classifier. All insults in the test data are fictional."""

import zlib

import numpy as np
from pyspark.sql.types import StructType

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    numbered,
    generate_prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from wearmart.llm.queries import toxicity_scores
from wearmart.llm.toxicity import FtrlSettings, fit_toxicity, score_toxicity
from wearmart.operators.frames import create_literal_df
from wearmart.schemas import INT, LONG, nullable_fields

LABELS = StructType(nullable_fields(doc_id=LONG, toxic=INT))
SMALL_SETTINGS = FtrlSettings(hash_bits=20, shards=2, passes=3, max_examples=300)


def insult_or_not(number):
    """Generate text with two trigger words, close together only in toxic (odd-numbered) examples."""
    filler = generate_prose(2 if number % 2 else 9, number + 0.5)
    return f"{generate_prose(15, number)} You {filler} GLORP! {generate_prose(15, -number - 1.25)}"


def test_learns_skip_gram_with_sparse_weights_regardless_of_partitioning(spark):
    docs_df = numbered(spark, map(insult_or_not, range(600)))
    labels_df = create_literal_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(500)], LABELS
    )
    model = fit_toxicity(docs_df, labels_df, SMALL_SETTINGS)
    held_out_rows = score_toxicity(
        docs_df.filter("doc_id >= 500").coalesce(1), model
    ).collect()
    assert [row.predicted for row in held_out_rows] == [
        row.doc_id % 2 for row in held_out_rows
    ]
    assert len(model.weights) < 100
    retrained_model = fit_toxicity(
        docs_df.repartition(3), labels_df.repartition(2), SMALL_SETTINGS
    )
    assert np.array_equal(model.weights, retrained_model.weights)


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "label draw toxic score"
    ).coalesce(1)
    labels = [(1, 0), (2, None), (None, 1), (5, 1), (5, 0), (6, 0), (2**62, 0), (99, 1)]
    model = fit_toxicity(
        docs_df, create_literal_df(spark, labels, LABELS), SMALL_SETTINGS
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] == scores[2] and scores[4] == scores[5]


def test_empty_training_set_gives_probability_of_one_half(spark):
    model = fit_toxicity(
        make_documents_df(spark, []),
        create_literal_df(spark, [], LABELS),
        SMALL_SETTINGS,
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    assert model.probability(b"any text") == 0.5


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    scored_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0)
        for i, row in scored_by_id.items()
    )
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(sample_dir, "labels")
    }
    held_out = [
        (scored_by_id[i].predicted, label)
        for i, label in labels.items()
        if scored_by_id[i].held_out
    ]
    predicted, actual = np.array(held_out).T
    assert (predicted == actual).mean() > max(0.9, 1 - actual.mean())
    assert predicted[actual == 0].mean() < 0.02
