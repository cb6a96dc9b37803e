"""Tests for the corpus pipeline and for queries not covered by the operator tests."""

import hashlib
import os
import struct
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    generate_prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import write_table
from wearmart.llm import queries
from wearmart.llm.bpe.vocabulary import DEFAULT_FILE


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    large_source = [
        (doc_id, generate_prose(100, doc_id), "large") for doc_id in range(40)
    ]
    # The email address is fictitious.
    pii_text = f"{generate_prose(99, 'personal')} jo@example.com"
    small_source = [
        (50, pii_text),
        (51, pii_text),
        (52, large_source[0][1]),
        (53, "spam " * 100),
        (54, None),
    ]
    write_table(
        tmp_path / "documents.parquet",
        large_source + [(*row, None) for row in small_source],
        DOCUMENTS,
    )

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    counts_by_id = Counter(row.doc_id for row in rows)
    assert (
        counts_by_id[50] == 4 and counts_by_id.total() == 41 and max(counts_by_id) == 50
    )
    texts = {row[0]: row[1] for row in large_source} | {
        50: pii_text.replace("jo@example.com", "[EMAIL]")
    }
    assert all(library.decode(row.token_ids) == texts[row.doc_id] for row in rows)


def test_encode_tokens_round_trips_text(spark, library):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS), "trip")
    rows = corpus_pipeline.encode_tokens(spark, docs, "").collect()
    for row, (doc_id, text, _) in zip(rows, EDGE_CASE_ROWS, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row.doc_id, row.token_ids, row.n_tokens) == (doc_id, ids, len(ids))
        assert (
            row.decoded_sha256
            == hashlib.sha256(library.decode(ids, False).encode()).hexdigest()
        )
        assert row.trip == "mine" and "text" not in row


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", [], DOCUMENTS)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_values_of_edge_case_rows(spark, name, stage):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "kept doc spans weight epoch n_tokens"
    )
    result_df = stage(spark, docs.repartition(1), "")
    assert result_df.dtypes == docs.dtypes
    assert set() < set(result_df.collect()) <= set(docs.collect())


def test_sample_data_encoding_matches_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for row in read_parquet_rows(sample_dir):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted_rows(
        queries.token_round_trip(spark, sample_dir).collect()
    ) == sorted_rows(expected)


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        expected = conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert sorted_rows(
        queries.archived_pages(spark, sample_dir).collect()
    ) == sorted_rows(expected)
