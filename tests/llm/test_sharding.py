"""Tests for the Feistel permutation and the resulting shard assignment."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    numbered,
    get_physical_plan,
    read_parquet_rows,
    with_conflicting_columns,
)
from wearmart.llm.queries import shuffled_shards
from wearmart.llm.sharding import assign_shards, shuffled_position, write_shards


def get_shuffled_positions(spark, size, seed=0):
    shuffled_df = spark.range(size).select(shuffled_position(col("id"), size, seed))
    return [row[0] for row in shuffled_df.collect()]


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("size", [1, 2, 3, 7, 16, 17, 1001, 10_001])
def test_shuffled_positions_form_a_permutation(spark, size):
    assert sorted(get_shuffled_positions(spark, size)) == list(range(size))


def test_shuffled_order_is_uncorrelated_with_input_and_across_seeds(spark):
    orders = [
        range(5000),
        get_shuffled_positions(spark, 5000, 1),
        get_shuffled_positions(spark, 5000, 2),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.06


def test_large_row_count_does_not_overflow(spark):
    size = 10**17 + 3
    (position,) = spark.range(1).select(shuffled_position(lit(size - 1), size)).first()
    assert 0 <= position < size


def test_shard_and_slot_are_derived_from_doc_id_rank(spark, many_ranges):
    docs = make_documents_df(
        spark, [(i**3 - 50, "text") for i in range(203)]
    ).repartition(5)
    sharded_df = assign_shards(docs, 16, seed=4)
    assert "Python" not in get_physical_plan(sharded_df)
    positions = [row.slot * 16 + row.shard for row in sorted(sharded_df.collect())]
    assert positions == get_shuffled_positions(spark, 203, 4)


def test_assigns_unique_slots_to_edge_case_and_duplicate_rows(spark, many_ranges):
    rows = EDGE_CASE_ROWS + [EDGE_CASE_ROWS[4]] * 40
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "key number position Shard"
    )
    sharded_rows = assign_shards(
        docs.withColumn("tags", create_map(lit(1), "source")), 4
    ).collect()
    assert sorted_rows(row[:3] for row in sharded_rows) == sorted_rows(rows)
    assert sorted(row.slot * 4 + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )
    assert Counter(row.position for row in sharded_rows) == {"mine": len(rows)}
    assert assign_shards(docs.limit(0), 4).collect() == []


def test_writes_each_shard_in_slot_order(spark, tmp_path, many_ranges):
    write_shards(
        assign_shards(numbered(spark, ["text"] * 60), 2), str(tmp_path / "out")
    )
    for shard in range(2):
        files = sorted((tmp_path / f"out/shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(30))


def test_manifest_lists_every_document_in_balanced_shards(spark, sample_dir):
    rows = shuffled_shards(spark, sample_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_parquet_rows(sample_dir)
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assignments = sorted((row.slot, row.shard) for row in rows)
    assert assignments == [divmod(position, 16) for position in range(len(texts))]
