"""Test SimHash fingerprints and connected components against brute-force references."""

import random
import re

import pytest
import xxhash
from pyspark.sql.types import StructType

from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    brute_force_components,
    get_physical_plan,
    generate_prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import write_table
from wearmart.llm.queries import near_duplicate_groups
from wearmart.llm.simhash import (
    SimHashSettings,
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
)
from wearmart.operators.frames import create_literal_df
from wearmart.schemas import LONG, required_fields


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def test_sample_groups_match_brute_force(spark, sample_dir, tmp_path):
    rows = [(row["doc_id"], row["text"], None) for row in read_parquet_rows(sample_dir)]
    rows += [(-1 - doc_id, f"{text} more", None) for doc_id, text, _ in rows[:60]]
    write_table(tmp_path / "documents.parquet", rows, DOCUMENTS)
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text, _ in rows}
    components = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert (
        len(set(components.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    assert sorted(near_duplicate_groups(spark, str(tmp_path)).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]


@pytest.mark.parametrize(
    ("distance", "limit"), [(0, 8), (1, 256), (2, 256), (2, 8), (3, 30)]
)
def test_dense_fingerprint_clusters_match_brute_force_components(
    spark, distance, limit
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(20)] + [2**63 + 5] * 20
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), 1 + i % 4)) for i in range(700)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    fingerprints_df = create_literal_df(
        spark, signed_rows, StructType(required_fields(fingerprint=LONG))
    )
    edges_df = link_similar_fingerprints(
        fingerprints_df, SimHashSettings(max_distance=distance, bucket_limit=limit)
    )
    edges = {frozenset(value % 2**64 for value in edge) for edge in edges_df.collect()}
    components = brute_force_components(
        fingerprints, lambda a, b: frozenset((a, b)) in edges
    )
    assert components == brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )


def test_edge_case_rows_are_grouped_by_text_only(spark):
    def get_expected_component(doc_id, text):
        return doc_id if (text or "").strip() else 1

    assert sorted_rows(
        find_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    ) == sorted_rows(
        (
            doc_id,
            f"{reference_simhash(text):016x}",
            get_expected_component(doc_id, text),
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_per_group(spark, split_hot_keys):
    duplicates = [
        (doc_id, generate_prose(40, "no id").replace("an", "AN"), "c")
        for doc_id in range(100, 400)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + duplicates),
        "doc first copy content fingerprint",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?doc#",
                get_physical_plan(deduplicated_df),
            )
        )
        == 2
    )
    assert sorted_rows(row[:3] for row in deduplicated_df.collect()) == sorted_rows(
        [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[5:10], duplicates[0]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
