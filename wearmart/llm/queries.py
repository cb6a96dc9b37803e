"""Predefined queries that run each corpus operator over a full table in a data directory."""

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wearmart.llm import bpe, pii, warc
from wearmart.llm.batches import map_rows
from wearmart.llm.corpus import read_table, utf8_bytes
from wearmart.llm.mixing import mix_sources
from wearmart.llm.quality import assess_quality
from wearmart.llm.repeats import remove_duplicate_passages
from wearmart.llm.sharding import assign_shards
from wearmart.llm.simhash import find_near_duplicates
from wearmart.llm.toxicity import fit_toxicity, score_toxicity
from wearmart.scratch import scratch_path

SHARDS = 16
FOLDS = 5


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus at the same size with more balanced sources, one row per draw."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents"))
    sample_columns = ["n_tokens", "weight", "exponent", "epoch", "block", "progress"]
    return mixed.select("doc_id", "source", *sample_columns)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    summary = bpe.summarize_round_trip(
        "text", bpe.Vocabulary.load(), _compute_digests, schema
    ).alias("trip")
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", summary)
        .select("doc_id", "trip.*")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and list the result."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, sf_dir, "pages"), archive_dir)
    return warc.list_pages(spark, archive_dir)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS greatest
    FROM pages
), marked AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM greatest AS revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(revisit, 'revisit', 'response') AS record_type, if(revisit, greatest, NULL) AS refers_to
FROM marked
"""


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    detections = pii.find_personal_data(read_table(spark, sf_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span.base)

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without paragraphs and passages seen earlier in the corpus."""
    deduplicated = remove_duplicate_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "has_repeat", "removed_chars", "removed_spans", "text"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return assess_quality(docs).drop("text")


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 16 shards balanced by row count."""
    manifest = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    # Equal row counts rule out the consistent hashing guarantee that adding a shard only moves rows
    # into the new shard.
    return assign_shards(manifest, SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout's labels."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _compute_digests(ids: np.ndarray, decoded: str) -> tuple:
    payloads = (ids.astype("<u4").tobytes(), decoded.encode())
    return len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads)
