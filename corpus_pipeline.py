"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and encode.

Each stage consumes the full output of the previous one. Outputs are materialized under
``spark.checkpoint.dir``, so losing an executor only reruns tasks of the current stage.
"""

import argparse
import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearmart.llm import bpe, mixing, pii, quality, simhash
from wearmart.llm.corpus import pack_rows, read_table, unpack_rows
from wearmart.scratch import materialize, scratch_scope
from wearmart.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ID per cluster."""
    settings = simhash.SimHashSettings(shingle_words=3, max_distance=2)
    return simhash.drop_near_duplicates(docs, settings)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return pii.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources while preserving total size. Upsampling produces duplicate rows.

    Null is treated as its own source, and sources with no words are excluded.
    """
    packed_df = pack_rows(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    return unpack_rows(mixing.mix_sources(packed_df))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text yields no tokens.

    Also adds ``decoded_sha256``, the digest of the text decoded from the token IDs.
    """

    def summarize(ids: np.ndarray, decoded: str) -> tuple:
        return ids, len(ids), hashlib.sha256(decoded.encode()).hexdigest()

    schema = "token_ids array<int>, n_tokens long, decoded_sha256 string"
    summary = bpe.summarize_round_trip(
        "text", bpe.Vocabulary.load(), summarize, schema, bulky=True
    )
    packed_df = pack_rows(docs, trip=summary)
    summary_cols = {
        name: col("trip")[name] for name in packed_df.schema["trip"].dataType.names
    }
    return unpack_rows(packed_df, **summary_cols).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input returns an empty DataFrame."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line, then clean up intermediate outputs."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("out", help="new folder for the tokens")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.out)


if __name__ == "__main__":
    main()
