"""A toxicity classifier: logistic regression over hashed n-grams, trained with FTRL-proximal.

Learning rates are per coordinate, and L1 regularization keeps uninformative weights at exactly zero
(McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Shards are trained in
parallel, and their states are averaged after every pass. Scoring needs no shuffle: the weights, at
most one per hash bucket and typically a few hundred in total, are sent to the executors.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from wearmart.llm.batches import map_rows
from wearmart.llm.corpus import utf8_bytes
from wearmart.llm.hashing import distinct, hash_items, combine_hashes

_WORD_PATTERN = re.compile(r"\w+")
_BIAS = 0
_BUCKET_DTYPE = np.dtype("<u4")
_STATE_SCHEMA = "bucket long, z float, n float"


@dataclass(frozen=True)
class FtrlSettings:
    """Settings for feature hashing, the optimizer and the training sample size.

    Features are binary indicators for unigrams, bigrams and skip-grams that skip up to ``max_skip``
    words. At most ``max_examples`` labeled documents are used, sampled by a hash of their ids.
    The model depends on the number of ``shards``, but not on the cluster.
    """

    hash_bits: int = 24
    max_skip: int = 2
    alpha: float = 3.0
    beta: float = 0.1
    l1: float = 2.0
    l2: float = 0.01
    passes: int = 6
    shards: int = 6
    max_examples: int = 30_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of nonzero weights and their sorted hash buckets. Bucket 0 is the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    settings: FtrlSettings

    def probability(self, text: bytes) -> float:
        """Return the probability that the text is toxic."""
        feature_buckets = _hash_features(text, self.settings)
        active_buckets = distinct(feature_buckets[self._has_weight[feature_buckets]])
        return _sigmoid(
            self.weights[np.searchsorted(self.buckets, active_buckets)].sum()
        )

    @cached_property
    def _has_weight(self) -> np.ndarray:
        mask = np.zeros(1 << self.settings.hash_bits, bool)
        mask[self.buckets] = True
        return mask


class _FtrlState(NamedTuple):
    """Sparse per-bucket state: adjusted gradient sum ``z`` and sum of squared gradients ``n``."""

    bucket: np.ndarray
    z: np.ndarray
    n: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Labels with a null id or value are ignored. Each id yields one example, which uses its maximum
    text and is toxic if any of its labels is. With no training examples, every score is 0.5.
    """
    examples = _build_training_examples(
        docs, _sample_labels(labels, settings.max_examples), settings
    )
    # This is only a cache: partitions lost with an executor are recomputed from lineage.
    examples.persist(StorageLevel.DISK_ONLY)
    state = _FtrlState(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    try:
        for _ in range(settings.passes):
            shard_states = examples.mapInArrow(
                partial(_train_shard, state, settings), _STATE_SCHEMA
            )
            state = _average_states(shard_states.toArrow())
    finally:
        examples.unpersist()
    weights = _compute_weights(state.z, state.n, settings)
    return ToxicityModel(state.bucket[weights != 0], weights[weights != 0], settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1, and a ``predicted`` label that is 1 if ``score >= 0.5``.

    The score depends only on the text. Null or empty text is scored using just the bias.
    """
    scored = docs.withColumn(
        "score", map_rows(model.probability, "double", utf8_bytes("text"))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` ids with the smallest hashes, with one ``label`` per id."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    hashed = doc_labels.withColumn("draw", shiftrightunsigned(xxhash64("doc_id"), 1))
    # Filter out hashes well above the expected sample range to avoid sorting them.
    hash_cutoff = (2 * size + 100) / max(doc_labels.count(), 1) * 2.0**63
    return (
        hashed.filter(col("draw") <= hash_cutoff).orderBy("draw", "doc_id").limit(size)
    )


def _build_training_examples(
    docs: DataFrame, sampled_labels: DataFrame, settings: FtrlSettings
) -> DataFrame:
    """Build (``label``, ``features``) rows in deterministic order, with one shard per partition."""

    def encode_features(text: bytes) -> bytes:
        return distinct(_hash_features(text, settings).astype(_BUCKET_DTYPE)).tobytes()

    return (
        docs.select("doc_id", utf8_bytes("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
        .repartitionById(settings.shards, (col("draw") % settings.shards).cast("int"))
        .sortWithinPartitions("draw", "label")
        .select(
            "label", map_rows(encode_features, "binary", col("text")).alias("features")
        )
    )


def _hash_features(text: bytes, settings: FtrlSettings) -> np.ndarray:
    """Return the buckets of the bias and each unigram, bigram and skip-gram, keeping duplicates."""
    normalized = " ".join(_WORD_PATTERN.findall(text.decode(errors="replace").lower()))
    word_hashes = hash_items(normalized.encode().split())
    offsets = range(1, settings.max_skip + 2)
    pair_hashes = (
        combine_hashes(
            word_hashes[:-offset], word_hashes[offset:] + np.uint64(offset > 1)
        )
        for offset in offsets
    )
    buckets = np.concatenate([word_hashes, *pair_hashes]) >> np.uint64(
        64 - settings.hash_bits
    )
    return np.append(_BIAS, np.maximum(buckets.view(np.int64), _BIAS + 1))


def _train_shard(
    start: _FtrlState, settings: FtrlSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one online FTRL-proximal pass over a shard. An empty shard yields no state."""
    state = np.zeros((1 << settings.hash_bits, 2), np.float32)
    state[start.bucket] = np.column_stack([start.z, start.n])
    num_examples = 0
    for batch in batches:
        num_examples += batch.num_rows
        for label, features in zip(
            batch["label"].to_pylist(), batch["features"], strict=True
        ):
            feature_buckets = np.frombuffer(features.as_buffer(), _BUCKET_DTYPE).astype(
                np.intp
            )
            z, n = state.take(feature_buckets, axis=0).T
            weights = _compute_weights(z, n, settings)
            gradient = _sigmoid(weights.sum()) - label
            sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / settings.alpha
            state[feature_buckets, 0] = z + gradient - sigma * weights
            state[feature_buckets, 1] = n + gradient**2
    if num_examples:
        # Most features occur once and would never get a nonzero weight. Add a feature to the shared
        # state only when |z| exceeds what a single example can contribute.
        eligible_buckets = np.flatnonzero(np.abs(state[:, 0]) > 1)
        shared_buckets = distinct(
            np.concatenate([[_BIAS], start.bucket, eligible_buckets])
        )
        yield pa.record_batch(
            [shared_buckets, state[shared_buckets, 0], state[shared_buckets, 1]],
            list(_FtrlState._fields),
        )


def _average_states(states: pa.Table) -> _FtrlState:
    bucket, z, n = (column.to_numpy() for column in states.columns)
    unique_buckets, inverse = np.unique(bucket, return_inverse=True)
    num_shards = np.count_nonzero(bucket == _BIAS)
    return _FtrlState(
        unique_buckets,
        np.bincount(inverse, z) / num_shards,
        np.bincount(inverse, n) / num_shards,
    )


def _compute_weights(
    z: np.ndarray, n: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    soft_thresholded = z - np.clip(z, -settings.l1, settings.l1)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _sigmoid(log_odds: float) -> float:
    return float(np.exp(-np.logaddexp(0.0, -float(log_odds))))
