"""Temperature-based source mixing using only built-in Spark functions.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 keeps the
natural distribution and 0 makes it uniform; bisection finds the exponent that meets the target.
Each source then fills its token quota epoch by epoch. Its documents are hashed into blocks, each
epoch reads the blocks in a new permutation, and the last epoch stops when the quota is reached.

Only token counts are shuffled. Document text is not, provided the sampling plan (one row per
source) is small enough for Spark to broadcast.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from wearmart.llm.corpus import WORD_PATTERN, pack_rows, unpack_rows
from wearmart.llm.expressions import integer_divide
from wearmart.llm.permutation import permute
from wearmart.operators.skew import lookup_join
from wearmart.scratch import materialize

# Blocks per source. Caps the rows in each source's window partition, regardless of document count.
NUM_BLOCKS = 128 * 128

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Entropy target, epoch limit and token budget for the mixture.

    ``entropy_bits`` is the minimum entropy of the weights. If unset, ``evenness`` interpolates the
    target between the natural entropy and that of uniform weights. No source is read more than
    ``max_epochs`` times, and this limit takes precedence over the entropy target. The budget
    defaults to the input's total token count.
    """

    evenness: float = 0.75
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None


@dataclass(frozen=True)
class TemperatureWeights:
    """Source weights for an exponent. ``sizes`` maps each token total to its number of sources."""

    sizes: Mapping[int, int]
    exponent: float

    def normaliser(self) -> float:
        """Return the normalising constant: the sum of ``tokens ** exponent`` over all sources."""
        return math.fsum(
            count * size**self.exponent for size, count in self.sizes.items()
        )

    def entropy(self) -> float:
        """Return the entropy of the weights, in bits."""
        total = self.normaliser()
        weights = (
            (size**self.exponent / total, count) for size, count in self.sizes.items()
        )
        return -math.fsum(
            count * weight * math.log2(weight) for weight, count in weights
        )

    def most_epochs(self, budget: int) -> float:
        """Return the epoch count of the smallest source, which is repeated the most."""
        return budget * min(self.sizes) ** (self.exponent - 1) / self.normaliser()


def solve_exponent(
    size_counts: Mapping[int, int], budget: int, target: MixTarget
) -> float:
    """Find the largest exponent meeting the entropy target, increased as the epoch limit requires."""
    if not size_counts:
        return 1.0
    natural = TemperatureWeights(size_counts, 1.0)
    uniform = TemperatureWeights(size_counts, 0.0)
    if natural.most_epochs(budget) > target.max_epochs * (1 + 1e-12):
        raise ValueError(
            f"{budget} tokens take over {target.max_epochs} epochs of the whole input"
        )
    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = natural.entropy() + target.evenness * (
            uniform.entropy() - natural.entropy()
        )
    # Entropy and the maximum epoch count both decrease as the exponent increases.
    weights_for = partial(TemperatureWeights, size_counts)
    return max(
        _bisect_threshold(
            lambda exponent: weights_for(exponent).entropy() < target_entropy - 1e-12
        ),
        _bisect_threshold(
            lambda exponent: weights_for(exponent).most_epochs(budget)
            <= target.max_epochs
        ),
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Resample documents to match the weight of each ``source``, returning one row per draw.

    ``tokens`` is a document's token count and defaults to its word count. The output adds it as
    ``n_tokens``, along with the source's ``weight``, the ``exponent``, the zero-based ``epoch``,
    ``block`` (the position of the document's block in that epoch) and ``progress``. Sort by
    ``progress`` to get a stream that maintains the weights throughout. Each source meets its token
    quota to within half a document.

    A null source is treated like any other. Documents with no tokens are sampled only in full
    epochs, and sources with no tokens have weight 0 and are dropped. Rows with the same ID and text
    are sampled together as one document. The result is independent of input partitioning.
    """
    token_count = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    packed_df = pack_rows(
        docs,
        source=struct("source"),
        tokens=greatest(token_count.cast("long"), lit(0)),
        draw=xxhash64(lit(seed), "doc_id", "text"),
    ).withColumn("block", pmod("draw", lit(NUM_BLOCKS)))
    counts_df = materialize(
        packed_df.drop("row").filter(col("tokens") > 0), "token-counts"
    )

    # Safe to collect: T tokens give fewer than sqrt(2T) distinct totals, regardless of source count.
    totals_df = counts_df.groupBy("source").agg(F.sum("tokens").alias("size"))
    size_counts = dict(totals_df.groupBy("size").count().collect())
    budget = target.budget_tokens
    if budget is None:
        budget = sum(size * count for size, count in size_counts.items())
    weights = TemperatureWeights(
        size_counts, solve_exponent(size_counts, budget, target)
    )

    plan_df = materialize(
        _find_cutoffs(counts_df, _find_cutoff_blocks(counts_df, weights, budget, seed)),
        "mix-plan",
    )
    total_blocks = _global_block_position("last_epoch", "last_place") + 1
    return unpack_rows(
        _sample_documents(lookup_join(packed_df, plan_df, ["source"], "inner"), seed),
        n_tokens=col("tokens"),
        weight=col("weight"),
        exponent=lit(weights.exponent),
        epoch=col("epoch"),
        block=col("place"),
        progress=_global_block_position("epoch", "place") / total_blocks,
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Find the point in [0, 1] where a monotonic predicate becomes true, or 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _shuffled_block_position(epoch_col: str, seed: int) -> Column:
    return permute(col("block"), NUM_BLOCKS, xxhash64(lit(seed), "source", epoch_col))


def _global_block_position(epoch_col: str, position_col: str) -> Column:
    return col(epoch_col) * NUM_BLOCKS + col(position_col)


def _find_cutoff_blocks(
    counts_df: DataFrame, weights: TemperatureWeights, budget: int, seed: int
) -> DataFrame:
    """Find the block that exhausts each source's quota, and the tokens left for it (``room``)."""
    source_window = Window.partitionBy("source")
    source_tokens = col("size")
    tokens = col("tokens")
    remaining_quota = col("room")
    quota = F.round(col("weight") * budget).cast("long")
    tokens_before = F.sum(tokens).over(source_window.orderBy("last_place")) - tokens
    return (
        counts_df.groupBy("source", "block")
        .agg(F.sum(tokens).alias("tokens"))
        .withColumn("size", F.sum(tokens).over(source_window))
        .withColumn(
            "weight", F.pow(source_tokens, weights.exponent) / weights.normaliser()
        )
        .withColumn("last_epoch", integer_divide(quota, source_tokens))
        .withColumn("last_place", _shuffled_block_position("last_epoch", seed))
        .withColumn("room", quota % source_tokens - tokens_before)
        .filter((remaining_quota >= 0) & (remaining_quota < tokens))
        .drop("size", "tokens")
    )


def _find_cutoffs(counts_df: DataFrame, cutoff_blocks_df: DataFrame) -> DataFrame:
    """Find each source's quota cutoff: the last epoch, block and document hash (``last_draw``)."""
    plan_cols = ["source", "weight", "last_epoch", "last_place"]
    tokens = col("tokens")
    midpoint = (
        F.sum(tokens).over(Window.partitionBy("source").orderBy("draw")) - tokens / 2
    )
    return (
        counts_df.join(cutoff_blocks_df, ["source", "block"])
        .groupBy(*plan_cols, "room", "draw")
        .agg(F.sum(tokens).alias("tokens"))
        .withColumn("paid", when(midpoint <= col("room"), col("draw")))
        .groupBy(*plan_cols)
        .agg(F.max("paid").alias("last_draw"))
    )


def _sample_documents(docs_with_cutoffs: DataFrame, seed: int) -> DataFrame:
    """Emit each document once per epoch in which it falls within its source's cutoff."""
    position = _global_block_position("epoch", "place")
    cutoff = _global_block_position("last_epoch", "last_place")
    return (
        docs_with_cutoffs.withColumn(
            "epoch", explode(sequence(lit(0).cast("long"), "last_epoch"))
        )
        .withColumn("place", _shuffled_block_position("epoch", seed))
        .filter(
            position < cutoff + when(col("draw") <= col("last_draw"), 1).otherwise(0)
        )
        .filter((col("tokens") > 0) | (col("epoch") < col("last_epoch")))
    )
