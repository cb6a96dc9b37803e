"""Tests that skew handling for hot keys produces the same results as the standard operations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id
from pyspark.sql.types import StructType

from tests.support import values
from wearmart.operators.frames import create_literal_df
from wearmart.operators.sequences import (
    SkewAwareWindow,
    rank_within_key,
    exact_quantile,
)
from wearmart.operators.skew import hot_key_filter, lookup_join, with_group_totals
from wearmart.schemas import INT, TEXT, nullable_fields

SCHEMA = StructType(nullable_fields(key=TEXT, step=INT, value=INT))

_rng = random.Random(1)
# Two hot keys, one of them null. Values are sparse enough that some slices contain only nulls.
ROWS = [
    (
        _rng.choice(["hot", "hot", None, f"k{step % 40}"]),
        step,
        step if step % 170 == 5 else None,
    )
    for step in range(1200)
]


@pytest.fixture
def rows(spark, split_hot_keys):
    return create_literal_df(spark, ROWS, SCHEMA)


def test_hot_key_filter_selects_only_keys_above_skew_threshold(rows):
    assert values(
        rows.filter(hot_key_filter(rows, ["key"])).select("key").distinct(), "key"
    ) == [
        None,
        "hot",
    ]
    assert hot_key_filter(rows, ["step"]) is None


def test_hot_keys_require_minimum_row_count_by_default(spark):
    def make_skewed_df(row_count):
        return spark.range(row_count).select(
            expr("if(id % 3 = 0, -1, id)").alias("key")
        )

    assert hot_key_filter(make_skewed_df(3_000), ["key"]) is None
    large_df = make_skewed_df(600_000)
    assert large_df.filter(hot_key_filter(large_df, ["key"])).count() == 200_000


def test_hot_keys_are_distributed_across_slices_and_partitions(rows):
    sliced_df = SkewAwareWindow.of(rows, ["key"], ["step"]).numbered("position").sliced
    for group_col in ("_slice", spark_partition_id()):
        assert (
            max(values(sliced_df.groupBy(group_col).count(), "count")) < len(ROWS) / 8
        )


def test_skew_aware_window_propagates_values_across_slices(rows):
    expected = []
    for key in {row[0] for row in ROWS}:
        _, steps, group_values = zip(
            *(row for row in ROWS if row[0] == key), strict=True
        )
        previous_non_null = accumulate(
            (None, *group_values[:-1]), lambda acc, x: acc if x is None else x
        )
        for position, row in enumerate(
            zip(steps, accumulate(steps), previous_non_null, strict=True), 1
        ):
            expected.append((*row, position, len(steps)))

    window = (
        SkewAwareWindow.of(rows, ["key"], ["step"])
        .running_sum(total=col("step"))
        .last_before(known=col("value"))
        .numbered("position")
        .totals(size=count("*"))
    )
    assert values(window.rows, "step", "total", "known", "position", "size") == sorted(
        expected
    )


def test_row_numbers_are_global_without_partition_key(rows):
    numbered_df = SkewAwareWindow.of(rows, [], [desc("step")]).numbered("position").rows
    assert values(numbered_df, "position", "step") == [
        (i + 1, 1199 - i) for i in range(1200)
    ]


def test_quantiles_are_exact_for_every_group_size(spark):
    groups_df = create_literal_df(
        spark, [(str(n), i, i) for n in range(1, 30) for i in range(1, n + 1)], SCHEMA
    )
    quantiles_df = (
        rank_within_key(groups_df, ["key"], ["step"])
        .rows.groupBy("size")
        .agg(exact_quantile("value", 9, 10))
    )
    assert dict(quantiles_df.collect()) == {n: -(-9 * n // 10) for n in range(1, 30)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, rows, how):
    lookup_df = create_literal_df(
        spark, [("hot", 1), ("k1", 2)], StructType(nullable_fields(key=TEXT, found=INT))
    )
    expected_df = rows.join(lookup_df, ["key"], how)
    assert values(
        lookup_join(rows, lookup_df, ["key"], how), *expected_df.columns
    ) == values(expected_df, *expected_df.columns)


def test_lookup_join_rejects_mismatched_join_key_types(spark, rows):
    with pytest.raises(TypeError):
        lookup_join(rows, spark.range(3).toDF("step"), ["step"])


def test_group_totals_treat_null_keys_as_equal(rows):
    first_step_by_key = {key: step for key, step, _ in reversed(ROWS)}
    totals_df = with_group_totals(rows, ["key"], first=F.min("step"))
    assert values(totals_df, "step", "first") == [
        (step, first_step_by_key[key]) for key, step, _ in ROWS
    ]
