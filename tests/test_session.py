"""Tests for session cloning, partition count estimation and parallel step execution."""

import pytest

from wearmart.session import (
    SHUFFLE_PARTITIONS,
    run_in_parallel,
    clone_session,
    estimate_partition_count,
)


def test_clone_session_does_not_modify_original_config(spark):
    cloned_session = clone_session(spark, {SHUFFLE_PARTITIONS: "3"})
    assert (
        cloned_session.conf.get(SHUFFLE_PARTITIONS),
        spark.conf.get(SHUFFLE_PARTITIONS),
    ) == ("3", "8")


def test_partition_count_scales_from_default_parallelism_to_shuffle_partitions(spark):
    cloned_session = clone_session(spark, {SHUFFLE_PARTITIONS: "20000"})
    partition_counts = [
        estimate_partition_count(cloned_session, size)
        for size in (0, 16 << 30, 100 << 40)
    ]
    assert partition_counts == [spark.sparkContext.defaultParallelism, 1024, 20000]


def test_run_in_parallel_raises_only_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
