"""Tests for temperature mixing: solving for the exponent and sampling by source weight."""

import math
from collections import Counter
from statistics import pstdev

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    get_physical_plan,
    generate_prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from wearmart.llm.mixing import (
    MixTarget,
    TemperatureWeights,
    mix_sources,
    solve_exponent,
)
from wearmart.llm.queries import source_mixture

SIZES = {9000: 1, 900: 1, 100: 1}
COUNTS = {"large": 900, "medium": 90, None: 10}


@pytest.fixture
def docs(spark):
    sources = [source for source, count in COUNTS.items() for _ in range(count)]
    return make_documents_df(
        spark, [(i, generate_prose(10, i), source) for i, source in enumerate(sources)]
    )


def test_exponent_achieves_target_entropy():
    exponent = solve_exponent(
        SIZES, 10_000, MixTarget(entropy_bits=1.2, max_epochs=100)
    )
    raw_weights = [size**exponent for size in SIZES]
    weights = [value / sum(raw_weights) for value in raw_weights]
    assert -sum(weight * math.log2(weight) for weight in weights) == pytest.approx(1.2)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = solve_exponent(SIZES, 10_000, MixTarget(evenness=1, max_epochs=3))
    assert TemperatureWeights(SIZES, exponent).most_epochs(10_000) == pytest.approx(3)


@pytest.mark.parametrize(("bits", "exponent"), [(0.1, 1), (5, 0)])
def test_clamps_exponent_for_out_of_range_target(bits, exponent):
    target = MixTarget(entropy_bits=bits, max_epochs=100)
    assert solve_exponent(SIZES, 10_000, target) == pytest.approx(exponent, abs=1e-9)


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="epochs"):
        solve_exponent(SIZES, 50_000, MixTarget(max_epochs=4))


def test_sampling_meets_source_budgets_and_completes_epochs_in_order(docs):
    mixed_df = mix_sources(docs, MixTarget(budget_tokens=8000))
    rows = mixed_df.collect()
    assert "Python" not in get_physical_plan(mixed_df)
    total = sum((10 * count) ** rows[0].exponent for count in COUNTS.values())
    for source, count in COUNTS.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].weight == pytest.approx(
            (10 * count) ** source_rows[0].exponent / total
        )
        assert (
            abs(sum(row.n_tokens for row in source_rows) - 8000 * source_rows[0].weight)
            <= 5.5
        )
        epoch_counts = Counter(row.epoch for row in source_rows)
        assert all(epoch_counts[epoch] == count for epoch in range(max(epoch_counts)))
        assert (
            len({(row.doc_id, row.epoch) for row in source_rows})
            == len(source_rows)
            <= 4 * count
        )
    first_half = Counter(row.source for row in rows if row.progress < 0.5)
    overall_share = Counter(row.source for row in rows)["large"] / len(rows)
    assert first_half["large"] / first_half.total() == pytest.approx(
        overall_share, abs=0.06
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs, split_hot_keys):
    def collect_sample(df, seed):
        return sorted_rows(
            mix_sources(df, seed=seed).select("doc_id", "epoch", "block").collect()
        )

    assert (
        collect_sample(docs, 1)
        == collect_sample(docs.repartition(3), 1)
        != collect_sample(docs, 2)
    )


def test_proportional_mix_samples_each_edge_case_row_once(spark):
    rows = [*EDGE_CASE_ROWS, (20, "", "without words")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "tokens draw place weight"
    )
    mixed_rows = mix_sources(docs, MixTarget(evenness=0)).collect()
    assert sorted_rows(row[:3] for row in mixed_rows) == sorted_rows(EDGE_CASE_ROWS)
    assert {(row.tokens, row.draw, row.epoch) for row in mixed_rows} == {
        ("mine", "mine", 0)
    }


def test_input_without_tokens_returns_no_rows(docs):
    assert mix_sources(docs.limit(0)).collect() == []
    assert mix_sources(docs, tokens=lit(None)).collect() == []


def test_mixing_sample_data_preserves_size_and_rebalances_sources(spark, sample_dir):
    tokens_before, tokens_after = Counter(), Counter()
    for row in read_parquet_rows(sample_dir):
        tokens_before[row["source"]] += len(row["text"].split())
    for row in source_mixture(spark, sample_dir).collect():
        tokens_after[row.source] += row.n_tokens
    assert tokens_after.total() == pytest.approx(tokens_before.total(), rel=0.02)
    assert pstdev(tokens_after.values()) < 0.6 * pstdev(tokens_before.values())
