"""Tests for model accuracy on held-out or synthetic data and for future data leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    to_datetime,
    make_event,
    make_events_df,
    values,
)
from wearmart.models import error_risk, load_forecast, usage_profiles
from wearmart.models.anomalies import rank_device_days
from wearmart.periods import Period
from wearmart.queries import devices
from wearmart.queries.sql_parts import EVENTS_WITH_COUNTRY
from wearmart.schemas import DEVICE_KEY
from wearmart.sources.files import FileSources

THREE_WEEKS = Period.between("2024-02-12", "2024-03-04")

PROFILE_FEATURES_SQL = """
SELECT user_id, prosthesis_id, avg((event_type = 'movement')::INTEGER) AS movement_share,
    avg((event_type = 'error')::INTEGER) AS error_share,
    avg(signal_level) FILTER (isfinite(signal_level)) AS avg_signal_level,
    avg(noise_level) FILTER (isfinite(noise_level)) AS avg_noise_level
FROM telemetry_events GROUP BY ALL
HAVING count(*) FILTER (isfinite(signal_level)) >= 20
    AND count(*) FILTER (isfinite(noise_level)) >= 20"""

RISK_LABELS_SQL = """
WITH days AS (
    SELECT user_id, prosthesis_id, event_ts::DATE AS event_day,
        bool_or(event_type = 'error') AS failed
    FROM telemetry_events GROUP BY ALL)
SELECT user_id, prosthesis_id, event_day, coalesce(next_day.failed, false) AS error_next_day
FROM days LEFT JOIN (SELECT * REPLACE (event_day - 1 AS event_day) FROM days) next_day
    USING (user_id, prosthesis_id, event_day)
WHERE event_day BETWEEN '2024-03-03' AND '2024-03-09'"""

ACTUAL_LOAD_SQL = f"""
WITH events AS (SELECT *, date_trunc('hour', event_ts) AS period_start FROM {EVENTS_WITH_COUNTRY}),
week AS (
    SELECT country, TIMESTAMP '2024-03-04' + to_hours(unnest(range(168))) AS period_start
    FROM (
        SELECT DISTINCT country FROM events
        WHERE event_ts >= '2024-02-12' AND event_ts < '2024-03-04'))
SELECT country, period_start, count(event_id) AS actual_events
FROM week LEFT JOIN events USING (country, period_start) GROUP BY ALL"""


def test_clusters_are_compact_and_devices_match_nearest_centroid(spark, data_dir):
    clustered_df = devices.device_usage_clusters(spark, data_dir)
    assert_matches_sql(clustered_df.drop("cluster_no"), PROFILE_FEATURES_SQL, data_dir)
    pdf = clustered_df.toPandas()
    points, labels = pdf[usage_profiles.FEATURES].to_numpy(), pdf.cluster_no.to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize(
    "levels", [[5.0], [1.0, 1.0, 9.0], [1.0] * 40 + [2.0, 3.0, 900.0]]
)
def test_stored_model_assigns_few_distinct_points_to_separate_clusters(
    spark, warehouse, levels
):
    rows = [
        make_event("2024-01-01", f"u{i}", signal=level, noise=0.1)
        for i, level in enumerate(levels)
    ]
    events_df = make_events_df(spark, rows * 20)
    assignments = values(
        usage_profiles.cluster_devices(warehouse, events_df), "user_id", "cluster_no"
    )
    assert len({cluster for _, cluster in assignments}) == len(set(levels))
    model_df = warehouse.published(usage_profiles.PROFILE_MODEL_TABLE)
    reassigned_df = usage_profiles.assign_profiles(
        usage_profiles.build_device_features(events_df), model_df
    )
    assert values(reassigned_df, "user_id", "cluster_no") == assignments


def test_every_held_out_row_has_label_and_probability(spark, data_dir):
    scored_df = devices.error_risk_model(spark, data_dir)
    assert_matches_sql(scored_df.drop("risk"), RISK_LABELS_SQL, data_dir)
    assert all(0 <= risk <= 1 for risk in values(scored_df, "risk"))


def test_risk_model_beats_base_rate_without_data_leakage(spark, warehouse, sample_dir):
    sources = FileSources(spark, sample_dir)
    scored_df = error_risk.train_and_validate(
        warehouse, sources.events(), date(2024, 3, 2), date(2024, 3, 9)
    )
    pdf = scored_df.toPandas()
    positive_scores, negative_scores = (
        pdf.risk[pdf.error_next_day == label].to_numpy() for label in (True, False)
    )
    metrics = warehouse.published(error_risk.RISK_QUALITY_TABLE).first()
    assert metrics.auc == pytest.approx(
        (positive_scores[:, None] > negative_scores).mean(), abs=0.01
    )
    assert metrics.auc >= 0.6 and metrics.squared_error < metrics.baseline_squared_error

    daily_df = error_risk.score_day(warehouse, sources, date(2024, 3, 5))
    validation_scores = values(
        scored_df.where("event_day = '2024-03-05'"), *DEVICE_KEY, "risk"
    )
    assert values(daily_df, *DEVICE_KEY, "risk") == [
        pytest.approx(row) for row in validation_scores
    ]

    past_events_df = sources.events(Period(end=to_datetime("2024-03-04")))
    as_of_df = error_risk.train_and_validate(
        warehouse, past_events_df, date(2024, 3, 2), date(2024, 3, 3)
    )
    full_data_scores = values(
        scored_df.where("event_day = '2024-03-03'"), *DEVICE_KEY, "risk"
    )
    assert values(as_of_df, *DEVICE_KEY, "risk") == [
        pytest.approx(row) for row in full_data_scores
    ]


def test_every_country_and_hour_has_actual_count_and_forecast(spark, data_dir):
    forecast_df = devices.hourly_load_forecast(spark, data_dir)
    assert_matches_sql(forecast_df.drop("forecast_events"), ACTUAL_LOAD_SQL, data_dir)
    assert all(
        0 <= count < math.inf for count in values(forecast_df, "forecast_events")
    )


def test_forecast_beats_both_baselines_without_data_leakage(
    spark, warehouse, sample_dir
):
    sources = FileSources(spark, sample_dir)
    columns = ["country", col("period_start").cast("string"), "forecast_events"]
    forecast_df = load_forecast.forecast_and_validate(
        warehouse, sources.events(), sources.customers(), THREE_WEEKS
    )
    errors = dict(warehouse.published(load_forecast.FORECAST_ERRORS_TABLE).collect())
    assert errors["forecast_events"] < min(
        errors["training_mean"], errors["week_earlier"]
    )
    as_of_df = load_forecast.forecast_week(
        sources.events(THREE_WEEKS), sources.customers(), THREE_WEEKS
    )
    assert values(as_of_df, *columns) == [
        pytest.approx(row) for row in values(forecast_df, *columns)
    ]


def test_injected_anomalies_rank_first_with_correct_cause(spark):
    rng = random.Random(0)

    def make_device_day(user, signal=60, noise=10, error_rate=0.05, num_readings=40):
        start = to_datetime("2024-01-01") + timedelta(days=rng.randrange(9))
        drain_rate = rng.uniform(0.4, 0.6)
        return [
            make_event(
                start + timedelta(minutes=10 * i),
                user,
                kind="error" if rng.random() < error_rate else "movement",
                signal=rng.gauss(signal, 5),
                noise=rng.gauss(noise, 2),
                battery=int(95 - drain_rate * i),
            )
            for i in range(num_readings)
        ]

    rows = [row for i in range(200) for row in make_device_day(f"usual-{i}")]
    rows += (
        make_device_day("weak", signal=35)
        + make_device_day("noisy", noise=25)
        + make_device_day("failing", error_rate=0.9)
    )
    rows += make_device_day("one odd reading", signal=48, num_readings=1) + [
        make_event("2024-01-01", "no readings")
    ]
    top_df = rank_device_days(make_events_df(spark, rows)).where("rank_no <= 3")
    assert values(top_df, "user_id", "main_cause") == [
        ("failing", "error_percent"),
        ("noisy", "avg_noise_level"),
        ("weak", "avg_signal_level"),
    ]


def test_no_single_feature_dominates_top_anomalies(spark, sample_dir):
    top_df = devices.device_anomaly_ranking(spark, sample_dir).where("rank_no <= 50")
    cause_counts = values(top_df.groupBy("main_cause").count(), "count")
    assert len(cause_counts) >= 4 and max(cause_counts) <= 30


def test_every_device_day_is_ranked_by_a_finite_score(spark, data_dir):
    ranking_df = devices.device_anomaly_ranking(spark, data_dir)
    device_days_sql = """SELECT DISTINCT user_id, prosthesis_id, event_ts::DATE AS event_day
        FROM telemetry_events"""
    assert_matches_sql(
        ranking_df.select(*DEVICE_KEY, "event_day"), device_days_sql, data_dir
    )
    ranks, scores = zip(*values(ranking_df, "rank_no", "anomaly_score"), strict=True)
    assert ranks == tuple(range(1, len(ranks) + 1))
    assert all(map(math.isfinite, scores)) and list(scores) == sorted(
        scores, reverse=True
    )


def test_battery_usage_counts_only_level_decreases(spark):
    levels = {
        "charging": [10, 55, 100],
        "used twice": [90, 60, 255, 100, None, 80],
        "mute": [None],
    }
    rows = [
        make_event("2024-01-01", user, battery=level)
        for user in levels
        for level in levels[user]
    ]
    ranking_df = rank_device_days(make_events_df(spark, rows))
    drop_rates = values(ranking_df, "user_id", "battery_drop_per_hour")
    assert drop_rates == [("charging", 0), ("mute", None), ("used twice", 50)]
