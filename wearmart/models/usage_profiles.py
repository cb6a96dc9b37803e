"""Cluster devices into usage profiles with k-means on movement, error and sensor features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    stddev_pop,
    struct,
)
from pyspark.sql.types import StructType

from wearmart.functions.metrics import ERROR, MOVEMENT
from wearmart.functions.predicates import finite_or_null
from wearmart.operators.frames import create_literal_df
from wearmart.schemas import DOUBLE, INT, DEVICE_KEY, TEXT, required_fields
from wearmart.scratch import materialize
from wearmart.sources.warehouse import Warehouse

PROFILE_MODEL_TABLE = "usage_profile_model"

FEATURES = ["movement_share", "error_share", "avg_signal_level", "avg_noise_level"]

# One row per cluster and feature. Centroids are in standardized units: (value - mean) * scale.
_MODEL_SCHEMA = StructType(
    required_fields(
        cluster_no=INT, feature=TEXT, mean=DOUBLE, scale=DOUBLE, centre=DOUBLE
    )
)


def cluster_devices(
    warehouse: Warehouse, events: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Fit and publish the profile model, and return the cluster of each user-device pair."""
    features = materialize(build_device_features(events), "device-features")
    model = warehouse.publish(PROFILE_MODEL_TABLE, fit_profiles(features, num_clusters))
    return assign_profiles(features, model)


def build_device_features(events: DataFrame, min_readings: int = 20) -> DataFrame:
    """Compute features for each user-device pair with enough readings from both sensors."""
    signal = finite_or_null(col("signal_level"))
    noise = finite_or_null(col("noise_level"))
    return (
        events.groupBy(*DEVICE_KEY)
        .agg(
            (count_if(col("event_type") == MOVEMENT) / count("*")).alias(
                "movement_share"
            ),
            (count_if(col("event_type") == ERROR) / count("*")).alias("error_share"),
            avg(signal).alias("avg_signal_level"),
            avg(noise).alias("avg_noise_level"),
            least(count(signal), count(noise)).alias("readings"),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def fit_profiles(
    features: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Fit k-means and return the scaling parameters and centroids as a DataFrame.

    Returns fewer than ``num_clusters`` clusters only if there are too few distinct points.
    """
    feature_stats = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return create_literal_df(features.sparkSession, [], _MODEL_SCHEMA)
    # Treat a standard deviation as zero if it is as small as the mean's floating-point error.
    scaling_params = [
        (name, mean, 1 / stddev if stddev > 1e-12 * abs(mean) else 0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    ]
    scaled = array(
        *((col(name) - mean) * scale for name, mean, scale in scaling_params)
    )
    # With at most num_clusters distinct points, use the points themselves as centroids.
    centroids = [
        row[0] for row in features.select(scaled).distinct().take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=100, tol=1e-2
        )
        points = features.select(array_to_vector(scaled).alias("features"))
        centroids = kmeans.fit(points).clusterCenters()
    rows = [
        (cluster_no, *feature_params, float(coordinate))
        for cluster_no, centroid in enumerate(sorted(centroids, key=tuple))
        for feature_params, coordinate in zip(scaling_params, centroid, strict=True)
    ]
    return create_literal_df(features.sparkSession, rows, _MODEL_SCHEMA).coalesce(1)


def assign_profiles(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid in a fitted model."""
    distances: dict[int, Column] = {}
    for row in model.collect():
        delta = (col(row.feature) - row.mean) * row.scale - row.centre
        distances[row.cluster_no] = (
            distances.get(row.cluster_no, lit(0.0)) + delta * delta
        )
    if not distances:
        return features.withColumn("cluster_no", lit(None).cast("int"))
    candidates = (
        struct(distance, lit(cluster_no).alias("no"))
        for cluster_no, distance in distances.items()
    )
    return features.withColumn("cluster_no", array_min(array(*candidates))["no"])
