"""Cluster daily load shapes across the fleet and use them to predict load categories."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.functions.time import utc_hour
from wattshed.schemas import POWER
from wattshed.workspace import materialize

HOURS_PER_DAY = 24


def compute_daily_shapes(readings: DataFrame) -> DataFrame:
    """Compute each device's ``shape``: its mean power per UTC hour of day, normalised by ``curve_peak_w``.

    Only devices with a finite mean for all 24 hours are returned. An all-zero curve stays zero.
    """
    hourly_df = readings.groupBy(
        "device_id", utc_hour("measured_at").alias("hour")
    ).agg(F.avg(POWER).alias("watts"))
    curve = F.sort_array(F.collect_list(F.struct("hour", "watts")))["watts"]
    curves = (
        hourly_df.filter(is_finite("watts"))
        .groupBy("device_id")
        .agg(curve.alias("curve"))
    )
    peak = F.array_max(F.transform("curve", lambda watts: F.abs(watts)))
    shape = F.transform(
        "curve",
        lambda watts: F.coalesce(F.try_divide(watts, "curve_peak_w"), F.lit(0.0)),
    )
    complete_curves = curves.filter(F.size("curve") == HOURS_PER_DAY).withColumn(
        "curve_peak_w", peak
    )
    # A deterministic row order makes the seeded clustering reproducible.
    return complete_curves.select(
        "device_id", "curve_peak_w", shape.alias("shape")
    ).sortWithinPartitions("device_id")


def _count_distinct_shapes(shapes: DataFrame, limit: int) -> int:
    return shapes.select("shape").distinct().limit(limit).count()


def _fit_kmeans_centroids(
    shapes: DataFrame, clusters: int, max_iterations: int
) -> list[list[float]]:
    if clusters < 2:
        return [[0.0] * HOURS_PER_DAY]
    # The default block solver fails when there are fewer distinct shapes than clusters.
    kmeans = KMeans(
        k=clusters, seed=0, maxIter=max_iterations, initSteps=3, solver="row"
    )
    model = kmeans.fit(shapes.withColumn("features", array_to_vector(F.col("shape"))))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _with_nearest_centroid(
    shapes: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and the ``distance`` to it. Ties go to the lowest id."""

    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = F.zip_with("shape", centroid, lambda x, y: (x - y) * (x - y))
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(distance.alias("distance"), cluster_id.alias("cluster_id"))

    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    return shapes.select(
        "*",
        F.inline(
            F.array(
                F.array_min(
                    F.transform(F.expr(f"array({centroids_sql})"), build_candidate)
                )
            )
        ),
    )


def _refine_centroids(
    shapes: DataFrame, centroids: list[list[float]], clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters with the shape farthest from its centroid."""
    mean_shape = F.expr(
        f"array({', '.join(f'avg(shape[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
    farthest = F.max(F.struct("distance", "shape"))
    while cluster_stats := sorted(
        _with_nearest_centroid(shapes, centroids)
        .groupBy("cluster_id")
        .agg(mean_shape, farthest)
        .collect()
    ):
        means = [mean for _, mean, _ in cluster_stats]
        outlier = max(point for _, _, point in cluster_stats)
        if len(means) < clusters and outlier.distance > 0:
            means.append(outlier.shape)
        elif len(means) == len(centroids) and np.allclose(
            means, centroids, rtol=0, atol=1e-12
        ):
            return means
        centroids = means
    return centroids


def cluster_load_shapes(silver: DataFrame, clusters: int = 4) -> DataFrame:
    """Cluster non-zero shapes with k-means, returning each device's ``cluster_id`` and ``distance`` to its centroid.

    No cluster is empty. If there are fewer distinct shapes than ``clusters``, each forms its own cluster.
    """
    shapes = materialize(compute_daily_shapes(silver).filter(F.col("curve_peak_w") > 0))
    clusters = _count_distinct_shapes(shapes, clusters)
    centroids = _refine_centroids(
        shapes, _fit_kmeans_centroids(shapes, clusters, max_iterations=200), clusters
    )
    return _with_nearest_centroid(shapes, centroids).select(
        "device_id", "curve_peak_w", "cluster_id", "distance"
    )


def predict_categories(
    silver: DataFrame,
    registry: DataFrame,
    max_clusters: int = 12,
    max_iterations: int = 20,
) -> DataFrame:
    """Predict each registered device's ``category`` from its shape, without using its own label.

    Shapes are grouped into at most ``max_clusters`` clusters, regardless of fleet size, by up to
    ``max_iterations`` iterations of k-means, which uses no labels. Each device gets the most frequent label
    among the *other* devices in its cluster, falling back to the fleet if none of them is labelled. Removing
    one vote can only promote the runner-up, so the top two labels per cluster give exact leave-one-out
    predictions for every device, regardless of the cardinality of the user-entered labels.
    """
    device_labels = registry.select(F.col("id").alias("device_id"), "category")
    shapes = materialize(compute_daily_shapes(silver.filter(is_finite(POWER))))
    clustered_df = _with_nearest_centroid(
        shapes,
        _fit_kmeans_centroids(
            shapes, _count_distinct_shapes(shapes, max_clusters), max_iterations
        ),
    )
    devices = materialize(
        clustered_df.select("device_id", "cluster_id").join(device_labels, "device_id")
    )

    labelled_df = devices.filter(F.col("category").isNotNull())
    sort_keys = [F.desc("count"), "category"]
    top_labels = F.collect_list(F.struct("count", "category"))
    label_counts = labelled_df.groupBy("cluster_id", "category").count()
    label_counts = label_counts.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("cluster_id").orderBy(*sort_keys)),
    )
    cluster_top_labels = (
        label_counts.filter("place <= 2")
        .groupBy("cluster_id")
        .agg(top_labels.alias("leaders"))
    )
    fleet_top_labels = (
        labelled_df.groupBy("category")
        .count()
        .orderBy(*sort_keys)
        .limit(2)
        .agg(top_labels)
        .scalar()
    )

    candidates = devices.join(cluster_top_labels, "cluster_id", "left").withColumn(
        "fleet_leaders", fleet_top_labels
    )
    prediction = F.coalesce(
        _leave_one_out_majority_label("leaders"),
        _leave_one_out_majority_label("fleet_leaders"),
    )
    return candidates.select(
        "device_id", "category", prediction.alias("predicted_category")
    )


def _leave_one_out_majority_label(top_labels_column: str) -> Column:
    def exclude_own_vote(candidate: Column) -> Column:
        own_vote = candidate["category"].eqNullSafe(F.col("category")).cast("int")
        return F.struct(
            (own_vote - candidate["count"]).alias("negated_votes"),
            candidate["category"].alias("label"),
        )

    best = F.array_min(F.transform(top_labels_column, exclude_own_vote))
    return F.when(best["negated_votes"] < 0, best["label"])
