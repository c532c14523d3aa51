"""Clusters sensors by thermal behaviour using deterministic k-means.

MLlib's k-means initialisation depends on how the rows are partitioned, and its DataFrame API does
not accept initial centroids. Here Lloyd's algorithm is initialised from quantile buckets of mean temperature,
and each iteration is one aggregation over fixed-point integers, so the sums do not depend on row order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.functions.temperature import is_anomaly
from kilnbook.session import checkpointed

# Inclusive temperature range that an oven sensor can physically measure.
MEASUREMENT_RANGE = (20.0, 150.0)

_FEATURES = ("mean_c", "spread_c", "anomaly_pct")
_SCALED_FEATURES = tuple(f"{feature}_units" for feature in _FEATURES)
_FIXED_POINT_SCALE = 10**7

Centroids = dict[int, tuple[float, ...]]


def cluster_sensors(
    raw_df: DataFrame,
    num_clusters: int = 4,
    min_readings: int = 20,
    tolerance: float = 0.005,
    max_steps: int = 1_000,
) -> DataFrame:
    """Return each sensor's mean temperature, standard deviation, anomaly percentage and ``cluster_id``.

    K-means converges when the fraction of sensors that change cluster is at most ``tolerance``.
    Raises RuntimeError if it does not converge within ``max_steps`` iterations.
    """
    temperature = F.col("temperature")
    sensors = checkpointed(
        raw_df.filter(
            F.col("sensor_id").isNotNull() & temperature.between(*MEASUREMENT_RANGE)
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg(temperature).alias("mean_c"),
            F.stddev_pop(temperature).alias("spread_c"),
            (100 * F.count_if(is_anomaly(temperature)) / F.count("*")).alias(
                "anomaly_pct"
            ),
        )
        .filter(F.col("readings") >= min_readings)
        .withColumns(
            {
                scaled_name: F.round(F.col(name) * _FIXED_POINT_SCALE).cast("long")
                for name, scaled_name in zip(_FEATURES, _SCALED_FEATURES)
            }
        )
    )
    centroids = _run_kmeans(
        sensors,
        _initialise_centroids(sensors, num_clusters),
        num_clusters,
        tolerance,
        max_steps,
    )
    return sensors.select(
        "sensor_id", *_FEATURES, _nearest_cluster_id(centroids).alias("cluster_id")
    )


def _initialise_centroids(sensors: DataFrame, num_clusters: int) -> Centroids:
    """Return the means of approximate quantile buckets, using a 0.01-degree histogram (at most 13,001 rows)."""
    histogram = sensors.groupBy(F.round("mean_c", 2).alias("degrees")).agg(
        F.count("*").alias("sensors"),
        *(F.sum(feature).alias(feature) for feature in _SCALED_FEATURES),
    )
    window = Window.orderBy("degrees")
    total_count = F.sum("sensors").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_count = F.sum("sensors").over(window) - F.col("sensors")
    buckets = histogram.withColumn(
        "slice", F.floor(num_clusters * preceding_count / total_count)
    ).groupBy("slice")
    return {
        row[0]: row[1:]
        for row in buckets.agg(
            *(F.sum(feature) / F.sum("sensors") for feature in _SCALED_FEATURES)
        ).collect()
    }


def _run_kmeans(
    sensors: DataFrame,
    centroids: Centroids,
    num_clusters: int,
    tolerance: float,
    max_steps: int,
) -> Centroids:
    """Run Lloyd's algorithm. Each iteration counts reassignments to check whether the previous one converged."""
    previous: Centroids = {}
    for _ in range(max_steps):
        reseeded = _reseed_empty_clusters(sensors, centroids, num_clusters)
        assignments = sensors.withColumns(
            {
                "cluster": _nearest_cluster_id(reseeded),
                "former": _nearest_cluster_id(previous),
            }
        )
        cluster_stats = (
            assignments.groupBy("cluster")
            .agg(
                F.count("*").alias("sensors"),
                F.count_if(~F.col("cluster").eqNullSafe(F.col("former"))).alias(
                    "moved"
                ),
                F.array(
                    *(F.sum(feature) / F.count("*") for feature in _SCALED_FEATURES)
                ).alias("centre"),
            )
            .collect()
        )
        reassigned_count = sum(row.moved for row in cluster_stats)
        total_count = sum(row.sensors for row in cluster_stats)
        if reseeded == centroids and reassigned_count <= tolerance * total_count:
            return previous
        previous = reseeded
        centroids = {row.cluster: tuple(row.centre) for row in cluster_stats}
    raise RuntimeError(f"The clusters did not settle within {max_steps} steps")


def _reseed_empty_clusters(
    sensors: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the sensor farthest from its nearest centroid, unless that distance is zero."""
    centroids = dict(centroids)
    for cluster_id in range(num_clusters if centroids else 0):
        if cluster_id not in centroids:
            distance, *point = sensors.agg(
                F.max(
                    F.struct(
                        F.array_min(_centroid_distances(centroids)), *_SCALED_FEATURES
                    )
                )
            ).first()[0]
            if distance > 0:
                centroids[cluster_id] = tuple(map(float, point))
    return centroids


def _centroid_distances(centroids: Centroids) -> Column:
    squared_distance_exprs = (
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(_SCALED_FEATURES, centroids[cluster_id])
        )
        for cluster_id in sorted(centroids)
    )
    return F.array(*map(F.expr, squared_distance_exprs))


def _nearest_cluster_id(centroids: Centroids) -> Column:
    if not centroids:
        return F.lit(None).cast("int")
    distances = _centroid_distances(centroids)
    return F.element_at(
        F.lit(sorted(centroids)),
        F.array_position(distances, F.array_min(distances)).cast("int"),
    )
