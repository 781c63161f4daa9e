"""Cluster users by behaviour, using k-means on their standardized baselines."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from coinsift.functions.draws import DEFAULT_SEED
from coinsift.sources import files
from coinsift.sources.published import current_version_dir, new_edition

CLUSTERS = 5
MAX_ITERATIONS = 50

_USERS_PER_TASK = 500_000
_MIN_TASKS = 8


def _feature_columns() -> list[Column]:
    return [
        log("transaction_count"),
        log1p(greatest("avg_amount", lit(0.0))),
        log1p("std_amount"),
        col("avg_risk"),
    ]


@dataclass(frozen=True)
class ClusteringModel:
    """Feature scaling parameters and the cluster centroids in the scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def train(
        cls,
        baselines: DataFrame,
        num_clusters: int = CLUSTERS,
        seed: int = DEFAULT_SEED,
    ) -> ClusteringModel:
        """Fit k-means on `reports.user_baseline` rows. The input is scanned several times.

        No cluster is empty. Fewer are returned only if there are too few distinct users.
        """
        stddevs = (
            when(F.min(feature) < F.max(feature), stddev_pop(feature)).otherwise(0.0)
            for feature in _feature_columns()
        )
        num_users, *scaling = baselines.agg(
            count("user_id"), array(*map(avg, _feature_columns())), array(*stddevs)
        ).first()
        if not num_users:
            return cls([0.0] * len(scaling[0]), scaling[1], [[0.0] * len(scaling[0])])
        points = cls(*scaling, [])._with_point(baselines)
        # Initial centroids are sampled per partition, so fix the partitioning and row order first.
        num_partitions = max(_MIN_TASKS, math.ceil(num_users / _USERS_PER_TASK))
        sorted_points = points.repartition(
            num_partitions, "user_id"
        ).sortWithinPartitions("user_id")
        kmeans_model = KMeans(
            k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-3
        ).fit(sorted_points.select(array_to_vector("point").alias("features")))
        model = cls(
            *scaling,
            sorted(centroid.tolist() for centroid in kmeans_model.clusterCenters()),
        )
        return model._refilled(baselines, num_clusters)

    def assign(self, baselines: DataFrame) -> DataFrame:
        """Add each user's scaled `point` and the nearest centroid's `cluster_id` and `distance`."""
        candidates = (
            struct(
                _distance(lit(centroid)).alias("distance"),
                lit(cluster_id).alias("cluster_id"),
            )
            for cluster_id, centroid in enumerate(self.centres)
        )
        nearest = self._with_point(baselines).withColumn(
            "nearest", array_min(array(*candidates))
        )
        return nearest.select("*", "nearest.*").drop("nearest")

    def recentred(self, assignments: DataFrame) -> ClusteringModel:
        """Return a model with centroids recomputed as the cluster means in `assignments`."""
        mean = array(*(avg(col("point")[axis]) for axis in range(len(self.means))))
        centroids = sorted(assignments.groupBy("cluster_id").agg(mean).collect())
        return ClusteringModel(
            self.means, self.deviations, [row[1] for row in centroids] or self.centres
        )

    def distance_to_own_centre(self) -> Column:
        """Return each user's distance to the centroid of their assigned `cluster_id`."""
        return _distance(lit(self.centres)[col("cluster_id")])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling parameters and centroids to `path`, replacing any previous version."""
        with new_edition(spark, path) as version_dir:
            files.write_json(spark, f"{version_dir}/clustering.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusteringModel:
        """Load the clustering model from `path`."""
        return cls(
            **files.read_json(
                spark, f"{current_version_dir(spark, path)}/clustering.json"
            )
        )

    def _with_point(self, baselines: DataFrame) -> DataFrame:
        scaled = (
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(
                _feature_columns(), self.means, self.deviations, strict=True
            )
        )
        return baselines.withColumn("point", array(*scaled))

    def _refilled(self, baselines: DataFrame, num_clusters: int) -> ClusteringModel:
        """Drop empty clusters and seed new ones at the points farthest from their centroids."""
        farthest = F.max(struct("distance", "point"))
        farthest_by_cluster = sorted(
            self.assign(baselines).groupBy("cluster_id").agg(farthest).collect()
        )
        centroids = [self.centres[cluster_id] for cluster_id, _ in farthest_by_cluster]
        distance, point = max(outlier for _, outlier in farthest_by_cluster)
        if len(centroids) == num_clusters or distance < 1e-12:
            return ClusteringModel(self.means, self.deviations, centroids)
        expanded_model = ClusteringModel(
            self.means, self.deviations, [*centroids, point]
        )
        return expanded_model._refilled(baselines, num_clusters)


def _distance(centroid: Column) -> Column:
    diffs = [
        col("point")[axis] - centroid[axis] for axis in range(len(_feature_columns()))
    ]
    return sqrt(sum(diff * diff for diff in diffs))
