"""Traffic profiles: unsupervised k-means clustering of log-scaled flow features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, count, count_if, expr

from flowlake.datasets import FEATURES
from flowlake.models.inputs import count_cells, log_features
from flowlake.operators.sampling import SEED
from flowlake.session import run_concurrently
from flowlake.sources.scratch import cached

# Clustering has converged when at most this fraction of flows would be reassigned.
_MAX_OUTLIER_FRACTION = 0.02
# Variance smoothing: avoids infinite anomaly scores when a feature is constant within a profile.
_MIN_VARIANCE = 0.01

Centroids = Mapping[int, Sequence[float]]


@dataclass(frozen=True)
class ClusterProfile:
    """A cluster's size, and the mean and variance of each of its log features."""

    cluster: int
    n_flows: int
    means: Sequence[float]
    variances: Sequence[float]


@dataclass(frozen=True)
class TrafficProfiles:
    """The centroids used for cluster assignment, and each cluster's training statistics.

    Both are empty if the training set was empty.
    """

    centres: Centroids
    profiles: Sequence[ClusterProfile]

    @classmethod
    def learn(
        cls,
        flows: DataFrame,
        n_profiles: int = 8,
        n_init: int = 4,
        grid: int | None = None,
    ) -> TrafficProfiles:
        """Cluster ``flows``, which is scanned several times and should be materialised.

        K-means iterates over the output of ``count_cells``, and the lowest-cost result of
        ``n_init`` random initialisations is kept. Full scans only confirm or complete convergence.
        """
        points = flows.withColumn("point", log_features())
        mean_point = array_to_vector(_aggregate_per_feature("avg")).alias("features")
        with cached(count_cells(points, [], mean_point, grid=grid)) as cells:
            if cells.isEmpty():
                return cls({}, [])
            centroids = _fit_centroids(cells, n_profiles, n_init)
        while True:
            cluster_stats = points.groupBy(_nearest_centroid(centroids)).agg(
                count("*"),
                _aggregate_per_feature("avg"),
                _aggregate_per_feature("var_pop"),
            )
            model = cls(
                centroids, [ClusterProfile(*row) for row in cluster_stats.collect()]
            )
            reassigned_count_df = points.select(
                count_if(_nearest_centroid(centroids) != _nearest_centroid(model.means))
            )
            if reassigned_count_df.first()[0] <= _MAX_OUTLIER_FRACTION * model.n_flows:
                return model
            centroids = model.means

    @property
    def means(self) -> Centroids:
        """The mean log-feature vector of each cluster."""
        return {profile.cluster: profile.means for profile in self.profiles}

    @property
    def n_flows(self) -> int:
        """The total number of flows clustered."""
        return sum(profile.n_flows for profile in self.profiles)

    def assign(self, flows: DataFrame) -> DataFrame:
        """Add each flow's ``cluster`` and its ``distance`` from that cluster's mean."""
        if not self.profiles:
            return flows.selectExpr(
                "*", "int(NULL) AS cluster", "double(NULL) AS distance"
            )
        means = {**self.centres, **self.means}
        cases = " ".join(
            f"WHEN {cluster} THEN {_squared_distance_sql(mean)}"
            for cluster, mean in means.items()
        )
        return (
            flows.withColumn("point", log_features())
            .withColumn("cluster", _nearest_centroid(self.centres))
            .withColumn("distance", expr(f"sqrt(CASE cluster {cases} END)"))
            .drop("point")
        )

    def score_anomalies(self, flows: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, the flow's minimum negative log density across profiles.

        Each profile is modelled as a diagonal Gaussian weighted by its share of the flows.
        """
        neg_log_densities = []
        for profile in self.profiles:
            variances = [variance + _MIN_VARIANCE for variance in profile.variances]
            log_normalizer = (
                sum(math.log(math.tau * variance) for variance in variances) / 2
            )
            neg_log_prior = math.log(self.n_flows / profile.n_flows)
            neg_log_densities.append(
                expr(_squared_distance_sql(profile.means, variances)) / 2
                + (log_normalizer + neg_log_prior)
            )
        score = array_min(array(*neg_log_densities).cast("array<double>")).alias(
            "anomaly_score"
        )
        return flows.withColumn("point", log_features()).select(*flows.columns, score)


def _fit_centroids(cells: DataFrame, n_clusters: int, n_init: int) -> Centroids:
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=n_clusters, weightCol="n_flows", solver="row", maxIter=20, tol=0.05
    )
    fit_jobs = [
        partial(k_means.copy().setSeed(SEED + n).fit, cells) for n in range(n_init)
    ]
    best_model = min(
        run_concurrently(cells.sparkSession, fit_jobs),
        key=lambda m: m.summary.trainingCost,
    )
    return dict(enumerate(best_model.clusterCenters()))


def _aggregate_per_feature(agg_func: str) -> Column:
    return array(*(expr(f"{agg_func}(point[{axis}])") for axis in range(len(FEATURES))))


def _nearest_centroid(centroids: Centroids) -> Column:
    distance_structs = (
        f"({_squared_distance_sql(centroid)}, {cluster})"
        for cluster, centroid in centroids.items()
    )
    return expr(f"array_min(array({', '.join(distance_structs)})).col2")


def _squared_distance_sql(
    centroid: Sequence[float], variances: Sequence[float] = (1.0,) * len(FEATURES)
) -> str:
    """Build SQL for the variance-scaled squared distance from ``point`` to ``centroid``."""
    return " + ".join(
        f"pow(point[{axis}] - {float(mean)}D, 2) * {1 / variance}D"
        for axis, (mean, variance) in enumerate(zip(centroid, variances))
    )
