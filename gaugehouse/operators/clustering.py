"""Deterministic k-means over standardised features, with no empty clusters."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.numbers import varies
from gaugehouse.session import cached
from gaugehouse.sources.files import Folder

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 100
_CLUSTERS_FILE = "clusters.json"


@dataclass(frozen=True)
class Clusters:
    """A k-means model: the feature scaling parameters and the centroids in standardised space."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, folder: Folder) -> "Clusters":
        """Load the model saved in ``folder``."""
        return cls(**json.loads(folder.read_text(_CLUSTERS_FILE)))

    def save(self, folder: Folder) -> None:
        """Save the model to ``folder`` as JSON."""
        folder.write_text(_CLUSTERS_FILE, json.dumps(asdict(self), indent=2))

    def point(self) -> Column:
        """Return a row's standardised features as an array. Constant features map to 0."""
        scaling = zip(self.features, self.means, self.deviations, strict=True)
        return F.array(
            *(
                (F.col(name) - mean) / std if std else F.lit(0.0)
                for name, mean, std in scaling
            )
        )

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the index of each row's nearest cluster as ``output_col``."""
        points = df.withColumn("_point", self.point())
        return points.select(
            *df.columns, _nearest_cluster(self.centres)["cluster"].alias(output_col)
        )


def fit_clusters(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    k: int,
    restarts: int = 3,
    num_partitions: int = 8,
) -> Clusters:
    """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.

    MLlib samples its initial centroids per partition. Repartitioning by ``keys`` into a fixed
    ``num_partitions`` and sorting makes that sample independent of the input's file layout and sizes.
    """
    stddevs = (
        F.when(varies(name), F.stddev_pop(name)).otherwise(0.0) for name in features
    )
    row_count, *scaling = df.agg(
        F.count("*"), F.array(*map(F.avg, features)), F.array(*stddevs)
    ).first()
    scaler = Clusters(list(features), *scaling, centres=[])
    if row_count == 0:
        return scaler
    repartitioned = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    with cached(repartitioned.select(scaler.point().alias("_point"))) as points:
        vectors = points.select(array_to_vector(F.col("_point")).alias("features"))
        models = (
            KMeans(k=k, maxIter=_MAX_ITERATIONS, seed=seed).fit(vectors)
            for seed in range(restarts)
        )
        best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
        centres = _reseed_empty_clusters(
            points, [centre.tolist() for centre in best_model.clusterCenters()], k
        )
    return replace(scaler, centres=sorted(centres))


def _nearest_cluster(centres: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` and ``cluster`` index of the centroid nearest to ``_point``."""
    candidates = []
    for cluster_id, centre in enumerate(centres or [[0.0]]):
        squared_distance = " + ".join(
            f"pow(_point[{i}] - ({value!r}D), 2)" for i, value in enumerate(centre)
        )
        candidates.append(
            f"named_struct('distance', {squared_distance}, 'cluster', {cluster_id})"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _reseed_empty_clusters(
    points: DataFrame, centres: list[list[float]], k: int
) -> list[list[float]]:
    """Reseed any clusters MLlib left empty at outlying points, and iterate until convergence."""
    point = F.col("_point")
    num_features = len(centres[0])
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            points.withColumn("nearest", _nearest_cluster(centres))
            .groupBy("nearest.cluster")
            .agg(
                F.array(*(F.avg(point[i]) for i in range(num_features))).alias("mean"),
                F.when(varies(point), F.max(F.struct("nearest.distance", point))).alias(
                    "outlier"
                ),
            )
            .collect()
        )
        outliers = [cluster.outlier for cluster in clusters if cluster.outlier]
        new_seeds = [max(outliers)["_point"]] if outliers and len(clusters) < k else []
        shifts = (
            abs(new - old)
            for cluster in clusters
            for new, old in zip(cluster.mean, centres[cluster.cluster], strict=True)
        )
        converged = not new_seeds and max(shifts) < 1e-3
        centres = [cluster.mean for cluster in clusters] + new_seeds
        if converged:
            return centres
    log.warning("the clusters were still moving after %d steps", _MAX_ITERATIONS)
    return centres
