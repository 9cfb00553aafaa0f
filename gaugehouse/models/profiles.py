"""Sensor clustering by climate profile, so that similar sensors can share alert bands."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.clustering import Clusters, fit_clusters
from gaugehouse.operators.quantiles import exact_medians
from gaugehouse.schemas import MEASURES
from gaugehouse.sources import snapshot
from gaugehouse.sources.files import Folder
from gaugehouse.sources.scratch import materialize, output_folder


def build_climate_profiles(readings: DataFrame) -> DataFrame:
    """Compute the median of every measure per sensor, dropping sensors that are missing a measure."""
    return exact_medians(
        readings, ["sensor_id"], **{name: name for name in MEASURES}
    ).dropna()


def cluster_profiles(
    readings: DataFrame, folder: Folder, num_clusters: int = 6
) -> DataFrame:
    """Assign each profile a ``cluster_id``, and save the scaling parameters and centroids to ``folder``."""
    profiles = materialize(build_climate_profiles(readings))
    fit_clusters(profiles, ["sensor_id"], MEASURES, num_clusters).save(folder)
    return Clusters.load(folder).assign(profiles, "cluster_id")


def sensor_profile_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 6, path: str | None = None
) -> DataFrame:
    """Cluster the sensors by their median temperature, humidity, pressure and pH."""
    folder = output_folder(spark, path, "profiles")
    return cluster_profiles(snapshot.SILVER.read(spark, data_dir), folder, num_clusters)
