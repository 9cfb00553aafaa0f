"""Connected components, in a number of iterations logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves get no row.

    ``edges`` has two columns. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014. Adjacency lists are never collected.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links = links.filter(F.col("node") != F.col("root")).distinct()
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            links = materialize(step(links), superseding=links)
    return links


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's smaller endpoint with that endpoint's minimum neighbour, if smaller still."""
    root_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    joined = links.join(root_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and its other smaller neighbours, to its minimum neighbour."""
    min_neighbours = _min_neighbours(links)
    other_links = links.join(min_neighbours, "node").filter(
        F.col("root") != F.col("least")
    )
    return (
        min_neighbours.union(other_links.select("root", "least"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter("points = 1 AND links > 1").isEmpty()
