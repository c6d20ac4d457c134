"""Cluster visitor locations into regions, e.g. for server placement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.sphere import has_valid_coordinates, unit_vector
from footfall.storage.scratch import materialize


def cluster_locations(
    views: DataFrame, n_clusters: int = 12, seed: int = 7
) -> DataFrame:
    """Return each distinct location with its ``n_views`` and a ``cluster_id``.

    Runs k-means on the unit sphere, weighted by views, so clusters can span the date line and the poles.
    If there are at most ``n_clusters`` locations, each gets its own cluster.
    """
    points = materialize(
        views.where(has_valid_coordinates(F.col("location")))
        .groupBy("location.latitude", "location.longitude")
        .agg(F.count("*").alias("n_views"))
    )
    if points.count() <= n_clusters:
        return points.coalesce(1).withColumn(
            "cluster_id", F.monotonically_increasing_id().cast("int")
        )
    vectors = points.withColumn(
        "features", array_to_vector(unit_vector(F.col("latitude"), F.col("longitude")))
    )
    kmeans = KMeans(
        k=n_clusters,
        weightCol="n_views",
        predictionCol="cluster_id",
        seed=seed,
        initSteps=5,
        maxIter=50,
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")
