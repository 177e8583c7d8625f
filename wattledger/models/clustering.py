"""Cluster meters by daily load shape."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, lit, sqrt, zip_with

from wattledger.scratch import checkpoint


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Add each load shape's k-means `cluster_id` and its Euclidean `distance` to the centroid."""
    points = checkpoint(shapes.withColumn("features", array_to_vector("shape")))
    if not points.agg(F.min("shape") != F.max("shape")).first()[0]:
        # k-means needs at least two distinct points.
        assigned = points.withColumn("cluster_id", lit(0))
    else:
        # Hourly shares are small, so the default tolerance would cause premature convergence.
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-5, predictionCol="cluster_id"
        )
        assigned = kmeans.fit(points).transform(points)

    mean_shape = vector_to_array(Summarizer.mean(col("features"))).alias("mean_shape")
    # Safe to broadcast: there is only one row per cluster.
    centroids = broadcast(assigned.groupBy("cluster_id").agg(mean_shape))
    squared_diffs = zip_with(
        "shape", "mean_shape", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assigned.join(centroids, "cluster_id").select(
        *shapes.columns, "cluster_id", distance.alias("distance")
    )
