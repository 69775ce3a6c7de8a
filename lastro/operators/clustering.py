"""K-means on sparse vectors, given as rows of ``point``, ``axis`` and a non-null ``value``.

Centroids are also stored as rows and joined to the points, so dimensionality is unbounded.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime

MAX_ITERATIONS = 20
# Stop once an iteration reduces the sum of squared distances by less than this fraction.
TOLERANCE = 0.002


def kmeans(coordinates: DataFrame, k: int, seed: int, n_attempts: int = 3) -> DataFrame:
    """Assign each ``point`` a ``cluster``, keeping the best of ``n_attempts`` parallel runs.

    Initial centroids are sampled as in k-means++ using hashes of the point IDs, so the sampling
    does not depend on partitioning or input size. Identical points share a cluster.
    """
    spark = coordinates.sparkSession
    # The null axis holds a 1 and the squared norm for a point, and the squared norm for a centroid.
    squared_norms = coordinates.groupBy("point").agg(
        F.expr("1D value"), F.expr("sum(value * value) own")
    )
    points = coordinates.unionByName(
        squared_norms, allowMissingColumns=True
    ).repartition("point")
    with runtime.temporary_scratch(spark) as scratch_dir, runtime.cached(points):
        attempt_expr = f"explode(sequence(1, {n_attempts})) AS attempt"
        nearest, centroids = (
            squared_norms.selectExpr("point", attempt_expr, "1D AS distance"),
            None,
        )
        for cluster in range(k):
            sampled = _compute_centroids(
                points, _sample_next_centroid(nearest, seed, cluster)
            )
            centroids = runtime.materialize(
                sampled if centroids is None else centroids.union(sampled), scratch_dir
            )
            nearest = _assign_clusters(points, centroids)
        previous_cost = math.inf
        for _ in range(MAX_ITERATIONS):
            assignments, (cost,) = runtime.materialize_and_measure(
                nearest, F.expr("coalesce(sum(distance), 0)"), within=scratch_dir
            )
            if cost >= previous_cost * (1 - TOLERANCE):
                break
            centroids = runtime.materialize(
                _compute_centroids(points, assignments), scratch_dir
            )
            nearest, previous_cost = _assign_clusters(points, centroids), cost
        costs = assignments.groupBy("attempt").agg(
            F.expr("round(avg(distance), 9) AS cost")
        )
        best_attempt = costs.orderBy("cost", "attempt").limit(1)
        return runtime.materialize(
            assignments.join(best_attempt, "attempt").select("point", "cluster")
        )


def _sample_next_centroid(nearest: DataFrame, seed: int, cluster: int) -> DataFrame:
    """Sample one point per attempt with probability proportional to its squared distance."""
    uniform_expr = (
        f"(pmod(xxhash64({seed}, attempt, {cluster}, point), {2**52}) + 1) / {2**52}"
    )
    sampled_point = F.expr(
        f"min_by(point, struct(-ln({uniform_expr}) / distance, point)) AS point"
    )
    sampled = nearest.where("distance > 0").groupBy("attempt").agg(sampled_point)
    return sampled.withColumn("cluster", F.lit(cluster))


def _compute_centroids(points: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each cluster's mean, encoded as per-axis squared-distance coefficients (``factor``)."""
    group_cols = ["attempt", "cluster"]
    sums = (
        points.join(assignments, "point")
        .groupBy(*group_cols, "axis")
        .agg(F.expr("sum(value) total"))
    )
    cluster_stats = sums.groupBy(group_cols).agg(
        F.expr("sum(if(axis IS NULL, total, 0)) AS size"),
        F.expr("sum(if(axis IS NULL, 0, total * total)) AS squares"),
    )
    factor_expr = "if(axis IS NULL, squares / size, -2 * total) / size AS factor"
    return sums.join(cluster_stats, group_cols).selectExpr(
        *group_cols, "axis AS along", factor_expr
    )


def _assign_clusters(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each point's nearest ``cluster`` and squared ``distance`` for each attempt."""
    return (
        points.join(centroids, F.expr("axis <=> along"))
        .groupBy("point", "attempt", "cluster")
        .agg(F.expr("round(sum(value * factor) + max(own), 9) AS distance"))
        .groupBy("point", "attempt")
        .agg(F.expr("min(struct(distance, cluster)) AS best"))
        .select("point", "attempt", "best.*")
    )
