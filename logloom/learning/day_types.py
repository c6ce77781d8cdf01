"""K-means clustering of hosts' daily log level distributions.

MLlib's k-means is randomly initialised, so it can end in a poor local optimum or with an empty
cluster. Its result is therefore compared with a baseline of equal-size buckets by INFO share, and
the lower-cost one is refined until convergence. Each iteration is one aggregation that returns at
most k rows.
"""

import json
import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    var_pop,
)

from logloom.operators.ordering import SortedRows
from logloom.operators.records import deduplicate_records, has_level
from logloom.settings import LEVELS
from logloom.storage.workspace import checkpoint

SHARE_COLUMNS = tuple(f"{level.lower()}_share" for level in LEVELS)

# Distances below this are only floating-point error in the cluster means.
_DISTANCE_EPSILON = 1e-12
_MAX_ITERATIONS = 200
# The centroid of an empty cluster is infinitely far from every point.
_EMPTY_CENTROID = [math.inf] * len(SHARE_COLUMNS)

Centroids = list[list[float]]


class _ClusterStats(NamedTuple):
    """Centroids, within-cluster sum of squared distances, and the maximum regret of any point.

    Regret is how much closer a point is to its nearest centroid than to its assigned one.
    """

    centres: Centroids
    cost: float
    regret: float


def compute_host_day_shares(records: DataFrame, min_records: int = 10) -> DataFrame:
    """Return host_id, log_date, n and ``SHARE_COLUMNS`` for host-days with enough distinct records."""
    valid_records = records.filter(col("level").isin(*LEVELS))
    deduplicated = deduplicate_records(
        valid_records, "host_id", col("ts").cast("date").alias("log_date"), "level"
    )
    shares = [
        (count_if(has_level(level)) / count("*")).alias(name)
        for level, name in zip(LEVELS, SHARE_COLUMNS)
    ]
    daily_shares = deduplicated.groupBy("host_id", "log_date").agg(
        count("*").alias("n"), *shares
    )
    return daily_shares.filter(col("n") >= min_records)


def cluster_host_days(
    records: DataFrame, k: int = 4, min_records: int = 10, tolerance: float = 0.008
) -> DataFrame:
    """Return ``compute_host_day_shares`` rows with a ``cluster`` and the ``distance`` to its centroid.

    No row is closer to another centroid by more than ``tolerance``, and no cluster is empty while
    another contains distinct points.
    """
    daily_shares = compute_host_day_shares(records, min_records)
    ordered = SortedRows(daily_shares.orderBy("info_share", "host_id", "log_date"))
    points = checkpoint(ordered.with_position())
    n_points = points.count()
    initial_assignments = [_equal_size_bucket(n_points, k)]
    if n_points > k:
        vectors = points.select(
            array_to_vector(array(*SHARE_COLUMNS)).alias("features")
        )
        model = KMeans(k=k, seed=0, maxIter=100, tol=tolerance / 10).fit(vectors)
        initial_assignments.append(
            _nearest_centroid(
                [centroid.tolist() for centroid in model.clusterCenters()]
            )
        )
    candidates = [
        (_compute_cluster_stats(points, k, cluster), cluster)
        for cluster in initial_assignments
    ]
    best_stats, cluster = min(candidates, key=lambda candidate: candidate[0].cost)
    return _run_kmeans(points, cluster, best_stats.centres, tolerance).drop("position")


def _run_kmeans(
    points: DataFrame, cluster: Column, centroids: Centroids, tolerance: float
) -> DataFrame:
    """Reassign points to their nearest centroid until none would improve by more than ``tolerance``."""
    for _ in range(_MAX_ITERATIONS):
        seeds = _reseed_empty_cluster(points, centroids)
        distances = _centroid_distances(seeds)
        assigned_distance = get(distances, cluster)
        stats = _compute_cluster_stats(
            points,
            len(seeds),
            _nearest_centroid(seeds),
            regret=assigned_distance - array_min(distances),
        )
        if seeds == centroids and stats.regret <= tolerance:
            return points.withColumns(
                {"cluster": cluster, "distance": assigned_distance}
            )
        cluster = _nearest_centroid(seeds)
        centroids = stats.centres
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _equal_size_bucket(n_points: int, k: int) -> Column:
    """Assign each ``position`` to one of k buckets of nearly equal size, larger buckets first."""
    size, remainder = divmod(n_points, k)
    boundaries = [bucket * size + min(bucket, remainder) for bucket in range(1, k)]
    return sum(
        ((col("position") > boundary).cast("int") for boundary in boundaries), lit(0)
    )


def _centroid_distances(centroids: Centroids) -> Column:
    """Return a row's distance to each centroid.

    Centroids are passed as data so that all iterations reuse the same generated code.
    """
    squared_distance_sql = " + ".join(
        f"pow({share} - centre[{axis}], 2)" for axis, share in enumerate(SHARE_COLUMNS)
    )
    centroids_sql = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    return expr(f"transform({centroids_sql}, centre -> sqrt({squared_distance_sql}))")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _centroid_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_cluster_stats(
    points: DataFrame, k: int, cluster: Column, regret: Column | float = 0.0
) -> _ClusterStats:
    clusters = points.groupBy(cluster.alias("number")).agg(
        array(*map(avg, SHARE_COLUMNS)).alias("mean"),
        (count("*") * sum(map(var_pop, SHARE_COLUMNS))).alias("cost"),
        F.max(lit(regret)).alias("regret"),
    )
    rows = {row.number: row for row in clusters.collect()}
    return _ClusterStats(
        centres=[
            rows[cluster_id].mean if cluster_id in rows else _EMPTY_CENTROID
            for cluster_id in range(k)
        ],
        cost=sum(row.cost for row in rows.values()),
        regret=max((row.regret for row in rows.values()), default=0.0),
    )


def _reseed_empty_cluster(points: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed the first empty cluster at the point farthest from its nearest centroid."""
    if _EMPTY_CENTROID not in centroids:
        return centroids
    min_distance = array_min(_centroid_distances(centroids))
    farthest = (
        points.filter(min_distance > _DISTANCE_EPSILON)
        .agg(F.max(array(min_distance, *SHARE_COLUMNS)))
        .first()[0]
    )
    empty_index = centroids.index(_EMPTY_CENTROID)
    return (
        [*centroids[:empty_index], farthest[1:], *centroids[empty_index + 1 :]]
        if farthest
        else centroids
    )
