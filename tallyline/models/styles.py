"""Playing styles: k-means clusters of the players' four effectiveness ratios."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.scores import RATIOS
from tallyline.operators.football.events import filter_known_players
from tallyline.operators.football.scores import score
from tallyline.sources.scratch import materialize

Centroids = list[list[float]]


def cluster_playing_styles(
    events: DataFrame, num_clusters: int = 5, min_events: int = 20, seed: int = 1
) -> DataFrame:
    """Return the ratios (0 if undefined) and ``cluster_id`` of known players with at least ``min_events`` events."""
    points = materialize(
        score(filter_known_players(events), ["player_id"])
        .filter(f"event_count >= {min_events:d}")
        .select("player_id", *RATIOS)
        .fillna(0.0)
    )
    if points.isEmpty():
        return points.selectExpr("*", "0 AS cluster_id")
    vectors = points.select(array_to_vector(F.array(*RATIOS)).alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
    cluster_sizes = model.summary.clusterSizes
    centroids = [
        centroid.tolist()
        for centroid, size in zip(model.clusterCenters(), cluster_sizes)
        if size
    ]
    return _assign_clusters(
        points, _reseed_empty_clusters(points, centroids, num_clusters)
    ).drop("distance")


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while len(centroids) < num_clusters:
        farthest = (
            _assign_clusters(points, centroids)
            .orderBy(F.desc("distance"), *RATIOS)
            .first()
        )
        if farthest.distance < 1e-24:
            break
        candidates = [*centroids, [farthest[ratio] for ratio in RATIOS]]
        non_empty_ids = (
            _assign_clusters(points, candidates)
            .selectExpr("collect_set(cluster_id)")
            .first()[0]
        )
        centroids = [candidates[cluster_id] for cluster_id in sorted(non_empty_ids)]
    return centroids


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    squared_distances = ", ".join(
        " + ".join(
            f"pow({ratio} - {value!r}D, 2)" for ratio, value in zip(RATIOS, centroid)
        )
        for centroid in centroids
    )
    return points.selectExpr(
        "*", f"array({squared_distances}) AS distances"
    ).selectExpr(
        *points.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_id",
        "array_min(distances) AS distance",
    )
