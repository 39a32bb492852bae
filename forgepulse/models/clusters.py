"""K-means clustering of repositories by activity volume and event type."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, count, count_if, lit, log1p

from forgepulse import schema
from forgepulse.functions.draws import DEFAULT_SEED
from forgepulse.functions.events import repository
from forgepulse.sources.scratch import stage, temporary_stages

COUNTED_TYPES = {
    "pushes": schema.PUSH,
    "pull_requests": schema.PULL_REQUEST,
    "issues": schema.ISSUE,
    "forks": schema.FORK,
}
ACTIVITIES = [*COUNTED_TYPES, "other_events"]


def count_activities(events: DataFrame) -> DataFrame:
    """Count distinct events in each of the ``ACTIVITIES`` for every non-null repository."""
    repo_events = events.where(repository().isNotNull())
    deduplicated = repo_events.select("id", repository(), "type").distinct()
    counts = [
        count_if(F.col("type") == event_type) for event_type in COUNTED_TYPES.values()
    ]
    other_count = count("*") - sum(counts)
    return (
        deduplicated.groupBy("repository")
        .agg(*counts, other_count)
        .toDF("repository", *ACTIVITIES)
    )


def cluster_repositories(
    events: DataFrame, num_clusters: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each repository's activity counts, cluster and squared distance to its centroid.

    The features are ln(1 + count) of each activity. Many repositories have identical feature
    vectors, so k-means is trained on the distinct vectors, weighted by frequency.
    """
    with temporary_stages(events.sparkSession) as stage_temp:
        counts = stage_temp(count_activities(events))
        return stage(
            _assign_clusters(
                counts,
                stage_temp(counts.groupBy(ACTIVITIES).count()),
                num_clusters,
                seed,
            )
        )


def _assign_clusters(
    counts: DataFrame, points: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    if points.offset(1).isEmpty():
        # MLlib needs at least two distinct points.
        return counts.withColumns({"cluster_id": lit(0), "squared_distance": lit(0.0)})

    log_counts = [log1p(name) for name in ACTIVITIES]
    features = array_to_vector(array(*log_counts))
    points = points.withColumn("features", features)
    model = KMeans(
        k=num_clusters, seed=seed, weightCol="count", predictionCol="cluster_id"
    ).fit(points)

    centroid = array(
        *(F.sum(col * F.col("count")) / F.sum("count") for col in log_counts)
    )
    centroids = (
        model.transform(points).groupBy("cluster_id").agg(centroid.alias("mean"))
    )
    distance = _squared_distance(log_counts, F.col("mean"))
    return (
        model.transform(counts.withColumn("features", features))
        .join(broadcast(centroids), "cluster_id")
        .select(*counts.columns, "cluster_id", distance.alias("squared_distance"))
    )


def _squared_distance(point: Sequence[Column], centroid: Column) -> Column:
    return sum(
        F.pow(coordinate - centroid[index], 2) for index, coordinate in enumerate(point)
    )
