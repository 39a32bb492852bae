"""The bipartite graph of actors and the repositories in which they were active."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from forgepulse.functions.events import is_automated, repository
from forgepulse.operators.joins import broadcast_if_small
from forgepulse.operators.ordering import ranking_order, top_n_per_group
from forgepulse.operators.rankings import DEFAULT_REPORT_LIMIT
from forgepulse.schema import LOGIN
from forgepulse.sources.scratch import checkpoint, temporary_stages


def get_repo_actor_links(events: DataFrame) -> DataFrame:
    """Return distinct ``repository`` and ``login`` pairs, excluding bot accounts."""
    human_events = events.where(repository().isNotNull() & ~is_automated())
    return human_events.select(repository(), LOGIN).distinct()


def related_repos(
    events: DataFrame, num_popular: int = DEFAULT_REPORT_LIMIT, num_related: int = 10
) -> DataFrame:
    """For the top repositories by actor count, rank related repositories by shared actors.

    Each link is joined only to its actor's repositories in the top ``num_popular``, never to all of
    the actor's repositories, so the cost stays linear in the number of links.
    """
    with temporary_stages(events.sparkSession) as stage_temp:
        return checkpoint(
            _rank_related_repos(
                stage_temp(get_repo_actor_links(events)), num_popular, num_related
            )
        )


def _rank_related_repos(
    links: DataFrame, num_popular: int, num_related: int
) -> DataFrame:
    top_counts = (
        _count_actors_per_repo(links)
        .orderBy(*ranking_order("people", "repository"))
        .limit(num_popular)
    )
    top_repos = broadcast(checkpoint(top_counts.toDF("leader", "leader_people")))
    top_repo_actors = checkpoint(
        links.toDF("leader", "login").join(top_repos, "leader")
    )

    overlap_counts = (
        links.join(broadcast_if_small(top_repo_actors), "login")
        .where(col("leader") != col("repository"))
        .groupBy("leader", "leader_people", "repository")
        .agg(count("*").alias("shared_actors"))
    )
    order = ranking_order("shared_actors", "repository")
    top_related = broadcast(
        checkpoint(top_n_per_group(overlap_counts, "leader", order, num_related))
    )

    actor_counts = _count_actors_per_repo(
        links.join(top_related, "repository", "left_semi")
    )
    union_size = col("people") + col("leader_people") - col("shared_actors")
    return actor_counts.join(top_related, "repository").select(
        col("leader").alias("repository"),
        "position",
        col("repository").alias("related_repository"),
        "shared_actors",
        (col("shared_actors") / union_size).alias("jaccard"),
    )


def _count_actors_per_repo(links: DataFrame) -> DataFrame:
    return links.groupBy("repository").agg(count("*").alias("people"))
