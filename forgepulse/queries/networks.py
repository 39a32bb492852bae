"""Graph-based popularity queries: fork networks, shared actors and influence."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.graphs import forks, influence, people
from forgepulse.sources import dataset


def fork_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the fork graph, with their sizes and event counts."""
    return forks.fork_networks(dataset.events(spark, data_dir))


FORK_NETWORKS_SQL = """WITH RECURSIVE
links AS (
    SELECT repo.name AS parent, payload.forkee.full_name AS fork FROM repo_events
    WHERE type = 'ForkEvent' AND parent IS NOT NULL AND fork IS NOT NULL),
edges(here, there) AS (SELECT parent, fork FROM links UNION SELECT fork, parent FROM links),
reach(origin, repository) AS (
    SELECT here, here FROM edges GROUP BY here HAVING here <= min(there)
    UNION SELECT origin, there FROM reach JOIN edges ON here = repository WHERE there > origin),
members AS (SELECT repository, min(origin) AS network FROM reach GROUP BY 1),
counts AS (SELECT repo.name AS repository, count(*) AS own_events FROM repo_events GROUP BY 1)
SELECT repository, network, count(*) OVER (PARTITION BY network) AS network_size,
    coalesce(sum(own_events) OVER (PARTITION BY network), 0)::BIGINT AS network_events
FROM members LEFT JOIN counts USING (repository)"""


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the top 15 repositories by actor count, return the 10 sharing the most actors."""
    return people.related_repos(dataset.events(spark, data_dir))


RELATED_REPOS_SQL = """WITH
links AS (
    SELECT DISTINCT repo.name AS name, actor.login AS login FROM repo_events
    WHERE repo.name IS NOT NULL AND NOT ends_with(actor.login, '[bot]')),
sizes AS (SELECT name, count(*) AS people FROM links GROUP BY 1),
leaders AS (SELECT * FROM sizes ORDER BY people DESC, name LIMIT 15)
SELECT leaders.name AS repository,
    row_number() OVER (PARTITION BY leaders.name ORDER BY count(*) DESC, other.name) AS position,
    other.name AS related_repository, count(*) AS shared_actors,
    count(*) / (leaders.people + sizes.people - count(*)) AS jaccard
FROM leaders JOIN links AS own USING (name)
    JOIN links AS other ON other.login = own.login AND other.name != own.name
    JOIN sizes ON sizes.name = other.name
GROUP BY leaders.name, leaders.people, other.name, sizes.people QUALIFY position <= 10"""


def repo_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repository influence with a random walk on the bipartite actor-repository graph.

    Event volume cannot inflate the score.
    """
    return influence.repo_influence(dataset.events(spark, data_dir))
