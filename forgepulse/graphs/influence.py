"""Repository influence, computed as PageRank on the bipartite repository-actor graph.

Scaled to a mean of 1, the scores solve ``score = p + (1 - p) * walk(score)``, where ``p`` is the
teleport probability. A step to an actor and back is a reversible random walk with eigenvalues in
[0, 1]. Chebyshev iteration exploits this: each iteration reduces the error to 0.44 of its previous
value, compared with 0.85 for plain power iteration.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from forgepulse.graphs.people import get_repo_actor_links
from forgepulse.operators.joins import SKEW_THRESHOLD_ROWS, skew_safe_lookup
from forgepulse.sources.scratch import cached, stage, temporary_stages

TELEPORT_PROBABILITY = 0.15
MAX_ITERATIONS = 200
LINKS_PER_TASK = 2_000_000


def repo_influence(
    events: DataFrame,
    teleport_prob: float = TELEPORT_PROBABILITY,
    relative_error: float = 0.01,
    links_per_slice: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return each linked repository's number of ``actors`` and its PageRank as ``influence``.

    At each step the walk teleports to a random repository with probability ``teleport_prob``, or
    else moves to one of the repository's actors and then to one of that actor's repositories. Every
    score is guaranteed to be within ``relative_error`` of its true value: a uniform residual of
    ``teleport_prob`` accumulates to the true scores, so a residual bounded by a fraction of it
    bounds the relative error by the same fraction.

    The links of high-degree nodes are salted into slices to spread the join across tasks.
    """
    if not (0 < teleport_prob < 1 and relative_error > 0):
        raise ValueError(
            "The jump chance must lie between 0 and 1, and the error above 0"
        )
    with temporary_stages(events.sparkSession) as stage_temp:
        links = stage_temp(get_repo_actor_links(events))
        repositories = stage_temp(_index_nodes(links, "repository", links_per_slice))
        logins = stage_temp(_index_nodes(links, "login", links_per_slice))
        links = skew_safe_lookup(
            links, repositories, "repository", "repository_links", links_per_slice
        )
        links = skew_safe_lookup(links, logins, "login", "login_links", links_per_slice)
        links = stage_temp(links.drop("repository", "login"))

        repo_count, mean_degree = repositories.agg(
            count("*"), avg("repository_links")
        ).first()
        initial_score = teleport_prob + (1 - teleport_prob) * col(
            "repository_links"
        ) / lit(mean_degree)
        initial_scores = repositories.drop("repository").withColumn(
            "score", initial_score
        )
        scores = _solve_pagerank(
            initial_scores, links, teleport_prob, relative_error, stage_temp
        )
        repo_scores = scores.join(
            repositories.select("repository_no", "repository"), "repository_no"
        )
        normalised_scores = repo_scores.select(
            "repository", "repository_links", col("score") / repo_count
        )
        return stage(normalised_scores.toDF("repository", "actors", "influence"))


def _index_nodes(links: DataFrame, node_col: str, links_per_slice: int) -> DataFrame:
    """Return each node's degree, slice count and numeric ID (cheaper to shuffle than its name)."""
    degree = count("*")
    nodes = links.groupBy(node_col).agg(
        degree.alias(f"{node_col}_links"),
        ceil(degree / links_per_slice).alias(f"{node_col}_slices"),
    )
    return nodes.withColumn(f"{node_col}_no", monotonically_increasing_id())


def _solve_pagerank(
    initial_scores: DataFrame,
    links: DataFrame,
    teleport_prob: float,
    relative_error: float,
    stage_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Update the scores until every residual is within tolerance, materialising each iteration."""
    score = col("score")
    residual = col("residual")
    scores = initial_scores.withColumn("move", lit(0.0))
    with (
        cached(_partition_and_sort_links(links, "repository", "login")) as outbound,
        cached(_partition_and_sort_links(links, "login", "repository")) as inbound,
    ):
        for momentum, step_size in _chebyshev_weights(teleport_prob):
            actor_scores = _propagate_scores(scores, outbound, "repository", "login")
            repo_scores = _propagate_scores(
                actor_scores, inbound, "login", "repository"
            )
            next_scores = repo_scores.select(
                "repository_no",
                (teleport_prob + (1 - teleport_prob) * score).alias("due"),
            )
            joined = scores.join(next_scores, "repository_no")
            scores = stage_temp(
                joined.withColumn("residual", col("due") - score).drop("due")
            )
            if scores.where(F.abs(residual) > relative_error * teleport_prob).isEmpty():
                return scores.withColumn("score", score + residual)
            delta = momentum * col("move") + step_size * residual
            scores = scores.withColumns({"score": score + delta, "move": delta})
    raise ArithmeticError(
        f"The error is still above {relative_error} after {MAX_ITERATIONS} passes"
    )


def _partition_and_sort_links(links: DataFrame, source: str, target: str) -> DataFrame:
    """Partition and sort links by source and salt to avoid shuffling them in every iteration."""
    salt = pmod(xxhash64(f"{target}_no"), col(f"{source}_slices")).alias("slice")
    salted_links = links.select(
        f"{source}_no", salt, f"{target}_no", f"{target}_slices"
    )
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, links.count() // LINKS_PER_TASK)
    join_keys = [f"{source}_no", "slice"]
    return salted_links.repartition(num_partitions, *join_keys).sortWithinPartitions(
        join_keys
    )


def _propagate_scores(
    nodes: DataFrame, links: DataFrame, source: str, target: str
) -> DataFrame:
    """Split each source score evenly across its links and sum the contributions per target node."""
    contributions = nodes.select(
        f"{source}_no",
        explode(sequence(lit(0), col(f"{source}_slices") - 1)).alias("slice"),
        (col("score") / col(f"{source}_links")).alias("part"),
    )
    return (
        links.join(contributions, [f"{source}_no", "slice"])
        .groupBy(f"{target}_no")
        .agg(
            F.sum("part").alias("score"),
            count("*").alias(f"{target}_links"),
            F.max(f"{target}_slices").alias(f"{target}_slices"),
        )
    )


def _chebyshev_weights(teleport_prob: float) -> Iterator[tuple[float, float]]:
    """Yield each iteration's momentum and step size, for eigenvalues in [``teleport_prob``, 1]."""
    centre = (1 + teleport_prob) / 2
    radius = (1 - teleport_prob) / 2
    ratio = radius / centre
    yield 0.0, 1 / centre
    for _ in range(MAX_ITERATIONS - 1):
        prev_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield ratio * prev_ratio, 2 * ratio / radius
