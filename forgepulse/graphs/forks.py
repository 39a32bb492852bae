"""Fork networks: a repository together with its direct and transitive forks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forgepulse.functions.columns import null_to_zero
from forgepulse.functions.events import is_fork, repository
from forgepulse.graphs.components import connected_components
from forgepulse.operators.joins import skew_safe_lookup
from forgepulse.sources.scratch import stage


def fork_networks(events: DataFrame) -> DataFrame:
    """Return each fork or forked repository with its network's name, size and event count.

    A network is named after its lexicographically smallest repository.
    """
    forkee = col("payload.forkee.full_name").alias("fork")
    links = events.where(is_fork()).select(repository(), forkee)
    members = connected_components(links, "repository", "fork").toDF(
        "repository", "root"
    )
    event_counts = members.join(
        events.groupBy(repository()).count(), "repository", "left"
    )
    networks = event_counts.groupBy("root").agg(
        F.min("repository").alias("network"),
        count("*").alias("network_size"),
        null_to_zero(F.sum("count")).alias("network_events"),
    )
    return skew_safe_lookup(members, stage(networks), "root", "network_size").drop(
        "root"
    )
