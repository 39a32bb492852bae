"""Event deduplication and latest-version selection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, struct

from forgepulse.functions.columns import top_level


def deduplicate_with_counts(events: DataFrame) -> DataFrame:
    """Deduplicate events, recording how many times each was received in ``copies``.

    Rows with the same id are exact duplicates, so grouping by all columns is equivalent to
    grouping by id. This avoids a sort and collapses duplicates map-side before the shuffle.
    """
    return events.groupBy(*map(top_level, events.columns)).agg(
        count("*").alias("copies")
    )


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the full row with the latest ``delivered_at`` for each ``id``."""
    non_key_cols = struct(
        *(top_level(name) for name in deliveries.columns if name != "id")
    )
    latest = deliveries.groupBy("id").agg(
        max_by(non_key_cols, "delivered_at").alias("newest")
    )
    return latest.select("id", "newest.*")
