"""Runtime helpers for corpus jobs: checkpointing and partition sizing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from forgepulse.session import get_conf_bytes, temporary_settings
from forgepulse.sources.scratch import temporary_stages

CheckpointFn = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once it is checkpointed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Hashes and token ids compress poorly; small row groups limit reader and writer memory use.
    "parquet.block.size": str(16 * 1024 * 1024),
}


@contextmanager
def steps(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to shared storage until the context exits.

    After an executor failure, only the current step has to be recomputed, and only one step's
    shuffle files are on disk at a time.
    """
    with temporary_settings(spark, _STEP_SETTINGS), temporary_stages(
        spark
    ) as checkpoint:
        yield checkpoint


def estimate_partition_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a partition count that uses every core and keeps partitions within the split size."""
    max_partition_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return max(
        spark.sparkContext.defaultParallelism, -(-n_bytes // max_partition_bytes)
    )
