"""Utilities for persisting intermediate results so they survive executor loss.

All files are written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources import files

SCRATCH_DIR_CONF = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONF, None) or checkpoint_dir
    if scratch_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SCRATCH_DIR_CONF} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="forgepulse-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return files.join_path(get_scratch_dir(spark), f"{prefix}-{uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate, truncating its lineage to avoid recomputation on reuse."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but uses Parquet, which suits large data and gives Spark size stats."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a scratch subdirectory and delete it when the context exits."""
    temp_dir = new_scratch_path(spark, prefix)
    fs, path = files.resolve(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``stage`` function for iterative computations. Its files are deleted on exit."""
    with temporary_folder(spark, "steps") as staging_dir:
        yield lambda rows: _write_and_reload(
            rows, files.join_path(staging_dir, uuid4().hex)
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))
