"""Run this library's Python code on Arrow batches inside executor tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources import files
from forgepulse.sources.scratch import new_scratch_path

_contexts_with_library = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str, **kwargs
) -> DataFrame:
    """Call ``func(batches, **kwargs)`` on the Arrow batches of every partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(partial(func, **kwargs), schema)


def ship_library(spark: SparkSession) -> None:
    """Zip this library and distribute it to the executors, once per SparkContext.

    Skipped when running from an archive, which was already submitted with the job.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs, path = files.resolve(spark, new_scratch_path(spark, "library") + ".zip")
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(fs.makeQualified(path).toUri().toString())
    _contexts_with_library.add(sc)
