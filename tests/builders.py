"""Test helpers for building synthetic events and archives and for injecting failures."""

import gzip
import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.schema import EVENT_SCHEMA
from forgepulse.sources import files
from forgepulse.sources.tables import Table


def iso_timestamp(time_of_day: str, day: int = 4) -> str:
    """Return a March 2024 timestamp in the ISO 8601 format used by events."""
    return f"2024-03-{day:02}T{time_of_day}{':00' if len(time_of_day) == 5 else ''}Z"


def make_datetime(time_of_day: str, day: int = 4) -> datetime:
    """Return a March 2024 timestamp as a naive UTC datetime, for comparison with results."""
    return datetime.fromisoformat(iso_timestamp(time_of_day, day)).replace(tzinfo=None)


def make_event(
    id, type, repo="a/x", time=iso_timestamp("00:00"), login="ann", **payload
) -> dict:
    return {
        "id": id,
        "type": type,
        "created_at": time,
        "actor": {"login": login},
        "repo": {"name": repo},
        "payload": payload,
    }


def make_push_event(
    id, repo="a/x", time=iso_timestamp("00:00"), size=1, messages=("fix",), login="ann"
) -> dict:
    commits = (
        None if messages is None else [{"message": message} for message in messages]
    )
    return make_event(id, "PushEvent", repo, time, login, size=size, commits=commits)


def pull_request(
    id,
    repo="a/x",
    time=iso_timestamp("00:00"),
    action="opened",
    base=(),
    type="PullRequestEvent",
    **fields,
) -> dict:
    """Build a pull request event.

    ``base`` is a tuple of the base repository's language, fork count and open issue count.
    """
    base_repo = dict(zip(("language", "forks_count", "open_issues_count"), base))
    pull_request = {"number": 1, "base": {"repo": base_repo}, **fields}
    return make_event(id, type, repo, time, action=action, pull_request=pull_request)


def make_fork_event(id, repo, forkee) -> dict:
    return make_event(id, "ForkEvent", repo, forkee={"full_name": forkee})


def with_delivered_at(row: dict, hour: int) -> dict:
    return {**row, "delivered_at": datetime(2024, 3, 18, hour, tzinfo=UTC)}


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list, schema: StructType | str = EVENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dictionaries, or from tuples if the schema is a DDL string."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
        rows = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_archive(directory: Path, lines_by_file: dict[str, list[dict | str]]) -> str:
    """Write files of events or raw lines, compressing those whose name ends in ``.gz``."""
    directory.mkdir(exist_ok=True)
    for name, lines in lines_by_file.items():
        serialized_lines = [
            line if isinstance(line, str) else json.dumps(line) for line in lines
        ]
        data = "".join(f"{text}\n" for text in serialized_lines).encode()
        (directory / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return str(directory)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file in a directory tree."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_publishing(table: Table) -> Iterator[None]:
    """Fail any write to the table after its data files are written but before they are committed."""
    original_publish = files.publish_text

    def failing_publish(
        spark: SparkSession, directory: str, name: str, text: str
    ) -> None:
        if Path(directory).parent == Path(table.location):
            raise SimulatedCrash(table.location)
        original_publish(spark, directory, name, text)

    with patch.object(files, "publish_text", failing_publish):
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to any table inside the block."""
    plans, original_add = [], Table._add

    def recording_add(table: Table, base: object, df: DataFrame, *args: object) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_add(table, base, df, *args)

    with patch.object(Table, "_add", recording_add):
        yield plans


def shuffles_kept_rows(plan: str) -> bool:
    """Return whether an upsert shuffles the existing rows it retains (the plan's first scan)."""
    return "Exchange" in plan.partition("FileScan")[0]
