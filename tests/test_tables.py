from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from forgepulse.errors import (
    MissingTableError,
    SchemaConflictError,
    UnfinishedTableError,
    WriteConflictError,
)
from forgepulse.plans.upsert import upsert
from forgepulse.sources import files, scratch
from forgepulse.sources.tables import Table
from tests.builders import (
    SimulatedCrash,
    get_file_mtimes,
    make_dataframe,
    stop_before_publishing,
)
from tests.compare import assert_rows, records

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def test_missing_table_cannot_be_read(table):
    assert not table.is_finished()
    with pytest.raises(MissingTableError):
        table.read()


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_string_partition_values_round_trip(spark, tmp_path, table_format):
    partition_values = [
        None,
        "",
        "~",
        "~x",
        "__HIVE_DEFAULT_PARTITION__",
        "a/b=c%[*]",
        "007",
        "A ",
        "é+",
    ]
    rows = list(zip(partition_values, range(len(partition_values))))
    table = Table(spark, (tmp_path / "table").as_uri(), table_format)
    table.write(make_dataframe(spark, rows, "kind string, n long"), partition_by="kind")
    assert_rows(table.read(), rows)


def test_materialize_rebuilds_only_on_refresh(spark, table):
    assert table.materialize(lambda: spark.range(2))
    mtimes_before = get_file_mtimes(table.location)
    mock_build = Mock()
    assert not table.materialize(mock_build)
    mock_build.assert_not_called()
    assert get_file_mtimes(table.location) == mtimes_before

    snapshot_df = table.read()
    assert table.materialize(lambda: spark.range(5, 6), refresh=True)
    assert_rows(table.read(), [(5,)])
    assert_rows(snapshot_df, [(0,), (1,)])


def test_partially_written_table_is_unreadable_and_gets_rebuilt(spark, table):
    with stop_before_publishing(table), pytest.raises(SimulatedCrash):
        table.write(spark.range(3))
    with pytest.raises(UnfinishedTableError):
        table.read()
    assert table.materialize(lambda: spark.range(1))
    assert_rows(table.read(), [(0,)])


def test_failed_refresh_preserves_existing_rows(spark, table):
    table.write(spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        table.write(spark.range(9).where(raise_error("made-up failure").isNull()))
    assert_rows(table.read(), [(0,)])


def test_preexisting_files_are_not_read_or_modified(spark, table):
    no_marker_writer = spark.range(7).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(table.location)
    mtimes_before = get_file_mtimes(table.location)
    assert table.materialize(lambda: spark.range(1))
    assert_rows(table.read(), [(0,)])
    assert mtimes_before.items() <= get_file_mtimes(table.location).items()
    assert table.unused_folders() == []


def test_externally_written_table_is_read_only(spark, table):
    spark.range(2).write.parquet(table.location)
    assert_rows(table.read(), [(0,), (1,)])
    assert not table.materialize(Mock())
    with pytest.raises(WriteConflictError):
        table.write(spark.range(1))


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    files.publish_text(spark, str(tmp_path), "note", "first")
    with pytest.raises(WriteConflictError):
        files.publish_text(spark, str(tmp_path), "note", "second")
    assert files.read_text(spark, str(tmp_path / "note")) == "first"


def test_append_widens_nested_fields_and_changed_types(spark, table):
    old_schema = """id long,
        p struct<n: long, tag: long, box: struct<a: long>, items: array<struct<a: long>>>"""
    new_schema = "id long, p struct<n: double, tag: string, box: string, items: array<struct<b: long>>>"
    old_struct = {"n": 1, "tag": 2, "box": {"a": 3}, "items": [{"a": 4}, None]}
    new_struct = {"n": 0.5, "tag": "t", "box": "b", "items": [{"b": 5}]}
    table.append(make_dataframe(spark, [(1, old_struct), (2, None)], old_schema))
    table.append(make_dataframe(spark, [(3, new_struct)], new_schema))
    table.append(make_dataframe(spark, [(4, old_struct)], old_schema))

    widened_old = {
        "n": 1.0,
        "tag": "2",
        "box": '{"a":3}',
        "items": [{"a": 4, "b": None}, None],
    }
    widened_new = {**new_struct, "items": [{"a": None, "b": 5}]}
    actual = [row["p"] for row in records(table.read().orderBy("id"))]
    assert actual == [widened_old, None, widened_new, widened_old]


def test_upsert_inserts_updates_moves_and_deletes_in_affected_partitions_only(
    spark, table
):
    schema = "key string, value long, day date"
    sunday = date(2024, 3, 3)
    initial_rows = [
        ("a", 1, MONDAY),
        (None, 2, MONDAY),
        ("moved", 3, None),
        ("other", 4, sunday),
    ]
    table.write(make_dataframe(spark, initial_rows, schema), partition_by="day")
    sunday_files = {path for path in table.read().inputFiles() if "2024-03-03" in path}

    updates_df = make_dataframe(
        spark, [(None, 20, MONDAY), ("moved", 30, TUESDAY)], schema
    )
    affected_partitions = upsert(
        table,
        updates_df,
        ["key"],
        remove=make_dataframe(spark, [("moved", 0, None)], schema),
    )

    assert set(affected_partitions) == {"2024-03-04", "2024-03-05", None}
    expected = [
        ("a", 1, MONDAY),
        (None, 20, MONDAY),
        ("moved", 30, TUESDAY),
        ("other", 4, sunday),
    ]
    assert_rows(table.read(), expected)
    assert sunday_files < set(table.read().inputFiles())
    unused_dirs = sorted(Path(directory).name for directory in table.unused_folders())
    assert unused_dirs == ["by_day=2024-03-04", "by_day=__HIVE_DEFAULT_PARTITION__"]


def test_data_locations_expose_current_rows_to_plain_parquet_reader(spark, table):
    schema = "key string, day date, value long"
    with pytest.raises(MissingTableError):
        table.data_locations()
    with stop_before_publishing(table), pytest.raises(SimulatedCrash):
        table.write(make_dataframe(spark, [("half", MONDAY, 0)], schema))
    with pytest.raises(UnfinishedTableError):
        table.data_locations()

    table.write(make_dataframe(spark, [("replaced", MONDAY, 0)], schema))
    table.write(
        make_dataframe(spark, [("a", MONDAY, 1), ("b", None, 2)], schema),
        partition_by="day",
    )
    upsert(
        table,
        make_dataframe(spark, [("a", MONDAY, 10), ("c", TUESDAY, 3)], schema),
        ["key"],
    )
    expected = [("a", MONDAY, 10), ("b", None, 2), ("c", TUESDAY, 3)]
    assert_rows(spark.read.parquet(*table.data_locations()), expected)

    table.append(
        make_dataframe(spark, [("d", None, 0.5)], "key string, day date, value double")
    )
    with pytest.raises(SchemaConflictError):
        table.data_locations()
    table.compact()
    assert_rows(
        spark.read.parquet(*table.data_locations()), [*expected, ("d", None, 0.5)]
    )


def test_compaction_preserves_rows_and_metadata(spark, table):
    for batch in range(3):
        table.append(spark.range(batch, batch + 1), {"batch": batch})
    table.compact()
    assert_rows(table.read(), [(0,), (1,), (2,)])
    assert (len(table.read().inputFiles()), table.notes()) == (1, {"batch": 2})


def test_delta_tables_use_delta_transaction_log(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), "delta")
    mock_df = Mock()
    assert table.materialize(lambda: mock_df)
    assert mock_df.write.save.call_args.args[:2] == (table.location, "delta")
    (tmp_path / "table" / "_delta_log").mkdir(parents=True)
    assert not table.is_finished()
    (tmp_path / "table" / "_delta_log" / f"{0:020}.json").write_text("{}")
    assert table.is_finished()
    with pytest.raises(ValueError, match="file format"):
        table.append(mock_df)


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(scratch.new_scratch_path(spark, "x")).parent == checkpoint_dir


def test_temporary_stages_clean_up_only_their_own_files(spark):
    staged_df = scratch.stage(spark.range(2))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.temporary_stages(spark) as stage:
        assert stage(spark.range(3)).count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert staged_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_scratch_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
