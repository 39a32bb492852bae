import pyarrow.parquet as pq
import pytest

from forgepulse import cli
from forgepulse.schema import DELIVERY_SCHEMA
from forgepulse.sources.tables import Table
from tests.builders import (
    make_arrow_table,
    with_delivered_at,
    pull_request,
    make_push_event,
    write_archive,
)
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory containing the prepared tables and their raw archive in ``source``."""
    root = tmp_path_factory.mktemp("cli")
    events = [
        make_push_event(1, size=2),
        make_push_event(2, size=4) | {"public": True},
        pull_request(3, base=("Go",)),
    ]
    cli.main(
        ["prepare", write_archive(root / "source", {"0.json.gz": events}), str(root)],
        spark,
    )
    return root


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_report_and_sql_commands_query_prepared_events(run, folder):
    events_dir = folder / "events"
    assert "|Go|1|" in run(
        "report", events_dir, "--title", "Language popularity - PR counts"
    )
    assert "|2|Eventtypecounts|1|PushEvent|2|" in run(
        "report", events_dir, "--first", 1
    )
    assert "|6|" in run("sql", events_dir, "SELECT sum(payload.size) FROM events")


def test_missing_table_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="There is no table at"):
        run("report", tmp_path / "absent")


def test_estimate_and_accuracy_commands_query_prepared_tables(run, folder):
    estimate_output = run(
        "estimate",
        folder / "events",
        "payload.size",
        "--by",
        "kind=lower(type)",
        "--key",
        "id",
    )
    assert "|pushevent|3.0|2|2|" in estimate_output
    accuracy_output = run(
        "accuracy", "hourly", folder / "hourly_commit_count", "--metric-rows"
    )
    assert "|0|population_mean|6.0|" in accuracy_output


def test_describe_ingest_and_compact_commands(run, folder, tmp_path):
    assert "|public|boolean|" in run("describe", folder / "source")
    assert "1newfiles" in run("ingest", folder / "source", tmp_path / "events")
    assert "/events/v1-" in run("compact", tmp_path / "events")
    assert "0newfiles" in run("ingest", folder / "source", tmp_path / "events")


def test_new_files_incrementally_extend_prepared_tables(spark, run, tmp_path):
    source_dir = write_archive(
        tmp_path / "source", {"0.json": [make_push_event(1, size=2)]}
    )
    run("prepare", source_dir, tmp_path)
    write_archive(tmp_path / "source", {"1.json": [make_push_event(2, size=5)]})
    assert "1newfiles" in run("ingest", source_dir, tmp_path / "events")
    with pytest.raises(SystemExit, match="lags"):
        run("accuracy", "hourly", tmp_path / "hourly_commit_count")
    assert "|hourly_commit_count|1|7.0|" in run("extend", source_dir, tmp_path)
    data_dirs = run("locate", tmp_path / "events").split()
    assert_rows(spark.read.parquet(*data_dirs).select("id"), [(1,), (2,)])


def test_define_command_does_not_require_a_table(run):
    assert "type='ForkEvent'" in run("define", "Repo popularity - fork counts")
    with pytest.raises(SystemExit, match="No report is titled"):
        run("define", "No such report")


def test_merge_accepts_deliveries_missing_extra_archive_columns(
    spark, run, folder, tmp_path
):
    pq.write_table(
        make_arrow_table(
            [with_delivered_at(make_push_event(1, size=9), 6)], DELIVERY_SCHEMA
        ),
        tmp_path / "new",
    )
    run("merge", folder / "events", tmp_path / "new", tmp_path / "merged")
    merged = Table(spark, str(tmp_path / "merged")).read()
    assert_rows(
        merged.select("id", "payload.size", "public"),
        [(1, 9, None), (2, 4, True), (3, None, None)],
    )


def test_streams_can_be_chained(spark, run, folder, tmp_path):
    run("stream", "archive", folder / "source", tmp_path)
    run("stream", "hourly", tmp_path / "events", tmp_path)
    assert_rows(
        Table(spark, str(tmp_path / "hourly_commit_count"))
        .read()
        .select("commit_count"),
        [(6,)],
    )


def test_run_command_writes_query_result_to_parquet(spark, run, sample_dir, tmp_path):
    run("run", "top_languages", sample_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 15
