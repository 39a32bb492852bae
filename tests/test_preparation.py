"""Tests for the ingestion and preparation jobs. The malformed lines are synthetic test data."""

import json
from unittest.mock import patch

import pytest

from forgepulse.errors import MissingSourceError, StaleTableError, UnfinishedTableError
from forgepulse.plans import ingest
from forgepulse.plans.preparation import (
    Warehouse,
    control_totals,
    extend_tables,
    prepare_tables,
    require_up_to_date,
    store_commit_wordcounts,
)
from forgepulse.schema import EVENT_SCHEMA
from forgepulse.sources import archive
from tests.builders import (
    SimulatedCrash,
    iso_timestamp,
    make_event,
    get_file_mtimes,
    make_dataframe,
    make_datetime,
    make_push_event,
    stop_before_publishing,
    write_archive,
    written_plans,
)
from tests.compare import assert_rows, records

ARCHIVE = {
    "2024-03-04-0.json.gz": [
        make_push_event(1, size=2, messages=["a b"]) | {"public": True},
        "cut {",
        "",
    ],
    "2024-03-04-1.json": [
        make_push_event(2, time=iso_timestamp("01:30"), size=3),
        make_push_event(2, time=iso_timestamp("01:30"), size=3),
    ],
}
EXPECTED_HOURLY_ROWS = [
    ("a/x", make_datetime("00:00"), 2),
    ("a/x", make_datetime("01:00"), 6),
]


@pytest.fixture
def source(tmp_path):
    return write_archive(tmp_path / "source", ARCHIVE)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.under(spark, str(tmp_path / "warehouse"))


def test_rerun_is_noop_but_still_requires_source(source, warehouse, tmp_path):
    assert list(prepare_tables(source, warehouse).values()) == [True, True, True]
    mtimes_before = get_file_mtimes(tmp_path / "warehouse")
    assert list(prepare_tables(source, warehouse).values()) == [False, False, False]
    assert get_file_mtimes(tmp_path / "warehouse") == mtimes_before

    expected_totals = [
        ("events", 4, 3.0),
        ("commit_wordcount", 3, 4.0),
        ("hourly_commit_count", 2, 8.0),
    ]
    assert_rows(control_totals(warehouse), expected_totals)
    assert warehouse.events.read().where("public").count() == 1
    with pytest.raises(MissingSourceError):
        prepare_tables(str(tmp_path / "absent"), warehouse)


def test_restart_rebuilds_only_incomplete_table_from_stored_events(
    source, warehouse, tmp_path
):
    with (
        stop_before_publishing(warehouse.hourly_commit_count),
        pytest.raises(SimulatedCrash),
    ):
        prepare_tables(source, warehouse)
    with pytest.raises(UnfinishedTableError):
        warehouse.hourly_commit_count.read()
    completed_table_mtimes = [
        get_file_mtimes(table.location) for table in warehouse[:2]
    ]
    write_archive(
        tmp_path / "source", {"2024-03-04-2.json": [make_push_event(3, size=100)]}
    )

    assert list(prepare_tables(source, warehouse).values()) == [False, False, True]
    assert_rows(warehouse.hourly_commit_count.read(), EXPECTED_HOURLY_ROWS)
    assert [
        get_file_mtimes(table.location) for table in warehouse[:2]
    ] == completed_table_mtimes


def test_refresh_rebuilds_all_tables_with_the_given_schema(source, warehouse, tmp_path):
    prepare_tables(source, warehouse)
    write_archive(
        tmp_path / "source",
        {"2024-03-04-2.json": [make_push_event(3, "b/y", size=100)]},
    )
    written_by_table = prepare_tables(
        source, warehouse, EVENT_SCHEMA, partition_by="type", refresh=True
    )
    assert all(written_by_table.values())
    assert "public" not in warehouse.events.read().columns
    assert_rows(
        warehouse.hourly_commit_count.read(),
        [*EXPECTED_HOURLY_ROWS, ("b/y", make_datetime("00:00"), 100)],
    )


def test_ingest_can_partition_by_type(source, table):
    stored_df = ingest.ingest_once(source, table, partition_by="type")
    assert_rows(stored_df.groupBy("type").count(), [("PushEvent", 3), (None, 1)])


def test_incremental_ingest_is_exactly_once_after_crash_and_evolves_schema(
    source, table, tmp_path
):
    assert ingest.ingest_new_files(source, table) == list(ARCHIVE)
    late_event = make_event(3, "PushEvent", signed=True) | {"public": "yes"}
    write_archive(
        tmp_path / "source", {"0 [late].json": [late_event], "blank.json": [""]}
    )
    with stop_before_publishing(table), pytest.raises(SimulatedCrash):
        ingest.ingest_new_files(source, table)
    assert table.read().count() == 4

    assert ingest.ingest_new_files(source, table) == ["0 [late].json", "blank.json"]
    mtimes_before = get_file_mtimes(table.location)
    assert ingest.ingest_new_files(source, table) == []
    assert get_file_mtimes(table.location) == mtimes_before
    existing_rows = [
        (1, None, "true"),
        (2, None, None),
        (2, None, None),
        (None, None, None),
    ]
    assert_rows(
        table.read().select("id", "payload.signed", "public"),
        [*existing_rows, (3, True, "yes")],
    )


def test_incremental_ingest_rejects_table_without_source_metadata(spark, source, table):
    table.write(make_dataframe(spark, [make_push_event(1)]))
    with pytest.raises(ValueError, match="no record"):
        ingest.ingest_new_files(source, table)


@pytest.mark.parametrize("schema", [None, EVENT_SCHEMA])
def test_incremental_ingest_after_refresh_skips_loaded_files(
    source, table, tmp_path, schema
):
    ingest.ingest_new_files(source, table)
    write_archive(tmp_path / "source", {"2024-03-04-2.json": [make_push_event(3)]})
    ingest.ingest_archive(source, table, schema, partition_by="type", refresh=True)
    write_archive(
        tmp_path / "source", {"2024-03-04-3.json": [make_push_event(4) | {"extra": 1}]}
    )
    assert ingest.ingest_new_files(source, table) == ["2024-03-04-3.json"]
    assert_rows(table.read().select("id"), [(1,), (2,), (2,), (3,), (4,), (None,)])
    assert ("extra" in table.read().columns) == (schema is None)


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_all_null_field_type_is_inferred_from_other_batches(
    table, other_table, tmp_path, order
):
    sparse_payload = {
        "release": None,
        "labels": [],
        "signed": None,
        "parts": [{"n": None}],
        "note": "text",
    }
    populated_payload = {
        "release": {"tag": "v1"},
        "labels": [{"name": "bug"}],
        "signed": True,
    }
    events = {
        "a": make_event(1, "X", **sparse_payload) | {"Type": None},
        "b": make_event(2, "X", **populated_payload, parts=[{"n": 1}], note=2)
        | {"Type": 3},
    }
    for name in order:
        source = write_archive(tmp_path / "source", {f"{name}.json": [events[name]]})
        ingest.ingest_new_files(source, table)
    full_load_df = ingest.ingest_once(source, other_table)
    assert table.read().schema == full_load_df.schema
    assert records(table.read().orderBy("id")) == records(full_load_df.orderBy("id"))
    fields_df = table.read().select("payload.release.tag", "payload.note")
    assert_rows(fields_df, [(None, "text"), ("v1", "2")])


def test_skewed_archive_is_decompressed_only_once(source, table, monkeypatch):
    monkeypatch.setattr(archive, "TEXT_BYTES_PER_TASK", 100)
    with (
        patch.object(
            archive, "infer_schema", wraps=archive.infer_schema
        ) as infer_schema_spy,
        written_plans() as plans,
    ):
        assert ingest.ingest_once(source, table).count() == 4
    assert all(
        path.endswith(".parquet")
        for path in infer_schema_spy.call_args.args[0].inputFiles()
    )
    assert "FileScan text" not in plans[0] and "Exchange" not in plans[0]


def test_stale_tables_are_detected_after_interrupted_refresh(
    source, warehouse, tmp_path
):
    prepare_tables(source, warehouse)
    write_archive(
        tmp_path / "source",
        {"2024-03-04-2.json": [make_push_event(3, "b/y", size=100)]},
    )
    with (
        stop_before_publishing(warehouse.commit_wordcount),
        pytest.raises(SimulatedCrash),
    ):
        prepare_tables(source, warehouse, refresh=True)
    assert_rows(control_totals(warehouse).select("row_count"), [(5,), (None,), (None,)])
    with pytest.raises(StaleTableError):
        require_up_to_date(warehouse.hourly_commit_count)

    assert list(prepare_tables(source, warehouse).values()) == [False, True, True]
    hourly_df = require_up_to_date(warehouse.hourly_commit_count).read()
    assert_rows(
        hourly_df, [*EXPECTED_HOURLY_ROWS, ("b/y", make_datetime("00:00"), 100)]
    )


def test_extend_tables_reads_only_new_events_and_recovers_from_crash(
    source, warehouse, tmp_path
):
    prepare_tables(source, warehouse)
    initial_revision = warehouse.events.revision()
    write_archive(
        tmp_path / "source",
        {
            "2024-03-04-2.json": [
                make_push_event(3, time=iso_timestamp("01:59"), size=100)
            ]
        },
    )
    with (
        stop_before_publishing(warehouse.hourly_commit_count),
        pytest.raises(SimulatedCrash),
    ):
        extend_tables(source, warehouse)
    assert_rows(warehouse.events.read_appended(initial_revision).select("id"), [(3,)])

    assert extend_tables(source, warehouse) == []
    expected_totals = [
        ("events", 5, 4.0),
        ("commit_wordcount", 4, 5.0),
        ("hourly_commit_count", 2, 108.0),
    ]
    assert_rows(control_totals(warehouse), expected_totals)
    mtimes_before = get_file_mtimes(tmp_path / "warehouse")
    assert extend_tables(source, warehouse) == []
    assert get_file_mtimes(tmp_path / "warehouse") == mtimes_before


def test_derived_table_without_lineage_is_rebuilt_when_events_change(source, warehouse):
    events_df = ingest.ingest_once(source, warehouse.events)
    store_commit_wordcounts(events_df, warehouse.commit_wordcount)
    assert not prepare_tables(source, warehouse)["commit_wordcount"]
    warehouse.events.append(events_df)
    assert prepare_tables(source, warehouse)["commit_wordcount"]
    assert warehouse.commit_wordcount.read().count() == 6


def test_nonblank_lines_are_accepted_or_quarantined_with_raw_text(spark, table):
    lines = [
        (1, "f", json.dumps(make_push_event(10))),
        (2, "f", "oops"),
        (3, "g", " "),
        (4, "g", "{}"),
    ]
    ingest.ingest_with_quarantine(
        make_dataframe(spark, lines, "line_id long, file_name string, line string"),
        table,
    )
    assert_rows(
        ingest.read_accepted_events(table).select("id", "payload.size"), [(10, 1)]
    )
    assert_rows(
        ingest.read_quarantined_lines(table),
        [(2, "f", "malformed", "oops"), (4, "g", "no_id", "{}")],
    )
