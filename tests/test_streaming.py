"""Streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

import os
from collections import Counter
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forgepulse.errors import WriteConflictError
from forgepulse.functions.precision import achieved_tolerance, moments
from forgepulse.functions.times import parse_event_time, hour_of_day
from forgepulse.operators import commits, rankings
from forgepulse.operators.sessions import push_sessions
from forgepulse.operators.timing import select_timed_repo_events
from forgepulse.schema import DELIVERY_SCHEMA, EVENT_SCHEMA
from forgepulse.sources import dataset
from forgepulse.streaming import aggregates, ingest, routing, sessions, trending
from forgepulse.streaming.runner import read_event_stream
from tests.builders import (
    make_arrow_table,
    iso_timestamp,
    with_delivered_at,
    make_event,
    make_datetime,
    make_push_event,
    shuffles_kept_rows,
    stop_before_publishing,
    write_archive,
    written_plans,
)
from tests.compare import assert_rows, collect_tuples


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes rows to a new source file and runs a job to completion."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def write_and_run(rows, job, *tables, schema=EVENT_SCHEMA):
        pq.write_table(
            make_arrow_table(rows, schema),
            landing_dir / f"{next(file_counter)}.parquet",
        )
        job(
            read_event_stream(spark, str(landing_dir), schema, files_per_batch=1),
            *tables,
        ).awaitTermination()

    return write_and_run


@pytest.fixture
def log(spark, awkward_dir):
    return dataset.events(spark, awkward_dir)


@pytest.fixture
def stream_log(feed, log, tmp_path):
    """Return a function that streams the log through a job, crashing before and after a commit."""
    rows = log.toArrow().to_pylist()

    def run_with_crashes(job, *tables):
        feed(rows[:700], job, *tables)
        remove_last_checkpoint_commit(tmp_path)
        with stop_before_publishing(tables[-1]), pytest.raises(StreamingQueryException):
            feed(rows[700:], job, *tables)
        feed([], job, *tables)
        return tables[-1].read()

    return run_with_crashes


def remove_last_checkpoint_commit(base_dir):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    (commit_log,) = base_dir.glob("*/_checkpoint/commits")
    last_commit = max(commit_log.glob("[0-9]"))
    for path in commit_log.glob(f"*{last_commit.name}*"):
        path.unlink()


def test_hourly_commits(stream_log, log, table):
    result_df = stream_log(aggregates.maintain_hourly_commits, table)
    assert_rows(
        result_df.drop("hour_number"), collect_tuples(commits.hourly_commit_counts(log))
    )


@pytest.mark.parametrize(
    "job", [aggregates.maintain_hourly_commits, sessions.maintain_push_sessions]
)
def test_late_push_rewrites_only_its_partition_and_merges_only_its_key(
    feed, table, job
):
    initial_events = [
        make_push_event(1, time=iso_timestamp("10:00")),
        make_push_event(2, time=iso_timestamp("12:00")),
        make_push_event(3, "b", iso_timestamp("10:00")),
    ]
    feed(initial_events, job, table)
    files_before = set(table.read().inputFiles())
    with written_plans() as plans:
        feed([make_push_event(4, time=iso_timestamp("10:30"), size=5)], job, table)
    assert (len(files_before), len(files_before & set(table.read().inputFiles()))) == (
        2,
        1,
    )
    assert not shuffles_kept_rows(*plans)
    assert sorted(row[-2] for row in collect_tuples(table.read())) == [1, 1, 6]


def test_scorecard(stream_log, log, table):
    stream_log(aggregates.maintain_scorecard, table)
    assert_rows(
        aggregates.read_scorecard(table), collect_tuples(rankings.repo_scorecard(log))
    )


def test_batch_writes_only_changed_repos_until_compaction(spark, feed, table):
    def run_batch_and_count_written_rows(num_repos):
        files_before = set(table.read().inputFiles()) if table.is_finished() else set()
        pushes = [make_push_event(n, f"r{n}") for n in range(num_repos)]
        feed(pushes * 2, aggregates.maintain_scorecard, table)
        return spark.read.parquet(
            *set(table.read().inputFiles()) - files_before
        ).count()

    assert [run_batch_and_count_written_rows(size) for size in (3_000, 100, 100)] == [
        3_000,
        100,
        100,
    ]
    push_counts_df = (
        aggregates.read_scorecard(table).groupBy("number_of_pushes").count()
    )
    assert_rows(push_counts_df, [(6, 100), (2, 2_900)])
    assert run_batch_and_count_written_rows(2_900) == table.read().count() == 3_000


def test_wordcount_precision(stream_log, log, table, other_table):
    stats_df = stream_log(aggregates.maintain_wordcount_precision, other_table, table)
    wordcounts_df = commits.commit_wordcounts(
        log, carry=["id", hour_of_day(parse_event_time()).alias("hour")]
    )
    expected = collect_tuples(
        wordcounts_df.groupBy("hour")
        .agg(*moments(commits.WORDCOUNT))
        .select("*", achieved_tolerance())
    )
    assert_rows(
        stats_df, [(*row, row[-1] is not None and row[-1] <= 0.2) for row in expected]
    )
    assert_rows(other_table.read(), collect_tuples(wordcounts_df))


def test_trending(stream_log, log, table, other_table):
    counts = Counter(
        (
            time.replace(minute=0, second=0, microsecond=0)
            - timedelta(hours=time.hour % 6 + offset),
            name,
        )
        for name, time in collect_tuples(select_timed_repo_events(log))
        for offset in (0, 6, 12, 18)
    )
    expected = []
    for start in {start for start, _ in counts}:
        ranked = sorted(
            (-num_events, name)
            for (window, name), num_events in counts.items()
            if window == start
        )
        expected += [
            (start, rank, name, -neg_count)
            for rank, (neg_count, name) in enumerate(ranked[:15], start=1)
        ]
    assert_rows(stream_log(trending.maintain_trending, other_table, table), expected)


def test_late_event_reranks_affected_windows_using_adjacent_days(
    feed, table, other_table
):
    initial_events = [
        make_event(day, "X", "a", iso_timestamp("12:00", day)) for day in (4, 6, 20)
    ]
    feed(initial_events, trending.maintain_trending, other_table, table)
    feed(
        [
            make_event(1, "X", "a", iso_timestamp("01:00", 5)),
            make_event(2, "X", "a", iso_timestamp("23:00", 5)),
        ],
        trending.maintain_trending,
        other_table,
        table,
    )
    counts = dict(
        collect_tuples(table.read().select("window_start", "number_of_events"))
    )
    assert sum(counts.values()) == 5 * 4
    assert (
        counts[make_datetime("06:00", 4)]
        == counts[make_datetime("00:00", 5)]
        == counts[make_datetime("18:00", 5)]
        == 2
    )


def test_sessions(stream_log, log, table):
    result_df = stream_log(sessions.maintain_push_sessions, table)
    assert_rows(result_df.drop("end_hour"), collect_tuples(push_sessions(log)))


def test_late_push_merges_two_sessions_across_midnight(feed, table):
    feed(
        [
            make_push_event(1, time=iso_timestamp("23:20", 4)),
            make_push_event(2, time=iso_timestamp("00:20", 5)),
        ],
        sessions.maintain_push_sessions,
        table,
    )
    assert table.read().count() == 2
    feed(
        [make_push_event(3, time=iso_timestamp("23:50", 4), size=None)],
        sessions.maintain_push_sessions,
        table,
    )
    assert_rows(
        table.read().drop("end_hour"),
        [("a/x", "ann", make_datetime("23:20", 4), make_datetime("00:20", 5), 3, 2)],
    )


def test_deduplicates_across_restarts(feed, log, table, tmp_path):
    rows = log.toArrow().to_pylist()
    feed(rows[:700], ingest.append_first_copies, table)
    remove_last_checkpoint_commit(tmp_path)
    feed(rows[700:], ingest.append_first_copies, table)
    assert (
        table.read().orderBy("id").collect() == log.distinct().orderBy("id").collect()
    )


def test_archive_files_are_ingested_exactly_once(table, tmp_path):
    # The truncated JSON line is synthetic test data.
    source = write_archive(
        tmp_path / "source",
        {
            "0.json.gz": [make_push_event(1), "", '{"id": '],
            "1.json": [make_push_event(1)],
        },
    )
    ingest.start_streaming_ingest(source, table, files_per_batch=1).awaitTermination()
    remove_last_checkpoint_commit(tmp_path)
    write_archive(tmp_path / "source", {"2.json.gz": [make_push_event(2, size=7)]})
    ingest.start_streaming_ingest(source, table).awaitTermination()
    assert_rows(
        table.read().select("id", "payload.size"),
        [(1, 1), (1, 1), (2, 7), (None, None)],
    )


def test_glob_characters_in_file_name_do_not_duplicate_other_files(table, tmp_path):
    source = write_archive(
        tmp_path / "source",
        {"0.json": [make_push_event(1)], "0 [copy].json": [make_push_event(2)]},
    )
    ingest.start_streaming_ingest(source, table).awaitTermination()
    assert_rows(table.read().select("id"), [(1,), (2,)])


def test_late_file_with_old_mtime_is_ingested(table, tmp_path):
    source = write_archive(tmp_path / "source", {"new.json": [make_push_event(1)]})
    ingest.start_streaming_ingest(source, table).awaitTermination()
    write_archive(tmp_path / "source", {"old.json": [make_push_event(2)]})
    old_mtime = (
        os.path.getmtime(f"{source}/new.json") - timedelta(days=365).total_seconds()
    )
    os.utime(f"{source}/old.json", (old_mtime, old_mtime))
    ingest.start_streaming_ingest(source, table).awaitTermination()
    assert_rows(table.read().select("id"), [(1,), (2,)])


def test_stream_rejects_table_written_by_batch_job(spark, feed, table):
    table.write(spark.range(1))
    with pytest.raises(WriteConflictError):
        feed([make_push_event(1)], ingest.append_first_copies, table)


def test_watermarks_survive_restarts_regardless_of_batch_boundaries(
    feed, table, other_table
):
    def run_batch(*rows):
        deliveries = [
            with_delivered_at(make_push_event(0, time=time), hour)
            for hour, time in rows
        ]
        feed(
            deliveries,
            routing.route_late_events,
            table,
            other_table,
            schema=DELIVERY_SCHEMA,
        )

    run_batch(
        (0, "junk"),
        (1, iso_timestamp("10:00")),
        (2, iso_timestamp("08:59:59")),
        (2, iso_timestamp("20:00")),
    )
    with stop_before_publishing(table), pytest.raises(StreamingQueryException):
        run_batch((2, iso_timestamp("09:00")), (2, None), (3, iso_timestamp("12:00")))
    run_batch((4, iso_timestamp("19:00")))

    expected = [
        (make_datetime("00:00", 18), None, 0, 0, 1),
        (make_datetime("01:00", 18), None, 1, 0, 0),
        (make_datetime("02:00", 18), make_datetime("09:00"), 2, 1, 1),
        (make_datetime("03:00", 18), make_datetime("19:00"), 0, 1, 0),
        (make_datetime("04:00", 18), make_datetime("19:00"), 1, 0, 0),
    ]
    assert_rows(routing.routing_summary(table, other_table), expected)
    assert (table.read().count(), other_table.read().count()) == (4, 4)


def test_stream_rejects_table_written_by_another_stream(feed, table):
    feed([make_push_event(1)], aggregates.maintain_scorecard, table)
    assert (
        table.notes()["stream"]
        in Path(table.location, "_checkpoint", "metadata").read_text()
    )
    table.append(table.read().limit(0), {"stream": "made-up id of another stream"})
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feed([make_push_event(2)], aggregates.maintain_scorecard, table)


def test_starting_stream_preserves_session_config(spark, feed, table):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    original_value = spark.conf.get(config_key)
    feed([make_push_event(1)], ingest.append_first_copies, table)
    assert spark.conf.get(config_key) == original_value
