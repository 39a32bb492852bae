"""Test that applying deliveries is order-independent, idempotent and safe to retry on failure."""

from datetime import date

import pytest

from forgepulse.plans import deliveries
from forgepulse.schema import DELIVERY_SCHEMA
from tests.builders import (
    SimulatedCrash,
    iso_timestamp,
    with_delivered_at,
    make_event,
    make_dataframe,
    make_datetime,
    make_push_event,
    shuffles_kept_rows,
    stop_before_publishing,
    written_plans,
)
from tests.compare import assert_rows

EVENTS = [
    make_push_event(1, "a/x", iso_timestamp("10:00", day=4), 1, ["one"]),
    make_push_event(1, "a/x", iso_timestamp("10:00", day=4), 1, ["one"]),
    make_push_event(2, "a/x", iso_timestamp("10:00", day=5), 2, ["one two"]),
    make_push_event(3, None, "junk", 4, ["a b c"]),
    make_push_event(4, None, None, 8, ["a b c d"]),
]
EARLIER_DELIVERIES = [
    with_delivered_at(
        make_push_event(2, "b/y", iso_timestamp("11:00", day=6), 20, ["a"]), hour=6
    ),
    with_delivered_at(
        make_push_event(5, "a/x", iso_timestamp("12:00", day=7), 50, ["a"]), hour=6
    ),
]
LATER_DELIVERIES = [
    with_delivered_at(
        make_push_event(2, "a/x", iso_timestamp("12:30", day=7), None, ["a b c d e"]),
        hour=12,
    ),
    with_delivered_at(make_event(3, "WatchEvent", None, "junk"), hour=12),
    with_delivered_at(
        make_push_event(5, "a/x", iso_timestamp("12:00", day=7), 500, ["a b"]), hour=12
    ),
]

DELIVERY_ORDERS = {
    "in order": [EARLIER_DELIVERIES, LATER_DELIVERIES],
    "reversed and replayed": [LATER_DELIVERIES + LATER_DELIVERIES, EARLIER_DELIVERIES],
}


@pytest.fixture(params=DELIVERY_ORDERS)
def apply_all(request, spark, table):
    """Return a helper that applies both batches in turn, retrying the first after a crash."""
    if request.param != "in order":
        request.getfixturevalue("nothing_fits_a_broadcast")

    def apply_batches(apply_batch):
        first_batch, second_batch = (
            make_dataframe(spark, rows, DELIVERY_SCHEMA)
            for rows in DELIVERY_ORDERS[request.param]
        )
        unaffected_files = {
            path for path in table.read().inputFiles() if "2024-03-04" in path
        }
        with stop_before_publishing(table), pytest.raises(SimulatedCrash):
            apply_batch(first_batch)
        apply_batch(first_batch)
        apply_batch(second_batch)
        assert unaffected_files and unaffected_files < set(table.read().inputFiles())

    return apply_batches


def test_merge_upserts_latest_event_version(spark, table, apply_all):
    deliveries.init_event_table(make_dataframe(spark, EVENTS), table)
    apply_all(lambda batch: deliveries.merge_deliveries(table, batch))
    delivered_at = make_datetime("12:00", day=18)
    expected = [
        (1, 1, None, "kept"),
        (2, None, delivered_at, "replaced"),
        (3, None, delivered_at, "replaced"),
        (4, 8, None, "kept"),
        (5, 500, delivered_at, "inserted"),
    ]
    assert_rows(
        table.read().select("id", "payload.size", "delivered_at", "status"), expected
    )
    assert (
        deliveries.merge_deliveries(
            table,
            make_dataframe(
                spark, EARLIER_DELIVERIES + LATER_DELIVERIES, DELIVERY_SCHEMA
            ),
        )
        == []
    )


def test_hourly_counts_reflect_corrected_pushes(spark, table, apply_all):
    deliveries.init_hourly_table(make_dataframe(spark, EVENTS), table)
    apply_all(lambda batch: deliveries.update_hourly_table(table, batch))
    expected = [
        ("a/x", make_datetime("10:00"), 1),
        ("a/x", make_datetime("12:00", day=7), 500),
        (None, None, 8),
    ]
    assert_rows(table.read().drop("event_date"), expected)


def test_backfill_moves_pushes_between_dates_and_clears_emptied_partition(
    spark, table, apply_all
):
    events = make_dataframe(spark, EVENTS)
    deliveries.init_wordcount_table(events, table)
    apply_all(lambda batch: deliveries.backfill_wordcount_table(table, events, batch))
    monday = date(2024, 3, 4)
    thursday = date(2024, 3, 7)
    expected = [
        (1, monday, 1.0),
        (2, thursday, 5.0),
        (4, None, 4.0),
        (5, thursday, 2.0),
    ]
    assert_rows(table.read(), expected)


def test_initial_load_shuffles_once_and_merge_does_not_shuffle_unchanged_rows(
    spark, table
):
    with written_plans() as plans:
        deliveries.init_event_table(make_dataframe(spark, EVENTS), table)
        deliveries.merge_deliveries(
            table, make_dataframe(spark, EARLIER_DELIVERIES, DELIVERY_SCHEMA)
        )
    init_plan, merge_plan = plans
    assert init_plan.count("Exchange") == 1 and not shuffles_kept_rows(merge_plan)


def test_hourly_update_does_not_shuffle_unchanged_table_or_ledger_rows(spark, table):
    deliveries.init_hourly_table(make_dataframe(spark, EVENTS), table)
    with written_plans() as plans:
        deliveries.update_hourly_table(
            table, make_dataframe(spark, EARLIER_DELIVERIES, DELIVERY_SCHEMA)
        )
    assert len(plans) == 2 and not any(map(shuffles_kept_rows, plans))
    assert not any("payload" in plan for plan in plans)
