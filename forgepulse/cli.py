"""The command line: one subcommand for each job that a scheduler or an analyst would start."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from forgepulse.errors import ForgepulseError
from forgepulse.estimation import panels, tolerance
from forgepulse.estimation.iterative import estimate_mean_iteratively
from forgepulse.estimation.population import Population
from forgepulse.functions.draws import DEFAULT_SEED
from forgepulse.operators import catalogue
from forgepulse.plans import deliveries, preparation
from forgepulse.plans.ingest import ingest_new_files
from forgepulse.queries import (
    activity,
    commits,
    estimates,
    learning,
    networks,
    people,
    reports,
    storage,
)
from forgepulse.schema import DELIVERY_SCHEMA, EVENT_SCHEMA
from forgepulse.session import build_session
from forgepulse.sources import archive, files
from forgepulse.sources.tables import Table
from forgepulse.streaming import aggregates, ingest, routing, sessions, trending
from forgepulse.streaming.runner import RunOptions, read_event_stream

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

ESTIMATORS = {
    "once": tolerance.estimate_mean,
    "audit": tolerance.audit_mean,
    "rows": tolerance.rows_used,
    "iterative": estimate_mean_iteratively,
}
PANELS = {"wordcount": panels.wordcount_population, "hourly": panels.hourly_population}

# Each job over a stream of Parquet files: its function, its input and the tables that it keeps.
STREAMS = {
    "dedupe": (ingest.append_first_copies, EVENT_SCHEMA, ["distinct_events"]),
    "hourly": (
        aggregates.maintain_hourly_commits,
        EVENT_SCHEMA,
        ["hourly_commit_count"],
    ),
    "scorecard": (aggregates.maintain_scorecard, EVENT_SCHEMA, ["repo_scorecard"]),
    "wordcount": (
        aggregates.maintain_wordcount_precision,
        EVENT_SCHEMA,
        ["commit_wordcount", "wordcount_precision"],
    ),
    "trending": (
        trending.maintain_trending,
        EVENT_SCHEMA,
        ["slot_counts", "trending_repos"],
    ),
    "sessions": (sessions.maintain_push_sessions, EVENT_SCHEMA, ["push_sessions"]),
    "routing": (
        routing.route_late_events,
        DELIVERY_SCHEMA,
        ["timely_events", "late_events"],
    ),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one subcommand, and show or store its result."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forgepulse").setLevel(logging.INFO)
    spark = spark or build_session(options.master)
    try:
        result = options.command(spark, options)
    except ForgepulseError as error:
        raise SystemExit(f"forgepulse: {error}") from error
    if result is not None and options.output:
        result.write.save(options.output, options.format)
    elif result is not None:
        result.show(options.show, truncate=False)


def get_dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made jobs over a dataset folder, by name."""
    return {
        name: function
        for module in (
            reports,
            commits,
            estimates,
            activity,
            people,
            storage,
            networks,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the event table and its two derived tables from an archive; safe to rerun."""
    warehouse = preparation.Warehouse.under(spark, options.warehouse, options.format)
    schema = EVENT_SCHEMA if options.standard_fields else None
    written = preparation.prepare_tables(
        options.source, warehouse, schema, options.partition_by, options.refresh
    )
    was_written = col("table_name").isin([name for name in written if written[name]])
    return preparation.control_totals(warehouse).withColumn("written", was_written)


def _extend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the archive's new files to prepared tables, and update both derived tables."""
    warehouse = preparation.Warehouse.under(spark, options.warehouse, options.format)
    print(
        f"Ingested {len(preparation.extend_tables(options.source, warehouse))} new files"
    )
    return preparation.control_totals(warehouse)


def _locate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders from which any other tool can read a table's current rows."""
    print(*Table(spark, options.table, options.format).data_locations(), sep="\n")


def _define(spark: SparkSession, options: argparse.Namespace) -> None:
    """Say what a ranking report computes."""
    print(catalogue.find_report(options.title).definition())


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the archive's new files to an event table."""
    added = ingest_new_files(
        options.source, Table(spark, options.table, options.format)
    )
    print(f"Ingested {len(added)} new files")


def _describe(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List every field that occurs in an archive, with its type."""
    return archive.describe_archive(spark, options.source)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one ranking report over an event table, or all of them."""
    events = Table(spark, options.table, options.format).read()
    if options.title:
        return catalogue.run_report(events, options.title, options.first)
    return catalogue.run_catalogue(events, options.first).orderBy(
        "report_no", "position"
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over an event table."""
    events = Table(spark, options.table, options.format).read()
    return catalogue.run_sql(events, options.statement, options.view)


def _estimate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Estimate the mean of a numeric column to a relative tolerance."""
    groups = dict(
        group.split("=", 1) if "=" in group else (group, group) for group in options.by
    )
    by = {name: expr(expression) for name, expression in groups.items()}
    rows = preparation.require_up_to_date(
        Table(spark, options.table, options.format)
    ).read()
    population = Population(rows, options.column, by, options.key, options.seed)
    return ESTIMATORS[options.method](population, options.tolerance)


def _accuracy(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show an estimate over a derived table beside its exact mean."""
    table = preparation.require_up_to_date(Table(spark, options.table, options.format))
    population = PANELS[options.panel](table, options.seed)
    panel = panels.accuracy_panel(population, options.tolerance)
    return (
        panels.unpivot_metrics(panel, population.groups)
        if options.metric_rows
        else panel
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert deliveries into a merged event table, starting it from the events if it is new."""
    events, delivered, table = (
        Table(spark, location, options.format)
        for location in (options.events, options.deliveries, options.table)
    )
    deliveries.init_event_table(events.read(), table)
    print(f"Rewrote {len(deliveries.merge_deliveries(table, delivered.read()))} days")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite a table as few large files, and print the folders that it no longer uses."""
    table = Table(spark, options.table, options.format)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep tables in a target folder current from the files that land in a source folder."""

    def table(name: str) -> Table:
        return Table(spark, files.join_path(options.target, name), options.format)

    run = RunOptions(options.interval)
    if options.job == "archive":
        query = ingest.start_streaming_ingest(
            options.source, table("events"), options=run
        )
    else:
        job, schema, names = STREAMS[options.job]
        query = job(
            read_event_stream(spark, options.source, schema), *map(table, names), run
        )
    query.awaitTermination()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made jobs over a dataset folder."""
    return get_dataset_queries()[options.job](spark, options.data_dir)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgepulse")
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *locations: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        sub = subcommands.add_parser(
            command.__name__[1:], help=summary, description=summary
        )
        sub.set_defaults(command=command)
        for name, allowed in choices.items():
            sub.add_argument(
                name, choices=allowed, metavar=name, help=", ".join(allowed)
            )
        for name in locations:
            sub.add_argument(name)
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        sub.add_argument("--format", default="parquet", help="format of the tables")
        sub.add_argument("--output", help="store the result in this new folder")
        sub.add_argument("--show", type=int, default=50, help="rows to print otherwise")
        return sub

    prepare = add(_prepare, "source", "warehouse")
    prepare.add_argument(
        "--refresh", action="store_true", help="build finished tables again"
    )
    prepare.add_argument(
        "--standard-fields", action="store_true", help="discover no other fields"
    )
    prepare.add_argument(
        "--partition-by", help="column that divides the events, such as type"
    )

    add(_extend, "source", "warehouse")
    add(_ingest, "source", "table")
    add(_locate, "table")
    add(_define, "title")
    add(_describe, "source")
    add(_compact, "table")
    add(_merge, "events", "deliveries", "table")
    add(_sql, "table", "statement").add_argument("--view", default="events")
    add(_run, "data_dir", job=sorted(get_dataset_queries()))

    report = add(_report, "table")
    report.add_argument("--title", choices=catalogue.list_report_titles())
    report.add_argument("--first", type=int, help="only this many rows of each report")

    stream = add(_stream, "source", "target", job=["archive", *STREAMS])
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )

    estimate = add(_estimate, "table", "column")
    estimate.add_argument("--method", choices=ESTIMATORS, default="once")
    estimate.add_argument("--by", action="append", default=[], metavar="NAME[=SQL]")
    estimate.add_argument(
        "--key", action="append", default=[], help="column of a row's key"
    )
    accuracy = add(_accuracy, "table", panel=list(PANELS))
    accuracy.add_argument("--metric-rows", action="store_true")
    for sub in (estimate, accuracy):
        sub.add_argument("--tolerance", type=float, default=tolerance.DEFAULT_TOLERANCE)
        sub.add_argument("--seed", type=int, default=DEFAULT_SEED)
    return parser
