"""Dashboard queries: run one report by title, all reports at once, or ad hoc SQL."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from forgepulse.errors import UnknownReportError
from forgepulse.operators.ordering import (
    ranking_order,
    top_n_per_group,
    with_running_total,
)
from forgepulse.operators.rankings import REPORTS, Report
from forgepulse.sources.scratch import checkpoint, temporary_stages

_COLUMNS = ["report_no", "title", "position", "label", "measure"]
_REPORT_METADATA_SCHEMA = """struct<report_no: int, title: string, label_column: string, measure_column: string,
    row_limit: int, definition: string>"""


def list_report_titles() -> list[str]:
    """Return the report titles in catalogue order."""
    return [report.title for report in REPORTS]


def find_report(title: str) -> Report:
    """Return the report with the given title, or raise ``UnknownReportError``."""
    for report in REPORTS:
        if report.title == title:
            return report
    raise UnknownReportError(
        f"No report is titled {title!r}; choose from {list_report_titles()}"
    )


def run_report(events: DataFrame, title: str, max_rows: int | None = None) -> DataFrame:
    """Run the report with the given title, optionally limited to ``max_rows`` rows."""
    return find_report(title).run(events, max_rows)


def run_sql(events: DataFrame, statement: str, view_name: str = "events") -> DataFrame:
    """Register the events as a temporary view and run a SQL statement."""
    events.createOrReplaceTempView(view_name)
    return events.sparkSession.sql(statement)


def run_catalogue(events: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Run all reports, optionally limiting each to ``max_rows`` rows.

    The output columns are report_no, title, position, label and measure. Reports that group by the
    same field share one scan and one aggregation. A report without a limit can have one row per
    repository, so its row numbers are computed using range partitioning.
    """
    unlimited_dfs = []
    limited_by_field = defaultdict(dict)
    for report_no, report in enumerate(REPORTS, start=1):
        if report.length(max_rows) is None:
            entry = _build_report_entry(report_no, report, col(report.label), max_rows)
            unlimited_dfs.append(
                report.groups(events).select(entry.alias("entry")).select("entry.*")
            )
        else:
            limited_by_field[report.field][report_no] = report

    order = ranking_order("measure", "label")
    aggregated_dfs = [
        _aggregate_reports_by_field(events, *item, max_rows)
        for item in limited_by_field.items()
    ]
    max_limit = max(report.length(max_rows) or 0 for report in REPORTS)
    eligible = (
        reduce(DataFrame.union, aggregated_dfs).where("is_kept").drop("rows", "is_kept")
    )
    top = top_n_per_group(eligible, "report_no", order, max_limit)
    result_dfs = [top.where(col("position") <= col("length"))]
    result_dfs += [
        with_running_total(df, "position", lit(1), ["report_no"], order)
        for df in unlimited_dfs
    ]
    return reduce(DataFrame.union, [df.select(_COLUMNS) for df in result_dfs])


def describe_reports(events: DataFrame) -> DataFrame:
    """Return each report's definition, with counts of the rows and labels it uses and shows."""
    by_field, metadata = defaultdict(dict), []
    for report_no, report in enumerate(REPORTS, start=1):
        by_field[report.field][report_no] = report
        values = report_no, report.title, report.label, report.ranked_by, report.limit
        metadata.append(
            struct(*map(lit, (*values, report.definition()))).cast(
                _REPORT_METADATA_SCHEMA
            )
        )

    with temporary_stages(events.sparkSession) as stage_temp:
        aggregated_dfs = [
            _aggregate_reports_by_field(events, *item, None)
            for item in by_field.items()
        ]
        groups = stage_temp(reduce(DataFrame.union, aggregated_dfs).drop("title"))
        eligible = groups.where("is_kept")
        max_limit = max(report.limit or 0 for report in REPORTS)
        top = top_n_per_group(
            eligible, "report_no", ranking_order("measure", "label"), max_limit
        )
        top = top.where("position <= length").drop("position")
        shown = eligible.where("length IS NULL").union(top)
        combined = groups.select("*", lit(False).alias("shown")).union(
            shown.select("*", lit(True))
        )
        is_shown = col("shown")
        counts = checkpoint(
            combined.groupBy("report_no").agg(
                F.sum(when(~is_shown, col("rows"))).alias("rows_used"),
                count_if(~is_shown).alias("labels_found"),
                count_if(is_shown).alias("labels_shown"),
                F.sum(when(is_shown, col("rows"))).alias("rows_covered"),
            )
        )
    metadata_df = events.sparkSession.range(1, numPartitions=1).select(
        inline(array(*metadata))
    )
    return metadata_df.join(broadcast(counts), "report_no", "left").fillna(
        0, counts.columns
    )


def _aggregate_reports_by_field(
    events: DataFrame, field: str, reports: Mapping[int, Report], max_rows: int | None
) -> DataFrame:
    """Compute the groups of all reports that share a grouping field in a single aggregation.

    For each group, ``rows`` counts the input rows its report uses and ``is_kept`` marks whether it
    is eligible for ranking.
    """
    aggregates, entries = [], []
    for report_no, report in reports.items():
        count_col = f"used_by_{report_no}"
        aggregates.append(count_if(report.uses()).alias(count_col))
        aggregates += [measure.over(report.uses()) for measure in report.measures]
        entry = _build_report_entry(report_no, report, col("label"), max_rows)
        entry = entry.withField("rows", col(count_col)).withField(
            "is_kept", report.keeps()
        )
        entries.append(when(col(count_col) > 0, entry))
    filtered_events = events.where(
        reduce(or_, [report.uses() for report in reports.values()])
    )
    groups = filtered_events.groupBy(col(field).alias("label")).agg(*aggregates)
    return groups.select(inline(array(*entries))).where(col("report_no").isNotNull())


def _build_report_entry(
    report_no: int, report: Report, label: Column, max_rows: int | None
) -> Column:
    return struct(
        lit(report_no).alias("report_no"),
        lit(report.title).alias("title"),
        lit(report.length(max_rows)).cast("long").alias("length"),
        label.alias("label"),
        col(report.ranked_by).alias("measure"),
    )
