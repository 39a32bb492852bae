"""The dashboard's ten ranking reports.

Each report is declared once as an event filter, a grouping field and a set of measures.
The individual reports, their definitions, the catalogue and the scorecard all derive from that.
Rows are not deduplicated, and null labels form their own group unless the report filters them out.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from forgepulse.operators.ordering import ranking_order
from forgepulse.schema import (
    ACTION,
    FORK,
    FORKS_COUNT,
    ISSUE,
    LANGUAGE,
    OPEN_ISSUES_COUNT,
    PULL_REQUEST,
    PULL_REQUEST_FAMILY,
    PUSH,
    PUSH_SIZE,
    REPOSITORY,
)

DEFAULT_REPORT_LIMIT = 15


def _type_filter_sql(*types: str) -> str:
    return f"type = {types[0]!r}" if len(types) == 1 else f"type IN {types}"


@dataclass(frozen=True)
class Measure:
    """The sum or maximum of a field, or the event count if no field is given."""

    name: str
    aggregate: Callable[[Column], Column] = F.sum
    field: str | None = None

    def of_event(self, condition: Column) -> Column:
        """Return the per-event value to aggregate; only events matching ``condition`` contribute."""
        if self.field is None:
            return when(condition, 1).otherwise(0).cast("long")
        return when(condition, col(self.field))

    def over(self, condition: Column) -> Column:
        """Aggregate the measure over the events that match ``condition``."""
        return self.aggregate(self.of_event(condition)).alias(self.name)

    def definition(self) -> str:
        """Return a human-readable description of the measure."""
        if self.field is None:
            return f"{self.name} is the number of events"
        return f"{self.name} is the {self.aggregate.__name__} of {self.field}"


@dataclass(frozen=True)
class Report:
    """A report that ranks the values of ``field``, aliased as ``label``, by its first measure.

    ``where`` is a SQL predicate on the events; ``having`` is one on the aggregated measures.
    """

    title: str
    measures: tuple[Measure, ...]
    label: str = "repository"
    field: str = REPOSITORY
    where: str | None = None
    having: str | None = None
    limit: int | None = DEFAULT_REPORT_LIMIT

    @property
    def ranked_by(self) -> str:
        """The name of the measure that the report is sorted by."""
        return self.measures[0].name

    def uses(self) -> Column:
        """Return the ``where`` predicate, which filters events before aggregation."""
        return expr(self.where or "true")

    def keeps(self) -> Column:
        """Return the ``having`` predicate, which filters groups after aggregation."""
        return expr(self.having or "true")

    def definition(self) -> str:
        """Describe the report's filters, grouping, measures, sort order and limit in plain text."""
        sentences = [
            f"Take the events where {self.where}" if self.where else "Take all events",
            f"Group them by {self.field}, shown as {self.label}",
            "In each group, "
            + " and ".join(measure.definition() for measure in self.measures),
            self.having and f"Keep the groups where {self.having}",
            f"Order by {self.ranked_by}, highest first, then by {self.label}, with nulls last",
            (
                "Show every group"
                if self.limit is None
                else f"Show the first {self.limit}"
            ),
        ]
        return " ".join(f"{sentence}." for sentence in sentences if sentence)

    def length(self, first: int | None = None) -> int | None:
        """Return the row limit: the smaller of ``limit`` and ``first``, or None if neither is set."""
        return min((n for n in (self.limit, first) if n is not None), default=None)

    def groups(self, events: DataFrame) -> DataFrame:
        """Return all aggregated groups that qualify for the ranking, unsorted."""
        grouped = events.where(self.uses()).groupBy(col(self.field).alias(self.label))
        measures = [measure.over(lit(True)) for measure in self.measures]
        return grouped.agg(*measures).where(self.keeps())

    def run(self, events: DataFrame, first: int | None = None) -> DataFrame:
        """Return the sorted report, optionally capped at ``first`` rows."""
        ranked = self.groups(events).orderBy(*ranking_order(self.ranked_by, self.label))
        row_limit = self.length(first)
        return ranked if row_limit is None else ranked.limit(row_limit)


TOP_LANGUAGES = Report(
    "Language popularity - PR counts",
    (Measure("number_of_PR_events"),),
    label="language",
    field=LANGUAGE,
    where=f"{_type_filter_sql(PULL_REQUEST)} AND {LANGUAGE} IS NOT NULL",
)
TOP_EVENT_TYPES = Report(
    "Event type counts",
    (Measure("number_of_events"),),
    label="event_type",
    field="type",
)
TOP_ACTIONS = Report(
    "Event action counts",
    (Measure("action_counts"),),
    label="action",
    field=ACTION,
    where=f"{ACTION} IS NOT NULL",
)
REPOS_BY_NEW_ISSUES = Report(
    "Repo popularity - num new issues",
    (Measure("newly_opened_issues"),),
    where=f"{_type_filter_sql(ISSUE)} AND {ACTION} = 'opened'",
)
REPOS_BY_NEW_FORKS = Report(
    "Repo popularity - fork counts",
    (Measure("number_of_forks"),),
    where=_type_filter_sql(FORK),
    limit=None,
)
REPOS_BY_PULL_REQUESTS = Report(
    "Repo popularity - num PRs",
    (Measure("number_of_PRs"),),
    where=_type_filter_sql(PULL_REQUEST),
)
REPOS_BY_PUSHES = Report(
    "Repo popularity - push counts",
    (Measure("number_of_pushes"), Measure("number_of_commits", F.sum, PUSH_SIZE)),
    where=_type_filter_sql(PUSH),
    having="number_of_pushes <= number_of_commits",
)
REPOS_BY_OPEN_ISSUES = Report(
    "Repo popularity - num all open issues",
    (Measure("total_open_issues", F.max, OPEN_ISSUES_COUNT),),
    where=_type_filter_sql(*PULL_REQUEST_FAMILY),
)
REPOS_BY_TOTAL_FORKS = Report(
    "Repo popularity - total fork counts",
    (Measure("total_forks", F.max, FORKS_COUNT),),
    where=_type_filter_sql(*PULL_REQUEST_FAMILY),
)
REPOS_BY_EVENTS = Report(
    "Repo popularity - num events", (Measure("total_number_of_events"),)
)

# Reports in dashboard display order; the first is the default.
REPORTS = (
    TOP_LANGUAGES,
    TOP_EVENT_TYPES,
    TOP_ACTIONS,
    REPOS_BY_NEW_ISSUES,
    REPOS_BY_NEW_FORKS,
    REPOS_BY_PULL_REQUESTS,
    REPOS_BY_PUSHES,
    REPOS_BY_OPEN_ISSUES,
    REPOS_BY_TOTAL_FORKS,
    REPOS_BY_EVENTS,
)

_SCORECARD_REPORTS = (
    REPOS_BY_EVENTS,
    REPOS_BY_PULL_REQUESTS,
    REPOS_BY_NEW_FORKS,
    REPOS_BY_PUSHES,
    REPOS_BY_NEW_ISSUES,
    REPOS_BY_TOTAL_FORKS,
    REPOS_BY_OPEN_ISSUES,
)


def single_event_scorecards(events: DataFrame) -> DataFrame:
    """Map each event to a partial repository scorecard covering only that event."""
    measures = [
        measure.of_event(report.uses()).alias(measure.name)
        for report in _SCORECARD_REPORTS
        for measure in report.measures
    ]
    return events.select(col(REPOSITORY).alias("repository"), *measures)


def merge_scorecards(scorecards: DataFrame) -> DataFrame:
    """Merge partial scorecards from disjoint sets of events into one per repository."""
    measures = [
        measure.aggregate(col(measure.name)).alias(measure.name)
        for report in _SCORECARD_REPORTS
        for measure in report.measures
    ]
    return scorecards.groupBy("repository").agg(*measures)


def repo_scorecard(events: DataFrame) -> DataFrame:
    """Return one row per repository with the measures of all repository rankings."""
    return merge_scorecards(single_event_scorecards(events))
