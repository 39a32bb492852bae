"""Dashboard ranking reports, available individually or as a combined catalogue."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import catalogue, rankings
from forgepulse.queries.sql_parts import ACTIVITY_CTE, IN_PULL_REQUEST_FAMILY
from forgepulse.sources import dataset


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 languages by pull request event count (the default dashboard report)."""
    return rankings.TOP_LANGUAGES.run(dataset.events(spark, data_dir))


TOP_LANGUAGES_SQL = f"""WITH {ACTIVITY_CTE}
SELECT language, count(*) AS number_of_PR_events FROM activity
WHERE type = 'PullRequestEvent' AND language IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15"""


def top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent event types."""
    return rankings.TOP_EVENT_TYPES.run(dataset.events(spark, data_dir))


TOP_EVENT_TYPES_SQL = f"""WITH {ACTIVITY_CTE}
SELECT type AS event_type, count(*) AS number_of_events FROM activity
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 15"""


def top_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent actions across all event types."""
    return rankings.TOP_ACTIONS.run(dataset.events(spark, data_dir))


TOP_ACTIONS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT action, count(*) AS action_counts FROM activity
WHERE action IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15"""


def repos_by_new_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repositories by number of newly opened issues."""
    return rankings.REPOS_BY_NEW_ISSUES.run(dataset.events(spark, data_dir))


REPOS_BY_NEW_ISSUES_SQL = f"""WITH {ACTIVITY_CTE}
SELECT repository, count(*) AS newly_opened_issues FROM activity
WHERE type = 'IssuesEvent' AND action = 'opened' GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST LIMIT 15"""


def repos_by_new_forks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all forked repositories by number of new forks."""
    return rankings.REPOS_BY_NEW_FORKS.run(dataset.events(spark, data_dir))


REPOS_BY_NEW_FORKS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT repository, count(*) AS number_of_forks FROM activity
WHERE type = 'ForkEvent' GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST"""


def repos_by_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repositories by pull request event count."""
    return rankings.REPOS_BY_PULL_REQUESTS.run(dataset.events(spark, data_dir))


REPOS_BY_PULL_REQUESTS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT repository, count(*) AS number_of_PRs FROM activity
WHERE type = 'PullRequestEvent' GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 15"""


def repos_by_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repositories by push count that average at least one commit per push."""
    return rankings.REPOS_BY_PUSHES.run(dataset.events(spark, data_dir))


REPOS_BY_PUSHES_SQL = f"""WITH {ACTIVITY_CTE}
SELECT repository, count(*) AS number_of_pushes, sum(size)::BIGINT AS number_of_commits
FROM activity
WHERE type = 'PushEvent' GROUP BY 1 HAVING sum(size) >= count(*)
ORDER BY 2 DESC, 1 NULLS LAST LIMIT 15"""


def repos_by_open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repositories by maximum observed open issue count."""
    return rankings.REPOS_BY_OPEN_ISSUES.run(dataset.events(spark, data_dir))


REPOS_BY_OPEN_ISSUES_SQL = f"""WITH {ACTIVITY_CTE}
SELECT repository, max(open_issues_count) AS total_open_issues FROM activity
WHERE {IN_PULL_REQUEST_FAMILY} GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 15"""


def repos_by_total_forks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repositories by maximum observed fork count."""
    return rankings.REPOS_BY_TOTAL_FORKS.run(dataset.events(spark, data_dir))


REPOS_BY_TOTAL_FORKS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT repository, max(forks_count) AS total_forks FROM activity
WHERE {IN_PULL_REQUEST_FAMILY} GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 15"""


def repos_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repositories by total event count."""
    return rankings.REPOS_BY_EVENTS.run(dataset.events(spark, data_dir))


REPOS_BY_EVENTS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT repository, count(*) AS total_number_of_events FROM activity
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 15"""


def report_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all ten reports, each with its report number, title and rank."""
    return catalogue.run_catalogue(dataset.events(spark, data_dir))


_STATEMENTS_IN_ORDER = (
    TOP_LANGUAGES_SQL,
    TOP_EVENT_TYPES_SQL,
    TOP_ACTIONS_SQL,
    REPOS_BY_NEW_ISSUES_SQL,
    REPOS_BY_NEW_FORKS_SQL,
    REPOS_BY_PULL_REQUESTS_SQL,
    REPOS_BY_PUSHES_SQL,
    REPOS_BY_OPEN_ISSUES_SQL,
    REPOS_BY_TOTAL_FORKS_SQL,
    REPOS_BY_EVENTS_SQL,
)

REPORT_CATALOGUE_SQL = "\nUNION ALL\n".join(
    f"""SELECT {index + 1} AS report_no, '{rankings.REPORTS[index].title}' AS title,
        row_number() OVER (ORDER BY measure DESC NULLS LAST, label NULLS LAST) AS position,
        label, measure
    FROM ({statement}) AS report(label, measure)"""
    for index, statement in enumerate(_STATEMENTS_IN_ORDER)
)


def report_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a description of each report with its input and output statistics."""
    return catalogue.describe_reports(dataset.events(spark, data_dir))


def sql_over_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate push activity by branch, as an example of custom SQL over the event view."""
    statement = """
        SELECT payload.ref AS branch, count(*) AS number_of_pushes,
            sum(payload.size) AS number_of_commits, count(DISTINCT repo.name) AS repositories
        FROM event_log WHERE type = 'PushEvent' GROUP BY branch"""
    return catalogue.run_sql(
        dataset.events(spark, data_dir), statement, view_name="event_log"
    )


PUSHES_BY_BRANCH_SQL = f"""WITH {ACTIVITY_CTE}
SELECT payload.ref AS branch, count(*) AS number_of_pushes, sum(size)::BIGINT AS number_of_commits,
    count(DISTINCT repository) AS repositories
FROM activity WHERE type = 'PushEvent' GROUP BY 1"""


def repo_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per repository with the metrics from all repository rankings."""
    return rankings.repo_scorecard(dataset.events(spark, data_dir))


REPO_SCORECARD_SQL = f"""WITH {ACTIVITY_CTE}
SELECT repository, count(*) AS total_number_of_events,
    count(*) FILTER (type = 'PullRequestEvent') AS number_of_PRs,
    count(*) FILTER (type = 'ForkEvent') AS number_of_forks,
    count(*) FILTER (type = 'PushEvent') AS number_of_pushes,
    (sum(size) FILTER (type = 'PushEvent'))::BIGINT AS number_of_commits,
    count(*) FILTER (type = 'IssuesEvent' AND action = 'opened') AS newly_opened_issues,
    max(forks_count) FILTER ({IN_PULL_REQUEST_FAMILY}) AS total_forks,
    max(open_issues_count) FILTER ({IN_PULL_REQUEST_FAMILY}) AS total_open_issues
FROM activity GROUP BY 1"""
