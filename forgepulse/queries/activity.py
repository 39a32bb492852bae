"""Activity analytics by day, language and owner, and across the pull request lifecycle."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import leaderboards, lifecycles, profiling, sketches
from forgepulse.queries.sql_parts import ACTIVITY_CTE, IN_PULL_REQUEST_FAMILY
from forgepulse.sources import dataset


def daily_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 15 repositories by event count, with their previous-day rank."""
    return leaderboards.daily_top_repos(dataset.events(spark, data_dir))


DAILY_TOP_REPOS_SQL = f"""WITH {ACTIVITY_CTE},
ranked AS (
    SELECT event_time::DATE AS event_date,
        row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, repository) AS position,
        repository, count(*) AS number_of_events
    FROM activity WHERE repository IS NOT NULL AND event_time IS NOT NULL
    GROUP BY event_date, repository)
SELECT today.*, earlier.position AS previous_position,
    coalesce(earlier.number_of_events, 0) AS previous_events
FROM ranked AS today LEFT JOIN ranked AS earlier
    ON earlier.repository = today.repository AND earlier.event_date = today.event_date - 1
WHERE today.position <= 15"""


def top_repos_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repositories per language by pull request event count."""
    return leaderboards.top_repos_per_language(dataset.events(spark, data_dir))


TOP_REPOS_PER_LANGUAGE_SQL = f"""WITH {ACTIVITY_CTE}
SELECT language,
    row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, repository) AS position,
    repository, count(*) AS number_of_PRs,
    count(*) / sum(count(*)) OVER (PARTITION BY language) AS share
FROM activity WHERE type = 'PullRequestEvent' AND repository IS NOT NULL AND language IS NOT NULL
GROUP BY language, repository QUALIFY position <= 15"""


def language_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's daily share of pull request events, with its previous-day share."""
    return leaderboards.language_daily_share(dataset.events(spark, data_dir))


LANGUAGE_DAILY_SHARE_SQL = f"""WITH {ACTIVITY_CTE},
shares AS (
    SELECT event_time::DATE AS event_date, language, count(*) AS number_of_PR_events,
        count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
    FROM activity
    WHERE type = 'PullRequestEvent' AND language IS NOT NULL AND event_time IS NOT NULL
    GROUP BY event_date, language)
SELECT *, (
    SELECT sum(CASE WHEN earlier.language = today.language THEN earlier.share ELSE 0 END)
    FROM shares AS earlier WHERE earlier.event_date = today.event_date - 1) AS previous_share
FROM shares AS today"""


def top_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 owners by event count, each with its most active repository."""
    return leaderboards.top_owners(dataset.events(spark, data_dir))


TOP_OWNERS_SQL = f"""WITH {ACTIVITY_CTE},
owned AS (
    SELECT split_part(repository, '/', 1) AS owner, repository, login,
        count(*) OVER (PARTITION BY repository) AS repository_events
    FROM activity WHERE repository IS NOT NULL)
SELECT owner, count(*) AS total_number_of_events, count(DISTINCT repository) AS repositories,
    count(DISTINCT login) AS actors,
    first(repository ORDER BY repository_events DESC, repository) AS top_repository
FROM owned GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15"""


def type_action_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by type and action, with subtotals for each and a grand total."""
    return profiling.type_action_rollup(dataset.events(spark, data_dir))


TYPE_ACTION_ROLLUP_SQL = f"""WITH {ACTIVITY_CTE}
SELECT ['type_action', 'type', 'action', 'all'][grouping(type, action) + 1] AS level,
    type AS event_type, action, count(*) AS number_of_events,
    count(DISTINCT repository) AS repositories
FROM activity GROUP BY CUBE (type, action)"""


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per event type for each field used by the reports."""
    return profiling.field_profile(dataset.events(spark, data_dir))


EVENT_FIELD_PROFILE_SQL = f"""WITH {ACTIVITY_CTE}
SELECT type AS event_type, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(event_time) AS with_time, count(repository) AS with_repository,
    count(action) AS with_action, count(size) AS with_size,
    count(payload.commits) AS with_commits, count(language) AS with_language,
    count(forks_count) AS with_forks_count, count(open_issues_count) AS with_open_issues_count
FROM activity GROUP BY 1"""


def repo_counter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first, latest and peak fork and open-issue counts (the reports show only the peak)."""
    return lifecycles.counter_growth(dataset.events(spark, data_dir))


REPO_COUNTER_GROWTH_SQL = f"""WITH {ACTIVITY_CTE},
readings AS (
    SELECT repository, event_time, id, unnest(['forks_count', 'open_issues_count']) AS counter,
        unnest([forks_count, open_issues_count]) AS reading
    FROM activity
    WHERE {IN_PULL_REQUEST_FAMILY} AND repository IS NOT NULL AND event_time IS NOT NULL)
SELECT repository, counter, count(DISTINCT id) AS readings,
    first(reading ORDER BY event_time, id) AS first_count,
    last(reading ORDER BY event_time, id) AS latest_count,
    max(reading) AS peak_count, latest_count - first_count AS growth
FROM readings WHERE reading IS NOT NULL GROUP BY 1, 2"""


def repo_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of renamed repositories. The rankings count each name separately."""
    return lifecycles.renamed_repositories(dataset.events(spark, data_dir))


REPO_RENAMES_SQL = f"""WITH {ACTIVITY_CTE},
used AS (
    SELECT repo.id AS repo_id, repository, min(event_time) AS first_seen,
        max(event_time) AS last_seen, count(*) AS number_of_events
    FROM activity WHERE repo.id IS NOT NULL AND repository IS NOT NULL GROUP BY 1, 2)
SELECT *, count(*) OVER same_id AS names,
    first(repository ORDER BY last_seen DESC NULLS LAST, repository DESC) OVER same_id
        AS current_name,
    (sum(number_of_events) OVER same_id)::BIGINT AS repository_events
FROM used WINDOW same_id AS (PARTITION BY repo_id) QUALIFY names > 1"""


def pull_request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pull request, with its state, review count and time to close."""
    return lifecycles.pull_request_lifecycles(dataset.events(spark, data_dir))


PULL_REQUEST_LIFECYCLE_SQL = f"""WITH {ACTIVITY_CTE},
history AS (
    SELECT *, payload.pull_request.number AS pr_number,
        CASE WHEN type != 'PullRequestEvent' THEN NULL
            WHEN action = 'closed' AND payload.pull_request.merged THEN 'merged'
            WHEN action = 'closed' THEN 'closed'
            WHEN action IN ('opened', 'reopened') THEN 'open' END AS change
    FROM activity WHERE {IN_PULL_REQUEST_FAMILY} AND repository IS NOT NULL
        AND pr_number IS NOT NULL AND event_time IS NOT NULL)
SELECT repository, pr_number,
    coalesce(last(change ORDER BY event_time, id) FILTER (change IS NOT NULL), 'unknown') AS state,
    min(event_time) FILTER (change = 'open' AND action = 'opened') AS opened_at,
    CASE WHEN state IN ('merged', 'closed') THEN max(event_time) FILTER (change IS NOT NULL) END
        AS closed_at,
    date_sub('second', opened_at, closed_at) AS seconds_to_close,
    count(DISTINCT id) FILTER (type != 'PullRequestEvent') AS reviews
FROM history GROUP BY 1, 2"""


def issue_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, reopened and closed issues per repository and day, with the backlog change."""
    return lifecycles.issue_backlog(dataset.events(spark, data_dir))


ISSUE_BACKLOG_DAILY_SQL = f"""WITH {ACTIVITY_CTE},
daily AS (
    SELECT repository, event_time::DATE AS event_date,
        count(DISTINCT id) FILTER (action = 'opened') AS opened,
        count(DISTINCT id) FILTER (action = 'reopened') AS reopened,
        count(DISTINCT id) FILTER (action = 'closed') AS closed
    FROM activity WHERE type = 'IssuesEvent' AND action IN ('opened', 'reopened', 'closed')
        AND repository IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2)
SELECT *,
    (sum(opened + reopened - closed) OVER (PARTITION BY repository ORDER BY event_date))::BIGINT
    AS backlog_change
FROM daily"""


def approx_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active repositories and actors per day and over the trailing week."""
    return sketches.approx_active_counts(dataset.events(spark, data_dir))


def approx_heavy_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 15 repositories by event count, with error at most 0.02% of all events."""
    return sketches.approx_heavy_repos(dataset.events(spark, data_dir))


def repos_by_events_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all repositories by event count across renames, using their current names."""
    return lifecycles.rank_across_renames(dataset.events(spark, data_dir))


REPOS_ACROSS_RENAMES_SQL = f"""WITH {ACTIVITY_CTE},
owners AS (
    SELECT repository, min(repo.id) AS owner FROM activity GROUP BY 1
    HAVING count(DISTINCT repo.id) = 1),
names AS (
    SELECT DISTINCT ON (repo_id) repo.id AS repo_id, repository AS current_name FROM activity
    WHERE repository IS NOT NULL ORDER BY event_time DESC NULLS LAST, id DESC),
groups AS (
    SELECT repo_id, if(repo_id IS NULL, repository, current_name) AS shown,
        count(*) AS total_number_of_events, count(DISTINCT repository) AS name_count
    FROM (SELECT coalesce(repo.id, owner) AS repo_id, repository
        FROM activity LEFT JOIN owners USING (repository)) LEFT JOIN names USING (repo_id)
    GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY total_number_of_events DESC, shown, repo_id) AS position,
    repo_id, shown AS repository, total_number_of_events, name_count
FROM groups"""
