"""Community metrics: retention, contributor concentration, response times and fork outcomes."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import community
from forgepulse.queries.sql_parts import ACTIVITY_CTE, IN_PULL_REQUEST_FAMILY
from forgepulse.sources import dataset


def actor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention of non-bot actors, with cohorts defined by first-seen date."""
    return community.actor_retention(dataset.events(spark, data_dir))


ACTOR_RETENTION_SQL = f"""WITH {ACTIVITY_CTE},
visits AS (
    SELECT *, min(day) OVER person AS cohort_date, max(day) OVER person AS last_day
    FROM (SELECT DISTINCT login, event_time::DATE AS day FROM activity
        WHERE event_time IS NOT NULL AND NOT ends_with(login, '[bot]'))
    WINDOW person AS (PARTITION BY login)),
cohorts AS (SELECT cohort_date, count(DISTINCT login) AS cohort_size FROM visits GROUP BY 1)
SELECT cohort_date, (day - cohort_date)::INT AS days_since, cohort_size, count(*) AS active_actors,
    count(*) FILTER (day = last_day) AS last_seen_actors, count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_date) GROUP BY 1, 2, 3"""


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top contributor and core contributor count.

    The core count is the minimum number of contributors who push at least half of the commits.
    """
    return community.contributor_concentration(dataset.events(spark, data_dir))


CONTRIBUTOR_CONCENTRATION_SQL = f"""WITH {ACTIVITY_CTE},
people AS (
    SELECT repository, login, sum(size) AS commits
    FROM (SELECT DISTINCT id, repository, login, size FROM activity WHERE type = 'PushEvent'
        AND repository IS NOT NULL AND size > 0 AND NOT ends_with(login, '[bot]'))
    GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(commits) OVER busiest AS so_far,
        sum(commits) OVER (PARTITION BY repository) AS total
    FROM people WINDOW busiest AS (PARTITION BY repository ORDER BY commits DESC, login))
SELECT repository, count(*) AS contributors, sum(commits)::BIGINT AS number_of_commits,
    arg_min(login, place) AS top_contributor, max(commits) / sum(commits) AS top_share,
    min(place) FILTER (2 * so_far >= total) AS core_contributors
FROM ranked GROUP BY 1"""


def first_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to first non-author comment or review for each new issue and pull request."""
    return community.first_responses(dataset.events(spark, data_dir))


FIRST_RESPONSE_TIMES_SQL = f"""WITH {ACTIVITY_CTE},
posts AS (
    SELECT *, if(type LIKE 'Issue%', 'issue', 'pull_request') AS kind,
        if(kind = 'issue', payload.issue.number, payload.pull_request.number) AS thread_number,
        type IN ('IssuesEvent', 'PullRequestEvent') AS changes_state
    FROM activity
    WHERE (type IN ('IssuesEvent', 'IssueCommentEvent') OR {IN_PULL_REQUEST_FAMILY})
        AND repository IS NOT NULL AND event_time IS NOT NULL AND thread_number IS NOT NULL),
openings AS (
    SELECT DISTINCT ON (repository, kind, thread_number) * FROM posts
    WHERE changes_state AND action = 'opened' ORDER BY event_time, id)
SELECT DISTINCT ON (o.repository, o.kind, o.thread_number) o.repository, o.kind, o.thread_number,
    o.event_time AS opened_at, o.login AS author, r.login AS responder,
    (epoch_us(r.event_time) - epoch_us(o.event_time)) // 1000000 AS seconds_to_response
FROM openings AS o
    LEFT JOIN (FROM posts WHERE NOT changes_state AND NOT ends_with(login, '[bot]')) AS r
    ON r.repository = o.repository AND r.kind = o.kind AND r.thread_number = o.thread_number
        AND r.event_time >= o.event_time AND r.login IS DISTINCT FROM o.login
ORDER BY r.event_time, r.id"""


def fork_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pushes to each fork and the resulting pull requests in its parent repository."""
    return community.fork_outcomes(dataset.events(spark, data_dir))


FORK_OUTCOMES_SQL = f"""WITH {ACTIVITY_CTE},
dated AS (
    SELECT *, payload.pull_request.number AS number FROM activity
    WHERE repository IS NOT NULL AND event_time IS NOT NULL),
forks AS (
    SELECT DISTINCT ON (fork) payload.forkee.full_name AS fork, repository AS parent,
        login AS forker, event_time AS forked_at
    FROM dated WHERE type = 'ForkEvent' AND fork IS NOT NULL ORDER BY event_time, id),
openings AS (
    SELECT repository, login, number, event_time, EXISTS (
        FROM dated AS m WHERE m.type = 'PullRequestEvent' AND m.action = 'closed'
            AND m.payload.pull_request.merged AND m.repository = o.repository
            AND m.number = o.number AND m.event_time >= o.event_time) AS merged
    FROM dated AS o WHERE type = 'PullRequestEvent' AND action = 'opened')
SELECT fork, parent, forker, forked_at,
    (SELECT count(DISTINCT p.id) FROM dated AS p
        WHERE p.type = 'PushEvent' AND p.repository = fork AND p.event_time >= forked_at) AS pushes,
    count(DISTINCT number) AS pull_requests,
    count(DISTINCT number) FILTER (merged) AS merged_pull_requests
FROM forks LEFT JOIN openings ON repository = parent AND login = forker AND event_time >= forked_at
GROUP BY 1, 2, 3, 4"""
