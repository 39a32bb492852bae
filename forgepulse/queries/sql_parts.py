"""SQL fragments shared by the DuckDB queries in this package."""

_ISO_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?"
_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def event_time_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string into a UTC timestamp, or null if invalid."""

    def group(index: int) -> str:
        return (
            f"nullif(regexp_extract({expr}, '{_ISO_TIMESTAMP_PATTERN}', {index}), '')"
        )

    normalised = (
        f"{group(1)} || coalesce({group(2)}, ':00') || coalesce({group(3)}, 'Z')"
    )
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{_ISO_TIMESTAMP_PATTERN}')
        THEN make_timestamp(epoch_us(try_cast({normalised} AS TIMESTAMPTZ))) END"""


def activity_sql(events_table: str) -> str:
    """Build the ``activity`` CTE, which flattens commonly used nested event fields."""
    return f"""activity AS (
    SELECT *, {event_time_sql("created_at")} AS event_time,
        repo.name AS repository, actor.login AS login, payload.action AS action,
        payload.size AS size,
        payload.pull_request.base.repo.language AS language,
        payload.pull_request.base.repo.forks_count AS forks_count,
        payload.pull_request.base.repo.open_issues_count AS open_issues_count
    FROM {events_table})"""


ACTIVITY_CTE = activity_sql("repo_events")

IN_PULL_REQUEST_FAMILY = "type IN ('PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent')"

# PUSH_WORDS_CTE and HOURLY_CTE depend on the ``activity`` CTE.
PUSH_WORDS_CTE = f"""push_words AS (
    SELECT *, CASE WHEN len(words) = 0 THEN 0.0 WHEN list_count(words) = len(words)
        THEN list_sum(words)::DOUBLE / len(words) END AS avg_commit_wordcount
    FROM (
        SELECT id, repository, event_time,
            list_transform(payload.commits, lambda c: len(string_split(
            regexp_replace(c.message, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), ' '))) AS words
        FROM activity WHERE type = 'PushEvent'))"""

HOURLY_CTE = """hourly AS (
    SELECT repository AS name, date_trunc('hour', event_time) AS date_hour,
        sum(size)::BIGINT AS commit_count
    FROM activity WHERE type = 'PushEvent' GROUP BY ALL)"""

# ``doc`` is the parsed line, or null if the line is not a JSON object.
LINES_CTE = """lines AS (
    SELECT *, trim(line, ' ') = '' AS blank,
        CASE WHEN regexp_matches(line, '^\\s*\\{') THEN try_cast(line AS JSON) END AS doc
    FROM archive_lines)"""


def json_integer_sql(path: str) -> str:
    """Build SQL that extracts the integer at ``path`` in ``doc``, or null for other types."""
    return f"""CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '{path}' AS BIGINT) END"""
