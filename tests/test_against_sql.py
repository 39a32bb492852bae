"""Compare every query that has an exact result against its DuckDB reference SQL."""

import pytest

from forgepulse.queries import (
    activity,
    commits,
    estimates,
    networks,
    people,
    reports,
    storage,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    reports.top_languages: reports.TOP_LANGUAGES_SQL,
    reports.top_event_types: reports.TOP_EVENT_TYPES_SQL,
    reports.top_actions: reports.TOP_ACTIONS_SQL,
    reports.repos_by_events: reports.REPOS_BY_EVENTS_SQL,
    reports.repos_by_pull_requests: reports.REPOS_BY_PULL_REQUESTS_SQL,
    reports.repos_by_new_forks: reports.REPOS_BY_NEW_FORKS_SQL,
    reports.repos_by_total_forks: reports.REPOS_BY_TOTAL_FORKS_SQL,
    reports.repos_by_pushes: reports.REPOS_BY_PUSHES_SQL,
    reports.repos_by_new_issues: reports.REPOS_BY_NEW_ISSUES_SQL,
    reports.repos_by_open_issues: reports.REPOS_BY_OPEN_ISSUES_SQL,
    reports.report_catalogue: reports.REPORT_CATALOGUE_SQL,
    reports.sql_over_events: reports.PUSHES_BY_BRANCH_SQL,
    reports.repo_scorecard: reports.REPO_SCORECARD_SQL,
    commits.push_word_average: commits.PUSH_WORD_AVERAGE_SQL,
    commits.commit_wordcount: commits.COMMIT_WORDCOUNT_SQL,
    commits.hourly_commit_count: commits.HOURLY_COMMIT_COUNT_SQL,
    commits.wordcount_histogram: commits.WORDCOUNT_HISTOGRAM_SQL,
    commits.wordcount_by_language: commits.WORDCOUNT_BY_LANGUAGE_SQL,
    commits.commits_by_weekday_hour: commits.COMMITS_BY_WEEKDAY_HOUR_SQL,
    commits.hourly_commit_trailing: commits.HOURLY_COMMIT_TRAILING_SQL,
    commits.hourly_commit_outliers: commits.HOURLY_COMMIT_OUTLIERS_SQL,
    commits.group_box_stats: commits.GROUP_BOX_STATS_SQL,
    commits.push_sessions: commits.PUSH_SESSIONS_SQL,
    estimates.mean_precision: estimates.MEAN_PRECISION_SQL,
    estimates.required_sample_size: estimates.REQUIRED_SAMPLE_SIZE_SQL,
    storage.table_scan: storage.PULL_REQUEST_FAMILY_FIELDS_SQL,
    storage.materialize: storage.TYPE_COUNT_VERSIONS_SQL,
    storage.dedupe_events: storage.DISTINCT_EVENTS_SQL,
    storage.merge_incoming_events: storage.MERGED_EVENTS_SQL,
    storage.hourly_commit_upsert: storage.MERGED_HOURLY_COMMITS_SQL,
    storage.commit_wordcount_backfill: storage.BACKFILLED_DAYS_SQL,
    storage.ingest_quarantine: storage.QUARANTINED_LINES_SQL,
    storage.archive_hour_audit: storage.ARCHIVE_HOUR_AUDIT_SQL,
    activity.daily_top_repos: activity.DAILY_TOP_REPOS_SQL,
    activity.top_repos_per_language: activity.TOP_REPOS_PER_LANGUAGE_SQL,
    activity.language_daily_share: activity.LANGUAGE_DAILY_SHARE_SQL,
    activity.top_owners: activity.TOP_OWNERS_SQL,
    activity.type_action_rollup: activity.TYPE_ACTION_ROLLUP_SQL,
    activity.event_field_profile: activity.EVENT_FIELD_PROFILE_SQL,
    activity.repo_counter_growth: activity.REPO_COUNTER_GROWTH_SQL,
    activity.repo_renames: activity.REPO_RENAMES_SQL,
    activity.pull_request_lifecycle: activity.PULL_REQUEST_LIFECYCLE_SQL,
    activity.issue_backlog_daily: activity.ISSUE_BACKLOG_DAILY_SQL,
    activity.repos_by_events_across_renames: activity.REPOS_ACROSS_RENAMES_SQL,
    storage.publish_event_table: storage.PUBLISHED_STAGES_SQL,
    people.actor_retention: people.ACTOR_RETENTION_SQL,
    people.contributor_concentration: people.CONTRIBUTOR_CONCENTRATION_SQL,
    people.first_response_times: people.FIRST_RESPONSE_TIMES_SQL,
    people.fork_outcomes: people.FORK_OUTCOMES_SQL,
    networks.fork_networks: networks.FORK_NETWORKS_SQL,
    networks.related_repos: networks.RELATED_REPOS_SQL,
}


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
