"""Community metrics: retention, contributor concentration, response times and fork outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_first,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from forgepulse.functions.columns import null_to_zero
from forgepulse.functions.events import (
    in_pull_request_family,
    is_automated,
    is_fork,
    is_issue,
    is_pull_request,
    is_push,
    repository,
)
from forgepulse.functions.times import utc_date
from forgepulse.operators.joins import skew_safe_lookup
from forgepulse.operators.ordering import with_running_total
from forgepulse.operators.timing import select_timed_events, select_timed_repo_events
from forgepulse.schema import ACTION, ISSUE, ISSUE_COMMENT, LOGIN, PUSH_SIZE
from forgepulse.sources.scratch import stage, temporary_stages

_PULL_REQUEST_NUMBER = "payload.pull_request.number"
_PULL_REQUEST_COUNTS = ["pull_requests", "merged_pull_requests"]


def actor_retention(events: DataFrame) -> DataFrame:
    """Count active and last-seen actors by cohort (first active date) and days since that date.

    A single shuffle collects each actor's active dates into an array bounded by the date range.
    """
    human_events = select_timed_events(events.where(~is_automated()), LOGIN)
    actors = human_events.groupBy("login").agg(
        collect_set(utc_date("event_time")).alias("days")
    )
    actor_days = actors.select(
        array_min("days").alias("cohort_date"),
        array_max("days").alias("last_day"),
        "days",
    ).withColumn("day", explode("days"))
    days_since = datediff("day", "cohort_date").alias("days_since")
    counts = actor_days.groupBy("cohort_date", days_since).agg(
        count("*").alias("active_actors"),
        count_if(col("day") == col("last_day")).alias("last_seen_actors"),
    )
    cohort_size = F.max("active_actors").over(Window.partitionBy("cohort_date"))
    return counts.select(
        "cohort_date",
        "days_since",
        cohort_size.alias("cohort_size"),
        "active_actors",
        "last_seen_actors",
        (col("active_actors") / cohort_size).alias("retention"),
    )


def contributor_concentration(events: DataFrame) -> DataFrame:
    """Find each repository's top contributor and the fewest contributors covering half its commits.

    Pushes are deduplicated and automated accounts are excluded. Contributors with equal commit
    counts are grouped, so a repository with n commits has at most sqrt(2n) rows in its window.
    """
    is_human_push = (
        is_push() & repository().isNotNull() & ~is_automated() & (col(PUSH_SIZE) > 0)
    )
    pushes = (
        events.where(is_human_push)
        .select("id", repository(), LOGIN, PUSH_SIZE)
        .distinct()
    )
    commit_histogram = (
        pushes.groupBy("repository", "login")
        .agg(F.sum("size").alias("commits"))
        .groupBy("repository", "commits")
        .agg(count("*").alias("people"), F.min("login").alias("login"))
    )
    commits = col("commits")
    group_commits = col("commits") * col("people")
    repo_window = Window.partitionBy("repository")
    preceding_commits = (
        F.sum(group_commits).over(repo_window.orderBy(commits.desc())) - group_commits
    )
    remaining_to_half = greatest(
        F.sum(group_commits).over(repo_window) / 2 - preceding_commits, lit(0)
    )
    core_count = least(ceil(remaining_to_half / commits), "people")
    return (
        commit_histogram.withColumn("in_core", core_count)
        .groupBy("repository")
        .agg(
            F.sum("people").alias("contributors"),
            F.sum(group_commits).alias("number_of_commits"),
            max_by("login", commits).alias("top_contributor"),
            (F.max(commits) / F.sum(group_commits)).alias("top_share"),
            F.sum("in_core").alias("core_contributors"),
        )
    )


def first_responses(events: DataFrame) -> DataFrame:
    """Return the first responder and response time for each opened issue and pull request.

    A response is a comment or review. Those from the author or an automated account, and those
    that predate the open event, are excluded.
    """
    is_issue_thread = col("type").isin(ISSUE, ISSUE_COMMENT)
    thread_type = when(is_issue_thread, "issue").otherwise("pull_request")
    number = when(is_issue_thread, col("payload.issue.number")).otherwise(
        col(_PULL_REQUEST_NUMBER)
    )
    thread_key = struct(
        repository(), thread_type.alias("kind"), number.alias("thread_number")
    )
    is_state_change = is_issue() | is_pull_request()
    is_open_or_reply = ~is_state_change | (col(ACTION) == "opened")
    is_relevant = (is_issue_thread | in_pull_request_family()) & is_open_or_reply
    posts = select_timed_repo_events(
        events.where(is_relevant & number.isNotNull()),
        thread_key.alias("thread"),
        is_state_change.alias("opens"),
        (~is_automated()).alias("by_person"),
        "id",
        LOGIN,
    )
    post = struct("event_time", "id", "login")

    with temporary_stages(events.sparkSession) as stage_temp:
        threads = posts.groupBy("thread").agg(
            F.min(when(col("opens"), post)).alias("opening"), count("*").alias("posts")
        )
        threads = stage_temp(threads.where(col("opening").isNotNull()))
        replies = skew_safe_lookup(
            posts.where("by_person AND NOT opens"), threads, "thread", "posts"
        ).where(
            (col("event_time") >= col("opening.event_time"))
            & ~col("login").eqNullSafe(col("opening.login"))
        )
        first_replies = replies.groupBy("thread").agg(F.min(post).alias("response"))
        response_micros = unix_micros("response.event_time") - unix_micros(
            "opening.event_time"
        )
        return stage(
            threads.join(first_replies, "thread", "left").select(
                "thread.*",
                col("opening.event_time").alias("opened_at"),
                col("opening.login").alias("author"),
                col("response.login").alias("responder"),
                floor(response_micros / 1_000_000).alias("seconds_to_response"),
            )
        )


def fork_outcomes(events: DataFrame) -> DataFrame:
    """Count pushes to each fork and its creator's pull requests to the parent since forking."""
    fork = col("payload.forkee.full_name").alias("fork")
    fork_events = select_timed_repo_events(
        events.where(is_fork() & fork.isNotNull()), fork, "id", LOGIN
    )
    first_event = F.min(struct("event_time", "id", "repository", "login")).alias(
        "first"
    )
    pushes = events.where(is_push())

    with temporary_stages(events.sparkSession) as stage_temp:
        forks = stage_temp(
            fork_events.groupBy("fork")
            .agg(first_event)
            .select("fork", "first.repository", "first.login", "first.event_time")
            .toDF("fork", "parent", "forker", "forked_at")
        )
        key_counts = pushes.groupBy(repository().alias("fork")).count()
        forks_with_pushes = stage_temp(
            forks.select("fork", "forked_at").join(key_counts, "fork")
        )
        timed_pushes = select_timed_repo_events(pushes, "id").withColumnRenamed(
            "repository", "fork"
        )
        pushes_since_fork = skew_safe_lookup(
            timed_pushes, forks_with_pushes, "fork", "count"
        ).where("event_time >= forked_at")
        push_counts = pushes_since_fork.groupBy("fork").agg(
            count_distinct("id").alias("pushes")
        )

        outcomes = forks.join(push_counts, "fork", "left")
        outcomes = outcomes.join(
            _count_pull_requests_since_fork(forks, events), "fork", "left"
        )
        counts = [
            null_to_zero(name).alias(name) for name in ("pushes", *_PULL_REQUEST_COUNTS)
        ]
        return stage(outcomes.select(*forks.columns, *counts))


def _count_pull_requests_since_fork(forks: DataFrame, events: DataFrame) -> DataFrame:
    """Count the pull requests each fork's creator opened since forking, and how many were merged.

    One account may have many forks of a repository and many pull requests in it. To avoid a
    many-to-many join, both are unioned and counted with a running total in descending time order.
    """
    number = col(_PULL_REQUEST_NUMBER)
    action = col(ACTION)
    pr_events = events.where(is_pull_request() & number.isNotNull())
    opened = pr_events.where((action == "opened") & col(LOGIN).isNotNull())
    merged = pr_events.where((action == "closed") & col("payload.pull_request.merged"))
    merges_by_pr = select_timed_repo_events(merged, number).groupBy(
        "repository", "number"
    )
    open_events = select_timed_repo_events(opened, number, LOGIN).distinct()
    open_events = open_events.join(
        merges_by_pr.agg(F.max("event_time").alias("merged_at")),
        ["repository", "number"],
        "left",
    )
    pre_merge_open_time = when(col("event_time") <= col("merged_at"), col("event_time"))
    latest_opens = open_events.groupBy("repository", "login", "number").agg(
        F.max("event_time"), F.max(pre_merge_open_time)
    )
    latest_opens = latest_opens.toDF(
        "parent", "forker", "number", *_PULL_REQUEST_COUNTS
    )

    pr_rows = latest_opens.unpivot(
        ["parent", "forker"], _PULL_REQUEST_COUNTS, "measure", "at"
    ).dropna()
    fork_rows = forks.withColumnRenamed("forked_at", "at").dropna()
    fork_rows = fork_rows.withColumn("measure", explode(lit(_PULL_REQUEST_COUNTS)))
    running_totals = with_running_total(
        fork_rows.unionByName(pr_rows, allowMissingColumns=True),
        "since",
        col("fork").isNull().cast("long"),
        ["parent", "forker", "measure"],
        [desc("at"), asc_nulls_first("fork")],
    )
    pivot_exprs = [
        F.max(when(col("measure") == name, col("since"))).alias(name)
        for name in _PULL_REQUEST_COUNTS
    ]
    return running_totals.dropna().groupBy("fork").agg(*pivot_exprs)
