"""Input schemas, event type constants and nested field paths."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event types referenced by the reports. The log may also contain other types.
PUSH = "PushEvent"
FORK = "ForkEvent"
ISSUE = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"
PULL_REQUEST = "PullRequestEvent"
REVIEW = "PullRequestReviewEvent"
REVIEW_COMMENT = "PullRequestReviewCommentEvent"
PULL_REQUEST_FAMILY = (PULL_REQUEST, REVIEW, REVIEW_COMMENT)

# Nested field paths shared by multiple jobs.
REPOSITORY = "repo.name"
LOGIN = "actor.login"
ACTION = "payload.action"
PUSH_SIZE = "payload.size"
MESSAGES = "payload.commits.message"
LANGUAGE = "payload.pull_request.base.repo.language"
FORKS_COUNT = "payload.pull_request.base.repo.forks_count"
OPEN_ISSUES_COUNT = "payload.pull_request.base.repo.open_issues_count"


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_SCHEMA = _struct(
    id=LongType(),
    type=StringType(),
    created_at=StringType(),
    actor=_struct(id=LongType(), login=StringType()),
    repo=_struct(id=LongType(), name=StringType()),
    payload=_struct(
        action=StringType(),
        ref=StringType(),
        size=LongType(),
        commits=ArrayType(_struct(sha=StringType(), message=StringType())),
        pull_request=_struct(
            number=LongType(),
            title=StringType(),
            merged=BooleanType(),
            additions=LongType(),
            deletions=LongType(),
            changed_files=LongType(),
            base=_struct(
                ref=StringType(),
                repo=_struct(
                    language=StringType(),
                    forks_count=LongType(),
                    open_issues_count=LongType(),
                ),
            ),
        ),
        issue=_struct(number=LongType(), title=StringType()),
        forkee=_struct(full_name=StringType()),
    ),
)

DELIVERY_SCHEMA = StructType(
    [*EVENT_SCHEMA, StructField("delivered_at", TimestampType())]
)

ARCHIVE_LINE_SCHEMA = _struct(
    line_id=LongType(), file_name=StringType(), line=StringType()
)

ESTIMATE_REQUEST_SCHEMA = _struct(
    request_id=LongType(),
    source_table=StringType(),
    target_col=StringType(),
    tolerance=DoubleType(),
    init_sample_size=LongType(),
    use_all_data=BooleanType(),
)
