"""Event field accessors and predicates. Comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from forgepulse import schema

AUTOMATED_LOGIN_SUFFIX = "[bot]"


def repository() -> Column:
    """Return the event's repository name, aliased as ``repository``."""
    return col(schema.REPOSITORY).alias("repository")


def language() -> Column:
    """Return the language of a pull request's target repository, aliased as ``language``."""
    return col(schema.LANGUAGE).alias("language")


def is_push() -> Column:
    """Match push events."""
    return col("type") == schema.PUSH


def is_fork() -> Column:
    """Match fork events."""
    return col("type") == schema.FORK


def is_issue() -> Column:
    """Match issue events."""
    return col("type") == schema.ISSUE


def is_pull_request() -> Column:
    """Match pull request events, excluding reviews."""
    return col("type") == schema.PULL_REQUEST


def in_pull_request_family() -> Column:
    """Match event types that include a pull request and a snapshot of its target repository."""
    return col("type").isin(*schema.PULL_REQUEST_FAMILY)


def is_automated() -> Column:
    """Match events from bot accounts; null if the login is null."""
    return col(schema.LOGIN).endswith(AUTOMATED_LOGIN_SUFFIX)
