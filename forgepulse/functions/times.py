"""Event time parsing and UTC date helpers.

Dates and hours are derived from epoch seconds, so they are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_extract,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    when,
)

from forgepulse.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# ISO 8601 patterns: the UTC format used by nearly every event, and all accepted formats.
_ISO_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_UTC_TIMESTAMP_PATTERN = rf"\A{_ISO_MINUTE_PATTERN}:\d\dZ\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A *({_ISO_MINUTE_PATTERN})(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)? *\z"
)

# Archive file names contain the UTC date and unpadded hour in which their records arrived.
_FILE_NAME_PATTERN = r"\A(\d{4}-\d\d-\d\d)-(\d\d?)\.json(?:\.gz)?\z"


def parse_event_time(created_at: ColumnOrName = "created_at") -> Column:
    """Parse an ISO 8601 string as a timestamp; null for invalid input such as February 30.

    Values without a time zone are treated as UTC. A plain Spark cast would use the session time
    zone and also accept a bare date or year, so the string is validated and normalised first.
    """
    text = as_column(created_at)

    def extract_group(index: int, default: str) -> Column:
        matched = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, index)
        return when(matched == "", default).otherwise(matched)

    normalised = concat(
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1),
        extract_group(2, ":00"),
        extract_group(3, "Z"),
    )
    # Time zone lookup dominates the cost of a cast, so parse the common format as timestamp_ntz.
    timestamp_ntz = substring(text, 1, 19).try_cast("timestamp_ntz")
    fast_path = when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        timestamp_seconds(unix_timestamp(timestamp_ntz)),
    )
    return fast_path.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), normalised.try_cast("timestamp")
    )


def parse_file_hour(file_name: ColumnOrName) -> Column:
    """Parse the hourly timestamp from an archive file name; null if the name does not match."""
    day = regexp_extract(file_name, _FILE_NAME_PATTERN, 1)
    hour = lpad(regexp_extract(file_name, _FILE_NAME_PATTERN, 2), 2, "0")
    text = concat(day, lit("T"), hour, lit(":00:00Z"))
    return when(day != "", text).try_cast("timestamp")


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Add a fixed duration to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def periods_since_epoch(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return floor(unix_seconds(as_column(timestamp)) / period_seconds)


def hour_number(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since the epoch."""
    return periods_since_epoch(timestamp, SECONDS_PER_HOUR)


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(hour_number(timestamp) * SECONDS_PER_HOUR)


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(hour_number(timestamp), lit(24)).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def event_date(created_at: ColumnOrName = "created_at") -> Column:
    """Return the UTC date of an event, or null if its timestamp cannot be parsed."""
    return utc_date(parse_event_time(created_at))
