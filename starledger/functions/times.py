"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# ISO 8601 timestamp components. Spark's casts alone would also accept abbreviated forms.
_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the `seconds`-wide bucket containing `timestamp`, from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def end_of_day(day: Column | date) -> Column:
    """Return the exclusive end of a UTC day. Comparisons with it support predicate pushdown."""
    return F.timestamp_seconds(
        (F.unix_date(F.lit(day)).cast("long") + 1) * SECONDS_PER_DAY
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def timestamp_literal(dt: datetime) -> Column:
    """Convert `dt` to a timestamp literal, treating a naive datetime as UTC, not local time."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """A timestamp as text like `2024-01-09T17:30:00+00:00`, fractions cut off."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("+00:00"))


def written_date(column: str) -> Column:
    """Parse the date prefix of a timestamp string, ignoring time and offset; null if invalid."""
    text = F.col(column)
    return F.when(
        text.rlike(rf"^{_DATE}(?:[T ]|\z)"), text.substr(1, 10).try_cast("date")
    )


def instant(column: str) -> Column:
    """Parse an ISO 8601 timestamp string, assuming UTC if it has no offset; null if invalid."""
    text = F.col(column)
    return (
        F.when(text.rlike(rf"^{_DATE}{_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{_DATE}{_TIME}\z"), F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )


def age_days(created: Column | str, as_of: Column | date) -> Column:
    """Return the number of days from `created` to `as_of`, negative for future dates."""
    return F.datediff(F.lit(as_of), created)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to a later `end`, rounded down."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_SECOND))
