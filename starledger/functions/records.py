"""Column expressions over record fields."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.defaults import RECENT_DAYS
from starledger.functions.times import age_days, written_date
from starledger.schemas import RECORD_FIELDS

# Placeholder values that producers send for a missing language. They are matched exactly.
PLACEHOLDER_LANGUAGES = ("Unknown", "null")


def has_usable_language(column: str = "language") -> Column:
    """Check that the language is neither null nor a placeholder. Never evaluates to null."""
    language = F.col(column)
    return language.isNotNull() & ~language.isin(*PLACEHOLDER_LANGUAGES)


def is_accepted() -> Column:
    """Check that a record has the non-null key and usable language required by the keyed table."""
    return F.col("id").isNotNull() & has_usable_language()


def is_recent(as_of: date, days: int = RECENT_DAYS) -> Column:
    """Check whether a record is new for reporting: created at most `days` days before `as_of`.

    The cutoff is inclusive, unlike the search cutoff. Future dates pass, and unparseable dates
    yield null. The string comparison is redundant but enables Parquet predicate pushdown.
    """
    cutoff_date = F.date_sub(F.lit(as_of), days).cast("string")
    return (F.col("created_at") >= cutoff_date) & (
        age_days(written_date("created_at"), as_of) <= days
    )


def has_owner(column: str = "name") -> Column:
    """Check whether a repository name has the form `owner/short-name`."""
    return F.col(column).contains("/")


def owner(column: str = "name") -> Column:
    """Return the part of a repository name before the first slash."""
    return F.substring_index(column, "/", 1)


def short_name(column: str = "name") -> Column:
    """Return the part of a repository name after the first slash."""
    return F.substr(column, F.instr(column, "/") + 1)


def changed_fields(
    old: Column, new: Column, fields: Sequence[str] = RECORD_FIELDS
) -> Column:
    """Return the comma-separated names of fields that differ between two structs (null-safe)."""
    return F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in fields)
    )
