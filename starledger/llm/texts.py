"""Column expressions for text processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and `extra_cols` to avoid column name conflicts."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # The pattern skips single spaces, which saves one replacement per word.
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64(text_or_empty(text))
