"""Conversions between catalogue entries, records and messages, for both batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.payloads import (
    is_complete_json_object,
    parse_payload,
    serialize_record,
)
from starledger.functions.records import has_usable_language, is_accepted
from starledger.functions.times import format_iso_timestamp
from starledger.schemas import (
    KEYED_ROW_SCHEMA,
    PARTITIONED_ROW_SCHEMA,
    RECORD_FIELDS,
    get_position_fields,
)


def catalog_to_records(catalog: DataFrame) -> DataFrame:
    """Convert catalogue entries to the published record schema."""
    return catalog.select(
        "id",
        F.col("full_name").alias("name"),
        F.col("stargazers_count").alias("stars"),
        F.col("forks_count").alias("forks"),
        "language",
        format_iso_timestamp("created_at").alias("created_at"),
        format_iso_timestamp("updated_at").alias("updated_at"),
        F.col("html_url").alias("url"),
    )


def encode(records: DataFrame) -> DataFrame:
    """Add a `value` column containing each row's serialised record fields."""
    return records.withColumn("value", serialize_record())


def decode(messages: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Parse each payload into the record `fields`, and flag valid JSON objects as `well_formed`.

    Never drops a message or raises a parse error. A malformed payload yields null in all fields,
    while a type mismatch yields null in the affected field only.
    """
    # Catalyst would inline a plain projection of the parser into every downstream filter. These
    # filters are not pushed down through a generator, so each payload is parsed only once.
    parse_once = F.explode_outer(F.array(parse_payload(F.col("value"), fields)))
    parsed = F.col("_parsed")
    return (
        messages.withColumn("_parsed", parse_once)
        .withColumn("well_formed", is_complete_json_object(parsed))
        .withColumns(
            {name: F.when(F.col("well_formed"), parsed[name]) for name in fields}
        )
        .drop("_parsed")
    )


def parse_clean_records(messages: DataFrame) -> DataFrame:
    """Return the position and record of each message with a usable language, even without an id.

    The position is `seq`, or the timestamp, partition and offset for a partitioned log.
    """
    position = get_position_fields(
        KEYED_ROW_SCHEMA if "seq" in messages.columns else PARTITIONED_ROW_SCHEMA
    )
    return (
        decode(messages).filter(has_usable_language()).select(*position, *RECORD_FIELDS)
    )


def parse_accepted_records(
    messages: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return `seq`, `sent_at` and the record `fields` of each message the keyed table accepts."""
    required_fields = [
        name for name in RECORD_FIELDS if name in ("id", "language", *fields)
    ]
    return (
        decode(messages, required_fields)
        .filter(is_accepted())
        .select("seq", "sent_at", *fields)
    )
