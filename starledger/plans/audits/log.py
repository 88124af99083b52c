"""Audits of the message log: ingestion outcomes, stale overwrites and payload schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.payloads import field_name, json_type, parse_tagged_fields
from starledger.functions.records import has_usable_language, is_accepted
from starledger.functions.times import instant, utc_date, whole_seconds_between
from starledger.jobs import job
from starledger.operators.messages import parse_accepted_records, decode
from starledger.operators.sequences import (
    lead_value,
    max_before,
    with_running_columns,
    with_previous,
)
from starledger.operators.skew import sample_for_skew
from starledger.schemas import RECORD_FIELDS
from starledger.sources.scratch import materialize
from starledger.sources.tables import MESSAGES

FUNNEL_CLASSES = ("no_language", "no_id", "inserts", "repeats", "updates")


def compute_daily_funnel(messages: DataFrame) -> DataFrame:
    """Count the messages in each of `FUNNEL_CLASSES` per `sent_date`."""
    lagged = with_previous(
        _validate_messages(messages),
        ["id"],
        ["seq"],
        "record",
        sample=_validate_messages(sample_for_skew(messages)),
    )
    change_type = (
        F.when(F.col("previous").isNull(), "inserts")
        .when(F.col("previous") == F.col("record"), "repeats")
        .otherwise("updates")
    )
    classified = lagged.withColumn("class", F.coalesce("fault", change_type))
    return classified.groupBy("sent_date").agg(
        F.count("*").alias("received"),
        *(F.count_if(F.col("class") == name).alias(name) for name in FUNNEL_CLASSES),
        F.count_distinct("id").alias("repos"),
    )


def _validate_messages(messages: DataFrame) -> DataFrame:
    """Set `id` and `record` for accepted messages, and the rejection reason `fault` for others."""
    rejection_reason = F.when(~has_usable_language(), "no_language").when(
        F.col("id").isNull(), "no_id"
    )
    return decode(messages).select(
        "seq",
        utc_date("sent_at").alias("sent_date"),
        rejection_reason.alias("fault"),
        F.when(is_accepted(), F.col("id")).alias("id"),
        F.when(is_accepted(), F.struct(*RECORD_FIELDS)).alias("record"),
    )


def find_stale_messages(messages: DataFrame) -> DataFrame:
    """Return accepted messages with an older `updated_at` than an earlier one for the same id."""
    updates = parse_accepted_records(messages, ["id", "updated_at"]).select(
        "seq", "id", instant("updated_at").alias("updated")
    )
    windowed = with_running_columns(
        materialize(updates, "updates"),
        ["id"],
        ["seq"],
        freshest=max_before(F.col("updated")),
        next_seq=lead_value("seq"),
    )
    return windowed.filter(F.col("updated") < F.col("freshest")).select(
        "seq",
        "id",
        whole_seconds_between("updated", "freshest").alias("seconds_behind"),
        F.col("next_seq").isNull().alias("still_current"),
    )


def profile_field_types(messages: DataFrame) -> DataFrame:
    """Report how often and when each top-level field had each JSON type or was missing.

    Nearly all payloads share a few schemas, so messages are aggregated per schema before the
    schemas are exploded into fields.
    """
    schema_stats = (
        messages.select("sent_at", parse_tagged_fields(F.col("value")).alias("fields"))
        .groupBy(
            F.map_keys("fields").alias("keys"),
            F.transform(F.map_values("fields"), json_type).alias("types"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )
    present_fields = F.transform("keys", field_name)
    missing_fields = F.array_except(F.lit(list(RECORD_FIELDS)), present_fields)
    field_types = F.arrays_zip(
        F.concat(present_fields, missing_fields).alias("field"),
        F.concat(
            "types", F.transform(missing_fields, lambda _: F.lit("missing"))
        ).alias("json_type"),
    )
    return (
        schema_stats.select("*", F.inline(field_types))
        .groupBy(
            "field", "json_type", F.col("field").isin(*RECORD_FIELDS).alias("declared")
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


@job
def ingest_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages, inserts, updates and unchanged repeats per day."""
    return compute_daily_funnel(MESSAGES.read(spark, data_dir))


@job
def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stale messages that overwrote newer data, and flag those that are still current."""
    return find_stale_messages(MESSAGES.read(spark, data_dir))


@job
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, missing and mistyped payload fields, and when each was first seen."""
    return profile_field_types(MESSAGES.read(spark, data_dir))
