"""Derived copies of the message log: decoded, compacted, and unioned with the poll history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.records import has_usable_language, is_accepted
from starledger.jobs import job
from starledger.operators.messages import decode
from starledger.schemas import MESSAGE_SCHEMA, RECORD_FIELDS
from starledger.sources import files
from starledger.sources.outputs import append_files, read_back, write_table
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import MESSAGES, SIGHTINGS


def compact(messages: DataFrame) -> DataFrame:
    """Keep each repository's latest message and, if different, its latest accepted one, unchanged.

    Keeping only the latest would lose the row of a repository that no longer has a usable language.
    """
    message = F.struct(*MESSAGE_SCHEMA.names)
    latest_per_repo = (
        decode(messages, ["id", "language"])
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max_by(message, "seq").alias("last"),
            F.max_by(message, F.when(has_usable_language(), F.col("seq"))).alias(
                "accepted"
            ),
        )
    )
    accepted_is_older = F.col("accepted.seq") < F.col("last.seq")
    retained = F.when(accepted_is_older, F.array("accepted", "last")).otherwise(
        F.array("last")
    )
    return latest_per_repo.select(F.inline(retained))


def archive_feeds(sightings: DataFrame, messages: DataFrame, folder: str) -> DataFrame:
    """Append records missing from the archive in `folder` and read the archive back.

    Records are identified by feed and `seq`, and duplicates are matched by count, so retries are
    idempotent.
    """
    poll_records = sightings.select(
        *RECORD_FIELDS, F.lit("sightings").alias("feed"), "seq"
    )
    log_records = decode(messages).select(
        *RECORD_FIELDS, F.lit("messages").alias("feed"), "seq"
    )
    records = poll_records.unionByName(log_records)
    if files.exists(records.sparkSession, folder):
        records = records.exceptAll(read_back(poll_records, folder))
    append_files(records, folder)
    return read_back(poll_records, folder)


def count_duplicates(records: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct record in each feed."""
    return records.groupBy(*RECORD_FIELDS).agg(
        F.count_if(F.col("feed") == "sightings").alias("from_sightings"),
        F.count_if(F.col("feed") == "messages").alias("from_messages"),
    )


@job
def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the full log into typed columns, with nulls for unparseable values."""
    return decode(MESSAGES.read(spark, data_dir)).select(
        "seq", "sent_at", *RECORD_FIELDS
    )


@job
def compact_message_log(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write a compacted copy of the log and return the retained messages."""
    folder = folder or new_scratch_path(spark, "compacted-log")
    compacted = write_table(compact(MESSAGES.read(spark, data_dir)), folder)
    return decode(compacted, ["id", "language"]).select(
        "seq",
        "sent_at",
        "id",
        is_accepted().alias("accepted"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


@job
def union_record_feeds(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Union the poll history and the log into one archive and count each record by source feed."""
    sightings = SIGHTINGS.read(spark, data_dir)
    messages = MESSAGES.read(spark, data_dir)
    return count_duplicates(
        archive_feeds(sightings, messages, folder or new_scratch_path(spark, "pool"))
    )
