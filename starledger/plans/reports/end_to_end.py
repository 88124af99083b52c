"""End-to-end pipelines that run the producer, ingestion and reports in sequence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starledger.defaults import LAST_DAY
from starledger.jobs import job
from starledger.plans.producer.publish import publish_daily_lists
from starledger.plans.reports.languages import report_on_table
from starledger.sources.keyed_table import open_job_table
from starledger.sources.message_log import FileLog
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import MESSAGES, SIGHTINGS, STORED_REPOS
from starledger.streaming.ingest import Ingest


@job
def log_to_language_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LAST_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the log into a copy of the stored table, then build both language reports."""
    folder = folder or new_scratch_path(spark, "log-to-reports")
    table = open_job_table(spark, folder).create(STORED_REPOS.read(spark, data_dir))
    Ingest(table, folder).catch_up(MESSAGES.stream(spark, data_dir))
    return report_on_table(table, as_of)


@job
def polls_to_language_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LAST_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Publish each day's top ten, ingest the messages, and report on those repositories."""
    folder = folder or new_scratch_path(spark, "polls-to-reports")
    log = FileLog(spark, f"{folder}/log")
    publish_daily_lists(SIGHTINGS.read(spark, data_dir), log)
    table = open_job_table(spark, folder)
    Ingest(table, folder).catch_up(log.stream())
    return report_on_table(table, as_of)
