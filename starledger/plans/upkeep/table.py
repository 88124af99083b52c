"""Batch operations on the keyed table: merges, catalog sync and point-in-time restore."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.defaults import RESTORE_TIMESTAMP
from starledger.functions.records import changed_fields, has_usable_language
from starledger.functions.times import instant, timestamp_literal
from starledger.jobs import job
from starledger.operators.latest import latest_per_key
from starledger.operators.messages import parse_accepted_records, catalog_to_records
from starledger.schemas import KEYED_ROW_SCHEMA, RECORD_FIELDS
from starledger.sources.files import unique_suffix
from starledger.sources.keyed_table import ParquetKeyedTable, open_job_table
from starledger.sources.outputs import write_table
from starledger.sources.scratch import new_scratch_path, temporary_table
from starledger.sources.tables import CATALOG, MESSAGES, SIGHTINGS, STORED_REPOS


def merge_sightings(
    table: ParquetKeyedTable, sightings_df: DataFrame, audit_path: str
) -> DataFrame:
    """Upsert the latest usable sighting per id and return all rows with the `action` taken.

    The result is also written to a new folder at `audit_path`. Rows keep their existing log
    position, because a sighting's `seq` is not a log position.
    """
    latest_df = latest_per_key(
        sightings_df.filter(has_usable_language()).select(*KEYED_ROW_SCHEMA.names)
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged_df = _join_old_and_new(table.read(), latest_df).select(
        F.coalesce(new, old).alias("row"), action.alias("action"), "seq"
    )
    audit_df = write_table(merged_df.select("row.*", "action", "seq"), audit_path)
    changes_df = audit_df.filter(F.col("action").isin("inserted", "updated"))
    table.revise(changes_df.withColumn("deletes", F.lit(False)))
    return audit_df.drop("seq")


def upsert_by_updated_at(table: ParquetKeyedTable, messages_df: DataFrame) -> None:
    """Upsert messages, keeping the latest `updated_at` per id with `seq` as the tiebreaker.

    Taking the maximum is idempotent and order-independent, so the log can be merged in arbitrary
    batches and replayed safely.
    """
    version = F.struct(instant("updated_at").alias("updated"), "seq")
    latest_df = latest_per_key(
        parse_accepted_records(messages_df).drop("sent_at"), order=[version]
    )
    current_df = table.read().select("id", version.alias("held"))
    newer_df = latest_df.join(current_df, "id", "left").filter(
        F.isnull("held") | (version > F.col("held"))
    )
    with temporary_table(newer_df.drop("held"), "fresher") as changes_df:
        table.revise(changes_df.withColumn("deletes", F.lit(False)))


def sync_from_catalog(
    table: ParquetKeyedTable, catalog_df: DataFrame, audit_path: str
) -> DataFrame:
    """Sync the table with the catalog, write the changes to `audit_path` and return them.

    Ids that are no longer in the catalog are deleted. Entries without a usable language are
    ignored, as they are in message ingestion.
    """
    current_df = table.read()
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "delete")
        .when(~has_usable_language("new.language"), None)
        .when(old.isNull(), "insert")
        .when(old != new, "update")
    )
    differences = F.when(F.col("action") == "update", changed_fields(old, new))
    changes_df = write_table(
        _join_old_and_new(current_df, catalog_to_records(catalog_df))
        .withColumns({"action": action, "row": F.coalesce(new, old)})
        .filter(F.col("action").isNotNull())
        .select("row.*", "action", differences.alias("changed_fields"), "seq"),
        audit_path,
    )
    table.revise(changes_df.withColumn("deletes", F.col("action") == "delete"))
    return changes_df.drop("seq")


def get_table_as_of(
    snapshot_df: DataFrame, messages_df: DataFrame, moment: datetime
) -> DataFrame:
    """Apply all messages sent before `moment`, including late arrivals, to an earlier snapshot."""
    records_df = parse_accepted_records(
        messages_df.filter(F.col("sent_at") < timestamp_literal(moment))
    )
    return latest_per_key(snapshot_df.unionByName(records_df, allowMissingColumns=True))


def _join_old_and_new(current_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Full outer join current records (`old`, with `seq`) to incoming records (`new`) on id."""
    record = F.struct(*RECORD_FIELDS)
    return current_df.select("id", "seq", record.alias("old")).join(
        incoming_df.select("id", record.alias("new")), "id", "full"
    )


@job
def merge_sightings_into_table(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert the poll history into a copy of the stored table and report the action per row."""
    folder = folder or new_scratch_path(spark, "sightings-merge")
    table = open_job_table(spark, folder).create(STORED_REPOS.read(spark, data_dir))
    audit_path = f"{folder}/merges/{unique_suffix()}"
    return merge_sightings(table, SIGHTINGS.read(spark, data_dir), audit_path)


@job
def merge_freshest_wins(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert the log into a copy of the stored table, ignoring stale messages."""
    table = open_job_table(spark, folder or new_scratch_path(spark, "freshest-merge"))
    upsert_by_updated_at(
        table.create(STORED_REPOS.read(spark, data_dir)), MESSAGES.read(spark, data_dir)
    )
    return table.read()


@job
def sync_table_from_catalog(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Sync a copy of the stored table with the catalog and return the changes made."""
    folder = folder or new_scratch_path(spark, "catalog-sync")
    table = open_job_table(spark, folder).create(STORED_REPOS.read(spark, data_dir))
    audit_path = f"{folder}/changes/{unique_suffix()}"
    return sync_from_catalog(table, CATALOG.read(spark, data_dir), audit_path)


@job
def restore_table_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = RESTORE_TIMESTAMP,
    folder: str | None = None,
) -> DataFrame:
    """Rebuild the keyed table as of `moment` in a new folder, leaving the live table untouched."""
    restored_df = get_table_as_of(
        STORED_REPOS.read(spark, data_dir), MESSAGES.read(spark, data_dir), moment
    )
    return write_table(restored_df, folder or new_scratch_path(spark, "restored-table"))
