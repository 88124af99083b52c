"""Producer that serializes search results as JSON messages and appends them to a log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from starledger.defaults import LAST_DAY
from starledger.jobs import job
from starledger.operators.messages import decode, encode
from starledger.operators.search import (
    TRENDING,
    Search,
    build_daily_rankings,
    search_catalog,
)
from starledger.schemas import MESSAGE_SCHEMA, RECORD_FIELDS
from starledger.session import estimate_size_bytes
from starledger.sources import files
from starledger.sources.message_log import FileLog, MessageLog
from starledger.sources.scratch import materialize, new_scratch_path
from starledger.sources.tables import CATALOG, SIGHTINGS

# Rankings scale with the number of days, not repositories. This fits centuries of daily top tens.
MAX_BROADCAST_LIST_BYTES = 16 << 20

# The message schema extended with the repository's poll date and rank.
LISTED_MESSAGE_SCHEMA = StructType(
    [
        *MESSAGE_SCHEMA.fields,
        StructField("poll_date", DateType()),
        StructField("place", IntegerType()),
    ]
)


def publish_search(
    catalog: DataFrame, log: MessageLog, as_of: date, search: Search = TRENDING
) -> None:
    """Search the catalog and append one message per result, in rank order."""
    results = search_catalog(catalog, as_of, search).withColumns(
        {
            "seq": F.col("place").cast("long") + log.last_position(),
            "sent_at": F.current_timestamp(),
        }
    )
    log.append(encode(results))


def publish_daily_lists(
    sightings: DataFrame,
    log: MessageLog,
    search: Search = TRENDING,
    published: DataFrame | None = None,
) -> None:
    """Append each poll day's ranking, assigning `seq` in order of date, then rank.

    Skip entries whose `poll_date` and `place` are in `published`, making retries idempotent.
    """
    rankings = build_daily_rankings(sightings, search).select(
        "seq", "poll_date", "place"
    )
    if published is not None:
        rankings = rankings.join(published, ["poll_date", "place"], "anti")
    rankings = materialize(rankings, "lists")
    day_index = F.datediff("poll_date", rankings.agg(F.min("poll_date")).scalar()).cast(
        "long"
    )
    new_seq = day_index * search.top_k + F.col("place") + log.last_position()
    if estimate_size_bytes(rankings) <= MAX_BROADCAST_LIST_BYTES:
        ranked = sightings.join(F.broadcast(rankings), "seq").distinct()
    else:
        ranked = sightings.distinct().join(rankings, "seq")
    log.append(
        encode(ranked.withColumns({"seq": new_seq, "sent_at": F.col("polled_at")}))
    )


def publish_sightings(sightings: DataFrame, log: MessageLog) -> None:
    """Append every sighting to the log, using `polled_at` as `sent_at`.

    Preserve `seq` values if the log is empty; otherwise shift them to follow the last message.
    """
    messages = sightings.withColumnRenamed("polled_at", "sent_at")
    if last_seq := log.last_position():
        seq_shift = last_seq + 1 - sightings.agg(F.min("seq")).scalar()
        messages = messages.withColumn("seq", F.col("seq") + seq_shift)
    log.append(encode(messages))


def _read_decoded_log(log: MessageLog) -> DataFrame:
    return decode(log.read()).withColumn("payload", F.col("value").cast("string"))


@job
def publish_trending_repos(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LAST_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Publish the ten most-starred new repositories in the catalog and read the log back."""
    log = FileLog(spark, folder or new_scratch_path(spark, "trending-log"))
    publish_search(CATALOG.read(spark, data_dir), log, as_of)
    return _read_decoded_log(log).select(*RECORD_FIELDS, "payload")


@job
def publish_daily_trending(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Publish the top ten for each day in the poll history and read the log back."""
    log = FileLog(
        spark, folder or new_scratch_path(spark, "daily-log"), LISTED_MESSAGE_SCHEMA
    )
    published = log.read() if files.exists(spark, log.path) else None
    publish_daily_lists(SIGHTINGS.read(spark, data_dir), log, published=published)
    return _read_decoded_log(log).select("poll_date", "place", *RECORD_FIELDS)


@job
def publish_all_sightings(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Backfill a log from the full poll history and read it back."""
    log = FileLog(spark, folder or new_scratch_path(spark, "refilled-log"))
    publish_sightings(SIGHTINGS.read(spark, data_dir), log)
    return _read_decoded_log(log).select("seq", "payload", *RECORD_FIELDS)
