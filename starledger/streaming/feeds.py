"""Append-only feeds that process each message independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starledger.functions.records import has_usable_language
from starledger.jobs import job
from starledger.operators.joins import lookup
from starledger.operators.messages import parse_clean_records, decode
from starledger.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA, RECORD_FIELDS, as_ddl
from starledger.sources.outputs import print_rows
from starledger.sources.scratch import materialize
from starledger.sources.tables import CATALOG, MESSAGES
from starledger.streaming.base import MicroBatchJob, StreamJob
from starledger.streaming.state import split_by_ids

_FEED_ROW_SCHEMA = f"seq BIGINT, {as_ddl(RECORD_SCHEMA)}"


class CleanFeed(StreamJob):
    """Appends every record with a usable language to a sink of any streaming `format`.

    File formats write to the job's folder unless `options` sets a `path`. "console" prints every
    record in full, whereas Spark's built-in sink shows only the first 20 rows, truncated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        format: str = "parquet",
        **options,
    ):
        super().__init__(spark, folder)
        self._format = format
        self._options = {"path": f"{self.folder}/records", **options}

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = parse_clean_records(stream).writeStream
        if self._format == "console":
            return sink.foreachBatch(lambda records, _: print_rows(records))
        return sink.format(self._format).options(**self._options)

    def result(self) -> DataFrame:
        return self.spark.read.load(
            format=self._format, schema=_FEED_ROW_SCHEMA, **self._options
        )


class Quarantine(StreamJob):
    """Routes each message to the clean output, or to quarantine with its reason and raw payload.

    The two outputs are partitions of one file sink, so each payload is decoded once and each
    batch is committed to both outputs atomically.
    """

    _SCHEMA = f"{as_ddl(MESSAGE_SCHEMA)}, {as_ddl(RECORD_SCHEMA)}, reason STRING, output STRING"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        reason = (
            F.when(F.zeroifnull(F.octet_length("value")) == 0, "empty")
            .when(~F.col("well_formed"), "malformed")
            .when(F.col("language").isNull(), "no_language")
            .when(~has_usable_language(), "placeholder_language")
            .when(F.col("id").isNull(), "no_id")
        )
        is_rejected = F.col("reason").isNotNull()
        classified = decode(stream).withColumn("reason", reason)
        routed = classified.drop("well_formed").withColumns(
            {
                "value": F.when(is_rejected, F.col("value")),
                "output": F.when(is_rejected, "quarantine").otherwise("clean"),
            }
        )
        sink = routed.writeStream.format("parquet").partitionBy("output")
        return sink.option("path", f"{self.folder}/messages")

    def accepted(self) -> DataFrame:
        """Return the `seq`, `sent_at` and record fields of every accepted message."""
        return self._read("clean").select("seq", "sent_at", *RECORD_FIELDS)

    def rejected(self) -> DataFrame:
        """Return the raw quarantined messages, ready for replay, with rejection reason and id."""
        return self._read("quarantine").select(*MESSAGE_SCHEMA.names, "reason", "id")

    def result(self) -> DataFrame:
        payload_bytes = F.octet_length("value").cast("long").alias("payload_bytes")
        return self.rejected().select("seq", "sent_at", "reason", "id", payload_bytes)

    def _read(self, output: str) -> DataFrame:
        routed = self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/messages")
        return routed.filter(F.col("output") == output)


class LanguageEnrichment(MicroBatchJob):
    """Forwards records, filling in the language from the catalog where their own is unusable.

    Only the records that need the lookup and their matching catalog entries are shuffled.
    """

    def __init__(self, catalog: DataFrame, folder: str | None = None):
        super().__init__(catalog.sparkSession, folder)
        self._languages = catalog.filter(has_usable_language()).select("id", "language")
        self._records = self.journal(
            "records", f"{_FEED_ROW_SCHEMA}, from_catalog BOOLEAN"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            decode(stream).filter(F.col("id").isNotNull()).select("seq", *RECORD_FIELDS)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        flagged = materialize(batch, "records").withColumn(
            "from_catalog", ~has_usable_language()
        )
        missing_language = flagged.filter("from_catalog").drop("language")
        languages, _ = split_by_ids(self._languages, missing_language)
        enriched = lookup(missing_language, languages, ["id"], spread_by="seq")
        self._records.append(
            batch_id, flagged.filter("NOT from_catalog").unionByName(enriched)
        )

    def result(self) -> DataFrame:
        return self._records.read()


@job
def stream_clean_feed(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Append every decoded record with a usable language to an output, including duplicates."""
    return CleanFeed(spark, folder).catch_up(MESSAGES.stream(spark, data_dir))


@job
def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Quarantine messages that ingestion would drop, with the reason, for inspection and replay."""
    return Quarantine(spark, folder).catch_up(MESSAGES.stream(spark, data_dir))


@job
def stream_fill_language(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Enrich records that lack a usable language by looking it up in the catalog."""
    enrichment = LanguageEnrichment(CATALOG.read(spark, data_dir), folder)
    return enrichment.catch_up(MESSAGES.stream(spark, data_dir))
