"""Ingestion that quarantines rejected messages and replays them with lenient parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.payloads import parse_lenient_fields, get_lenient_value
from starledger.functions.records import is_accepted
from starledger.jobs import job
from starledger.operators.messages import decode
from starledger.schemas import KEYED_ROW_SCHEMA, MESSAGE_SCHEMA, RECORD_FIELDS
from starledger.sources.keyed_table import ParquetKeyedTable, open_job_table
from starledger.sources.scratch import materialize, new_scratch_path
from starledger.sources.tables import MESSAGES
from starledger.streaming.base import MicroBatchJob


def recover_records(messages: DataFrame) -> DataFrame:
    """Return the record and `seq` of each message that passes validation when parsed leniently."""
    # The generator stops the optimizer from inlining the parser into every field and filter.
    parsed_fields = F.explode(F.array(parse_lenient_fields(F.col("value")))).alias(
        "fields"
    )
    record_cols = (
        get_lenient_value(F.col("fields"), name).alias(name) for name in RECORD_FIELDS
    )
    return (
        messages.select("seq", parsed_fields)
        .select(*record_cols, "seq")
        .filter(is_accepted())
    )


class QuarantiningIngest(MicroBatchJob):
    """Upserts accepted messages into `table`, and quarantines all others unchanged.

    The quarantine uses even batch IDs for streaming batches and odd batch IDs for replays.
    """

    def __init__(self, table: ParquetKeyedTable, folder: str):
        super().__init__(table.spark, folder)
        self.table = table.create()
        self.quarantine = self.journal("quarantine", MESSAGE_SCHEMA)
        self._recovered = self.journal("recovered", KEYED_ROW_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode(stream).withColumn(
            "value", F.when(~is_accepted(), F.col("value"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = materialize(batch, "decoded")
        self.table.upsert(decoded.filter(is_accepted()))
        self.quarantine.append(
            2 * batch_id, decoded.filter(~is_accepted()).select(*MESSAGE_SCHEMA.names)
        )

    def replay(self) -> None:
        """Move recoverable records from quarantine to the table. The stream must be stopped.

        Records keep their `seq`, so they never overwrite a newer row. The quarantine is replaced
        last, so an interrupted replay can be retried and repeating a completed one is a no-op.
        """
        last_batch_id = self.quarantine.last_batch()
        if last_batch_id is None or last_batch_id % 2:
            return
        quarantined = self.quarantine.read()
        recovered = self._recovered.append(
            last_batch_id + 1, recover_records(quarantined)
        )
        self.table.upsert(recovered)
        self.quarantine.replace(
            last_batch_id + 1, quarantined.join(recovered, "seq", "anti")
        )

    def result(self) -> DataFrame:
        """Return all recovered records; `in_table` flags those that are their id's current row."""
        current = self.table.read().select("seq", F.lit(True).alias("in_table"))
        recovered = self._recovered.read().dropDuplicates(["seq"])
        return recovered.join(current, "seq", "left").fillna({"in_table": False})


@job
def replay_quarantined_messages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Recover quarantined messages with lenient parsing, without overwriting newer rows."""
    folder = folder or new_scratch_path(spark, "replay")
    ingest = QuarantiningIngest(open_job_table(spark, folder), folder)
    ingest.start(MESSAGES.stream(spark, data_dir)).awaitTermination()
    ingest.replay()
    return ingest.result()
