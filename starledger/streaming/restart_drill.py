"""Inject a worst-case ingestion failure to verify recovery on a given log and file store."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from starledger.jobs import job
from starledger.sources import files
from starledger.sources.keyed_table import open_job_table
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import MESSAGES, STORED_REPOS
from starledger.streaming.ingest import Ingest
from starledger.streaming.steps import SeqRangeRunner

# One committed batch, one written but not checkpointed, and at least one unread.
_MIN_BATCHES = 3
_INTERRUPTED_BATCH = 1
_INJECTED_FAILURE_MESSAGE = "Planned stop of the restart drill"


class _InterruptedIngest(Ingest):
    """Fails once per job folder, after a batch is upserted but before it is checkpointed."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        marker_path = f"{self.folder}/stopped"
        if batch_id == _INTERRUPTED_BATCH and not files.exists(self.spark, marker_path):
            files.write_success_marker(self.spark, marker_path)
            raise InterruptedError(_INJECTED_FAILURE_MESSAGE)


def run_restart_drill(
    messages: DataFrame, initial_rows: DataFrame, folder: str
) -> DataFrame:
    """Ingest a stream of log files with one injected failure and two restarts; return the table.

    The first restart replays the interrupted batch and reads the rest; the second finds no new
    input. Each repeats the table setup, as a new process would. Batches are bounded `seq` ranges,
    so the failure can occur partway through a file. Subsequent calls process only new input.
    """

    def run_ingest() -> DataFrame:
        table = open_job_table(messages.sparkSession, folder).create(initial_rows)
        ingest = _InterruptedIngest(table, folder)
        return SeqRangeRunner(ingest, min_steps=_MIN_BATCHES).catch_up(messages)

    try:
        run_ingest()
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
        run_ingest()
    return run_ingest()


@job
def stream_ingest_resume(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Interrupt ingestion into a copy of the stored table, restart it, and return the table."""
    messages = MESSAGES.stream(spark, data_dir, keep_seq_order=True)
    folder = folder or new_scratch_path(spark, "restart-drill")
    return run_restart_drill(messages, STORED_REPOS.read(spark, data_dir), folder)
