"""Process a backlog of log files in size-bounded steps, in `seq` order."""

import bisect
import math
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamWriter

from starledger.schemas import MESSAGE_SCHEMA
from starledger.sources import files
from starledger.sources.scratch import scratch_scope
from starledger.sources.tables import MESSAGES, get_max_batch_bytes
from starledger.streaming.base import MicroBatchJob, StreamJob

_STEP_SCHEMA = pa.schema(
    {
        "number": pa.int64(),
        "first": pa.int64(),
        "last": pa.int64(),
        "paths": pa.list_(pa.string()),
    }
)


class SeqRangeRunner(StreamJob):
    """Runs `job` over the pending messages of a Parquet log, one `seq` range at a time.

    Spark's file source splits a backlog only at file boundaries and orders by modification time,
    so it is used here only to discover new files. Their `seq` values are split into at least
    `min_steps` ranges of about `step_bytes`. Each range is one batch of the job, reads only the
    overlapping files, and is checkpointed on completion so a restart resumes at the interrupted step.
    """

    def __init__(
        self, job: MicroBatchJob, step_bytes: int | None = None, min_steps: int = 1
    ):
        super().__init__(job.spark, job.folder)
        self._job = job
        self._step_bytes = step_bytes or get_max_batch_bytes(job.spark)
        self._min_steps = min_steps
        self._steps = job.journal("steps", from_arrow_schema(_STEP_SCHEMA))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        offsets = stream.select("seq", "_metadata.file_path", "_metadata.file_size")
        return offsets.writeStream.foreachBatch(self._take_steps)

    def result(self) -> DataFrame:
        return self._job.result()

    def _take_steps(self, offsets: DataFrame, batch_id: int) -> None:
        if self._steps.last_batch() != batch_id:
            planned_steps = self._plan(offsets)
            if not planned_steps:
                return
            table = pa.Table.from_pylist(planned_steps, _STEP_SCHEMA)
            self._steps.replace(batch_id, self.spark.createDataFrame(table).coalesce(1))
        *steps, last_step = sorted(self._steps.read().collect())
        for step in steps:
            marker_path = f"{self.folder}/steps-done/{step.number}"
            if not files.exists(self.spark, marker_path):
                self._take(step)
                files.write_success_marker(self.spark, marker_path)
        # The last step needs no marker because Spark's batch commit records its completion.
        self._take(last_step)

    def _take(self, step: Row) -> None:
        log_df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(*step.paths)
        messages = log_df.where(F.col("seq").between(step.first, step.last))
        with scratch_scope(self.spark):
            self._job.process(self._job.prepare(messages), step.number)

    def _plan(self, offsets: DataFrame) -> list[dict]:
        """Plan the steps for a backlog. Collects one row per file, like Spark's own file listing."""
        by_file = offsets.groupBy("file_path", "file_size")
        file_ranges = by_file.agg(
            F.min("seq").alias("first"), F.max("seq").alias("last")
        ).collect()
        if not file_ranges:
            return []
        backlog_bytes = sum(file.file_size for file in file_ranges)
        num_steps = max(self._min_steps, math.ceil(backlog_bytes / self._step_bytes))
        end_seqs = {max(file.last for file in file_ranges)}
        if quantiles := [number / num_steps for number in range(1, num_steps)]:
            end_seqs.update(
                offsets.agg(
                    F.percentile_approx("seq", quantiles, 20 * num_steps)
                ).first()[0]
            )
        end_seqs = sorted(end_seqs)
        start_seqs = [
            min(file.first for file in file_ranges),
            *(end + 1 for end in end_seqs[:-1]),
        ]

        next_step_number = max(
            (step.number + 1 for step in self._steps.read().collect()), default=0
        )
        steps = [
            {"number": number, "first": first_seq, "last": last_seq, "paths": []}
            for number, (first_seq, last_seq) in enumerate(
                zip(start_seqs, end_seqs), next_step_number
            )
        ]
        for file in file_ranges:
            first_index, last_index = (
                bisect.bisect_left(end_seqs, seq) for seq in (file.first, file.last)
            )
            for step in steps[first_index : last_index + 1]:
                step["paths"].append(unquote(file.file_path))
        return steps


def catch_up_in_order(job: MicroBatchJob, data_dir: str) -> DataFrame:
    """Run `job` on all pending messages in `data_dir` in `seq` order and return its result."""
    return SeqRangeRunner(job).catch_up(
        MESSAGES.stream(job.spark, data_dir, keep_seq_order=True)
    )
