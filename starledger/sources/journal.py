"""Exactly-once Parquet tables for `foreachBatch`, which may process a batch more than once."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starledger.session import estimate_size_bytes
from starledger.sources import files
from starledger.sources.tables import empty_table

CompactionFn = Callable[[DataFrame], DataFrame]

# Folders merged per compaction. Keeps the number of folders read low for long-running streams.
MERGE_FAN_IN = 16
COMPACTED_FILE_BYTES = 64 << 20

_BATCH_FOLDER_PATTERN = re.compile(r"batches=(\d+)-(\d+)-\w+")


class _JournalEntry(NamedTuple):
    """A committed folder that covers batches `first` to `last`, inclusive."""

    first: int
    last: int
    name: str


class Journal:
    """A table in which each micro-batch is written once, to its own folder.

    A folder is visible only after its write commits, and a committed batch is not written again.
    A replayed batch reads the table as it was before that batch, so it produces the same result
    regardless of where the first attempt stopped.

    `fold` compacts the rows of several batches, for example to the latest row per key. If it is
    set, old folders are compacted periodically; otherwise data is never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        fold: CompactionFn | None = None,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._fold = fold
        self._partition_by = list(partition_by)
        self._own_folders = files.FolderManager(spark, path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an id below `before`, without applying `fold`."""
        return self._load(_select_covering_entries(self._entries(), before))

    def has_batches(self, before: int | None = None) -> bool:
        """Return whether any batch, or any with an id below `before`, has been committed."""
        return bool(_select_covering_entries(self._entries(), before))

    def last_batch(self) -> int | None:
        """Return the id of the latest committed batch, or None if there is none."""
        return max((entry.last for entry in self._entries()), default=None)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch and return its rows as read back from storage."""
        written_df = self._write(batch_id, batch_id, df)
        if self._fold and batch_id and batch_id % MERGE_FAN_IN == 0:
            self._merge_before(batch_id)
        return written_df

    def replace(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Replace the table contents with `df` as of this batch and return the written rows."""
        return self._write(0, batch_id, df)

    def _merge_before(self, batch_id: int) -> None:
        batch_count = MERGE_FAN_IN
        while batch_id % (batch_count * MERGE_FAN_IN) == 0:
            batch_count *= MERGE_FAN_IN
        first_batch = batch_id - batch_count
        entries = [
            entry
            for entry in _select_covering_entries(self._entries(), batch_id)
            if entry.first >= first_batch
        ]
        df = self._load(entries)
        file_count = estimate_size_bytes(df) // COMPACTED_FILE_BYTES + 1
        self._write(first_batch, batch_id - 1, self._fold(df.coalesce(file_count)))

    def _write(self, first_batch: int, last_batch: int, df: DataFrame) -> DataFrame:
        entries = self._entries()
        for entry in entries:
            if (entry.first, entry.last) == (first_batch, last_batch):
                return self._load([entry])
        active_entries = _select_covering_entries(
            entries, None
        ) + _select_covering_entries(entries, last_batch)
        self._own_folders.remove_all_but({entry.name for entry in active_entries})
        folder = self._own_folders.new(f"batches={first_batch:010d}-{last_batch:010d}")
        df.write.parquet(folder, partitionBy=self._partition_by)
        files.write_success_marker(self._spark, folder)
        return self._load(
            [_JournalEntry(first_batch, last_batch, folder.rpartition("/")[2])]
        )

    def _entries(self) -> list[_JournalEntry]:
        matches = files.list_committed_folders(
            self._spark, self._path, _BATCH_FOLDER_PATTERN
        )
        return [
            _JournalEntry(int(match[1]), int(match[2]), match.string)
            for match in matches
        ]

    def _load(self, entries: list[_JournalEntry]) -> DataFrame:
        if not entries:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(
            *(f"{self._path}/{entry.name}" for entry in entries)
        ).drop("batches")


def _select_covering_entries(
    entries: list[_JournalEntry], before: int | None
) -> list[_JournalEntry]:
    """Return the fewest entries that cover each batch below `before` exactly once."""
    selected = []
    for entry in sorted(entries, key=lambda entry: (-entry.last, entry.first)):
        if before is None or entry.last < before:
            selected.append(entry)
            before = entry.first
    return selected
