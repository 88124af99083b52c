"""Input tables in a data directory. Each is a Parquet file or a directory of Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starledger import schemas
from starledger.sources import files

# Micro-batch input size per core: large enough for several waves of tasks, and small enough
# that a long backlog is checkpointed regularly.
BATCH_BYTES_PER_CORE = 1 << 30


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer detect this and eliminate joins."""
    return spark.createDataFrame([], schema).limit(0)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size, in bytes, of a streaming job's micro-batch."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    files_per_batch: int | None = None,
    keep_seq_order: bool = False,
) -> DataFrame:
    """Stream the Parquet files at `path`, oldest first.

    Spark orders files by modification time, which need not match the `seq` order of a backlog.
    With `keep_seq_order`, each batch therefore includes all pending files, for `SeqRangeRunner`
    to split by `seq`. Set `files_per_batch` for such a job only if the files are in order.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not keep_seq_order:
        reader = reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so convert the file path to a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class InputTable:
    """A table stored in a data directory as `<name>.parquet`."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, *, keep_seq_order: bool = False
    ) -> DataFrame:
        """Stream the table from the beginning; see `stream_parquet`."""
        path = self.path(data_dir)
        return stream_parquet(spark, path, self.schema, keep_seq_order=keep_seq_order)


CATALOG = InputTable("repo_catalog", schemas.CATALOG_ENTRY_SCHEMA)
SIGHTINGS = InputTable("repo_sightings", schemas.SIGHTING_SCHEMA)
MESSAGES = InputTable("repo_messages", schemas.MESSAGE_SCHEMA)
STORED_REPOS = InputTable("stored_repos", schemas.RECORD_SCHEMA)
SAVED_SEARCHES = InputTable("saved_searches", schemas.SAVED_SEARCH_SCHEMA)
