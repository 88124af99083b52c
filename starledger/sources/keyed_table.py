"""Keyed tables that keep one row per repository id: the one with the highest log position."""

import re
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.operators.latest import latest_per_key
from starledger.schemas import (
    KEYED_ROW_SCHEMA,
    PARTITIONED_ROW_SCHEMA,
    RECORD_SCHEMA,
    RECORD_FIELDS,
    as_ddl,
    get_position_fields,
)
from starledger.session import estimate_scan_bytes, get_write_parallelism
from starledger.sources import files

BUCKET_BYTES = 512 << 20
# Spark's limit on the number of buckets per table.
MAX_BUCKETS = 100_000

CASSANDRA_CATALOG = "com.datastax.spark.connector.datasource.CassandraCatalog"
# Offset added to `seq` so that the write time is later than any wall-clock write time.
_LOG_WRITE_TIME = 1 << 60

_GENERATION_PATTERN = re.compile(
    r"generation-(?P<number>\d+)-buckets-(?P<buckets>\d+)-(?P<suffix>\w+)"
)


class KeyedTable(Protocol):
    """Interface for a table keyed by `id`, used by ingestion and reports."""

    spark: SparkSession

    def create(self) -> Self:
        """Create the table if it does not exist, preserving any existing rows."""

    def read(self) -> DataFrame:
        """Return the current row for each id."""

    def upsert(self, records_df: DataFrame) -> None:
        """Insert or fully replace each id's row with its highest-position record."""

    def compact(self) -> None:
        """Discard superseded row versions without changing the current rows."""


class ParquetKeyedTable:
    """A single-writer, merge-on-read keyed table on plain Parquet.

    Parquet has no in-place updates, and rewriting the whole table for each batch is expensive.
    Upserts therefore append to a table of row versions, and `name` is a view of the latest version
    per id. The versions are bucketed by id, so neither the view nor a join on id shuffles them.

    Retried and partial writes are safe: every version is a valid record, and the view deduplicates
    them. Compaction rewrites the current rows to a new generation, a separate folder under
    `location`. The previous generation is retained for active readers. Unless `buckets` is set,
    each generation's bucket count is derived from its size and the cluster's parallelism.
    The non-record columns of `schema` define a row's position.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        buckets: int | None = None,
        schema: StructType = KEYED_ROW_SCHEMA,
    ):
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(
                f"Expected a table name like namespace.table, got {name!r}"
            )
        self.spark = spark
        self.name = name
        self.location = files.qualify_path(spark, location)
        self._buckets = buckets
        self._schema = schema
        self._position = get_position_fields(schema)
        # A revision inherits the rank of the versions it supersedes; its number breaks the tie.
        self._rank = (
            f"greatest(struct({', '.join(self._position)}), revision.overrules)"
        )
        position_type = StructType(
            [schema[name] for name in self._position]
        ).simpleString()
        self._columns = (
            f"{as_ddl(schema)}, "
            f"revision STRUCT<overrules: {position_type}, number: INT, deletes: BOOLEAN>"
        )
        self._generation: str | None = None
        self._own_folders = files.FolderManager(spark, self.location)

    def create(self, initial_df: DataFrame | None = None) -> Self:
        """Create the namespace and the table if they do not exist. This method is idempotent.

        Existing data at `location` is reused, even if it was never registered in this catalog.
        `initial_df` must have one row per id and is loaded only if the table was never written.
        """
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name.partition('.')[0]} LOCATION :folder",
            {"folder": f"{self.location}/_namespace"},
        )
        self._generation = self._generation_in_catalog()
        generations = files.list_committed_folders(
            self.spark, self.location, _GENERATION_PATTERN
        )
        if generations:
            self._switch_to(generations[-1].string)
        elif initial_df is not None:
            self.replace(initial_df)
        elif not self._generation:
            self._switch_to(self._next_generation(size=0))
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the current row for each id, unaffected by later writes."""
        versions_table = self._versions(self._generation)
        self.spark.catalog.refreshTable(versions_table)
        snapshot_df = self.spark.table(self.name)
        # Refresh again, or the next insert would share and update the snapshot's file listing.
        self.spark.catalog.refreshTable(versions_table)
        return snapshot_df

    def upsert(self, records_df: DataFrame) -> None:
        """Insert or fully replace each id's row with its highest-position record."""
        latest_df = latest_per_key(
            records_df.select(*self._schema.names), order=self._position
        )
        self._append(latest_df, self._generation)

    def revise(self, changes_df: DataFrame) -> None:
        """Apply one change per id regardless of position, deleting rows where `deletes` is true.

        Only the changes are written, and empty input creates no files. A later message still
        replaces a revised row if its position exceeds all earlier ones. `changes_df` should be a
        plain table scan, because it is evaluated twice.
        """
        if changes_df.isEmpty():
            return
        versions_table = self._versions(self._generation)
        self.spark.catalog.refreshTable(versions_table)
        max_versions_df = (
            self.spark.table(versions_table)
            .groupBy("id")
            .agg(
                F.max(F.expr(self._rank)).alias("overrules"),
                F.max("revision.number").alias("last"),
            )
        )
        revision = F.struct(
            "overrules", (F.zeroifnull("last") + 1).alias("number"), "deletes"
        )
        revised_df = changes_df.join(max_versions_df, "id", "left").withColumn(
            "revision", revision
        )
        self._append(revised_df, self._generation)

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table with `df`, which has one row per id and may read from it."""
        self._own_folders.remove_all_but({self._generation})
        generation = self._next_generation(estimate_scan_bytes(df))
        self._register(generation)
        self._append(df.to(self._schema), generation)
        self._switch_to(generation)

    def compact(self) -> None:
        """Rewrite the current rows to a new generation, omitting superseded versions."""
        self.replace(self.read())

    def superseded_folders(self) -> list[str]:
        """Return the paths of earlier generations, safe to delete once their readers finish."""
        generations = files.list_committed_folders(
            self.spark, self.location, _GENERATION_PATTERN
        )
        return [
            f"{self.location}/{generation.string}" for generation in generations[:-1]
        ]

    def _versions(self, generation: str) -> str:
        return f"{self.name}_versions_{_GENERATION_PATTERN.fullmatch(generation)['suffix']}"

    def _generation_in_catalog(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        folder = self.spark.catalog.getTable(self.name).description or ""
        location, _, generation = folder.rpartition("/")
        if location != self.location:
            raise ValueError(
                f"{self.name} already exists and is not the table at {self.location}"
            )
        return generation

    def _next_generation(self, size: int) -> str:
        number = 0
        if self._generation:
            number = int(_GENERATION_PATTERN.fullmatch(self._generation)["number"]) + 1
        buckets = self._buckets or max(
            get_write_parallelism(self.spark), size // BUCKET_BYTES
        )
        prefix = f"generation-{number:08d}-buckets-{min(buckets, MAX_BUCKETS)}"
        return self._own_folders.new(prefix).rpartition("/")[2]

    def _register(self, generation: str) -> None:
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self._versions(generation)} ({self._columns})
            USING parquet
            CLUSTERED BY (id) INTO {_bucket_count(generation)} BUCKETS
            LOCATION :folder
            """,
            {"folder": f"{self.location}/{generation}"},
        )

    def _append(self, df: DataFrame, generation: str) -> None:
        versions_df = df.to(self.spark.table(self._versions(generation)).schema)
        # Use one task per bucket; otherwise every task would write a small file to each bucket.
        bucketed_df = versions_df.repartition(_bucket_count(generation), "id")
        bucketed_df.write.insertInto(self._versions(generation))
        files.write_success_marker(self.spark, f"{self.location}/{generation}")

    def _switch_to(self, generation: str) -> None:
        if generation == self._generation:
            return
        self._register(generation)
        self.spark.sql(
            f"""
            CREATE OR REPLACE VIEW {self.name} COMMENT :folder AS
            SELECT {", ".join(self._schema.names)}
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY id ORDER BY {self._rank} DESC, revision.number DESC NULLS LAST
                ) AS age
                FROM {self._versions(generation)}
            )
            WHERE age = 1 AND revision.deletes IS NOT TRUE
            """,
            {"folder": f"{self.location}/{generation}"},
        )
        if self._generation:
            # The table is external, so this removes its catalog entry without deleting its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {self._versions(self._generation)}")
        self._generation = generation


def read_stored_schema(spark: SparkSession, location: str) -> StructType | None:
    """Return the row schema of the Parquet table at `location`, or None if it was never written."""
    generations = files.list_committed_folders(spark, location, _GENERATION_PATTERN)
    if not generations:
        return None
    columns = spark.read.parquet(f"{location}/{generations[-1].string}").columns
    return KEYED_ROW_SCHEMA if "seq" in columns else PARTITIONED_ROW_SCHEMA


def _bucket_count(generation: str) -> int:
    return int(_GENERATION_PATTERN.fullmatch(generation)["buckets"])


@dataclass(frozen=True)
class CassandraKeyedTable:
    """A keyed table backed by Cassandra, which upserts natively by primary key.

    `name` is `catalog.keyspace.table`. If `host` is set, the catalog is configured to use the Spark
    Cassandra connector; otherwise it must already be configured. Cassandra is last-write-wins, so
    the write time is derived from `seq`, or from `sent_at` for a multi-partition log. Batches can
    therefore arrive in any order. Ties in `sent_at` are resolved by Cassandra.
    """

    spark: SparkSession
    name: str
    host: str | None = None
    replication_factor: int = 1
    format: str = "org.apache.spark.sql.cassandra"

    def create(self) -> Self:
        if self.host:
            self.spark.conf.set(
                f"spark.sql.catalog.{self.name.split('.')[0]}", CASSANDRA_CATALOG
            )
            self.spark.conf.set("spark.cassandra.connection.host", self.host)
        keyspace = self.name.rpartition(".")[0]
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {keyspace} WITH DBPROPERTIES "
            f"(class = 'SimpleStrategy', replication_factor = '{self.replication_factor}')"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({as_ddl(RECORD_SCHEMA)}) PARTITIONED BY (id)"
        )
        return self

    def read(self) -> DataFrame:
        return self.spark.read.load(format=self.format, **self._options())

    def upsert(self, records_df: DataFrame) -> None:
        if "seq" in records_df.columns:
            position_fields = ["seq"]
            write_time = F.col("seq") + _LOG_WRITE_TIME
        else:
            position_fields = get_position_fields(PARTITIONED_ROW_SCHEMA)
            write_time = F.unix_micros("sent_at")
        latest_df = latest_per_key(records_df, order=position_fields)
        writer = latest_df.select(*RECORD_FIELDS, write_time.alias("write_time")).write
        writer.save(
            format=self.format, mode="append", writetime="write_time", **self._options()
        )

    def compact(self) -> None:
        """Do nothing, because Cassandra handles compaction itself."""

    def _options(self) -> dict[str, str]:
        _, keyspace, table = self.name.split(".")
        host_options = (
            {"spark.cassandra.connection.host": self.host} if self.host else {}
        )
        return {"keyspace": keyspace, "table": table, **host_options}


def open_job_table(
    spark: SparkSession, folder: str, schema: StructType = KEYED_ROW_SCHEMA
) -> ParquetKeyedTable:
    """Return the keyed table in a job's folder, named by its path hash so that reruns reuse it."""
    location = f"{folder}/table"
    name = f"starledger_work.repos_{files.hash_path(spark, location)}"
    return ParquetKeyedTable(spark, name, location, schema=schema)
