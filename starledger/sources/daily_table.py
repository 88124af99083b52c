"""A date-partitioned table in which a rerun replaces only the days that it covers."""

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.schemas import as_ddl
from starledger.sources import files
from starledger.sources.tables import empty_table

_RUN_PATTERN = re.compile(r"run=(?P<number>\d+)_(?P<first>[\d-]+)_(?P<last>[\d-]+)_\w+")


class DailyTable:
    """A table with one date-partitioned folder per run. Each day is read from its latest run.

    Unlike partition overwrite, this replaces all days of a run atomically, clears days for which
    the rerun has no rows, and loses no data if the rerun fails or produces incorrect results.
    The folder retains all runs, so external readers should use the table `register` maintains.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, day_column: str
    ):
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self._day_column = day_column

    def replace_days(self, df: DataFrame, first_day: date, last_day: date) -> None:
        """Replace the partitions from `first_day` to `last_day`, inclusive, with `df`."""
        run_number = max((int(run["number"]) + 1 for run in self._runs()), default=0)
        folder = f"{self._folder}/run={run_number:08d}_{first_day}_{last_day}_{files.unique_suffix()}"
        df.write.parquet(folder, partitionBy=self._day_column)
        files.write_success_marker(self._spark, folder)

    def read(self) -> DataFrame:
        """Return the current rows for all days. Superseded partitions are pruned from the scan."""
        runs = self._runs()
        if not runs:
            return empty_table(self._spark, self._schema)
        day = F.col(self._day_column)
        latest_run = F.coalesce(
            *(
                F.when(
                    day.between(run["first"], run["last"]),
                    run.string.removeprefix("run="),
                )
                for run in reversed(runs)
            )
        )
        schema = f"{as_ddl(self._schema)}, run STRING"
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        df = reader.parquet(*(f"{self._folder}/{run.string}" for run in runs))
        return df.filter(F.col("run") == latest_run).select(*self._schema.names)

    def register(self, name: str) -> DataFrame:
        """Create or update an external table whose partitions point to each day's latest run."""
        folder = files.qualify_path(self._spark, self._folder)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({as_ddl(self._schema)}) USING parquet "
            f"PARTITIONED BY ({self._day_column}) COMMENT :folder LOCATION :folder",
            {"folder": folder},
        )
        if self._spark.catalog.getTable(name).description != folder:
            raise ValueError(f"{name} already exists and is not the table at {folder}")
        partitions, locations = {}, {}
        for run in self._runs():
            first_day, last_day = map(date.fromisoformat, run.group("first", "last"))
            for day in (
                first_day + timedelta(offset)
                for offset in range((last_day - first_day).days + 1)
            ):
                key = f"day{day:%Y%m%d}"
                partitions[key] = f"PARTITION ({self._day_column} = '{day}')"
                locations[key] = f"{folder}/{run.string}/{self._day_column}={day}"
        if partitions:
            add_clauses = " ".join(
                f"{partitions[key]} LOCATION :{key}" for key in partitions
            )
            # The table is external, so dropping a partition does not delete its files.
            self._spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(partitions.values())}"
            )
            self._spark.sql(f"ALTER TABLE {name} ADD {add_clauses}", locations)
        return self._spark.table(name).select(*self._schema.names)

    def _runs(self) -> list[re.Match]:
        return files.list_committed_folders(self._spark, self._folder, _RUN_PATTERN)
