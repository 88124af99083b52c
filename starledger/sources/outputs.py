"""Helpers for Parquet and console output. Existing files are never overwritten."""

import csv
import secrets
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back. Fails if the folder already exists."""
    df.write.parquet(folder)
    return read_back(df, folder)


def append_files(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Append `df` to a Parquet folder. Concurrent writers are not supported."""
    # A unique attempt id prevents this write from committing files staged by a crashed write.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.parquet(folder, mode="append", partitionBy=list(partition_by))


def read_back(df: DataFrame, folder: str) -> DataFrame:
    """Read the entire Parquet folder that `df` was written to, using the schema of `df`."""
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def print_rows(df: DataFrame) -> None:
    """Print a header and all rows in order as untruncated TSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    strings_df = df.select(*(df[name].cast("string") for name in df.columns))
    writer.writerows(strings_df.fillna("NULL").toLocalIterator())
    sys.stdout.flush()
