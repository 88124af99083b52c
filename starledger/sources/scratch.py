"""Scratch space for intermediate results, under the cluster's shared checkpoint folder."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starledger.session import is_local_mode
from starledger.sources.files import FolderManager, unique_suffix
from starledger.sources.outputs import write_table

_scope: ContextVar[FolderManager | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root()


@functools.cache
def _local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='starledger-')}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the application's scratch folder."""
    return f"{_application_folder(spark)}/{label}-{unique_suffix()}"


def _application_folder(spark: SparkSession) -> str:
    return f"{get_scratch_root(spark)}/starledger/{spark.sparkContext.applicationId}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as a scratch table, which is retained unless created in a `scratch_scope`.

    The table survives executor loss, truncates the lineage, allows column pruning on later reads,
    and gives the optimizer an accurate size for choosing join strategies.
    """
    scope = _scope.get()
    folder = scope.new(label) if scope else new_scratch_path(rows.sparkSession, label)
    return write_table(rows, folder)


def materialize_and_release(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows`, then trigger a JVM GC so executors can delete upstream shuffle files.

    Spark retains shuffle files until the next garbage collection, which may be half an hour away.
    A job with several consecutive large shuffles would otherwise need disk for all of them at once.
    """
    materialized_df = materialize(rows, label)
    rows.sparkSession._jvm.System.gc()
    return materialized_df


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` as a scratch table that is deleted when the context exits."""
    folder_manager = FolderManager(
        rows.sparkSession, _application_folder(rows.sparkSession)
    )
    try:
        yield write_table(rows, folder_manager.new(label))
    finally:
        folder_manager.remove_all_but(set())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables that `materialize` creates in this context and delete them on exit."""
    folder_manager = FolderManager(spark, _application_folder(spark))
    token = _scope.set(folder_manager)
    try:
        yield
    finally:
        _scope.reset(token)
        folder_manager.remove_all_but(set())
