"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that the session can read.
"""

import hashlib
import re
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_suffix() -> str:
    """Return a random suffix that makes a folder or table name unique."""
    return uuid.uuid4().hex[:12]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute URI, so that every catalog resolves it the same way."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def hash_path(spark: SparkSession, path: str) -> str:
    """Return a short hash of the fully qualified `path` for use in a table name."""
    return hashlib.sha256(qualify_path(spark, path).encode()).hexdigest()[:16]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create a `_SUCCESS` marker in `folder`, as Spark does after a successful write."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    fs.createNewFile(marker_path)


def list_committed_folders(
    spark: SparkSession, parent: str, name_pattern: re.Pattern
) -> list[re.Match]:
    """Return `name_pattern` matches for subfolders with a `_SUCCESS` marker, sorted by name."""
    fs, marker_glob = _get_fs_and_path(spark, f"{parent}/*/_SUCCESS")
    markers = fs.globStatus(marker_glob) or []
    names = sorted(marker.getPath().getParent().getName() for marker in markers)
    return [match for match in map(name_pattern.fullmatch, names) if match]


class FolderManager:
    """Allocates unique folder paths under `parent` and deletes only the folders it allocated."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._names: set[str] = set()

    def new(self, prefix: str) -> str:
        """Allocate and return a unique folder path."""
        name = f"{prefix}-{unique_suffix()}"
        self._names.add(name)
        return f"{self._parent}/{name}"

    def remove_all_but(self, names_in_use: set[str]) -> None:
        """Delete the folders allocated by this instance, except those in `names_in_use`."""
        for name in self._names - names_in_use:
            fs, hadoop_path = _get_fs_and_path(self._spark, f"{self._parent}/{name}")
            fs.delete(hadoop_path, True)
        self._names &= names_in_use
