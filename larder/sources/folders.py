"""Hadoop file system helpers and scratch storage accessible to all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from larder.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    scope_path = _scope_folder.get()
    path = f"{scope_path or get_shared_folder(spark)}/larder-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if not scope_path:
        file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in streaming jobs."""
    scope_path = create_scratch_folder(spark)
    token = _scope_folder.set(scope_path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = _resolve_hadoop_path(spark, scope_path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet to a path that does not exist yet, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a scratch table, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so the table is broadcast only if it is small.
    """
    return write_table(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")
