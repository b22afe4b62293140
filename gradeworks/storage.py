"""Helpers for paths and intermediate results on the cluster's shared file system."""

import atexit
import posixpath
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeworks.errors import GradeworksError, OutputConflictError

# Always write the _SUCCESS marker that is_complete checks for, regardless of the cluster's default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

join = posixpath.join


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, in the form Spark uses to report file paths."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def arrow_location(location: str) -> tuple[fs.FileSystem, str]:
    """Convert a location from :func:`qualify_path` to an Arrow file system and path for use in tasks."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):(//[^/]*)?)?(.*)", location, re.DOTALL
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), posixpath.abspath(path)
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}/"
    )
    return file_system, join(root, path.strip("/"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(folder, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly inside ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def count_names(spark: SparkSession, folder: str) -> int:
    """Count the entries directly inside an existing ``folder`` without fetching each name."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return len(file_system.listStatus(hadoop_path))


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` is missing, empty or a table written by Spark, to avoid overwriting unrelated files."""
    if is_complete(spark, folder):
        return
    for name in list_names(spark, folder):
        if (
            not name.startswith(("part-", "_temporary", ".spark-staging-", ".part-"))
            and "=" not in name
        ):
            raise OutputConflictError(
                f"{folder} holds {name}, which is no part of a table. Choose another location."
            )


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise GradeworksError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or _create_temp_folder())
    return sc.getCheckpointDir()


def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="gradeworks-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use when the caller specifies no output path."""
    return join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, so that it is computed once and survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_totals(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute named aggregates over all rows in the same pass."""
    observation = Observation()
    return materialize(frame.observe(observation, *aggregates)), observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across actions within the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few rows, such as a log entry or a model's coefficients."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
