"""Parquet table I/O for single files, folder trees and glob patterns."""

import re
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gradeworks.errors import MissingInputError
from gradeworks.session import default_settings
from gradeworks.storage import (
    SUCCESS_MARKER_OPTIONS,
    is_file,
    join,
    list_names,
    qualify_path,
    require_replaceable,
)

_PARQUET_FILES = "*.parquet"
_RECURSIVE_GLOB = "/**/"
_NO_DATA_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_WILDCARDS = re.compile(r"(/\*\*/|\*|\?|\[[^\]]+\]|\{[^}]*\})")
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name))


def load_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold table from ``data_dir``."""
    return load_table(spark, data_dir, "gradebook")


def read_parquet(
    spark: SparkSession,
    path: str,
    partition_fields: Mapping[str, StructField] | None = None,
) -> DataFrame:
    """Read the Parquet file at ``path``, or all Parquet files under it recursively. Raise if there are none.

    Folders named ``key=value`` become partition columns that support pruning. Their types are inferred unless
    declared in ``partition_fields``. If any file ends in ``.parquet``, files that do not are skipped.
    """
    partition_keys = _discover_partition_keys(spark, path)
    for file_glob in (_PARQUET_FILES, "*"):
        options = {
            "pathGlobFilter": file_glob,
            "recursiveFileLookup": not partition_keys,
        }
        if (table := _scan(spark, path, **options)) is None:
            continue
        if declared_fields := {
            key: partition_fields[key]
            for key in partition_keys
            if key in (partition_fields or {})
        }:
            schema = StructType(
                [declared_fields.get(field.name, field) for field in table.schema]
            )
            return spark.read.schema(schema).parquet(path, **options)
        return table
    raise MissingInputError(f"There are no Parquet files at {path}")


def read_parquet_patterns(spark: SparkSession, *patterns: str) -> DataFrame:
    """Read each Parquet file that matches any pattern exactly once. Raise if none match.

    A pattern is a glob such as ``gold/*.parquet``; in ``gold/**/*.parquet`` the ``**`` matches zero
    or more folders. All patterns share a single scan, which Spark prunes by file path.
    """
    scans = (_scan_pattern(spark, pattern) for pattern in patterns)
    if (sample := next((table for table in scans if table is not None), None)) is None:
        raise MissingInputError(f"No Parquet file matches {', '.join(patterns)}")
    patterns = [qualify_path(spark, pattern) for pattern in patterns]
    folders = {
        _WILDCARDS.split(pattern.replace(_RECURSIVE_GLOB, "/*/"))[0].rpartition("/")[0]
        + "/"
        for pattern in patterns
    }
    roots = [
        folder
        for folder in folders
        if not any(folder.startswith(other) for other in folders - {folder})
    ]
    roots = [root for root in sorted(roots) if list_names(spark, root)]
    all_rows = spark.read.schema(sample.schema).parquet(
        *roots, pathGlobFilter=_PARQUET_FILES, recursiveFileLookup=True
    )
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return all_rows.filter(path.rlike("|".join(map(_glob_to_regex, patterns))))


def with_filename(frame: DataFrame) -> DataFrame:
    """Add each row's source file path as ``filename``. ``frame`` must be read directly from files."""
    return frame.withColumn("filename", F.col("_metadata.file_path"))


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    require_replaceable(frame.sparkSession, path)
    frame.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(
        path, mode="overwrite"
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which a task that writes to a few partitions keeps a file open for each.

    Otherwise the task first sorts all its rows by partition, which takes many times their Parquet size in memory.
    """
    return default_settings(spark, _CONCURRENT_WRITER_CONF)


def run_sql(frame: DataFrame, statement: str, view: str = "gold") -> DataFrame:
    """Register ``frame`` as a temporary view and run a Spark SQL statement against it."""
    frame.createOrReplaceTempView(view)
    return frame.sparkSession.sql(statement)


def _discover_partition_keys(spark: SparkSession, path: str) -> list[str]:
    """Return the partition keys found in the ``key=value`` folders along one branch of the tree."""
    for name in list_names(spark, path):
        if (
            "=" in name
            and not name.startswith(".")
            and not is_file(spark, join(path, name))
        ):
            return [
                name.partition("=")[0],
                *_discover_partition_keys(spark, join(path, name)),
            ]
    return []


def _scan(spark: SparkSession, path: str, **options) -> DataFrame | None:
    try:
        return spark.read.parquet(path, **options)
    except AnalysisException as error:
        if error.getCondition() in _NO_DATA_ERRORS:
            return None
        raise


def _scan_pattern(spark: SparkSession, pattern: str) -> DataFrame | None:
    location, recursive_glob, suffix = pattern.partition(_RECURSIVE_GLOB)
    file_glob = (
        suffix.rpartition("/")[2] if suffix.endswith(".parquet") else _PARQUET_FILES
    )
    return _scan(
        spark,
        location,
        pathGlobFilter=file_glob,
        recursiveFileLookup=bool(recursive_glob),
    )


def _glob_to_regex(pattern: str) -> str:
    """Convert a fully qualified glob to a regex that matches its paths and the files directly inside them."""

    def translate_token(token: str) -> str:
        if not _WILDCARDS.fullmatch(token):
            return re.escape(token)
        if token[0] == "{":
            return f"(?:{'|'.join(map(translate_glob, token[1:-1].split(',')))})"
        return {_RECURSIVE_GLOB: "/(?:.*/)?", "*": "[^/]*", "?": "[^/]"}.get(
            token, token.replace("[!", "[^")
        )

    def translate_glob(glob: str) -> str:
        return "".join(map(translate_token, _WILDCARDS.split(glob)))

    return rf"(?s)\A{translate_glob(pattern).replace(':/', ':/+', 1)}(?:/[^/]*)?\z"
