"""Read folders of uploaded files as DataFrames.

Spark's file sources skip empty files and names that begin with a dot or an underscore. For uploads
that would hide a corrupt archive or a whole subject, so the executors list and read them through Arrow.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.errors import MissingInputError
from gradeworks.functions.text import is_csv
from gradeworks.session import shuffle_partitions
from gradeworks.sources.contents import STORED_AT, STORED_AT_TYPE
from gradeworks.sources.delimited import SEPARATOR, CheckedFiles
from gradeworks.sources.unpacking import unpack_column
from gradeworks.storage import (
    arrow_location,
    exists,
    is_file,
    materialize,
    qualify_path,
    create_small_table,
)

_LISTING_FIELDS = (
    "path string, file_path string, size_bytes bigint, modified_at timestamp"
)
_BATCH_BYTES = 8 * 1024 * 1024


def read_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read files at or under ``location`` as relative ``file_path``, ``size_bytes``, ``modified_at`` and ``file_bytes``.

    Each top-level subfolder is listed in a task. File contents are read only if ``file_bytes`` is selected.
    """
    return locate_files(spark, location).drop(STORED_AT)


def locate_files(spark: SparkSession, location: str) -> DataFrame:
    """Like :func:`read_folder`, but include ``stored_at`` so that a task can stream a file of any size."""
    if not exists(spark, location):
        raise MissingInputError(f"There is nothing at {location}")
    location = qualify_path(spark, location)
    file_system, root = arrow_location(location)

    def list_files(start_path: str) -> Iterator[tuple]:
        entry = file_system.get_file_info(start_path)
        for info in (
            [entry]
            if entry.is_file
            else file_system.get_file_info(fs.FileSelector(start_path, recursive=True))
        ):
            if info.is_file:
                yield info.path, info.path[
                    len(root) + 1 :
                ] or info.base_name, info.size, info.mtime

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            contents, buffered_bytes = [], 0
            for n_read, path in enumerate(paths.to_pylist(), start=1):
                with file_system.open_input_file(path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or n_read == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    root_entry = file_system.get_file_info(root)
    top_entries = (
        [root_entry]
        if root_entry.is_file
        else file_system.get_file_info(fs.FileSelector(root))
    )
    start_paths = create_small_table(
        spark, [{"top": entry.path} for entry in top_entries], "top string"
    )
    listing = materialize(
        unpack_column(start_paths, "top", list_files, _LISTING_FIELDS)
    )
    files = listing.repartition(
        max(1, min(listing.count(), shuffle_partitions(spark))), "path"
    )
    stored_at = F.struct(F.lit(location), "path", F.lit(None)).cast(STORED_AT_TYPE)
    return files.withColumns(
        {
            "file_bytes": F.arrow_udf(read_contents, "binary")("path"),
            STORED_AT: stored_at,
        }
    ).drop("path")


def check_csv_files(
    spark: SparkSession, location: str, separator: str = SEPARATOR
) -> CheckedFiles:
    """Validate the file at ``location``, or the CSV files under it, keyed by ``file_path``. Raise if there are none."""
    all_files = locate_files(spark, location)
    csv_files = (
        all_files if is_file(spark, location) else all_files.filter(is_csv("file_path"))
    )
    if csv_files.isEmpty():
        raise MissingInputError(f"There are no CSV files at {location}")
    return CheckedFiles.of(csv_files.select("file_path", STORED_AT), separator)
