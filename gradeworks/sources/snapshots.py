"""Result snapshots, partitioned by run timestamp."""

import re
import uuid
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeworks.functions.columns import holds
from gradeworks.operators.skew import map_bounded_groups, split_skewed_groups
from gradeworks.session import default_settings, shuffle_partitions
from gradeworks.storage import (
    arrow_location,
    count_names,
    exists,
    join,
    list_names,
    materialize,
    qualify_path,
    create_small_table,
)

RUN_TS = "run_ts"
# Run timestamp formats whose lexicographic order is chronological.
TO_THE_SECOND = "%Y%m%d_%H%M%S"
TO_THE_MINUTE = "%Y%m%d_%H%M"

_FOLDER_PREFIX = f"{RUN_TS}="
# Spark writes rows with an empty-string timestamp to this partition and reads the value back as null.
_UNNAMED_FOLDER = f"{_FOLDER_PREFIX}__HIVE_DEFAULT_PARTITION__"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Spark's partition discovery time is quadratic in the number of partitions.
_MAX_DISCOVERED_RUNS = 10_000
# Timestamps that need no escaping in a folder name.
_PLAIN_RUN_TS = r"\A[\w.-]+\z"
# Column types that Spark reads back unchanged from Parquet written by Arrow.
_PLAIN_TYPE = re.compile(
    r"string|binary|boolean|(tiny|small|big)?int|float|double|decimal\(.*|date|timestamp(_ntz)?"
)
_BUFFER_BYTES = 64 * 1024


def current_run_ts(precision: str = TO_THE_SECOND) -> str:
    """Return the current local time as a run timestamp."""
    return datetime.now().strftime(precision)


def snapshot_path(root: str, run_ts: str) -> str:
    """Return the path of one run's snapshot. Writing to it overwrites only that run."""
    if not re.fullmatch(r"[\w.-]+", run_ts):
        raise ValueError(
            f"A run timestamp looks like 20250701_060000, not like {run_ts!r}."
        )
    return join(root, _FOLDER_PREFIX + run_ts)


def latest_run_ts(
    spark: SparkSession, root: str, before: str | None = None
) -> str | None:
    """Return the timestamp of the latest complete snapshot under ``root``, earlier than ``before`` if given."""
    folders = {
        name for name in list_names(spark, root) if name.startswith(_FOLDER_PREFIX)
    }
    for name in sorted(folders - {_UNNAMED_FOLDER}, key=unquote, reverse=True):
        run_ts = unquote(name.removeprefix(_FOLDER_PREFIX))
        entries = (
            list_names(spark, join(root, name))
            if before is None or run_ts < before
            else []
        )
        if entries and "_temporary" not in entries:
            return run_ts
    return None


@dataclass(frozen=True)
class Snapshot:
    """The rows of one run. If there is no run, ``run_ts`` is None and ``rows`` is empty."""

    run_ts: str | None
    rows: DataFrame


def get_latest_snapshot(history: DataFrame) -> Snapshot:
    """Return the run with the latest ``run_ts`` in ``history``. The filter is pushed down to the scan."""
    run_ts = history.agg(F.max(RUN_TS)).first()[0]
    return Snapshot(run_ts, history.filter(F.col(RUN_TS) == run_ts))


@dataclass(frozen=True)
class SnapshotStore:
    """A Parquet table of snapshots, partitioned by ``run_ts``."""

    spark: SparkSession
    root: str
    schema: StructType

    def publish(self, rows: DataFrame) -> None:
        """Overwrite the snapshots of the runs present in ``rows`` and keep all others.

        On a mounted file system, per-file overhead dominates Spark's small writes, and its commit moves
        folders sequentially. In that case, tasks write small new runs directly instead.
        If the job fails midway, the runs written so far remain complete, and publishing again writes the rest.
        """
        location = qualify_path(self.spark, self.root)
        if location.startswith("file:") and _has_plain_columns(rows):
            rows = _add_small_runs(rows, location)
        self._overwrite(rows)

    def read(self) -> DataFrame:
        """Read all snapshots. A filter on ``run_ts`` prunes the files of other runs."""
        return self._read(self.root if exists(self.spark, self.root) else None)

    def read_latest(self) -> DataFrame:
        """Read the latest snapshot, found by folder name alone. Return an empty DataFrame if there is none."""
        run_ts = latest_run_ts(self.spark, self.root)
        return self._read(run_ts and snapshot_path(self.root, run_ts))

    def _overwrite(self, rows: DataFrame) -> None:
        """Write runs of any size using Spark's dynamic partition overwrite.

        Range partitioning produces one file for a small run. A very large run is split across tasks by
        row hash, and duplicate rows by their source partition ID.
        """
        range_keys = [RUN_TS, F.xxhash64(*rows.columns), F.spark_partition_id()]
        repartitioned = rows.repartitionByRange(
            shuffle_partitions(self.spark), *range_keys
        )
        repartitioned.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.root, "overwrite", partitionBy=RUN_TS
        )

    def _read(self, folder: str | None) -> DataFrame:
        if folder is None:
            return create_small_table(self.spark, [], self.schema)
        # By default Spark lists many folders with one task each, which takes longer than reading them.
        listing_conf = {_LISTING_TASKS: str(self.spark.sparkContext.defaultParallelism)}
        with default_settings(self.spark, listing_conf):
            if count_names(self.spark, folder) <= _MAX_DISCOVERED_RUNS:
                snapshots = (
                    self.spark.read.schema(self.schema)
                    .option("basePath", self.root)
                    .parquet(folder)
                )
            else:
                snapshots = self._read_by_paths(folder)
        return snapshots.select(self.schema.names).fillna("", RUN_TS)

    def _read_by_paths(self, folder: str) -> DataFrame:
        """Derive ``run_ts`` from each file's path, which lets Spark prune files without partition discovery."""
        file_schema = StructType(
            [field for field in self.schema if field.name != RUN_TS]
        )
        snapshots = self.spark.read.schema(file_schema).parquet(
            folder, recursiveFileLookup=True
        )
        folder_name = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        escaped_ts = F.when(
            folder_name != _UNNAMED_FOLDER,
            F.substr(folder_name, F.lit(len(_FOLDER_PREFIX) + 1)),
        )
        # The timestamp is escaped twice: once in the folder name and again in the file path.
        run_ts = _unescape_path(_unescape_path(escaped_ts)).cast(
            self.schema[RUN_TS].dataType
        )
        return snapshots.filter(folder_name.startswith(_FOLDER_PREFIX)).withColumn(
            RUN_TS, run_ts
        )


def _unescape_path(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _has_plain_columns(rows: DataFrame) -> bool:
    types = [dtype for _, dtype in rows.dtypes]
    return (
        (RUN_TS, "string") in rows.dtypes
        and len(types) > 1
        and all(map(_PLAIN_TYPE.fullmatch, types))
    )


def _add_small_runs(rows: DataFrame, location: str) -> DataFrame:
    """Write the runs that fit in one task and have no folder yet, and return the remaining rows.

    A retried task finds the runs it already wrote and returns their rows to be overwritten.
    """

    def write_new_runs(runs: pa.Table, offsets: np.ndarray) -> pa.Table:
        file_system, root = arrow_location(location)
        was_written = [
            _add_run(runs[start:end], file_system, root)
            for start, end in pairwise(offsets)
        ]
        return runs.filter(~np.repeat(was_written, np.diff(offsets)))

    small_runs, large_runs = split_skewed_groups(rows, [RUN_TS])
    is_path_safe = holds(F.col(RUN_TS).rlike(_PLAIN_RUN_TS))
    skipped = materialize(
        map_bounded_groups(
            small_runs.filter(is_path_safe), [RUN_TS], [], write_new_runs, rows.schema
        )
    )
    remaining = skipped.union(small_runs.filter(~is_path_safe))
    return remaining if large_runs is None else remaining.union(large_runs)


def _add_run(run: pa.Table, file_system: fs.FileSystem, root: str) -> bool:
    """Write a run through a hidden staging folder unless its folder exists. Return whether it was written."""
    folder = snapshot_path(root, run[RUN_TS][0].as_py())
    if file_system.get_file_info(folder).type != fs.FileType.NotFound:
        return False
    attempt_id = uuid.uuid4().hex
    staging_dir = join(root, f".spark-staging-{attempt_id}")
    file_system.create_dir(staging_dir)
    with file_system.open_output_stream(
        join(staging_dir, f"part-{attempt_id}.parquet"), buffer_size=_BUFFER_BYTES
    ) as file:
        pq.write_table(
            run.drop_columns(RUN_TS), file, store_schema=False, write_page_checksum=True
        )
    file_system.move(staging_dir, folder)
    return True
