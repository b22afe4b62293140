"""Python data source that provides the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Predicates on header columns are pushed down, so non-matching records are skipped once their headers are parsed.
Payloads are decoded only if the schema includes ``payload``.

Each task attempt writes its own archives, and a successful write adds a manifest of the committed files, so
orphaned files from lost executors are never read. The manifest also lists each archive's split offsets. An
external archive is read by a single task, since payload bytes could be mistaken for the start of a record.
"""

import io
import json
import operator
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeworks.errors import MissingColumnError, MissingInputError, OutputConflictError
from gradeworks.llm.warc_format import (
    CorruptArchiveError,
    RecordReader,
    serialise_record,
)
from gradeworks.storage import arrow_location

# Columns that each map to a single header. The ``headers`` column holds all headers, keyed by lowercase name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMN_TYPES = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "long",
    "headers": "map<string, string>",
    "file": "string",
    "payload": "binary",
}

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}
_MANIFEST = re.compile(r"_manifest-[0-9a-f]{32}\.json")
_OWN_ARCHIVE = re.compile(r"records-[0-9a-f]{32}\.warc(\.gz)?")
_BATCH_ROWS = 4096
_BATCH_BYTES = 1 << 23
_BUFFER_BYTES = 1 << 18


def register_warc(spark: SparkSession) -> None:
    """Register the data source with a session and enable filter pushdown, which Spark requires to read it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(ds.DataSource):
    """Data source for a single WARC archive or a directory tree of archives.

    Read options are ``partitionBytes`` (default 32 MB of archive data per task) and ``ignoreCorrupt`` (default
    false; if true, a corrupt file yields the records before the corruption). Any extra string column in a
    user-specified schema is read from the header of that name, with underscores in place of hyphens.

    Filters are pushed down only if the ``pushdown`` option is set. Spark 4.1 reuses the last pushed filters for
    every later use of a loaded DataFrame, so all uses must then apply the same filters.
    :func:`gradeworks.llm.warc.read_records` guarantees this.

    Write options are ``compress`` (default true), ``fileBytes`` (default 1 GB) and ``splitBytes`` (default 8 MB).
    The required columns are ``record_type``, ``record_id``, ``date`` and ``block`` (the record's content).
    Writes are append-only and never delete files.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if missing_cols := {"record_type", "record_id", "date", "block"} - set(
            schema.names
        ):
            raise MissingColumnError(
                f"Records need the columns {', '.join(sorted(missing_cols))}."
            )
        if overwrite and _list_files_recursively(*arrow_location(self.options["path"])):
            raise OutputConflictError(
                f"{self.options['path']} is not empty, and archives are never replaced."
            )
        return WarcWriter(self.options)


@dataclass
class _WarcPartition(ds.InputPartition):
    """The (path, start, end) byte ranges read by one task."""

    ranges: list[tuple[str, int, int]]


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    """Split offsets for each archive written by one task, including 0 and the file size."""

    splits: dict[str, list[int]]


class WarcReader(ds.DataSourceReader):
    """Groups byte ranges into partitions of roughly equal size and reads the matching records from each."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._location = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", 1 << 25))
        self._ignore_corrupt = options.get("ignoreCorrupt", "false").lower() == "true"
        self._pushdown = options.get("pushdown", "false").lower() == "true"
        self._schema = to_arrow_schema(schema)
        self._predicates = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        predicates = [
            _compile_predicate(condition) if self._pushdown else None
            for condition in filters
        ]
        self._predicates = list(filter(None, predicates))
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if predicate is None
        ]

    def partitions(self) -> list[_WarcPartition]:
        partitions, size = [_WarcPartition([])], 0
        for path, splits in _list_archives(self._location):
            for start, end in zip(splits, splits[1:]):
                if size and size + end - start > self._partition_bytes:
                    partitions.append(_WarcPartition([]))
                    size = 0
                partitions[-1].ranges.append((path, start, end))
                size += end - start
        return partitions

    def read(self, partition: _WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for byte_range in partition.ranges:
            for row in self._rows(*byte_range):
                rows.append(row)
                size += len(row.get("payload", b""))
                if len(rows) == _BATCH_ROWS or size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict]:
        getters = {
            name: getter
            for name in self._schema.names
            if (getter := _header_getter(name))
        }
        include_payload = "payload" in self._schema.names
        with io.BufferedReader(
            arrow_location(self._location)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            reader = RecordReader(file, start, end)
            try:
                for headers in reader:
                    if all(predicate(headers) for predicate in self._predicates):
                        row = {"headers": headers, "file": path} | {
                            name: get(headers) for name, get in getters.items()
                        }
                        yield (
                            row | {"payload": reader.payload(headers)}
                            if include_payload
                            else row
                        )
            except CorruptArchiveError as error:
                if not self._ignore_corrupt:
                    raise CorruptArchiveError(f"{path}: {error}") from error


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes each partition to size-limited archives and commits a manifest once all tasks have finished."""

    def __init__(self, options: Mapping[str, str]):
        self._location = options["path"]
        self._compress = options.get("compress", "true").lower() == "true"
        self._file_bytes = int(options.get("fileBytes", 1 << 30))
        self._split_bytes = int(options.get("splitBytes", 1 << 23))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        slices = (
            batch.slice(offset, 256)
            for batch in iterator
            for offset in range(0, len(batch), 256)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        records = map(self._record, rows)
        splits_by_file = {}
        while record := next(records, None):
            name = f"records-{uuid.uuid4().hex}.warc" + ".gz" * self._compress
            splits = splits_by_file[name] = [0]
            with self._create(name) as file:
                size = file.write(record)
                while size < self._file_bytes and (record := next(records, None)):
                    if size - splits[-1] >= self._split_bytes:
                        splits.append(size)
                    size += file.write(record)
            splits.append(size)
        return _WarcCommitMessage(splits_by_file)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        splits_by_file = {
            name: offsets
            for message in messages
            for name, offsets in message.splits.items()
        }
        name = f"_manifest-{uuid.uuid4().hex}.json"
        with self._create(f"{name}.unfinished") as file:
            file.write(json.dumps(splits_by_file).encode())
        file_system, folder = arrow_location(self._location)
        file_system.move(
            posixpath.join(folder, f"{name}.unfinished"), posixpath.join(folder, name)
        )

    def _record(self, row: dict) -> bytes:
        headers = {
            name: row[column]
            for column, name in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        reserved_names = {"content-length", *map(str.lower, headers)}
        extra_headers = (
            (name, value)
            for name, value in row.get("headers") or ()
            if value is not None
        )
        headers |= {
            name: value
            for name, value in extra_headers
            if name.lower() not in reserved_names
        }
        return serialise_record(headers, row["block"] or b"", self._compress)

    def _create(self, name: str) -> pa.NativeFile:
        file_system, folder = arrow_location(self._location)
        file_system.create_dir(folder)
        return file_system.open_output_stream(
            posixpath.join(folder, name), compression=None, buffer_size=_BUFFER_BYTES
        )


def _header_getter(
    column: str,
) -> Callable[[Mapping[str, str]], str | int | None] | None:
    """Return a function that extracts a column from a record's headers, or None if it is not a single-header column."""
    if column in ("headers", "file", "payload"):
        return None
    if column == "content_length":
        return lambda headers: int(headers["content-length"])
    return operator.methodcaller(
        "get", HEADER_COLUMNS.get(column, column.replace("_", "-")).lower()
    )


def _compile_predicate(
    condition: ds.Filter,
) -> Callable[[Mapping[str, str]], bool | None] | None:
    """Compile a filter into a predicate on record headers, or return None if it cannot be pushed down.

    The predicate follows SQL three-valued logic and returns None for unknown.
    """
    if isinstance(condition, ds.Not):
        child_predicate = _compile_predicate(condition.child)
        return child_predicate and (
            lambda headers: (
                None if (result := child_predicate(headers)) is None else not result
            )
        )
    get_value = _header_getter(condition.attribute[0])
    if get_value is None:
        return None
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return lambda headers: (get_value(headers) is None) == isinstance(
            condition, ds.IsNull
        )
    if isinstance(condition, ds.EqualNullSafe):
        return lambda headers: get_value(headers) == condition.value
    compare = _COMPARISONS.get(type(condition))
    if compare is None:
        return None
    return lambda headers: (
        None
        if (value := get_value(headers)) is None
        else compare(value, condition.value)
    )


def _list_files_recursively(
    file_system: fs.FileSystem, folder: str
) -> list[fs.FileInfo]:
    entries = file_system.get_file_info(
        fs.FileSelector(folder, allow_not_found=True, recursive=True)
    )
    return sorted(
        (entry for entry in entries if entry.is_file), key=lambda entry: entry.path
    )


def _list_archives(location: str) -> Iterator[tuple[str, list[int]]]:
    """Yield the path and split offsets of each committed or external archive."""
    file_system, root = arrow_location(location)
    root_info = file_system.get_file_info(root)
    if root_info.type == fs.FileType.NotFound:
        raise MissingInputError(f"There is nothing at {location}")
    if root_info.is_file:
        yield root, [0, root_info.size]
        return
    for entry in _list_files_recursively(file_system, root):
        if _MANIFEST.fullmatch(entry.base_name):
            with file_system.open_input_stream(entry.path) as manifest:
                for name, splits in json.loads(manifest.read()).items():
                    yield posixpath.join(posixpath.dirname(entry.path), name), splits
        elif entry.base_name.endswith(
            (".warc", ".warc.gz")
        ) and not _OWN_ARCHIVE.fullmatch(entry.base_name):
            yield entry.path, [0, entry.size]
