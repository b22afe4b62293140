"""Parse delimited text from ``file_bytes`` or ``stored_at``, with a per-file header and encoding.

Spark's CSV reader applies one schema and encoding to all files and silently repairs malformed ones, which
makes it unsuitable for uploads. Each file is decoded as UTF-8, ignoring a leading byte-order mark, or else entirely
as Latin-1. The first line is the header; see :mod:`gradeworks.sources.splitting` for the other parsing rules.

Reading has two steps. *Validation* finds a file's line boundaries, assigns a status and splits it into blocks
of records. Jobs then filter out unwanted files, and *parsing* converts the remaining blocks to Arrow columns.
Both steps are vectorized, with no per-cell processing in Python.
"""

import codecs
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeworks.errors import UnreadableInputError
from gradeworks.functions.columns import quoted
from gradeworks.operators.stacking import union_by_name
from gradeworks.sources.contents import Content, content_column, opened
from gradeworks.sources.splitting import Fields
from gradeworks.sources.unpacking import unpack_column
from gradeworks.storage import materialize

OK = "ok"
UTF_8 = "utf-8"
LATIN_1 = "latin-1"
SEPARATOR = ";"
# Tokens parsed as null, whether or not they are quoted.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")
BLOCK_BYTES = 1 << 20
# A block's global offset: the number of preceding records across all files.
BLOCK_START = "_block_start"

_METADATA_FIELDS = "encoding string, status string, header array<string>, n_records bigint, n_short bigint, n_non_ascii bigint"
_ABSENT = np.iinfo(np.int32).max


@dataclass(frozen=True)
class CheckedFiles:
    """Validated files, materialized as one row per block of records, each prefixed with the file's header.

    Every row includes the input file's columns and the metadata from :func:`inspect_files`. An unreadable file
    has a single row with a null block.
    """

    blocks: DataFrame
    separator: str = SEPARATOR

    @classmethod
    def of(
        cls, df: DataFrame, separator: str = SEPARATOR, block_bytes: int = BLOCK_BYTES
    ) -> "CheckedFiles":
        """Validate the files in ``df`` once and materialize their blocks in shared storage."""
        unpack_fn = partial(
            _iter_block_rows, separator=separator, block_bytes=block_bytes
        )
        fields = f"{_METADATA_FIELDS}, _records_before bigint, _block binary"
        return cls(
            materialize(
                unpack_column(df, content_column(df), unpack_fn, fields, "_block")
            ),
            separator,
        )

    @property
    def facts(self) -> DataFrame:
        """File metadata, with one row per file."""
        return self.blocks.filter("_records_before = 0").drop(
            "_records_before", "_block"
        )

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "CheckedFiles":
        """Return the files selected by ``filter_fn``, a filter or lookup on file-level columns."""
        return CheckedFiles(filter_fn(self.blocks), self.separator)

    def in_sequence(self, offset_col: str) -> "CheckedFiles":
        """Drop files without records and add ``BLOCK_START``, given each file's record offset in ``offset_col``."""
        df = self.blocks.filter("n_records > 0")
        return CheckedFiles(
            df.withColumn(BLOCK_START, F.col(offset_col) + F.col("_records_before")),
            self.separator,
        )

    def require_readable(self) -> None:
        """Raise ``UnreadableInputError`` with the offending ``file_path`` if any file is unreadable."""
        if (
            invalid_file := self.facts.filter(F.col("status") != OK)
            .select("file_path", "status")
            .first()
        ):
            raise UnreadableInputError(
                f"The file {invalid_file.file_path} cannot be read: {invalid_file.status}"
            )

    def records(
        self,
        file_cols: Sequence[str],
        columns: Sequence[str],
        with_headers: bool = False,
    ) -> DataFrame:
        """Parse readable files into one row per record, with ``file_cols``, a 1-based ``record_no`` and ``columns``.

        Columns are matched case-insensitively against each file's header. Values are untrimmed strings, or
        null for null tokens, missing columns and fields missing from short records. ``with_headers`` includes
        each file's header as record 0, which shows the columns present in that file.
        """
        fields = ", ".join(
            ["record_no bigint", *(f"_{i} string" for i in range(len(columns)))]
        )
        parse_fn = partial(
            _extract_records,
            columns=[name.lower() for name in columns],
            with_headers=with_headers,
        )
        return self._split(file_cols, parse_fn, fields).toDF(
            *file_cols, "record_no", *columns
        )

    def records_at(
        self, positions: DataFrame, file_cols: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Return the :meth:`records` at ``positions``, in the order assigned by a prior :meth:`in_sequence` call.

        Positions are keyed by ``BLOCK_START`` and ``record_no``; their other columns are added to the record.
        Blocks are sorted before parsing because their raw text is much smaller to shuffle than the parsed rows.
        """
        pos = F.struct("record_no", *positions.drop(BLOCK_START, "record_no").columns)
        lookup_df = materialize(
            positions.groupBy(BLOCK_START).agg(
                F.sort_array(F.collect_list(pos)).alias("_places")
            )
        )
        # Range partitioning orders the blocks and attaches their positions in one shuffle; join and sort need two.
        union_df = union_by_name(
            [
                self.blocks.select(
                    BLOCK_START, *file_cols, "_records_before", "_block"
                ),
                lookup_df,
            ]
        )
        agg_exprs = (
            F.first(name, ignorenulls=True).alias(name)
            for name in union_df.drop(BLOCK_START).columns
        )
        merged_df = (
            union_df.repartitionByRange(BLOCK_START)
            .groupBy(BLOCK_START)
            .agg(*agg_exprs)
        )
        blocks_df = merged_df.filter(F.isnotnull("_places")).orderBy(BLOCK_START)
        placeholder_cols = (F.lit(None).cast("string").alias(name) for name in columns)
        schema = blocks_df.select(
            *file_cols, F.inline("_places"), *placeholder_cols
        ).schema
        separator = self.separator
        names = [name.lower() for name in columns]

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_blocks(batches):
                block_idx, record_no, *arrays = _extract_records(
                    _Lines(batch, separator), names, with_headers=False
                )
                targets = batch["_places"].flatten()
                source_idx = np.repeat(
                    np.arange(len(batch)), pc.list_value_length(batch["_places"])
                )
                first_idx = np.searchsorted(block_idx, source_idx)
                idx = (
                    first_idx
                    + targets.field("record_no").to_numpy()
                    - record_no[first_idx]
                )
                metadata = (batch[name].take(source_idx) for name in file_cols)
                yield pa.record_batch(
                    [*metadata, *targets.flatten(), *(arr.take(idx) for arr in arrays)],
                    schema.names,
                )

        return blocks_df.mapInArrow(parse_batches, schema)

    def value_counts(self, file_cols: Sequence[str]) -> DataFrame:
        """Return partial counts ``n`` of each ``value`` per ``column_no`` and ``column_name``.

        Every header field of every readable file is included, and its counts sum to the file's record count.
        """
        return self._split(
            file_cols,
            _value_counts,
            "column_no int, column_name string, value string, n bigint",
        )

    def _split(
        self,
        file_cols: Sequence[str],
        parse_fn: Callable[["_Lines"], list],
        fields: str,
    ) -> DataFrame:
        """Parse the blocks, shuffling only those after each file's first to distribute large files across tasks."""
        df = self.blocks.filter(F.col("status") == OK).selectExpr(
            *map(quoted, file_cols), "_records_before", "_block"
        )
        # Without partitioning columns, Spark would first sort all of a file's blocks in a single task.
        remaining_df = df.filter("_records_before > 0").hint(
            "rebalance", "_records_before", "_block"
        )
        blocks_df = df.filter("_records_before = 0").union(remaining_df)
        schema = StructType(
            [*blocks_df.schema[: len(file_cols)], *StructType.fromDDL(fields)]
        )
        separator = self.separator

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_blocks(batches):
                source_idx, *columns = parse_fn(_Lines(batch, separator))
                yield pa.record_batch(
                    [*(batch[name].take(source_idx) for name in file_cols), *columns],
                    schema.names,
                )

        return blocks_df.mapInArrow(parse_batches, schema)


def inspect_files(files_df: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Replace ``file_bytes`` with each file's ``encoding``, ``status`` and, if readable, structural metadata.

    ``status`` is the first match among ``missing`` (null content), ``empty`` (no header), ``open_quote``,
    ``extra_fields`` (a record with more fields than the header) and ``ok``. Only ``ok`` files are readable. Their
    metadata is ``header`` (lowercased), ``n_records``, ``n_short`` (records with fewer fields than the header) and
    ``n_non_ascii``.
    """

    def read_metadata(content: Content | None) -> list[tuple]:
        return [
            row[:-2]
            for row in islice(_iter_block_rows(content, separator, BLOCK_BYTES), 1)
        ]

    return unpack_column(
        files_df, content_column(files_df), read_metadata, _METADATA_FIELDS
    )


def read_records(
    files_df: DataFrame,
    columns: Sequence[str],
    separator: str = SEPARATOR,
    *,
    with_headers: bool = False,
) -> DataFrame:
    """Replace ``file_bytes`` with ``encoding`` and :meth:`CheckedFiles.records`, skipping unreadable files."""
    file_cols = [*files_df.drop("file_bytes").columns, "encoding"]
    return CheckedFiles.of(files_df, separator).records(
        file_cols, columns, with_headers
    )


def count_values(files_df: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Replace ``file_bytes`` with the output of :meth:`CheckedFiles.value_counts`."""
    return CheckedFiles.of(files_df, separator).value_counts(
        files_df.drop("file_bytes").columns
    )


def _inspect_file(
    file: BinaryIO, separator: str, block_bytes: int
) -> tuple[tuple, Iterator[tuple]]:
    """Return a file's metadata and a lazy iterator over its blocks, buffering only one block at a time."""

    def build_error_result(encoding: str, status: str) -> tuple[tuple, Iterator[tuple]]:
        return (encoding, status, None, None, None, None), iter([(0, None)])

    encoding, n_non_ascii = _detect_encoding(file)
    file_size = file.tell()
    file.seek(0)
    offset = 0
    buffer = file.read(len(codecs.BOM_UTF8))
    if encoding == UTF_8 and buffer == codecs.BOM_UTF8:
        offset = len(buffer)
        buffer = b""
        n_non_ascii = n_non_ascii - 1
    header, block_ranges, n_records, n_short, max_width, window_size = (
        None,
        [],
        0,
        0,
        0,
        block_bytes,
    )
    while offset < file_size:
        is_last = offset + window_size >= file_size
        buffer += file.read(max(0, window_size - len(buffer)))
        window = buffer[:window_size] + b"\n" * is_last
        fields = Fields.of(window, separator)
        if is_last and fields.consumed < len(window):
            return build_error_result(encoding, "open_quote")
        widths, data_start = np.diff(fields.lines), 0
        if header is None and len(widths):
            data_start = int(fields.line_ends[0])
            header, header_width, widths = (
                _to_utf_8(window[:data_start], encoding),
                widths[0],
                widths[1:],
            )
        if len(widths):
            block_ranges.append(
                (n_records, offset + data_start, offset + fields.consumed)
            )
            n_records += len(widths)
            n_short += (widths < header_width).sum()
            max_width = widths.max(initial=max_width)
        buffer = buffer[fields.consumed :]
        offset = offset + fields.consumed
        window_size = block_bytes if fields.consumed else 2 * window_size
    if header is None or max_width > header_width:
        return build_error_result(
            encoding, "empty" if header is None else "extra_fields"
        )

    column_names = [
        name.lower() for name in Fields.of(header, separator).cells().to_pylist()
    ]

    def iter_blocks() -> Iterator[tuple]:
        for records_before, start, end in block_ranges or [(0, 0, 0)]:
            file.seek(start)
            yield records_before, header + _to_utf_8(
                file.read(end - start), encoding
            ) + b"\n"

    return (
        encoding,
        OK,
        column_names,
        n_records,
        int(n_short),
        n_non_ascii,
    ), iter_blocks()


def _iter_block_rows(
    content: Content | None, separator: str, block_bytes: int
) -> Iterator[tuple]:
    if content is None:
        yield None, "missing", None, None, None, None, 0, None
        return
    with opened(content) as file:
        metadata, blocks = _inspect_file(file, separator, block_bytes)
        yield from (metadata + block for block in blocks)


def _detect_encoding(file: BinaryIO) -> tuple[str, int]:
    """Read the file to EOF and return its encoding and non-ASCII character count."""
    min_lead_bytes = {UTF_8: 0xC0, LATIN_1: 0x80}
    counts = {UTF_8: 0, LATIN_1: 0}
    encoding = UTF_8
    decoder = codecs.getincrementaldecoder(UTF_8)()
    at_eof = False
    while not at_eof:
        chunk = file.read(BLOCK_BYTES)
        at_eof = not chunk
        for name, min_byte in min_lead_bytes.items():
            counts[name] += int(
                np.count_nonzero(np.frombuffer(chunk, np.uint8) >= min_byte)
            )
        try:
            decoder.decode(chunk, at_eof)
        except UnicodeDecodeError:
            encoding = LATIN_1
    return encoding, counts[encoding]


def _to_utf_8(data: bytes, encoding: str) -> bytes:
    return data if encoding == UTF_8 else data.decode(encoding).encode()


def _rebatch_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks in batches of about ``BLOCK_BYTES``, so that small files are parsed together."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["_block"])) // BLOCK_BYTES
        for start, end in pairwise(
            [*np.unique(slice_ids, return_index=True)[1], len(batch)]
        ):
            yield batch[start:end]


class _Lines:
    """Parsed cells of a batch of blocks, with each line's block, first cell, field count and index in its block."""

    def __init__(self, rows: pa.RecordBatch, separator: str):
        fields = Fields.of(b"".join(rows["_block"].to_pylist()), separator)
        self.cells = fields.cells()
        self.is_null = np.asarray(pc.is_in(self.cells, pa.array(NULL_TOKENS)))
        self.first = fields.lines[:-1]
        self.width = np.diff(fields.lines)
        self.block = np.searchsorted(
            np.cumsum(pc.binary_length(rows["_block"])), fields.line_ends
        )
        self.headers = np.searchsorted(self.block, np.arange(len(rows)))
        self.number = np.arange(len(self.block)) - self.headers[self.block]
        self.records_before = rows["_records_before"].to_numpy()[self.block]


def _extract_records(lines: _Lines, columns: Sequence[str], with_headers: bool) -> list:
    header_cells = np.flatnonzero(np.repeat(lines.number == 0, lines.width))
    block_idx = np.repeat(np.arange(len(lines.headers)), lines.width[lines.headers])
    names = lines.cells.take(header_cells).dictionary_encode()
    idx_by_name = {name: i for i, name in enumerate(columns)}
    output_idx = np.array(
        [idx_by_name.get(name.lower(), -1) for name in names.dictionary.to_pylist()]
    )[names.indices]
    # Unrequested columns map to an extra last row; duplicate names resolve to their first occurrence.
    positions = np.full((len(columns) + 1, len(lines.headers)), _ABSENT)
    np.minimum.at(
        positions,
        (output_idx, block_idx),
        header_cells - lines.first[lines.headers][block_idx],
    )

    record_no = lines.records_before + lines.number
    line_mask = (lines.number > 0) | (with_headers & (record_no == 0))
    block_idx, first_cell, width = (
        lines.block[line_mask],
        lines.first[line_mask],
        lines.width[line_mask],
    )

    def extract_column(position: np.ndarray) -> pa.Array:
        cell_idx = first_cell + np.minimum(position, width - 1)
        return lines.cells.take(
            pa.array(cell_idx, mask=(position >= width) | lines.is_null[cell_idx])
        )

    return [
        block_idx,
        record_no[line_mask],
        *(extract_column(per_block[block_idx]) for per_block in positions[:-1]),
    ]


def _value_counts(lines: _Lines) -> list:
    line_idx = np.repeat(np.arange(len(lines.first)), lines.width)
    position = np.arange(len(line_idx)) - lines.first[line_idx]
    header_cell = lines.first[lines.headers][lines.block[line_idx]] + position
    has_value = (lines.number[line_idx] > 0) & ~lines.is_null
    values = pa.table({"cell": header_cell, "value": lines.cells}).filter(has_value)
    counts = values.group_by(["cell", "value"], use_threads=False).aggregate(
        [([], "count_all")]
    )

    headers = np.flatnonzero(lines.number[line_idx] == 0)
    n_records = np.bincount(lines.block)[lines.block[line_idx[headers]]] - 1
    n_nulls = (
        n_records
        - np.bincount(header_cell[has_value], minlength=len(line_idx))[headers]
    )
    cell = np.append(counts["cell"].to_numpy(), headers)
    value = pa.concat_arrays(
        [*counts["value"].chunks, pa.nulls(len(headers), pa.string())]
    )
    n = pa.concat_arrays(
        [*counts["count_all"].chunks, pa.array(n_nulls, mask=n_nulls == 0)]
    )
    return [
        lines.block[line_idx[cell]],
        (position[cell] + 1).astype(np.int32),
        lines.cells.take(cell),
        value,
        n,
    ]
