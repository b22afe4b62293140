"""Expand a column of file contents into rows on the executors, using Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 1000
_BATCH_BYTES = 8 * 1024 * 1024


def unpack_column(
    frame: DataFrame,
    column: str,
    unpack: Callable[[bytes | str | dict | None], Iterable[tuple]],
    fields_ddl: str,
    payload_field: str | None = None,
) -> DataFrame:
    """Replace ``column`` with the rows that ``unpack`` yields for each value, repeating the other columns.

    ``fields_ddl`` is the schema of those rows. If one of its fields also holds file contents, pass it as
    ``payload_field`` so that batches are flushed by payload size as well as by row count.
    """
    unpacked_schema = StructType.fromDDL(fields_ddl)
    output_schema = StructType([*frame.drop(column).schema, *unpacked_schema])
    arrow_types = to_arrow_schema(unpacked_schema).types
    payload_index = (
        None if payload_field is None else unpacked_schema.names.index(payload_field)
    )

    def build_output_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        indices = pa.array(source_indices)
        repeated = [
            values.take(indices) for values in batch.drop_columns(column).columns
        ]
        unpacked = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*rows), arrow_types, strict=True)
        ]
        return pa.record_batch([*repeated, *unpacked], names=output_schema.names)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for index, content in enumerate(batch[column]):
                for row in unpack(content.as_py()):
                    source_indices.append(index)
                    rows.append(row)
                    if payload_index is not None:
                        buffered_bytes += len(row[payload_index] or "")
                    if len(rows) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                        yield build_output_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_output_batch(batch, source_indices, rows)

    return frame.mapInArrow(unpack_batches, output_schema)
