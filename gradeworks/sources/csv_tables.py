"""Lossless reading and writing of the library's CSV exports: comma-separated UTF-8 with a header."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from gradeworks.errors import MissingInputError
from gradeworks.functions.columns import quoted
from gradeworks.storage import SUCCESS_MARKER_OPTIONS, exists, require_replaceable

# Escape quotes by doubling them, with no other escaping; the defaults would drop a NUL before a quote.
# An explicit line separator preserves carriage returns inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
# Multiline CSV files are not splittable across tasks, so cap their size.
_MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_empty_text: bool = True,
) -> DataFrame:
    """Overwrite the CSV table at ``path`` and read it back with the original schema.

    Nulls are written as empty fields. Empty strings are quoted, or written as empty fields if ``keep_empty_text``
    is false. All other values round-trip unchanged. Sort order is preserved when files are read in name order.
    """
    require_replaceable(frame.sparkSession, path)
    writer = frame.write.options(
        maxRecordsPerFile=_MAX_RECORDS_PER_FILE,
        **SUCCESS_MARKER_OPTIONS,
        **_CSV_OPTIONS,
    )
    writer.partitionBy(*partition_by).csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue='""' if keep_empty_text else "",
    )
    return (
        csv_reader(frame.sparkSession)
        .schema(frame.schema)
        .csv(path)
        .selectExpr(*map(quoted, frame.columns))
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a table written by :func:`write_csv`, raising ``MissingInputError`` if ``path`` has no files.

    Column names come from the header. Columns declared in ``schema`` use its types; the rest are read as strings.
    """
    if not exists(spark, path) or not spark.read.load(path, "binaryFile").inputFiles():
        raise MissingInputError(f"There are no CSV files at {path}")
    declared_fields = (
        {field.name.lower(): field for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    fields = [
        declared_fields.get(field.name.lower(), field)
        for field in csv_reader(spark).csv(path).schema
    ]
    return csv_reader(spark).schema(StructType(fields)).csv(path)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader configured for the CSV dialect used by :func:`write_csv`."""
    # Spark reads quoted empty strings as null by default. A null sentinel that never occurs disables this.
    return spark.read.format("csv").options(
        multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST", **_CSV_OPTIONS
    )
