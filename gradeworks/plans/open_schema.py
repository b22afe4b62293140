"""Union CSV files with arbitrary schemas, taking column names from headers and inferring types from values."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.errors import UnreadableInputError
from gradeworks.functions.columns import record, explode_structs
from gradeworks.functions.statistics import total
from gradeworks.operators.inference import with_inferred_types
from gradeworks.operators.stacking import union_by_name
from gradeworks.sources.delimited import OK, SEPARATOR, CheckedFiles
from gradeworks.sources.folders import check_csv_files
from gradeworks.sources.parquet import write_parquet
from gradeworks.storage import join, materialize, create_small_table

logger = logging.getLogger(__name__)

# Exceeding this many distinct column names indicates that data rows were parsed as headers.
MAX_COLUMNS = 10_000

_COLUMN_FIELDS = "column_name string, column_no int, column_type string, n_files bigint"
_PROFILE_FIELDS = "n_values bigint, n_nulls bigint, n_distinct bigint, min_value double, max_value double"


@dataclass(frozen=True)
class CombinedFiles:
    """The combined records with inferred types, and the number of files containing each column."""

    records: DataFrame
    n_files: dict[str, int]


def scan_csv(spark: SparkSession, path: str, separator: str = SEPARATOR) -> DataFrame:
    """Read a CSV file, or all CSV files under a directory, with inferred types. Raise if any is unreadable."""
    files = check_csv_files(spark, path, separator)
    files.require_readable()
    return union_files(files, "file_path").records


def union_files(files: CheckedFiles, order_column: str) -> CombinedFiles:
    """Union the readable files, with lowercase column names in first-seen order by ``order_column``.

    A column is inferred as bigint or double if all its values parse as that type, and as string otherwise.
    """
    header_columns = files.facts.select(
        order_column, "header", F.explode(F.array_distinct("header")).alias("name")
    )
    first_seen = F.min(
        F.struct(order_column, F.array_position("header", F.col("name")))
    ).alias("first_seen")
    column_stats = (
        header_columns.groupBy("name")
        .agg(F.count("*"), first_seen)
        .orderBy("first_seen")
        .take(MAX_COLUMNS + 1)
    )
    if len(column_stats) > MAX_COLUMNS:
        raise UnreadableInputError(
            f"The headers hold over {MAX_COLUMNS} different names. Is the separator right?"
        )
    n_files = {name: count for name, count, _ in column_stats}
    raw_records = materialize(
        _rename_by_position(files.records([], list(n_files)), start=0).drop("_0")
    )
    return CombinedFiles(
        with_inferred_types(raw_records, raw_records.columns).toDF(*n_files), n_files
    )


def ingest_files(files: CheckedFiles, order_column: str, output: str) -> DataFrame:
    """Write the combined ``records``, the ``unreadable`` file list and the ``columns`` profile; return the profile."""
    spark = files.blocks.sparkSession
    failed_files = files.facts.filter(F.col("status") != OK).select(
        order_column, "status"
    )
    unreadable = write_parquet(failed_files, join(output, "unreadable"))
    if count := unreadable.count():
        logger.warning(
            "%d files cannot be read; see %s", count, join(output, "unreadable")
        )
    combined = union_files(files, order_column)
    if not combined.n_files:
        return create_small_table(spark, [], f"{_COLUMN_FIELDS}, {_PROFILE_FIELDS}")
    records = write_parquet(combined.records, join(output, "records"))
    return write_parquet(
        _profile_columns(records, combined.n_files), join(output, "columns")
    )


def _rename_by_position(df: DataFrame, start: int) -> DataFrame:
    """Rename columns by position, since headers may contain arbitrary characters."""
    return df.toDF(*(f"_{position}" for position, _ in enumerate(df.columns, start)))


def _profile_columns(df: DataFrame, n_files: dict[str, int]) -> DataFrame:
    """Compute each column's counts and numeric min/max from value frequencies gathered in a single scan."""
    column_metadata = [
        {
            "column_name": name,
            "column_no": position,
            "column_type": dtype,
            "n_files": n_files[name],
        }
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    typed_nulls = {
        dtype: F.lit(None).cast(dtype) for dtype in ("bigint", "double", "string")
    }
    value_structs = (
        record(column_no=F.lit(position), **typed_nulls | {dtype: f"_{position}"})
        for position, (_, dtype) in enumerate(df.dtypes, start=1)
    )
    counts = (
        _rename_by_position(df, start=1)
        .select(explode_structs(value_structs))
        .groupBy("column_no", *typed_nulls)
        .count()
    )
    numeric_value = F.coalesce(F.col("bigint").cast("double"), "double")
    has_value = numeric_value.isNotNull() | F.isnotnull("string")
    profile = (
        union_by_name(
            [
                counts,
                create_small_table(df.sparkSession, column_metadata, _COLUMN_FIELDS),
            ]
        )
        .groupBy("column_no")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("column_name", "column_type", "n_files")
            ),
            total(F.when(has_value, F.col("count"))).alias("n_values"),
            total(F.when(~has_value, F.col("count"))).alias("n_nulls"),
            F.count_if(has_value).alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    return profile.select("column_name", *profile.drop("column_name").columns)
