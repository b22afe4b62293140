"""Clean the unified table: deduplicate, cast, trim and filter it, and derive five features."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.errors import MissingColumnError
from gradeworks.functions import features
from gradeworks.functions.columns import (
    any_of,
    first_match,
    alias_columns,
    require_columns,
)
from gradeworks.functions.keys import as_json_array, fingerprint
from gradeworks.functions.numbers import parse_double
from gradeworks.functions.statistics import total
from gradeworks.operators.cleaning import (
    COPIES_COLUMN,
    coerce_integer,
    deduplicate_rows,
    in_range,
    strip_strings,
)
from gradeworks.operators.joins import join_lookup
from gradeworks.operators.windows import (
    running_total,
    with_first_and_count,
    with_window_columns,
)
from gradeworks.sources.csv_tables import write_csv
from gradeworks.sources.delimited import BLOCK_START
from gradeworks.sources.folders import check_csv_files
from gradeworks.sources.parquet import write_parquet
from gradeworks.storage import join, materialize, materialize_with_totals

logger = logging.getLogger(__name__)

OUTCOME_COLUMN = "outcome"
DUPLICATE = "duplicate"
NON_INTEGER = "non_integer"
KEPT = "final"
# Reject reasons for deduplicated rows, in evaluation order. The first match is used.
REJECT_REASONS = (NON_INTEGER, "bad_grade", "null_age", "bad_age", "bad_absences")

# Age bins, each inclusive of its upper edge.
AGE_EDGES = (14, 16, 18, 22)
AGE_LABELS = ("15-16", "17-18", "19-22")
# Minimum workday or weekend alcohol rating that counts as heavy drinking.
HEAVY_DRINKING_THRESHOLD = 3

_SUMMARY_COLUMNS = (
    "row_id",
    "school",
    "subject",
    "studytime",
    "dalc",
    "walc",
    *pupils.MEASURES,
)
# Classified rows retain each raw measure and store its parsed integer value in these columns.
_INTEGER_COLUMNS = {name: f"_integer_{name}" for name in pupils.MEASURES}

# Reads the rows at the positions listed in a DataFrame, preserving that DataFrame's other columns.
RowFetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CleaningResult:
    """The written clean table, the rows quarantined for a non-integer measure, and the row counts per step."""

    clean: DataFrame
    set_aside: DataFrame
    counts: dict[str, int]


def clean_table(
    unified: DataFrame, output: str, position: Sequence[str] = ("row_id",)
) -> CleaningResult:
    """Write the CSV table ``clean`` and the Parquet table ``set_aside``, and log the row counts per step.

    The input is read, shuffled and classified once; both outputs and the counts reuse that result.
    """
    valid_df, quarantined_df, counts = _split_and_quarantine(unified, output, position)
    return CleaningResult(
        write_csv(valid_df, join(output, "clean")), quarantined_df, counts
    )


def clean_csv_files(
    spark: SparkSession, input_path: str, output: str
) -> CleaningResult:
    """Clean a comma-separated file, or a directory of them, like :func:`clean_table` but without row ids.

    Records are numbered consecutively across files in path order. The clean table is written in that
    order without the record numbers; the returned rows include them as ``record_no``.

    Full records are never shuffled: one pass finds each first occurrence, and a second reads only those, in order.
    """
    files = check_csv_files(spark, input_path, separator=",")
    files.require_readable()
    missing_columns = F.array_except(F.lit(list(pupils.MEASURES)), "header").alias(
        "lacking"
    )
    if (
        invalid_file := files.facts.select("file_path", missing_columns)
        .filter(F.size("lacking") > 0)
        .first()
    ):
        raise MissingColumnError(
            f"{invalid_file.file_path} lacks required columns: {', '.join(invalid_file.lacking)}"
        )

    record_counts = files.facts.select("file_path", "n_records")
    record_counts = with_window_columns(
        record_counts, [], ["file_path"], reached=running_total("n_records")
    )
    offsets = materialize(
        record_counts.selectExpr("file_path", "reached - n_records AS earlier")
    )
    columns = [*pupils.COLUMNS, "subject"]
    files = files.narrowed(
        lambda blocks: join_lookup(blocks, offsets, ["file_path"])
    ).in_sequence("earlier")

    def fetch_rows(positions: DataFrame) -> DataFrame:
        records = files.records_at(positions, ["earlier"], columns)
        numbered_df = records.selectExpr(
            "earlier + record_no AS record_no", *columns, COPIES_COLUMN
        )
        return coerce_integer(numbered_df, pupils.CODES, strict=False)

    unified = coerce_integer(
        files.records([BLOCK_START], columns), pupils.CODES, strict=False
    )
    valid_df, quarantined_df, counts = _split_and_quarantine(
        unified, output, [BLOCK_START, "record_no"], fetch_rows
    )
    write_csv(valid_df.drop("record_no"), join(output, "clean"))
    return CleaningResult(valid_df, quarantined_df, counts)


def _split_and_quarantine(
    unified: DataFrame,
    output: str,
    position: Sequence[str],
    fetch_rows: RowFetcher | None = None,
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Write the quarantine table and return the valid rows, the quarantined rows and the row counts per step."""
    classified_df, counts = materialize_with_totals(
        deduplicate_and_classify(unified, position, fetch_rows),
        *_outcome_count_aggregates(),
    )
    logger.info("Cleaning counts: %s", counts)
    non_integer_df = classified_df.filter(F.col(OUTCOME_COLUMN) == NON_INTEGER).drop(
        COPIES_COLUMN, OUTCOME_COLUMN, *_INTEGER_COLUMNS.values()
    )
    return (
        get_valid_rows(classified_df),
        write_parquet(non_integer_df, join(output, "set_aside")),
        counts,
    )


def pack_unused_columns(unified: DataFrame) -> DataFrame:
    """Pack the columns that no feature or summary uses into a single JSON array.

    This preserves row equality and greatly reduces the size of the deduplication shuffle.
    """
    unused_columns = [
        name for name in unified.columns if name.lower() not in _SUMMARY_COLUMNS
    ]
    return unified.withColumn("_other_answers", as_json_array(unused_columns)).drop(
        *unused_columns
    )


def build_clean_table(unified: DataFrame) -> DataFrame:
    """Return the clean table with its derived features, without writing it."""
    return get_valid_rows(deduplicate_and_classify(unified))


def deduplicate_and_classify(
    unified: DataFrame,
    position: Sequence[str] = ("row_id",),
    fetch_rows: RowFetcher | None = None,
) -> DataFrame:
    """Return the distinct rows with their number of ``copies`` and their ``outcome``.

    Rows are compared on raw values, so rows that differ only in padding are not duplicates. If
    ``fetch_rows`` is provided to read rows by position, fingerprints are shuffled instead of full rows.
    """
    require_columns(unified, pupils.MEASURES)
    if fetch_rows is None:
        return _classify_rows(deduplicate_rows(unified, position))
    hashed_df = unified.select(
        *position, fingerprint(unified.drop(*position).columns).alias("content")
    )
    return _classify_rows(
        fetch_rows(deduplicate_rows(hashed_df, position).drop("content"))
    )


def get_valid_rows(classified_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, cast and trimmed, with the derived features."""
    valid_df = classified_df.filter(F.col(OUTCOME_COLUMN) == KEPT)
    typed_df = valid_df.withColumns(
        {
            name: F.col(integer_column)
            for name, integer_column in _INTEGER_COLUMNS.items()
        }
    )
    typed_df = typed_df.drop(COPIES_COLUMN, OUTCOME_COLUMN, *_INTEGER_COLUMNS.values())
    if string_code_columns := [
        name
        for name, dtype in typed_df.dtypes
        if name in pupils.CODES and dtype == "string"
    ]:
        typed_df = coerce_integer(typed_df, string_code_columns, strict=False)
    return with_features(strip_strings(typed_df, pupils.TEXT_COLUMNS))


def with_features(typed_df: DataFrame) -> DataFrame:
    """Add the mean grade, pass flag, study load, heavy drinking flag and age bin."""
    return typed_df.select(
        "*",
        features.row_mean(pupils.GRADES).alias("g_avg"),
        features.threshold_flag("g3", pupils.PASS_MARK).alias("passed"),
        features.ordered_category("studytime", "study_load"),
        features.any_threshold_flag(["dalc", "walc"], HEAVY_DRINKING_THRESHOLD).alias(
            "alc_heavy"
        ),
        features.bucketize("age", AGE_EDGES, AGE_LABELS).alias("age_bin"),
    )


def count_outcomes(classified_df: DataFrame) -> DataFrame:
    """Return one row with ``input_rows`` and a count per outcome; the outcome counts sum to ``input_rows``."""
    return classified_df.agg(*_outcome_count_aggregates())


def get_rejected_rows(unified: DataFrame) -> DataFrame:
    """Return every rejected row with its raw values, its ``reject_reason`` and the row it is a ``duplicate_of``."""
    require_columns(unified, pupils.MEASURES)
    output_columns = ["school", "subject", *pupils.MEASURES]
    hashed_df = unified.select(
        "row_id",
        *output_columns,
        fingerprint(unified.drop("row_id").columns).alias("content"),
    )
    classified_df = _classify_rows(
        with_first_and_count(
            hashed_df, ["content"], "row_id", "first_row_id", COPIES_COLUMN
        )
    )
    is_duplicate = F.col("row_id") != F.col("first_row_id")
    rejection_columns = {
        "reject_reason": F.when(is_duplicate, DUPLICATE).otherwise(
            F.col(OUTCOME_COLUMN)
        ),
        "duplicate_of": F.when(is_duplicate, F.col("first_row_id")),
    }
    return classified_df.select(
        "row_id", *alias_columns(rejection_columns), *output_columns
    ).filter(F.col("reject_reason") != KEPT)


def _outcome_count_aggregates() -> list[Column]:
    counts = {"input": total(COPIES_COLUMN), DUPLICATE: total(F.col(COPIES_COLUMN) - 1)}
    counts |= {
        outcome: F.count_if(F.col(OUTCOME_COLUMN) == outcome)
        for outcome in (*REJECT_REASONS, KEPT)
    }
    return [count.alias(f"{name}_rows") for name, count in counts.items()]


def _classify_rows(df: DataFrame) -> DataFrame:
    """Add the parsed integer measures and the row's outcome. Null grades and absences are valid; a null age is not."""
    aliased_df = df.selectExpr(
        "*",
        *(
            f"{name} AS {integer_column}"
            for name, integer_column in _INTEGER_COLUMNS.items()
        ),
    )
    parsed_df = coerce_integer(
        aliased_df, list(_INTEGER_COLUMNS.values()), strict=False
    )
    reject_conditions = {
        NON_INTEGER: any_of(
            F.isnull(_INTEGER_COLUMNS[name]) & F.isnotnull(parse_double(name))
            for name in pupils.MEASURES
        ),
        "bad_grade": ~in_range(
            [_INTEGER_COLUMNS[grade] for grade in pupils.GRADES],
            *pupils.GRADE_RANGE,
            nulls_pass=True,
        ),
        "null_age": F.isnull(_INTEGER_COLUMNS["age"]),
        "bad_age": ~in_range(
            [_INTEGER_COLUMNS["age"]], *pupils.AGE_RANGE, nulls_pass=False
        ),
        "bad_absences": ~in_range([_INTEGER_COLUMNS["absences"]], 0, nulls_pass=True),
    }
    return parsed_df.withColumn(
        OUTCOME_COLUMN, first_match(reject_conditions).otherwise(KEPT)
    )
