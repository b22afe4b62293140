"""Diagnostics for school uploads: file manifests, read errors, schema drift and data quality."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.columns import first_match, record, explode_structs
from gradeworks.functions.keys import fingerprint
from gradeworks.functions.statistics import total
from gradeworks.functions.text import base_name, is_csv
from gradeworks.operators.cleaning import coerce_numeric
from gradeworks.operators.inference import inferred_type
from gradeworks.operators.joins import materialize_with_join_hint
from gradeworks.operators.quality import apply_rules, check_column
from gradeworks.operators.stacking import union_by_name
from gradeworks.operators.windows import with_first_and_count
from gradeworks.plans.rules import numeric_rules
from gradeworks.sources.delimited import (
    OK,
    CheckedFiles,
    count_values,
    inspect_files,
    read_records,
)
from gradeworks.sources.landing import (
    ARCHIVE,
    FILE_KEY,
    LEGACY,
    MIRROR,
    Landing,
    read_archive_members,
    get_latest_files,
    select_loose_files,
)
from gradeworks.sources.parquet import write_parquet
from gradeworks.storage import materialize

logger = logging.getLogger(__name__)

_MIRRORED_ORIGINS = (LEGACY, MIRROR)
_MIRROR_JOIN_KEYS = ("delivery_id", "file_path")


@dataclass(frozen=True)
class ArchiveScan:
    """Records from all readable CSV members, plus one ``error`` row per corrupt archive or unreadable member."""

    records: DataFrame
    errors: DataFrame


def scan_archives(archives: DataFrame, errors_path: str) -> ArchiveScan:
    """Read all archives into one table of string values and write read errors to ``errors_path``."""
    members_df = read_archive_members(archives).selectExpr(
        "delivery_id", "file_path AS member_name", "corrupt", "file_bytes"
    )
    is_unreadable = F.isnotnull("member_name") & (F.col("status") != OK)
    error = (
        F.when(F.col("corrupt"), "corrupt_archive")
        .when(is_unreadable, F.col("status"))
        .alias("error")
    )
    checked_files = CheckedFiles.of(members_df)
    errors_df = checked_files.facts.select("delivery_id", "member_name", error).dropna(
        subset="error"
    )
    saved_errors_df = write_parquet(errors_df, errors_path)
    if error_count := saved_errors_df.count():
        logger.warning(
            "%d archives and members cannot be read; see %s", error_count, errors_path
        )
    return ArchiveScan(
        checked_files.records(["delivery_id", "member_name"], pupils.COLUMNS),
        saved_errors_df,
    )


def scan_uploads(files: DataFrame) -> DataFrame:
    """Read the records of all readable CSV uploads as strings, with each file's detected encoding."""
    return read_records(_filter_csv_uploads(files), pupils.COLUMNS)


def file_manifest(landing: Landing) -> DataFrame:
    """List every current CSV file, standalone or in an intact archive, with its uncompressed size."""
    standalone_df = get_latest_files(
        select_loose_files(landing.files, is_csv("file_path")).drop("file_bytes")
    )
    members_df = (
        read_archive_members(landing.archives, with_bytes=False)
        .dropna(subset="file_id")
        .drop("file_bytes")
    )
    in_archive = F.col("origin") == ARCHIVE
    return standalone_df.union(members_df).select(
        "delivery_id",
        in_archive.alias("in_archive"),
        F.when(~in_archive, F.col("origin")).alias("origin"),
        "file_path",
        base_name("file_path").alias("base_name"),
        "size_bytes",
    )


def repeated_uploads(files: DataFrame) -> DataFrame:
    """Find current CSV files that are byte-identical to a current file in a lower-ID delivery (``first_delivery_id``).

    Gold is not deduplicated, so a duplicate file double-counts its pupils. Empty files are excluded.
    """
    uploads_df = files.filter(is_csv("file_path"))
    digest = F.when(F.octet_length("file_bytes") > 0, F.sha2("file_bytes", 256)).alias(
        "digest"
    )
    latest_df = materialize(
        get_latest_files(uploads_df.select(*FILE_KEY, "file_path", digest)).dropna(
            subset="digest"
        )
    )
    annotated_df = with_first_and_count(
        latest_df, ["digest"], "delivery_id", "first_delivery_id", "n_copies"
    )
    return annotated_df.filter("delivery_id > first_delivery_id").drop("digest")


def check_files(files: DataFrame) -> DataFrame:
    """Return each CSV upload's encoding and status, plus column and record counts for readable files."""
    metadata_df = inspect_files(_filter_csv_uploads(files))
    n_columns = F.array_size("header").cast("bigint").alias("n_columns")
    return metadata_df.select(
        "file_id",
        "encoding",
        "status",
        n_columns,
        "n_records",
        "n_short",
        "n_non_ascii",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the type of each column in each readable CSV file from all of its values."""
    by_column = count_values(_filter_csv_uploads(files)).groupBy(
        "file_id", "column_no", "column_name"
    )
    return by_column.agg(
        inferred_type("value").alias("inferred_type"),
        total(F.when(F.isnotnull("value"), F.col("n"))).alias("n_values"),
        total(F.when(F.isnull("value"), F.col("n"))).alias("n_nulls"),
    )


def header_layouts(files: DataFrame) -> DataFrame:
    """List the distinct header layouts of readable CSV files and compare each with the standard schema."""
    readable_df = inspect_files(_filter_csv_uploads(files)).filter(
        F.col("status") == OK
    )
    layouts_df = readable_df.groupBy(F.col("header").alias("names")).agg(
        F.min("file_id").alias("first_file_id"),
        F.count("*").alias("n_files"),
        F.sum("n_records").alias("n_records"),
    )
    expected_columns = F.lit(list(pupils.COLUMNS))
    return layouts_df.select(
        "first_file_id",
        F.array_join("names", ";").alias("layout"),
        "n_files",
        "n_records",
        F.array_join(F.array_except(expected_columns, "names"), ",").alias(
            "missing_columns"
        ),
        F.array_join(
            F.filter("names", lambda name: ~F.array_contains(expected_columns, name)),
            ",",
        ).alias("unknown_columns"),
        (F.col("names") == expected_columns).alias("is_standard"),
    )


def rule_failures_per_file(files: DataFrame) -> DataFrame:
    """Count numeric quality rule failures per readable CSV file. If a column is missing, every record fails."""
    rules = numeric_rules()
    columns = [rule.inputs[0] for rule in rules]
    lines_df = read_records(_filter_csv_uploads(files), columns, with_headers=True)
    # The header row is non-null in exactly the columns present in the file.
    flagged_df = lines_df.withColumns(
        {f"has_{column}": F.isnotnull(column) for column in columns}
    )
    checked_df = apply_rules(coerce_numeric(flagged_df, columns), rules).frame
    is_data_row = F.col("record_no") > 0
    rule_results = (
        record(
            rule_name=F.when(F.max(f"has_{column}"), rule.name).otherwise(
                rule.name_if_absent
            ),
            total_rows=F.count_if(is_data_row),
            failed_rows=F.count_if(is_data_row & ~F.col(check_column(rule.name))),
        )
        for column, rule in zip(columns, rules)
    )
    return checked_df.groupBy("file_id").agg(explode_structs(rule_results))


def compare_mirror(files: DataFrame) -> DataFrame:
    """Check whether each current mirror file contains the same multiset of records as its legacy original.

    Most pairs are byte-identical; for those, only one file is validated and neither is parsed into fields.
    """
    uploads_df = select_loose_files(
        files, F.col("origin").isin(*_MIRRORED_ORIGINS) & is_csv("file_path")
    )
    mirrored_df = materialize_with_join_hint(_get_mirrored_files(uploads_df))
    checked_files = CheckedFiles.of(
        uploads_df.select(*FILE_KEY, "file_path", "file_bytes").join(
            mirrored_df, ["origin", "file_id"]
        )
    )
    mismatched_files = checked_files.narrowed(
        lambda blocks_df: blocks_df.filter("NOT identical")
    )
    records_df = mismatched_files.records(
        [*_MIRROR_JOIN_KEYS, "origin"], pupils.COLUMNS
    )
    record_counts_df = records_df.groupBy(
        *_MIRROR_JOIN_KEYS, fingerprint(pupils.COLUMNS).alias("record")
    ).agg(
        *(
            F.count_if(F.col("origin") == origin).alias(origin)
            for origin in _MIRRORED_ORIGINS
        )
    )
    n_identical = F.when(F.col("identical"), F.col("n_records")).otherwise(0)
    is_readable = F.col("status") == OK
    file_stats_df = checked_files.facts.select(
        *_MIRROR_JOIN_KEYS,
        is_readable.alias("readable"),
        *map(n_identical.alias, _MIRRORED_ORIGINS),
    )

    n_both = total(F.least(LEGACY, MIRROR))
    n_legacy = total(LEGACY)
    n_mirror = total(MIRROR)
    counts = {
        "n_both": n_both,
        "n_only_legacy": n_legacy - n_both,
        "n_only_mirror": n_mirror - n_both,
    }
    match_status = first_match(
        {"unreadable": ~F.min("readable"), "same": n_legacy + n_mirror == 2 * n_both}
    )
    by_path = union_by_name([record_counts_df, file_stats_df]).groupBy(
        *_MIRROR_JOIN_KEYS
    )
    return by_path.agg(
        match_status.otherwise("different").alias("verdict"),
        *(
            F.when(F.min("readable"), value).alias(name)
            for name, value in counts.items()
        ),
    )


def _get_mirrored_files(uploads_df: DataFrame) -> DataFrame:
    """Return the latest files for paths present in both origins, keeping only the legacy file if ``identical``."""
    upload = record(file_id="file_id", digest=F.sha2("file_bytes", 256))
    latest_per_origin = (
        F.max(F.when(F.col("origin") == origin, upload)).alias(origin)
        for origin in _MIRRORED_ORIGINS
    )
    pairs_df = (
        uploads_df.groupBy(*_MIRROR_JOIN_KEYS)
        .agg(*latest_per_origin)
        .dropna(subset=list(_MIRRORED_ORIGINS))
    )
    exploded_pair = explode_structs(
        record(origin=F.lit(origin), file_id=f"{origin}.file_id")
        for origin in _MIRRORED_ORIGINS
    )
    files = pairs_df.select(
        F.col("legacy.digest").eqNullSafe(F.col("mirror.digest")).alias("identical"),
        exploded_pair,
    )
    return files.filter(~F.col("identical") | (F.col("origin") == LEGACY))


def _filter_csv_uploads(files: DataFrame) -> DataFrame:
    return files.filter(is_csv("file_path")).select("file_id", "file_bytes")
