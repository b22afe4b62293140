"""Build the gold table: discover, label, decode, union and cast each delivery's raw files.

Gold is typed but not cleaned, so KPIs and quality checks run on the data as the schools submitted it.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.errors import UnreadableInputError
from gradeworks.functions.columns import first_match, holds, record
from gradeworks.functions.text import base_name, is_csv, contains_keyword
from gradeworks.operators.cleaning import coerce_integer, coerce_numeric
from gradeworks.operators.joins import broadcast_if_small, join_lookup
from gradeworks.operators.ranking import RANK_COLUMN, get_latest_per_key, top_k
from gradeworks.operators.stacking import union_by_name
from gradeworks.pupils import MATH, PORTUGUESE
from gradeworks.session import run_concurrently
from gradeworks.sources.contents import content_column, drop_bytes_if_streamable
from gradeworks.sources.csv_tables import write_csv
from gradeworks.sources.delimited import OK, CheckedFiles
from gradeworks.sources.landing import (
    ARCHIVE,
    FILE_KEY,
    LEGACY,
    LOCAL,
    SUBJECT_KEYWORDS,
    Landing,
    read_archive_members,
    get_latest_files,
    is_standard_file,
    select_loose_files,
    standard_subject,
)
from gradeworks.sources.parquet import write_parquet
from gradeworks.storage import cached, join, materialize

logger = logging.getLogger(__name__)

_FILE_COLUMNS = ("delivery_id", "file_path", "subject")


@dataclass(frozen=True)
class GoldResult:
    """The written gold table and the rejected deliveries, each with its ``reject_reason``."""

    gold: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class DeliverySelection:
    """The CSV files ``found``, the ``chosen`` files with their validation results, and the ``decisions`` per delivery.

    A decision lists the one or two ``files`` to read, and has a ``reject_reason`` if the delivery is rejected.
    """

    found: DataFrame
    chosen: CheckedFiles
    decisions: DataFrame


def gold_path(output: str) -> str:
    """Return the path of the gold table under the job's output directory."""
    return join(output, "gold")


def build_gold(landing: Landing, output: str) -> GoldResult:
    """Write the ``gold``, ``deliveries`` (one decision per delivery) and ``raw_copy`` tables.

    ``raw_copy`` stores the raw records from the legacy origin, partitioned by subject, because that origin
    is outside the delivery's own directory. Gold is written last, so if it is complete, all outputs are.

    For plain-file input, ``manifest`` lists the discovered CSV files and the ignored files. If every delivery
    in such input is rejected, :class:`UnreadableInputError` is raised and nothing is written.
    """
    selection = select_delivery_files(landing)
    if landing.ignored is not None:
        if (
            reason := selection.decisions.orderBy(F.asc_nulls_first("reject_reason"))
            .first()
            .reject_reason
        ):
            raise UnreadableInputError(
                f"No delivery can go into gold; one reason is: {reason}"
            )
        write_parquet(
            union_by_name([selection.found, landing.ignored]), join(output, "manifest")
        )
    rejected_df = get_rejected_deliveries(
        write_parquet(selection.decisions, join(output, "deliveries"))
    )
    with cached(get_accepted_records(selection.chosen, rejected_df)) as records:
        typed_df, reason_counts, _ = run_concurrently(
            records.sparkSession,
            lambda: with_gold_types(records),
            rejected_df.groupBy("reject_reason").count().collect,
            lambda: save_raw_copy(records, join(output, "raw_copy")),
        )
        for reason, count in reason_counts:
            logger.warning("Rejected %d deliveries: %s", count, reason)
        gold = typed_df.select(
            "delivery_id", "file_path", "record_no", *pupils.COLUMNS, "subject"
        )
        return GoldResult(write_parquet(gold, gold_path(output)), rejected_df)


def get_accepted_records(
    checked_files: CheckedFiles, rejected_df: DataFrame
) -> DataFrame:
    """Return the raw records of the selected files, excluding deliveries in the materialized ``rejected_df``."""
    accepted_files = checked_files.narrowed(
        lambda blocks: join_lookup(blocks, rejected_df, ["delivery_id"], "left_anti")
    )
    return accepted_files.records([*_FILE_COLUMNS, "origin"], pupils.COLUMNS)


def save_raw_copy(records: DataFrame, path: str) -> DataFrame:
    """Write the raw records of legacy files as CSV, partitioned by subject, and return them."""
    return write_csv(
        records.filter(F.col("origin") == LEGACY).drop("origin"),
        path,
        partition_by=["subject"],
    )


def with_gold_types(records: DataFrame) -> DataFrame:
    """Parse the measures as doubles and the codes as integers; invalid values become null."""
    return coerce_integer(
        coerce_numeric(records, pupils.MEASURES), pupils.CODES, strict=False
    )


def select_delivery_files(landing: Landing) -> DeliverySelection:
    """Select each delivery's files by name, id and size, and validate only the selected files.

    Archives stored in a table are decompressed once. Plain files and their members are streamed, so they have no size limit.
    """
    loose_files = select_loose_files(
        drop_bytes_if_streamable(landing.files),
        is_standard_file(LEGACY) | _is_local_csv(),
    )
    contents = loose_files.union(
        materialize(read_archive_members(drop_bytes_if_streamable(landing.archives)))
    )
    listing = contents.drop(content_column(contents))
    selected_files = materialize(_select_files(listing, landing))
    files_to_check = selected_files.filter(F.isnull("fault")).select(
        *FILE_KEY, "subject"
    )
    checked_files = CheckedFiles.of(
        contents.drop("size_bytes", "corrupt").join(
            broadcast_if_small(files_to_check), list(FILE_KEY)
        )
    )

    file_struct = F.struct("origin", "file_id", "file_path", "status", "subject")
    reason = F.max(
        F.coalesce("fault", F.when(F.col("status") != OK, "unreadable_file"))
    )
    by_delivery = union_by_name(
        [checked_files.facts, selected_files.dropna(subset="fault")]
    ).groupBy("delivery_id")
    decisions = by_delivery.agg(
        F.sort_array(F.collect_list(file_struct)).alias("files"),
        reason.alias("reject_reason"),
    )
    discovered_files = listing.dropna(subset="file_id").filter(
        (F.col("origin") != LEGACY) | (not landing.is_single)
    )
    return DeliverySelection(
        discovered_files.drop("file_id", "corrupt"), checked_files, decisions
    )


def get_rejected_deliveries(decisions: DataFrame) -> DataFrame:
    """Return the deliveries excluded from gold, each with its ``reject_reason``."""
    return decisions.dropna(subset="reject_reason").select(
        "delivery_id", "reject_reason"
    )


def label_raw_folders(files: DataFrame) -> DataFrame:
    """Return the latest local CSV files selected for each delivery, with their subject and selection ``method``."""
    candidates = get_latest_files(
        select_loose_files(files, _is_local_csv()).drop("file_bytes")
    )
    labelled_df = _select_best_file_per_role(
        candidates, is_candidate=F.lit(True)
    ).select(F.inline(_assign_subject_labels()))
    return labelled_df.select(
        "file.file_id", "file.delivery_id", "file.file_path", "subject", "method"
    )


def _select_files(listing: DataFrame, landing: Landing) -> DataFrame:
    """Select one or two files per delivery, with their ``subject`` and any ``fault`` that rejects them before reading.

    A delivery with an archive uses its archive members and local files; a member overrides a local file
    with the same path. A delivery without an archive, or without any such CSV file, falls back to the legacy files.
    """
    # Every delivery also gets a row with a null file_id: its archive's row, or a placeholder added here.
    file_metadata = union_by_name([listing, landing.files.select("delivery_id")])
    is_legacy, is_member = (
        holds(F.col("origin") == origin) for origin in (LEGACY, ARCHIVE)
    )
    flagged_df = file_metadata.withColumns(
        {"is_legacy": is_legacy, "is_member": is_member}
    )
    latest_files = get_latest_per_key(
        flagged_df, ["delivery_id", "is_legacy", "file_path"], ["is_member", "file_id"]
    )
    deliveries = _select_best_file_per_role(
        latest_files,
        is_candidate=~is_legacy & F.isnotnull("file_id"),
        legacy_math=is_legacy & (standard_subject() == MATH),
        legacy_portuguese=is_legacy & (standard_subject() == PORTUGUESE),
        delivery=F.isnull("file_id"),
    )

    legacy_labels = F.array(
        _build_label_struct("legacy_math", MATH, "path"),
        _build_label_struct("legacy_portuguese", PORTUGUESE, "path"),
    )
    has_candidates = (F.col("delivery.is_member") | landing.is_single) & F.isnotnull(
        "largest"
    )
    labelled_df = deliveries.withColumn(
        "labels",
        F.when(has_candidates, _assign_subject_labels()).otherwise(legacy_labels),
    )
    reject_reason = first_match(
        {
            "corrupt_archive": F.col("delivery.corrupt"),
            "too_few_candidates": F.array_contains("labels.method", "too_few"),
            "missing_file": F.exists(
                "labels", lambda label: label["file"]["size_bytes"].isNull()
            ),
        }
    )
    selected_files = labelled_df.select(
        "delivery_id", reject_reason.alias("fault"), F.inline("labels")
    )
    return selected_files.select(
        "delivery_id",
        "file.origin",
        "file.file_id",
        "file.file_path",
        "subject",
        "fault",
    )


def _select_best_file_per_role(
    files: DataFrame, is_candidate: Column, **other_roles: Column
) -> DataFrame:
    """Aggregate to one row per delivery, with a struct column holding the top-ranked file for each role.

    Among the candidates, ``math`` and ``portuguese`` take the first file in path order whose base name
    contains the subject's keyword, and ``largest`` and ``second`` are ranked by size. Other roles take
    the first file in path order that meets their condition.
    """
    role_conditions = {
        "math": is_candidate & _filename_matches_subject(MATH),
        "portuguese": is_candidate & _filename_matches_subject(PORTUGUESE),
        "largest": is_candidate,
        **other_roles,
    }
    eligible_role = F.explode(
        F.array(
            *(
                F.when(is_eligible, role)
                for role, is_eligible in role_conditions.items()
            )
        )
    )
    file_roles = files.select(
        "delivery_id", F.struct("*").alias("file"), eligible_role.alias("role")
    ).dropna(subset="role")
    is_ranked_by_size = F.col("role") == "largest"
    sort_order = [
        F.when(is_ranked_by_size, F.col("file.size_bytes")).desc_nulls_last(),
        "file.file_path",
    ]
    assigned_role = F.when(F.col(RANK_COLUMN) == 1, F.col("role")).when(
        is_ranked_by_size, "second"
    )
    role_aggregates = (
        F.max(F.when(assigned_role == role, F.col("file"))).alias(role)
        for role in (*role_conditions, "second")
    )
    return (
        top_k(file_roles, ["delivery_id", "role"], sort_order, 2)
        .groupBy("delivery_id")
        .agg(*role_aggregates)
    )


def _assign_subject_labels() -> Column:
    """Build an array of the one or two top-ranked files to read, each with its ``subject`` and ``method``.

    The ``keyword`` method matches each subject by file name; a file ranked first for both is ``ambiguous``
    and labelled Portuguese. If either subject has no match, the two ``largest`` files are used. A single file
    that is not ambiguous is marked ``too_few`` and has a null subject.
    """

    def build_fallback_label(role: str, default_subject: str) -> Column:
        subject = first_match(
            {
                subject: _filename_matches_subject(subject, f"{role}.file_path")
                for subject in pupils.SUBJECTS
            }
        )
        return _build_label_struct(role, subject.otherwise(default_subject), "largest")

    is_same_file = F.col("math.file_path") == F.col("portuguese.file_path")
    return (
        F.when(
            is_same_file,
            F.array(_build_label_struct("portuguese", PORTUGUESE, "ambiguous")),
        )
        .when(
            ~is_same_file,
            F.array(
                _build_label_struct("math", MATH, "keyword"),
                _build_label_struct("portuguese", PORTUGUESE, "keyword"),
            ),
        )
        .when(
            F.isnotnull("second"),
            F.array(
                build_fallback_label("largest", MATH),
                build_fallback_label("second", PORTUGUESE),
            ),
        )
        .otherwise(F.array(_build_label_struct("largest", None, "too_few")))
    )


def _build_label_struct(role: str, subject: Column | str | None, method: str) -> Column:
    return record(
        file=role, subject=F.lit(subject).cast("string"), method=F.lit(method)
    )


def _is_local_csv() -> Column:
    return (F.col("origin") == LOCAL) & is_csv("file_path")


def _filename_matches_subject(subject: str, path_column: str = "file_path") -> Column:
    return contains_keyword(base_name(path_column), SUBJECT_KEYWORDS[subject])
