"""Load each delivery from its first valid source into a unified table of raw string values."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.errors import UnreadableInputError
from gradeworks.functions.columns import first_match, holds, record, explode_structs
from gradeworks.functions.text import contains_keyword
from gradeworks.operators.joins import join_lookup, with_join_hint
from gradeworks.operators.ranking import top_k
from gradeworks.operators.stacking import union_by_name
from gradeworks.session import run_concurrently
from gradeworks.sources.csv_tables import write_csv
from gradeworks.sources.delimited import OK, UTF_8, CheckedFiles
from gradeworks.sources.landing import (
    ARCHIVE,
    LEGACY,
    MIRROR,
    SUBJECT_KEYWORDS,
    Landing,
    read_archive_members,
    get_latest_contents,
    is_standard_file,
    select_loose_files,
    standard_subject,
)
from gradeworks.sources.parquet import write_parquet
from gradeworks.storage import join, materialize_with_totals

logger = logging.getLogger(__name__)

# Sources in fallback order.
SOURCES = (LEGACY, ARCHIVE, MIRROR)
# Archive members whose path contains this keyword take priority over those matching only the subject keyword.
PREFERRED_KEYWORD = "student"
UNIFIED_SCHEMA = f"delivery_id bigint, source string, subject string, record_no bigint, {pupils.TEXT_FIELDS}"

_ID_ROW_BYTES = 16


@dataclass(frozen=True)
class LoadResult:
    """The written unified table and the last attempt of each delivery for which every source failed."""

    unified: DataFrame
    failures: DataFrame


def unified_path(output: str) -> str:
    """Return the path of the unified CSV table in the output directory."""
    return join(output, "unified")


def load_unified(landing: Landing, output: str) -> LoadResult:
    """Write the records of both subjects to ``unified`` and every load attempt to ``source_attempts``.

    Both subjects of a delivery always come from the same source. Values are preserved as raw strings.
    """
    attempts, files = _try_sources(landing)
    succeeded = F.col("outcome") == OK
    if landing.ignored is not None and attempts.filter(succeeded).isEmpty():
        last_error = attempts.filter("is_last").first().outcome
        raise UnreadableInputError(
            f"No delivery has a source that works; a last error is: {last_error}"
        )

    def write_records() -> DataFrame:
        failed = attempts.filter(~succeeded).select("delivery_id", "source")
        valid_files = files.narrowed(
            lambda blocks: join_lookup(blocks, failed, failed.columns, "left_anti")
        )
        return write_csv(
            valid_files.records(["delivery_id", "source", "subject"], pupils.COLUMNS),
            unified_path(output),
        )

    def report_failures() -> DataFrame:
        saved_attempts = write_parquet(attempts, join(output, "source_attempts"))
        failures = saved_attempts.filter(F.col("is_last") & ~succeeded).select(
            "delivery_id", "source", "outcome"
        )
        for outcome, n_deliveries in failures.groupBy("outcome").count().collect():
            logger.warning(
                "No source works for %d deliveries; their last error is: %s",
                n_deliveries,
                outcome,
            )
        return failures

    return LoadResult(
        *run_concurrently(attempts.sparkSession, write_records, report_failures)
    )


def source_attempts(landing: Landing) -> DataFrame:
    """Return the load attempts for each delivery, up to the first source that provides both subjects.

    ``outcome`` is ``ok`` or the first applicable error among ``corrupt``, ``missing``, ``bad_encoding``
    (the loader only accepts UTF-8) and ``unreadable``.
    """
    return _try_sources(landing)[0]


def select_archive_members(archives: DataFrame) -> DataFrame:
    """Return the member the loader would select for each archive and subject, or the reason there is none."""
    member_info = record(
        member_name="file_path", tier=_member_priority(), size_bytes="size_bytes"
    )
    best_member_exprs = [
        F.min_by(
            member_info, F.when(_path_matches_subject(subject), _member_sort_key())
        ).alias(subject)
        for subject in pupils.SUBJECTS
    ]
    members = read_archive_members(archives, with_bytes=False)
    selected = members.groupBy("delivery_id").agg(
        F.max("corrupt").alias("corrupt"), *best_member_exprs
    )
    per_subject = selected.select(
        "*",
        explode_structs(
            record(subject=F.lit(name), pick=name) for name in pupils.SUBJECTS
        ),
    )
    status = first_match(
        {"corrupt": F.col("corrupt"), "no_match": F.isnull("pick")}
    ).otherwise("picked")
    return per_subject.select(
        "delivery_id", "subject", status.alias("status"), "pick.*"
    )


def _try_sources(landing: Landing) -> tuple[DataFrame, CheckedFiles]:
    """Return the load attempts and their checked files. Each source is only read for deliveries still pending."""
    standard_files = get_latest_contents(
        select_loose_files(landing.files, is_standard_file(LEGACY, MIRROR))
    )
    pending = union_by_name(
        [landing.files.select("delivery_id"), landing.archives.select("delivery_id")]
    )
    failed = F.col("outcome") != OK
    attempts, blocks, n_pending = [], [], None
    for source in SOURCES:
        candidates = (
            landing.archives
            if source == ARCHIVE
            else standard_files.filter(F.col("origin") == source)
        )
        if n_pending:
            candidates = candidates.join(
                with_join_hint(pending, n_pending * _ID_ROW_BYTES),
                "delivery_id",
                "left_semi",
            )
        selected = (
            _select_best_members(candidates)
            if source == ARCHIVE
            else candidates.withColumn("subject", standard_subject())
        )
        selected = selected.selectExpr(
            "delivery_id", "origin AS source", "subject", "corrupt", "file_bytes"
        )
        files = CheckedFiles.of(selected)
        attempt = _summarize_attempt(source, union_by_name([files.facts, pending]))
        attempt, counts = materialize_with_totals(
            attempt, F.count_if(failed).alias("failed")
        )
        attempts.append(attempt)
        blocks.append(files.blocks)
        pending = attempt.filter(failed).select("delivery_id")
        n_pending = counts["failed"]
        if not n_pending:
            break
    return union_by_name(attempts), CheckedFiles(union_by_name(blocks))


def _select_best_members(archives: DataFrame) -> DataFrame:
    """Select the top-ranked member per archive and subject. A corrupt archive's row is used for both subjects."""
    subjects = F.array(
        *(
            F.when(F.col("corrupt") | _path_matches_subject(subject), subject)
            for subject in pupils.SUBJECTS
        )
    )
    candidates = (
        read_archive_members(archives)
        .withColumn("subject", F.explode(subjects))
        .dropna(subset="subject")
    )
    return top_k(candidates, ["delivery_id", "subject"], [_member_sort_key()], 1)


def _path_matches_subject(subject: str) -> Column:
    return contains_keyword("file_path", SUBJECT_KEYWORDS[subject])


def _member_priority() -> Column:
    return F.when(contains_keyword("file_path", PREFERRED_KEYWORD), 1).otherwise(2)


def _member_sort_key() -> Column:
    """Build the sort key for a subject's candidate archive members. The lowest key is preferred."""
    return F.struct(_member_priority(), F.char_length("file_path"), "file_id")


def _summarize_attempt(source: str, file_metadata: DataFrame) -> DataFrame:
    """Aggregate to one row per delivery from the metadata of up to two files and any ID-only placeholder rows."""
    error_conditions = {
        "corrupt": holds(F.max("corrupt")),
        "missing": F.count("encoding") < len(pupils.SUBJECTS),
        "bad_encoding": F.max(F.col("encoding") != UTF_8),
        "unreadable": F.max(F.col("status") != OK),
    }
    outcome = first_match(error_conditions).otherwise(OK)
    return file_metadata.groupBy("delivery_id").agg(
        F.lit(SOURCES.index(source) + 1).alias("attempt"),
        F.lit(source).alias("source"),
        outcome.alias("outcome"),
        F.when(outcome == OK, F.sum("n_records")).alias("n_records"),
        ((outcome == OK) | (source == SOURCES[-1])).alias("is_last"),
    )
