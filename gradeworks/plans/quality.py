"""Data quality runs on the gold table: validate every row, quarantine failures and log the status."""

import logging
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.errors import EmptyTableError
from gradeworks.functions.columns import alias_columns
from gradeworks.functions.keys import row_key
from gradeworks.operators.joins import join_lookup
from gradeworks.operators.quality import (
    DEFAULT_THRESHOLD,
    PASS,
    CheckedRows,
    check_column,
    with_quality_status,
)
from gradeworks.operators.windows import with_first_and_count
from gradeworks.plans.rules import STUDENT_KEY_COLUMN, UNIQUENESS_RULE, check_rows
from gradeworks.sources.csv_tables import write_csv
from gradeworks.sources.parquet import write_parquet
from gradeworks.sources.run_log import RunLog
from gradeworks.sources.snapshots import snapshot_path
from gradeworks.storage import exists, join, materialize

logger = logging.getLogger(__name__)

_RATIO_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class QualityRun:
    """The result of one quality run. ``rule_failures`` is ordered by descending count."""

    status: str
    total_rows: int
    failed_rows: int
    rule_failures: dict[str, int]
    detail_path: str | None
    log_row: DataFrame


@dataclass(frozen=True)
class SchoolQualityResult:
    """Quality status per school, valid rows from passing schools, and all other rows with quarantine reasons."""

    verdicts: DataFrame
    published: DataFrame
    quarantine: DataFrame


def run_log_path(output: str) -> str:
    """Return the path of the run log in the job's output directory."""
    return join(output, "run_log")


def run_quality_checks(
    gold: DataFrame,
    output: str,
    run_ts: str,
    uniqueness: bool = False,
    threshold: float = DEFAULT_THRESHOLD,
    run_id: str | None = None,
    as_csv: bool = False,
    tally: DataFrame | None = None,
) -> QualityRun:
    """Validate the gold table, write failing rows under ``failures`` and append the result to ``run_log``.

    A FAIL status is returned, but an empty table raises. Rerunning with the same ``run_ts`` overwrites its
    failing rows, and each ``run_id`` is logged only once. Both outputs are Parquet unless ``as_csv`` is set.
    Pass ``tally`` to reuse a :meth:`CheckedRows.tally` result computed for the same rules and table.
    """
    checked = check_rows(gold, uniqueness)
    if tally is not None:
        counts = tally
    elif checked.n_rows is None:
        counts = checked.tally()
    else:
        # The uniqueness rule requires a join, so materialize the failing rows once and count rule failures from them.
        checked = replace(checked, frame=materialize(checked.failing()))
        counts = checked.tally().withColumn("total_rows", F.lit(checked.n_rows))
    total_rows, failed_rows, rule_failures, _, status = with_quality_status(
        counts, threshold
    ).first()
    if not total_rows:
        raise EmptyTableError("The gold table has no rows.")
    if failed_rows or exists(gold.sparkSession, _failure_detail_path(output, run_ts)):
        (write_csv if as_csv else write_parquet)(
            checked.failing(), _failure_detail_path(output, run_ts)
        )
    detail_path = _failure_detail_path(output, run_ts) if failed_rows else None

    log_entry = {
        "run_ts": run_ts,
        "status": status,
        "total_rows": total_rows,
        "failed_rows": failed_rows,
        "failed_ratio": float(
            round(Fraction(failed_rows, total_rows), _RATIO_DECIMAL_PLACES)
        ),
        "threshold_ratio": threshold,
        "fail_detail_path": detail_path,
        "uniqueness_enabled": uniqueness,
    }
    log_row = RunLog(gold.sparkSession, run_log_path(output), as_csv).append(
        log_entry, run_id
    )
    logger.info(
        "%s: %d of %d rows fail; per rule: %s",
        status,
        failed_rows,
        total_rows,
        dict(rule_failures),
    )
    return QualityRun(
        status, total_rows, failed_rows, dict(rule_failures), detail_path, log_row
    )


def save_failure_detail(checked: CheckedRows, output: str, run_ts: str) -> DataFrame:
    """Write failing rows under the run timestamp and return them. No directory is created if there are none."""
    failing = checked.failing()
    path = _failure_detail_path(output, run_ts)
    return (
        failing
        if failing.isEmpty() and not exists(failing.sparkSession, path)
        else write_parquet(failing, path)
    )


def flag_duplicate_student_keys(gold: DataFrame) -> DataFrame:
    """Return each row's student key, the key's first row ID and row count, and a first-occurrence flag."""
    keyed = gold.select(
        "row_id", row_key(gold, pupils.STUDENT_KEY).alias(STUDENT_KEY_COLUMN)
    )
    with_key_counts = with_first_and_count(
        keyed, [STUDENT_KEY_COLUMN], "row_id", "first_row_id", "key_rows"
    )
    return with_key_counts.withColumn(
        check_column(UNIQUENESS_RULE), F.col("row_id") == F.col("first_row_id")
    )


def gate_schools(
    gold: DataFrame, output: str, threshold: float = DEFAULT_THRESHOLD
) -> SchoolQualityResult:
    """Apply the quality gate per school, so that one failing school does not block the others.

    The per-school results are written first. The published and quarantine tables are both derived from
    those stored results, so every row appears in exactly one of them.
    """
    checked = check_rows(gold)
    school_passes = F.col("status") == PASS
    published_rows = F.when(
        school_passes, F.col("total_rows") - F.col("failed_rows")
    ).otherwise(0)
    school_results = checked.verdict(["school"], threshold).withColumn(
        "published_rows", published_rows
    )
    school_results = write_parquet(school_results, join(output, "verdicts"))

    with_status = join_lookup(
        checked.frame, school_results.select("school", "status"), ["school"]
    )
    publishable = school_passes & checked.passed
    reasons = alias_columns(
        {"school_status": "status", "failed_rules": checked.failed_rules}
    )
    published = write_parquet(
        with_status.filter(publishable).select(*gold.columns), join(output, "published")
    )
    quarantine = write_parquet(
        with_status.filter(~publishable).select(*gold.columns, *reasons),
        join(output, "quarantine"),
    )
    return SchoolQualityResult(school_results, published, quarantine)


def _failure_detail_path(output: str, run_ts: str) -> str:
    return snapshot_path(join(output, "failures"), run_ts)
