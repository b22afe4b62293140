"""Jobs that update the stored gold table, then run reporting and quality checks on the full table."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.errors import GradeworksError
from gradeworks.functions.columns import holds
from gradeworks.operators.key_filter import MAY_MATCH_COLUMN, KeyFilter
from gradeworks.operators.quality import check_column, require_non_empty
from gradeworks.operators.quantiles import (
    FREQUENCY_COLUMN,
    VALUE_COLUMN,
    build_histogram,
    row_count,
)
from gradeworks.plans import validation
from gradeworks.plans.corrections import UPDATABLE_COLUMNS, UpsertResult, upsert_gold
from gradeworks.plans.gold import gold_path
from gradeworks.plans.quality import QualityRun, run_quality_checks
from gradeworks.plans.report import publish_report
from gradeworks.plans.rules import check_rows
from gradeworks.sources.gold import read_gold, replace_subject
from gradeworks.sources.snapshots import TO_THE_SECOND, latest_run_ts, snapshot_path
from gradeworks.storage import join, materialize

CLOSE_SCHEMA = (
    "run_ts string, gold_rows bigint, rows_added bigint, rows_removed bigint, rows_changed bigint, "
    "report_rows bigint, checks_passed int, failed_rows bigint, dq_status string"
)


@dataclass(frozen=True)
class PeriodCloseResult:
    """Gold change counts, report validation results and data quality status for one period close."""

    run_ts: str
    gold_rows: int
    rows_added: int
    rows_removed: int
    rows_changed: int
    report_rows: int
    checks_passed: int
    failed_rows: int
    dq_status: str


def close_period(
    initial_gold: DataFrame, updates: DataFrame, output: str, run_ts: str
) -> PeriodCloseResult:
    """Upsert corrections since the last close up to ``run_ts``, then publish the report and run quality checks.

    The first close starts from ``initial_gold``; later closes start from the previous gold snapshot.
    The report, failing rows and run log are written as CSV. Failed checks are reported in the result,
    but an empty gold table raises. Rerunning the latest close is idempotent.
    """
    spark = updates.sparkSession
    snapshots_dir = gold_path(output)
    reports_dir = join(output, "reports")
    if (latest_ts := latest_run_ts(spark, snapshots_dir)) and latest_ts > run_ts:
        raise GradeworksError(
            f"The period up to {latest_ts} is closed already, so {run_ts} comes too late."
        )
    base_gold = initial_gold
    period_updates = updates.filter(F.col("changed_at") <= _parse_run_timestamp(run_ts))
    if previous_ts := latest_run_ts(spark, snapshots_dir, before=run_ts):
        base_gold = read_gold(spark, snapshot_path(snapshots_dir, previous_ts))
        period_updates = period_updates.filter(
            F.col("changed_at") > _parse_run_timestamp(previous_ts)
        )
    upsert = upsert_gold(base_gold, period_updates, output, run_ts, with_revisions=True)
    grade_counts, quality_counts = _aggregate_grade_and_quality_counts(upsert.gold)

    publish_report(upsert.gold, reports_dir, run_ts, grade_counts)
    validation_results = validation.validate_latest_saved_report(spark, reports_dir)
    checks = validation_results.filter(
        F.col("check_name") != validation.OVERALL
    ).collect()
    quality_run = run_quality_checks(
        upsert.gold, output, run_ts, run_id=run_ts, as_csv=True, tally=quality_counts
    )
    return PeriodCloseResult(
        run_ts=run_ts,
        gold_rows=quality_run.total_rows,
        **_changes(base_gold, upsert, period_updates),
        report_rows=checks[0].report_rows,
        checks_passed=sum(check.passed for check in checks),
        failed_rows=quality_run.failed_rows,
        dq_status=quality_run.status,
    )


def reload_subject(
    root: str, subject: str, df: DataFrame, output: str, run_ts: str
) -> QualityRun | None:
    """Overwrite one subject partition of the gold table, then run reporting and quality checks on the full table.

    If the resulting table is empty, skip the quality checks and return None.
    """
    replace_subject(root, subject, df)
    gold = read_gold(df.sparkSession, root)
    publish_report(gold, join(output, "reports"), run_ts)
    return (
        None
        if gold.isEmpty()
        else run_quality_checks(gold, output, run_ts, run_id=run_ts)
    )


def _parse_run_timestamp(run_ts: str) -> Column:
    return F.lit(datetime.strptime(run_ts, TO_THE_SECOND).isoformat()).cast(
        "timestamp_ntz"
    )


def _aggregate_grade_and_quality_counts(gold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the report's grade histogram and the quality check counts in one scan. Raise if gold is empty."""
    checked = check_rows(gold)
    histogram = materialize(
        build_histogram(
            checked.frame, ["subject", *map(check_column, checked.rule_names)], "g3"
        )
    )
    require_non_empty(histogram)
    return histogram.groupBy("subject", VALUE_COLUMN).agg(
        row_count().alias(FREQUENCY_COLUMN)
    ), replace(checked, frame=histogram).tally(FREQUENCY_COLUMN)


def _get_before_and_after_rows(
    base_gold: DataFrame, upsert: UpsertResult, updates: DataFrame
) -> list[DataFrame]:
    """Return before and after images of the rows targeted by ``updates``. Only a rerun needs to scan gold."""
    if upsert.revisions is not None:
        return [
            upsert.revisions.select("row_id", name).filter(F.isnotnull(name))
            for name in ("old", "new")
        ]
    updated_ids = materialize(updates.select("row_id").distinct())
    key_filter = KeyFilter.of(updated_ids, "row_id")

    def select_updated_rows(gold: DataFrame, alias: str) -> DataFrame:
        matched = (
            key_filter.mark(gold, "row_id")
            .filter(MAY_MATCH_COLUMN)
            .join(updated_ids.hint("merge"), "row_id", "left_semi")
        )
        return matched.select("row_id", F.struct(*UPDATABLE_COLUMNS).alias(alias))

    return [
        select_updated_rows(base_gold, "old"),
        select_updated_rows(upsert.gold, "new"),
    ]


def _changes(
    base_gold: DataFrame, upsert: UpsertResult, updates: DataFrame
) -> dict[str, int]:
    """Count added, removed and changed rows. Only rows targeted by ``updates`` can differ."""
    old, new = _get_before_and_after_rows(base_gold, upsert, updates)
    counts = old.join(new, "row_id", "full").agg(
        F.count_if(F.isnull("old")).alias("rows_added"),
        F.count_if(F.isnull("new")).alias("rows_removed"),
        F.count_if(holds(F.col("old") != F.col("new"))).alias("rows_changed"),
    )
    return counts.first().asDict()
