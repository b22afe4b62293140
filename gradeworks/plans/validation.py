"""Completeness and sanity checks for saved reports."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.errors import InvalidReportError
from gradeworks.functions.columns import (
    get_missing_columns,
    all_of,
    holds,
    alias_columns,
    record,
    require_columns,
    explode_structs,
)
from gradeworks.plans import report
from gradeworks.sources.csv_tables import read_csv
from gradeworks.sources.snapshots import (
    RUN_TS,
    latest_run_ts,
    get_latest_snapshot,
    snapshot_path,
)
from gradeworks.storage import create_small_table

# Checks in output order, mapped to their required columns. A check fails if any of them is missing.
CHECKS = {
    "sections": (),
    "averages": ("school", "subject", "avg_g3", "n"),
    "subjects": ("subject",),
    "correlations": ("subject", "corr_g1_g3_overall", "corr_g1_g3"),
    "percentiles": ("subject", *report.REPORT_PERCENTILES),
    "ranking": ("rk",),
}
OVERALL = "overall"


def check_reports(reports_df: DataFrame, keys: Sequence[str] = (RUN_TS,)) -> DataFrame:
    """Return the ``<check>_ok`` flags, ``all_ok`` and ``report_rows`` for each report identified by ``keys``.

    All checks are counts in a single aggregation, so reports of any size are validated without being collected.
    """
    require_columns(reports_df, ["section"])
    check_exprs = {
        f"{name}_ok": (
            F.lit(False) if get_missing_columns(reports_df, CHECKS[name]) else passed
        )
        for name, passed in _check_aggregates().items()
    }
    results_df = reports_df.groupBy(*keys).agg(
        F.count("*").alias("report_rows"), *alias_columns(check_exprs)
    )
    return results_df.withColumn("all_ok", all_of(map(F.col, check_exprs)))


def validate_report(report_df: DataFrame, run_ts: str | None) -> DataFrame:
    """Validate a single report, returning one row per ``check_name`` followed by the ``overall`` result."""
    result_columns = {**{name: f"{name}_ok" for name in CHECKS}, OVERALL: "all_ok"}
    check_results = explode_structs(
        record(check_name=F.lit(name), passed=column)
        for name, column in result_columns.items()
    )
    return check_reports(report_df, keys=()).select(
        check_results, F.lit(run_ts).cast("string").alias(RUN_TS), "report_rows"
    )


def validate_latest_report(history_df: DataFrame) -> DataFrame:
    """Validate the report with the latest ``run_ts`` in a history table. All checks fail if there is none."""
    latest_snapshot = get_latest_snapshot(history_df)
    return validate_report(latest_snapshot.rows, latest_snapshot.run_ts)


def validate_latest_saved_report(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Validate the latest report saved under ``reports_dir`` by :func:`report.publish_report`."""
    run_ts = latest_run_ts(spark, reports_dir)
    if run_ts is None:
        return validate_report(create_small_table(spark, [], report.SCHEMA), None)
    return validate_report(
        read_csv(spark, snapshot_path(reports_dir, run_ts), report.SCHEMA), run_ts
    )


def require_valid(results_df: DataFrame) -> dict[str, bool]:
    """Return :func:`validate_report` results by check name, raising ``InvalidReportError`` if any check failed."""
    passed_by_check = dict(results_df.select("check_name", "passed").collect())
    if not passed_by_check[OVERALL]:
        failed_checks = ", ".join(name for name in CHECKS if not passed_by_check[name])
        raise InvalidReportError(
            f"The newest report is missing or fails these checks: {failed_checks}"
        )
    return passed_by_check


def _check_aggregates() -> dict[str, Column]:
    section_filters = {name: F.col("section") == name for name in report.SECTIONS}
    is_average, is_overall_corr, is_subject_corr, is_percentile, is_ranking = (
        section_filters.values()
    )
    has_subject = F.isnotnull("subject")
    percentile_columns = [F.col(name) for name in report.REPORT_PERCENTILES]
    n_subjects = len(pupils.SUBJECTS)
    overall_corr_ok = (F.count_if(is_overall_corr) == 1) & _all_rows_satisfy(
        is_overall_corr, F.col("corr_g1_g3_overall").between(-1, 1)
    )
    subject_corr_ok = _all_rows_satisfy(
        is_subject_corr & has_subject & _has_value("corr_g1_g3"),
        F.col("corr_g1_g3").between(-1, 1),
        n_subjects,
    )
    return {
        "sections": all_of(
            F.count_if(row_filter) > 0 for row_filter in section_filters.values()
        ),
        "averages": _all_rows_satisfy(
            is_average, (F.col("n") > 0) & _has_value("n") & _has_value("avg_g3")
        ),
        "subjects": all_of(
            F.count_if(is_average & (F.col("subject") == name)) > 0
            for name in pupils.SUBJECTS
        ),
        "correlations": overall_corr_ok & subject_corr_ok,
        "percentiles": _all_rows_satisfy(
            is_percentile
            & has_subject
            & all_of(map(_has_value, report.REPORT_PERCENTILES)),
            all_of(lower <= upper for lower, upper in pairwise(percentile_columns)),
            n_subjects,
        ),
        "ranking": _all_rows_satisfy(is_ranking, F.col("rk").between(1, report.TOP_K)),
    }


def _has_value(column: str) -> Column:
    return F.isnotnull(column) & ~F.isnan(column)


def _all_rows_satisfy(
    row_filter: Column, condition: Column, min_rows: int = 1
) -> Column:
    """Check that at least ``min_rows`` rows match ``row_filter`` and all of them satisfy ``condition``; null fails."""
    return (F.count_if(row_filter) >= min_rows) & (
        F.count_if(row_filter & ~holds(condition)) == 0
    )
