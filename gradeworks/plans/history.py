"""Historical analysis of report snapshots and the run log. Run timestamps sort lexicographically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.numbers import finite
from gradeworks.operators.quality import FAIL, PASS
from gradeworks.operators.ranking import get_latest_per_key
from gradeworks.operators.stacking import select_section, union_by_name
from gradeworks.operators.windows import (
    lead_value,
    lag_value,
    running_total,
    with_window_columns,
)
from gradeworks.plans.kpis import SCHOOL_AND_SUBJECT
from gradeworks.plans.report import AVERAGES
from gradeworks.sources.snapshots import RUN_TS
from gradeworks.storage import materialize

UNCHECKED = "UNCHECKED"


def build_snapshot_index(reports: DataFrame) -> DataFrame:
    """Return one row per report with its row count, section count, previous run timestamp and ``is_latest`` flag."""
    report_counts = reports.groupBy(RUN_TS).agg(
        F.count("*").alias("n_rows"), F.count_distinct("section").alias("n_sections")
    )
    index_df = with_window_columns(
        report_counts,
        [],
        [RUN_TS],
        previous_run_ts=lag_value(RUN_TS),
        next=lead_value(RUN_TS),
    )
    return index_df.withColumn("is_latest", F.isnull("next")).drop("next")


def average_drift(reports: DataFrame) -> DataFrame:
    """Return the reported average and count per school and subject, and their change since the last reported values.

    Duplicates of a school and subject within a report are resolved by highest average, then highest count.
    """
    averages = select_section(
        reports, AVERAGES, [*SCHOOL_AND_SUBJECT, "avg_g3", "n"], keep=[RUN_TS]
    )
    valid_df = averages.filter(finite("avg_g3").isNotNull())
    time_series = materialize(
        get_latest_per_key(valid_df, [RUN_TS, *SCHOOL_AND_SUBJECT], ["avg_g3", "n"])
    )
    lagged_df = with_window_columns(
        time_series,
        SCHOOL_AND_SUBJECT,
        [RUN_TS],
        before=lag_value(F.struct(RUN_TS, "avg_g3", "n")),
    )
    return lagged_df.select(
        *time_series.columns,
        F.col("before.run_ts").alias("previous_run_ts"),
        (F.col("avg_g3") - F.col("before.avg_g3")).alias("avg_change"),
        F.try_subtract("n", "before.n").alias("n_change"),
    )


def match_reports_to_quality_runs(reports: DataFrame, run_log: DataFrame) -> DataFrame:
    """For each report, return the status of the first quality run at or after it and before the next report.

    On a combined timeline of reports and runs, that run has either the report's timestamp or the next one,
    which avoids a range join.
    """
    runs = run_log.select(
        RUN_TS, (F.col("status") == FAIL).alias("failed"), "failed_ratio"
    )
    by_timestamp = union_by_name([reports.select(RUN_TS), runs]).groupBy(RUN_TS)
    events = by_timestamp.agg(
        F.max(F.isnull("failed")).alias("has_report"),
        F.max("failed").alias("failed"),
        F.max("failed_ratio").alias("failed_ratio"),
    )
    event = F.struct(*events.columns)
    timeline = with_window_columns(events, [], [RUN_TS], next=lead_value(event))
    matched_run = F.when(F.isnotnull("failed"), event).when(
        ~F.col("next.has_report"), F.col("next")
    )
    return timeline.filter("has_report").select(
        F.col(RUN_TS).alias("report_ts"),
        matched_run[RUN_TS].alias("dq_run_ts"),
        F.when(matched_run["failed"], FAIL)
        .when(~matched_run["failed"], PASS)
        .otherwise(UNCHECKED)
        .alias("dq_status"),
        matched_run["failed_ratio"].alias("failed_ratio"),
    )


def find_failure_streaks(run_log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed runs, with its highest failure ratio and recovery run.

    Uses gaps-and-islands grouping: a streak and its recovery run share the same number of preceding passing runs.
    """
    is_failed = F.col("status") == FAIL
    runs = run_log.groupBy(RUN_TS).agg(
        F.max(is_failed).alias("failed"),
        F.max(F.when(is_failed, F.col("failed_ratio"))).alias("ratio"),
    )
    pass_flag = (~F.col("failed")).cast("int")
    cumulative_df = with_window_columns(
        runs, [], [RUN_TS], passes=running_total(pass_flag)
    )
    failing_ts = F.when(F.col("failed"), F.col(RUN_TS))
    passing_ts = F.when(~F.col("failed"), F.col(RUN_TS))
    streaks = cumulative_df.groupBy((F.col("passes") - pass_flag).alias("spell")).agg(
        F.min(failing_ts).alias("first_run_ts"),
        F.max(failing_ts).alias("last_run_ts"),
        F.count(failing_ts).alias("n_runs"),
        F.max("ratio").alias("worst_ratio"),
        F.max(passing_ts).alias("recovered_run_ts"),
    )
    return streaks.filter("n_runs > 0").drop("spell")
