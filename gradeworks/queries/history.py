"""Queries over report snapshots (``report_history``) and the data quality run log (``dq_runs``)."""

from pyspark.sql import DataFrame, SparkSession

from gradeworks.operators.stacking import select_section
from gradeworks.plans import history, report, validation
from gradeworks.queries import sql_parts as sql
from gradeworks.sources.parquet import load_table
from gradeworks.sources.snapshots import RUN_TS, SnapshotStore, get_latest_snapshot
from gradeworks.storage import new_work_folder


def validate_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all validation checks on every saved report."""
    return validation.check_reports(_load_report_history(spark, data_dir)).drop(
        "report_rows"
    )


_PERCENTILES = tuple(report.REPORT_PERCENTILES)
VALIDATE_REPORT_HISTORY_SQL = f"""
SELECT *, {sql.for_each("@_ok", validation.CHECKS, " AND ")} AS all_ok
FROM (
    SELECT run_ts,
        list_has_all(list(section), {list(report.SECTIONS)}) AS sections_ok,
        bool_and((n > 0 AND NOT isnan(avg_g3)) IS TRUE) FILTER (is_average) IS TRUE AS averages_ok,
        list_has_all(list(subject) FILTER (is_average), ['Math', 'Portuguese']) IS TRUE AS subjects_ok,
        count(*) FILTER (section = 'corr_overall') = 1
            AND count(*) FILTER (section = 'corr_overall' AND abs(corr_g1_g3_overall) <= 1) = 1
            AND count(*) FILTER (is_correlation) >= 2
            AND bool_and(abs(corr_g1_g3) <= 1) FILTER (is_correlation) AS correlations_ok,
        count(*) FILTER (is_percentiles) >= 2
            AND bool_and(p10 <= p25 AND p25 <= p50 AND p50 <= p75 AND p75 <= p90) FILTER (is_percentiles)
            AS percentiles_ok,
        bool_and((rk BETWEEN 1 AND 10) IS TRUE) FILTER (section = 'top10_g3_by_subject') IS TRUE AS ranking_ok
    FROM (
        SELECT *, section = 'avg_g3_by_school_subject' AS is_average,
            section = 'corr_by_subject' AND subject IS NOT NULL AND NOT isnan(corr_g1_g3) AS is_correlation,
            section = 'percentiles_g3' AND subject IS NOT NULL AND {sql.for_each("NOT isnan(@)", _PERCENTILES, " AND ")}
                AS is_percentiles
        FROM report_history
    )
    GROUP BY run_ts
)
"""


def validate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six check results and the overall result for the latest report."""
    return validation.validate_latest_report(_load_report_history(spark, data_dir))


_LATEST_RUN_TS = "(SELECT max(run_ts) FROM report_history)"
VALIDATE_REPORT_SQL = f"""
SELECT unnest({[*validation.CHECKS, "overall"]}) AS check_name,
    unnest([{sql.for_each("max(@_ok) IS TRUE", [*validation.CHECKS, "all"])}]) AS passed,
    max(run_ts) AS run_ts,
    (SELECT count(*) FROM report_history h WHERE h.run_ts = {_LATEST_RUN_TS}) AS report_rows
FROM ({VALIDATE_REPORT_HISTORY_SQL}) WHERE run_ts = {_LATEST_RUN_TS}
"""


def validate_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report has all five sections."""
    return validate_report_history(spark, data_dir).select(RUN_TS, "sections_ok")


VALIDATE_SECTIONS_SQL = (
    f"SELECT run_ts, sections_ok FROM ({VALIDATE_REPORT_HISTORY_SQL})"
)


def validate_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report has averages, all with a value and a positive count."""
    return validate_report_history(spark, data_dir).select(RUN_TS, "averages_ok")


VALIDATE_AVERAGES_SQL = (
    f"SELECT run_ts, averages_ok FROM ({VALIDATE_REPORT_HISTORY_SQL})"
)


def validate_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report's averages cover both subjects."""
    return validate_report_history(spark, data_dir).select(RUN_TS, "subjects_ok")


VALIDATE_SUBJECTS_SQL = (
    f"SELECT run_ts, subjects_ok FROM ({VALIDATE_REPORT_HISTORY_SQL})"
)


def validate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report has one overall and at least two subject-level correlations, all in [-1, 1]."""
    return validate_report_history(spark, data_dir).select(RUN_TS, "correlations_ok")


VALIDATE_CORRELATIONS_SQL = (
    f"SELECT run_ts, correlations_ok FROM ({VALIDATE_REPORT_HISTORY_SQL})"
)


def validate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report has percentiles for at least two subjects, all in non-decreasing order."""
    return validate_report_history(spark, data_dir).select(RUN_TS, "percentiles_ok")


VALIDATE_PERCENTILES_SQL = (
    f"SELECT run_ts, percentiles_ok FROM ({VALIDATE_REPORT_HISTORY_SQL})"
)


def validate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report has a ranking in which every rank is between 1 and 10."""
    return validate_report_history(spark, data_dir).select(RUN_TS, "ranking_ok")


VALIDATE_RANKING_SQL = f"SELECT run_ts, ranking_ok FROM ({VALIDATE_REPORT_HISTORY_SQL})"


def section_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the percentile section of every report, dropping rows with missing values."""
    reports = _load_report_history(spark, data_dir)
    return select_section(
        reports,
        report.PERCENTILES,
        ["subject", *_PERCENTILES],
        keep=[RUN_TS],
        drop_incomplete=True,
    )


SECTION_SLICE_SQL = f"""
SELECT run_ts, subject, p10, p25, p50, p75, p90 FROM report_history
WHERE section = 'percentiles_g3' AND subject IS NOT NULL AND {sql.for_each("NOT isnan(@)", _PERCENTILES, " AND ")}
"""


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports as snapshots keyed by run timestamp and read them back."""
    return _write_snapshots(_load_report_history(spark, data_dir)).read()


SNAPSHOT_SINK_SQL = "SELECT * FROM report_history"


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the latest report."""
    return get_latest_snapshot(_load_report_history(spark, data_dir)).rows


LATEST_SNAPSHOT_SQL = f"SELECT * FROM report_history WHERE run_ts = {_LATEST_RUN_TS}"


def report_snapshot_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every report, republish the latest one and return the snapshot index."""
    reports = _load_report_history(spark, data_dir)
    store = _write_snapshots(reports)
    store.publish(get_latest_snapshot(reports).rows)
    return history.build_snapshot_index(store.read())


REPORT_SNAPSHOT_STORE_SQL = f"""
SELECT run_ts, count(*) AS n_rows, count(DISTINCT section) AS n_sections,
    lag(run_ts) OVER (ORDER BY run_ts) AS previous_run_ts, run_ts = {_LATEST_RUN_TS} AS is_latest
FROM report_history GROUP BY run_ts
"""


def report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in average final grade between consecutive reports, per school and subject."""
    return history.average_drift(_load_report_history(spark, data_dir))


REPORT_DRIFT_SQL = """
SELECT *, lag(run_ts) OVER series AS previous_run_ts, avg_g3 - lag(avg_g3) OVER series AS avg_change,
    n - lag(n) OVER series AS n_change
FROM (
    SELECT run_ts, school, subject, avg_g3, n FROM report_history
    WHERE section = 'avg_g3_by_school_subject' AND isfinite(avg_g3)
    QUALIFY row_number() OVER (PARTITION BY run_ts, school, subject ORDER BY avg_g3 DESC, n DESC NULLS LAST) = 1
)
WINDOW series AS (PARTITION BY school, subject ORDER BY run_ts)
"""


def report_dq_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of the quality run following each report, as reports are published before the gate runs."""
    return history.match_reports_to_quality_runs(
        _load_report_history(spark, data_dir), load_table(spark, data_dir, "dq_runs")
    )


_DQ_STATUS_BY_RUN_TS = """(
    SELECT run_ts, bool_or(status = 'FAIL') AS failed, max(failed_ratio) AS ratio,
        max(failed_ratio) FILTER (status = 'FAIL') AS failing_ratio
    FROM dq_runs GROUP BY run_ts
)"""
REPORT_DQ_STATUS_SQL = f"""
SELECT r.run_ts AS report_ts, q.run_ts AS dq_run_ts,
    CASE WHEN failed THEN 'FAIL' WHEN NOT failed THEN 'PASS' ELSE 'UNCHECKED' END AS dq_status, ratio AS failed_ratio
FROM (SELECT run_ts, lead(run_ts) OVER (ORDER BY run_ts) AS next_ts FROM report_history GROUP BY run_ts) r
LEFT JOIN {_DQ_STATUS_BY_RUN_TS} q ON q.run_ts >= r.run_ts AND (r.next_ts IS NULL OR q.run_ts < r.next_ts)
QUALIFY row_number() OVER (PARTITION BY r.run_ts ORDER BY q.run_ts) = 1
"""


def dq_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed quality runs and when each streak ended."""
    return history.find_failure_streaks(load_table(spark, data_dir, "dq_runs"))


DQ_FAILURE_STREAKS_SQL = f"""
SELECT min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(*) AS n_runs,
    max(failing_ratio) AS worst_ratio, recovered_run_ts
FROM (SELECT *, min(if(failed, NULL, run_ts)) OVER (ORDER BY run_ts DESC) AS recovered_run_ts FROM {_DQ_STATUS_BY_RUN_TS})
WHERE failed GROUP BY recovered_run_ts
"""


def _load_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "report_history")


def _write_snapshots(reports: DataFrame) -> SnapshotStore:
    store = SnapshotStore(
        reports.sparkSession,
        new_work_folder(reports.sparkSession, "report-store"),
        reports.schema,
    )
    store.publish(reports)
    return store
