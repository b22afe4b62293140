"""Queries that apply ``grade_updates`` to ``gradebook`` in batch."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from gradeworks import pupils
from gradeworks.plans import corrections, kpi_maintenance, periods
from gradeworks.plans.gold import gold_path
from gradeworks.plans.rules import check_rows
from gradeworks.queries import sql_parts as sql
from gradeworks.sources.gold import read_gold, write_by_subject
from gradeworks.sources.parquet import load_gradebook, load_table, write_parquet
from gradeworks.storage import create_small_table, new_work_folder

DEFAULT_AS_OF_TIMESTAMP = "2025-01-31 23:59:59"
PERIOD_ENDS = ("20250101_000000", "20250401_000000", "20250701_000000")


def gold_upsert(
    spark: SparkSession, data_dir: str, run_ts: str = "20250701_040000"
) -> DataFrame:
    """Merge corrections, inserts and withdrawals into gold and write the result as a new table."""
    result = corrections.upsert_gold(
        *_load_gold_and_updates(spark, data_dir),
        new_work_folder(spark, "upsert"),
        run_ts,
    )
    return result.gold.drop("last_changed_at")


GOLD_UPSERT_SQL = f"SELECT * EXCLUDE (last_changed_at) FROM {sql.CORRECTED_GOLD}"


def gold_as_of(
    spark: SparkSession, data_dir: str, as_of_ts: str = DEFAULT_AS_OF_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time view of gold, to reproduce the input of a past report."""
    return corrections.gold_as_of(*_load_gold_and_updates(spark, data_dir), as_of_ts)


GOLD_AS_OF_SQL = f"SELECT * EXCLUDE (last_update_id), last_update_id FROM {sql.corrected_gold(DEFAULT_AS_OF_TIMESTAMP)}"


def correction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final grades that were raised, lowered or moved across the pass mark, per school and subject."""
    return corrections.correction_effects(*_load_gold_and_updates(spark, data_dir))


CORRECTION_EFFECTS_SQL = f"""
SELECT a.school, a.subject, count(*) AS n_corrected, count(*) FILTER (b.row_id IS NULL) AS n_withdrawn,
    count(*) FILTER (b.g3 > a.g3) AS n_raised, count(*) FILTER (b.g3 < a.g3) AS n_lowered,
    count(*) FILTER (a.g3 < 10 AND b.g3 >= 10) AS n_now_passing,
    count(*) FILTER (a.g3 >= 10 AND b.g3 < 10) AS n_now_failing, avg(b.g3 - a.g3) AS avg_change
FROM {sql.FINITE_GOLD} a
LEFT JOIN (SELECT row_id, {sql.finite_or_null("g3")} AS g3 FROM {sql.CORRECTED_GOLD}) b ON a.row_id = b.row_id
WHERE a.row_id IN (SELECT row_id FROM {sql.ACCEPTED_UPDATES}) GROUP BY a.school, a.subject
"""


def grade_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each gold row with its validity interval (SCD Type 2), for audits and appeals."""
    versions = corrections.change_history(*_load_gold_and_updates(spark, data_dir))
    return write_parquet(versions, new_work_folder(spark, "change-history"))


GRADE_CHANGE_HISTORY_SQL = f"""
SELECT row_id, row_number() OVER life AS version_no, update_id, changed_at AS valid_from,
    lead(changed_at) OVER life AS valid_to, withdrawn IS TRUE AS withdrawn,
    lead(changed_at) OVER life IS NULL AND withdrawn IS NOT TRUE AS is_current, school, subject, g1, g2, g3
FROM (SELECT * FROM gradebook UNION ALL BY NAME SELECT * FROM {sql.ACCEPTED_UPDATES})
WINDOW life AS (PARTITION BY row_id ORDER BY changed_at NULLS FIRST, update_id)
"""


def incremental_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored school averages before and after incrementally merging the corrections."""
    gold, updates = _load_gold_and_updates(spark, data_dir)
    averages = kpi_maintenance.SchoolAverages(
        spark, new_work_folder(spark, "school-averages")
    )
    averages.initialise(gold)
    averages.apply(gold, updates)
    return averages.read()


INCREMENTAL_KPI_REFRESH_SQL = f"""
SELECT school, subject, count(*) FILTER (NOT corrected) AS n_before,
    avg({sql.finite_or_null("g3")}) FILTER (NOT corrected) AS avg_before,
    count(*) FILTER (corrected) AS n_after, avg({sql.finite_or_null("g3")}) FILTER (corrected) AS avg_after
FROM (
    SELECT school, subject, g3, false AS corrected FROM gradebook
    UNION ALL SELECT school, subject, g3, true FROM {sql.CORRECTED_GOLD}
)
GROUP BY school, subject
"""


def daily_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily subject KPIs from the end-of-day state of gold, partitioned by date."""
    return kpi_maintenance.backfill_daily_kpis(
        *_load_gold_and_updates(spark, data_dir), new_work_folder(spark, "daily-kpis")
    )


DAILY_KPI_BACKFILL_SQL = f"""
SELECT report_date, days.subject, count(row_id) AS n, count(*) FILTER ({sql.finite_or_null("g3")} >= 10) AS n_passed,
    avg({sql.finite_or_null("g3")}) AS avg_g3
FROM (
    SELECT DISTINCT CAST(changed_at AS DATE) AS report_date, unnest(['Math', 'Portuguese']) AS subject
    FROM {sql.ACCEPTED_UPDATES}
) days
LEFT JOIN (SELECT * FROM ({GRADE_CHANGE_HISTORY_SQL}) WHERE NOT withdrawn) versions
    ON versions.subject = days.subject
    AND coalesce(CAST(valid_from AS DATE), DATE '-infinity') <= report_date
    AND coalesce(CAST(valid_to AS DATE), DATE 'infinity') > report_date
GROUP BY report_date, days.subject
"""


def period_close(
    spark: SparkSession, data_dir: str, period_ends: Sequence[str] = PERIOD_ENDS
) -> DataFrame:
    """Close school periods in order, returning one row each with correction effects and report and gold checks."""
    (gold, updates), output_dir = _load_gold_and_updates(
        spark, data_dir
    ), new_work_folder(spark, "periods")
    results = [
        asdict(periods.close_period(gold, updates, output_dir, run_ts))
        for run_ts in period_ends
    ]
    return create_small_table(spark, results, periods.CLOSE_SCHEMA)


def gold_partition_reload(
    spark: SparkSession, data_dir: str, run_ts: str = "20250701_090000"
) -> DataFrame:
    """Partition gold by subject, reload the Math partition from ``math_rows`` and flag rows that fail a rule."""
    output_dir = new_work_folder(spark, "by-subject")
    write_by_subject(load_gradebook(spark, data_dir), gold_path(output_dir))
    periods.reload_subject(
        gold_path(output_dir),
        pupils.MATH,
        load_table(spark, data_dir, "math_rows"),
        output_dir,
        run_ts,
    )
    gold = read_gold(spark, gold_path(output_dir))
    checked = check_rows(gold)
    return checked.frame.select(*gold.columns, (~checked.passed).alias("any_fail"))


GOLD_PARTITION_RELOAD_SQL = f"""
SELECT *, {sql.ROW_FAILS} AS any_fail
FROM (SELECT * FROM gradebook WHERE subject IS DISTINCT FROM 'Math' UNION ALL SELECT *, 'Math' FROM math_rows)
"""


def _load_gold_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_gradebook(spark, data_dir), load_table(spark, data_dir, "grade_updates")
