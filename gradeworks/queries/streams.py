"""Streaming queries that process all available data in a table and return the persisted result."""

from pyspark.sql import DataFrame, SparkSession

from gradeworks import pupils
from gradeworks.plans.corrections import UPDATABLE_COLUMNS, UPDATES_SCHEMA
from gradeworks.queries import sql_parts as sql
from gradeworks.queries.kpis import KPI_GROUP_STATS_SQL
from gradeworks.sources.landing import FILES_SCHEMA
from gradeworks.sources.parquet import load_gradebook, table_path
from gradeworks.storage import new_work_folder
from gradeworks.streaming.corrections import GoldUpsert, TopPupils
from gradeworks.streaming.ingest import FileIngest
from gradeworks.streaming.job import read_stream
from gradeworks.streaming.monitors import (
    CorrectionRouter,
    DailyVerdicts,
    RepeatedKeys,
    RunningKpis,
)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest subject files into the gold table as they arrive; a re-upload replaces the previous version."""
    files_df = read_stream(spark, table_path(data_dir, "landing_files"), FILES_SCHEMA)
    return FileIngest(files_df, new_work_folder(spark, "file-ingest")).catch_up()


def stream_dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming correction to the accepted or quarantine table and return its route and failed rules."""
    routed_df = CorrectionRouter(
        _read_updates_stream(spark, data_dir), new_work_folder(spark, "routing")
    ).catch_up()
    return routed_df.select(
        "update_id", "row_id", "changed_at", "route", "failed_rules"
    )


_FAILED_RULES = ", ".join(
    f"if({condition}, NULL, '{name}')" for name, condition in sql.RULES.items()
)
STREAM_DQ_QUARANTINE_SQL = f"""
SELECT DISTINCT update_id, row_id, changed_at, if({sql.ROW_FAILS}, 'quarantine', 'accepted') AS route,
    concat_ws(',', {_FAILED_RULES}) AS failed_rules
FROM grade_updates
"""


def stream_daily_dq_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data quality status of each day's corrections, including late-arriving data."""
    return DailyVerdicts(
        _read_updates_stream(spark, data_dir), new_work_folder(spark, "daily-verdicts")
    ).catch_up()


STREAM_DAILY_DQ_VERDICT_SQL = f"""
SELECT CAST(changed_at AS DATE) AS change_date, {sql.verdict()}
FROM (SELECT DISTINCT * FROM grade_updates WHERE changed_at IS NOT NULL) GROUP BY change_date
"""


def stream_running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running mean, standard deviation and count of gold final grades per school and subject."""
    return RunningKpis(
        _read_gold_stream(spark, data_dir), new_work_folder(spark, "running-kpis")
    ).catch_up()


STREAM_RUNNING_KPIS_SQL = KPI_GROUP_STATS_SQL


def stream_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate student keys across all micro-batches."""
    return RepeatedKeys(
        _read_gold_stream(spark, data_dir), new_work_folder(spark, "repeated-keys")
    ).catch_up()


STREAM_UNIQUE_KEY_SQL = f"""
SELECT {sql.STUDENT_KEY} AS student_key, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(*) - 1 AS n_repeats
FROM gradebook GROUP BY student_key HAVING count(*) > 1
"""


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed corrections into the gold table, delete withdrawn rows and return the updatable columns."""
    gold = load_gradebook(spark, data_dir).select("row_id", *UPDATABLE_COLUMNS)
    current = GoldUpsert(
        gold, _read_updates_stream(spark, data_dir), new_work_folder(spark, "live-gold")
    ).catch_up()
    return current.select(*gold.columns, "last_update_id", "last_changed_at")


STREAM_GOLD_UPSERT_SQL = f"""
SELECT row_id, school, sex, age, subject, g1, g2, g3, absences, last_update_id, last_changed_at
FROM {sql.CORRECTED_GOLD}
"""


def stream_top_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten rows per subject as grades are corrected or withdrawn."""
    gold = load_gradebook(spark, data_dir)
    return TopPupils(
        gold,
        _read_updates_stream(spark, data_dir),
        new_work_folder(spark, "top-pupils"),
    ).catch_up()


STREAM_TOP_PUPILS_SQL = f"""
SELECT subject, row_number() OVER (PARTITION BY subject ORDER BY {sql.RANK_ORDER}, row_id) AS rk, row_id, school, g1, g2, g3
FROM (SELECT subject, row_id, school, {sql.for_each(sql.finite_or_null("@") + " AS @", pupils.GRADES)} FROM {sql.CORRECTED_GOLD})
QUALIFY rk <= 10
"""


def _read_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, "gradebook"), pupils.GRADEBOOK_SCHEMA
    )


def _read_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "grade_updates"), UPDATES_SCHEMA)
