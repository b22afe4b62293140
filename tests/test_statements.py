"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

import inspect

import pytest

from gradeworks.cli import get_builtin_queries
from gradeworks.errors import EmptyTableError
from gradeworks.queries import quality
from tests.support.frames import assert_matches_sql, settings

QUERIES_WITH_STATEMENTS = {
    name: (query, statement)
    for name, query in get_builtin_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
MAIN_JOBS = (
    "clean_table",
    "kpi_export",
    "daily_report",
    "dq_run_with_uniqueness",
    "validate_report",
    "match_students",
    "gold_upsert",
    "subject_summary",
    "dataset_profile",
)
QUERIES_WITH_LARGE_DATA_PATHS = (
    "box_stats",
    "cleaning_rejects",
    "daily_kpi_backfill",
    "daily_report",
    "dq_failure_streaks",
    "dq_run_with_uniqueness",
    "dq_school_gate",
    "dq_unique_key",
    "exact_percentiles_continuous",
    "gold_upsert",
    "grade_change_history",
    "incremental_kpi_refresh",
    "iterative_outlier_trim",
    "kpi_cube",
    "match_students",
    "rank_in_group",
    "report_dq_status",
    "report_drift",
    "report_snapshot_store",
    "school_honour_roll",
    "school_report_cards",
    "stream_top_pupils",
    "correction_effects",
    "repeated_uploads",
)
QUERIES_SUPPORTING_EMPTY_INPUT = (
    "box_stats",
    "clean_table",
    "cleaning_audit",
    "correlation_matrix",
    "daily_kpi_backfill",
    "daily_report",
    "dataset_profile",
    "dq_domain_check",
    "dq_failure_detail",
    "dq_failure_streaks",
    "dq_rule_counts",
    "dq_school_gate",
    "exact_percentiles_continuous",
    "gold_upsert",
    "incremental_kpi_refresh",
    "iterative_outlier_trim",
    "kpi_cube",
    "kpi_export",
    "match_students",
    "report_snapshot_store",
    "stream_running_kpis",
    "stream_top_pupils",
    "validate_report",
)


def assert_query_matches_statement(name, spark, data_dir):
    query, statement = QUERIES_WITH_STATEMENTS[name]
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
def test_matches_sql_on_edge_case_rows(name, spark, odd_dir):
    assert_query_matches_statement(name, spark, odd_dir)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_sql_on_sample_tables(name, spark, small_dir):
    assert_query_matches_statement(name, spark, small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_DATA_PATHS)
def test_matches_sql_on_skew_and_large_data_code_paths(
    name, spark, odd_dir, tiny_limits
):
    assert_query_matches_statement(name, spark, odd_dir)


@pytest.mark.parametrize("name", ["correlation_matrix", "iterative_outlier_trim"])
def test_matches_sql_across_multiple_arrow_batches(name, spark, odd_dir):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_query_matches_statement(name, spark, odd_dir)


@pytest.mark.parametrize("name", QUERIES_SUPPORTING_EMPTY_INPUT)
def test_matches_sql_on_empty_tables(name, spark, empty_dir):
    assert_query_matches_statement(name, spark, empty_dir)


@pytest.mark.parametrize(
    "query", [quality.dq_run, quality.dq_run_with_uniqueness, quality.dq_custom_rules]
)
def test_quality_checks_raise_on_empty_table(query, spark, empty_dir):
    with pytest.raises(EmptyTableError):
        query(spark, empty_dir)
