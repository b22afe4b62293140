"""Tests for batch job outputs, failure handling and recovery."""

import csv
import math
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from gradeworks import pupils
from gradeworks.errors import EmptyTableError, MissingColumnError, QualityGateError
from gradeworks.plans import (
    cleaning,
    corrections,
    kpi_maintenance,
    kpis,
    quality,
    refresh,
    report,
    validation,
)
from gradeworks.queries import ingestion
from gradeworks.queries import quality as quality_queries
from gradeworks.queries.corrections import GOLD_UPSERT_SQL, INCREMENTAL_KPI_REFRESH_SQL
from gradeworks.sources.batches import VersionedTable
from gradeworks.sources.landing import Landing
from gradeworks.sources.parquet import (
    load_gradebook,
    load_table,
    read_parquet,
    write_parquet,
)
from gradeworks.sources.run_log import RunLog
from tests.support.frames import (
    assert_matches_sql,
    assert_rows,
    make_df,
    read_table_rows,
    collect_tuples,
)
from tests.support.odd_tables import UNIFIED_SCHEMA, make_valid_pupil, make_valid_report
from tests.support.plain_landing import ReferenceLanding

RUN_TS = "20250701_080000"


def read_saved_csv(folder):
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def make_gold_df(spark, row_count, failing=0):
    rng = Random(0)
    rows = [{**make_valid_pupil(rng), "row_id": row_id} for row_id in range(row_count)]
    for row in rows[:failing]:
        row["g3"] = 21
    return make_df(spark, rows, pupils.GRADEBOOK_SCHEMA)


def make_flaky(function, failure_count):
    remaining_failures = iter(range(failure_count))

    def wrapper(*args, **kwargs):
        if next(remaining_failures, None) is not None:
            raise OSError("storage is away")
        return function(*args, **kwargs)

    return wrapper


@pytest.mark.parametrize("failing, status", [(0, "PASS"), (2, "PASS"), (3, "FAIL")])
def test_quality_run_passes_with_up_to_two_percent_failures(
    spark, tmp_path, failing, status
):
    run = quality.run_quality_checks(
        make_gold_df(spark, 100, failing), str(tmp_path), RUN_TS
    )
    assert_rows(
        run.log_row,
        [(RUN_TS, status, 100, failing, failing / 100, 0.02, run.detail_path, False)],
    )
    assert (
        (tmp_path / "failures").exists()
        == (run.detail_path is not None)
        == (failing > 0)
    )
    assert list(run.rule_failures.values()) == [failing, 0, 0, 0, 0, 0, 0]


def test_quality_run_quarantines_all_failed_rows(spark, odd_dir):
    log_entry = quality_queries.dq_run(spark, odd_dir).first()
    detail_df = read_parquet(spark, log_entry.fail_detail_path)
    assert log_entry.failed_rows == detail_df.count()
    assert_matches_sql(detail_df, quality_queries.DQ_FAILURE_DETAIL_SQL, odd_dir)


def test_rerun_without_failures_clears_quarantine(spark, tmp_path):
    detail_path = quality.run_quality_checks(
        make_gold_df(spark, 10, failing=1), str(tmp_path), RUN_TS
    ).detail_path
    assert (
        quality.run_quality_checks(
            make_gold_df(spark, 10), str(tmp_path), RUN_TS
        ).detail_path
        is None
    )
    assert read_parquet(spark, detail_path).isEmpty()


def test_missing_column_fails_every_row(spark, tmp_path):
    run = quality.run_quality_checks(
        make_gold_df(spark, 5).drop("g2", "school"),
        str(tmp_path),
        RUN_TS,
        uniqueness=True,
    )
    assert {name: n for name, n in run.rule_failures.items() if n} == {
        "missing_col_G2": 5,
        "not_null_school": 5,
    }


def test_uniqueness_check_without_ids_keeps_first_row_in_file_order(spark, tmp_path):
    pupil = make_valid_pupil(Random(0))
    df = make_df(
        spark, [{**pupil, "health": health} for health in (3, 1, 2)], pupils.GOLD_FIELDS
    )
    gold_df = write_parquet(df.coalesce(1), str(tmp_path / "gold"))
    run = quality.run_quality_checks(gold_df, str(tmp_path), RUN_TS, uniqueness=True)
    detail_df = read_parquet(spark, run.detail_path)
    duplicates_df = detail_df.selectExpr(
        "health", "length(student_key)", "check_unique_student_key"
    )
    assert_rows(duplicates_df, [(1, 32, False), (2, 32, False)])


def test_school_gate_publishes_or_quarantines_each_row(spark, small_dir, tmp_path):
    gold_df = load_gradebook(spark, small_dir)
    result = quality.gate_schools(gold_df, str(tmp_path))
    assert_rows(
        result.published.union(result.quarantine.select(gold_df.columns)),
        collect_tuples(gold_df),
    )
    passing_schools_df = result.verdicts.filter("status = 'PASS'").select(
        "school", "published_rows"
    )
    assert_rows(
        result.published.groupBy("school").count(), collect_tuples(passing_schools_df)
    )
    assert result.quarantine.filter(
        "school_status = 'PASS' AND failed_rules = ''"
    ).isEmpty()


def test_cleaning_quarantines_non_integers_and_deduplicates_before_trimming(
    spark, tmp_path
):
    valid_row = {"school": "VQ", "age": "16", "g3": "12.0"}
    invalid_values = [
        {"g3": "12.5"},
        {"g3": "21"},
        {"age": None},
        {"age": "23"},
        {"absences": "-1"},
    ]
    overrides = [{}, {}, {"school": " VQ"}, *invalid_values]
    unified_df = make_df(
        spark,
        [
            {**valid_row, **override, "row_id": i}
            for i, override in enumerate(overrides)
        ],
        UNIFIED_SCHEMA,
    )
    result = cleaning.clean_table(unified_df, str(tmp_path))
    assert [
        (row["school"], row["g3"]) for row in read_saved_csv(tmp_path / "clean")
    ] == [("VQ", "12")] * 2
    assert_rows(result.set_aside.select("row_id", "g3"), [(3, "12.5")])
    assert list(result.counts.values()) == [8, 1, 1, 1, 1, 1, 1, 2]
    with pytest.raises(MissingColumnError):
        cleaning.clean_table(unified_df.drop("age"), str(tmp_path))


def test_kpi_exports_are_sorted_and_preserve_previous_runs(
    spark, small_dir, tmp_path, tiny_limits
):
    for run_ts in ("20250701_0500", "20250702_0500"):
        kpis.export_kpis(load_gradebook(spark, small_dir), str(tmp_path), run_ts)
    averages, percentiles = (
        read_saved_csv(tmp_path / name / "run_ts=20250701_0500")
        for name in ("kpi_avg_by_school_subject", "kpi_percentiles")
    )
    assert averages and averages == sorted(
        averages, key=lambda row: -float(row["avg_final"] or -math.inf)
    )
    assert percentiles and percentiles == sorted(
        percentiles, key=lambda row: (not row["subject"], row["subject"])
    )


def test_saved_report_is_sorted_and_valid(spark, tmp_path, tiny_limits):
    report.publish_report(
        make_gold_df(spark, 30).filter("subject = 'Math'"),
        str(tmp_path),
        "20250630_080000",
    )
    assert (
        not validation.validate_latest_saved_report(spark, str(tmp_path))
        .filter("check_name = 'overall'")
        .first()
        .passed
    )
    report.publish_report(make_gold_df(spark, 200), str(tmp_path), RUN_TS)
    assert all(
        validation.require_valid(
            validation.validate_latest_saved_report(spark, str(tmp_path))
        ).values()
    )

    def sort_key(row):
        school = "" if row["rk"] else row["school"]
        return (
            report.SECTIONS.index(row["section"]),
            school,
            row["subject"],
            int(row["rk"] or 0),
        )

    rows = read_saved_csv(tmp_path / f"run_ts={RUN_TS}")
    assert rows == sorted(rows, key=sort_key)


@pytest.mark.parametrize(
    "section, change, broken",
    [
        (report.TOP_PUPILS, {"section": "other"}, {"sections", "ranking"}),
        (report.AVERAGES, {"n": 0}, {"averages"}),
        (report.AVERAGES, {"subject": "Math"}, {"subjects"}),
        (report.SUBJECT_CORRELATIONS, {"corr_g1_g3": 1.2}, {"correlations"}),
        (report.PERCENTILES, {"p25": 12.0}, {"percentiles"}),
        (report.TOP_PUPILS, {"rk": 11}, {"ranking"}),
    ],
)
def test_invalid_report_fails_only_expected_checks(spark, section, change, broken):
    rows = [
        row | change if row["section"] == section else row
        for row in make_valid_report()
    ]
    results = validation.validate_report(
        make_df(spark, rows, report.SCHEMA), RUN_TS
    ).collect()
    assert {row.check_name for row in results if not row.passed} == broken | {"overall"}


def test_report_validation_with_missing_columns(spark):
    report_df = make_df(spark, make_valid_report(), report.SCHEMA)
    results = validation.validate_report(report_df.drop("p50", "rk"), RUN_TS).collect()
    assert {row.check_name for row in results if not row.passed} == {
        "percentiles",
        "ranking",
        "overall",
    }
    with pytest.raises(MissingColumnError):
        validation.validate_report(report_df.drop("section"), RUN_TS)


def test_refresh_returns_output_counts(spark, odd_dir):
    schema = (
        f"delivery_id bigint, file_path string, record_no bigint, {pupils.GOLD_FIELDS}"
    )
    gold_df = make_df(spark, ReferenceLanding(odd_dir).gold(), schema)
    verdict = quality.check_rows(gold_df).verdict().first()
    counts = (
        gold_df.select("delivery_id").distinct().count(),
        gold_df.count(),
        report.daily_report(gold_df).count(),
    )
    assert ingestion.gated_refresh(spark, odd_dir).first()[:6] == (
        RUN_TS,
        *counts,
        verdict.failed_rows,
        verdict.status,
    )


def test_refresh_retries_stages_and_restarts_idempotently(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_refresh(**options):
        landing = Landing.open(spark, odd_dir)
        return refresh.run_gated_refresh(
            landing, str(tmp_path), RUN_TS, retry_delay_seconds=0, **options
        )

    run_log = RunLog(spark, quality.run_log_path(str(tmp_path)))
    for stage, failure_count in (
        ("build_gold", 2),
        ("publish_report", 2),
        ("run_quality_checks", 1),
    ):
        monkeypatch.setattr(
            refresh, stage, make_flaky(getattr(refresh, stage), failure_count)
        )
    with pytest.raises(OSError):
        run_refresh()
    assert run_log.read().isEmpty()

    monkeypatch.setattr(refresh, "build_gold", make_flaky(refresh.build_gold, 99))
    with pytest.raises(QualityGateError):
        run_refresh(uniqueness=True)
    assert_rows(run_log.read().select("status", "uniqueness_enabled"), [("FAIL", True)])
    outcome = run_refresh(stop_on_fail=False)
    assert_rows(
        run_log.read().select("run_ts", "failed_rows"), [(RUN_TS, outcome.failed_rows)]
    )
    assert len(read_saved_csv(outcome.report_path)) == outcome.report_rows
    assert len(list((tmp_path / "reports").iterdir())) == 1


def test_refresh_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(EmptyTableError):
        ingestion.gated_refresh(spark, empty_dir)


def test_cleaning_resumes_from_completed_unified_table(
    spark, odd_dir, tmp_path, monkeypatch
):
    landing = Landing.open(spark, odd_dir)
    monkeypatch.setattr(refresh, "clean_table", make_flaky(refresh.clean_table, 1))
    with pytest.raises(OSError):
        refresh.load_and_clean(landing, str(tmp_path))
    monkeypatch.setattr(refresh, "load_unified", make_flaky(refresh.load_unified, 99))
    counts = refresh.load_and_clean(landing, str(tmp_path), resume=True).counts
    assert counts["input_rows"] == len(list(ReferenceLanding(odd_dir).unified()))


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    updates_df = load_table(spark, odd_dir, "grade_updates")
    first_run = corrections.upsert_gold(
        load_gradebook(spark, odd_dir), updates_df, str(tmp_path), "1"
    )
    second_run = corrections.upsert_gold(first_run.gold, updates_df, str(tmp_path), "2")
    assert_rows(second_run.gold, collect_tuples(first_run.gold))
    update_rows = read_table_rows(odd_dir, "grade_updates")
    invalid_update_ids = {
        row["update_id"]
        for row in update_rows
        if None in (row["row_id"], row["changed_at"])
    }
    assert_rows(first_run.rejected.select("update_id"), zip(invalid_update_ids))


@pytest.mark.parametrize(
    "parts",
    [
        ("update_id % 2 = 0", "update_id % 2 = 1"),
        ("withdrawn", "withdrawn IS NOT TRUE"),
    ],
)
@pytest.mark.parametrize("direction", [1, -1])
def test_batched_upserts_match_single_upsert_in_any_order(
    spark, odd_dir, tmp_path, parts, direction
):
    gold_df = load_gradebook(spark, odd_dir)
    updates_df = load_table(spark, odd_dir, "grade_updates")
    for run_id, predicate in enumerate(parts[::direction]):
        gold_df = corrections.upsert_gold(
            gold_df, updates_df.filter(predicate), str(tmp_path), str(run_id)
        ).gold
    assert_matches_sql(gold_df.drop("last_changed_at"), GOLD_UPSERT_SQL, odd_dir)


def test_failed_upsert_preserves_previous_gold_and_can_be_retried(
    spark, odd_dir, tmp_path
):
    updates_df = load_table(spark, odd_dir, "grade_updates")
    output = str(tmp_path)
    first_updates_df = updates_df.filter("update_id > 900")
    first_run = corrections.upsert_gold(
        load_gradebook(spark, odd_dir), first_updates_df, output, "1"
    )
    unreadable_df = first_run.gold.filter(
        "assert_true(health IS NOT NULL, 'the disk is gone') IS NULL"
    )
    with pytest.raises(PySparkException, match="the disk is gone"):
        corrections.upsert_gold(unreadable_df, updates_df, output, "2")
    assert_rows(
        corrections.read_latest_gold(spark, output), collect_tuples(first_run.gold)
    )
    for _ in range(2):
        corrections.upsert_gold(
            corrections.read_latest_gold(spark, output), updates_df, output, "2"
        )
    assert_matches_sql(
        corrections.read_latest_gold(spark, output).drop("last_changed_at"),
        GOLD_UPSERT_SQL,
        odd_dir,
    )


def test_incremental_averages_handle_out_of_order_replayed_and_failed_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    gold_df = load_gradebook(spark, odd_dir)
    update_rows = read_table_rows(odd_dir, "grade_updates")
    batches = [
        make_df(spark, update_rows[start::3], corrections.UPDATES_SCHEMA)
        for start in range(3)
    ]
    averages = kpi_maintenance.SchoolAverages(spark, str(tmp_path))
    averages.initialise(gold_df)
    monkeypatch.setattr(
        VersionedTable, "replace", make_flaky(VersionedTable.replace, 1)
    )
    with pytest.raises(OSError):
        averages.apply(gold_df, batches[0])
    for index in (2, 0, 2, 1):
        averages.apply(gold_df, batches[index])
    assert_matches_sql(averages.read(), INCREMENTAL_KPI_REFRESH_SQL, odd_dir)


def test_corrected_outlier_does_not_affect_later_daily_kpis(spark):
    gold_df = make_df(
        spark, [{"row_id": 1, "subject": "Math", "g3": 12.0}], pupils.GRADEBOOK_SCHEMA
    )
    update_rows = [
        {
            "update_id": day,
            "row_id": 2,
            "changed_at": datetime(2025, 1, day),
            "subject": "Math",
            "g3": g3,
        }
        for day, g3 in ((1, 1e30), (2, 13.0))
    ]
    kpis_df = kpi_maintenance.daily_kpis(
        gold_df, make_df(spark, update_rows, corrections.UPDATES_SCHEMA)
    )
    assert_rows(
        kpis_df.filter("subject = 'Math'").selectExpr("day(report_date)", "avg_g3"),
        [(1, 5e29), (2, 12.5)],
    )


def test_daily_kpis_avoid_catastrophic_cancellation(spark):
    rows = [
        {"row_id": row_id, "subject": "Math", "g3": g3}
        for row_id, g3 in enumerate([12.0, 2e6, 1e30, 5e-324, 0.0])
    ]
    update = rows[2] | {"update_id": 1, "changed_at": datetime(2025, 1, 1), "g3": 12.0}
    gold_df = make_df(spark, rows, pupils.GRADEBOOK_SCHEMA)
    updates_df = make_df(spark, [update], corrections.UPDATES_SCHEMA)
    kpis_df = kpi_maintenance.daily_kpis(gold_df, updates_df).drop("report_date")
    assert_rows(kpis_df, [("Math", 5, 3, 2_000_024 / 5), ("Portuguese", 0, 0, None)])
