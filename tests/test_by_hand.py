"""Test queries on small inputs against hand-computed results."""

import math

import pyarrow.parquet as pq
import pytest

from gradeworks import pupils
from gradeworks.plans import report
from gradeworks.queries import analytics, history, ingestion
from gradeworks.sources import run_log
from gradeworks.sources.landing import FILES_SCHEMA
from tests.support.frames import arrow_table, assert_rows

SCHEMAS = {
    "gradebook": pupils.GRADEBOOK_SCHEMA,
    "report_history": f"run_ts string, {report.SCHEMA}",
    "dq_runs": run_log.SCHEMA,
    "landing_files": FILES_SCHEMA,
    "landing_archives": "delivery_id bigint, modified_at timestamp_ntz, file_bytes binary",
}


@pytest.fixture
def tables(tmp_path):
    def write_tables(**rows_by_table):
        for name, rows in rows_by_table.items():
            pq.write_table(
                arrow_table(rows, SCHEMAS[name]), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def one_delivery(tables):
    header = b"school;age;absences;G1;G2;G3;Walc\n"
    files = [
        (
            1,
            7,
            "legacy",
            "student-mat.csv",
            None,
            header + b" A ;16;0;9;10;12;3\n" * 2 + b"A;17;1;5;5;21;1\n",
        ),
        (
            2,
            7,
            "legacy",
            "student-por.csv",
            None,
            header + b"B;19;2;NA;8;9.0;2\nB;25;0;1;1;1;1\n",
        ),
    ]
    return tables(landing_files=files, landing_archives=[])


def test_kpi_cube(spark, tables):
    grades = [("F", 8), ("F", 13), (None, 18), ("M", 21)]
    rows = [
        {"school": "A", "subject": "Math", "sex": sex, "g3": g3} for sex, g3 in grades
    ]
    kpis_by_sex = [("F", 2, 10.5, 10.5, 0.5), (None, 1, 18.0, 18.0, 1.0)]
    expected = []
    for grouping_id, *keys in [
        (0, "A", "Math"),
        (2, "A", None),
        (4, None, "Math"),
        (6, None, None),
    ]:
        expected += [(grouping_id, *keys, *cell) for cell in kpis_by_sex]
        expected.append((grouping_id + 1, *keys, None, 3, 13.0, 13.0, 2 / 3))
    assert_rows(analytics.kpi_cube(spark, tables(gradebook=rows)), expected)


def test_box_stats(spark, tables):
    rows = [
        {"subject": "Math", "g3": g3} for g3 in (0, 10, 11, 12, 14, 17, None, math.nan)
    ] + [{"g3": 5}]
    # The Tukey fences (1.5 * IQR outlier bounds) for Math are 5.375 and 18.375.
    expected = [
        ("Math", 6, 10.25, 11.5, 13.5, 10.0, 17.0, 1),
        (None, 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
    ]
    assert_rows(analytics.box_stats(spark, tables(gradebook=rows)), expected)


def test_report_dq_status(spark, tables):
    runs = [
        ("0", "FAIL", 0.9),
        ("2", "PASS", 0.01),
        ("2", "FAIL", 0.5),
        ("3", "PASS", 0.0),
        ("6", "PASS", 0.02),
    ]
    data_dir = tables(
        report_history=[{"run_ts": run_ts} for run_ts in "1146"],
        dq_runs=[dict(zip(("run_ts", "status", "failed_ratio"), run)) for run in runs],
    )
    expected = [
        ("1", "2", "FAIL", 0.5),
        ("4", None, "UNCHECKED", None),
        ("6", "6", "PASS", 0.02),
    ]
    assert_rows(history.report_dq_status(spark, data_dir), expected)


def test_load_and_clean(spark, one_delivery):
    columns = [
        "record_no",
        "subject",
        "school",
        "g3",
        "g_avg",
        "passed",
        "alc_heavy",
        "age_bin",
    ]
    expected = [
        (1, "Math", "A", 12, 10.33, 1, 1, "15-16"),
        (1, "Portuguese", "B", 9, 8.5, 0, 0, "19-22"),
    ]
    assert_rows(ingestion.load_and_clean(spark, one_delivery).select(columns), expected)


def test_gated_refresh(spark, one_delivery):
    # Expect 3 averages, 3 correlations, 2 percentile rows and 5 top pupils. A grade of 21 and a null fail the DQ checks.
    assert ingestion.gated_refresh(spark, one_delivery).first()[1:6] == (
        1,
        5,
        13,
        2,
        "FAIL",
    )
