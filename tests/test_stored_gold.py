"""Tests for gold table storage layouts and the jobs that update the table in place."""

import csv
import json
import logging
from datetime import datetime
from itertools import pairwise

import pytest

from gradeworks import cli, pupils
from gradeworks.errors import EmptyTableError, GradeworksError
from gradeworks.plans import corrections, periods
from gradeworks.plans.report import SCHEMA as REPORT_SCHEMA
from gradeworks.plans.report import daily_report
from gradeworks.plans.rules import check_rows
from gradeworks.queries import sql_parts as sql
from gradeworks.queries.corrections import PERIOD_ENDS
from gradeworks.queries.kpis import DAILY_REPORT_SQL
from gradeworks.sources.csv_tables import read_csv
from gradeworks.sources.gold import (
    read_gold,
    read_subject,
    replace_subject,
    write_by_subject,
)
from gradeworks.sources.parquet import load_gradebook, load_table, write_parquet
from gradeworks.sources.run_log import RunLog
from tests.support.frames import (
    assert_rows,
    make_df,
    run_duckdb_sql,
    read_table_rows,
    collect_tuples,
)


def store_nested(gold, root):
    for remainder, subdir in enumerate(("", "/a/b")):
        gold.filter(f"row_id % 2 = {remainder}").write.parquet(root + subdir)


def store_upserted_twice(gold, root):
    empty_updates_df = make_df(gold.sparkSession, [], corrections.UPDATES_SCHEMA)
    for run_ts in "12":
        gold = corrections.upsert_gold(
            gold, empty_updates_df, root.removesuffix("/gold"), run_ts
        ).gold


@pytest.mark.parametrize(
    "store", [store_nested, store_upserted_twice, write_by_subject]
)
def test_dq_verdict_and_report_match_flat_table_for_each_layout(
    spark, small_dir, tmp_path, capsys, store
):
    root = str(tmp_path / "gold")
    store(load_gradebook(spark, small_dir), root)
    cli.main(["check-quality", "--gold", root, "--output", str(tmp_path)])
    verdict = json.loads(capsys.readouterr().out)
    expected = run_duckdb_sql(
        f"SELECT {sql.verdict()} FROM gradebook", small_dir
    ).to_pylist()[0]
    assert all(
        verdict[name] == expected[name]
        for name in ("total_rows", "failed_rows", "status")
    )
    report_df = daily_report(read_gold(spark, root))
    assert_rows(
        report_df,
        collect_tuples(
            run_duckdb_sql(DAILY_REPORT_SQL, small_dir).select(report_df.columns)
        ),
    )


def test_partition_columns_preserve_types_and_support_pruning(spark, tmp_path, capsys):
    rows = [(1, "007", "Math"), (2, "12", "Portuguese")]
    source_df = make_df(spark, rows, "row_id bigint, school string, subject string")
    write_parquet(source_df, str(tmp_path), ["school", "subject"])
    gold_df = read_gold(spark, str(tmp_path))
    assert_rows(gold_df, rows)
    gold_df.filter("subject = 'Math'").explain("formatted")
    assert "PartitionFilters: [isnotnull(subject" in capsys.readouterr().out


@pytest.mark.parametrize("new_rows", [[], [(9,)]])
def test_replace_subject_preserves_other_partitions_and_subject_values(
    spark, tmp_path, new_rows
):
    other_rows = list(
        enumerate(
            [
                "Portuguese",
                None,
                "",
                " Math",
                "math",
                "__HIVE_DEFAULT_PARTITION__",
                "x" * 999,
            ],
            1,
        )
    )
    write_by_subject(
        make_df(spark, [(0, "Math"), *other_rows], "row_id bigint, subject string"),
        str(tmp_path),
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("subject=[!M]*/*")
    }
    replace_subject(str(tmp_path), pupils.MATH, make_df(spark, new_rows, "row_id int"))
    math_rows = [(*row, "Math") for row in new_rows]
    assert_rows(read_gold(spark, str(tmp_path)), other_rows + math_rows)
    assert_rows(read_subject(spark, str(tmp_path), pupils.MATH), math_rows)
    assert original_mtimes and original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_upsert_carries_tombstones_to_new_output_directory(spark, tmp_path):
    gold_path = str(tmp_path / "first")
    write_parquet(
        make_df(
            spark, [{"row_id": 1, "health": 4}, {"row_id": 2}], pupils.GRADEBOOK_SCHEMA
        ),
        gold_path,
    )
    for day, expected in ((2, []), (1, []), (3, [(4, 3)])):
        update = {
            "update_id": day,
            "row_id": 1,
            "changed_at": datetime(2025, 1, day),
            "withdrawn": day == 2,
        }
        write_parquet(
            make_df(spark, [update], corrections.UPDATES_SCHEMA),
            str(tmp_path / "updates"),
        )
        cli.main(
            [
                "upsert",
                "--gold",
                gold_path,
                "--updates",
                f"{tmp_path}/updates",
                "--output",
                f"{tmp_path}/{day}",
            ]
        )
        gold_path = str(tmp_path / str(day) / "gold")
        assert_rows(
            read_gold(spark, gold_path)
            .filter("row_id = 1")
            .select("health", "last_update_id"),
            expected,
        )


def test_periods_close_in_chronological_order(spark, small_dir, tmp_path):
    inputs = (
        load_gradebook(spark, small_dir),
        load_table(spark, small_dir, "grade_updates"),
        str(tmp_path),
    )
    results = [periods.close_period(*inputs, run_ts) for run_ts in PERIOD_ENDS]
    assert periods.close_period(*inputs, PERIOD_ENDS[-1]) == results[-1]
    with pytest.raises(GradeworksError):
        periods.close_period(*inputs, PERIOD_ENDS[0])

    tables = [
        sql.corrected_gold(str(datetime.strptime(run_ts, "%Y%m%d_%H%M%S")))
        for run_ts in PERIOD_ENDS
    ]
    snapshots = [read_table_rows(small_dir, "gradebook")]
    for table in tables:
        snapshots.append(
            run_duckdb_sql(
                f"SELECT *, {sql.ROW_FAILS} AS fails FROM {table}", small_dir
            ).to_pylist()
        )
    for result, pair in zip(results, pairwise(snapshots)):
        old, new = (
            {
                row["row_id"]: repr([row[name] for name in pupils.STUDENT_KEY])
                for row in rows
            }
            for rows in pair
        )
        n_changed = sum(
            old[row_id] != new[row_id] for row_id in old.keys() & new.keys()
        )
        assert (result.rows_added, result.rows_removed) == (
            len(new.keys() - old),
            len(old.keys() - new),
        )
        assert result.rows_changed == n_changed
        failure_files = (
            path.open(newline="")
            for path in tmp_path.glob(f"failures/run_ts={result.run_ts}/*.csv")
        )
        failed_ids = {
            int(row["row_id"]) for file in failure_files for row in csv.DictReader(file)
        }
        assert failed_ids == {row["row_id"] for row in pair[1] if row["fails"]}
        assert (result.gold_rows, result.failed_rows) == (len(new), len(failed_ids))
    log_df = RunLog(spark, str(tmp_path / "run_log"), as_csv=True).read()
    assert_rows(
        log_df.select("run_ts", "status"),
        [(result.run_ts, result.dq_status) for result in results],
    )


def test_close_period_counts_match_full_diff_with_null_and_duplicate_ids(
    spark, tmp_path, caplog
):
    valid_fields = {
        "school": "A",
        "subject": "Math",
        "age": 16.0,
        "absences": 0.0,
        "g1": 9.0,
        "g2": 9.0,
    }
    grades = [
        (1, 5.0),
        (1, 6.0),
        (2, 7.0),
        (2, 7.0),
        (3, float("nan")),
        (4, None),
        (5, 25.0),
        (None, 8.0),
    ]
    rows = [{"row_id": row_id, "g3": g3, **valid_fields} for row_id, g3 in grades]
    changes = [
        (1, 6.0, None),
        (2, 7.0, True),
        (3, float("nan"), False),
        (4, None, False),
        (8, 1.0, False),
    ]
    updates = [
        {
            "update_id": update_id,
            "changed_at": 0,
            "row_id": row_id,
            "g3": g3,
            "withdrawn": withdrawn,
            **valid_fields,
        }
        for update_id, (row_id, g3, withdrawn) in enumerate(
            [*changes, (9, 1.0, True), (None, 1.0, False)]
        )
    ]
    gold_df = make_df(spark, [*rows, {}], pupils.GRADEBOOK_SCHEMA)
    output = str(tmp_path)
    inputs = (
        gold_df,
        make_df(spark, updates * 2, corrections.UPDATES_SCHEMA),
        output,
        PERIOD_ENDS[0],
    )
    with caplog.at_level(logging.INFO, "gradeworks"):
        result = periods.close_period(*inputs)
    assert (result.rows_added, result.rows_removed, result.rows_changed) == (1, 2, 2)
    assert (result.gold_rows, result.failed_rows) == (8, 4)

    stored_df = corrections.read_latest_gold(spark, output)
    assert str(dict(check_rows(stored_df).tally().first().rules)) in caplog.text
    report_df = read_csv(
        spark, f"{output}/reports/run_ts={result.run_ts}", REPORT_SCHEMA
    )
    expected_df = daily_report(stored_df)
    assert_rows(report_df.select(expected_df.columns), collect_tuples(expected_df))
    assert periods.close_period(*inputs) == result


def test_close_period_raises_without_publishing_when_gold_becomes_empty(
    spark, tmp_path
):
    gold_df = make_df(spark, [{"row_id": 1}], pupils.GRADEBOOK_SCHEMA)
    updates_df = make_df(spark, [(1, 1, 0, True)], corrections.UPDATES_SCHEMA)
    with pytest.raises(EmptyTableError):
        periods.close_period(gold_df, updates_df, str(tmp_path), PERIOD_ENDS[0])
    assert not (tmp_path / "reports").exists()
