"""SnapshotStore writes many small runs efficiently and stores the same rows regardless of the write strategy."""

import pytest
from pyarrow import fs

from gradeworks.session import MAX_GROUP_ROWS
from gradeworks.sources import snapshots
from gradeworks.sources.snapshots import SnapshotStore
from tests.support.frames import assert_rows, make_df, settings, collect_tuples
from tests.support.metrics import recorded_tasks

SCHEMA = "run_ts string, value int"


def test_small_runs_use_spark_committer_only_for_overwrites(spark, tmp_path):
    df = make_df(
        spark,
        [
            (f"20250101_{run:04}", value)
            for run in range(60)
            for value in (run, run, None)
        ],
        SCHEMA,
    )
    store = SnapshotStore(spark, str(tmp_path / "all reports"), df.schema)
    store.publish(
        make_df(spark, [("20241231_0900", -1), ("20250101_0007", -1)], SCHEMA)
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ), recorded_tasks(spark) as tasks:
        store.publish(df)
    assert_rows(store.read(), [("20241231_0900", -1), *collect_tuples(df)])
    assert_rows(
        store.read_latest(), [("20250101_0059", value) for value in (59, 59, None)]
    )
    assert sum(task.written for task in tasks) == 3
    added_dirs = [
        run
        for run in (tmp_path / "all reports").iterdir()
        if run.name != "run_ts=20250101_0007"
    ]
    assert [len(list(run.glob("*.parquet"))) for run in added_dirs] == [1] * 60


def test_store_with_many_runs_is_pruned_without_partition_discovery(
    spark, tmp_path, capsys
):
    df = make_df(spark, [("1", 1), ("2", 2), ("2", 2)], SCHEMA)
    store = SnapshotStore(spark, str(tmp_path), df.schema)
    store.publish(df)
    for run in range(3, 10_003):
        (tmp_path / f"run_ts={run}").mkdir()
    # These files are deliberately corrupt, so the read fails if it opens either one.
    for directory in (tmp_path, tmp_path / "run_ts=3"):
        (directory / "part-0.parquet").write_bytes(b"broken")
    for predicate in ("run_ts = '2'", "run_ts < '3'"):
        filtered_df = store.read().filter(predicate)
        assert_rows(filtered_df, collect_tuples(df.filter(predicate)))
        filtered_df.explain()
        assert "PartitionFilters: []" in capsys.readouterr().out


def test_skewed_run_is_written_by_multiple_tasks(spark, tmp_path):
    df = make_df(
        spark, [("1", 0), *(("2", value) for value in range(400)), ("3", 0)], SCHEMA
    )
    store = SnapshotStore(spark, str(tmp_path), df.schema)
    with settings(spark, {MAX_GROUP_ROWS: "12"}):
        store.publish(df)
    assert_rows(store.read(), collect_tuples(df))
    assert len(list(tmp_path.glob("run_ts=2/*.parquet"))) > 1


@pytest.mark.parametrize("most_discovered", [0, 100])
def test_arbitrary_run_ts_round_trips_without_path_traversal(
    spark, tmp_path, monkeypatch, most_discovered
):
    monkeypatch.setattr(snapshots, "_MAX_DISCOVERED_RUNS", most_discovered)
    run_ts_values = (
        "007",
        "7",
        "7\n",
        "..",
        "2025-01-01 09:00+01",
        "x/../../gold",
        "50%",
        "%41",
        "a=b",
        "[#?]",
    )
    rows_with_run_ts = [(run_ts, 1) for run_ts in run_ts_values]
    df = make_df(spark, [*rows_with_run_ts, (None, 2), ("", 3)], SCHEMA)
    store = SnapshotStore(spark, str(tmp_path / "store"), df.schema)
    for _ in range(2):
        store.publish(df)
        assert_rows(store.read(), [*rows_with_run_ts, ("", 2), ("", 3)])
    assert [path.name for path in tmp_path.iterdir()] == ["store"]


@pytest.mark.parametrize(
    "values",
    [
        [
            "'é'",
            "''",
            "x'00ff'",
            "true",
            "1Y",
            "1S",
            "1",
            "9007199254740993L",
            "0.1F",
            "double('nan')",
        ],
        ["1.5", "123456789012.345", "decimal(7)", "12345678901234567890.123456789"],
        [
            "date'1500-03-01'",
            "timestamp'2025-04-06 02:30:00.123456'",
            "timestamp_ntz'2024-09-29 02:30:00.000001'",
        ],
        ["array(1, null)", "named_struct('a', 1)", "interval 14 months"],
    ],
    ids=["plain", "decimals", "times", "others"],
)
def test_values_and_types_round_trip(spark, tmp_path, values):
    column_exprs = (
        f"if(id = 0, {value}, null) AS value_{i}" for i, value in enumerate(values)
    )
    df = spark.range(2).selectExpr(*column_exprs, "'20250101_0900' AS run_ts")
    store = SnapshotStore(spark, str(tmp_path), df.schema)
    store.publish(df)
    assert spark.read.parquet(str(tmp_path)).dtypes == df.dtypes
    assert store.read().count() == 2 and df.exceptAll(store.read()).isEmpty()


def test_task_failure_between_write_and_move_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    failure_marker = tmp_path / "failed"

    class FailOnceFileSystem(fs.LocalFileSystem):
        def move(self, source, target):
            if target.endswith("run_ts=5") and not failure_marker.exists():
                failure_marker.touch()
                raise OSError("This failure is made up for the test.")
            super().move(source, target)

    root = str(tmp_path / "store")
    monkeypatch.setattr(
        snapshots, "arrow_location", lambda location: (FailOnceFileSystem(), root)
    )
    df = make_df(spark, [(str(value % 9), value) for value in range(27)], SCHEMA)
    store = SnapshotStore(spark, root, df.schema)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        store.publish(df)
    assert failure_marker.exists()
    assert_rows(store.read(), collect_tuples(df))
