"""Check that streaming jobs match single-pass results across multiple micro-batches, restarts and a crash."""

from hashlib import md5
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.keys import row_key
from gradeworks.plans.corrections import UPDATES_SCHEMA, get_rejected_updates
from gradeworks.plans.rules import check_rows
from gradeworks.queries import streams
from gradeworks.sources.batches import BucketedTables, id_bucket
from gradeworks.sources.gold import read_gold
from gradeworks.sources.landing import FILES_SCHEMA
from gradeworks.sources.parquet import load_gradebook, load_table, write_parquet
from gradeworks.streaming.corrections import GoldUpsert, TopPupils
from gradeworks.streaming.ingest import FileIngest
from gradeworks.streaming.job import read_stream
from gradeworks.streaming.monitors import (
    CorrectionRouter,
    DailyVerdicts,
    RepeatedKeys,
    RunningAggregate,
    RunningKpis,
)
from tests.support.frames import (
    arrow_table,
    assert_rows,
    make_df,
    run_duckdb_sql,
    settings,
    read_table_rows,
    collect_tuples,
)
from tests.support.metrics import recorded_tasks


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamingJobHarness:
    """Feed files to a streaming job through an input directory, recreating the job for each run."""

    def __init__(self, spark, base_dir, schema, job_factory):
        self.inbox = Path(base_dir, "inbox")
        self.schema = schema
        self.inbox.mkdir()
        self.job = lambda: job_factory(
            read_stream(spark, str(self.inbox), schema, files_per_batch=1),
            str(base_dir / "job"),
        )

    def deliver(self, rows):
        pq.write_table(
            arrow_table(rows, self.schema),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )

    def crash_after_writing(self):
        job = self.job()
        write_batch = job.write_batch

        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was recorded as done")

        job.write_batch = write_and_fail
        with pytest.raises(StreamingQueryException):
            job.catch_up()

    def deliver_unsteadily(self, rows):
        rows = Random(0).sample(rows, len(rows))
        self.deliver(rows[0::3])
        self.job().catch_up()
        self.deliver(rows[1::3])
        self.crash_after_writing()
        self.deliver(rows[2::3])
        return self.job().catch_up()


def assert_stored_as_gold(result_df, base_dir):
    """Assert that a batch read of the job's gold table has the same rows and data quality verdict as `result_df`."""
    stored_df = read_gold(result_df.sparkSession, str(base_dir / "job" / "gold"))
    assert_rows(stored_df.select(result_df.columns), collect_tuples(result_df))
    assert (
        len(
            {
                check_rows(df, uniqueness=True).verdict().first()
                for df in (stored_df, result_df)
            }
        )
        == 1
    )


def assert_result_matches_statement(result_df, statement, data_dir):
    expected = run_duckdb_sql(statement, data_dir)
    assert_rows(result_df.select(expected.column_names), collect_tuples(expected))


@pytest.mark.parametrize(
    "job, table, schema, statement",
    [
        (
            RunningKpis,
            "gradebook",
            pupils.GRADEBOOK_SCHEMA,
            streams.STREAM_RUNNING_KPIS_SQL,
        ),
        (
            RepeatedKeys,
            "gradebook",
            pupils.GRADEBOOK_SCHEMA,
            streams.STREAM_UNIQUE_KEY_SQL,
        ),
        (
            DailyVerdicts,
            "grade_updates",
            UPDATES_SCHEMA,
            streams.STREAM_DAILY_DQ_VERDICT_SQL,
        ),
        (
            CorrectionRouter,
            "grade_updates",
            UPDATES_SCHEMA,
            streams.STREAM_DQ_QUARANTINE_SQL,
        ),
    ],
    ids=["kpis", "keys", "verdicts", "routing"],
)
def test_monitors_match_reference_sql(
    spark, odd_dir, tmp_path, job, table, schema, statement
):
    result_df = StreamingJobHarness(spark, tmp_path, schema, job).deliver_unsteadily(
        read_table_rows(odd_dir, table)
    )
    assert_result_matches_statement(result_df, statement, odd_dir)


@pytest.mark.parametrize("job", [CorrectionRouter, DailyVerdicts])
def test_resent_updates_are_deduplicated_before_state_store(spark, tmp_path, job):
    harness = StreamingJobHarness(spark, tmp_path, UPDATES_SCHEMA, job)
    harness.deliver([{"update_id": 1, "changed_at": 0}] * 50_000)
    query = harness.job().start(availableNow=True)
    query.awaitTermination()
    dropped_counts = [
        op.customMetrics.get("numDroppedDuplicateRows", 0)
        for op in query.lastProgress.stateOperators
    ]
    assert 0 < sum(dropped_counts) < 10
    assert harness.job().result().count() == 1


def test_duplicate_key_monitor_limits_shuffle_bytes_per_key(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, pupils.GRADEBOOK_SCHEMA, RepeatedKeys
    )
    n_keys = 20_000
    harness.deliver(
        [
            {"row_id": row_id, "school": str(min(row_id, n_keys))}
            for row_id in range(1, 25_001)
        ]
    )
    with recorded_tasks(spark) as tasks:
        duplicates_df = harness.job().catch_up()
    assert_rows(duplicates_df.drop("student_key"), [(n_keys, 25_000, 5_000)])
    assert 0 < sum(task.shuffled_bytes for task in tasks) < 35 * n_keys


def test_null_values_and_duplicate_rows_are_stored_under_hex_keys(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, pupils.GRADEBOOK_SCHEMA, RepeatedKeys
    )
    harness.deliver([])
    assert harness.job().catch_up().dtypes[0] == ("student_key", "string")
    harness.deliver(
        [
            {"row_id": 1},
            {"row_id": 1},
            {"school": "A|", "sex": ""},
            {"row_id": 2, "school": ""},
        ]
    )
    harness.job().catch_up()
    harness.deliver(
        [
            {"row_id": 3, "school": "nan", "g1": float("nan")},
            {"school": "A", "sex": "|"},
        ]
    )
    all_null_key, delimiter_key = (
        md5(prefix + b"|nan" * 6).hexdigest() for prefix in (b"nan|nan", b"A||")
    )
    expected = [(all_null_key, 1, 3, 2), (delimiter_key, None, None, 1)]
    assert_rows(harness.job().catch_up(), expected)
    assert_rows(
        spark.read.parquet(str(tmp_path / "job" / "groups")).drop("bucket"), expected
    )


def test_resuming_from_hex_key_state_preserves_counts(spark, tmp_path):
    class HexKeyMonitor(RunningAggregate):
        keys, revision = RepeatedKeys.keys, RepeatedKeys.revision

        def transform(self, df):
            aggs = (
                "min(row_id) AS first_row_id",
                "max(row_id) AS last_row_id",
                "count(*) - 1 AS n_repeats",
            )
            counts_df = df.groupBy(
                row_key(df, pupils.STUDENT_KEY).alias("student_key")
            ).agg(*map(F.expr, aggs))
            return counts_df.filter("n_repeats > 0")

    job_classes = iter([HexKeyMonitor, RepeatedKeys])
    harness = StreamingJobHarness(
        spark, tmp_path, pupils.GRADEBOOK_SCHEMA, lambda *args: next(job_classes)(*args)
    )
    harness.deliver([(1, "A"), (2, "B"), (3, "B")])
    harness.job().catch_up()
    harness.deliver([(4, "A"), (5, "B")])
    assert_rows(harness.job().catch_up().drop("student_key"), [(1, 4, 1), (2, 5, 2)])


def test_gold_upsert(spark, odd_dir, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        UPDATES_SCHEMA,
        lambda *args: GoldUpsert(load_gradebook(spark, odd_dir), *args),
    )
    result_df = harness.deliver_unsteadily(read_table_rows(odd_dir, "grade_updates"))
    assert_result_matches_statement(result_df, streams.STREAM_GOLD_UPSERT_SQL, odd_dir)
    assert_stored_as_gold(result_df, tmp_path)
    assert_rows(
        harness.job().quarantined(),
        collect_tuples(
            get_rejected_updates(load_table(spark, odd_dir, "grade_updates"))
        ),
    )


def test_top_pupils(spark, odd_dir, tmp_path):
    gold_df = load_gradebook(spark, odd_dir)
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        UPDATES_SCHEMA,
        lambda *args: TopPupils(gold_df, *args, reserve=14),
    )
    result_df = harness.deliver_unsteadily(read_table_rows(odd_dir, "grade_updates"))
    assert_result_matches_statement(result_df, streams.STREAM_TOP_PUPILS_SQL, odd_dir)


def test_top_pupils_promotes_rows_outside_reserve_when_top_grades_drop(spark, tmp_path):
    rows = [
        {"row_id": rank, "subject": "Math", "g3": 100.0 - rank} for rank in range(40)
    ]
    gold_df = make_df(spark, rows, pupils.GRADEBOOK_SCHEMA)
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        UPDATES_SCHEMA,
        lambda *args: TopPupils(gold_df, *args, reserve=12),
    )

    def zero_grades_and_get_top_ids(row_ids):
        harness.deliver(
            [
                {**rows[row_id], "update_id": row_id, "changed_at": 0, "g3": 0.0}
                for row_id in row_ids
            ]
        )
        return [row.row_id for row in harness.job().catch_up().orderBy("rk").collect()]

    assert zero_grades_and_get_top_ids([39]) == list(range(10))
    assert zero_grades_and_get_top_ids([0, 12]) == list(range(1, 11))
    assert zero_grades_and_get_top_ids([1, 2, 3]) == [*range(4, 12), 13, 14]


def test_file_ingest(spark, odd_dir, tmp_path):
    result_df = StreamingJobHarness(
        spark, tmp_path, FILES_SCHEMA, FileIngest
    ).deliver_unsteadily(read_table_rows(odd_dir, "landing_files"))
    assert_rows(result_df, collect_tuples(streams.stream_file_ingest(spark, odd_dir)))
    assert_stored_as_gold(result_df, tmp_path)


def test_header_only_file_replaces_upload_and_malformed_file_is_quarantined(
    spark, tmp_path
):
    def make_upload(file_id, delivery, content):
        return file_id, delivery, "legacy", "student-mat.csv", None, content

    harness = StreamingJobHarness(spark, tmp_path, FILES_SCHEMA, FileIngest)
    harness.deliver([make_upload(1, 1, b"school\nA"), make_upload(2, 2, b"school\nB")])
    # The second file deliberately contains an unterminated quote.
    harness.deliver([make_upload(3, 1, b"school\n"), make_upload(4, 2, b'school\n"C')])
    assert_rows(harness.job().catch_up().select("file_id", "school"), [(2, "B")])
    assert_rows(
        harness.job().quarantined().select("file_id", "status"), [(4, "open_quote")]
    )


def test_merge_rewrites_only_affected_buckets_and_recovers_from_partial_write(
    spark, tmp_path
):
    schema = "key bigint, n bigint"
    tables = BucketedTables(
        spark,
        str(tmp_path),
        {"counts": schema},
        id_bucket("key", neighbours=10, n_buckets=4),
    )
    tables.fill("counts", make_df(spark, [(1, 0), (2, 0), (11, 0), (21, 0)], schema))
    unaffected_files = sorted((tmp_path / "counts" / "bucket=2").iterdir())

    def merge(batch_id):
        changes_df = make_df(spark, [(1, 0), (11, 0)], schema)
        tables.merge(
            batch_id,
            changes_df,
            lambda df: [df.filter("key <> 11").selectExpr("key", "n + 1 AS n")],
        )

    merge(0)
    # Simulate a crash after deleting a bucket's old rows but before moving the new ones into place.
    write_parquet(make_df(spark, [], schema), str(tmp_path / "counts" / "bucket=0"))
    merge(0)
    assert_rows(tables.read("counts"), [(1, 1), (2, 1), (21, 0)])
    merge(1)
    assert_rows(tables.read("counts"), [(1, 2), (2, 2), (21, 0)])
    assert sorted((tmp_path / "counts" / "bucket=2").iterdir()) == unaffected_files
