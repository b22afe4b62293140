"""Gold table jobs keep shuffle volume and memory use low, even when lookups are too large to broadcast."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.operators.key_filter import MAY_MATCH_COLUMN, KeyFilter
from gradeworks.plans import corrections, periods
from gradeworks.plans.quality import run_quality_checks
from gradeworks.session import MAX_BROADCAST_BYTES
from gradeworks.sources.gold import read_gold, write_by_subject
from gradeworks.sources.parquet import write_parquet
from gradeworks.streaming.corrections import GoldUpsert
from gradeworks.streaming.job import read_stream
from tests.support.frames import assert_rows, make_df, settings
from tests.support.metrics import recorded_tasks

N_ROWS = 30_000
# Every third row targeted by the updates is withdrawn. The last six IDs do not exist in gold yet.
TARGET_ROW_IDS = range(0, N_ROWS + 600, 100)
EXPECTED_ROW_COUNT = N_ROWS - 100 + 4


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with settings(
        spark,
        {MAX_BROADCAST_BYTES: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    pupil = {
        "age": 16.0,
        "absences": 0.0,
        "g1": 10.0,
        "g2": 10.0,
        "g3": 10.0,
        "health": 3,
    }
    template_df = make_df(spark, [pupil], pupils.GOLD_FIELDS).drop("school", "subject")
    key_exprs = (
        "id AS row_id",
        "string(id) AS school",
        "if(id % 2 = 0, 'Math', 'Portuguese') AS subject",
    )
    df = (
        spark.range(0, N_ROWS, 1, 2)
        .selectExpr(*key_exprs)
        .crossJoin(F.broadcast(template_df))
    )
    return write_parquet(df, str(tmp_path_factory.mktemp("gold")))


@pytest.fixture
def updates(spark):
    values = {
        "changed_at": datetime(2024, 12, 1),
        "school": "A",
        "subject": "Math",
        "g3": 15.0,
    }
    rows = [
        {"update_id": row_id, "row_id": row_id, "withdrawn": row_id % 3 == 0, **values}
        for row_id in TARGET_ROW_IDS
    ]
    return make_df(spark, rows, corrections.UPDATES_SCHEMA)


@pytest.mark.parametrize(
    "key", ["id", "xxhash64(id)", "struct(string(id) AS path, id % 7 AS record_no)"]
)
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, key):
    df = spark.range(N_ROWS).selectExpr(f"{key} AS key", "id % 100 = 0 AS is_listed")
    candidates = (
        KeyFilter.of(df.filter("is_listed"), "key")
        .mark(df, "key")
        .filter(MAY_MATCH_COLUMN)
        .collect()
    )
    assert sum(row.is_listed for row in candidates) == N_ROWS // 100
    assert len(candidates) < N_ROWS / 20


def test_close_period_avoids_full_shuffle(spark, gold, updates, tmp_path):
    with recorded_tasks(spark) as tasks:
        result = periods.close_period(
            gold.withColumn("school", F.lit("A")),
            updates,
            str(tmp_path),
            "20250101_000000",
        )
    assert (
        result.gold_rows,
        result.rows_added,
        result.rows_removed,
        result.rows_changed,
    ) == (EXPECTED_ROW_COUNT, 4, 100, 200)
    assert 0 < sum(task.shuffled for task in tasks) < N_ROWS / 3


def test_close_period_scans_gold_at_most_six_times(spark, gold, updates, tmp_path):
    with recorded_tasks(spark) as tasks:
        periods.close_period(
            gold.withColumn("school", F.lit("A")),
            updates,
            str(tmp_path),
            "20250101_000000",
        )
    assert N_ROWS < sum(task.read for task in tasks) < 6.1 * N_ROWS


def test_upsert_uses_one_join_for_gold_and_withdrawn_rows(
    spark, gold, updates, tmp_path
):
    with recorded_tasks(spark) as tasks:
        merged_df = corrections.upsert_gold(gold, updates, str(tmp_path), "1").gold
    assert merged_df.count() == EXPECTED_ROW_COUNT
    assert_rows(
        corrections.read_withdrawn_rows(spark, str(tmp_path / "gold")).select("row_id"),
        zip(TARGET_ROW_IDS[::3]),
    )
    assert 0 < sum(task.shuffled for task in tasks) < N_ROWS / 5
    assert sum(task.read for task in tasks) < 2.5 * N_ROWS


@pytest.mark.parametrize("id_type", ["bigint", "int"])
def test_gold_as_of_avoids_shuffling_uncorrected_rows(spark, gold, updates, id_type):
    null_or_duplicate_id = F.expr(
        "CASE WHEN row_id = 2 THEN 100 WHEN row_id % 2 = 0 THEN row_id END"
    ).cast(id_type)
    with recorded_tasks(spark) as tasks:
        as_of_df = corrections.gold_as_of(
            gold.withColumn("row_id", null_or_duplicate_id),
            updates,
            "2025-01-01 00:00:00",
        )
        assert_rows(
            as_of_df.groupBy("g3", "health").count(),
            [(10.0, 3, N_ROWS - 301), (15.0, 3, 201), (15.0, None, 4)],
        )
    assert 0 < sum(task.shuffled for task in tasks) < N_ROWS / 5


def test_uniqueness_check_shuffles_all_keys_but_few_full_rows(spark, gold, tmp_path):
    invalid_exprs = {
        "school": F.expr("string(row_id - int(row_id % 100 = 2) * 2)"),
        "g1": F.expr("if(row_id = 7, 21, g1)"),
    }
    with recorded_tasks(spark) as tasks:
        result = run_quality_checks(
            gold.withColumns(invalid_exprs), str(tmp_path), "1", uniqueness=True
        )
    failed_df = spark.read.parquet(result.detail_path).select(
        "row_id", "check_unique_student_key"
    )
    assert_rows(
        failed_df, [(7, True), *((row_id, False) for row_id in range(2, N_ROWS, 100))]
    )
    assert result.total_rows == N_ROWS
    assert 0 < sum(task.shuffled for task in tasks) < 1.2 * N_ROWS


def test_streaming_upsert_shuffles_only_for_bucketing_and_copies_without_sorting(
    spark, gold, updates, tmp_path
):
    write_parquet(updates, str(tmp_path / "updates"))
    stream_df = read_stream(
        spark, str(tmp_path / "updates"), corrections.UPDATES_SCHEMA
    )
    with recorded_tasks(spark) as tasks:
        current_df = GoldUpsert(gold, stream_df, str(tmp_path / "live")).catch_up()
    assert current_df.count() == EXPECTED_ROW_COUNT
    assert {task.memory for task in tasks if task.read and task.written} == {0}
    assert sum(task.shuffled for task in tasks) < 2.2 * N_ROWS


def test_write_by_subject_does_not_buffer_rows(spark, gold, tmp_path):
    with recorded_tasks(spark) as tasks:
        write_by_subject(gold, str(tmp_path))
    counts_df = read_gold(spark, str(tmp_path)).groupBy("subject").count()
    assert_rows(counts_df, [(subject, N_ROWS // 2) for subject in pupils.SUBJECTS])
    assert {task.memory for task in tasks if task.written} == {0}
