"""Test requirements for running on a cluster: skew handling, efficient query plans and correctness under retries."""

import re
import tracemalloc
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.errors import GradeworksError
from gradeworks.models.training import encode_levels
from gradeworks.operators import skew
from gradeworks.operators.joins import (
    broadcast_if_small,
    join_lookup,
    join_many_to_many,
)
from gradeworks.operators.ranking import with_row_number, top_k
from gradeworks.operators.windows import (
    lead_value,
    lag_value,
    running_total,
    with_first_and_count,
    with_window_columns,
)
from gradeworks.plans.cleaning import clean_table, build_clean_table
from gradeworks.plans.gold import with_gold_types
from gradeworks.plans.kpis import export_kpis
from gradeworks.plans.quality import run_quality_checks
from gradeworks.plans.report import publish_report
from gradeworks.plans.rules import check_rows
from gradeworks.queries import cleaning, history, ingestion, kpis, quality
from gradeworks.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from gradeworks.sources import delimited
from gradeworks.sources.delimited import CheckedFiles
from gradeworks.sources.parquet import load_gradebook, load_table
from gradeworks.storage import materialize, shared_folder, new_work_folder
from tests.support.frames import assert_rows, make_df, settings, collect_tuples

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark, tiny_limits):
    """Yield a DataFrame where a third of the rows have a null key and tied scores, with broadcasts disabled."""
    with settings(spark, {MAX_GROUP_ROWS: "300"}):
        key_expr = "if(id % 3 = 0, NULL, id % 1000) AS key"
        yield spark.range(0, ROW_COUNT, 1, 8).selectExpr(
            "id", key_expr, "if(id % 3 = 0, 1, id % 7) AS score"
        )


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def assert_not_skewed(df, rows="key IS NULL"):
    """Assert that every partition holds less than half of the rows matching the `rows` predicate."""
    materialized_df = materialize(df.withColumn("task", F.spark_partition_id()))
    partition_counts = [
        count
        for _, count in materialized_df.filter(rows).groupBy("task").count().collect()
    ]
    assert max(partition_counts) < sum(partition_counts) / 2


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000"])
def test_split_skewed_groups_with_too_many_hot_keys_to_collect(
    spark, skewed, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "_MAX_FETCHED_GROUPS", 0)
    with settings(spark, {MAX_BROADCAST_BYTES: broadcast_bytes}):
        regular_df, hot_key_df = skew.split_skewed_groups(skewed, ["key"])
    assert_rows(hot_key_df, collect_tuples(skewed.filter("key IS NULL")))
    assert_rows(regular_df, collect_tuples(skewed.dropna()))


def test_row_number_distributes_large_ties_across_partitions(skewed):
    numbered_df = with_row_number(skewed, ["key"], ["score"], "id")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("score"), "id")
    )
    assert_rows(numbered_df, collect_tuples(skewed.withColumn("rk", row_number)))
    assert_not_skewed(numbered_df)


@pytest.mark.parametrize("groups", [["key"], []])
def test_window_functions_are_correct_across_partition_boundaries(skewed, groups):
    actual_df = with_window_columns(
        skewed,
        groups,
        ["id"],
        a=running_total("score"),
        b=lag_value("key"),
        c=lead_value("id"),
    )
    window = Window.partitionBy(*groups).orderBy("id")
    expected_df = skewed.select(
        "*",
        F.sum("score").over(window),
        F.lag("key").over(window),
        F.lead("id").over(window),
    )
    assert_rows(actual_df, collect_tuples(expected_df))
    assert_not_skewed(actual_df)


def test_top_k_above_window_group_limit_threshold(spark, skewed):
    expected = collect_tuples(top_k(skewed, ["key"], [F.desc("id")], 15))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert_rows(top_k(skewed, ["key"], [F.desc("id")], 15), expected)


def test_with_first_and_count_avoids_hot_key_skew(skewed):
    actual_df = with_first_and_count(skewed, ["key"], "id", "first", "n")
    window = Window.partitionBy("key")
    assert_rows(
        actual_df,
        collect_tuples(
            skewed.select("*", F.min("id").over(window), F.count("*").over(window))
        ),
    )
    assert_not_skewed(actual_df)


def test_join_lookup_salts_hot_key_when_too_large_to_broadcast(skewed):
    lookup_df = skewed.groupBy("key").count().filter("key IS NULL OR key < 500")
    expected_count = F.when(
        F.expr("key IS NULL OR key < 500"), F.count("*").over(Window.partitionBy("key"))
    )
    actual_df = join_lookup(skewed, lookup_df, ["key"])
    assert_rows(actual_df, collect_tuples(skewed.select("*", expected_count)))
    assert_not_skewed(actual_df)


@pytest.mark.parametrize("hot_side", [0, 1])
def test_join_many_to_many_distributes_hot_key_across_partitions(
    spark, skewed, hot_side
):
    sides = [
        skewed if side == hot_side else skewed.filter("id < 10") for side in (0, 1)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        pairs_df = join_many_to_many(*sides, ["key"])
        assert pairs_df.filter("key IS NULL").count() == 4 * ROW_COUNT // 3
        assert_not_skewed(pairs_df)


def test_large_file_is_parsed_in_parallel(spark, tiny_limits):
    upload_df = make_df(spark, [(b"g1\n" + b"12\n" * ROW_COUNT,)], "file_bytes binary")
    assert_not_skewed(
        CheckedFiles.of(upload_df, block_bytes=3000).records([], ["g1"]),
        rows="g1 = '12'",
    )


def test_large_file_validation_has_low_peak_memory():
    content = b"g1;reason\n" + b'12;"home and more"\n' * 3_000_000
    tracemalloc.start()
    n_blocks = sum(
        1 for _ in delimited._iter_block_rows(content, ";", delimited.BLOCK_BYTES)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_blocks > 50 and peak_bytes < len(content) / 2


@pytest.mark.parametrize(
    "table, job, most_scans",
    [
        ("gradebook", lambda df, output_dir: publish_report(df, output_dir, "1"), 3),
        ("gradebook", lambda df, output_dir: export_kpis(df, output_dir, "1"), 2),
        (
            "gradebook",
            lambda df, output_dir: run_quality_checks(
                df, output_dir, "1", uniqueness=True
            ),
            3,
        ),
        ("unified_rows", clean_table, 1),
    ],
    ids=["report", "kpis", "uniqueness", "cleaning"],
)
def test_job_stays_within_input_scan_limit(
    spark, small_dir, tmp_path, table, job, most_scans
):
    df = load_table(spark, small_dir, table)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(df.mapInArrow(count_rows, df.schema), str(tmp_path))
    assert 0 < rows_read.value <= most_scans * df.count()


@pytest.mark.parametrize(
    "letters, join", [(10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]
)
def test_broadcast_depends_on_measured_size_in_bytes(spark, plan, letters, join):
    lookup_df = spark.range(20).select(
        "id", F.struct(F.repeat(F.lit("x"), letters).alias("text")).alias("entry")
    )
    with settings(spark, {MAX_BROADCAST_BYTES: "50000"}):
        assert join in plan(spark.range(100).join(broadcast_if_small(lookup_df), "id"))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan):
    avg_plan = plan(kpis.kpi_group_avg(spark, small_dir))
    assert "ReadSchema: struct<school:string,g3:double,subject:string>" in avg_plan
    assert "partial_avg" in avg_plan
    assert "EqualTo(section,percentiles_g3)" in plan(
        history.section_slice(spark, small_dir)
    )
    assert "EqualTo(run_ts," in plan(history.validate_report(spark, small_dir))


def test_snapshot_read_uses_partition_pruning(spark, odd_dir, plan):
    snapshot_df = history.snapshot_sink(spark, odd_dir).filter(
        "run_ts = '20250101_000050'"
    )
    assert re.search(
        r"PartitionFilters: \[.*run_ts.*20250101_000050", plan(snapshot_df)
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir, plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(kpis.top_k_per_group(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.dq_domain_check,
        lambda spark, data_dir: build_clean_table(
            load_table(spark, data_dir, "unified_rows")
        ),
        lambda spark, data_dir: with_gold_types(
            ingestion.csv_encoding_fallback(spark, data_dir)
        ),
        lambda spark, data_dir: check_rows(
            load_gradebook(spark, data_dir), uniqueness=True
        ).failing(),
        lambda spark, data_dir: encode_levels(
            load_gradebook(spark, data_dir), [*pupils.CATEGORIES, *pupils.RANGES]
        ),
    ],
    ids=["domains", "cleaning", "typing", "uniqueness", "levels"],
)
def test_wide_plan_codegen_stays_within_jit_method_size_limit(
    spark, small_dir, plan, query
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan(query(spark, small_dir), "codegen")
        )
    assert max(map(int, method_sizes)) <= 8000


def fail_first_task_attempt(df):
    """Return the same rows, making each task fail at the end of its first attempt and succeed on retry."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def test_task_retries_do_not_change_rows_or_counts(spark, odd_dir, skewed, tmp_path):
    unified_df = load_table(spark, odd_dir, "unified_rows")
    result = clean_table(fail_first_task_attempt(unified_df), str(tmp_path))
    assert_rows(result.clean, collect_tuples(build_clean_table(unified_df)))
    assert result.counts == cleaning.cleaning_audit(spark, odd_dir).first().asDict()
    running_total_df = with_window_columns(
        fail_first_task_attempt(skewed), [], ["id"], position=running_total(F.lit(1))
    )
    assert_rows(
        running_total_df.select("id", "position"),
        [(i, i + 1) for i in range(ROW_COUNT)],
    )


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in new_work_folder(spark, "anything")
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(GradeworksError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
