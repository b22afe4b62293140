"""Tests that approximate queries stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from gradeworks import pupils
from gradeworks.operators.quality import estimate_quality_status
from gradeworks.plans.report import REPORT_PERCENTILES
from gradeworks.plans.rules import check_rows
from gradeworks.queries import analytics, quality
from gradeworks.sources.parquet import load_gradebook
from tests.support.frames import read_table_rows, collect_tuples


@pytest.fixture(scope="module", params=["odd_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def gold(data_dir):
    return read_table_rows(data_dir, "gradebook")


def test_approx_percentiles_are_within_rank_error(spark, data_dir, gold):
    groups = defaultdict(list)
    for row in gold:
        if row["g3"] is not None and math.isfinite(row["g3"]):
            groups[False, row["school"], row["subject"]].append(row["g3"])
            groups[True, None, row["subject"]].append(row["g3"])
    actual = collect_tuples(analytics.approx_grade_percentiles(spark, data_dir))
    assert Counter(row[:4] for row in actual) == Counter(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in actual:
        values, n, estimates = groups[row[:3]], row[3], row[4:]
        assert [min(values), *estimates, max(values)] == sorted(
            [min(values), *estimates, max(values)]
        )
        for quantile, estimate in zip(REPORT_PERCENTILES.values(), estimates):
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.01) * n + 1
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.01) * n - 1
            )


def test_approx_distinct_keys_are_within_error_bounds(spark, data_dir, gold):
    groups = defaultdict(list, {(True, None): []})
    for row in gold:
        key = tuple(
            row[name] if row[name] == row[name] else None for name in pupils.STUDENT_KEY
        )
        groups[False, row["school"]].append(key)
        groups[True, None].append(key)
    actual = collect_tuples(analytics.approx_distinct_keys(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*group, len(keys)) for group, keys in groups.items()
    )
    for is_overall, school, total_rows, estimate in actual:
        exact = len(set(groups[is_overall, school]))
        assert estimate <= total_rows
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_frequent_values_are_within_error_bounds(spark, data_dir, gold):
    exact = Counter(
        (name, row[name])
        for row in gold
        for name in pupils.TEXT_COLUMNS
        if row[name] is not None
    )
    actual = {
        (name, value): count
        for name, value, count in collect_tuples(
            analytics.approx_frequent_values(spark, data_dir)
        )
    }
    assert actual.keys() >= {
        key for key, count in exact.items() if count >= 0.01 * len(gold)
    }
    for key, estimate in actual.items():
        assert exact[key] >= 0.005 * len(gold)
        assert abs(estimate - exact[key]) <= 0.005 * len(gold) + 1


def test_sampled_dq_estimate_is_accurate_and_deterministic(spark, medium_dir):
    exact = quality.dq_verdict(spark, medium_dir).first()
    sampled = quality.sampled_dq_estimate(spark, medium_dir).first()
    assert sampled.total_rows == exact.total_rows
    assert abs(sampled.sample_rows - 0.1 * exact.total_rows) <= 5 * math.sqrt(
        0.09 * exact.total_rows
    )
    assert abs(sampled.est_failed_ratio - exact.failed_ratio) <= 5 * math.sqrt(
        exact.failed_ratio / sampled.sample_rows
    )
    repartitioned_df = load_gradebook(spark, medium_dir).repartition(5)
    assert (
        estimate_quality_status(check_rows(repartitioned_df), "row_id", 0.1).first()
        == sampled
    )


def test_empty_sample_returns_null_estimate(spark, empty_dir):
    assert collect_tuples(quality.sampled_dq_estimate(spark, empty_dir)) == [
        (0, 0, 0, None, None)
    ]
