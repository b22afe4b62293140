"""Test one-to-one matching and clustering against brute-force pairwise reference implementations."""

from itertools import combinations, product
from random import Random

import pytest

from gradeworks import pupils
from gradeworks.operators.assignment import match_one_to_one
from gradeworks.operators.components import connected_components
from gradeworks.plans.matching import TIE_BREAK_COLUMNS, count_pairs
from gradeworks.queries import matching
from gradeworks.session import MAX_GROUP_ROWS
from gradeworks.sources.parquet import load_table
from tests.support.frames import (
    assert_rows,
    make_df,
    settings,
    read_table_rows,
    collect_tuples,
)


def count_differing_columns(left_row, right_row, columns):
    return sum(left_row[name] != right_row[name] for name in columns)


def greedy_match_by_distance(left, right, join_keys, compare_columns):
    candidates = [
        (
            count_differing_columns(left_row, right_row, compare_columns),
            left_row["row_id"],
            right_row["row_id"],
            left_row["school"],
        )
        for left_row, right_row in product(left, right)
        if not count_differing_columns(left_row, right_row, join_keys)
    ]
    matched_ids = set()
    for distance, left_id, right_id, school in sorted(candidates):
        if matched_ids.isdisjoint(pair_ids := {("left", left_id), ("right", right_id)}):
            matched_ids |= pair_ids
            yield left_id, right_id, school, distance


def compute_reference_clusters(data_dir):
    tables = {
        subject: read_table_rows(data_dir, f"{subject.lower()}_rows")
        for subject in pupils.SUBJECTS
    }
    rows = {
        (subject, row["row_id"]): row
        for subject, table in tables.items()
        for row in table
    }
    clusters = {member: {member} for member in rows}
    for (key_a, a), (key_b, b) in combinations(rows.items(), 2):
        if (
            a["school"] is not None
            and a["school"] == b["school"]
            and count_differing_columns(a, b, pupils.MATCH_KEY) <= 1
        ):
            merged = clusters[key_a] | clusters[key_b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (*member, *min(cluster), len(cluster)) for member, cluster in clusters.items()
    ]


@pytest.fixture(params=["odd_dir", "small_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_one_to_one_matching(spark, data_dir):
    sides = read_table_rows(data_dir, "math_rows"), read_table_rows(
        data_dir, "portuguese_rows"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        expected = greedy_match_by_distance(*sides, pupils.MATCH_KEY, TIE_BREAK_COLUMNS)
        assert_rows(matching.one_to_one_matching(spark, data_dir), expected)


def test_matching_is_exact_for_oversized_groups(spark, tiny_limits):
    rng = Random(0)
    compare_columns = ["a", "b", "c", "d"]

    def make_random_rows(school, count):
        return [
            (school, *rng.choices([None, 1, 2], k=len(compare_columns)))
            for _ in range(count)
        ]

    def assign_row_ids(rows):
        ids = rng.sample(range(-100, 900), len(rows))
        return [
            dict(zip(["row_id", "school", *compare_columns], (row_id, *row)))
            for row_id, row in zip(ids, rows)
        ]

    left = assign_row_ids(
        make_random_rows("both", 24)
        + make_random_rows("few left", 3)
        + make_random_rows(None, 60)
        + [("copies", 1, 1, 1, 1)] * 20
    )
    right = assign_row_ids(
        make_random_rows("both", 30)
        + make_random_rows("few left", 70)
        + make_random_rows(None, 5)
        + make_random_rows("alone", 20)
    )
    duplicates = assign_row_ids([("copies", 2, 2, 1, 1), ("copies", 1, 1, 2, 2)] * 8)
    right += [{**row, "row_id": row["row_id"] + 1000} for row in duplicates]
    schema = "row_id bigint, school string, a bigint, b bigint, c bigint, d bigint"
    dfs = [make_df(spark, rows, schema) for rows in (left, right)]
    pairs_df = match_one_to_one(*dfs, ["school"], compare_columns, "row_id", ["school"])
    assert_rows(
        pairs_df, greedy_match_by_distance(left, right, ["school"], compare_columns)
    )


def test_job_count_grows_sublinearly_with_hot_key_size(spark):
    rng = Random(0)
    compare_columns = list("abcdefghijkl")
    job_counts = {}
    schema = ", ".join(
        [
            "row_id bigint",
            "school string",
            *(f"{name} bigint" for name in compare_columns),
        ]
    )

    def make_hot_key_rows(count):
        records = (
            {name: rng.randrange(4) for name in compare_columns} for _ in range(count)
        )
        return [
            {"row_id": row_id, "school": "hot", **record}
            for row_id, record in enumerate(records)
        ]

    for count in (150, 600):
        sides = make_hot_key_rows(count), make_hot_key_rows(count)
        spark.sparkContext.addJobTag(tag := f"hot-{count}")
        with settings(spark, {MAX_GROUP_ROWS: "50"}):
            dfs = [make_df(spark, rows, schema) for rows in sides]
            pairs_df = match_one_to_one(
                *dfs, ["school"], compare_columns, "row_id", ["school"]
            )
        spark.sparkContext.removeJobTag(tag)
        job_counts[count] = len(
            spark.sparkContext._jsc.sc().statusTracker().getJobIdsForTag(tag)
        )
        assert_rows(
            pairs_df, greedy_match_by_distance(*sides, ["school"], compare_columns)
        )
    assert job_counts[600] < min(3 * job_counts[150], 120)


def test_pupil_link_clusters(spark, data_dir):
    assert_rows(
        matching.pupil_link_clusters(spark, data_dir),
        compute_reference_clusters(data_dir),
    )


def test_pupil_link_clusters_with_oversized_schools(spark, odd_dir, tiny_limits):
    assert_rows(
        matching.pupil_link_clusters(spark, odd_dir),
        compute_reference_clusters(odd_dir),
    )


def test_connected_components_handles_long_chains_and_stars(spark, tiny_limits):
    chain = range(150)
    star = range(200, 260)
    pair = range(300, 302)
    edges = (
        [(0, node, node + 1) for node in chain[:-1]]
        + [(0, star[0], node) for node in star[1:]]
        + [(1, *pair)]
    )
    components = {}
    for node, component in collect_tuples(
        connected_components(
            make_df(spark, edges, "block int, node bigint, other bigint")
        )
    ):
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        list(chain),
        list(star),
        list(pair),
    ]


def test_count_pairs_matches_join_row_count(spark, odd_dir):
    sides = [
        load_table(spark, odd_dir, name) for name in ("math_rows", "portuguese_rows")
    ]
    assert count_pairs(*sides) == matching.match_students(spark, odd_dir).count() > 1000
