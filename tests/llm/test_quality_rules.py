"""Test rule counts against SQL and hand-computed values, and boosted trees on held-out and adversarial rows."""

import duckdb
import numpy as np
import pytest

from gradeworks.llm import queries
from gradeworks.llm.quality_rules import (
    BASE_COUNTS_SQL,
    COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from gradeworks.llm.trees import BoostingParams, fit_forest
from tests.llm.samples import (
    DOCS_SCHEMA,
    documents,
    make_labelled_corpus,
    make_edge_case_rows,
)
from tests.support.frames import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    make_df,
    collect_tuples,
)


@pytest.fixture(scope="module")
def forest(spark):
    labelled_df = make_df(
        spark,
        [*make_labelled_corpus(300, seed=0), (900, None, 0), (901, "x", None)],
        f"{DOCS_SCHEMA}, label int",
    )
    return fit_quality_rules(labelled_df, labelled_df, max_docs=250)


def test_query_matches_sql_on_sample_table(spark, small_dir):
    result_df = queries.quality_rules(spark, small_dir)
    assert_matches_sql(result_df.drop("kept", "tree_score"), BASE_COUNTS_SQL, small_dir)


def test_edge_case_rows_match_sql_and_preserve_extra_columns(spark, forest):
    rows = make_edge_case_rows()
    result_df = apply_quality_rules(documents(spark, rows, "kept", "N_WORDS"), forest)
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            arrow_table(
                [(index, text) for index, (_, text) in enumerate(rows)], DOCS_SCHEMA
            ),
        )
        expected = [
            (rows[index][0], *counts, "extra")
            for index, *counts in connection.sql(BASE_COUNTS_SQL).fetchall()
        ]
    assert_rows(result_df.select("doc_id", *COUNTS, "base_failed", "size"), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_base_rule_boundary_values(spark, forest):
    def make_distinct_words(count):
        return [f"w{index:02}" for index in range(count)]

    word_lists = [
        ["é#"] * copies + make_distinct_words(count)
        for copies, count in [(0, 19), (0, 20), (9, 21), (9, 20), (8, 12)]
    ]
    result_df = apply_quality_rules(
        documents(spark, enumerate(map(" ".join, word_lists))), forest
    )
    expected = [
        (0, 19, 57, 0, 0, 0, True),
        (1, 20, 60, 0, 0, 0, False),
        (2, 30, 81, 9, 0, 9, False),
        (3, 29, 78, 9, 0, 9, True),
        (4, 20, 52, 8, 0, 0, False),
    ]
    assert_rows(result_df.select("doc_id", *COUNTS, "base_failed"), expected)


def test_trees_reject_unseen_junk_that_passes_base_rules(spark, forest):
    result_df = apply_quality_rules(
        make_df(spark, make_labelled_corpus(200, seed=1), f"{DOCS_SCHEMA}, label int"),
        forest,
    )
    assert set(collect_tuples(result_df.select("label", "base_failed", "kept"))) == {
        (0, False, False),
        (1, False, True),
    }


def test_only_base_rules_reject_without_labels(spark):
    empty_df = make_df(spark, [], f"{DOCS_SCHEMA}, label int")
    untrained_model = fit_quality_rules(empty_df, empty_df)
    assert apply_quality_rules(empty_df, untrained_model).isEmpty()
    assert (
        apply_quality_rules(documents(spark, make_edge_case_rows()), untrained_model)
        .filter("kept = base_failed")
        .isEmpty()
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, (3000, 2))
    labels = (np.sin(3 * features[:, 0]) + features[:, 0] * features[:, 1] > 0).astype(
        int
    )
    grid = np.stack(
        np.meshgrid(np.linspace(-4, 4, 200), np.linspace(-4, 4, 30)), axis=-1
    ).reshape(-1, 2)

    def compute_min_score_step(constraints):
        scores = (
            fit_forest(features, labels, constraints, BoostingParams())
            .probability(grid)
            .reshape(30, 200)
        )
        assert scores.std(axis=1).max() > 0.1
        return (direction * np.diff(scores)).min()

    assert compute_min_score_step([direction, 0]) >= -1e-12
    assert compute_min_score_step([0, 0]) < -0.01


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    labels = (features[:, 0] > 0.2) ^ (features[:, 1] > -0.3)
    model = fit_forest(
        features[:3000], labels[:3000].astype(int), [0, 0, 0], BoostingParams()
    )
    assert ((model.probability(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.96
