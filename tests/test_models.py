"""Test the models against reference solutions, held-out metrics and known synthetic effects."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.models import (
    early_warning,
    importance,
    plausibility,
    regression,
    segments,
)
from gradeworks.queries import models
from gradeworks.sources.parquet import load_gradebook, table_path
from tests.support.frames import assert_rows, make_df, collect_tuples
from tests.support.odd_tables import make_valid_pupil


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_valid_rows(data_dir, *columns):
    pdf = (
        pd.read_parquet(table_path(data_dir, "gradebook"))
        .set_index("row_id")
        .sort_index()
    )
    return pdf[
        np.all([pdf[name].between(*pupils.RANGES[name]) for name in columns], axis=0)
    ]


def to_pandas_by_row_id(df):
    return df.toArrow().to_pandas().set_index("row_id").sort_index()


def make_synthetic_gold(spark, n_rows, get_overrides):
    rng = Random(0)
    rows = [
        {
            **(pupil := make_valid_pupil(rng)),
            "row_id": row_id,
            **get_overrides(row_id, pupil),
        }
        for row_id in range(n_rows)
    ]
    return make_df(spark, rows, pupils.GRADEBOOK_SCHEMA)


def roc_auc(scores, labels):
    n_pos = labels.sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_value_added_matches_penalised_least_squares(spark, data_dir):
    pdf = (
        load_valid_rows(data_dir, "g1", "g3")
        .dropna(subset="school")
        .query("subject in @pupils.SUBJECTS")
    )
    school_dummies = pd.get_dummies(pdf.school)
    intake_dummies = pd.get_dummies(pdf.subject + pdf.g1.astype(int).astype(str))
    n_schools = school_dummies.shape[1]
    design = np.vstack(
        [
            np.hstack([school_dummies, intake_dummies]),
            np.sqrt(10) * np.eye(n_schools, n_schools + intake_dummies.shape[1]),
        ]
    )
    effects = np.linalg.lstsq(design, np.append(pdf.g3, np.zeros(n_schools)))[0]
    expected = [
        (school, len(grades), grades.mean(), pdf.g3.mean() + effect)
        for (school, grades), effect in zip(pdf.groupby("school").g3, effects)
    ]
    assert_rows(models.school_value_added(spark, data_dir), expected)


def test_regression_matches_least_squares_on_train_split(spark, data_dir, tmp_path):
    gold_df = load_gradebook(spark, data_dir)
    predictions_df = regression.predict_final_grades(gold_df, str(tmp_path))
    actual = to_pandas_by_row_id(predictions_df)
    rmse_by_subject = regression.compute_test_rmse(predictions_df)
    valid_pdf = load_valid_rows(data_dir, *regression.FEATURES).query(
        "subject in @pupils.SUBJECTS"
    )
    assert actual.index.equals(valid_pdf.index)
    for subject, group in valid_pdf.groupby("subject"):
        split = np.select(
            [~group.g3.between(0, 20), group.index % 5 == 0],
            ["unlabelled", "test"],
            "train",
        )
        design = group[list(regression.FEATURES)].assign(intercept=1.0)
        expected = (
            design
            @ np.linalg.lstsq(design[split == "train"], group.g3[split == "train"])[0]
        )
        assert list(actual.data_split[group.index]) == list(split)
        np.testing.assert_array_equal(
            actual.g3[group.index], group.g3.where(split != "unlabelled")
        )
        np.testing.assert_allclose(
            actual.predicted_g3[group.index], expected, atol=1e-9
        )
        assert rmse_by_subject[subject] == pytest.approx(
            np.sqrt(np.square(expected - group.g3)[split == "test"].mean())
        )
    loaded_model = regression.GradeRegression.load(spark, str(tmp_path))
    rescored_pdf = to_pandas_by_row_id(
        gold_df.select("row_id", loaded_model.prediction().alias("predicted_g3"))
    )
    assert rescored_pdf.predicted_g3[actual.index].equals(actual.predicted_g3)


@pytest.mark.parametrize(
    "change", [lambda pupil: {"failures": 0}, lambda pupil: {"g2": 20 - pupil["g1"]}]
)
def test_regression_predicts_null_for_rank_deficient_subject(spark, change, tmp_path):
    gold_df = make_synthetic_gold(
        spark,
        100,
        lambda _, pupil: change(pupil) if pupil["subject"] == pupils.MATH else {},
    )
    actual = to_pandas_by_row_id(
        regression.predict_final_grades(gold_df, str(tmp_path))
    )
    assert actual.predicted_g3.isna().equals(actual.subject == pupils.MATH)


def test_risk_model_is_comparable_to_g1_baseline_on_test_split(
    spark, small_dir, tmp_path
):
    gold_df = load_gradebook(spark, small_dir)
    scored_df = early_warning.estimate_risks(gold_df, str(tmp_path))
    pdf = to_pandas_by_row_id(scored_df).join(
        load_valid_rows(small_dir, "g1").g1, how="outer"
    )
    assert pdf.fail_risk.between(0, 1).all() and pdf.g1.notna().all()
    train = pdf[pdf.data_split == "train"]
    test = pdf[pdf.data_split == "test"]
    metrics = {
        "roc_auc": roc_auc(test.fail_risk, test.failed),
        "brier_score": np.square(test.fail_risk - test.failed).mean(),
    }
    baseline_risk = test.g1.map(train.groupby("g1").failed.mean()).fillna(
        train.failed.mean()
    )
    assert metrics["roc_auc"] >= roc_auc(-test.g1, test.failed) - 0.02
    assert metrics["brier_score"] <= 1.1 * np.square(baseline_risk - test.failed).mean()
    assert early_warning.compute_test_metrics(scored_df) == pytest.approx(metrics)
    risk = early_warning.EarlyWarning.load(spark, str(tmp_path)).risk().alias("again")
    assert (
        to_pandas_by_row_id(gold_df.drop("g2", "g3").select("row_id", risk))
        .again[pdf.index]
        .equals(pdf.fail_risk)
    )


def test_risk_model_handles_heavily_duplicated_rows(spark, small_dir):
    graded_df = load_gradebook(spark, small_dir).filter(
        "g1 BETWEEN 0 AND 20 AND g3 BETWEEN 0 AND 20"
    )
    outlier_id = graded_df.filter("g1 = 15").selectExpr("min(row_id)").first()[0]
    labelled_df = graded_df.selectExpr(
        "*", f"row_id = {outlier_id} AS is_hot", "int(is_hot OR g3 < 10) AS failed"
    )
    model = early_warning.EarlyWarning.fit(
        labelled_df.selectExpr("*", "explode(sequence(1, if(is_hot, 400000, 300)))")
    )
    actual = to_pandas_by_row_id(labelled_df.withColumn("risk", model.risk()))
    other_g1_pdf = actual[actual.g1 != 15]
    assert actual.risk[outlier_id] > 0.8
    assert (
        model.weights.keys()
        == early_warning.EarlyWarning.fit(labelled_df).weights.keys()
    )
    assert (
        np.square(other_g1_pdf.risk - other_g1_pdf.failed).mean()
        <= other_g1_pdf.groupby("g1").failed.transform("var").mean()
    )


def test_risk_model_scores_edge_case_rows(spark, odd_dir):
    assert (
        to_pandas_by_row_id(models.early_warning_classifier(spark, odd_dir))
        .fail_risk.between(0, 1)
        .all()
    )


def test_risk_is_low_when_no_pupils_fail(spark, tmp_path):
    gold_df = make_synthetic_gold(spark, 50, lambda *_: {"g3": 15})
    assert (
        to_pandas_by_row_id(early_warning.estimate_risks(gold_df, str(tmp_path)))
        .fail_risk.between(0, 0.1)
        .all()
    )


def test_risk_matches_base_rate_when_features_are_identical(spark, tmp_path):
    pupil = make_valid_pupil(Random(1))
    gold_df = make_synthetic_gold(
        spark, 200, lambda row_id, _: {**pupil, "g3": 5 if row_id < 50 else 15}
    )
    risks = to_pandas_by_row_id(
        early_warning.estimate_risks(gold_df, str(tmp_path))
    ).fail_risk
    assert list(risks.unique()) == [pytest.approx(0.25, abs=0.02)]


def compute_min_cost_over_restarts(points):
    rng, costs = np.random.default_rng(1), []
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(25):
            sq_distances = np.square(points[:, None] - centroids).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_segmentation_is_comparable_to_reference_kmeans(spark, data_dir, tmp_path):
    actual = to_pandas_by_row_id(
        segments.segment_pupils(load_gradebook(spark, data_dir), str(tmp_path))
    )
    features = load_valid_rows(data_dir, *segments.HABITS)[list(segments.HABITS)]
    assert actual.index.equals(features.index) and set(actual.segment) == set(range(5))
    points = (features - features.mean()) / features.std(ddof=0)
    sq_distances = np.square(
        points.to_numpy()[:, None] - points.groupby(actual.segment).mean().to_numpy()
    ).sum(axis=2)
    np.testing.assert_allclose(
        actual.sq_distance,
        sq_distances[np.arange(len(actual)), actual.segment],
        atol=1e-9,
    )
    assert (sq_distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert actual.sq_distance.sum() <= 1.05 * compute_min_cost_over_restarts(
        points.to_numpy()
    )
    by_segment = features.groupby(actual.segment)
    assert_rows(
        spark.read.parquet(str(tmp_path)),
        [(key, len(group), *group.mean()) for key, group in by_segment],
    )


def test_segmentation_logs_non_convergence(spark, small_dir, tmp_path, caplog):
    segments.segment_pupils(
        load_gradebook(spark, small_dir), str(tmp_path), max_steps=1
    )
    assert "had not settled" in caplog.text


@pytest.mark.parametrize("distinct_points", [1, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct_points, tmp_path):
    constant_features = dict.fromkeys(segments.HABITS, 1)
    gold_df = make_synthetic_gold(
        spark,
        60,
        lambda row_id, _: {
            **constant_features,
            "absences": (row_id % distinct_points) ** 2,
        },
    )
    assert set(
        to_pandas_by_row_id(segments.segment_pupils(gold_df, str(tmp_path))).segment
    ) == set(range(min(5, distinct_points)))


def test_importance_recovers_synthetic_effects_and_interactions(spark):
    def compute_final_grade(_, pupil):
        return {
            "g3": 12
            - 2 * pupil["failures"]
            + 6 * (pupil["studytime"] > 2 and pupil["internet"] == "yes")
        }

    actual = (
        importance.compute_attribute_importance(
            make_synthetic_gold(spark, 3000, compute_final_grade)
        )
        .orderBy("rk")
        .collect()
    )
    assert {row.attribute_name for row in actual[:3]} == {
        "failures",
        "studytime",
        "internet",
    }
    assert sum(row.importance for row in actual) == pytest.approx(1)
    assert actual[0].test_rmse < 0.5 * actual[0].baseline_rmse


def test_importance_is_independent_of_input_partitioning(spark, small_dir):
    gold_df = load_gradebook(spark, small_dir)
    one_partition_df, four_partition_df = (
        importance.compute_attribute_importance(
            gold_df.repartition(n), partition_rows=1000
        )
        for n in (1, 4)
    )
    assert_rows(one_partition_df, collect_tuples(four_partition_df))


def test_importance_handles_edge_case_rows(spark, odd_dir):
    assert models.grade_factor_importance(spark, odd_dir).dropna().count() == len(
        importance.ATTRIBUTES
    )


def test_plausibility_flags_valid_but_inconsistent_values(spark):
    anomalies = {100: {"g1": 17, "g2": 3, "g3": 17}, 200: {"g1": 4, "g2": 4, "g3": 19}}
    gold_df = make_synthetic_gold(
        spark, 4000, lambda row_id, _: {**anomalies, 300: {"g3": 25}}.get(row_id, {})
    )
    actual = to_pandas_by_row_id(plausibility.score_plausibility(gold_df))
    assert 300 not in actual.index
    assert (
        actual.is_implausible[list(anomalies)].all()
        and actual.is_implausible.sum() <= 25
    )
    assert set(actual.oddest_column[list(anomalies)]) <= set(pupils.GRADES)


def test_plausibility_flag_rate_tracks_anomaly_rate(spark, medium_dir):
    gold_df = load_gradebook(spark, medium_dir)
    assert (
        to_pandas_by_row_id(
            plausibility.score_plausibility(gold_df)
        ).is_implausible.mean()
        < 0.002
    )
    anomaly_exprs = {
        "g1": "16 + pmod(hash(row_id), 4)",
        "g2": "pmod(hash(-row_id), 4)",
        "g3": "17 + row_id % 3",
    }
    corrupted_df = gold_df.withColumns(
        {
            name: F.expr(f"if(row_id % 50 = 0, {expr}, {name})")
            for name, expr in anomaly_exprs.items()
        }
    )
    flags = to_pandas_by_row_id(
        plausibility.score_plausibility(corrupted_df)
    ).is_implausible
    assert (
        flags[flags.index % 50 == 0].mean() > 0.9
        and flags[flags.index % 50 != 0].mean() < 0.002
    )


def test_plausibility_handles_edge_case_rows(spark, odd_dir):
    assert np.isfinite(
        to_pandas_by_row_id(
            models.implausible_record_detection(spark, odd_dir)
        ).surprise_bits
    ).all()


@pytest.mark.parametrize(
    "query",
    [
        models.school_value_added,
        models.final_grade_regression,
        models.early_warning_classifier,
        models.pupil_segments,
        models.grade_factor_importance,
        models.implausible_record_detection,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, query, empty_dir):
    assert query(spark, empty_dir).collect() == []
