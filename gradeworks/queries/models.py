"""Queries that train models on ``gradebook``."""

from pyspark.sql import DataFrame, SparkSession

from gradeworks.models import (
    early_warning,
    importance,
    plausibility,
    regression,
    segments,
    value_added,
)
from gradeworks.sources.parquet import load_gradebook
from gradeworks.storage import new_work_folder


def school_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare schools by mean final grade, controlling for subject and first-period grade."""
    return value_added.compute_school_value_added(load_gradebook(spark, data_dir))


def final_grade_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final grade from earlier grades and study habits, including for rows where it is missing."""
    return regression.predict_final_grades(
        load_gradebook(spark, data_dir), new_work_folder(spark, "regression-model")
    )


def early_warning_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pupil's risk of failing the subject from features available after the first period."""
    return early_warning.estimate_risks(
        load_gradebook(spark, data_dir), new_work_folder(spark, "risk-model")
    )


def pupil_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pupils into five segments by study and social habits, to target support."""
    return segments.segment_pupils(
        load_gradebook(spark, data_dir), new_work_folder(spark, "segment-profiles")
    )


def grade_factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank family, study and lifestyle attributes by feature importance for the final grade."""
    return importance.compute_attribute_importance(load_gradebook(spark, data_dir))


def implausible_record_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for rows that pass every rule and flag the most anomalous for review."""
    return plausibility.score_plausibility(load_gradebook(spark, data_dir))
