"""Predict the final grade from earlier grades and study habits, using ordinary least squares per subject."""

import logging
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.columns import all_of, sum_of
from gradeworks.functions.statistics import varies
from gradeworks.models.training import (
    SPLIT,
    TEST,
    TRAIN,
    UNLABELLED,
    data_split,
    within_ranges,
)
from gradeworks.sources.parquet import read_parquet, write_parquet
from gradeworks.storage import create_small_table

logger = logging.getLogger(__name__)

FEATURES = ("g1", "g2", "studytime", "failures", "absences")
_TERMS = ("intercept", *FEATURES)
# Values are centred on the midpoint of their valid range to keep the sums small and numerically stable.
_CENTRES = {name: sum(pupils.RANGES[name]) / 2 for name in (*FEATURES, "g3")}
# Features are considered collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class GradeRegression:
    """Per-subject linear models, stored as (intercept, *weights). Subjects without a unique fit are omitted."""

    coefficients: dict[str, tuple[float, ...]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "GradeRegression":
        """Fit all subjects from one aggregation of sums and sums of products."""
        centred = [F.col(name) - centre for name, centre in _CENTRES.items()]
        valid_df = train_df.filter(F.col("subject").isin(*pupils.SUBJECTS))
        moments = valid_df.groupBy("subject").agg(
            all_of(map(varies, FEATURES)).alias("all_vary"),
            F.count("*").alias("n"),
            F.array(*map(F.sum, centred)).alias("sums"),
            F.array(
                *(F.sum(x * y) for x, y in combinations_with_replacement(centred, 2))
            ).alias("products"),
        )
        fits = {
            row.subject: _solve_normal_equations(row)
            for row in moments.filter("all_vary").collect()
        }
        return cls({subject: fit for subject, fit in fits.items() if fit})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GradeRegression":
        """Read a model written by :meth:`save`."""
        return cls(
            {
                row.subject: tuple(row[term] for term in _TERMS)
                for row in read_parquet(spark, path).collect()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with a row per subject."""
        rows = [
            {"subject": subject, **dict(zip(_TERMS, fit))}
            for subject, fit in self.coefficients.items()
        ]
        schema = ", ".join(["subject string", *(f"{term} double" for term in _TERMS)])
        write_parquet(create_small_table(spark, rows, schema), path)

    def prediction(self) -> Column:
        """Return the predicted final grade, neither rounded nor clipped, or null for a subject without a fit."""
        by_subject = (
            F.when(
                F.col("subject") == subject,
                intercept + sum_of(F.col(f) * w for f, w in zip(FEATURES, weights)),
            )
            for subject, (intercept, *weights) in self.coefficients.items()
        )
        return F.coalesce(*by_subject, F.lit(None).cast("double"))


def predict_final_grades(gold: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training set, save the model, log its test RMSE, and predict every eligible row."""
    valid_df = gold.filter(
        F.col("subject").isin(*pupils.SUBJECTS) & within_ranges(*FEATURES)
    )
    df = valid_df.withColumn(SPLIT, data_split())
    model = GradeRegression.fit(df.filter(F.col(SPLIT) == TRAIN))
    model.save(gold.sparkSession, model_path)
    label = F.when(F.col(SPLIT) != UNLABELLED, F.col("g3")).alias("g3")
    predictions = df.select(
        "row_id", "subject", SPLIT, label, model.prediction().alias("predicted_g3")
    )
    logger.info(
        "Root mean squared error on test rows: %s", compute_test_rmse(predictions)
    )
    return predictions


def compute_test_rmse(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the root mean squared error on the test set for each subject."""
    rmse = F.sqrt(F.avg((F.col("predicted_g3") - F.col("g3")) ** 2))
    return dict(
        predictions.filter(F.col(SPLIT) == TEST).groupBy("subject").agg(rmse).collect()
    )


def _solve_normal_equations(moments: Row) -> tuple[float, ...] | None:
    """Solve one subject's normal equations, returning None if they have no unique solution."""
    products = np.zeros((len(_CENTRES), len(_CENTRES)))
    upper = np.triu_indices_from(products)
    products[upper] = products.T[upper] = moments.products
    centred_means = np.array(moments.sums) / moments.n
    covariance = products / moments.n - np.outer(centred_means, centred_means)
    feature_cov = covariance[:-1, :-1]
    feature_label_cov = covariance[:-1, -1]
    variances = feature_cov.diagonal()
    if variances.min() <= 0:
        return None
    if (
        np.linalg.eigvalsh(feature_cov / np.sqrt(np.outer(variances, variances))).min()
        < _RANK_TOLERANCE
    ):
        return None
    weights = np.linalg.solve(feature_cov, feature_label_cov)
    *feature_means, label_mean = centred_means + list(_CENTRES.values())
    return (float(label_mean - weights @ feature_means), *weights.tolist())
