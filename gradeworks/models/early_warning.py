"""Estimate each pupil's risk of failing a subject from the data available after the first period."""

import logging
import math
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.columns import holds, alias_columns, sum_of
from gradeworks.functions.statistics import total, varies
from gradeworks.models.training import (
    SPLIT,
    TEST,
    TRAIN,
    UNLABELLED,
    data_split,
    within_ranges,
)
from gradeworks.operators.windows import running_total, with_window_columns
from gradeworks.plans.rules import valid_grades
from gradeworks.sources.parquet import read_parquet, write_parquet
from gradeworks.storage import materialize, create_small_table

logger = logging.getLogger(__name__)

_NUMERIC_FEATURES = ("failures", "studytime", "absences", "walc")
_CATEGORICAL_FEATURES = {"subject": pupils.MATH, "higher": "no"}
_INTERCEPT = "intercept"
# Ridge penalty strength as an equivalent row count, so it only matters for small samples.
_PRIOR_ROWS = 10.0
# Bin width and clipping bound for the log-odds when fitting the per-grade weights.
_ODDS_STEP = 0.02
_ODDS_LIMIT = 30.0


@dataclass(frozen=True)
class EarlyWarning:
    """Logistic regression model holding the intercept and feature weights for the log-odds of failing."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "EarlyWarning":
        """Fit the model on rows with a valid first-period grade and a ``failed`` label.

        The features have low cardinality, so identical rows are aggregated first. The base model weights each
        distinct record by the logarithm of its count, so heavily duplicated records cannot bias it for other
        pupils. A weight per integer grade then calibrates that grade's mean risk to its failure rate over all rows.
        """
        features = _build_features()
        grouped = train_df.groupBy(*alias_columns(features))
        counts = materialize(
            grouped.agg(F.count("*").alias("rows"), F.avg("failed").alias("rate"))
        )
        weight = F.log2(1 + F.col("rows"))
        sums = total("rows"), total(F.col("rows") * F.col("rate")), total(weight)
        n_rows, n_failed, weight_sum, *is_varying = counts.agg(
            *sums, *map(varies, features)
        ).first()

        coefs = dict.fromkeys(features, 0.0) | {
            _INTERCEPT: math.log((n_failed + 1) / (n_rows - n_failed + 1))
        }
        if 0 < n_failed < n_rows and (varying := list(compress(features, is_varying))):
            # Normalise the sample weights: the solver initialises from them and diverges if they are large.
            samples = counts.withColumns(
                {
                    "share": weight / weight_sum,
                    "features": array_to_vector(F.array(*varying)),
                }
            )
            model = GeneralizedLinearRegression(
                family="binomial",
                labelCol="rate",
                weightCol="share",
                regParam=_PRIOR_ROWS / weight_sum,
                tol=1e-3,
            ).fit(samples)
            coefs |= {
                _INTERCEPT: model.intercept,
                **dict(zip(varying, model.coefficients.toArray().tolist())),
            }
        return cls(coefs | _fit_grade_weights(counts, coefs))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EarlyWarning":
        """Read a model written by :meth:`save`."""
        return cls(read_parquet(spark, path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one row with a column per weight."""
        write_parquet(
            create_small_table(
                spark,
                [self.weights],
                ", ".join(f"{name} double" for name in self.weights),
            ),
            path,
        )

    def risk(self) -> Column:
        """Return the probability of failing for any row with a valid first-period grade."""
        flags = {
            _grade_flag_name(grade): F.expr(f"double(floor(g1) = {grade})")
            for grade in pupils.WHOLE_GRADES
        }
        inputs = {_INTERCEPT: F.lit(1.0), **_build_features(), **flags}
        return 1 / (
            1
            + F.exp(
                -sum_of(inputs[name] * weight for name, weight in self.weights.items())
            )
        )


def estimate_risks(gold: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training set, save the model, log its test metrics, and score every eligible row."""
    failed = F.when(F.col(SPLIT) != UNLABELLED, F.col("g3") < pupils.PASS_MARK).cast(
        "int"
    )
    df = (
        gold.filter(valid_grades("g1"))
        .withColumn(SPLIT, data_split())
        .withColumn("failed", failed)
    )
    model = EarlyWarning.fit(df.filter(F.col(SPLIT) == TRAIN))
    model.save(gold.sparkSession, model_path)
    scored = df.select("row_id", SPLIT, "failed", model.risk().alias("fail_risk"))
    logger.info("Quality on test rows: %s", compute_test_metrics(scored))
    return scored


def compute_test_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Compute the exact ROC AUC (ties count as half) and the Brier score on the test set."""
    by_risk = scored.filter(F.col(SPLIT) == TEST).groupBy("fail_risk")
    label_counts = by_risk.agg(
        F.sum("failed").alias("failing"), F.sum(1 - F.col("failed")).alias("passing")
    )
    ranked = with_window_columns(
        label_counts, [], ["fail_risk"], passing_so_far=running_total("passing")
    )
    metrics = ranked.selectExpr(
        "try_divide(sum(failing * (passing_so_far - passing / 2)), double(sum(failing)) * sum(passing)) AS roc_auc",
        "sum(failing * pow(1 - fail_risk, 2) + passing * pow(fail_risk, 2)) / sum(failing + passing) AS brier_score",
    )
    return metrics.first().asDict()


def _fit_grade_weights(counts: DataFrame, coefs: dict[str, float]) -> dict[str, float]:
    """Fit a log-odds offset per integer first-period grade, as the MAP estimate under a standard normal prior.

    The gradient of the log-posterior decreases monotonically, so bisection converges for any counts.
    """
    log_odds = sum_of(
        (F.lit(1) if name == _INTERCEPT else F.col(name)) * weight
        for name, weight in coefs.items()
    )
    odds_bin = (
        F.rint(
            F.least(F.greatest(log_odds, F.lit(-_ODDS_LIMIT)), F.lit(_ODDS_LIMIT))
            / _ODDS_STEP
        )
        * _ODDS_STEP
    )
    binned = counts.groupBy(F.floor("g1"), odds_bin).agg(
        F.sum("rows"), F.sum(F.col("rows") * F.col("rate"))
    )
    grade, odds_bin, n_rows, n_failed = (
        column.to_numpy() for column in binned.toArrow().columns
    )
    offsets = np.zeros(len(pupils.WHOLE_GRADES))
    step = _ODDS_LIMIT
    while step > 1e-6:
        residuals = np.bincount(
            grade,
            n_failed - n_rows / (1 + np.exp(-odds_bin - offsets[grade])),
            len(offsets),
        )
        offsets = offsets + step * np.sign(residuals - offsets)
        step = step / 2
    return dict(zip(map(_grade_flag_name, pupils.WHOLE_GRADES), offsets.tolist()))


def _grade_flag_name(grade: int) -> str:
    return f"g1_is_{grade}"


def _build_features() -> dict[str, Column]:
    """Build non-null numeric features. Missing or out-of-range numbers are imputed as 0 and set an indicator."""
    features = {"g1": F.col("g1")}
    for name in _NUMERIC_FEATURES:
        features[f"{name}_value"] = F.when(within_ranges(name), F.col(name)).otherwise(
            0
        )
        features[f"{name}_unknown"] = ~holds(within_ranges(name))
    features |= {
        f"{name}_{value.lower()}": holds(F.col(name) == value)
        for name, value in _CATEGORICAL_FEATURES.items()
    }
    return {name: value.cast("double") for name, value in features.items()}
