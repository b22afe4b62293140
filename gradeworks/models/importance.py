"""Rank family, study and lifestyle attributes by their feature importance for the final grade.

A random forest captures interactions automatically. Earlier grades are excluded because they would
explain nearly all the variance and mask the underlying factors.
"""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.models.training import (
    SPLIT,
    TEST,
    TRAIN,
    data_split,
    level_count,
    encode_levels,
)
from gradeworks.plans.rules import valid_grades
from gradeworks.storage import cached, create_small_table

logger = logging.getLogger(__name__)

ATTRIBUTES = tuple(
    name for name in pupils.COLUMNS if name not in ("school", *pupils.GRADES)
)
# The subject is included as a control so that no attribute acts as a proxy for it, but it is not ranked.
_INPUTS = (*ATTRIBUTES, "subject")
_SCHEMA = "attribute_name string, rk bigint, importance double, test_rmse double, baseline_rmse double"


def compute_attribute_importance(
    gold: DataFrame,
    n_trees: int = 16,
    max_depth: int = 7,
    seed: int = 0,
    partition_rows: int = 50_000,
) -> DataFrame:
    """Return one row per attribute with its rank and ``importance``, its share of the explained variance.

    ``test_rmse`` is the forest's error on held-out rows and ``baseline_rmse`` is the error of predicting
    their mean. The gap between the two shows how much predictive signal the features carry.

    The forest samples rows per partition. Rows are therefore hash-partitioned by ``row_id`` into partitions
    of about ``partition_rows`` and sorted, so the result is independent of file layout and cluster setup.
    """
    graded = gold.filter(valid_grades("g3"))
    labelled = encode_levels(graded, _INPUTS).withColumns(
        {SPLIT: data_split(), "label": F.col("g3")}
    )
    # One byte per feature keeps the rows small while the estimator makes multiple passes over them.
    compact = labelled.select(
        "row_id", SPLIT, "label", F.array(*_INPUTS).alias("levels")
    )
    sorted_df = compact.repartition(
        1 + graded.count() // partition_rows, "row_id"
    ).sortWithinPartitions("row_id")
    estimator = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=20,
        featureSubsetStrategy="0.5",
        subsamplingRate=0.5,
        seed=seed,
    )
    with cached(sorted_df) as df:
        train, test = (
            df.filter(F.col(SPLIT) == split).select("label", _feature_vector())
            for split in (TRAIN, TEST)
        )
        if not train.count():
            return create_small_table(gold.sparkSession, [], _SCHEMA)
        forest = estimator.fit(train)
        metrics = _compute_test_rmse(forest, test)
    logger.info("Errors on test rows: %s", metrics)

    gains = forest.featureImportances.toArray()[: len(ATTRIBUTES)]
    importances = dict(zip(ATTRIBUTES, (gains / (gains.sum() or 1)).tolist()))
    ranked = enumerate(
        sorted(ATTRIBUTES, key=lambda name: (-importances[name], name)), start=1
    )
    rows = [
        {"attribute_name": name, "rk": rank, "importance": importances[name], **metrics}
        for rank, name in ranked
    ]
    return create_small_table(gold.sparkSession, rows, _SCHEMA)


def _feature_vector() -> Column:
    """Assemble the encoded levels into a vector, with ML metadata marking categorical columns as nominal."""
    attrs = {"nominal": [], "numeric": []}
    for index, name in enumerate(_INPUTS):
        if name in pupils.CATEGORIES:
            attrs["nominal"].append(
                {"idx": index, "name": name, "num_vals": level_count(name)}
            )
        else:
            attrs["numeric"].append({"idx": index, "name": name})
    vector = array_to_vector(F.col("levels").cast("array<double>"))
    return vector.alias(
        "features", metadata={"ml_attr": {"attrs": attrs, "num_attrs": len(_INPUTS)}}
    )


def _compute_test_rmse(
    forest: RandomForestRegressionModel, test_df: DataFrame
) -> dict[str, float | None]:
    metrics = forest.transform(test_df).selectExpr(
        "sqrt(avg(pow(prediction - label, 2))) AS test_rmse",
        "stddev_pop(label) AS baseline_rmse",
    )
    return metrics.first().asDict()
