"""Estimate school effects on the final grade, adjusted for pupils' prior attainment.

The model is ``g3 = baseline[intake] + effect[school]``, where an intake is a (subject, integer first-period
grade) pair. A ridge penalty shrinks the effects, so that a very small school cannot rank first by chance.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.plans.rules import valid_grades
from gradeworks.storage import materialize

# Ridge penalty on the school effects, equivalent to adding this many zero-effect rows per school.
SHRINKAGE = 10.0
_WHOLE_GRADES = len(pupils.WHOLE_GRADES)
_INTAKES = len(pupils.SUBJECTS) * _WHOLE_GRADES


def compute_school_value_added(
    gold: DataFrame, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Return each school's row count, mean final grade, and adjusted mean (overall mean plus school effect)."""
    valid_df = gold.filter(
        F.isnotnull("school")
        & F.col("subject").isin(*pupils.SUBJECTS)
        & valid_grades("g1", "g3")
    )
    subject_index = F.array_position(F.lit(list(pupils.SUBJECTS)), F.col("subject")) - 1
    intake = (subject_index * _WHOLE_GRADES + F.floor("g1")).cast("int").alias("intake")
    totals = materialize(
        valid_df.groupBy("school", intake).agg(
            F.count("*").alias("n"), F.sum("g3").alias("points")
        )
    )
    baselines, overall_mean = _fit_levels(totals, shrinkage)

    residual = F.col("points") - F.col("n") * F.lit(baselines.tolist())[F.col("intake")]
    return totals.groupBy("school").agg(
        F.sum("n").alias("n"),
        (F.sum("points") / F.sum("n")).alias("avg_g3"),
        (overall_mean + F.sum(residual) / (F.sum("n") + shrinkage)).alias(
            "adjusted_avg_g3"
        ),
    )


def _fit_levels(totals: DataFrame, shrinkage: float) -> tuple[np.ndarray, float]:
    """Solve exactly for each intake's baseline level, and return the baselines and the overall mean grade.

    Given the baselines, each school effect has a closed form. Substituting it leaves one equation per intake,
    regardless of the number of schools, and Spark aggregates their coefficients without iterating.
    """
    # A school has at most one row per intake, which bounds the size of the window partition and the map.
    school_window = Window.partitionBy("school")
    share = F.col("n") / (F.sum("n").over(school_window) + shrinkage)
    weighted = totals.withColumns(
        {
            "share": share,
            "explained": share * F.sum("points").over(school_window),
            "mix": F.map_from_entries(
                F.collect_list(F.struct("intake", "n")).over(school_window)
            ),
        }
    )
    cross_terms_sql = ", ".join(
        f"coalesce(sum(share * try_element_at(mix, {other})), 0)"
        for other in range(_INTAKES)
    )
    equations = weighted.groupBy("intake").agg(
        F.sum("n"),
        F.sum("points"),
        F.sum("explained"),
        F.expr(f"array({cross_terms_sql})"),
    )
    matrix, (counts, grade_sums, explained) = np.zeros((_INTAKES, _INTAKES)), np.zeros(
        (3, _INTAKES)
    )
    for intake, *sums, cross_terms in equations.collect():
        counts[intake], grade_sums[intake], explained[intake] = sums
        matrix[intake] = cross_terms
    # An intake with no rows gets the equation baseline = 0.
    baselines = np.linalg.solve(
        np.diag(np.maximum(counts, 1)) - matrix, grade_sums - explained
    )
    return baselines, float(grade_sums.sum() / max(counts.sum(), 1))
