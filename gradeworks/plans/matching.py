"""Record linkage between the two subject tables, which have no shared student identifier."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.columns import alias_columns
from gradeworks.functions.features import threshold_flag
from gradeworks.functions.statistics import (
    correlation_from_moments,
    total,
    snap_to_zero,
)
from gradeworks.operators.assignment import match_one_to_one
from gradeworks.operators.joins import join_many_to_many
from gradeworks.operators.linkage import cluster_records
from gradeworks.operators.stacking import union_sources
from gradeworks.plans.rules import valid_grades
from gradeworks.pupils import MATCH_KEY, MATH, PORTUGUESE

# Student attributes that should agree across subjects, used to break ties between ambiguous matches.
TIE_BREAK_COLUMNS = (
    "guardian",
    "traveltime",
    "studytime",
    "schoolsup",
    "famsup",
    "activities",
    "higher",
    "romantic",
    "famrel",
    "freetime",
    "goout",
    "dalc",
    "walc",
    "health",
)


def union_subjects(math: DataFrame, portuguese: DataFrame) -> DataFrame:
    """Union the two tables and tag each row with its ``subject``."""
    return union_sources({MATH: math, PORTUGUESE: portuguese}, "subject")


def match_students(math: DataFrame, portuguese: DataFrame) -> DataFrame:
    """Join Math and Portuguese rows on the match key, suffixing non-key columns with ``_x`` and ``_y``."""
    pairs = join_many_to_many(math, portuguese, MATCH_KEY)
    leading_columns = ["row_id_x", "row_id_y", *MATCH_KEY]
    return pairs.select(*leading_columns, *pairs.drop(*leading_columns).columns)


def count_pairs(math: DataFrame, portuguese: DataFrame) -> int:
    """Compute the row count of :func:`match_students` from per-key counts, without running the join."""
    counts = _sum_by_match_key(union_subjects(math, portuguese), {"rows": F.lit(1)})
    return counts.agg(total(F.col("x_rows") * F.col("y_rows"))).first()[0]


def match_coverage(math: DataFrame, portuguese: DataFrame) -> DataFrame:
    """Count unmatched rows, matched pairs and ambiguous keys per school."""
    counts = _sum_by_match_key(union_subjects(math, portuguese), {"rows": F.lit(1)})
    n_math = F.col("x_rows")
    n_portuguese = F.col("y_rows")
    return counts.groupBy("school").agg(
        F.sum(n_math).alias("n_math"),
        F.sum(n_portuguese).alias("n_portuguese"),
        total(F.when(n_portuguese == 0, n_math)).alias("unmatched_math"),
        total(F.when(n_math == 0, n_portuguese)).alias("unmatched_portuguese"),
        F.sum(n_math * n_portuguese).alias("n_pairs"),
        F.count_if(n_math * n_portuguese == 1).alias("one_to_one_pairs"),
        F.count_if(n_math * n_portuguese > 1).alias("ambiguous_keys"),
    )


def compare_subjects(math: DataFrame, portuguese: DataFrame) -> DataFrame:
    """Compare matched students' valid final grades in Math (x) and Portuguese (y) per school.

    A sum over a key's pairs factors into a product of per-subject sums, which avoids a many-to-many join.
    """
    valid_rows = union_subjects(math, portuguese).filter(valid_grades("g3"))
    g3 = F.col("g3")
    passed = threshold_flag("g3", pupils.PASS_MARK)
    terms = {
        "rows": F.lit(1),
        "passed": passed,
        "failed": 1 - passed,
        "sum": g3,
        "squares": g3 * g3,
    }
    matched = _sum_by_match_key(valid_rows, terms).filter("x_rows > 0 AND y_rows > 0")

    def sum_over_pairs(x: str = "rows", y: str = "rows") -> Column:
        # Zero-scale decimals keep the moments exact, so a constant grade gives a moment of exactly 0.
        return F.sum(F.col(f"x_{x}").cast("decimal(19,0)") * F.col(f"y_{y}"))

    n = sum_over_pairs()
    sum_x = sum_over_pairs(x="sum")
    sum_y = sum_over_pairs(y="sum")
    moments = (
        n * sum_over_pairs("sum", "sum") - sum_x * sum_y,
        n * sum_over_pairs(x="squares") - sum_x * sum_x,
        n * sum_over_pairs(y="squares") - sum_y * sum_y,
    )
    return matched.groupBy("school").agg(
        n.cast("bigint").alias("n_pairs"),
        (sum_x.cast("double") / n).alias("avg_math"),
        (sum_y.cast("double") / n).alias("avg_portuguese"),
        sum_over_pairs("passed", "passed").cast("bigint").alias("passed_both"),
        sum_over_pairs("passed", "failed").cast("bigint").alias("passed_math_only"),
        sum_over_pairs("failed", "passed")
        .cast("bigint")
        .alias("passed_portuguese_only"),
        sum_over_pairs("failed", "failed").cast("bigint").alias("passed_neither"),
        snap_to_zero(
            correlation_from_moments(*(moment.cast("double") for moment in moments))
        ).alias("corr_g3"),
    )


def resolve_matches(math: DataFrame, portuguese: DataFrame) -> DataFrame:
    """Match rows one-to-one, preferring pairs that differ in the fewest tie-break columns."""
    pairs = match_one_to_one(
        math, portuguese, MATCH_KEY, TIE_BREAK_COLUMNS, "row_id", carried=["school"]
    )
    return pairs.withColumnsRenamed(
        {"left_id": "math_row_id", "right_id": "portuguese_row_id"}
    )


def cluster_pupils(math: DataFrame, portuguese: DataFrame) -> DataFrame:
    """Cluster rows in each school that may be the same student, allowing one differing key column per link."""
    match_columns = [name for name in MATCH_KEY if name != "school"]
    clusters = cluster_records(
        union_subjects(math, portuguese),
        "school",
        match_columns,
        identity=["subject", "row_id"],
    )
    return clusters.selectExpr(
        "subject",
        "row_id",
        "first_member.subject AS cluster_subject",
        "first_member.row_id AS cluster_row_id",
        "cluster_size",
    )


def _sum_by_match_key(df: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    """Sum each term per match key, separately for Math (``x_<term>``) and Portuguese (``y_<term>``)."""
    sums = {
        f"{side}_{name}": total(F.when(F.col("subject") == subject, term))
        for side, subject in (("x", MATH), ("y", PORTUGUESE))
        for name, term in terms.items()
    }
    return df.groupBy(*MATCH_KEY).agg(*alias_columns(sums))
