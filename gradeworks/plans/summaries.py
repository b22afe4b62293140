"""Summaries of the cleaned data and the impact of cleaning on the KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.columns import record, with_expensive_columns
from gradeworks.functions.numbers import parse_double, round_ratio_half_even
from gradeworks.functions.statistics import total, weighted_mean
from gradeworks.operators.cleaning import COPIES_COLUMN, strip_strings
from gradeworks.plans.cleaning import KEPT, OUTCOME_COLUMN, deduplicate_and_classify


def subject_summary(clean_df: DataFrame) -> DataFrame:
    """Compute mean grades and pass rate per subject, using exact division and half-even rounding."""
    # g_avg has two decimal places, so scale it to integer hundredths to sum without rounding error.
    scaled_df = clean_df.withColumn(
        "g_avg", F.rint(F.col("g_avg") * 100).cast("bigint")
    )
    metric_columns = (*pupils.GRADES, "g_avg", "passed")
    aggregates = [
        record(sum=F.sum(name), n=F.count(name)).alias(name) for name in metric_columns
    ]
    totals_df = scaled_df.groupBy("subject").agg(*aggregates)

    def compute_mean(
        name: str, places: int, multiplier: int = 1, divisor: int = 1
    ) -> Column:
        return round_ratio_half_even(
            F.col(f"{name}.sum") * multiplier, F.col(f"{name}.n") * divisor, places
        )

    means = {
        "pass_rate_pct": compute_mean("passed", 1, multiplier=100),
        "g_avg": compute_mean("g_avg", 2, divisor=100),
    }
    means |= {name: compute_mean(name, 2) for name in (*pupils.GRADES, "passed")}
    return with_expensive_columns(totals_df, means, per_step=3)


def risk_segments(clean_df: DataFrame) -> DataFrame:
    """Compute pass rate and mean final grade by subject, age band, study load and heavy-drinking flag."""
    return clean_df.groupBy("subject", "age_bin", "study_load", "alc_heavy").agg(
        F.count("*").alias("n"),
        F.count("g3").alias("n_graded"),
        total("passed").alias("n_passed"),
        F.avg("passed").alias("pass_rate"),
        F.avg("g3").alias("avg_g3"),
    )


def cleaning_impact(unified_df: DataFrame) -> DataFrame:
    """Compare row count and mean final grade per school and subject before and after cleaning, in one scan."""
    group_keys = ["school", "subject"]
    classified_df = strip_strings(
        deduplicate_and_classify(unified_df), group_keys
    ).withColumn("g3", parse_double("g3"))
    is_valid = F.col(OUTCOME_COLUMN) == KEPT
    return classified_df.groupBy(*group_keys).agg(
        F.sum(COPIES_COLUMN).alias("n_raw"),
        weighted_mean("g3", COPIES_COLUMN).alias("avg_g3_raw"),
        F.count_if(is_valid).alias("n_clean"),
        F.avg(F.when(is_valid, F.col("g3"))).alias("avg_g3_clean"),
    )
