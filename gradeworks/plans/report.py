"""The daily report: five sections with different schemas unioned into one table."""

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.columns import get_existing_columns
from gradeworks.functions.numbers import finite
from gradeworks.operators.quantiles import build_histogram, summarize_histogram
from gradeworks.operators.ranking import (
    RANK_COLUMN,
    ascending,
    descending,
    with_row_number,
    top_k,
    top_k_with_ties,
)
from gradeworks.operators.stacking import stack_sections
from gradeworks.plans.kpis import (
    as_averages,
    final_grade_percentiles,
    grade_correlations,
    grade_summaries,
)
from gradeworks.session import run_concurrently
from gradeworks.sources.csv_tables import write_csv
from gradeworks.sources.snapshots import snapshot_path
from gradeworks.storage import materialize

AVERAGES = "avg_g3_by_school_subject"
OVERALL_CORRELATION = "corr_overall"
SUBJECT_CORRELATIONS = "corr_by_subject"
PERCENTILES = "percentiles_g3"
TOP_PUPILS = "top10_g3_by_subject"
SECTIONS = (
    AVERAGES,
    OVERALL_CORRELATION,
    SUBJECT_CORRELATIONS,
    PERCENTILES,
    TOP_PUPILS,
)

REPORT_PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
TOP_K = 10
# Rank by final grade, breaking ties with the earlier grades.
RANKING_COLUMNS = ("g3", "g2", "g1")

SCHEMA = (
    "section string, school string, subject string, avg_g3 double, n bigint, corr_g1_g3_overall double, "
    "corr_g1_g3 double, p10 double, p25 double, p50 double, p75 double, p90 double, "
    "sex string, age double, g1 double, g2 double, g3 double, rk bigint"
)


def with_finite_measures(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null; NaN would otherwise sort above every valid grade."""
    return df.withColumns(
        {
            name: finite(name).cast("double")
            for name in get_existing_columns(df, pupils.MEASURES)
        }
    )


def get_ranking_order(df: DataFrame) -> list[Column]:
    """Return the ranking sort order: grades descending, then ``row_id`` (or school, sex and age if it is absent)."""
    tie_breakers = get_existing_columns(df, ["row_id"]) or ["school", "sex", "age"]
    return [*descending(*RANKING_COLUMNS), *ascending(*tie_breakers)]


def rank_pupils(gold: DataFrame) -> DataFrame:
    """Compute each row's rank ``rk`` within its subject, across all schools."""
    grades = with_finite_measures(gold.select("row_id", "subject", *pupils.GRADES))
    return with_row_number(grades, ["subject"], RANKING_COLUMNS, "row_id")


def top_pupils(gold: DataFrame, grade_counts: DataFrame | None = None) -> DataFrame:
    """Return the top ten rows per subject with their rank.

    The final grade histogram determines the cutoff grade, so only rows at or above it are sorted.
    It is computed here unless passed as ``grade_counts``.
    """
    candidates = top_k_with_ties(
        with_finite_measures(gold), ["subject"], ["g3"], TOP_K, grade_counts
    ).drop(RANK_COLUMN)
    top_rows = top_k(candidates, ["subject"], get_ranking_order(gold), TOP_K)
    return top_rows.select(
        "school", "sex", "age", "subject", *pupils.GRADES, RANK_COLUMN
    )


def overall_correlation(gold: DataFrame) -> DataFrame:
    """Compute the correlation between first-period and final grades across all rows."""
    return grade_correlations(gold, {"corr_g1_g3_overall": ("g1", "g3")})


def subject_correlations(gold: DataFrame) -> DataFrame:
    """Compute the correlation between first-period and final grades per subject."""
    return grade_correlations(gold, {"corr_g1_g3": ("g1", "g3")}, ["subject"])


def report_percentiles(gold: DataFrame) -> DataFrame:
    """Compute the report's five exact final grade percentiles per subject."""
    return final_grade_percentiles(gold, REPORT_PERCENTILES).drop("n")


def daily_report(gold: DataFrame, grade_counts: DataFrame | None = None) -> DataFrame:
    """Build all sections as one table using three column-pruned scans: moments, histogram and top rows.

    Pass a precomputed histogram of final grades per subject as ``grade_counts`` to skip that scan.
    """

    def build_summary_sections() -> list[DataFrame]:
        stats, overall, by_subject = grade_summaries(
            gold, {"corr_g1_g3": ("g1", "g3")}, [(), ["subject"]]
        )
        return [as_averages(stats), overall.toDF("corr_g1_g3_overall"), by_subject]

    def build_histogram_sections() -> list[DataFrame]:
        counts = materialize(
            build_histogram(gold, ["subject"], "g3")
            if grade_counts is None
            else grade_counts
        )
        compute_percentiles = partial(
            summarize_histogram, counts, ["subject"], REPORT_PERCENTILES
        )
        return run_concurrently(
            gold.sparkSession, compute_percentiles, partial(top_pupils, gold, counts)
        )

    sections = chain(
        *run_concurrently(
            gold.sparkSession, build_summary_sections, build_histogram_sections
        )
    )
    return stack_sections(dict(zip(SECTIONS, sections, strict=True)))


def publish_report(
    gold: DataFrame,
    reports_dir: str,
    run_ts: str,
    grade_counts: DataFrame | None = None,
) -> DataFrame:
    """Write the report as CSV under the run timestamp, sorted by section, and return the written table."""
    section_order = F.array_position(F.lit(list(SECTIONS)), F.col("section"))
    school_order = F.when(F.col("section") == AVERAGES, F.col("school"))
    report = daily_report(gold, grade_counts).orderBy(
        section_order, school_order.asc_nulls_last(), *ascending("subject", RANK_COLUMN)
    )
    return write_csv(report, snapshot_path(reports_dir, run_ts))
