"""Analytics queries on ``gradebook`` that supplement the daily report: distributions, schools and backgrounds."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from gradeworks import pupils
from gradeworks.operators import correlation, outliers, sketches
from gradeworks.operators.profile import profile
from gradeworks.operators.quantiles import exact_percentiles
from gradeworks.plans import kpis, schools
from gradeworks.plans.report import REPORT_PERCENTILES
from gradeworks.queries import sql_parts as sql
from gradeworks.sources.csv_tables import write_csv
from gradeworks.sources.parquet import load_gradebook, load_table, write_parquet
from gradeworks.sources.snapshots import snapshot_path
from gradeworks.storage import new_work_folder

_OUTCOME_AGGREGATES = (
    "count(*) AS n, avg(g3) AS avg_g3, avg(CAST(g3 >= 10 AS INTEGER)) AS pass_rate"
)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, age range, category counts and per-grade summary statistics, and write them as CSV."""
    gold = load_gradebook(spark, data_dir)
    profile_df = profile(
        gold,
        categorical=["subject", "school", "sex"],
        described=pupils.GRADES,
        ranged=["age"],
    )
    return write_csv(profile_df, new_work_folder(spark, "profile"))


_CATEGORY_COUNTS = (
    "SELECT '@', 'count', @, count(*) FROM gold WHERE @ IS NOT NULL GROUP BY @"
)
_SUMMARY_STATISTICS = """
SELECT '@', unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']), NULL,
    unnest([count(@), avg(@), stddev_samp(@), min(@), quantile_cont(@, 0.25), quantile_cont(@, 0.5),
        quantile_cont(@, 0.75), max(@)])
FROM gold
"""
DATASET_PROFILE_SQL = f"""
WITH gold AS {sql.FINITE_GOLD}
SELECT '*' AS column_name, 'rows' AS statistic, NULL AS category, CAST(count(*) AS DOUBLE) AS stat_value FROM gold
UNION ALL SELECT 'age', unnest(['min', 'max']), NULL, unnest([min(age), max(age)]) FROM gold
UNION ALL {sql.for_each(_CATEGORY_COUNTS, ["subject", "school", "sex"], " UNION ALL ")}
UNION ALL {sql.for_each(_SUMMARY_STATISTICS, pupils.GRADES, " UNION ALL ")}
"""


def pivot_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean final grades to one row per school and one column per subject, for use in a bar chart."""
    return kpis.pivot_averages_by_subject(load_gradebook(spark, data_dir))


PIVOT_AVG_SQL = f"""
SELECT school, {sql.round_half_up("avg(g3) FILTER (subject = 'Math')")} AS avg_math,
    {sql.round_half_up("avg(g3) FILTER (subject = 'Portuguese')")} AS avg_portuguese
FROM {sql.FINITE_GOLD} GROUP BY school
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for final grades per subject."""
    return outliers.box_stats(load_gradebook(spark, data_dir), ["subject"], "g3")


_WITHIN_IQR_BOUNDS = "BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
BOX_STATS_SQL = f"""
SELECT subject, count(*) AS n, q1, quantile_cont(g3, 0.5) AS p50, q3,
    least(min(g3) FILTER (g3 {_WITHIN_IQR_BOUNDS}), q1) AS whisker_lo,
    greatest(max(g3) FILTER (g3 {_WITHIN_IQR_BOUNDS}), q3) AS whisker_hi,
    count(*) FILTER (g3 NOT {_WITHIN_IQR_BOUNDS}) AS n_outliers
FROM (
    SELECT subject, g3, quantile_cont(g3, 0.25) OVER peers AS q1, quantile_cont(g3, 0.75) OVER peers AS q3
    FROM gradebook WHERE isfinite(g3) WINDOW peers AS (PARTITION BY subject)
)
GROUP BY subject, q1, q3
"""


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean final grade per school and subject by removing IQR outliers until none remain."""
    return outliers.trim_outliers(
        load_gradebook(spark, data_dir), kpis.SCHOOL_AND_SUBJECT, "g3"
    )


ITERATIVE_OUTLIER_TRIM_SQL = f"""
WITH RECURSIVE trimmed AS (
    SELECT school, subject, count(*) AS n, 0 AS n_rounds, list(g3) AS grades
    FROM gradebook WHERE isfinite(g3) GROUP BY school, subject
    UNION ALL
    SELECT school, subject, n, n_rounds + 1, kept
    FROM (
        SELECT *, [g FOR g IN grades IF g {_WITHIN_IQR_BOUNDS}] AS kept
        FROM (
            SELECT *, list_aggregate(grades, 'quantile_cont', 0.25) AS q1,
                list_aggregate(grades, 'quantile_cont', 0.75) AS q3
            FROM trimmed
        )
    )
    WHERE len(kept) < len(grades)
)
SELECT school, subject, n, len(grades) AS n_kept, n_rounds,
    list_min(grades) AS min_g3, list_max(grades) AS max_g3, list_avg(grades) AS avg_g3
FROM trimmed QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY school, subject)
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric columns, using rows where both are present."""
    return correlation.correlation_matrix(
        load_gradebook(spark, data_dir), pupils.NUMERIC_COLUMNS
    )


CORRELATION_MATRIX_SQL = f"WITH gold AS {sql.FINITE_GOLD} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
        {sql.zero_if_negligible(sql.pearson(a, b))} AS pearson_r
    FROM gold WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted(pupils.NUMERIC_COLUMNS), 2)
)


def exact_percentiles_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's exact percentiles for a high-cardinality measure: prices in ``lineitem``."""
    lineitem_df = load_table(spark, data_dir, "lineitem")
    return exact_percentiles(
        lineitem_df,
        ["l_returnflag"],
        "l_extendedprice",
        REPORT_PERCENTILES,
        continuous=True,
    )


EXACT_PERCENTILES_CONTINUOUS_SQL = f"""
SELECT l_returnflag, count(*) AS n, {sql.percentiles(sql.finite_or_null("l_extendedprice"), 10, 25, 50, 75, 90)}
FROM lineitem GROUP BY l_returnflag
"""


def school_report_cards(
    spark: SparkSession, data_dir: str, run_ts: str = "20250701_090000"
) -> DataFrame:
    """Compute each school's KPIs and rank per subject, and write them as a snapshot for ``run_ts``."""
    report_cards_df = schools.report_cards(load_gradebook(spark, data_dir))
    return write_parquet(
        report_cards_df, snapshot_path(new_work_folder(spark, "report-cards"), run_ts)
    )


SCHOOL_REPORT_CARDS_SQL = f"""
SELECT school, subject, {_OUTCOME_AGGREGATES}, {sql.percentiles("g3", 10, 50, 90)},
    {sql.zero_if_negligible(sql.pearson("if(g1 BETWEEN 0 AND 20, g1, NULL)", "g3"))} AS corr_g1_g3,
    rank() OVER (PARTITION BY subject ORDER BY avg(g3) DESC) AS school_rank
FROM {sql.GRADED_GOLD} GROUP BY school, subject
"""


def school_honour_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pupils per school and subject, including ties."""
    return schools.honour_roll(load_gradebook(spark, data_dir))


SCHOOL_HONOUR_ROLL_SQL = f"""
SELECT row_id, school, subject, g1, g2, g3, rank() OVER (PARTITION BY school, subject ORDER BY {sql.RANK_ORDER}) AS rk
FROM {sql.GRADED_GOLD} WHERE g1 BETWEEN 0 AND 20 AND g2 BETWEEN 0 AND 20 QUALIFY rk <= 10
"""


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final-grade KPIs for every combination of school, subject and sex, with all subtotals."""
    return schools.kpi_cube(load_gradebook(spark, data_dir))


KPI_CUBE_SQL = f"""
SELECT CAST(grouping(school, subject, sex) AS INTEGER) AS rolled_up, school, subject, sex, count(*) AS n,
    avg(g3) AS avg_g3, quantile_cont(g3, 0.5) AS median_g3, avg(CAST(g3 >= 10 AS INTEGER)) AS pass_rate
FROM {sql.GRADED_GOLD} GROUP BY CUBE (school, subject, sex) HAVING count(*) > 0
"""


def attribute_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare final grades and pass rates across the values of each background attribute, per subject."""
    return schools.attribute_pass_rates(load_gradebook(spark, data_dir))


_ATTRIBUTE_RATES = f"SELECT subject, '@' AS attribute_name, @ AS attribute_value, {_OUTCOME_AGGREGATES} FROM gold GROUP BY ALL"
ATTRIBUTE_PASS_RATES_SQL = f"""
WITH gold AS {sql.GRADED_GOLD}
SELECT *, pass_rate / nullif(sum(n * pass_rate) OVER whole / sum(n) OVER whole, 0) AS pass_lift
FROM ({sql.for_each(_ATTRIBUTE_RATES, schools.BACKGROUND_COLUMNS, " UNION ALL ")})
WINDOW whole AS (PARTITION BY subject, attribute_name)
"""


def grade_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grade transition counts and shares between consecutive periods."""
    return schools.grade_progression(load_gradebook(spark, data_dir))


GRADE_PROGRESSION_SQL = """
SELECT *, n / sum(n) OVER (PARTITION BY subject, step, from_grade) AS from_share
FROM (
    SELECT subject, step, CAST(floor(earlier) AS INTEGER) AS from_grade, CAST(floor(later) AS INTEGER) AS to_grade,
        count(*) AS n
    FROM (
        SELECT subject, 'g1_g2' AS step, g1 AS earlier, g2 AS later FROM gradebook
        UNION ALL SELECT subject, 'g2_g3', g2, g3 FROM gradebook
    )
    WHERE earlier BETWEEN 0 AND 20 AND later BETWEEN 0 AND 20 GROUP BY ALL
)
"""


def approx_grade_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the report's percentiles per school and across ``all_schools``, within a rank error of 1%."""
    gold = load_gradebook(spark, data_dir)
    estimates_df = sketches.approximate_percentiles(
        gold, ["subject"], "school", "g3", REPORT_PERCENTILES, rank_error=0.01
    )
    return estimates_df.withColumnRenamed("is_total", "all_schools")


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student key counts per school and across ``all_schools`` to preview the uniqueness rule."""
    estimates_df = sketches.approximate_distinct(
        load_gradebook(spark, data_dir), "school", pupils.STUDENT_KEY
    )
    return estimates_df.withColumnRenamed("is_total", "all_schools")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values in each text column that occur in approximately 1% or more of the rows."""
    return sketches.frequent_values(
        load_gradebook(spark, data_dir), pupils.TEXT_COLUMNS, share=0.01
    )
