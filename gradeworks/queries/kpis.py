"""Queries over ``gradebook`` for the KPI tables, the daily report and their components."""

from pyspark.sql import DataFrame, SparkSession

from gradeworks.functions.numbers import round_half_away
from gradeworks.operators.stacking import stack_sections
from gradeworks.plans import kpis, report
from gradeworks.queries import sql_parts as sql
from gradeworks.sources.parquet import load_gradebook
from gradeworks.storage import new_work_folder


def kpi_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final grade's mean and standard deviation, and the row count, per school and subject."""
    return kpis.final_grade_stats(load_gradebook(spark, data_dir))


KPI_GROUP_STATS_SQL = f"""
SELECT school, subject, {sql.round_half_up("avg(g3)")} AS avg_final, count(*) AS total_students,
    {sql.round_half_up("stddev_samp(g3)")} AS stddev_final
FROM {sql.FINITE_GOLD} GROUP BY school, subject
"""


def order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school KPIs sorted by mean final grade, descending with nulls last."""
    return kpis.sorted_final_grade_stats(load_gradebook(spark, data_dir))


ORDER_RESULTS_SQL = f"{KPI_GROUP_STATS_SQL} ORDER BY avg_final DESC NULLS LAST, school NULLS LAST, subject NULLS LAST"


def kpi_group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's mean final grade and row count per school and subject."""
    return kpis.final_grade_averages(load_gradebook(spark, data_dir))


KPI_GROUP_AVG_SQL = f"""
SELECT school, subject, {sql.round_half_up("avg(g3)")} AS avg_g3, count(*) AS n FROM {sql.FINITE_GOLD} GROUP BY ALL
"""


def kpi_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of the three grades as a single row."""
    return kpis.grade_correlations(load_gradebook(spark, data_dir))


KPI_CORR_PAIRS_SQL = f"""
SELECT {sql.pearson("g1", "g3")} AS corr_g1_g3, {sql.pearson("g2", "g3")} AS corr_g2_g3,
    {sql.pearson("g1", "g2")} AS corr_g1_g2
FROM {sql.FINITE_GOLD}
"""


def kpi_corr_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the first-period and final grades."""
    return report.overall_correlation(load_gradebook(spark, data_dir))


KPI_CORR_OVERALL_SQL = (
    f"SELECT {sql.pearson('g1', 'g3')} AS corr_g1_g3_overall FROM {sql.FINITE_GOLD}"
)


def kpi_corr_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the first-period and final grades per subject."""
    return report.subject_correlations(load_gradebook(spark, data_dir))


KPI_CORR_BY_SUBJECT_SQL = f"SELECT subject, {sql.pearson('g1', 'g3')} AS corr_g1_g3 FROM {sql.FINITE_GOLD} GROUP BY 1"


def kpi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p10, p50 and p90 of the final grade and the row count per subject."""
    return kpis.final_grade_percentiles(load_gradebook(spark, data_dir))


KPI_PERCENTILES_SQL = f"""
SELECT subject, {sql.percentiles("g3", 10, 50, 90)}, count(*) AS n FROM {sql.FINITE_GOLD} GROUP BY subject
"""


def report_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's five exact percentiles of the final grade per subject."""
    return report.report_percentiles(load_gradebook(spark, data_dir))


REPORT_PERCENTILES_SQL = f"""
SELECT subject, {sql.percentiles("g3", 10, 25, 50, 75, 90)} FROM {sql.FINITE_GOLD} GROUP BY subject
"""


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows within each subject, across all schools."""
    return report.rank_pupils(load_gradebook(spark, data_dir))


_SUBJECT_RANK = (
    f"row_number() OVER (PARTITION BY subject ORDER BY {sql.RANK_ORDER}, row_id)"
)
RANK_IN_GROUP_SQL = (
    f"SELECT row_id, subject, g1, g2, g3, {_SUBJECT_RANK} AS rk FROM {sql.FINITE_GOLD}"
)


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-ranked rows per subject."""
    return report.top_pupils(load_gradebook(spark, data_dir))


TOP_K_PER_GROUP_SQL = f"""
SELECT school, sex, age, subject, g1, g2, g3, {_SUBJECT_RANK} AS rk FROM {sql.FINITE_GOLD} QUALIFY rk <= 10
"""


def round_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each row's three grades, using the same rounding as the published KPIs."""
    gold = report.with_finite_measures(load_gradebook(spark, data_dir))
    return gold.select(
        "row_id",
        round_half_away((gold.g1 + gold.g2 + gold.g3) / 3, kpis.DECIMAL_PLACES).alias(
            "mean_grade"
        ),
    )


ROUND_MEASURE_SQL = f"SELECT row_id, {sql.round_half_up('(g1 + g2 + g3) / 3')} AS mean_grade FROM {sql.FINITE_GOLD}"


def _build_union_sql(label_column: str, **sections: str) -> str:
    labelled_queries = (
        f"SELECT '{name}' AS {label_column}, * FROM ({query})"
        for name, query in sections.items()
    )
    return " UNION ALL BY NAME ".join(labelled_queries)


def kpi_export(
    spark: SparkSession, data_dir: str, run_ts: str = "20250701_0500"
) -> DataFrame:
    """Export the three KPI tables as CSV under the run timestamp and return their union, labelled by ``kpi``."""
    tables = kpis.export_kpis(
        load_gradebook(spark, data_dir), new_work_folder(spark, "kpis"), run_ts
    )
    return stack_sections(tables, "kpi")


KPI_EXPORT_SQL = _build_union_sql(
    "kpi",
    kpi_avg_by_school_subject=KPI_GROUP_STATS_SQL,
    kpi_corr=KPI_CORR_PAIRS_SQL,
    kpi_percentiles=KPI_PERCENTILES_SQL,
)


def union_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the report's five sections without writing any output."""
    return report.daily_report(load_gradebook(spark, data_dir))


UNION_SECTIONS_SQL = _build_union_sql(
    "section",
    avg_g3_by_school_subject=KPI_GROUP_AVG_SQL,
    corr_overall=KPI_CORR_OVERALL_SQL,
    corr_by_subject=KPI_CORR_BY_SUBJECT_SQL,
    percentiles_g3=REPORT_PERCENTILES_SQL,
    top10_g3_by_subject=TOP_K_PER_GROUP_SQL,
)


def daily_report(
    spark: SparkSession, data_dir: str, run_ts: str = "20250701_050000"
) -> DataFrame:
    """Publish the daily report as CSV under the run timestamp."""
    return report.publish_report(
        load_gradebook(spark, data_dir), new_work_folder(spark, "reports"), run_ts
    )


DAILY_REPORT_SQL = UNION_SECTIONS_SQL
