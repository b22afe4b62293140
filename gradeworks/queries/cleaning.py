"""Cleaning queries on ``unified_rows``: the full job, its summaries and the individual steps."""

from pyspark.sql import DataFrame, SparkSession

from gradeworks import pupils
from gradeworks.operators import cleaning as steps
from gradeworks.operators.ranking import ascending
from gradeworks.plans import cleaning, summaries
from gradeworks.queries import sql_parts as sql
from gradeworks.sources.csv_tables import write_csv
from gradeworks.sources.parquet import load_table, write_parquet
from gradeworks.storage import new_work_folder


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, cast, trim and filter the rows, add five derived features, and write the result as CSV."""
    return cleaning.clean_table(
        _load_unified(spark, data_dir), new_work_folder(spark, "clean")
    ).clean


CLEAN_TABLE_SQL = f"SELECT * FROM {sql.CLEAN_ROWS}"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning step and the rows remaining; these sum to the input row count."""
    return cleaning.count_outcomes(
        cleaning.deduplicate_and_classify(_load_packed(spark, data_dir))
    )


CLEANING_AUDIT_SQL = f"""
SELECT count(*) AS input_rows,
    {sql.for_each("count(*) FILTER (outcome = '@') AS @_rows", ("duplicate", *cleaning.REJECT_REASONS, "final"))}
FROM {sql.ROWS_WITH_REJECT_REASON}
"""


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rejected row and its reject reason to a quarantine table so that schools can correct it."""
    return write_parquet(
        cleaning.get_rejected_rows(_load_unified(spark, data_dir)),
        new_work_folder(spark, "cleaning-rejects"),
    )


CLEANING_REJECTS_SQL = f"""
SELECT row_id, outcome AS reject_reason, nullif(first_row_id, row_id) AS duplicate_of,
    school, subject, age, absences, g1, g2, g3
FROM {sql.ROWS_WITH_REJECT_REASON} WHERE outcome <> 'final'
"""


def subject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean grades and pass rate per subject from the cleaned rows, and write them as CSV."""
    summary_df = summaries.subject_summary(
        cleaning.build_clean_table(_load_packed(spark, data_dir))
    )
    return write_csv(
        summary_df.orderBy(*ascending("subject")),
        new_work_folder(spark, "subject-summary"),
    )


def _exact_mean(expr: str, places: int, unit: int = 1) -> str:
    return f"round_even(sum({expr}) * {10**places} / nullif(count({expr}) * {unit}, 0), 0) / {10**places}"


SUBJECT_SUMMARY_SQL = f"""
SELECT subject, {sql.for_each(_exact_mean("@", 2) + " AS @", pupils.GRADES)},
    {_exact_mean("round(g_avg * 100)", 2, unit=100)} AS g_avg,
    {_exact_mean("passed", 2)} AS passed,
    {_exact_mean("passed * 100", 1)} AS pass_rate_pct
FROM {sql.CLEAN_ROWS} GROUP BY subject
"""


def risk_segment_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates for the cleaned rows by subject, age band, study load and heavy-drinking flag."""
    return summaries.risk_segments(
        cleaning.build_clean_table(_load_packed(spark, data_dir))
    )


RISK_SEGMENT_PASS_RATES_SQL = f"""
SELECT subject, age_bin, study_load, alc_heavy, count(*) AS n, count(g3) AS n_graded,
    count(*) FILTER (g3 >= 10) AS n_passed, avg(passed) AS pass_rate, avg(g3) AS avg_g3
FROM {sql.CLEAN_ROWS} GROUP BY ALL
"""


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each school's KPIs before and after cleaning."""
    return summaries.cleaning_impact(_load_packed(spark, data_dir))


CLEANING_IMPACT_SQL = f"""
SELECT {sql.strip_whitespace("school")} AS school, {sql.strip_whitespace("subject")} AS subject,
    count(*) AS n_raw, avg(g3_value) AS avg_g3_raw,
    count(*) FILTER (outcome = 'final') AS n_clean, avg(g3_value) FILTER (outcome = 'final') AS avg_g3_clean
FROM {sql.ROWS_WITH_REJECT_REASON} GROUP BY 1, 2
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows on their raw values, keeping the first and counting occurrences in ``copies``."""
    return steps.deduplicate_rows(_load_unified(spark, data_dir), ["row_id"])


DISTINCT_ROWS_SQL = """
SELECT min(row_id) AS row_id, * EXCLUDE (row_id), count(*) AS copies FROM unified_rows GROUP BY ALL
"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the five measures to numbers, keeping fractions, and list those that fail to parse in ``junk_columns``."""
    measures_df = _load_measures(spark, data_dir)
    flagged_df = measures_df.withColumn(
        "junk_columns", steps.junk_columns(measures_df, pupils.MEASURES)
    )
    return steps.coerce_numeric(flagged_df, pupils.MEASURES)


COERCE_NUMERIC_SQL = f"""
SELECT row_id, {sql.for_each("@_value AS @", pupils.MEASURES)},
    concat_ws(',', {sql.for_each("CASE WHEN r.@ IS NOT NULL AND @_value IS NULL THEN '@' END", pupils.MEASURES)})
        AS junk_columns
FROM {sql.ROWS_WITH_REJECT_REASON} r
"""


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the five measures to integers; unparseable and fractional values become null."""
    return steps.coerce_integer(
        _load_measures(spark, data_dir), pupils.MEASURES, strict=False
    )


COERCE_INTEGER_SQL = f"""
SELECT row_id, {sql.for_each("if(@_value = trunc(@_value), try_cast(@_value AS BIGINT), NULL) AS @", pupils.MEASURES)}
FROM {sql.ROWS_WITH_REJECT_REASON}
"""


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the text columns, preserving case and nulls."""
    return steps.strip_strings(
        _load_unified(spark, data_dir).select("row_id", *pupils.TEXT_COLUMNS),
        pupils.TEXT_COLUMNS,
    )


STRIP_STRINGS_SQL = f"SELECT row_id, {sql.for_each(sql.strip_whitespace('@') + ' AS @', pupils.TEXT_COLUMNS)} FROM unified_rows"

_NUMERIC_MEASURES = f"(SELECT row_id, {sql.for_each(sql.number('@') + ' AS @', pupils.MEASURES)} FROM unified_rows)"


def filter_grade_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures for rows with no out-of-range grades, keeping rows with null grades."""
    return steps.filter_range(
        _load_numeric_measures(spark, data_dir),
        pupils.GRADES,
        *pupils.GRADE_RANGE,
        keep_nulls=True,
    )


FILTER_GRADE_RANGE_SQL = f"""
SELECT * FROM {_NUMERIC_MEASURES} WHERE {sql.for_each("(@ BETWEEN 0 AND 20) IS NOT FALSE", pupils.GRADES, " AND ")}
"""


def filter_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures for rows within the valid age range, dropping rows with a null age."""
    return steps.filter_range(
        _load_numeric_measures(spark, data_dir),
        ["age"],
        *pupils.AGE_RANGE,
        keep_nulls=False,
    )


FILTER_AGE_RANGE_SQL = f"SELECT * FROM {_NUMERIC_MEASURES} WHERE age BETWEEN 15 AND 22"


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures for rows where absences are non-negative or null."""
    return steps.filter_range(
        _load_numeric_measures(spark, data_dir), ["absences"], 0, keep_nulls=True
    )


FILTER_NON_NEGATIVE_SQL = (
    f"SELECT * FROM {_NUMERIC_MEASURES} WHERE (absences >= 0) IS NOT FALSE"
)


def row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the non-null grades in each cleaned row."""
    return _select_clean_columns(spark, data_dir, *pupils.GRADES, "g_avg")


ROW_MEAN_SQL = f"SELECT row_id, g1, g2, g3, g_avg FROM {sql.CLEAN_ROWS}"


def pass_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cleaned rows with a passing final grade."""
    return _select_clean_columns(spark, data_dir, "g3", "passed")


PASS_FLAG_SQL = f"SELECT row_id, g3, passed FROM {sql.CLEAN_ROWS}"


def ordered_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned row's study time to an ordinal category."""
    return _select_clean_columns(spark, data_dir, "study_load")


ORDERED_CATEGORY_SQL = f"SELECT row_id, study_load FROM {sql.CLEAN_ROWS}"


def any_threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cleaned rows that report heavy drinking on workdays or at weekends."""
    return _select_clean_columns(spark, data_dir, "dalc", "walc", "alc_heavy")


ANY_THRESHOLD_FLAG_SQL = f"SELECT row_id, dalc, walc, alc_heavy FROM {sql.CLEAN_ROWS}"


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned row to an age band."""
    return _select_clean_columns(spark, data_dir, "age", "age_bin")


BUCKETIZE_SQL = f"SELECT row_id, age, age_bin FROM {sql.CLEAN_ROWS}"


def _load_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "unified_rows")


def _load_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.pack_unused_columns(_load_unified(spark, data_dir))


def _load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_unified(spark, data_dir).select("row_id", *pupils.MEASURES)


def _load_numeric_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.coerce_numeric(_load_measures(spark, data_dir), pupils.MEASURES)


def _select_clean_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return cleaning.build_clean_table(_load_packed(spark, data_dir)).select(
        "row_id", *columns
    )
