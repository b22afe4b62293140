"""Queries that read, write, union and run SQL over whole tables."""

from pyspark.sql import DataFrame, SparkSession

from gradeworks import pupils
from gradeworks.operators import stacking
from gradeworks.plans import matching
from gradeworks.queries import sql_parts as sql
from gradeworks.sources import parquet
from gradeworks.sources.csv_tables import write_csv
from gradeworks.sources.parquet import load_table
from gradeworks.storage import new_work_folder

# Spark SQL. Pre-aggregate by grade so that only the counts are joined to the subject averages.
SCHOOL_VS_SUBJECT_QUERY = """
WITH grades AS (
    SELECT school, subject, g3, count(*) AS n FROM gold WHERE g3 BETWEEN 0 AND 20 GROUP BY school, subject, g3
),
subjects AS (SELECT subject, sum(g3 * n) / sum(n) AS subject_avg FROM grades GROUP BY subject)
SELECT school, grades.subject, sum(n) AS n, sum(g3 * n) / sum(n) AS school_avg, subject_avg,
    sum(if(g3 > subject_avg, n, 0)) AS n_above
FROM grades JOIN subjects ON grades.subject <=> subjects.subject
GROUP BY school, grades.subject, subject_avg
"""


def sql_over_gold(
    spark: SparkSession, data_dir: str, query: str = SCHOOL_VS_SUBJECT_QUERY
) -> DataFrame:
    """Run a SQL query against the ``gold`` view. The default compares each school with the subject average."""
    return parquet.run_sql(load_table(spark, data_dir, "gradebook"), query)


SQL_OVER_GOLD_SQL = f"""
SELECT school, subject, count(*) AS n, avg(g3) AS school_avg, subject_avg, count(*) FILTER (g3 > subject_avg) AS n_above
FROM (SELECT *, avg(g3) OVER (PARTITION BY subject) AS subject_avg FROM {sql.GRADED_GOLD})
GROUP BY school, subject, subject_avg
"""


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Parquet files of the gold table into one DataFrame."""
    return load_table(spark, data_dir, "gradebook")


PARQUET_SCAN_SQL = "SELECT * FROM gradebook"


def parquet_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gold row with its source ``filename``."""
    return parquet.with_filename(load_table(spark, data_dir, "gradebook"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the row ID, subject and grades from the gold table, pruning all other columns from the scan."""
    return load_table(spark, data_dir, "gradebook").select(
        "row_id", "subject", *pupils.GRADES
    )


PROJECT_COLUMNS_SQL = "SELECT row_id, subject, g1, g2, g3 FROM gradebook"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table as Parquet and read it back."""
    return parquet.write_parquet(
        load_table(spark, data_dir, "gradebook"), new_work_folder(spark, "gold-copy")
    )


PARQUET_SINK_SQL = PARQUET_SCAN_SQL


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``subject`` column to the Math rows."""
    return stacking.tag_source(
        load_table(spark, data_dir, "math_rows"), "subject", pupils.MATH
    )


TAG_SOURCE_SQL = "SELECT *, 'Math' AS subject FROM math_rows"


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag both subject tables with their subject and union them by column name, keeping duplicates."""
    return matching.union_subjects(
        *(
            load_table(spark, data_dir, name)
            for name in ("math_rows", "portuguese_rows")
        )
    )


UNION_SOURCES_SQL = (
    f"{TAG_SOURCE_SQL} UNION ALL SELECT *, 'Portuguese' FROM portuguese_rows"
)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unioned subject tables as CSV and read them back, keeping empty strings distinct from nulls."""
    return write_csv(
        union_sources(spark, data_dir), new_work_folder(spark, "subjects-csv")
    )


CSV_SINK_SQL = UNION_SOURCES_SQL


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the unified table as CSV and read it back. Empty strings become null; other values are unchanged."""
    unified_df = load_table(spark, data_dir, "unified_rows")
    return write_csv(
        unified_df, new_work_folder(spark, "unified-csv"), keep_empty_text=False
    )


CSV_EXPORT_ROUND_TRIP_SQL = f"""
SELECT * REPLACE ({sql.for_each("nullif(@, '') AS @", (*pupils.TEXT_COLUMNS, *pupils.MEASURES))}) FROM unified_rows
"""
