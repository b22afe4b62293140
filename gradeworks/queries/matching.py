"""Record linkage queries that match pupils across ``math_rows`` and ``portuguese_rows``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gradeworks import pupils
from gradeworks.plans import matching
from gradeworks.queries import sql_parts as sql
from gradeworks.sources.parquet import load_table

logger = logging.getLogger(__name__)

_MATCHED_PAIRS = f"math_rows x JOIN portuguese_rows y ON {sql.for_each('x.@ IS NOT DISTINCT FROM y.@', pupils.MATCH_KEY, ' AND ')}"


def match_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pupils who take both subjects by joining on thirteen personal attributes, and log the pair count."""
    math_df, portuguese_df = _load_subject_tables(spark, data_dir)
    logger.info("Matched pairs: %d", matching.count_pairs(math_df, portuguese_df))
    return matching.match_students(math_df, portuguese_df)


_NON_KEY_COLUMNS = [name for name in pupils.COLUMNS if name not in pupils.MATCH_KEY]
MATCH_STUDENTS_SQL = f"""
SELECT x.row_id AS row_id_x, y.row_id AS row_id_y, {sql.for_each("x.@", pupils.MATCH_KEY)},
    {sql.for_each("x.@ AS @_x", _NON_KEY_COLUMNS)}, {sql.for_each("y.@ AS @_y", _NON_KEY_COLUMNS)}
FROM {_MATCHED_PAIRS}
"""


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cross-subject matches, unmatched rows and ambiguous join keys per school."""
    return matching.match_coverage(*_load_subject_tables(spark, data_dir))


MATCH_COVERAGE_SQL = f"""
SELECT school, count(*) FILTER (is_math) AS n_math, count(*) FILTER (NOT is_math) AS n_portuguese,
    count(*) FILTER (p = 0) AS unmatched_math, count(*) FILTER (m = 0) AS unmatched_portuguese,
    CAST(sum(if(is_math, p, 0)) AS BIGINT) AS n_pairs, count(*) FILTER (is_math AND m * p = 1) AS one_to_one_pairs,
    count(DISTINCT row({sql.MATCH_KEY})) FILTER (m * p > 1) AS ambiguous_keys
FROM (
    SELECT *, count(*) FILTER (is_math) OVER same AS m, count(*) FILTER (NOT is_math) OVER same AS p
    FROM (SELECT *, true AS is_math FROM math_rows UNION ALL SELECT *, false FROM portuguese_rows)
    WINDOW same AS (PARTITION BY {sql.MATCH_KEY})
)
GROUP BY school
"""


def cross_subject_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matched pupils' final grades in Math and Portuguese per school."""
    return matching.compare_subjects(*_load_subject_tables(spark, data_dir))


CROSS_SUBJECT_COMPARISON_SQL = f"""
SELECT x.school, count(*) AS n_pairs, avg(x.g3) AS avg_math, avg(y.g3) AS avg_portuguese,
    count(*) FILTER (x.g3 >= 10 AND y.g3 >= 10) AS passed_both,
    count(*) FILTER (x.g3 >= 10 AND y.g3 < 10) AS passed_math_only,
    count(*) FILTER (x.g3 < 10 AND y.g3 >= 10) AS passed_portuguese_only,
    count(*) FILTER (x.g3 < 10 AND y.g3 < 10) AS passed_neither,
    {sql.zero_if_negligible(sql.pearson("x.g3", "y.g3"))} AS corr_g3
FROM {_MATCHED_PAIRS} WHERE x.g3 BETWEEN 0 AND 20 AND y.g3 BETWEEN 0 AND 20 GROUP BY x.school
"""


def one_to_one_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ambiguous matches so that each row has at most one match."""
    return matching.resolve_matches(*_load_subject_tables(spark, data_dir))


def pupil_link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rows that may be the same pupil, across and within subjects, allowing one differing field per link."""
    return matching.cluster_pupils(*_load_subject_tables(spark, data_dir))


def _load_subject_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "math_rows"), load_table(
        spark, data_dir, "portuguese_rows"
    )
