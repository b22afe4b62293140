"""Queries that check ``gradebook`` against the data quality rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.keys import row_key
from gradeworks.operators.quality import (
    Rule,
    at_least,
    between,
    check_column,
    count_domain_values,
    estimate_quality_status,
    evaluate_quality_gate,
)
from gradeworks.plans import quality
from gradeworks.plans.rules import (
    STUDENT_KEY_COLUMN,
    check_rows,
    standard_rules,
    valid_values,
)
from gradeworks.queries import sql_parts as sql
from gradeworks.sources.parquet import load_gradebook, load_table
from gradeworks.sources.run_log import RunLog
from gradeworks.storage import new_work_folder


def dq_run(
    spark: SparkSession, data_dir: str, run_ts: str = "20250701_060000"
) -> DataFrame:
    """Run the seven standard rules, quarantine failing rows and return the run log entry."""
    return quality.run_quality_checks(
        load_gradebook(spark, data_dir), new_work_folder(spark, "quality"), run_ts
    ).log_row


def dq_run_log(
    spark: SparkSession, data_dir: str, run_ts: str = "20250701_060000"
) -> DataFrame:
    """Run the seven standard rules and return the ``dq_runs`` log with the new run appended."""
    return _run_dq_and_read_log(spark, data_dir, run_ts, uniqueness=False)


def dq_run_with_uniqueness(
    spark: SparkSession, data_dir: str, run_ts: str = "20250701_070000"
) -> DataFrame:
    """Return the ``dq_runs`` log after a run that also fails each occurrence of a student key after the first."""
    return _run_dq_and_read_log(spark, data_dir, run_ts, uniqueness=True)


def _run_dq_and_read_log(
    spark: SparkSession, data_dir: str, run_ts: str, uniqueness: bool
) -> DataFrame:
    output_dir = new_work_folder(spark, "quality")
    run_log = RunLog(spark, quality.run_log_path(output_dir))
    run_log.extend(load_table(spark, data_dir, "dq_runs"))
    quality.run_quality_checks(
        load_gradebook(spark, data_dir), output_dir, run_ts, uniqueness
    )
    entries = run_log.read().withColumnRenamed("fail_detail_path", "has_detail")
    return entries.withColumn("has_detail", F.isnotnull("has_detail"))


def _build_run_log_sql(run_ts: str, fail_condition: str, uniqueness: bool) -> str:
    return f"""
    SELECT run_ts, status, total_rows, failed_rows, failed_ratio, threshold_ratio,
        fail_detail_path IS NOT NULL AS has_detail, uniqueness_enabled
    FROM dq_runs
    UNION ALL
    SELECT '{run_ts}', status, total_rows, failed_rows, round_even(failed_rows * 1e6 / total_rows, 0) / 1e6, 0.02,
        failed_rows > 0, {uniqueness}
    FROM (
        SELECT {sql.verdict(fail_condition)}
        FROM (SELECT *, row_id > min(row_id) OVER (PARTITION BY {sql.STUDENT_KEY}) AS is_repeat FROM gradebook)
    )
    """


DQ_RUN_LOG_SQL = _build_run_log_sql("20250701_060000", sql.ROW_FAILS, uniqueness=False)
DQ_RUN_WITH_UNIQUENESS_SQL = _build_run_log_sql(
    "20250701_070000", f"is_repeat OR {sql.ROW_FAILS}", uniqueness=True
)


def dq_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall quality gate status of gold without writing any output."""
    return (
        evaluate_quality_gate(load_gradebook(spark, data_dir), standard_rules())
        .filter("rule_name = 'any'")
        .drop("rule_name")
    )


DQ_VERDICT_SQL = f"SELECT {sql.verdict()} FROM gradebook"


def dq_failure_detail(
    spark: SparkSession, data_dir: str, run_ts: str = "20250701_060000"
) -> DataFrame:
    """Write the failing rows, with all columns and per-rule results, under the run timestamp."""
    checked = check_rows(load_gradebook(spark, data_dir))
    return quality.save_failure_detail(
        checked, new_work_folder(spark, "quality"), run_ts
    )


DQ_FAILURE_DETAIL_SQL = (
    f"SELECT *, {sql.check_columns(*sql.RULES)} FROM gradebook WHERE {sql.ROW_FAILS}"
)


def dq_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows per rule, ranked by descending count."""
    return check_rows(load_gradebook(spark, data_dir)).rule_counts()


_FAILURES_PER_RULE = " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, count(*) AS failed_rows FROM gradebook WHERE NOT ({pass_condition})"
    for name, pass_condition in sql.RULES.items()
)
DQ_RULE_COUNTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY failed_rows DESC, rule_name) AS rk FROM ({_FAILURES_PER_RULE})
"""


def row_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hashed student key for each row."""
    gold = load_gradebook(spark, data_dir)
    return gold.select(
        "row_id", row_key(gold, pupils.STUDENT_KEY).alias(STUDENT_KEY_COLUMN)
    )


ROW_KEY_HASH_SQL = f"SELECT row_id, {sql.STUDENT_KEY} AS student_key FROM gradebook"


def dq_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's hashed student key and flag occurrences after the first as duplicates."""
    return quality.flag_duplicate_student_keys(load_gradebook(spark, data_dir))


DQ_UNIQUE_KEY_SQL = f"""
SELECT *, min(row_id) OVER same AS first_row_id, count(*) OVER same AS key_rows,
    row_id = min(row_id) OVER same AS check_unique_student_key
FROM ({ROW_KEY_HASH_SQL}) WINDOW same AS (PARTITION BY student_key)
"""


def dq_school_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid rows from passing schools, quarantine all other rows and return each school's quality status."""
    return quality.gate_schools(
        load_gradebook(spark, data_dir), new_work_folder(spark, "school-gate")
    ).verdicts


DQ_SCHOOL_GATE_SQL = f"""
SELECT *, if(status = 'PASS', total_rows - failed_rows, 0) AS published_rows
FROM (SELECT school, {sql.verdict()} FROM gradebook GROUP BY school)
"""


def dq_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every column against the data dictionary, which goes beyond the seven standard rules."""
    return count_domain_values(
        load_gradebook(spark, data_dir), valid_values(), "row_id"
    )


_IS_VALID = {
    name: f"{name} IN {values}" for name, values in pupils.CATEGORIES.items()
} | {
    name: f"if(isnan({name}), NULL, {name} IN {tuple(range(low, high + 1))})"
    for name, (low, high) in pupils.RANGES.items()
}
DQ_DOMAIN_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER (is_valid IS NULL) AS n_null,
        count(*) FILTER (is_valid) AS n_valid, count(*) FILTER (NOT is_valid) AS n_invalid,
        min(row_id) FILTER (NOT is_valid) AS first_invalid_row_id
    FROM (SELECT row_id, {is_valid} AS is_valid FROM gradebook)"""
    for name, is_valid in _IS_VALID.items()
)


def dq_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality gate with custom rules on an unrelated table, ``lineitem``."""
    rules = [
        Rule("flag_present", F.isnotnull("l_returnflag"), ["l_returnflag"]),
        between("quantity_1_50", "l_quantity", 1, 50),
        at_least("price_ge_1000", "l_extendedprice", 1000),
        Rule(
            "discount_plus_tax",
            F.col("l_discount") + F.col("l_tax") < 0.175,
            ["l_discount", "l_tax"],
        ),
    ]
    return evaluate_quality_gate(load_table(spark, data_dir, "lineitem"), rules)


_ITEM_RULES = {
    "flag_present": "l_returnflag IS NOT NULL",
    "quantity_1_50": "l_quantity BETWEEN 1 AND 50",
    "price_ge_1000": "l_extendedprice >= 1000 AND NOT isnan(l_extendedprice)",
    "discount_plus_tax": "l_discount + l_tax < 0.175",
}
DQ_CUSTOM_RULES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, {sql.verdict(f'({pass_condition}) IS NOT TRUE')} FROM lineitem"
    for name, pass_condition in {
        **_ITEM_RULES,
        "any": " AND ".join(_ITEM_RULES.values()),
    }.items()
)


def sampled_dq_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quality status from a 10% random sample of the rows."""
    return estimate_quality_status(
        check_rows(load_gradebook(spark, data_dir)), "row_id", rate=0.1
    )


_NOT_NULL_RULES = ("not_null_school", "not_null_subject")
_RANGE_RULES = ("range_G1_0_20", "range_G2_0_20", "range_G3_0_20", "age_between_10_30")
_MINIMUM_RULES = ("absences_ge_0",)


def dq_check_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's per-rule results and whether any rule failed."""
    checked = check_rows(load_gradebook(spark, data_dir))
    return checked.frame.select(
        "row_id",
        *map(check_column, checked.rule_names),
        (~checked.passed).alias("any_fail"),
    )


DQ_CHECK_MATRIX_SQL = f"SELECT row_id, {sql.check_columns(*sql.RULES)}, {sql.ROW_FAILS} AS any_fail FROM gradebook"


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each row has a non-null school and subject."""
    return _select_rule_results(spark, data_dir, _NOT_NULL_RULES)


DQ_NOT_NULL_SQL = f"SELECT row_id, {sql.check_columns(*_NOT_NULL_RULES)} FROM gradebook"


def dq_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each row's grades and age are within their valid ranges."""
    return _select_rule_results(spark, data_dir, _RANGE_RULES)


DQ_RANGE_SQL = f"SELECT row_id, {sql.check_columns(*_RANGE_RULES)} FROM gradebook"


def dq_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each row's absence count is present and non-negative."""
    return _select_rule_results(spark, data_dir, _MINIMUM_RULES)


DQ_MINIMUM_SQL = f"SELECT row_id, {sql.check_columns(*_MINIMUM_RULES)} FROM gradebook"


def _select_rule_results(
    spark: SparkSession, data_dir: str, rule_names: Sequence[str]
) -> DataFrame:
    return dq_check_matrix(spark, data_dir).select(
        "row_id", *map(check_column, rule_names)
    )
