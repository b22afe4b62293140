"""DuckDB SQL fragments shared by multiple queries."""

from gradeworks import pupils
from gradeworks.plans.corrections import UPDATABLE_COLUMNS

PUPIL_COLUMNS = ", ".join(pupils.COLUMNS)
MATCH_KEY = ", ".join(pupils.MATCH_KEY)
RANK_ORDER = "g3 DESC NULLS LAST, g2 DESC NULLS LAST, g1 DESC NULLS LAST"


def for_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def round_half_up(expr: str) -> str:
    """Return SQL that rounds a double to two decimal places, with ties rounded away from zero."""
    return f"round({expr} * 100) / 100"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, yielding null for invalid input."""
    pattern = r"[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\s\v\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def pearson(x: str, y: str) -> str:
    """Return a SQL aggregate for the Pearson correlation, which is null when undefined."""
    return finite_or_null(f"corr({x}, {y})")


def zero_if_negligible(correlation: str) -> str:
    """Return SQL that replaces a near-zero correlation with 0."""
    return f"CASE WHEN abs({correlation}) < 1e-9 THEN 0 ELSE {correlation} END"


def percentiles(expr: str, *percents: int) -> str:
    """Return SQL percentile aggregates aliased as ``p<percent>``, e.g. ``p10``."""
    return ", ".join(
        f"quantile_cont({expr}, {percent / 100}) AS p{percent}" for percent in percents
    )


FINITE_GOLD = f"(SELECT * REPLACE ({for_each(finite_or_null('@') + ' AS @', pupils.MEASURES)}) FROM gradebook)"
GRADED_GOLD = "(SELECT * FROM gradebook WHERE g3 BETWEEN 0 AND 20)"

# Check for NaN explicitly: DuckDB may evaluate a comparison from Parquet min/max statistics, which exclude NaN.
RULES = {
    "not_null_school": "school IS NOT NULL",
    "not_null_subject": "subject IS NOT NULL",
    "range_G1_0_20": "(g1 BETWEEN 0 AND 20 AND NOT isnan(g1)) IS TRUE",
    "range_G2_0_20": "(g2 BETWEEN 0 AND 20 AND NOT isnan(g2)) IS TRUE",
    "range_G3_0_20": "(g3 BETWEEN 0 AND 20 AND NOT isnan(g3)) IS TRUE",
    "absences_ge_0": "(absences >= 0 AND NOT isnan(absences)) IS TRUE",
    "age_between_10_30": "(age BETWEEN 10 AND 30 AND NOT isnan(age)) IS TRUE",
}
ROW_FAILS = f"NOT ({for_each('(@)', RULES.values(), ' AND ')})"


def check_columns(*rule_names: str) -> str:
    """Return a SQL select list with a boolean ``check_<rule>`` column for each given rule."""
    return ", ".join(f"{RULES[name]} AS check_{name.lower()}" for name in rule_names)


def verdict(failure_condition: str = ROW_FAILS) -> str:
    """Return the data quality aggregates ``total_rows``, ``failed_rows``, ``failed_ratio`` and ``status``."""
    failed = f"count(*) FILTER ({failure_condition})"
    status = f"CASE WHEN {failed} / count(*) <= 0.02 THEN 'PASS' ELSE 'FAIL' END"
    return f"count(*) AS total_rows, {failed} AS failed_rows, {failed} / count(*) AS failed_ratio, {status} AS status"


def _key_part(name: str) -> str:
    if name not in pupils.MEASURES:
        return f"coalesce({name}, 'nan')"
    as_int = f"CASE WHEN {name} = trunc({name}) THEN try_cast({name} AS BIGINT) END"
    return f"coalesce(CAST({as_int} AS VARCHAR), CASE WHEN NOT isnan({name}) THEN CAST({name} AS VARCHAR) END, 'nan')"


STUDENT_KEY = f"md5(concat_ws('|', {', '.join(map(_key_part, pupils.STUDENT_KEY))}))"

# Each unified row with its parsed measures (``<measure>_value``), first occurrence's row ID and validation outcome.
ROWS_WITH_REJECT_REASON = f"""(
    SELECT *, CASE
        WHEN row_id > first_row_id THEN 'duplicate'
        WHEN {for_each("@_value <> trunc(@_value) OR abs(@_value) >= 2 ** 63", pupils.MEASURES, " OR ")} THEN 'non_integer'
        WHEN {for_each("@_value NOT BETWEEN 0 AND 20", pupils.GRADES, " OR ")} THEN 'bad_grade'
        WHEN age_value IS NULL THEN 'null_age'
        WHEN age_value NOT BETWEEN 15 AND 22 THEN 'bad_age'
        WHEN absences_value < 0 THEN 'bad_absences'
        ELSE 'final' END AS outcome
    FROM (
        SELECT *, {for_each(number("@") + " AS @_value", pupils.MEASURES)},
            min(row_id) OVER (PARTITION BY {PUPIL_COLUMNS}, subject) AS first_row_id
        FROM unified_rows
    )
)"""

CLEAN_ROWS = f"""(
    SELECT *,
        round(list_avg([g1, g2, g3]), 2) AS g_avg,
        CAST(g3 >= 10 AS INTEGER) AS passed,
        studytime AS study_load,
        CAST((dalc >= 3 OR walc >= 3) IS TRUE AS INTEGER) AS alc_heavy,
        CASE WHEN age <= 16 THEN '15-16' WHEN age <= 18 THEN '17-18' ELSE '19-22' END AS age_bin
    FROM (
        SELECT row_id, {PUPIL_COLUMNS}, subject
        FROM (
            SELECT * REPLACE (
                {for_each("CAST(@_value AS BIGINT) AS @", pupils.MEASURES)},
                {for_each(strip_whitespace("@") + " AS @", pupils.TEXT_COLUMNS)}
            )
            FROM {ROWS_WITH_REJECT_REASON} WHERE outcome = 'final'
        )
    )
)"""

ACCEPTED_UPDATES = "(SELECT DISTINCT * FROM grade_updates WHERE row_id IS NOT NULL AND changed_at IS NOT NULL)"


def corrected_gold(as_of: str = "infinity") -> str:
    """Return a subquery that applies each row's latest accepted update at or before ``as_of`` to the gold table."""
    return f"""(
    SELECT g.* REPLACE (
            coalesce(g.row_id, u.row_id) AS row_id,
            {for_each("CASE WHEN u.row_id IS NULL THEN g.@ ELSE u.@ END AS @", UPDATABLE_COLUMNS)}
        ),
        u.update_id AS last_update_id,
        u.changed_at AS last_changed_at
    FROM gradebook g
    FULL JOIN (
        SELECT * FROM {ACCEPTED_UPDATES} WHERE changed_at <= TIMESTAMP '{as_of}'
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
    ) u ON g.row_id = u.row_id
    WHERE u.withdrawn IS NOT TRUE
)"""


CORRECTED_GOLD = corrected_gold()
