"""Data quality rules for gold rows and corrections."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.columns import get_missing_columns, all_of
from gradeworks.operators.quality import (
    CheckedRows,
    Rule,
    apply_rules,
    at_least,
    between,
    not_null,
)

UNIQUENESS_RULE = "unique_student_key"
STUDENT_KEY_COLUMN = "student_key"
# The columns that define row order in each gold table variant.
_POSITION_KEYS = (
    ("row_id",),
    ("delivery_id", "file_path", "record_no"),
    ("delivery_id", "file_id", "record_no"),
)


def numeric_rules() -> list[Rule]:
    """Return range checks for grades, absences and age. The age range is wider than the one used in cleaning."""
    return [
        between("range_G1_0_20", "G1", *pupils.GRADE_RANGE),
        between("range_G2_0_20", "G2", *pupils.GRADE_RANGE),
        between("range_G3_0_20", "G3", *pupils.GRADE_RANGE),
        at_least("absences_ge_0", "absences", 0),
        between("age_between_10_30", "age", 10, 30),
    ]


def standard_rules() -> list[Rule]:
    """Return the seven rules that every row must satisfy."""
    return [not_null("school"), not_null("subject"), *numeric_rules()]


def check_rows(df: DataFrame, uniqueness: bool = False) -> CheckedRows:
    """Apply the standard rules. With ``uniqueness``, also fail every row after the first for each student key."""
    if not uniqueness:
        return apply_rules(df, standard_rules())
    checked = apply_rules(df.withColumn("_position", _position(df)), standard_rules())
    with_uniqueness = checked.with_unique_key(
        UNIQUENESS_RULE, pupils.STUDENT_KEY, "_position", STUDENT_KEY_COLUMN
    )
    return replace(with_uniqueness, frame=with_uniqueness.frame.drop("_position"))


def valid_values() -> dict[str, Column]:
    """Return an accepted-values predicate for each column with a fixed domain in the data dictionary."""
    conditions = {
        name: f"{name} BETWEEN {low} AND {high} AND {name} = rint({name})"
        for name, (low, high) in pupils.RANGES.items()
    }
    conditions |= {
        name: f"{name} IN {accepted_values}"
        for name, accepted_values in pupils.CATEGORIES.items()
    }
    return {name: F.expr(condition) for name, condition in conditions.items()}


def valid_grades(*grade_columns: str) -> Column:
    """Return a predicate that checks all given grades are in range. Null and NaN are invalid."""
    return all_of(F.col(name).between(*pupils.GRADE_RANGE) for name in grade_columns)


def _position(df: DataFrame) -> Column:
    """Build a row ordering key from the position columns, falling back to the Parquet file path and row index."""
    for columns in _POSITION_KEYS:
        if not get_missing_columns(df, columns):
            return F.col(columns[0]) if len(columns) == 1 else F.struct(*columns)
    return F.struct("_metadata.file_path", "_metadata.row_index")
