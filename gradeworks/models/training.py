"""Shared model utilities: the train/test split and ordinal feature encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.columns import all_of, holds, with_expensive_columns
from gradeworks.plans.rules import valid_grades

SPLIT = "data_split"
TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# One in this many labelled rows is held out. Splitting by row ID keeps assignments stable as the table grows.
TEST_SPLIT_MODULUS = 5


def data_split() -> Column:
    """Return the row's split: ``unlabelled`` if it has no valid final grade, otherwise ``test`` or ``train``."""
    is_test = F.col("row_id") % TEST_SPLIT_MODULUS == 0
    return (
        F.when(~holds(valid_grades("g3")), UNLABELLED)
        .when(is_test, TEST)
        .otherwise(TRAIN)
    )


def within_ranges(*columns: str) -> Column:
    """Return whether the numeric columns all lie within the data dictionary's bounds."""
    return all_of(F.expr(_within_range(name)) for name in columns)


def level_count(column: str) -> int:
    """Return a column's number of levels: one per valid value, plus one for missing or invalid values."""
    if column in pupils.CATEGORIES:
        return len(pupils.CATEGORIES[column]) + 1
    low, high = pupils.RANGES[column]
    return high - low + 2


def encode_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode each column as a level: the value's one-based index among the column's valid values.

    Nulls, unknown categories and out-of-range numbers map to level 0.
    """
    return with_expensive_columns(
        df, {name: _encode_level(name) for name in columns}, per_step=12
    )


def _within_range(column: str) -> str:
    low, high = pupils.RANGES[column]
    return f"{column} BETWEEN {low} AND {high}"


def _encode_level(column: str) -> Column:
    if column in pupils.CATEGORIES:
        levels = enumerate(pupils.CATEGORIES[column], start=1)
        cases = " ".join(
            f"WHEN {column} = '{category}' THEN {level}" for level, category in levels
        )
    else:
        cases = f"WHEN {_within_range(column)} THEN floor({column}) + {1 - pupils.RANGES[column][0]}"
    return F.expr(f"tinyint(CASE {cases} ELSE 0 END)")
