"""Small helpers for combining columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.errors import MissingColumnError

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Column inputs through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*alias_columns(fields))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Build a generator expression that emits one row per struct."""
    return F.inline(F.array(*structs))


def with_expensive_columns(
    df: DataFrame, columns: Mapping[str, Column], per_step: int
) -> DataFrame:
    """Add or replace columns like ``withColumns``, for large or expensive expressions.

    No expression may read a column that another one replaces.

    Expressions are evaluated in batches of ``per_step`` inside single-row generators. This stops Spark from
    inlining them into downstream filters and makes codegen emit one Java method per batch. A single method
    could exceed the 8,000-byte limit above which the JVM skips JIT compilation.
    """
    for names in batched(columns, per_step):
        temp_columns = {
            f"_new_{index}": columns[name] for index, name in enumerate(names)
        }
        temp_df = df.select("*", explode_structs([record(**temp_columns)]))
        df = temp_df.withColumns(
            {name: F.expr(alias) for name, alias in zip(names, temp_columns)}
        ).drop(*temp_columns)
    return df


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms."""
    return reduce(operator.add, terms)


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_match(cases: Mapping[str | int, Column]) -> Column:
    """Build a CASE WHEN that returns the first matching label, defaulting to null or a chained ``.otherwise(...)``."""
    (label, condition), *rest = cases.items()
    return reduce(
        lambda acc, case: acc.when(case[1], case[0]), rest, F.when(condition, label)
    )


def get_missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` missing from the DataFrame. Case-insensitive, like Spark's column resolution."""
    existing = {name.lower() for name in df.columns}
    return [name for name in names if name.lower() not in existing]


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist in the DataFrame."""
    return [name for name in names if not get_missing_columns(df, [name])]


def get_float_columns(df: DataFrame) -> set[str]:
    """Return the lowercased names of the float and double columns, which can contain NaN."""
    return {name.lower() for name, dtype in df.dtypes if dtype in ("float", "double")}


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` if the DataFrame is missing any of ``names``."""
    if missing := get_missing_columns(df, names):
        raise MissingColumnError(
            f"The table lacks required columns: {', '.join(missing)}"
        )
