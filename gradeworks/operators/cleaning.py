"""Deduplication, type coercion, whitespace stripping and range filters."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    get_existing_columns,
    quoted,
    require_columns,
    with_expensive_columns,
)
from gradeworks.functions.numbers import parse_bigint, parse_double
from gradeworks.functions.text import strip

COPIES_COLUMN = "copies"


def deduplicate_rows(df: DataFrame, position_columns: Sequence[str]) -> DataFrame:
    """Deduplicate on all but ``position_columns``, keeping the first row and counting occurrences in ``copies``.

    ``position_columns`` is an id, or an integer id and a record number within it. Partial aggregation
    combines duplicates before the shuffle, so heavily duplicated rows do not cause skew.
    """
    value_columns = [name for name in df.columns if name not in position_columns]
    first_position = [
        F.min_by(name, _encode_position(*position_columns)).alias(name)
        for name in position_columns
    ]
    deduplicated_df = df.groupBy(*value_columns).agg(
        *first_position, F.count("*").alias(COPIES_COLUMN)
    )
    return deduplicated_df.selectExpr(*map(quoted, df.columns), COPIES_COLUMN)


def _encode_position(major: str, minor: str | None = None) -> Column:
    """Encode a position as a scalar to allow hash aggregation; a struct would make Spark sort the whole table."""
    if minor is None:
        return F.col(major)
    return F.col(major).cast("decimal(19,0)") * F.lit(Decimal(10**19)) + F.col(minor)


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double, preserving fractions. Non-numeric values become null; missing columns are skipped."""
    return df.withColumns(
        {name: parse_double(name) for name in get_existing_columns(df, columns)}
    )


def coerce_integer(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Cast columns to bigint. Non-numeric values become null; a missing column raises an error.

    A number not representable as a bigint, such as 12.5, fails the query if ``strict`` and otherwise becomes null.
    """
    require_columns(df, columns)

    def to_bigint(name: str) -> Column:
        if not strict:
            return parse_bigint(name)
        message = F.format_string(
            "Column %s holds a number that is no integer: %s", F.lit(name), name
        )
        return F.coalesce(
            parse_bigint(name),
            F.when(parse_double(name).isNotNull(), F.raise_error(message)),
        )

    return with_expensive_columns(
        df, {name: to_bigint(name) for name in columns}, per_step=4
    )


def junk_columns(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return, per row, the comma-separated names of the columns with a non-null, non-numeric value."""
    is_invalid = {
        name: F.isnotnull(name) & parse_double(name).isNull()
        for name in get_existing_columns(df, columns)
    }
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in is_invalid.items())
    )


def strip_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing whitespace, preserving case and nulls. Missing columns are skipped."""
    columns = get_existing_columns(df, columns)
    # Most rows contain only visible ASCII, and one check per row is much cheaper than stripping each value.
    flagged_df = with_expensive_columns(
        df, {"_maybe_padded": F.concat_ws("", *columns).rlike("[^!-~]")}, per_step=1
    )
    maybe_padded = F.col("_maybe_padded")
    stripped = {
        name: F.coalesce(F.when(maybe_padded, strip(name)), name) for name in columns
    }
    return flagged_df.withColumns(stripped).drop("_maybe_padded")


def in_range(
    values: Sequence[ColumnOrName],
    low: float,
    high: float | None = None,
    *,
    nulls_pass: bool
) -> Column:
    """Check that all values are within the inclusive bounds. Never returns null: nulls evaluate to ``nulls_pass``."""

    def is_within_bounds(value: Column) -> Column:
        return (
            (value >= low) & ~F.isnan(value)
            if high is None
            else value.between(low, high)
        )

    return all_of(
        F.coalesce(is_within_bounds(as_column(value)), F.lit(nulls_pass))
        for value in values
    )


def filter_range(
    df: DataFrame,
    columns: Sequence[str],
    low: float,
    high: float | None = None,
    *,
    keep_nulls: bool
) -> DataFrame:
    """Keep the rows where all ``columns`` are within the inclusive bounds. The upper bound is optional."""
    return df.filter(in_range(columns, low, high, nulls_pass=keep_nulls))
