"""Row-level feature expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeworks.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    first_match,
    holds,
    sum_of,
)


def row_mean(values: Sequence[ColumnOrName], decimals: int = 2) -> Column:
    """Return the row-wise mean of the non-null values, rounded half to even, or null if all are null."""
    values = [as_column(value) for value in values]
    total = sum_of(F.coalesce(value.cast("double"), F.lit(0.0)) for value in values)
    count = sum_of(value.isNotNull().cast("int") for value in values)
    scale = float(10**decimals)
    return F.rint(F.try_divide(total, count) * scale) / scale


def threshold_flag(value: ColumnOrName, threshold: float) -> Column:
    """Return 1 if the value is at or above the threshold, else 0. Nulls are preserved."""
    return (as_column(value) >= threshold).cast("int")


def any_threshold_flag(values: Sequence[ColumnOrName], threshold: float) -> Column:
    """Return 1 if any value is at or above the threshold, else 0. Never returns null."""
    return holds(any_of(as_column(value) >= threshold for value in values)).cast("int")


def ordered_category(value: ColumnOrName, name: str) -> Column:
    """Alias the column and mark it as an ordered categorical in the schema metadata."""
    return as_column(value).alias(name, metadata={"ordered": True})


def bucketize(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the bin containing the value, or null if it is out of range.

    Bins are right-inclusive, and the first bin also includes its lower edge.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("There must be one more edge than labels.")
    value = as_column(value)
    return first_match(
        {
            label: value.between(edges[0], upper)
            for label, upper in zip(labels, edges[1:])
        }
    )
