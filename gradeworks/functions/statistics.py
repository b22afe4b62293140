"""Aggregate expressions that safely handle constant, very small and empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeworks.functions.columns import ColumnOrName, as_column

# Correlations smaller than this are floating-point noise around zero.
ZERO_TOLERANCE = 1e-9


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def varies(value: ColumnOrName) -> Column:
    """Check whether the group has at least two distinct values. Unlike a computed variance, this is exact."""
    return F.min(value) < F.max(value)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    value = as_column(value)
    weight = as_column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def correlation_from_moments(
    co_moment: Column, moment_x: Column, moment_y: Column
) -> Column:
    """Compute Pearson's r from centred sums of products, clamped to [-1, 1] to guard against rounding error."""
    ratio = F.try_divide(co_moment, F.sqrt(moment_x) * F.sqrt(moment_y))
    return F.when(
        ratio.isNotNull() & ~F.isnan(ratio),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)),
    )


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute Pearson's r over rows where both columns are non-null; null if either is constant on those rows.

    Spark's ``corr`` fails the query on a constant column when ANSI mode is on.
    """
    x, y = as_column(x), as_column(y)
    is_defined = varies(F.when(y.isNotNull(), x)) & varies(F.when(x.isNotNull(), y))
    return F.when(
        is_defined,
        correlation_from_moments(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)),
    )


def snap_to_zero(correlation: Column) -> Column:
    """Replace correlations within ``ZERO_TOLERANCE`` of zero with exactly 0."""
    return F.when(F.abs(correlation) < ZERO_TOLERANCE, 0.0).otherwise(correlation)
