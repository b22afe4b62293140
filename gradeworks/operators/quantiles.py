"""Exact percentiles, interpolated linearly at zero-based position ``p * (count - 1)``.

Rows are first aggregated into a histogram, which for grades has a few dozen entries per group
regardless of table size. Percentiles are then computed from its cumulative counts. Unlike Spark's
``percentile``, no step holds a group's distinct values in memory.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.columns import ColumnOrName, alias_columns
from gradeworks.functions.numbers import finite
from gradeworks.functions.statistics import total, weighted_mean
from gradeworks.operators.joins import join_lookup
from gradeworks.operators.windows import group_total, running_total, with_window_columns
from gradeworks.storage import materialize

VALUE_COLUMN = "_value"
FREQUENCY_COLUMN = "_rows"

# The sketch used to bound a percentile has a rank error of at most 1 / accuracy; the margin is three times that.
_SKETCH_ACCURACY = 2000
_RANK_MARGIN = 3 / _SKETCH_ACCURACY


def build_histogram(
    df: DataFrame, groups: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Count rows per group and value. NaN and infinite values are counted as null."""
    return df.groupBy(*groups, finite(value).cast("double").alias(VALUE_COLUMN)).agg(
        F.count("*").alias(FREQUENCY_COLUMN)
    )


def row_count() -> Column:
    """Return a histogram aggregate for the group's row count, including nulls."""
    return total(FREQUENCY_COLUMN)


def mean_value() -> Column:
    """Return a histogram aggregate for the group's mean value."""
    return weighted_mean(VALUE_COLUMN, FREQUENCY_COLUMN)


def share_at_least(threshold: float) -> Column:
    """Return a histogram aggregate for the fraction of the group's values at or above ``threshold``."""
    return weighted_mean(
        (F.col(VALUE_COLUMN) >= threshold).cast("int"), FREQUENCY_COLUMN
    )


def summarize_histogram(
    counts: DataFrame,
    groups: Sequence[str],
    fractions: Mapping[str, float],
    **aggregates: Column,
) -> DataFrame:
    """Compute the named percentiles and additional aggregates for each group of a materialized histogram."""
    non_null_count = F.when(
        F.col(VALUE_COLUMN).isNotNull(), F.col(FREQUENCY_COLUMN)
    ).otherwise(0)
    cumulative_df = with_window_columns(
        counts,
        groups,
        [VALUE_COLUMN],
        _reached=running_total(non_null_count),
        _values=group_total(non_null_count),
    )
    percentiles = {
        name: _interpolate_percentile(fraction) for name, fraction in fractions.items()
    }
    return cumulative_df.groupBy(*groups).agg(
        *alias_columns(aggregates), *alias_columns(percentiles)
    )


def _interpolate_percentile(fraction: float) -> Column:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A percentile must lie between 0 and 1, not {fraction}.")
    position = f"(_values - 1) * {float(fraction)}D"
    lower, upper = (
        f"min({VALUE_COLUMN}) FILTER (WHERE _reached > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    weight = f"max({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: ColumnOrName,
    fractions: Mapping[str, float],
    continuous: bool = False,
) -> DataFrame:
    """Compute each group's row count ``n`` and the named percentiles of its finite values.

    Set ``continuous`` for high-cardinality values, where the histogram would be nearly as large as the
    input. This adds one scan but avoids shuffling almost all values; the result is the same.
    """
    if continuous:
        df = _compress_with_sketch(df, groups, value, sorted(fractions.values()))
        value = VALUE_COLUMN
    return summarize_histogram(
        materialize(build_histogram(df, groups, value)),
        groups,
        fractions,
        n=row_count(),
    )


def _compress_with_sketch(
    df: DataFrame, groups: Sequence[str], value: ColumnOrName, fractions: list[float]
) -> DataFrame:
    """Reduce cardinality by collapsing values that cannot be near a requested percentile.

    A sketch with bounded rank error gives an interval around each percentile. Values outside all
    intervals are clamped to the next interval's lower bound, or to the last upper bound. This
    preserves the sort order and every value inside an interval.
    """
    values_df = df.select(*groups, finite(value).cast("double").alias(VALUE_COLUMN))
    edges = [
        fraction + sign * _RANK_MARGIN for fraction in fractions for sign in (-1, 1)
    ]
    estimates = F.percentile_approx(
        VALUE_COLUMN, [min(max(edge, 0.0), 1.0) for edge in edges], _SKETCH_ACCURACY
    )
    # In smaller groups, an interval may span too few rows to contain both interpolation points.
    is_large_group = F.count(VALUE_COLUMN) >= 2 * _SKETCH_ACCURACY
    intervals_df = (
        values_df.groupBy(*groups)
        .agg(F.when(is_large_group, estimates).alias("_edges"))
        .dropna(subset="_edges")
    )
    bounds = [
        (
            F.col("_edges")[index]
            if 0 < edge < 1
            else F.lit(math.copysign(math.inf, edge - 0.5))
        )
        for index, edge in enumerate(edges)
    ]
    original_value = F.col(VALUE_COLUMN)
    clamped_value = F.when(
        original_value.isNull() | F.col("_edges").isNull(), original_value
    )
    for lower, upper in zip(bounds[::2], bounds[1::2]):
        clamped_value = clamped_value.when(
            original_value <= upper, F.greatest(original_value, lower)
        )
    joined_df = join_lookup(values_df, materialize(intervals_df), groups)
    return joined_df.select(
        *groups, clamped_value.otherwise(bounds[-1]).alias(VALUE_COLUMN)
    )
