"""Skew-resistant window functions for groups of any size.

A Spark window shuffles each group to one task, which fails for groups as large as an entire subject or
log. These functions produce the same results while distributing large groups across the cluster.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradeworks.functions.columns import ColumnOrName, as_column, alias_columns
from gradeworks.operators.joins import join_null_safe, join_lookup
from gradeworks.operators.skew import split_skewed_groups
from gradeworks.storage import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated over a group split into range partitions (slices).

    ``within`` evaluates the function over one slice, ``summary`` aggregates a slice given its sort
    columns, ``across`` derives a carry-over value from the group's slice summaries, and ``combine``
    merges the slice-local result with that carry-over value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Sequence[ColumnOrName]], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_total(weight: ColumnOrName) -> WindowFunction:
    """Build a cumulative sum of a non-null weight, including the current row. A weight of 1 gives row numbers."""
    return WindowFunction(
        within=lambda window: F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: F.sum(weight),
        across=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def group_total(weight: ColumnOrName) -> WindowFunction:
    """Build a sum of a non-null weight over the entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowFunction(
        within=lambda window: F.sum(weight).over(window.rowsBetween(*unbounded_frame)),
        summary=lambda order: F.sum(weight),
        across=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def lag_value(value: ColumnOrName) -> WindowFunction:
    """Build a window function for the previous row's value. Sort keys must be plain ascending columns."""
    return _build_offset_function(value, F.lag, F.max_by)


def lead_value(value: ColumnOrName) -> WindowFunction:
    """Build a window function for the next row's value. Sort keys must be plain ascending columns."""
    return _build_offset_function(value, F.lead, F.min_by)


def _build_offset_function(
    value: ColumnOrName, offset_fn: Callable, boundary_fn: Callable
) -> WindowFunction:
    # Wrap the value in a struct to distinguish a null value from having no adjacent row in this slice.
    value_struct = F.struct(as_column(value).alias("value"))
    return WindowFunction(
        within=lambda window: offset_fn(value_struct).over(window),
        summary=lambda order: boundary_fn(value_struct, F.struct(*order)),
        across=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def with_window_columns(
    frame: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnOrName],
    **functions: WindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``groups`` and sorted by ``order``.

    ``order`` must have no ties within a group. If ``groups`` is empty, all rows form a single group.
    """
    if not groups:
        return _evaluate_by_slices(frame, groups, order, functions)
    non_skewed_df, skewed_df = split_skewed_groups(frame, groups)
    window = Window.partitionBy(*groups).orderBy(*order)
    result_df = non_skewed_df.withColumns(
        {
            name: f.combine(f.within(window), F.lit(None))
            for name, f in functions.items()
        }
    )
    return (
        result_df
        if skewed_df is None
        else result_df.unionByName(
            _evaluate_by_slices(skewed_df, groups, order, functions)
        )
    )


def _evaluate_by_slices(
    frame: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnOrName],
    functions: dict[str, WindowFunction],
) -> DataFrame:
    """Range-partition the rows into slices, evaluate each independently and carry results across boundaries."""
    # Range boundaries are resampled on every evaluation, so materialize to give both consumers the same slices.
    sliced_df = materialize(
        frame.repartitionByRange(*groups, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*groups)
    cross_slice_window = group_window.orderBy(_SLICE_COLUMN)
    carry_df = (
        sliced_df.groupBy(_SLICE_COLUMN, *groups)
        .agg(*alias_columns({name: f.summary(order) for name, f in functions.items()}))
        .withColumns(
            {
                f"_carry_{name}": f.across(F.col(name), cross_slice_window)
                for name, f in functions.items()
            }
        )
        .withColumn("_slices", F.count("*").over(group_window))
        .filter("_slices > 1")
        .drop("_slices", *functions)
    )
    slice_window = Window.partitionBy(_SLICE_COLUMN, *groups).orderBy(*order)
    results = {
        name: f.combine(F.col(name), F.col(f"_carry_{name}"))
        for name, f in functions.items()
    }
    partial_df = sliced_df.withColumns(
        {name: f.within(slice_window) for name, f in functions.items()}
    )
    # Only a slice's first and last groups can span other slices, so the broadcast has at most two rows per slice.
    joined_df = join_null_safe(
        partial_df, F.broadcast(carry_df), [_SLICE_COLUMN, *groups], "left"
    )
    return joined_df.select(*frame.columns, *alias_columns(results))


def with_first_and_count(
    frame: DataFrame,
    keys: Sequence[str],
    position: ColumnOrName,
    first_col: str,
    count_col: str,
) -> DataFrame:
    """Add each key's minimum ``position`` as ``first_col`` and its row count as ``count_col``.

    Skewed keys use partial aggregation and a lookup join to avoid shuffling their rows.
    """
    aggregates = {first_col: F.min(position), count_col: F.count("*")}
    non_skewed_df, skewed_df = split_skewed_groups(frame, keys, costly=True)
    result_df = non_skewed_df.withColumns(
        {name: agg.over(Window.partitionBy(*keys)) for name, agg in aggregates.items()}
    )
    if skewed_df is None:
        return result_df
    key_stats_df = materialize(skewed_df.groupBy(*keys).agg(*alias_columns(aggregates)))
    return result_df.unionByName(join_lookup(skewed_df, key_stats_df, keys))
