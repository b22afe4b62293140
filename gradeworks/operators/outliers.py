"""Histogram-based box plot statistics and IQR outlier removal."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.columns import ColumnOrName
from gradeworks.functions.keys import fingerprint
from gradeworks.functions.statistics import total, weighted_mean
from gradeworks.operators.joins import join_null_safe
from gradeworks.operators.quantiles import (
    FREQUENCY_COLUMN,
    VALUE_COLUMN,
    build_histogram,
    summarize_histogram,
)
from gradeworks.operators.skew import map_bounded_groups, split_skewed_groups
from gradeworks.storage import materialize

# Values more than this many interquartile ranges (IQR) below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5
_QUARTILES = {"q1": 0.25, "p50": 0.5, "q3": 0.75}
# The trimming round in which a value was removed, or 0 if it was retained.
_REMOVAL_ROUND_COLUMN = "_removed_in"


def box_stats(df: DataFrame, groups: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Compute the count, quartiles, whiskers and outlier count of each group's finite values.

    Groups with no finite values are omitted.
    """
    histogram_df = _with_quartiles(_build_finite_histogram(df, groups, value), groups)
    inlier_value = F.when(_is_within_iqr_bounds(), F.col(VALUE_COLUMN))
    stats_df = histogram_df.groupBy(*groups, *_QUARTILES).agg(
        F.sum(FREQUENCY_COLUMN).alias("n"),
        F.least(F.min(inlier_value), "q1").alias("whisker_lo"),
        F.greatest(F.max(inlier_value), "q3").alias("whisker_hi"),
        total(F.when(~_is_within_iqr_bounds(), F.col(FREQUENCY_COLUMN))).alias(
            "n_outliers"
        ),
    )
    return stats_df.select(
        *groups, "n", *_QUARTILES, "whisker_lo", "whisker_hi", "n_outliers"
    )


def trim_outliers(df: DataFrame, groups: Sequence[str], value_col: str) -> DataFrame:
    """Iteratively remove each group's outliers until none remain, then summarize the retained values.

    Returns the counts ``n`` and ``n_kept``, the number of rounds that removed values (``n_rounds``),
    and the min, max and mean of the retained values. A group whose histogram fits in one task is trimmed
    in memory; groups with higher cardinality are trimmed with one Spark job per round.
    """
    non_skewed_df, skewed_df = split_skewed_groups(
        _build_finite_histogram(df, groups, value_col), groups
    )
    keyed_df = non_skewed_df.withColumn("_group", fingerprint(groups))
    schema = keyed_df.withColumn(_REMOVAL_ROUND_COLUMN, F.lit(0)).schema
    flagged_df = map_bounded_groups(
        keyed_df, ["_group"], [VALUE_COLUMN], _trim_batch, schema
    ).drop("_group")
    if skewed_df is not None:
        flagged_df = flagged_df.unionByName(_trim_distributed(skewed_df, groups))
    is_retained = F.col(_REMOVAL_ROUND_COLUMN) == 0
    retained_value = F.when(is_retained, F.col(VALUE_COLUMN))
    return flagged_df.groupBy(*groups).agg(
        F.sum(FREQUENCY_COLUMN).alias("n"),
        total(F.when(is_retained, F.col(FREQUENCY_COLUMN))).alias("n_kept"),
        F.max(_REMOVAL_ROUND_COLUMN).alias("n_rounds"),
        F.min(retained_value).alias(f"min_{value_col}"),
        F.max(retained_value).alias(f"max_{value_col}"),
        weighted_mean(retained_value, FREQUENCY_COLUMN).alias(f"avg_{value_col}"),
    )


def _build_finite_histogram(
    df: DataFrame, groups: Sequence[str], value: ColumnOrName
) -> DataFrame:
    return materialize(build_histogram(df, groups, value).dropna(subset=VALUE_COLUMN))


def _with_quartiles(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    return join_null_safe(
        counts, summarize_histogram(counts, groups, _QUARTILES), groups
    )


def _compute_iqr_bounds(q1, q3):
    """Return the lower and upper outlier bounds. Accepts numeric values or Spark columns."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def _is_within_iqr_bounds() -> Column:
    return F.col(VALUE_COLUMN).between(*_compute_iqr_bounds(F.col("q1"), F.col("q3")))


def _trim_distributed(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    outlier_dfs = []
    for round_number in count(1):
        removal_round = (
            F.when(_is_within_iqr_bounds(), 0)
            .otherwise(round_number)
            .alias(_REMOVAL_ROUND_COLUMN)
        )
        flagged_df = materialize(
            _with_quartiles(counts, groups).select(*counts.columns, removal_round)
        )
        outliers_df = flagged_df.filter(F.col(_REMOVAL_ROUND_COLUMN) > 0)
        if outliers_df.isEmpty():
            return reduce(DataFrame.unionByName, outlier_dfs, flagged_df)
        outlier_dfs.append(outliers_df)
        counts = flagged_df.filter(F.col(_REMOVAL_ROUND_COLUMN) == 0).drop(
            _REMOVAL_ROUND_COLUMN
        )


def _trim_batch(counts: pa.Table, offsets: np.ndarray) -> pa.Table:
    """Run vectorized trimming on a batch of sorted histograms until a round finds no new outliers."""
    values = counts[VALUE_COLUMN].to_numpy()
    frequencies = counts[FREQUENCY_COLUMN].to_numpy()
    removal_rounds = np.zeros(len(values), np.int32)
    for round_number in count(1):
        remaining = np.where(removal_rounds == 0, frequencies, 0)
        quartiles = (
            _compute_batch_quantiles(values, remaining, offsets, _QUARTILES[name])
            for name in ("q1", "q3")
        )
        lower, upper = (
            np.repeat(bound, np.diff(offsets))
            for bound in _compute_iqr_bounds(*quartiles)
        )
        is_outlier = (remaining > 0) & ((values < lower) | (values > upper))
        if not is_outlier.any():
            return counts.append_column(_REMOVAL_ROUND_COLUMN, pa.array(removal_rounds))
        removal_rounds[is_outlier] = round_number


def _compute_batch_quantiles(
    values: np.ndarray, frequencies: np.ndarray, offsets: np.ndarray, fraction: float
) -> np.ndarray:
    """Compute the interpolated quantile of each histogram in a batch delimited by ``offsets``."""
    cumulative_counts = np.append(0, np.cumsum(frequencies))
    position = fraction * (np.diff(cumulative_counts[offsets]) - 1)
    adjacent_ranks = cumulative_counts[offsets[:-1]] + np.array(
        [np.floor(position), np.ceil(position)], np.int64
    )
    lower, upper = values[cumulative_counts.searchsorted(adjacent_ranks, "right") - 1]
    weight = position % 1
    return np.where(lower == upper, lower, lower * (1 - weight) + upper * weight)
