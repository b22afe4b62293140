"""Pairwise correlation of many columns in a single scan.

Sixteen columns would need about 2,000 aggregation buffers, far beyond Spark's codegen limits. Each task
therefore reduces its rows to centred moments with matrix products, and Spark merges one row per pair
and task. Moments are merged as in Chan, Golub and LeVeque (1983).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeworks.functions.statistics import (
    correlation_from_moments,
    total,
    snap_to_zero,
)
from gradeworks.operators.stacking import union_by_name
from gradeworks.storage import create_small_table

_PAIR_COLUMNS = ("column_a", "column_b")
_PAIR_FIELDS = "column_a string, column_b string"
_MOMENT_FIELDS = (
    "n double, mean_a double, mean_b double, min_a double, min_b double, max_a double, max_b double, "
    "aa double, bb double, ab double"
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair, with Pearson's r over the ``n_pairs`` rows where both are finite.

    ``pearson_r`` is null where either column is constant on those rows.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in sorted(columns)))
    moments_df = numeric_df.mapInArrow(
        _compute_partition_moments, f"{_PAIR_FIELDS}, {_MOMENT_FIELDS}"
    ).filter("n > 0")
    all_pairs = [
        dict(zip(_PAIR_COLUMNS, pair)) for pair in combinations(numeric_df.columns, 2)
    ]
    n = F.col("n")
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)

    def mean_offset(mean_column: str) -> Column:
        return F.col(mean_column) - F.sum(n * F.col(mean_column)).over(
            pair_window
        ) / F.sum(n).over(pair_window)

    def comoment(x: str, y: str) -> Column:
        return F.sum(F.col(x + y) + n * F.col(f"offset_{x}") * F.col(f"offset_{y}"))

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    pearson_r = snap_to_zero(
        correlation_from_moments(
            comoment("a", "b"), comoment("a", "a"), comoment("b", "b")
        )
    )
    return (
        union_by_name(
            [moments_df, create_small_table(df.sparkSession, all_pairs, _PAIR_FIELDS)]
        )
        .withColumns(
            {"offset_a": mean_offset("mean_a"), "offset_b": mean_offset("mean_b")}
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            total(n).cast("bigint").alias("n_pairs"),
            F.when(both_vary, pearson_r).alias("pearson_r"),
        )
    )


@dataclass(frozen=True)
class _Moments:
    """Square matrices whose entry [a, b] describes column a over the rows where both a and b are finite."""

    n: np.ndarray
    mean: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Moments":
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        # Centre on the median, which keeps the sums numerically stable and is robust to outliers.
        medians = np.array(
            [
                [np.median(column[mask]) if mask.any() else 0]
                for column, mask in zip(values, is_finite)
            ]
        )
        centred = np.where(is_finite, values - medians, 0)
        indicator = is_finite.astype(float)
        n = indicator @ indicator.T
        sums = centred @ indicator.T
        shift = sums / np.maximum(n, 1)
        return cls(
            n=n,
            mean=medians + shift,
            least=np.column_stack(
                [
                    values.min(axis=1, where=is_finite & mask, initial=np.inf)
                    for mask in is_finite
                ]
            ),
            greatest=np.column_stack(
                [
                    values.max(axis=1, where=is_finite & mask, initial=-np.inf)
                    for mask in is_finite
                ]
            ),
            squares=centred**2 @ indicator.T - sums * shift,
            products=centred @ centred.T - sums * shift.T,
        )

    def merge(self, other: "_Moments") -> "_Moments":
        weight = other.n / np.maximum(self.n + other.n, 1)
        delta = other.mean - self.mean
        return _Moments(
            n=self.n + other.n,
            mean=self.mean * (1 - weight) + other.mean * weight,
            least=np.minimum(self.least, other.least),
            greatest=np.maximum(self.greatest, other.greatest),
            squares=self.squares + other.squares + self.n * weight * delta * delta,
            products=self.products + other.products + self.n * weight * delta * delta.T,
        )

    def per_pair(self, columns: Sequence[str]) -> pa.RecordBatch:
        a, b = np.triu_indices(len(columns), 1)
        fields = {
            "column_a": np.take(columns, a),
            "column_b": np.take(columns, b),
            "n": self.n[a, b],
        }
        for name, matrix in (
            ("mean", self.mean),
            ("min", self.least),
            ("max", self.greatest),
        ):
            fields |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        return pa.record_batch(
            fields
            | {
                "aa": self.squares[a, b],
                "bb": self.squares[b, a],
                "ab": self.products[a, b],
            }
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is not None:
        yield reduce(
            _Moments.merge, map(_Moments.of, batches), _Moments.of(first)
        ).per_pair(first.column_names)
