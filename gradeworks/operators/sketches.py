"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.columns import get_float_columns, record
from gradeworks.functions.numbers import finite
from gradeworks.functions.statistics import total
from gradeworks.operators.stacking import union_by_name

# 2**14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def approximate_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    detail_col: str,
    value_col: str,
    fractions: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Estimate percentiles of the finite values within ``rank_error``, along with their exact count ``n``.

    Returns one row per group and ``detail_col`` value, plus a subtotal row per group flagged ``is_total``.
    """
    values_df = df.select(
        detail_col, *groups, finite(value_col).alias(value_col)
    ).dropna(subset=value_col)
    estimates = F.percentile_approx(
        value_col, list(fractions.values()), math.ceil(2 / rank_error)
    )
    estimates_df = values_df.groupingSets(
        [[detail_col, *groups], groups], detail_col, *groups
    ).agg(
        (F.grouping(detail_col) == 1).alias("is_total"),
        F.count("*").alias("n"),
        estimates.alias("estimates"),
    )
    percentiles = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(fractions)
    ]
    return estimates_df.select("is_total", detail_col, *groups, "n", *percentiles)


def approximate_distinct(
    df: DataFrame, group_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return exact ``total_rows`` and estimated ``distinct_keys`` per group, plus an overall ``is_total`` row.

    NaN is treated as null, and nulls compare equal. The overall estimate merges the per-group
    HyperLogLog sketches.
    """
    float_cols = get_float_columns(df)
    key_values = [
        F.nanvl(name, F.lit(None)) if name.lower() in float_cols else F.col(name)
        for name in keys
    ]
    # Spark's hash functions skip nulls, so prefix each value with a null indicator.
    key_hash = F.xxhash64(
        *(part for value in key_values for part in (value.isNull(), value))
    )
    sketches_df = df.groupBy(group_col).agg(
        F.count("*").alias("total_rows"),
        F.hll_sketch_agg(key_hash, _HLL_REGISTER_BITS).alias("sketch"),
    )
    overall_df = sketches_df.agg(
        total("total_rows").alias("total_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "total_rows").alias(
        "distinct_keys"
    )
    combined_df = union_by_name(
        [
            sketches_df.withColumn("is_total", F.lit(False)),
            overall_df.withColumn("is_total", F.lit(True)),
        ]
    )
    return combined_df.select("is_total", group_col, "total_rows", estimate)


def frequent_values(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Return each column's frequent non-null values with their estimated counts.

    Values with a relative frequency of at least ``share`` are always reported, and those below half
    of it never are. A frequent-items sketch with m counters has an error below 3.5 / m of the row
    count, which here is less than a quarter of ``share``.
    """
    num_counters = math.ceil(16 / share)

    def build_sketch(name: str) -> Column:
        top_items = F.call_function(
            "approx_top_k",
            F.col(name).cast("string"),
            F.lit(math.ceil(2 / share)),
            F.lit(num_counters),
        )
        return record(column_name=F.lit(name), top=top_items)

    return (
        df.agg(
            F.count("*").alias("rows"),
            F.array(*map(build_sketch, columns)).alias("sketches"),
        )
        .select("rows", F.inline("sketches"))
        .select(
            "rows", "column_name", F.inline("top").alias("column_value", "est_count")
        )
        .filter(
            F.isnotnull("column_value")
            & (F.col("est_count") >= F.col("rows") * (0.75 * share))
        )
        .drop("rows")
    )
