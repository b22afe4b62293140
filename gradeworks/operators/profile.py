"""Data profiling: descriptive statistics in long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.columns import record, explode_structs
from gradeworks.functions.numbers import finite
from gradeworks.operators.quantiles import exact_percentiles
from gradeworks.operators.stacking import union_by_name

_MIN_MAX_AGGREGATES = {"min": F.min, "max": F.max}
_SUMMARY_AGGREGATES = {
    "count": F.count,
    "mean": F.avg,
    "std": F.stddev_samp,
    **_MIN_MAX_AGGREGATES,
}
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile(
    df: DataFrame,
    categorical: Sequence[str],
    described: Sequence[str],
    ranged: Sequence[str] = (),
) -> DataFrame:
    """Profile a DataFrame as rows of ``column_name``, ``statistic``, ``category`` and ``stat_value``.

    Reports the row count (column ``*``); non-null value counts for each ``categorical`` column; the
    count, mean, standard deviation, min, max and exact quartiles of each ``described`` column; and the
    min and max of each ``ranged`` column. Numeric statistics treat NaN and infinite values as null.
    """
    statistics: dict[tuple[str, str], Column] = {("*", "rows"): F.count("*")}
    for columns, aggregates in (
        (ranged, _MIN_MAX_AGGREGATES),
        (described, _SUMMARY_AGGREGATES),
    ):
        statistics |= {
            (name, stat): agg_fn(finite(name))
            for name in columns
            for stat, agg_fn in aggregates.items()
        }
    # Null placeholders ensure the quartile rows are present even when the input is empty.
    statistics |= {
        (name, stat): F.lit(None) for name in described for stat in _QUARTILES
    }
    numeric_stats_df = (
        union_by_name(
            [
                _compute_global_statistics(df, statistics),
                _compute_quartiles(df, described),
            ]
        )
        .groupBy("column_name", "statistic")
        .agg(F.max("stat_value").alias("stat_value"))
    )
    profile_df = union_by_name([numeric_stats_df, _count_categories(df, categorical)])
    return profile_df.select("column_name", "statistic", "category", "stat_value")


def _compute_global_statistics(
    df: DataFrame, statistics: Mapping[tuple[str, str], Column]
) -> DataFrame:
    stat_structs = [
        record(
            column_name=F.lit(name),
            statistic=F.lit(stat),
            stat_value=value.cast("double"),
        )
        for (name, stat), value in statistics.items()
    ]
    return df.agg(explode_structs(stat_structs))


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, value_col: str
) -> DataFrame:
    return df.unpivot(
        [],
        [F.col(name).cast(data_type).alias(name) for name in columns],
        "column_name",
        value_col,
    )


def _compute_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    quartiles_df = exact_percentiles(
        _unpivot_columns(df, columns, "double", "value"),
        ["column_name"],
        "value",
        _QUARTILES,
    )
    return quartiles_df.unpivot(
        "column_name", list(_QUARTILES), "statistic", "stat_value"
    )


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    grouped = (
        _unpivot_columns(df, columns, "string", "category")
        .dropna()
        .groupBy("column_name", "category")
    )
    return grouped.agg(
        F.lit("count").alias("statistic"),
        F.count("*").cast("double").alias("stat_value"),
    )
