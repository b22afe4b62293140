"""Skew-resistant sorting, ranking and top-k selection that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeworks.functions.columns import ColumnOrName
from gradeworks.operators.joins import join_lookup
from gradeworks.operators.stacking import union_by_name
from gradeworks.operators.windows import running_total, with_window_columns
from gradeworks.session import max_group_rows
from gradeworks.storage import materialize

RANK_COLUMN = "rk"


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last (Spark defaults to nulls first)."""
    return [F.asc_nulls_last(name) for name in columns]


def descending(*columns: str) -> list[Column]:
    """Return descending sort keys with nulls last."""
    return [F.desc_nulls_last(name) for name in columns]


def with_row_number(
    df: DataFrame, groups: Sequence[str], score_cols: Sequence[str], row_id: str
) -> DataFrame:
    """Add ``rk``, the 1-based row number within each group, ordered by descending scores, then ascending ``row_id``.

    ``row_id`` must be an integer that is unique within the group. Rows are bucketed by score and ID
    range, which bounds bucket size even when many rows tie. Cumulative bucket counts give each
    bucket's offset, so buckets can be numbered independently.
    """
    id_range = F.call_function(
        "div", F.col(row_id), F.lit(max_group_rows(df.sparkSession))
    )
    bucketed_df = df.withColumns({"_id_range": id_range, "_weight": F.lit(1)})
    bucket_keys = [*groups, *score_cols, "_id_range"]
    bucket_sizes_df = materialize(_count_ties(bucketed_df, bucket_keys))
    cumulative_df = with_window_columns(
        bucket_sizes_df,
        groups,
        [*descending(*score_cols), "_id_range"],
        _reached=running_total("_tied"),
    )
    # Add each bucket's offset as an extra row with a null ID to avoid a join.
    offsets_df = cumulative_df.select(
        *bucket_keys, (F.col("_reached") - F.col("_tied")).alias("_weight")
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(F.asc_nulls_first(row_id))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_df = union_by_name([bucketed_df, offsets_df]).select(
        *df.columns, F.sum("_weight").over(window).alias(RANK_COLUMN)
    )
    return numbered_df.dropna(subset=row_id)


def top_k(
    df: DataFrame, groups: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their row number ``rk``.

    Up to ``windowGroupLimitThreshold``, Spark limits each input partition to ``k`` rows per group before
    the shuffle. For larger ``k``, rows are numbered with a skew-resistant window instead.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_window_columns(
            df, groups, order, **{RANK_COLUMN: running_total(F.lit(1))}
        ).filter(F.col(RANK_COLUMN) <= k)
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return (
        df.withColumn(RANK_COLUMN, row_number)
        .filter(F.col(RANK_COLUMN) <= k)
        .withColumn(RANK_COLUMN, F.col(RANK_COLUMN).cast("bigint"))
    )


def rank_with_ties(
    df: DataFrame, groups: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Add the rank ``rk``: one plus the number of rows in the group with strictly higher scores."""
    rank_keys = [*groups, *score_cols]
    cumulative_df = with_window_columns(
        _count_ties(df, rank_keys),
        groups,
        descending(*score_cols),
        _reached=running_total("_tied"),
    )
    return join_lookup(
        df,
        materialize(cumulative_df.select(*rank_keys, _rank_from_tie_counts())),
        rank_keys,
        "inner",
    )


def top_k_with_ties(
    df: DataFrame,
    groups: Sequence[str],
    score_cols: Sequence[str],
    k: int,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose rank ``rk`` by descending scores is at most ``k``. Tied rows share a rank.

    Ranking distinct scores instead of rows avoids shuffling many tied rows to one task. To reuse
    precomputed counts, pass ``counts_df`` with the group columns, score columns and row count, in that order.
    """
    rank_keys = [*groups, *score_cols]
    tie_counts_df = (
        _count_ties(df, rank_keys)
        if counts_df is None
        else counts_df.toDF(*rank_keys, "_tied")
    )
    top_scores_df = top_k(tie_counts_df, groups, descending(*score_cols), k)
    window = Window.partitionBy(*groups).orderBy(*descending(*score_cols))
    cumulative_df = top_scores_df.withColumn("_reached", F.sum("_tied").over(window))
    top_ranks_df = materialize(
        cumulative_df.select(*rank_keys, _rank_from_tie_counts()).filter(
            F.col(RANK_COLUMN) <= k
        )
    )
    return join_lookup(df, top_ranks_df, rank_keys, "inner")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Uses an aggregation, so it also supports streaming DataFrames."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*order))
    return (
        df.groupBy(*keys)
        .agg(latest_record.alias("_last"))
        .select(*keys, "_last.*")
        .select(*df.columns)
    )


def _count_ties(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("_tied"))


def _rank_from_tie_counts() -> Column:
    return (F.col("_reached") - F.col("_tied") + 1).alias(RANK_COLUMN)
