"""Null-safe joins with broadcast hints and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gradeworks.functions.columns import all_of, quoted, sum_of
from gradeworks.functions.statistics import total
from gradeworks.operators.skew import (
    GROUP_ROWS,
    KEY_HASH,
    find_skewed_groups,
    hash_keys,
)
from gradeworks.session import max_broadcast_bytes, max_group_rows, shuffle_partitions
from gradeworks.storage import materialize_with_totals

# Join output grows quadratically with the rows per key, so matching uses a much lower skew threshold than windows.
_MATCH_SHARE_OF_GROUP_LIMIT = 50
# Spark's planning time doubles for each column in an expression that is renamed downstream.
_SALT_COLUMNS = 3
_SLOT_BYTES = 8


def can_broadcast(df: DataFrame) -> bool:
    """Scan a materialized DataFrame and return whether its estimated size is within the broadcast limit."""
    n_bytes = df.select(total(_estimate_bytes(F.struct("*"), df.schema))).first()[0]
    return n_bytes <= max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough, and otherwise a sort-merge hint.

    The sort-merge hint also prevents Spark from broadcasting the other side on a poor size estimate. Use
    :func:`join_lookup` instead if the other side may have duplicate keys.
    """
    return F.broadcast(df) if can_broadcast(df) else df.hint("merge")


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize and measure a DataFrame in one pass, then add a hint as :func:`broadcast_if_small` does."""
    n_bytes = total(_estimate_bytes(F.struct(*df.columns), df.schema))
    materialized_df, totals = materialize_with_totals(df, n_bytes.alias("bytes"))
    return with_join_hint(materialized_df, totals["bytes"])


def with_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a join hint as :func:`broadcast_if_small` does, for a DataFrame of known size."""
    return (
        F.broadcast(df)
        if n_bytes <= max_broadcast_bytes(df.sparkSession)
        else df.hint("merge")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The join keys appear once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join with a materialized lookup table that has one row per key.

    The lookup table is broadcast if it is small enough, and otherwise joined by :func:`shuffle_join_lookup`.
    """
    if can_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    return shuffle_join_lookup(df, lookup_df, keys, how)


def shuffle_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join with a large lookup table, salting skewed keys and replicating their lookup rows."""
    rows_per_salt = max_group_rows(df.sparkSession)
    skewed_keys = find_skewed_groups(df, keys, rows_per_salt)
    if skewed_keys is not None:
        df, lookup_df = _salt_skewed_keys(
            df, lookup_df, skewed_keys, keys, rows_per_salt, "_part"
        )
        keys = [*keys, "_part"]
    return join_null_safe(df, lookup_df.hint("merge"), keys, how).drop("_part")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Perform a null-safe many-to-many inner join, adding a suffix to the non-key columns.

    A key that is skewed on either side is salted: that side's rows get one salt value each, and the other
    side's rows are replicated for every salt value. Each pair is produced by exactly one salt combination.
    """
    spark = left.sparkSession
    rows_per_salt = max(1, max_group_rows(spark) // _MATCH_SHARE_OF_GROUP_LIMIT)
    left_skewed_keys, right_skewed_keys = (
        find_skewed_groups(df, keys, rows_per_salt) for df in (left, right)
    )
    salt_columns = []
    if left_skewed_keys is not None:
        salt_columns.append("_left_part")
        left, right = _salt_skewed_keys(
            left, right, left_skewed_keys, keys, rows_per_salt, "_left_part"
        )
    if right_skewed_keys is not None:
        salt_columns.append("_right_part")
        right, left = _salt_skewed_keys(
            right, left, right_skewed_keys, keys, rows_per_salt, "_right_part"
        )

    # Struct comparison is null-safe, and sorting on the hash first avoids nearly all struct comparisons.
    join_keys = [KEY_HASH, "_key", *salt_columns]

    def prepare_side(df: DataFrame, suffix: str) -> DataFrame:
        value_columns = [
            F.col(name).alias(name + suffix)
            for name in df.drop(*keys, *salt_columns).columns
        ]
        keyed_df = df.select(
            hash_keys(keys).alias(KEY_HASH),
            F.struct(*keys).alias("_key"),
            *salt_columns,
            *value_columns,
        )
        # A small input can produce a huge number of pairs, so salted partitions must not be coalesced by size.
        return (
            keyed_df.repartition(shuffle_partitions(spark), *join_keys)
            if salt_columns
            else keyed_df
        )

    # Force a sort-merge join: both sides grow with the data, but their compressed size could trigger a broadcast.
    pairs_df = prepare_side(left, suffixes[0]).join(
        prepare_side(right, suffixes[1]).hint("merge"), join_keys
    )
    return pairs_df.select("_key.*", *pairs_df.drop(*join_keys).columns)


def _salt_skewed_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``skewed_df``, and replicate each row of ``other_df`` for all salts of its key.

    The salt is a hash of the row's leading non-key columns and, to spread duplicate rows too, its source
    partition id. It is deterministic, so a retried task assigns the same salt.
    """

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        source_df = df.withColumn("_source", F.spark_partition_id())
        sized_df = source_df.join(
            skewed_keys, hash_keys(keys) == F.col(KEY_HASH), "left"
        )
        return sized_df.select(*map(quoted, df.columns), salt.alias(salt_column))

    required_salts = F.ceil(F.coalesce(GROUP_ROWS, F.lit(1)) / rows_per_salt)
    n_salts = F.least(required_salts, F.lit(shuffle_partitions(skewed_df.sparkSession)))
    row_salt = F.pmod(
        F.xxhash64(
            "_source", *map(quoted, skewed_df.drop(*keys).columns[:_SALT_COLUMNS])
        ),
        n_salts,
    )
    return with_salt(skewed_df, row_salt), with_salt(
        other_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in a row: a fixed-width slot plus any variable-length content."""
    if isinstance(dtype, StructType):
        return (
            sum_of(
                _estimate_bytes(value[field.name], field.dataType) for field in dtype
            )
            + _SLOT_BYTES
        )
    if isinstance(dtype, (StringType, BinaryType, ArrayType, MapType)):
        return (
            F.coalesce(F.octet_length(value.cast("string")).cast("bigint"), F.lit(0))
            + _SLOT_BYTES
        )
    return F.lit(_SLOT_BYTES)
