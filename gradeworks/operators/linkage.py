"""Record linkage: transitive clustering of near-duplicate records.

Records are never compared pairwise. Each record gets one blocking key per column, built from its values in
all other columns, and records that share a key are linked to the first of them. The cost is therefore linear.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.columns import record, explode_structs
from gradeworks.functions.keys import fingerprint
from gradeworks.operators.components import connected_components, find_component_roots
from gradeworks.operators.joins import join_lookup
from gradeworks.operators.skew import (
    map_bounded_groups,
    split_skewed_groups,
    factorize_column,
)
from gradeworks.operators.windows import with_first_and_count
from gradeworks.storage import materialize


def cluster_records(
    records: DataFrame, block: str, columns: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Transitively cluster records that have the same ``block`` and differ in at most one of ``columns``.

    Returns ``identity``, the struct ``first_member`` with the cluster's lowest identity, and
    ``cluster_size``. A record with a null ``block`` is a singleton; comparisons on ``columns`` are null-safe.
    Blocks that fit in one task are clustered in that task after a single shuffle, and larger ones by joins.
    """
    records = records.select(*identity, block, *columns)
    singletons_df = records.filter(F.isnull(block)).select(
        *identity,
        F.struct(*identity).alias("first_member"),
        F.lit(1).cast("bigint").alias("cluster_size"),
    )
    unskewed_df, skewed_df = split_skewed_groups(records.dropna(subset=block), [block])
    cluster_fn = partial(
        _cluster_batch, block=block, columns=columns, identity=identity
    )
    clusters_df = singletons_df.union(
        map_bounded_groups(
            unskewed_df, [block], identity, cluster_fn, singletons_df.schema
        )
    )
    return (
        clusters_df
        if skewed_df is None
        else clusters_df.union(_cluster_by_joins(skewed_df, block, columns, identity))
    )


def _cluster_by_joins(
    records: DataFrame, block: str, columns: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Cluster large blocks using joins. Duplicates share one node, so only distinct records are keyed and linked."""
    nodes_df = materialize(records.withColumn("node", fingerprint([block, *columns])))
    keyed_df = _build_blocking_keys(nodes_df.drop(*identity).distinct(), block, columns)
    edges = with_first_and_count(
        keyed_df, ["high", "low"], "node", "other", "_nodes"
    ).filter("node <> other")
    components_df = materialize(
        connected_components(edges.select("block", "node", "other"))
    )

    members_df = join_lookup(
        nodes_df.select(*identity, "node"), components_df, ["node"]
    )
    labelled_df = materialize(
        members_df.select(*identity, F.coalesce("component", "node").alias("component"))
    )
    clusters_df = with_first_and_count(
        labelled_df, ["component"], F.struct(*identity), "first_member", "cluster_size"
    )
    return clusters_df.drop("component")


def _build_blocking_keys(
    nodes_df: DataFrame, block: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per node and column, keyed by a 128-bit hash (``high``, ``low``) of the other columns.

    The per-column hashes are combined with XOR, so a second XOR removes any one column from the hash.
    """

    def hash_value(half: str, name: str) -> Column:
        return F.xxhash64(F.lit(f"{half} {name}"), name)

    def hash_record(half: str) -> Column:
        return reduce(
            Column.bitwiseXOR, (hash_value(half, name) for name in (block, *columns))
        )

    def hash_excluding(name: str) -> Column:
        return record(
            **{
                half: F.col(f"_{half}").bitwiseXOR(hash_value(half, name))
                for half in ("high", "low")
            }
        )

    hashed_df = materialize(
        nodes_df.withColumns({"_high": hash_record("high"), "_low": hash_record("low")})
    )
    return hashed_df.select(
        F.xxhash64(block).alias("block"),
        "node",
        explode_structs(map(hash_excluding, columns)),
    )


def _cluster_batch(
    records: pa.Table,
    offsets: np.ndarray,
    block: str,
    columns: Sequence[str],
    identity: Sequence[str],
) -> pa.Table:
    """Cluster a batch of complete blocks. Rows are sorted by identity, so the lowest index is the first member."""
    n_rows = offsets[-1]

    def combine_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return factorize_column(pa.array(left * n_rows + right))

    block_codes, *column_codes = (
        factorize_column(records[name]) for name in (block, *columns)
    )
    # For each column, encode the block with all preceding columns (prefix) and all following columns (suffix).
    prefix_codes = accumulate(column_codes[:-1], combine_codes, initial=block_codes)
    suffix_codes = reversed(
        list(accumulate(reversed(column_codes[1:]), combine_codes, initial=block_codes))
    )
    edges = []
    for blocking_keys in map(combine_codes, prefix_codes, suffix_codes):
        _, first_row = np.unique(blocking_keys, return_index=True)
        edges.append([np.arange(n_rows), first_row[blocking_keys]])
    first_member = find_component_roots(n_rows, np.hstack(edges))

    members = records.select(list(identity))
    clusters = members.append_column(
        "first_member", members.take(first_member).to_struct_array()
    )
    return clusters.append_column(
        "cluster_size", pa.array(np.bincount(first_member)[first_member])
    )
