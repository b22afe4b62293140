"""Utilities for handling data skew, where one key may account for a large fraction of all rows.

Operators that need a group's rows co-located call :func:`split_skewed_groups` first. Non-skewed groups
are each processed within one task, while skewed groups are distributed across the cluster. Both paths
produce the same rows, so the split affects only performance and memory use.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeworks.session import max_broadcast_bytes, max_group_rows
from gradeworks.storage import materialize, create_small_table

KEY_HASH = "_key_hash"
GROUP_ROWS = "_group_rows"

# Group sizes are estimated from a sample in which a group at the size limit has this many rows on
# average. The probability of missing a group twice that size is then below 1e-25.
_PROBE_ROWS_AT_LIMIT = 200
# Collect up to this many skewed groups to the driver; materialize larger results to shared storage.
_MAX_FETCHED_GROUPS = 10_000
_BYTES_PER_GROUP = 24


def hash_keys(keys: Sequence[str]) -> Column:
    """Hash the group keys for skew routing. Collisions are harmless: the groups just use the same code path."""
    return F.xxhash64(F.lit(0), *keys)


def find_skewed_groups(
    frame: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the key hash and estimated size of groups above ``max_rows``, or None if there are none.

    The result has a broadcast or sort-merge join hint, depending on its size.
    """
    sample_rate = min(1.0, _PROBE_ROWS_AT_LIMIT / max_rows)
    sizes_df = (
        frame.filter(F.rand(seed=0) < sample_rate)
        .groupBy(hash_keys(keys).alias(KEY_HASH))
        .agg(F.ceil(F.count("*") / sample_rate).alias(GROUP_ROWS))
        .filter(F.col(GROUP_ROWS) > max_rows)
    )
    skewed_groups = sizes_df.take(_MAX_FETCHED_GROUPS + 1)
    if not skewed_groups:
        return None
    if len(skewed_groups) <= _MAX_FETCHED_GROUPS:
        return F.broadcast(
            create_small_table(
                frame.sparkSession,
                [row.asDict() for row in skewed_groups],
                sizes_df.schema,
            )
        )
    materialized_df = materialize(sizes_df)
    can_broadcast = materialized_df.count() * _BYTES_PER_GROUP <= max_broadcast_bytes(
        frame.sparkSession
    )
    return (
        F.broadcast(materialized_df) if can_broadcast else materialized_df.hint("merge")
    )


def split_skewed_groups(
    frame: DataFrame, keys: Sequence[str], costly: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into groups that fit in one task and skewed groups (None if there are none).

    Each output recomputes the input. Set ``costly`` to materialize an expensive input before splitting it.
    """
    skewed_keys_df = find_skewed_groups(frame, keys, max_group_rows(frame.sparkSession))
    if skewed_keys_df is None:
        return frame, None
    if costly:
        frame = materialize(frame)
    join_condition = hash_keys(keys) == F.col(KEY_HASH)
    return frame.join(skewed_keys_df, join_condition, "left_anti"), frame.join(
        skewed_keys_df, join_condition, "left_semi"
    )


def map_bounded_groups(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    batch_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of complete groups. The caller must ensure that group sizes are bounded.

    ``batch_fn`` receives the rows sorted by ``keys`` (which must be non-null) and ``order``, and an array
    of group start offsets ending with the row count. Passing thousands of groups per call avoids the
    per-group overhead of ``applyInPandas``, which dominates when most groups have only one or two rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, offsets in _rebatch_by_group(batches, keys):
            yield from batch_fn(table.combine_chunks(), offsets).to_batches()

    return (
        frame.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def factorize_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based integer codes local to this array. Null gets its own code."""
    return pc.index_in(column, pc.unique(column)).to_numpy().astype(np.int64)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign sorted batches to group boundaries so that no group spans two batches."""
    pending_group = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending_group.to_batches() if pending_group else []), batch]
        )
        key_changes = [
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys
        ]
        offsets = np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)
        if offsets[-1]:
            yield table.slice(0, offsets[-1]), offsets
        pending_group = table.slice(offsets[-1])
    if pending_group:
        yield pending_group, np.array([0, len(pending_group)])
