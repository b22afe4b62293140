"""Greedy one-to-one matching of two DataFrames by ascending distance, with ties broken by lowest ids.

Candidates share all key columns, and their distance is the number of compared columns in which they
differ (Hamming distance). Candidate pairs are never materialized. A key group that fits in one task is
matched in that task. A larger group is reduced by four exact steps until it fits:

* exact matches are paired in id order;
* if one side is small, the other is pruned block by block, because a row that is unmatched within its
  block is also unmatched within the whole group;
* if both are large, all pairs of blocks are compared in parallel, and mutual nearest neighbours are
  paired. That removes a sizeable fraction of the rows, so it takes a logarithmic number of iterations;
* where ties leave few such pairs, the blocks are instead matched in a wavefront, in id order.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeworks.functions.keys import fingerprint
from gradeworks.operators.joins import join_lookup
from gradeworks.operators.ranking import RANK_COLUMN, with_row_number
from gradeworks.operators.skew import (
    map_bounded_groups,
    split_skewed_groups,
    factorize_column,
)
from gradeworks.operators.stacking import union_by_name
from gradeworks.session import max_group_rows
from gradeworks.storage import materialize

# Both sides are unioned into one DataFrame with these columns.
_ROW_COLUMNS = ("group", "is_right", "id", "answers", "carried")
_UNMATCHED = -1
# Mutual nearest neighbour pairing repeats while it removes at least this fraction of the matchable rows.
_MIN_PROGRESS_RATIO = 0.05
_INFINITE_DISTANCE = np.iinfo(np.int16).max


def match_one_to_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    id_column: str,
    carried: Sequence[str],
) -> DataFrame:
    """Match rows greedily: accept the closest candidate pair, discard pairs that share a row with it, and repeat.

    Returns ``left_id``, ``right_id``, the ``carried`` columns of the left row and ``n_differences``.
    Comparisons are null-safe: null equals null and differs from any non-null value.
    """

    def to_row_schema(df: DataFrame) -> DataFrame:
        columns = (
            fingerprint(keys),
            "is_right",
            id_column,
            F.struct(*compare_columns),
            F.struct(*carried),
        )
        return df.select(*columns).toDF(*_ROW_COLUMNS)

    union_df = left.withColumn("is_right", F.lit(False)).unionByName(
        right.withColumn("is_right", F.lit(True))
    )
    unskewed_df, skewed_df = split_skewed_groups(union_df, keys)
    pair_dfs = [_select_matched_pairs(_match_within_tiles(to_row_schema(unskewed_df)))]
    if skewed_df is not None:
        pair_dfs.extend(_match_large_groups(materialize(to_row_schema(skewed_df))))
    return reduce(DataFrame.union, pair_dfs)


def _select_matched_pairs(df: DataFrame) -> DataFrame:
    matched_df = df.filter("partner IS NOT NULL AND NOT is_right")
    return matched_df.selectExpr(
        "id AS left_id", "partner AS right_id", "carried.*", "distance AS n_differences"
    )


def _match_large_groups(df: DataFrame) -> Iterator[DataFrame]:
    """Yield DataFrames of matched pairs for groups that are too large for one task."""
    block_size = max(1, max_group_rows(df.sparkSession) // 2)
    exact_match_df = materialize(_pair_exact_matches(df))
    yield _select_matched_pairs(exact_match_df)
    df = exact_match_df.filter("partner IS NULL").select(*_ROW_COLUMNS)
    distance = 1
    prev_matchable = math.inf
    while True:
        counts_df = materialize(_count_rows_per_side(df))
        both_large = F.col("smaller") > block_size
        aggregates = (
            F.max("smaller"),
            F.max("larger"),
            F.sum(F.when(both_large, F.col("smaller"))),
        )
        max_smaller, max_larger, n_matchable = counts_df.agg(*aggregates).first()
        if max_larger is None:
            return
        sized_df = join_lookup(df, counts_df, ["group"], "inner")
        if max_larger <= 2 * block_size:
            yield _select_matched_pairs(_match_within_tiles(sized_df))
            return
        if max_smaller <= block_size:
            df = materialize(_prune_candidates(sized_df, 2 * block_size))
        elif n_matchable <= (1 - _MIN_PROGRESS_RATIO) * prev_matchable:
            mutual_df = materialize(_pair_mutual_nearest(sized_df, block_size))
            prev_matchable = n_matchable
            yield _select_matched_pairs(mutual_df)
            df = mutual_df.filter("partner IS NULL").select(*_ROW_COLUMNS)
        else:
            pairs_df, unmatched_df, distance = _match_at_distance(
                sized_df.filter(both_large).select(*_ROW_COLUMNS), block_size, distance
            )
            yield pairs_df
            df = materialize(
                unmatched_df.union(sized_df.filter(~both_large).select(*_ROW_COLUMNS))
            )


def _count_rows_per_side(df: DataFrame) -> DataFrame:
    """Count the rows on the smaller and larger side of each group that still has rows on both sides."""
    n_right = F.count_if("is_right")
    n_left = F.count_if(~F.col("is_right"))
    counts_df = df.groupBy("group").agg(
        F.least(n_left, n_right).alias("smaller"),
        F.greatest(n_left, n_right).alias("larger"),
        (n_right > n_left).alias("right_is_larger"),
    )
    return counts_df.filter("smaller > 0")


def _pair_exact_matches(df: DataFrame) -> DataFrame:
    """Pair the n-th left row with the n-th right row among those with the same ``group`` and ``answers``."""
    hashed_df = df.withColumn("profile", fingerprint(["group", "answers"]))
    ranked_df = with_row_number(hashed_df, ["profile", "is_right"], [], "id")
    pairs_df = ranked_df.groupBy("profile", RANK_COLUMN).agg(
        F.collect_list(F.struct(*_ROW_COLUMNS)).alias("couple"),
        F.when(F.count("*") == 2, F.max_by("id", "is_right")).alias("partner"),
    )
    return pairs_df.select(F.inline("couple"), "partner", F.lit(0).alias("distance"))


def _prune_candidates(sized_df: DataFrame, block_size: int) -> DataFrame:
    """Match each block of the larger side against the whole smaller side, and drop the block's unmatched rows."""
    on_larger_side = F.col("is_right") == F.col("right_is_larger")
    n_blocks = F.ceil(F.col("larger") / block_size)
    own_block = F.array(F.pmod(F.xxhash64("id", "larger"), n_blocks))
    all_blocks = F.sequence(F.lit(0), n_blocks - 1)
    result_df = _match_within_tiles(
        sized_df,
        tile=F.explode(F.when(on_larger_side, own_block).otherwise(all_blocks)),
    )
    matched_df = result_df.filter(on_larger_side & F.isnotnull("partner"))
    return matched_df.select(*_ROW_COLUMNS).union(
        sized_df.filter(~on_larger_side).select(*_ROW_COLUMNS)
    )


def _pair_mutual_nearest(sized_df: DataFrame, block_size: int) -> DataFrame:
    """Pair mutual nearest neighbours, breaking ties by lowest id. Greedy matching always accepts these pairs."""
    n_blocks = [F.ceil(F.col(side) / block_size) for side in ("larger", "smaller")]
    on_larger_side = F.col("is_right") == F.col("right_is_larger")
    block = F.pmod(
        F.xxhash64("id"), F.when(on_larger_side, n_blocks[0]).otherwise(n_blocks[1])
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(on_larger_side, n_blocks[1]).otherwise(n_blocks[0]) - 1
    )
    tile = F.when(on_larger_side, block * n_blocks[1] + F.col("other")).otherwise(
        F.col("other") * n_blocks[1] + block
    )
    replicated_df = sized_df.withColumn("other", F.explode(other_blocks))
    tiled_df = replicated_df.select(
        "group", tile.alias("tile"), "is_right", "id", "answers"
    )
    schema = tiled_df.select(
        "group",
        "is_right",
        "id",
        F.lit(0).alias("distance"),
        F.col("id").alias("partner"),
    ).schema
    candidates_df = map_bounded_groups(
        tiled_df,
        ["group", "tile"],
        ["is_right", "id"],
        _find_nearest_in_batch,
        schema.toNullable(),
    )

    by_row = union_by_name([sized_df.select(*_ROW_COLUMNS), candidates_df]).groupBy(
        "group", "is_right", "id"
    )
    nearest_df = by_row.agg(
        *(
            F.first(name, ignorenulls=True).alias(name)
            for name in ("answers", "carried")
        ),
        F.min(F.when(F.isnotnull("partner"), F.struct("distance", "partner"))).alias(
            "choice"
        ),
    ).select(*_ROW_COLUMNS, "choice.*")
    pair_key = F.when(F.col("is_right"), F.array("partner", "id")).otherwise(
        F.array("id", "partner")
    )
    is_mutual = F.count("*").over(Window.partitionBy("group", pair_key)) == 2
    return nearest_df.withColumn("partner", F.when(is_mutual, F.col("partner")))


def _find_nearest_in_batch(batch: pa.Table, offsets: np.ndarray) -> pa.Table:
    """Find each row's nearest candidate in its tile. Duplicates are compared once, using their lowest id."""
    codes = _encode_attributes(batch)
    is_right = batch["is_right"].to_numpy()
    nearest_idx = np.full(len(batch), _UNMATCHED)
    distance = np.zeros(len(batch), np.int32)
    for start, end in pairwise(offsets):
        split = end - is_right[start:end].sum()
        for source, target in permutations(
            [slice(start, split), slice(split, end)] if start < split < end else [], 2
        ):
            unique_idx = target.start + np.array(
                [indices[-1] for indices in _group_duplicate_indices(codes[target])]
            )
            unique_codes = np.ascontiguousarray(codes[unique_idx].T)
            for duplicates in _group_duplicate_indices(codes[source]):
                n_diffs = (unique_codes != codes[source][duplicates[0], :, None]).sum(
                    axis=0, dtype=np.int16
                )
                nearest_idx[source][duplicates], distance[source][duplicates] = (
                    unique_idx[n_diffs.argmin()],
                    n_diffs.min(),
                )
    found = nearest_idx != _UNMATCHED
    result = (
        batch.select(["group", "is_right", "id"])
        .filter(found)
        .append_column("distance", pa.array(distance[found]))
    )
    return result.append_column("partner", batch["id"].take(nearest_idx[found]))


def _match_at_distance(
    df: DataFrame, block_size: int, distance: int
) -> tuple[DataFrame, DataFrame, int]:
    """Match at the minimum remaining distance. Return the pairs, the unmatched rows and the next distance.

    In step s, left block i is matched against right block s - i. By then each block has been compared
    with the other side's earlier blocks, which preserves the tie-breaking order.
    """
    block = F.floor((F.col(RANK_COLUMN) - 1) / block_size).alias("block")
    ranked_df = with_row_number(df, ["group", "is_right"], [], "id")
    df = materialize(
        ranked_df.select(*_ROW_COLUMNS, block, F.lit(None).cast("int").alias("nearest"))
    )
    last_blocks = df.groupBy("is_right").agg(F.max("block")).collect()
    pair_dfs = []
    for step in range(sum(last for _, last in last_blocks) + 1):
        tile = F.when(F.col("is_right"), step - F.col("block")).otherwise(
            F.col("block")
        )
        result_df = materialize(_match_within_tiles(df, tile, max_distance=distance))
        pair_dfs.append(_select_matched_pairs(result_df))
        min_distance = F.least("nearest", "distance").alias("nearest")
        df = result_df.filter("partner IS NULL").select(
            *_ROW_COLUMNS, "block", min_distance
        )
    next_distance = df.agg(F.min("nearest")).first()[0]
    return (
        materialize(reduce(DataFrame.union, pair_dfs)),
        df.select(*_ROW_COLUMNS),
        next_distance,
    )


def _match_within_tiles(
    df: DataFrame, tile: Column | int = 0, max_distance: int = _INFINITE_DISTANCE - 1
) -> DataFrame:
    """Match rows within each ``tile`` of each group, adding the ``partner`` and ``distance`` columns.

    For an unmatched left row, ``distance`` is a lower bound on the distance to its remaining candidates.
    """
    tiled_df = df.withColumn("tile", F.lit(tile))
    new_columns = {
        "partner": F.lit(None).cast(df.schema["id"].dataType),
        "distance": F.lit(None).cast("int"),
    }
    match_fn = partial(_match_tile_batch, max_distance=max_distance)
    return map_bounded_groups(
        tiled_df,
        ["group", "tile"],
        ["is_right", "id"],
        match_fn,
        tiled_df.withColumns(new_columns).schema,
    )


def _match_tile_batch(
    batch: pa.Table, offsets: np.ndarray, max_distance: int
) -> pa.Table:
    """Match a batch of tiles. Each tile must be sorted by side (left first), then by id."""
    codes = _encode_attributes(batch)
    match_idx = np.full(len(batch), _UNMATCHED)
    distance = np.full(len(batch), _INFINITE_DISTANCE, np.int32)
    starts, ends = offsets[:-1], offsets[1:]
    right_starts = ends - np.add.reduceat(
        batch["is_right"].to_numpy().astype(np.int64), starts
    )
    has_both_sides = (starts < right_starts) & (right_starts < ends)

    # Vectorized fast path: nearly all tiles have exactly one row per side.
    pair_starts = starts[has_both_sides & (ends - starts == 2)]
    distance[pair_starts] = (codes[pair_starts] != codes[pair_starts + 1]).sum(axis=1)
    match_idx[pair_starts] = np.where(
        distance[pair_starts] <= max_distance, pair_starts + 1, _UNMATCHED
    )
    for tile in np.flatnonzero(has_both_sides & (ends - starts > 2)):
        left = slice(starts[tile], right_starts[tile])
        right = slice(right_starts[tile], ends[tile])
        tile_matches, distance[left] = _greedy_match(
            codes[left], codes[right], max_distance
        )
        match_idx[left] = np.where(
            tile_matches == _UNMATCHED, _UNMATCHED, right.start + tile_matches
        )

    matched_left = np.flatnonzero(match_idx != _UNMATCHED)
    match_idx[match_idx[matched_left]] = matched_left
    partner_ids = batch["id"].take(pa.array(match_idx, mask=match_idx == _UNMATCHED))
    return batch.append_column("partner", partner_ids).append_column(
        "distance", pa.array(distance)
    )


def _encode_attributes(batch: pa.Table) -> np.ndarray:
    codes = np.column_stack(
        [factorize_column(column) for column in batch["answers"].flatten()]
    )
    return codes.astype(np.min_scalar_type(codes.max()))


def _greedy_match(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matched right index and the distance for each left row, using linear memory.

    Left rows are kept in a min-heap keyed by a lower bound on their distance. Each popped row is matched
    to its nearest unmatched right row if the bound is tight, and otherwise pushed back with the new bound.
    """
    available = _group_duplicate_indices(right)
    next_available = np.array([indices[-1] for indices in available])
    unique_codes = np.ascontiguousarray(right[next_available].T)
    distance_floor = np.zeros(len(available), np.int16)
    match_idx = np.full(len(left), _UNMATCHED)
    distance = np.full(len(left), _INFINITE_DISTANCE)
    heap = [(0, indices[-1], indices) for indices in _group_duplicate_indices(left)]
    while heap:
        lower_bound, row_idx, indices = heapq.heappop(heap)
        n_diffs = np.maximum(
            (unique_codes != left[row_idx, :, None]).sum(axis=0, dtype=np.int16),
            distance_floor,
        )
        distance[row_idx] = min_distance = n_diffs.min()
        if min_distance == lower_bound:
            best = np.where(
                n_diffs == min_distance, next_available, len(right)
            ).argmin()
            match_idx[indices.pop()] = available[best].pop()
            if available[best]:
                next_available[best] = available[best][-1]
            else:
                distance_floor[best] = _INFINITE_DISTANCE
        if indices and min_distance <= max_distance:
            heapq.heappush(heap, (int(min_distance), indices[-1], indices))
    return match_idx, distance


def _group_duplicate_indices(codes: np.ndarray) -> list[list[int]]:
    """Group the indices of identical rows. Groups are in order of first appearance, each sorted descending."""
    groups: dict[bytes, list[int]] = {}
    for row_idx, row in enumerate(codes):
        groups.setdefault(row.tobytes(), []).append(row_idx)
    return [indices[::-1] for indices in groups.values()]
