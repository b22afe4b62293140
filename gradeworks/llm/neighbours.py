"""Approximate nearest neighbour search by inner product, using shifted space-filling curves (Liao et al., 2001).

Vectors and queries are range-partitioned and sorted together along several Hilbert curves. On each curve, a
query is scored against a window of vectors around its position. The top candidates from all windows are then
merged and ranked by exact score. Each curve is stored in fixed-size blocks, so the work per task stays bounded
regardless of key skew in the vectors or queries.

The required window size depends on the data, so it is calibrated: an exact search is run for a sample of queries,
and the smallest window that achieves the target recall is used. Clustered vectors need only small windows.
Unstructured vectors require scanning a large part of every curve, as with any other index.
"""

import io
import logging
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeworks.functions.columns import alias_columns, record, explode_structs
from gradeworks.llm.arrays import (
    to_binary_array,
    flag_run_starts,
    from_binary_array,
    get_parent_indices,
    run_offsets,
)
from gradeworks.llm.frames import settle
from gradeworks.llm.hilbert import HilbertCurves, generate_random_curves
from gradeworks.operators.joins import shuffle_join_lookup
from gradeworks.operators.skew import map_bounded_groups
from gradeworks.operators.stacking import union_sources
from gradeworks.storage import create_small_table

logger = logging.getLogger(__name__)

_QUERIES_PER_PRODUCT = 64
_MAX_PENDING_ENTRIES = 1 << 19
_TASKS_PER_MERGE = 1024
_SHORTLISTS = "query_id long, ids binary, scores binary"
_RESULT = "query_id long, rank int, vec_id long, score double"


class _Points(NamedTuple):
    """A batch of vectors or queries, sorted by position along one curve."""

    ids: np.ndarray
    positions: np.ndarray
    vectors: np.ndarray

    def part(self, start: int, end: int) -> "_Points":
        return _Points(*(values[start:end] for values in self))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    n_curves: int = 8,
    sample_rows: int = 512,
    block_values: int = 1 << 18,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and inner product ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. All vectors are indexed. Samples of
    ``sample_rows`` rows each are used only to scale the curves and to size the window for the target ``recall``.
    Scores are exact, in double precision, with ties broken by the smaller id. A query never matches its own id.
    Each block holds about ``block_values`` vector elements; this setting does not affect the result.

    Rows are skipped if the id is null or the vector is null, all zeros or contains a null or non-finite value.
    Shorter vectors are zero-padded. Results are deduplicated by id, keeping the highest score. The result is
    empty if there are no valid vectors or no valid queries.
    """
    combined = union_sources(
        {False: _select_vectors(vectors), True: _select_vectors(queries)}, "is_query"
    )
    points = settle(
        combined.distinct().withColumn("point", F.monotonically_increasing_id())
    )
    is_query = F.col("is_query")
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    n_vectors, n_queries, width, max_norm = points.agg(
        F.count_if(~is_query),
        F.count_if(is_query),
        F.max(F.size("vector")),
        F.max(F.when(~is_query, norm)),
    ).first()
    if not n_vectors or not n_queries:
        return create_small_table(points.sparkSession, [], _RESULT)

    vectors = points.filter(~is_query)
    queries = points.filter(is_query)
    block_rows = max(1, block_values // width)
    curves = generate_random_curves(
        _to_matrix(_sample(vectors, sample_rows)["vector"], width),
        max_norm,
        n_curves,
        seed,
    )
    curve_positions = _places(points, curves, width, block_rows)
    radius = max(
        k + 1,
        _estimate_search_radius(
            curve_positions,
            _find_exact_neighbours(vectors, _sample(queries, sample_rows), width, k),
            recall,
        ),
    )
    logger.info("Windows reach %d of %d vectors to each side.", radius, n_vectors)

    vector_blocks = _pack_blocks(
        curve_positions.filter(~is_query), vectors, ["curve", "block"], width
    )
    query_blocks = settle(
        _pack_blocks(
            curve_positions.filter(is_query),
            queries,
            ["curve", "block", "batch"],
            width,
        )
    )
    bounds = F.greatest(F.col("first") - radius, F.lit(0)), F.least(
        F.col("last") + radius, F.lit(n_vectors - 1)
    )
    block_range = F.sequence(*(F.floor(bound / block_rows) for bound in bounds))
    probes = query_blocks.select(
        "curve", F.explode(block_range).alias("block"), F.col("points").alias("askers")
    )
    block_pairs = shuffle_join_lookup(
        probes, vector_blocks, ["curve", "block"], "inner"
    ).select("askers", "points")
    return _search_top_k(block_pairs, partial(_search_blocks, reach=radius, k=k), k)


def _select_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )


def _sample(rows: DataFrame, size: int) -> pa.Table:
    return rows.orderBy(F.xxhash64("id"), "id").limit(size).toArrow()


def _places(
    points: DataFrame, curves: HilbertCurves, width: int, block_rows: int
) -> DataFrame:
    """Compute each point's ``position`` (the number of preceding vectors) and ``block`` on every ``curve``.

    The ``batch`` column splits up the queries of a skewed block.
    """

    def add_curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(
                curves.keys(
                    _to_matrix(batch["vector"], width), np.asarray(batch["is_query"])
                )
            ):
                keyed = batch.select(["point", "id", "is_query"]).append_column(
                    "curve", pa.repeat(curve, len(keys))
                )
                yield keyed.append_column("key", pa.array(keys))

    keyed = points.mapInArrow(
        add_curve_keys, "point long, id long, is_query boolean, curve long, key long"
    )
    # Sort queries before vectors with the same key, so they are next to the smallest ids, which win ties.
    sort_cols = ["curve", "key", F.desc("is_query"), "id"]
    partitioned = (
        keyed.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("part", F.spark_partition_id())
    )
    schema = "point long, id long, is_query boolean, curve long, part int, vectors_before long, rows_before long"
    numbered = settle(partitioned.mapInArrow(_add_partition_positions, schema))
    # At most one row per range partition and curve, so this is small enough to sum per curve and broadcast.
    partition_sizes = numbered.groupBy("curve", "part").agg(
        F.count_if(~F.col("is_query")).alias("n"),
        F.min("vectors_before").alias("first"),
    )
    base_offset = (
        F.sum("n").over(Window.partitionBy("curve").orderBy("part"))
        - F.col("n")
        - F.col("first")
    )
    position = F.col("base") + F.col("vectors_before")
    position_cols = {
        "position": position,
        "block": F.floor(position / block_rows),
        "batch": F.xxhash64("part", F.floor(F.col("rows_before") / block_rows)),
    }
    partition_offsets = F.broadcast(
        settle(partition_sizes.select("curve", "part", base_offset.alias("base")))
    )
    return numbered.join(partition_offsets, ["curve", "part"]).select(
        "point", "id", "is_query", "curve", *alias_columns(position_cols)
    )


def _add_partition_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add running counts of the vectors and rows that precede each row in a sorted partition."""
    n_vectors = n_rows = 0
    for batch in batches:
        is_vector = ~np.asarray(batch["is_query"])
        vectors_before = n_vectors + np.cumsum(is_vector) - is_vector
        batch = batch.drop_columns("key").append_column(
            "vectors_before", pa.array(vectors_before)
        )
        yield batch.append_column(
            "rows_before", pa.array(n_rows + np.arange(len(batch)))
        )
        n_vectors = n_vectors + is_vector.sum()
        n_rows = n_rows + len(batch)


def _find_exact_neighbours(
    vectors: DataFrame, queries: pa.Table, width: int, k: int
) -> DataFrame:
    """Find the exact neighbours of a small set of queries with a single brute-force scan of all vectors."""

    def to_points(rows: pa.Table | pa.RecordBatch) -> _Points:
        return _Points(
            rows["id"].to_numpy(),
            np.zeros(len(rows), np.int64),
            _to_matrix(rows["vector"], width),
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_points = to_points(queries)
        for batch in batches:
            yield from _find_block_candidates(query_points, to_points(batch), 0, k)

    return _search_top_k(vectors.select("id", "vector"), scan, k)


def _estimate_search_radius(
    curve_positions: DataFrame, ground_truth: DataFrame, recall: float
) -> int:
    """Return the smallest radius that covers a ``recall`` fraction of the true neighbours on at least one curve."""
    endpoints = explode_structs(
        [
            record(id="query_id", is_query=F.lit(True)),
            record(id="vec_id", is_query=F.lit(False)),
        ]
    )
    pair_positions = curve_positions.join(
        F.broadcast(ground_truth.select("query_id", "vec_id", endpoints)),
        ["id", "is_query"],
    )
    gaps = pair_positions.groupBy("query_id", "vec_id", "curve").agg(
        (F.max("position") - F.min("position")).alias("gap")
    )
    min_gaps = (
        gaps.groupBy("query_id", "vec_id")
        .agg(F.min("gap").alias("gap"))
        .toArrow()["gap"]
        .to_numpy()
    )
    return int(np.quantile(min_gaps, recall, method="higher")) if len(min_gaps) else 0


def _pack_blocks(
    curve_positions: DataFrame, points: DataFrame, keys: list[str], width: int
) -> DataFrame:
    """Pack each group into one row with its ``first`` and ``last`` position and its serialised ``points`` arrays."""

    def serialise_blocks(rows: pa.Table, group_offsets: np.ndarray) -> pa.Table:
        positions = rows["position"].to_numpy()
        matrix = _to_matrix(rows["vector"], width).astype(
            rows["vector"].type.value_type.to_pandas_dtype()
        )
        buffers = []
        for start, end in pairwise(group_offsets):
            buffers.append(io.BytesIO())
            for values in (
                rows["id"][start:end].to_numpy(),
                positions[start:end],
                matrix[start:end],
            ):
                np.save(buffers[-1], values)
        columns = [
            positions[group_offsets[:-1]],
            positions[group_offsets[1:] - 1],
            [buffer.getvalue() for buffer in buffers],
        ]
        block_keys = rows.select(["curve", "block"]).take(group_offsets[:-1])
        return pa.table(
            [*block_keys.columns, *columns],
            ["curve", "block", "first", "last", "points"],
        )

    rows = curve_positions.join(points.select("point", "vector").hint("merge"), "point")
    schema = "curve long, block long, first long, last long, points binary"
    return map_bounded_groups(
        rows.select(*keys, "position", "id", "vector"),
        keys,
        ["position"],
        serialise_blocks,
        schema,
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], reach: int, k: int
) -> Iterator[pa.RecordBatch]:
    def deserialise_block(payload: pa.BinaryScalar) -> _Points:
        buffer = io.BytesIO(payload.as_py())
        return _Points(np.load(buffer), np.load(buffer), np.load(buffer).astype(float))

    for batch in batches:
        for query_block, vector_block in zip(batch["askers"], batch["points"]):
            yield from _find_block_candidates(
                deserialise_block(query_block),
                deserialise_block(vector_block),
                reach,
                k,
            )


def _find_block_candidates(
    all_queries: _Points, block: _Points, reach: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` among the block's vectors within ``reach`` positions of it.

    Candidates are found by matrix multiplication, whose rounding depends on a vector's position in the matrix.
    Everything within the error tolerance of the top scores is therefore rescored one dimension at a time, so
    identical vectors get identical scores.
    """
    n_duplicate_ids = len(block.ids) - np.count_nonzero(
        flag_run_starts(np.sort(block.ids))
    )
    tolerance = (
        4 * block.vectors.shape[1] * np.finfo(float).eps * np.abs(block.vectors).max()
    )
    for offset in range(0, len(all_queries.ids), _QUERIES_PER_PRODUCT):
        queries = all_queries.part(offset, offset + _QUERIES_PER_PRODUCT)
        starts, ends = np.searchsorted(
            block.positions, [queries.positions - reach, queries.positions + reach + 1]
        )
        window = block.part(starts[0], ends[-1])
        if not len(window.ids):
            continue
        approx_scores = queries.vectors @ window.vectors.T
        for row, start, end in zip(approx_scores, starts - starts[0], ends - starts[0]):
            row[:start] = row[end:] = -np.inf
        n_candidates = min(len(window.ids), k + 1 + n_duplicate_ids)
        cutoff = np.partition(approx_scores, -n_candidates, axis=1)[
            :, -n_candidates
        ] - tolerance * np.abs(queries.vectors).sum(axis=1)
        query_idx, vector_idx = np.divmod(
            np.flatnonzero(approx_scores > np.nextafter(cutoff, -np.inf)[:, None]),
            len(window.ids),
        )
        not_self_match = queries.ids[query_idx] != window.ids[vector_idx]
        query_idx = query_idx[not_self_match]
        vector_idx = vector_idx[not_self_match]
        scores = np.zeros(len(query_idx))
        for query_dim, vector_dim in zip(queries.vectors.T, window.vectors.T):
            scores += query_dim[query_idx] * vector_dim[vector_idx]
        yield _to_candidate_batch(
            queries.ids[query_idx], window.ids[vector_idx], scores, k
        )


def _search_top_k(
    rows: DataFrame, search_fn: Callable[..., Iterator[pa.RecordBatch]], k: int
) -> DataFrame:
    """Apply ``search_fn`` to the rows and return the ranked top ``k`` candidates for each query.

    A query gets one candidate list per block searched, and the number of blocks grows with the table. The lists
    are therefore merged by tree aggregation: within each task, then per group of tasks, and finally per query.
    """

    def merge_group(candidates: pa.Table, _: np.ndarray) -> pa.Table:
        return pa.table(_to_candidate_batch(*_flatten_candidates(candidates), k))

    def rank_candidates(candidates: pa.Table, _: np.ndarray) -> pa.Table:
        query_ids, ids, scores = _flatten_candidates(candidates)
        top_idx, ranks = _select_top_k(query_ids, ids, scores, k)
        columns = [
            query_ids[top_idx],
            ranks.astype(np.int32),
            ids[top_idx],
            scores[top_idx],
        ]
        return pa.table(columns, ["query_id", "rank", "vec_id", "score"])

    per_task = rows.mapInArrow(
        lambda batches: merge_candidates(search_fn(batches), k), _SHORTLISTS
    )
    per_task = per_task.withColumn(
        "tasks", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    )
    per_group = map_bounded_groups(
        per_task, ["query_id", "tasks"], [], merge_group, _SHORTLISTS
    )
    return map_bounded_groups(per_group, ["query_id"], [], rank_candidates, _RESULT)


def merge_candidates(
    candidate_batches: Iterable[pa.RecordBatch],
    k: int,
    max_entries: int = _MAX_PENDING_ENTRIES,
) -> Iterator[pa.RecordBatch]:
    """Merge each query's candidate lists within a task, flushing as needed to buffer about ``max_entries`` at most."""
    pending, n_lists = [], 0
    for batch in candidate_batches:
        pending.append(batch)
        n_lists += len(batch)
        if n_lists * k > max_entries:
            pending = [
                _to_candidate_batch(
                    *_flatten_candidates(pa.Table.from_batches(pending)), k
                )
            ]
            if len(pending[0]) * k > max_entries // 2:
                yield pending.pop()
            n_lists = sum(map(len, pending))
    if n_lists:
        yield _to_candidate_batch(
            *_flatten_candidates(pa.Table.from_batches(pending)), k
        )


def _to_candidate_batch(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Build a batch with one row per query, holding the ids and scores of its top ``k`` candidates."""
    top_idx, _ = _select_top_k(query_ids, ids, scores, k)
    offsets = run_offsets(flag_run_starts(query_ids[top_idx]))
    columns = [
        query_ids[top_idx[offsets[:-1]]],
        to_binary_array(ids[top_idx], offsets),
        to_binary_array(scores[top_idx], offsets),
    ]
    return pa.record_batch(columns, ["query_id", "ids", "scores"])


def _flatten_candidates(
    candidates: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (ids, offsets), scores = (
        from_binary_array(candidates["ids"], np.int64),
        from_binary_array(candidates["scores"], np.float64)[0],
    )
    return np.repeat(candidates["query_id"].to_numpy(), np.diff(offsets)), ids, scores


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each query's top ``k`` distinct ids, ordered by query and rank."""
    order = np.lexsort((-scores, ids, query_ids))
    order = order[flag_run_starts(query_ids[order], ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    offsets = run_offsets(flag_run_starts(query_ids[order]))
    ranks = np.arange(1, len(order) + 1) - offsets[get_parent_indices(offsets)]
    return order[ranks <= k], ranks[ranks <= k]


def _to_matrix(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
