"""Count hashed keys across a corpus and join the counts back to the texts that contain them.

A corpus has about as many shingles or anchors as words, far too many for a Spark row each. Texts are therefore
stored in *shards* of a few megabytes, and keys are shuffled as arrays. A shard sends its distinct keys to the
*buckets* that own their hash ranges, and each bucket returns the totals in request order, so keys need no
position metadata. Counts are pre-aggregated within each shard, which limits skew from hot keys.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks.llm.arrays import (
    to_binary_array,
    flag_run_starts,
    from_binary_array,
    get_parent_indices,
    run_offsets,
    sort_with_indices,
)
from gradeworks.llm.frames import (
    configure_arrow_batch_size,
    settle,
    iter_bounded_batches,
)
from gradeworks.session import shuffle_partitions

SHARD_BYTES = 1 << 22

_BUCKET_KEYS = 1 << 20
_SHARD_INDEX_BITS = 20


class ShardKeys(NamedTuple):
    """The keys of a shard, one entry per occurrence. ``layout`` holds their positions in a caller-defined format.

    ``regions`` optionally holds each key's region index within the shard, which must be below 2^20.
    """

    hashes: np.ndarray
    layout: np.ndarray
    regions: np.ndarray | None = None


class KeyStats(NamedTuple):
    """Corpus-wide statistics for each of a shard's keys.

    ``totals`` holds occurrence counts. For a key that has a region and occurs at least twice, ``homes`` identifies
    the first region, across all shards, that contains it. Buckets compare only 32 bits, so about one key in 4,000
    collides with another. Totals can therefore overcount but never undercount, and equal keys get equal statistics.
    """

    shard: int
    totals: np.ndarray
    homes: np.ndarray | None


def map_with_key_stats(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], ShardKeys],
    bytes_per_key: float,
    transform_shard: Callable[[pa.RecordBatch, ShardKeys, KeyStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Count the keys in the ``text`` of all rows, then map each shard to rows of ``schema`` with ``transform_shard``.

    ``bytes_per_key`` is the expected amount of text per key and affects only the number of buckets.
    """
    configure_arrow_batch_size(df.sparkSession)
    shards = settle(
        df.mapInArrow(_serialise_shards, "shard long, n_bytes long, content binary")
    )
    n_bytes = shards.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = shuffle_partitions(df.sparkSession)
    n_buckets = n_partitions * (
        1 + int(n_bytes / bytes_per_key / _BUCKET_KEYS / n_partitions)
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, content in zip(batch["shard"], batch["content"]):
                yield _build_count_requests(
                    shard_id, extract_keys(_deserialise_shard(content)), n_buckets
                )

    def apply_responses(shard_table: pa.Table, responses: pa.Table) -> pa.Table:
        rows = _deserialise_shard(shard_table["content"][0])
        keys = extract_keys(rows)
        inverse_indices = np.unique(keys.hashes, return_inverse=True)[1]
        responses = responses.sort_by("bucket")
        totals = from_binary_array(responses["totals"], np.uint32)[0][
            inverse_indices
        ].astype(np.int64)
        homes = (
            None
            if keys.regions is None
            else from_binary_array(responses["homes"], np.uint64)[0][inverse_indices]
        )
        return transform_shard(
            rows, keys, KeyStats(shard_table["shard"][0].as_py(), totals, homes)
        )

    requests = shards.mapInArrow(
        emit_requests,
        "bucket long, shard long, keys binary, counts binary, regions binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _resolve_count_requests, "bucket long, shard long, totals binary, homes binary"
    )
    return (
        shards.groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(apply_responses, schema)
    )


def _serialise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for shard_id, rows in enumerate(
        iter_bounded_batches(batches, SHARD_BYTES),
        TaskContext.get().partitionId() << _SHARD_INDEX_BITS,
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        n_bytes = pc.sum(pc.binary_length(rows["text"]), min_count=0).as_py()
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "n_bytes": [n_bytes],
                "content": [sink.getvalue().to_pybytes()],
            }
        )


def _deserialise_shard(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _build_count_requests(
    shard_id: pa.Int64Scalar, keys: ShardKeys, n_buckets: int
) -> pa.RecordBatch:
    """Build one request row per bucket. A hash's upper 32 bits select the bucket, and only the lower 32 are sent."""
    if keys.regions is None:
        unique_hashes, counts = np.unique(keys.hashes, return_counts=True)
    else:
        unique_hashes, first_indices, counts = np.unique(
            keys.hashes, return_index=True, return_counts=True
        )
    buckets = ((unique_hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    offsets = run_offsets(flag_run_starts(buckets))
    regions = pa.nulls(len(offsets) - 1, pa.binary())
    if keys.regions is not None:
        regions = to_binary_array(
            keys.regions[first_indices].astype(np.uint32), offsets
        )
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            "shard": pa.repeat(shard_id, len(offsets) - 1),
            "keys": to_binary_array(unique_hashes.astype(np.uint32), offsets),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
            "regions": regions,
        }
    )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    keys, offsets = from_binary_array(questions["keys"], np.uint32)
    sorted_keys, order = sort_with_indices(keys.astype(np.uint64), 32)
    group_offsets = run_offsets(flag_run_starts(sorted_keys))
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = get_parent_indices(group_offsets)
    totals = np.add.reduceat(
        from_binary_array(questions["counts"], np.uint32)[0][order],
        group_offsets[:-1],
        dtype=np.int64,
    )
    homes = pa.nulls(len(questions), pa.binary())
    if not questions["regions"].null_count:
        shard_ids = np.repeat(questions["shard"].to_numpy(), np.diff(offsets))
        region_ids = (
            shard_ids << _SHARD_INDEX_BITS
            | from_binary_array(questions["regions"], np.uint32)[0]
        )
        homes = to_binary_array(
            (np.minimum.reduceat(region_ids[order], group_offsets[:-1]) * (totals > 1))[
                group_ids
            ],
            offsets,
        )
    totals = to_binary_array(
        np.minimum(totals, np.iinfo(np.uint32).max).astype(np.uint32)[group_ids],
        offsets,
    )
    return (
        questions.select(["bucket", "shard"])
        .append_column("totals", totals)
        .append_column("homes", homes)
    )
