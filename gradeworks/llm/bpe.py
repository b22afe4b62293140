"""BPE encoding and decoding, with a cache for text chunks that repeat across documents.

Texts are split by content-defined chunking with a rolling hash, so a shared passage yields the same chunks
regardless of its position. Spark counts chunks across the corpus, and recurring ones are encoded once. A chunk
boundary may split a word, so the token ids of adjacent chunks cannot simply be concatenated. Instead, the word
spanning each boundary is re-encoded. If the chunks' ids do not exactly match those of the two halves of that
word, the chunks are merged and re-encoded, until every boundary is valid.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    list_sums,
    lengths_to_offsets,
    ranges,
)
from gradeworks.llm.frames import (
    Columns,
    configure_arrow_batch_size,
    iter_bounded_batches,
    with_text_columns,
)
from gradeworks.llm.text import rolling_hashes, span_hashes
from gradeworks.llm.tokenizer import BytePairCodec, SharedCodec, find_word_boundaries

# Larger slices contain a higher proportion of repeated words.
ENCODE_SLICE_BYTES = 1 << 21

_HASH_WINDOW = 16
_HASH_STEP = 1 << 16
# Maximum length of a cached chunk, as a multiple of the mean chunk length. One chunk in 3,000 exceeds it.
_MAX_CACHED_CHUNK_FACTOR = 8
_ENTRY_OVERHEAD_BYTES = 32


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 256,
    reuse_bytes: int = 1 << 24,
    decode: bool = False,
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, matching the tokenizers library with no special tokens added.

    If ``decode`` is set, a ``decoded`` column is added in the same pass. ``chunk_bytes`` is the mean chunk
    length. The most frequent recurring chunks, up to ``reuse_bytes`` of text, are broadcast with their ids;
    all others are encoded once per batch. Neither setting affects the resulting ids.

    Null and empty texts produce no ids. Every row is encoded, including duplicates, without shuffling the
    documents. Existing columns are preserved unless an output column has the same name.
    """
    codec = SharedCodec(docs.sparkSession, tokenizer_path)
    chunk_cache = docs.sparkSession.sparkContext.broadcast(
        build_chunk_cache(docs, codec, chunk_bytes, reuse_bytes)
    )

    def encode_texts(texts: pa.Array) -> Columns:
        ids = to_list_array(
            *encode_by_chunks(
                *from_binary_array(texts), codec.get(), chunk_cache.value, chunk_bytes
            )
        )
        return {"ids": ids, "decoded": codec.get().decode(ids) if decode else None}

    return with_text_columns(
        docs,
        encode_texts,
        "ids array<int>" + ", decoded string" * decode,
        ENCODE_SLICE_BYTES,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into ``decoded``, keeping special tokens. Null gives empty text; null or unknown ids are skipped."""
    codec = SharedCodec(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.get().decode, batches)

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_batches, "string")("ids")
    )


def build_chunk_cache(
    docs: DataFrame, codec: SharedCodec, chunk_bytes: int, reuse_bytes: int
) -> pa.Table:
    """Return ``hash``, ``text`` and ``ids`` for the most frequent recurring chunks in the corpus, sorted by hash."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            data, offsets = from_binary_array(batch["text"])
            bounds = find_chunk_boundaries(data, offsets, chunk_bytes)
            hashes = span_hashes(data, bounds[:-1], bounds[1:]).view(np.int64)
            yield pa.record_batch(
                {
                    "hash": hashes,
                    "size": np.diff(bounds),
                    "text": to_binary_array(data, bounds),
                }
            )

    def get_chunk_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk_batch.drop_columns("text")
            for chunk_batch in split_into_chunks(batches)
        )

    configure_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(F.col("text").cast("string"))
    sizes_df = texts_df.mapInArrow(get_chunk_sizes, "hash long, size long")
    counts_df = (
        sizes_df.filter(F.col("size") <= _MAX_CACHED_CHUNK_FACTOR * chunk_bytes)
        .groupBy("hash", "size")
        .count()
    )
    max_entries = reuse_bytes // (chunk_bytes + _ENTRY_OVERHEAD_BYTES)
    top_chunks = (
        counts_df.filter("count > 1")
        .orderBy(F.desc("count"), "hash")
        .limit(max_entries)
        .toArrow()
    )
    selected_hashes = (
        top_chunks["hash"]
        .filter(np.cumsum(top_chunks["size"].to_numpy()) <= reuse_bytes)
        .combine_chunks()
    )

    def fetch_selected_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        missing = set(selected_hashes.to_pylist())
        for chunk_batch in split_into_chunks(batches):
            row_by_hash = {
                key: row
                for row, key in enumerate(chunk_batch["hash"].to_numpy().tolist())
                if key in missing
            }
            missing -= row_by_hash.keys()
            yield chunk_batch.drop_columns("size").take(
                pa.array(row_by_hash.values(), pa.int64())
            )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, ENCODE_SLICE_BYTES):
            yield batch.append_column(
                "ids",
                to_binary_array(*codec.get().encode(*from_binary_array(batch["text"]))),
            )

    chunks_df = (
        texts_df.filter(F.lit(len(selected_hashes) > 0))
        .mapInArrow(fetch_selected_chunks, "hash long, text binary")
        .distinct()
    )
    return (
        chunks_df.mapInArrow(encode_batches, "hash long, text binary, ids binary")
        .toArrow()
        .sort_by("hash")
        .combine_chunks()
    )


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the text offsets plus each UTF-8 character start where the preceding bytes hash below a threshold."""
    bounds = [offsets]
    for base in range(0, len(data) - _HASH_WINDOW, _HASH_STEP):
        hashes = rolling_hashes(
            data[base : base + _HASH_STEP + _HASH_WINDOW][:-1], _HASH_WINDOW
        )
        candidates = (
            np.flatnonzero(hashes <= (2**64 - 1) // chunk_bytes) + base + _HASH_WINDOW
        )
        bounds.append(candidates[data[candidates] & 0xC0 != 0x80])
    return np.unique(np.concatenate(bounds))


def encode_by_chunks(
    data: np.ndarray,
    offsets: np.ndarray,
    codec: BytePairCodec,
    chunk_cache: pa.Table,
    chunk_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Encode flattened texts by chunk within a task, re-encoding split words. Return the ids and their offsets."""
    bounds = find_chunk_boundaries(data, offsets, chunk_bytes)
    word_bounds = find_word_boundaries(data, offsets)
    while True:
        # Find the word spanning each chunk boundary; it is empty if the boundary falls between words.
        word_starts = word_bounds[np.searchsorted(word_bounds, bounds, "right") - 1]
        word_ends = word_bounds[np.searchsorted(word_bounds, bounds)]
        is_valid = (word_starts >= np.append(0, bounds[:-1])) & (
            word_ends <= np.append(bounds[1:], len(data))
        )
        if is_valid.all():
            ids, id_offsets = _encode_chunks(data, bounds, codec, chunk_cache)
            starts = np.concatenate([word_starts, bounds, word_starts])
            ends = np.concatenate([bounds, word_ends, word_ends])
            span_ids, span_offsets = codec.encode(
                data[ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
            )
            tail_offsets, head_offsets, word_offsets = span_offsets[:-1].reshape(3, -1)
            n_tail, n_head, n_word = np.diff(span_offsets).reshape(3, -1)
            is_valid = _ranges_equal(
                ids, id_offsets - n_tail, span_ids, tail_offsets, n_tail
            )
            is_valid &= _ranges_equal(ids, id_offsets, span_ids, head_offsets, n_head)
        if is_valid.all():
            break
        bounds = bounds[is_valid]

    # Interleave each re-encoded boundary word with the interior of the following chunk.
    n_interior = np.append(np.diff(id_offsets) - n_head[:-1] - n_tail[1:], 0)
    starts = np.column_stack([len(ids) + word_offsets, id_offsets + n_head]).ravel()
    merged_ids = np.concatenate([ids, span_ids])[
        ranges(starts, np.column_stack([n_word, n_interior]).ravel())
    ]
    return (
        merged_ids,
        lengths_to_offsets(n_word + n_interior)[np.searchsorted(bounds, offsets)],
    )


def _encode_chunks(
    data: np.ndarray, bounds: np.ndarray, codec: BytePairCodec, chunk_cache: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each chunk independently, using cached ids on an exact byte match and deduplicating cache misses."""
    chunks = to_binary_array(data, bounds)
    cache_indices = np.zeros(len(chunks), np.int64)
    is_cached = np.zeros(len(chunks), bool)
    if len(chunk_cache):
        hashes = span_hashes(data, bounds[:-1], bounds[1:]).view(np.int64)
        cache_indices = np.searchsorted(chunk_cache["hash"].to_numpy(), hashes) % len(
            chunk_cache
        )
        is_cached = pc.equal(chunk_cache["text"].take(cache_indices), chunks).to_numpy()
    misses = chunks.filter(~is_cached).dictionary_encode()
    encoded = to_binary_array(*codec.encode(*from_binary_array(misses.dictionary)))
    indices = len(encoded) + np.cumsum(is_cached) - 1
    indices[~is_cached] = misses.indices.to_numpy()
    return from_binary_array(
        pa.concat_arrays(
            [encoded, *chunk_cache["ids"].take(cache_indices[is_cached]).chunks]
        ).take(indices),
        np.int32,
    )


def _ranges_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return whether each range of ``left`` equals the corresponding range of ``right``."""
    mismatches = (
        left.take(ranges(left_starts, lengths), mode="clip")
        != right[ranges(right_starts, lengths)]
    )
    return list_sums(mismatches, lengths_to_offsets(lengths)) == 0
