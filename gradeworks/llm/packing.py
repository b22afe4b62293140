"""Pack tokenised documents into training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the sequence length, into full-length pieces and one remainder. Pieces are
hash-partitioned into pools of tens of thousands, each with a representative length distribution, and each pool is
packed independently. The overhead of this partitioning is about one partially filled sequence per pool.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    bounded_slices,
    from_binary_array,
    list_sums,
    lengths_to_offsets,
    get_parent_indices,
    ranges,
)
from gradeworks.llm.bpe import ENCODE_SLICE_BYTES
from gradeworks.llm.frames import (
    select_id_and_text,
    configure_arrow_batch_size,
    settle,
    iter_bounded_batches,
)
from gradeworks.llm.tokenizer import SharedCodec
from gradeworks.operators.skew import map_bounded_groups


class OpenWindows:
    """Segment tree of partially filled context windows, indexed by remaining capacity.

    Each node counts the windows in its capacity range, so a best-fit lookup takes logarithmic time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._windows = [[] for _ in range(capacity + 1)]

    def put(self, window: int, remaining: int) -> None:
        """Insert a window, keyed by its remaining capacity."""
        self._windows[remaining].append(window)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return it with its remaining capacity, or None if none fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        remaining = node - self._leaves
        self._count(remaining, -1)
        return self._windows[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack pieces within a task and return each piece's zero-based window index and offset.

    Pieces of equal length are packed in input order.
    """
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows, n_windows = OpenWindows(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        windows[piece_idx], offsets[piece_idx] = window, capacity - remaining
        if remaining > length:
            open_windows.put(window, remaining - length)
    return windows, offsets


def split_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each full text, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian 32-bit integers). A null or empty text yields only the EOS token. Each row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    codec = SharedCodec(docs.sparkSession, tokenizer_path)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, ENCODE_SLICE_BYTES):
            token_ids, offsets = codec.get().encode(*from_binary_array(batch["text"]))
            doc_tokens = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
            doc_idx = get_parent_indices(piece_offsets)
            start = (np.arange(len(doc_idx)) - piece_offsets[doc_idx]) * capacity
            length = np.minimum(doc_tokens[doc_idx] - start, capacity)
            piece_tokens = to_binary_array(
                np.insert(token_ids, offsets[1:], eos_id).astype("<u4"),
                lengths_to_offsets(length),
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                start,
                length,
                doc_tokens[doc_idx],
                piece_tokens,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return select_id_and_text(docs).mapInArrow(
        encode_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = 32_768
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling every sequence contiguously from offset 0.

    Only the lengths are shuffled to the pools, not the tokens. Ties in length are broken by ``doc_id`` and
    ``start``. Sequence ids are unique but not consecutive. Existing columns are preserved unless an output
    column has the same name.
    """
    row_id_col = f"_{uuid.uuid4().hex}"
    indexed = settle(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    n_pools = max(1, -(-indexed.count() // pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", row_id_col)]
        )
        windows, offsets = best_fit_decreasing(pool["length"].to_numpy(), capacity)
        sequence_ids = windows * n_pools + pool["pool"][0].as_py()
        return pa.table(
            {
                row_id_col: pool[row_id_col],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    pools = indexed.select(
        row_id_col,
        "doc_id",
        "start",
        "length",
        F.pmod(F.xxhash64(row_id_col), F.lit(n_pools)).alias("pool"),
    )
    assignments = pools.groupBy("pool").applyInArrow(
        pack_pool, f"{row_id_col} long, sequence_id long, offset long"
    )
    return indexed.join(assignments.hint("merge"), row_id_col).drop(row_id_col)


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``ids`` and ``piece_lengths`` (for the attention mask).

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """

    def assemble(pieces: pa.Table, sequence_offsets: np.ndarray) -> pa.Table:
        tables = []
        for batch_slice in bounded_slices(
            np.arange(len(sequence_offsets)) * capacity, ENCODE_SLICE_BYTES
        ):
            offsets = sequence_offsets[batch_slice.start : batch_slice.stop + 1]
            rows = pieces[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            token_counts = list_sums(rows["length"].to_numpy(), offsets)
            padded_offsets = lengths_to_offsets(
                np.where(token_counts & (token_counts - 1), capacity, token_counts)
            )
            token_ids = np.full(padded_offsets[-1], pad_id, np.int32)
            token_ids[ranges(padded_offsets[:-1], token_counts)] = from_binary_array(
                rows["ids"], "<u4"
            )[0]
            piece_lengths = to_list_array(rows["length"].to_numpy(), offsets)
            columns = [
                rows["sequence_id"].take(offsets[:-1]),
                to_list_array(token_ids, padded_offsets),
                piece_lengths,
            ]
            tables.append(pa.table(columns, ["sequence_id", "ids", "piece_lengths"]))
        return pa.concat_tables(tables)

    pieces = packed_pieces.select("sequence_id", "offset", "length", "ids")
    schema = "sequence_id long, ids array<int>, piece_lengths array<long>"
    return map_bounded_groups(pieces, ["sequence_id"], ["offset"], assemble, schema)
