"""Exact substring deduplication, using suffix arrays over bounded blocks of a corpus of any size.

A *window* is ``min_bytes`` consecutive bytes of a text, and it is removed if an identical one starts earlier.
Duplicates are detected per block, from its Burrows-Wheeler transform (see :mod:`gradeworks.llm.bwt`).
Spark co-locates identical windows in the same block:

1. A window's *anchor* (minimizer) is its substring with the smallest hash, so identical windows share an anchor.
   Anchors are counted across the corpus. A window with a unique anchor cannot be a duplicate and is pruned.
2. The remaining windows are routed to their anchor's *home*, the first corpus region that contains it.
   Adjacent windows usually share a home and are merged into one passage, so text is shuffled about once.
3. Passages of a *hot* anchor (``crowded``) are salted across many blocks. Removals within a block are final,
   and each block's first occurrences are reprocessed with longer anchors. Once anchors are whole windows,
   each pass cuts a hot anchor's occurrences at least a hundredfold, so few passes are needed.
"""

import uuid
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.columns import record
from gradeworks.llm.arrays import (
    bounded_slices,
    flag_run_starts,
    from_binary_array,
    mix,
    lengths_to_offsets,
    get_parent_indices,
    ranges,
    run_offsets,
)
from gradeworks.llm.bwt import compute_bounded_lcp, sort_suffixes
from gradeworks.llm.frames import settle
from gradeworks.llm.shards import KeyStats, ShardKeys, map_with_key_stats
from gradeworks.llm.text import rolling_hashes
from gradeworks.operators.joins import join_lookup
from gradeworks.operators.skew import map_bounded_groups

_TILE_WINDOWS = 1 << 16
_BLOCK_BYTES = 1 << 16
_HASH_STEP = 1 << 15
_MAX_ANCHOR_CHOICES = 64
_ANCHORS_PER_REGION = 32
_MAX_ID = 2**63 - 1

# Text from byte offset ``start`` of a document. ``variant`` distinguishes different texts with the same id.
_PASSAGE_SCHEMA = "doc long, variant long, start long, text binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, max_copies: int = 256
) -> DataFrame:
    """Remove from each text every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the text; matches may overlap and never
    cross texts. The added columns are ``removed_spans`` (maximal runs, as ``start`` and exclusive ``end`` in
    UTF-8 bytes), ``kept_bytes`` (exactly the remaining bytes) and ``kept_text``, which also keeps any partially
    removed character. An anchor with over ``max_copies`` occurrences is salted across several
    blocks; this does not affect the result.

    Null text is treated as empty, and long texts are split into overlapping passages. Null ids sort last.
    Rows with the same id and text count as one document and get the same result; different texts under one id
    are ordered by hash. All rows are preserved, as are input columns unless an output column has the same name.
    """
    if min_bytes < 8 or max_copies < 8:
        raise ValueError("min_bytes and max_copies must be at least 8.")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    variant = F.xxhash64(content)
    passages = _split_into_passages(
        docs.select(
            doc_id.alias("doc"), variant.alias("variant"), content.alias("content")
        ),
        min_bytes,
    )
    spans = settle(
        _merge_ranges(_find_duplicate_ranges(passages, min_bytes, max_copies))
    )

    *join_keys, spans_col, content_col = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("doc", "variant", "spans", "content")
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, (doc_id, variant))))
    joined = join_lookup(
        keyed_docs, spans.toDF(*join_keys, spans_col), join_keys
    ).withColumn(content_col, content)
    return joined.withColumns(
        _build_result_columns(F.col(content_col), F.col(spans_col))
    ).drop(*join_keys, spans_col, content_col)


def _build_result_columns(content: Column, spans: Column) -> dict[str, Column]:
    return {
        "removed_spans": F.coalesce(spans, F.array()),
        "kept_bytes": F.coalesce(_remove_spans(content, spans).cast("binary"), content),
        "kept_text": F.coalesce(
            _remove_spans(content, _align_to_utf8_boundaries(content, spans)),
            content.cast("string"),
        ),
    }


def _split_into_passages(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split documents into bounded-length passages so that each window appears in exactly one passage."""

    def build_passage(start: Column) -> Column:
        return record(
            start=start.cast("long"),
            text=F.substring("content", start + 1, _TILE_WINDOWS + min_bytes - 1),
        )

    last_start = F.octet_length("content") - min_bytes
    passages = F.transform(
        F.sequence(F.lit(0), F.greatest(last_start, F.lit(0)), F.lit(_TILE_WINDOWS)),
        build_passage,
    )
    return docs.select("doc", "variant", F.inline(passages)).filter(
        F.octet_length("text") >= min_bytes
    )


def _find_duplicate_ranges(
    passages: DataFrame, min_bytes: int, max_copies: int
) -> DataFrame:
    """Return byte ranges (``doc``, ``variant``, ``start``, ``end``) that together cover all duplicate windows."""
    choices = min(_MAX_ANCHOR_CHOICES, min_bytes * 2 // 3)
    duplicate_ranges = []
    while True:
        routed = map_with_key_stats(
            passages,
            partial(_select_anchors, min_bytes=min_bytes, choices=choices),
            (choices + 1) / 2,
            partial(_route_passages, min_bytes=min_bytes, max_copies=max_copies),
            f"{_PASSAGE_SCHEMA}, home long, crowded boolean",
        )
        find_duplicates = partial(_find_duplicates_in_regions, min_bytes=min_bytes)
        results = settle(
            map_bounded_groups(
                routed, ["home"], [], find_duplicates, f"{_PASSAGE_SCHEMA}, end long"
            )
        )
        duplicate_ranges.append(results.filter(F.col("text").isNull()).drop("text"))
        passages = results.filter(F.col("text").isNotNull()).drop("end")
        if not passages.count():
            return reduce(DataFrame.union, duplicate_ranges)
        choices = max(1, choices // 8)


def _select_anchors(rows: pa.RecordBatch, min_bytes: int, choices: int) -> ShardKeys:
    """Return one key per run of windows with the same anchor; the layout holds each run's start and exclusive end.

    A window's anchor candidates are its first ``choices`` substrings, sized so that the last ends with the window.
    """
    data, offsets = from_binary_array(rows["text"])
    run_starts, anchor_positions, hashes = [], [], []
    for chunk_start in range(0, len(data) - min_bytes + 1, _HASH_STEP):
        candidates = rolling_hashes(
            data[chunk_start : chunk_start + _HASH_STEP + min_bytes - 1],
            min_bytes - choices + 1,
        )
        # Store the position in the low bits to break ties in favour of the leftmost substring.
        minima = candidates >> 16 << 16 | np.arange(len(candidates), dtype=np.uint64)
        n_covered = 1
        while n_covered < choices:
            step = min(n_covered, choices - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered = n_covered + step
        local_starts = np.flatnonzero(flag_run_starts(minima))
        local_positions = (minima[local_starts] & 0xFFFF).view(np.int64)
        run_starts.append(local_starts + chunk_start)
        anchor_positions.append(local_positions + chunk_start)
        hashes.append(candidates[local_positions])
    is_new_anchor = flag_run_starts(np.concatenate(anchor_positions))
    # Anchors were selected for their small hashes, so rehash them to keep them from all landing in one bucket.
    run_starts = np.concatenate(run_starts)[is_new_anchor]
    hashes = mix(np.concatenate(hashes)[is_new_anchor])

    # Exclude windows that extend past the end of their passage.
    passage_starts = offsets[:-1]
    window_limits = offsets[1:] - min_bytes + 1
    first_runs = np.searchsorted(run_starts, passage_starts, "right") - 1
    n_runs = np.searchsorted(run_starts, window_limits) - first_runs
    run_indices = ranges(first_runs, n_runs)
    starts = np.maximum(run_starts[run_indices], np.repeat(passage_starts, n_runs))
    ends = np.minimum(
        np.append(run_starts, len(data))[run_indices + 1],
        np.repeat(window_limits, n_runs),
    )
    return ShardKeys(
        hashes[run_indices],
        np.stack([starts, ends]),
        np.arange(len(run_indices)) // _ANCHORS_PER_REGION,
    )


def _route_passages(
    rows: pa.RecordBatch,
    anchors: ShardKeys,
    census: KeyStats,
    min_bytes: int,
    max_copies: int,
) -> pa.Table:
    """Merge windows with repeated anchors into passages keyed by home region, salting the key for hot anchors."""
    is_repeated = census.totals > 1
    (starts, ends), homes = anchors.layout[:, is_repeated], census.homes[is_repeated]
    # Round up to a power of two so that adjacent anchors with similar counts get the same number of salts.
    n_salts = np.exp2(
        np.ceil(np.log2(np.ceil(census.totals[is_repeated] / max_copies)))
    ).astype(np.uint64)
    passage_offsets = run_offsets(
        flag_run_starts(homes, n_salts) | (starts != np.roll(ends, 1))
    )
    first = passage_offsets[:-1]
    last = passage_offsets[1:] - 1
    homes, n_salts = homes[first], n_salts[first]
    salts = (
        mix(
            mix(np.full(len(first), census.shard, np.uint64))
            + np.arange(len(first), dtype=np.uint64)
        )
        % n_salts
    )
    passages = _slice_passages(
        rows,
        *from_binary_array(rows["text"]),
        starts[first],
        ends[last] + min_bytes - 1,
    )
    passages = passages.append_column(
        "home", pa.array((mix(homes) + n_salts + salts).view(np.int64))
    )
    return passages.append_column("crowded", pa.array(n_salts > 1))


def _find_duplicates_in_regions(
    rows: pa.Table, home_offsets: np.ndarray, min_bytes: int
) -> pa.Table:
    """Scan blocks of whole ``home`` groups. Return duplicate ranges (null text) and unresolved passages (with text)."""
    data, offsets = from_binary_array(rows["text"])
    doc_ids, variants, passage_starts = (
        rows[name].to_numpy() for name in ("doc", "variant", "start")
    )
    doc_order = np.lexsort((variants, doc_ids))
    corpus_positions = passage_starts.copy()
    corpus_positions[doc_order] += (
        np.cumsum(flag_run_starts(doc_ids[doc_order], variants[doc_order])) << 32
    )

    is_duplicate = np.zeros(len(data), bool)
    is_first = np.zeros(len(data), bool)
    for group_slice in bounded_slices(offsets[home_offsets], _BLOCK_BYTES):
        start_row = home_offsets[group_slice.start]
        end_row = home_offsets[group_slice.stop]
        block = slice(offsets[start_row], offsets[end_row])
        is_duplicate[block], is_first[block] = _flag_duplicate_windows(
            data[block],
            np.diff(offsets[start_row : end_row + 1]),
            corpus_positions[start_row:end_row],
            min_bytes,
        )

    def mask_to_rows(window_mask: np.ndarray, content: np.ndarray | None) -> pa.Table:
        starts, ends = (
            np.flatnonzero(np.diff(window_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        passages = _slice_passages(rows, content, offsets, starts, ends + min_bytes - 1)
        return passages.append_column(
            "end",
            pa.array(passages["start"].to_numpy() + ends + min_bytes - 1 - starts),
        )

    is_unresolved = is_first & np.repeat(rows["crowded"].to_numpy(), np.diff(offsets))
    return pa.concat_tables(
        [mask_to_rows(is_duplicate, None), mask_to_rows(is_unresolved, data)]
    )


def _flag_duplicate_windows(
    block: np.ndarray, lengths: np.ndarray, corpus_positions: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks for a block: windows that duplicate an earlier one, and one first occurrence per distinct window.

    Passages are concatenated without separators; windows that cross a passage boundary are filtered out after sorting.
    """
    order = sort_suffixes(block, min_bytes)
    window_ranks = np.cumsum(
        compute_bounded_lcp(block[order - 1], min_bytes) < min_bytes
    )
    n_windows = lengths - min_bytes + 1
    positions = np.full(len(block), -1)
    positions[ranges(lengths_to_offsets(lengths)[:-1], n_windows)] = ranges(
        corpus_positions, n_windows
    )
    positions = positions[order]
    valid = np.flatnonzero(positions >= 0)
    order = order[valid]
    positions = positions[valid]
    group_offsets = run_offsets(flag_run_starts(window_ranks[valid]))
    group_ids = get_parent_indices(group_offsets)
    is_later = positions > np.minimum.reduceat(positions, group_offsets[:-1])[group_ids]
    is_duplicate = np.zeros(len(block), bool)
    is_first = np.zeros(len(block), bool)
    is_duplicate[order[is_later]] = True
    is_first[order[~is_later][flag_run_starts(group_ids[~is_later])]] = True
    return is_duplicate, is_first


def _slice_passages(
    rows: pa.RecordBatch | pa.Table,
    data: np.ndarray | None,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Return one passage per byte range of the rows' flattened text. The passage text is null if ``data`` is None."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    text = pa.nulls(len(starts), pa.binary())
    if data is not None:
        # Slice bytes rather than memoryviews, which Arrow would never release.
        content = data.tobytes()
        text = pa.array(
            [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
    start = rows["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
    doc_keys = {name: rows[name].take(row_indices) for name in ("doc", "variant")}
    return pa.table({**doc_keys, "start": start, "text": text})


def _merge_ranges(byte_ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges. Starts and ends can safely be sorted independently."""
    sorted_bounds = (
        F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")
    )
    bounds_by_doc = byte_ranges.groupBy("doc", "variant").agg(*sorted_bounds)
    starts = F.filter(
        "start", lambda start, i: F.coalesce(start > F.get("end", i - 1), F.lit(True))
    )
    ends = F.filter(
        "end", lambda end, i: F.coalesce(end < F.get("start", i + 1), F.lit(True))
    )
    return bounds_by_doc.select(
        "doc",
        "variant",
        F.zip_with(starts, ends, lambda start, end: record(start=start, end=end)),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string. Return null if ``spans`` is null."""
    gap_starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    gap_ends = spans["start"]

    def extract_gap(start: Column, end: Column) -> Column:
        length = F.coalesce(end, F.octet_length(content)) - start
        return F.substring(content, (start + 1).cast("int"), length.cast("int")).cast(
            "string"
        )

    return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), "")


def _align_to_utf8_boundaries(content: Column, spans: Column) -> Column:
    """Shrink the spans so that they start and end on UTF-8 character boundaries."""

    def is_continuation_byte(position: Column) -> Column:
        return F.substring(content, (position + 1).cast("int"), 1).between(
            b"\x80", b"\xbf"
        )

    def find_boundary(position: Column, direction: int) -> Column:
        candidates = F.array(*(position + direction * step for step in range(4)))
        return F.get(
            F.filter(candidates, lambda candidate: ~is_continuation_byte(candidate)), 0
        )

    return F.transform(
        spans,
        lambda span: record(
            start=find_boundary(span["start"], 1), end=find_boundary(span["end"], -1)
        ),
    )
