"""Suffix array of a text block, and its longest common prefix (LCP) array from the Burrows-Wheeler transform.

Both computations stop at a given depth, because detecting repeats of a minimum length does not require their
full length. The block is treated as cyclic, so every suffix has a preceding symbol.
"""

import numpy as np

from gradeworks.llm.arrays import (
    flag_run_starts,
    get_parent_indices,
    ranges,
    run_offsets,
    sort_with_indices,
)


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first ``depth`` symbols, using generalised prefix doubling."""
    size = len(symbols)
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = max(2, (64 - (size - 1).bit_length()) // rank_bits)
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= np.uint64(rank_bits)
            keys |= np.roll(ranks, -i * prefix_length)
        keys, order = sort_with_indices(keys, ranks_per_key * rank_bits)
        prefix_length *= ranks_per_key
        is_new_key = flag_run_starts(keys)
        if prefix_length >= depth or is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key, dtype=np.uint64) - 1


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    ``bwt`` holds the symbol preceding each sorted suffix. Suffixes that share a prefix form an interval, and
    backward search maps it to the interval of that prefix with one symbol prepended. In a breadth-first search,
    each boundary is first reached by a string one symbol longer than the LCP at that boundary, and only
    intervals that reach an unvisited boundary need further extension (Beller, Gog, Ohlebusch and
    Schnattinger, 2013). LCP values are therefore found in ascending order, so the search can stop at the limit.
    """
    size = len(bwt)
    run_bounds = run_offsets(flag_run_starts(bwt))
    run_indices = get_parent_indices(run_bounds)
    run_starts = run_bounds[:-1]
    run_ends = run_bounds[1:]
    lf_shift, prev_symbol_run, next_symbol_run = _link_runs(bwt[run_starts], run_bounds)

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(limit):
        first_run = run_indices[starts]
        last_run = run_indices[ends - 1]
        n_runs = last_run - first_run + 1
        runs = ranges(first_run, n_runs)
        interval_ids = np.repeat(np.arange(len(starts)), n_runs)
        # A symbol's first run in an interval gives the start of its extension, and its last run gives the end.
        first_indices = np.flatnonzero(prev_symbol_run[runs] < first_run[interval_ids])
        last_indices = np.flatnonzero(next_symbol_run[runs] > last_run[interval_ids])
        opening_runs = runs[first_indices]
        closing_runs = runs[last_indices]
        # Intervals for the same prefix length are disjoint, so sorting pairs each start with its end.
        starts = np.sort(
            np.maximum(run_starts[opening_runs], starts[interval_ids[first_indices]])
            + lf_shift[opening_runs]
        )
        ends = np.sort(
            np.minimum(run_ends[closing_runs], ends[interval_ids[last_indices]])
            + lf_shift[closing_runs]
        )
        unvisited = np.flatnonzero(lcp[ends] == limit)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:size]


def _link_runs(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's LF-mapping shift and the indices of the previous and next runs of the same symbol."""
    order = np.argsort(symbols, kind="stable")
    lf_shift = np.empty(len(order), np.int64)
    lf_shift[order] = np.cumsum(np.diff(bounds)[order]) - bounds[order + 1]
    repeat_indices = np.flatnonzero(~flag_run_starts(symbols[order]))
    prev_symbol_run = np.full(len(order), -1)
    next_symbol_run = np.full(len(order), len(order))
    prev_symbol_run[order[repeat_indices]] = order[repeat_indices - 1]
    next_symbol_run[order[repeat_indices - 1]] = order[repeat_indices]
    return lf_shift, prev_symbol_run, next_symbol_run
