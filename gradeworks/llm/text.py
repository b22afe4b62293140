"""Word splitting, line splitting and hashing for a batch of texts stored as flat UTF-8 bytes with offsets.

A word is a run of bytes other than ASCII whitespace. Words, lines and word windows are compared by 64-bit
hashes, so two different values collide with probability 2^-64.
"""

import string
from typing import NamedTuple

import numpy as np

from gradeworks.llm.arrays import (
    HASH_MULTIPLIER,
    flag_run_starts,
    mix,
    lengths_to_offsets,
    get_parent_indices,
    ranges,
)

# Every byte belongs to exactly one class. ASCII bytes not listed here default to "other".
_BYTE_CLASSES = {
    "other": b"",
    "space": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "stop": b".?",
    "exclamation": b"!",
    "pause": b",;:",
    "continuation": bytes(range(0x80, 0xC0)),
    "non_ascii": bytes(range(0xC0, 0x100)),
}


class Spans(NamedTuple):
    """Byte ranges in text order, with the offsets that group them by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Convert ASCII letters to lowercase, leaving other bytes unchanged."""
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


def words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the byte spans of the words in each text."""
    is_word_byte = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    return Spans(
        starts,
        np.flatnonzero(is_word_byte & is_boundary[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def lines(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Split each text on line feeds and return the byte spans. An empty text has one empty line."""
    newlines = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([offsets[1:], newlines]))
    return Spans(
        starts, ends, np.searchsorted(newlines, offsets) + np.arange(len(offsets))
    )


def byte_class_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Count each text's bytes by class. The extra ``visible`` entry counts the code points in its words."""
    class_lookup = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        class_lookup[list(members)] = class_id
    n_classes = len(_BYTE_CLASSES)
    sizes = np.diff(offsets)
    bins = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    bins += class_lookup.take(data)
    counts = dict(
        zip(
            _BYTE_CLASSES,
            np.bincount(bins, minlength=len(sizes) * n_classes)
            .reshape(-1, n_classes)
            .T,
        )
    )
    return counts | {"visible": sizes - counts["space"] - counts["continuation"]}


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including the end offset, zero-padding past the last byte."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range by summing its eight-byte blocks, each mixed with its distance from the end."""
    uint64_windows = read_uint64_windows(data)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            mix(uint64_windows[positions] & masks[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * HASH_MULTIPLIER
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra = (lengths[long_spans] - 1) // 8
        positions = np.repeat(starts[long_spans], n_extra) + 8 * ranges(
            np.ones_like(n_extra), n_extra
        )
        hashes[long_spans] += np.add.reduceat(
            hash_blocks(positions, np.repeat(ends[long_spans], n_extra) - positions),
            lengths_to_offsets(n_extra)[:-1],
        )
    return hashes


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` bytes. Each pass doubles the bytes covered."""
    n_covered = min(width, 8)
    hashes = read_uint64_windows(data)[
        : max(0, len(data) - n_covered + 1)
    ] << np.uint64(64 - 8 * n_covered)
    while n_covered < width:
        step = min(n_covered, width - n_covered)
        left = hashes[:-step] * HASH_MULTIPLIER
        hashes = (left ^ (left >> np.uint64(29))) + hashes[step:]
        n_covered += step
    return mix(hashes + HASH_MULTIPLIER)


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of up to ``width`` words starting at each word within its text, and a mask of full windows."""
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    combined = hashes.copy()
    for step in range(1, width):
        head = combined[:-step]
        np.copyto(
            head,
            (head ^ (head >> np.uint64(29))) * HASH_MULTIPLIER + hashes[step:],
            where=remaining[:-step] > step,
        )
    return combined, remaining >= width


def flag_duplicates(
    hashes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks for values duplicated within a group: all but one occurrence, and all occurrences."""
    keys = hashes + mix(group_ids.astype(np.uint64))
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(~flag_run_starts(keys[order]))
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[duplicate_indices]] = True
    has_duplicate = is_duplicate.copy()
    has_duplicate[order[duplicate_indices - 1]] = True
    return is_duplicate, has_duplicate


def in_repeated_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the words in any window of ``width`` words that occurs at least twice in the same text."""
    ngram_hashes, is_full = window_hashes(hashes, offsets, width)
    repeat_starts = np.flatnonzero(is_full)[
        flag_duplicates(ngram_hashes[is_full], get_parent_indices(offsets)[is_full])[1]
    ]
    is_covered = np.zeros(len(hashes), bool)
    for step in range(width):
        is_covered[repeat_starts + step] = True
    return is_covered
