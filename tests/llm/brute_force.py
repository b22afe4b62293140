"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import defaultdict
from fractions import Fraction

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, width):
    words = WORD.findall((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def find_near_duplicate_clusters(rows, width, threshold):
    """Return ``(doc_id, n_shingles, component_id)`` per ``(doc_id, text)``, comparing all pairs that share a shingle."""
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    clusters = [{row_idx} for row_idx in range(len(rows))]
    for row_idx, shingles in enumerate(shingle_sets):
        for other_idx in {
            other_idx for shingle in shingles for other_idx in inverted_index[shingle]
        } - clusters[row_idx]:
            overlap = len(shingles & shingle_sets[other_idx])
            if overlap >= Fraction(str(threshold)) * (
                len(shingles) + len(shingle_sets[other_idx]) - overlap
            ):
                merged = clusters[row_idx] | clusters[other_idx]
                for member in merged:
                    clusters[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(row_idx)
    component_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def remove_duplicate_spans(rows, width):
    """Return the removed spans and remaining bytes of each ``(doc_id, text)``, keyed by ``doc_id``."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        result[doc_id] = (
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
        )
    return result
