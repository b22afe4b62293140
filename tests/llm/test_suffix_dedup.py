"""Test longest common prefixes (LCP) and substring deduplication against brute-force implementations."""

import hashlib
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gradeworks.llm import queries
from gradeworks.llm.bwt import compute_bounded_lcp, sort_suffixes
from gradeworks.llm.suffix_dedup import _select_anchors, remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from tests.support.frames import assert_rows, read_table_rows


@pytest.mark.parametrize("seed", range(30))
def test_bounded_lcp_matches_brute_force(seed):
    rng = Random(seed)
    fragments = [
        bytes(rng.choices(b"ab\0\xff"[: 1 + seed % 4], k=rng.randint(1, 9)))
        for _ in range(4)
    ]
    block = b"".join(rng.choices(fragments, k=rng.randint(1, 60)))
    limit = rng.randint(1, 25)
    symbols = np.frombuffer(block, np.uint8)
    suffix_array = sort_suffixes(symbols, limit)
    prefixes = [(block * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert compute_bounded_lcp(symbols[suffix_array - 1], limit).tolist() == expected


def test_anchor_hashes_are_uniformly_distributed():
    anchors = _select_anchors(
        pa.record_batch({"text": [prose(Random(0), 50_000)]}), min_bytes=100, choices=64
    )
    bucket_counts = np.bincount((anchors.hashes >> 61).astype(int), minlength=8)
    assert bucket_counts.max() < 1.2 * bucket_counts.min()


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    result_rows = remove_duplicate_substrings(
        documents(spark, rows, "kept_bytes"), min_bytes, **options
    ).collect()
    actual = {
        row.doc_id: (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result_rows
    }
    assert len(result_rows) == len(
        rows
    ) and actual == brute_force.remove_duplicate_spans(rows, min_bytes)


def test_query_matches_brute_force_on_sample_table(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(kept_bytes) + removed_length,
            removed_length,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_duplicate_spans(
            rows, 100
        ).items()
        for removed_length in [sum(end - start for start, end in spans)]
    ]
    assert_rows(queries.suffix_dedup(spark, small_dir), expected)


def test_edge_case_texts_boundaries_and_cross_tile_duplicates(spark):
    rng = Random(0)
    long_text = prose(rng, 30_000)
    passage = "".join(rng.choices("abcdefgh", k=100))
    texts = [
        passage[:60],
        passage[60:],
        passage,
        passage[:99] + "!",
        passage,
        passage * 2 + "?" + passage,
    ]
    texts += [
        long_text + long_text[60_000:70_000],
        long_text[62_000:66_000],
        "ab" * 50_000,
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts, -3)), 100)


def test_multi_pass_dedup_of_skewed_anchors_matches_brute_force(spark, tiny_limits):
    rng = Random(1)
    fragments = [prose(rng, rng.randint(1, 9)) for _ in range(12)]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(300)
    ] + ["".join(fragments)] * 150
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(10_000), len(texts)), texts)), 24, max_copies=8
    )


def test_null_and_duplicate_ids(spark):
    first = "the first text, long enough"
    second = "another text that is long"
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (7, second),
        (9, second),
        *[(8, "copies of one whole row")] * 40,
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), min_bytes=16, max_copies=8
    ).select("doc_id", "kept_text")
    assert_rows(result_df, [(None, ""), *rows[1:4], (9, ""), *rows[5:]])


def test_kept_text_preserves_partially_removed_multibyte_characters(spark):
    # The two-byte characters share a last byte and the emoji share a prefix, so the match starts and ends mid-character.
    rows = [(1, "é shared middle 🙂"), (2, "© shared middle 🙃")]
    result = (
        remove_duplicate_substrings(documents(spark, rows), min_bytes=10)
        .filter("doc_id = 2")
        .first()
    )
    assert (result.kept_bytes, result.kept_text) == (b"\xc2\x83", "©🙃")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_corpus_with_no_text_reaching_min_bytes(spark, rows):
    assert_matches_brute_force(spark, rows, 100)
