"""Tests for sequence packing: best-fit placement against a linear search, and recovering documents from sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from gradeworks.llm import queries
from gradeworks.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_documents,
    pack_pieces,
)
from tests.llm.samples import documents, make_edge_case_rows, with_conflicting_columns
from tests.support.frames import assert_rows, read_table_rows

PAD_ID = 1


@pytest.fixture(scope="module")
def token_ids(tokenizer_dir):
    tokenizer = Tokenizer.from_file(
        queries.get_word_vocabulary_path(str(tokenizer_dir))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.END_ID,
    ]


def pack_sequences(spark, rows, capacity, **options):
    pieces = split_documents(
        documents(spark, rows, "length"),
        queries.get_word_vocabulary_path(),
        capacity,
        queries.END_ID,
    )
    return assemble_sequences(
        pack_pieces(
            with_conflicting_columns(pieces, "pool", "offset"), capacity, **options
        ),
        capacity,
        PAD_ID,
    )


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_segment_tree_selects_best_fit_bin(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 500)
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    bin_loads = {}
    for piece_idx in np.argsort(-lengths, kind="stable"):
        best_fit_load = max(
            (
                load
                for load in bin_loads.values()
                if load + lengths[piece_idx] <= capacity
            ),
            default=0,
        )
        assert (
            offsets[piece_idx] == bin_loads.get(bin_ids[piece_idx], 0) == best_fit_load
        )
        bin_loads[bin_ids[piece_idx]] = best_fit_load + lengths[piece_idx]


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, token_ids):
    piece_counts = Counter()
    for _, ids, lengths in pack_sequences(
        spark, make_edge_case_rows(), 100, pool_pieces=500
    ).collect():
        piece_counts.update(
            tuple(ids[start:end])
            for start, end in pairwise(accumulate(lengths, initial=0))
        )
        assert len(ids) <= 100 and set(ids[sum(lengths) :]) <= {PAD_ID}
    assert piece_counts == Counter(
        piece
        for _, text in make_edge_case_rows()
        for piece in batched(token_ids(text), 100)
    )


@pytest.mark.parametrize(
    "n_docs, expected", [(0, []), (4, [[2, 2, 2, 2]]), (5, [[2, 2, 2, 2, 2, PAD_ID]])]
)
def test_pads_to_power_of_two_capped_at_capacity(spark, n_docs, expected):
    assert_rows(
        pack_sequences(spark, [(1, None)] * n_docs, 6).select("ids"), zip(expected)
    )


def test_query_matches_reference_on_sample_data(spark, small_dir, token_ids):
    tokens_by_doc = {
        row["doc_id"]: token_ids(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    plan = queries.sequence_packing(spark, small_dir)
    expected = [
        (
            doc_id,
            4096 * piece_idx,
            len(piece),
            zlib.crc32(np.array(piece, "<u4")),
            len(tokens),
        )
        for doc_id, tokens in tokens_by_doc.items()
        for piece_idx, piece in enumerate(batched(tokens, 4096))
    ]
    assert_rows(plan.drop("sequence_id", "offset"), expected)
    sequence_lengths = defaultdict(int)
    for piece in plan.orderBy("offset").collect():
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 4096 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 4096 + 2
