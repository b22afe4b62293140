"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gradeworks.errors import GradeworksError
from gradeworks.llm import queries
from gradeworks.llm.arrays import from_binary_array
from gradeworks.llm.bpe import (
    decode_documents,
    encode_by_chunks,
    encode_documents,
    build_chunk_cache,
)
from gradeworks.llm.tokenizer import BytePairCodec, SharedCodec
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_edge_case_rows, prose
from tests.support.frames import assert_rows, read_table_rows

# Fragments for fuzzing: characters changed by lowercasing or normalization, Unicode whitespace, special tokens.
FRAGMENTS = [
    *"aaabeeInstT    \n\t\r\v.,!'\"()#*<|>19éÉßÿ×İΣǅ日🙂\0\x1c\x85\xa0̧́각 ​　᠎",
    *[
        "'s",
        "'ll",
        "'T",
        " the",
        "ing",
        "tion",
        "<|endoftext|>",
        "<|startoftext|>",
        "aaaaaaaaaaaaaaaaa",
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request, tokenizer_dir):
    return tokenizer_dir / request.param


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BytePairCodec(vocabulary.read_text("utf-8"))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def encode_in_chunks(texts, codec, chunk_cache, chunk_bytes):
    ids, offsets = encode_by_chunks(
        *from_binary_array(pa.array(texts, pa.string())),
        codec,
        chunk_cache,
        chunk_bytes,
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("chunk_bytes", [1, 5, 40])
def test_encoding_is_independent_of_chunk_boundaries(library, codec, chunk_bytes):
    random = Random(chunk_bytes)
    texts = [
        "".join(random.choices(FRAGMENTS, k=random.randrange(60))) for _ in range(3000)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(random, 5000)]
    empty_cache = pa.table({"ids": pa.array([], pa.binary())})
    assert encode_in_chunks(texts, codec, empty_cache, chunk_bytes) == [
        round_trip(library, text)[0] for text in texts
    ]


def test_cached_chunks_are_not_reencoded(
    spark, vocabulary, library, codec, monkeypatch
):
    random = Random(0)
    passage = prose(random, 4000)
    docs = documents(spark, [(i, prose(random, i) + passage) for i in range(3)])
    chunk_cache = build_chunk_cache(
        docs, SharedCodec(spark, str(vocabulary)), 256, 1 << 20
    )
    original_encode, encoded_bytes = codec.encode, []
    monkeypatch.setattr(
        codec,
        "encode",
        lambda data, offsets: encoded_bytes.append(len(data))
        or original_encode(data, offsets),
    )
    text = f"Another start. {passage}"
    assert encode_in_chunks([text], codec, chunk_cache, 256) == [
        round_trip(library, text)[0]
    ]
    assert sum(encoded_bytes) < len(text) / 5


def test_handles_edge_case_rows(spark, vocabulary, library):
    result = encode_documents(
        documents(spark, make_edge_case_rows(), "ids", "hash"),
        str(vocabulary),
        32,
        reuse_bytes=200,
    )
    result = decode_documents(result, str(vocabulary)).select(
        "doc_id", "ids", "decoded", "size"
    )
    assert_rows(
        result,
        [
            (doc_id, *round_trip(library, text), "extra")
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_null_and_unknown_ids_are_skipped(library, codec):
    decoded = codec.decode(
        pa.array([None, [], [300, None, 10**9, -1, 301]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", "", library.decode([300, 301])]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, tokenizer_dir, rows):
    result = encode_documents(
        documents(spark, rows),
        queries.get_word_vocabulary_path(str(tokenizer_dir)),
        decode=True,
    )
    assert_rows(result.select("ids", "decoded"), [([], "")] * len(rows))


def test_rejects_vocabulary_without_pre_tokenizer(vocabulary):
    with pytest.raises(GradeworksError):
        BytePairCodec(
            json.dumps(
                json.loads(vocabulary.read_text("utf-8")) | {"pre_tokenizer": None}
            )
        )


def test_query_matches_reference_on_sample_data(spark, small_dir):
    tokenizer = Tokenizer.from_file(queries.get_word_vocabulary_path())
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids, decoded = round_trip(tokenizer, row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, small_dir), expected)
