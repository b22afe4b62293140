"""Vectorized byte-pair encoding (BPE) that produces the same token ids as the tokenizers library.

Texts are split into *words* at boundaries that no token can span, and each distinct word in a batch is encoded
once. Words of Latin letters use a vectorized merge, which is about ten times as fast as calling the library.
All other words fall back to the library, so its Unicode rules and special tokens apply unchanged.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gradeworks.errors import GradeworksError
from gradeworks.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    ranges,
)
from gradeworks.llm.text import is_space

# Normalizer and pre-tokenizer config for vocabularies that lowercase, drop whitespace and mark word ends.
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\xc2\x80\x81\x9a"
_CLOSING_MARKS = b'.,;:!?)"#$%&*'
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]{1,32}$"
_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """Encoder and decoder for a ``tokenizers`` BPE vocabulary, either plain byte-level or with end-of-word markers.

    Truncation and padding are disabled, and no special tokens are added.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
        self._marks_word_ends = _marks_word_ends(config)
        self._definition = json.dumps(config)
        self._tokenizer = None
        vocabulary = config["model"]["vocab"]
        unprintable_code_points = iter(range(256, 512))
        alphabet = [
            chr(byte if byte in _PRINTABLE_BYTES else next(unprintable_code_points))
            for byte in range(256)
        ]
        word_end_suffix = config["model"].get("end_of_word_suffix") or ""
        self._byte_ids = np.array([vocabulary[symbol] for symbol in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocabulary[symbol + word_end_suffix] for symbol in alphabet], np.int32
        )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        self._ranks = _PairRanks(
            {tuple(map(vocabulary.get, pair)): rank for rank, pair in enumerate(pairs)}
        )
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._tokens = (
            None
            if config["decoder"]
            else pa.array(
                map(id_to_token.get, range(max(id_to_token) + 2)), pa.string()
            )
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts from a flat UTF-8 buffer and return the token ids with per-text offsets."""
        boundaries = find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).view(pa.string())
        if self._marks_word_ends:
            words = pc.ascii_ltrim_whitespace(words)
        words = words.dictionary_encode()
        ids, id_offsets = from_binary_array(
            self._encode_words(words.dictionary).take(words.indices), np.int32
        )
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids, including special tokens.

        A null list decodes to an empty string. Null or unknown ids are skipped.
        """
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        if self._tokens is None:
            rows = to_list_array(ids, offsets).to_pylist()
            texts = [
                self._library().decode(row, skip_special_tokens=False) for row in rows
            ]
            return pa.array(texts, pa.string())
        # When no decoder is configured, tokens are joined with spaces.
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        return pc.binary_join(to_list_array(tokens, offsets), " ")

    def _library(self) -> Tokenizer:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
        return self._tokenizer

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        is_latin = np.asarray(pc.match_substring_regex(words, _LATIN_WORD))
        latin_words = words.filter(is_latin)
        latin_ids = self._merge(
            *from_binary_array(
                pc.utf8_lower(latin_words) if self._marks_word_ends else latin_words
            )
        )
        other_words = words.filter(~is_latin).to_pylist()
        other_ids = [
            self._library().encode(word, add_special_tokens=False).ids
            for word in other_words
        ]
        other_ids = pa.array(other_ids, pa.list_(pa.int32()))
        ids = pa.concat_arrays(
            [
                latin_ids,
                to_binary_array(
                    other_ids.values.to_numpy(), other_ids.offsets.to_numpy()
                ),
            ]
        )
        return ids.take(
            np.where(
                is_latin, np.cumsum(is_latin), len(latin_words) + np.cumsum(~is_latin)
            )
            - 1
        )

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Apply BPE merges to whole words, longest first.

        Words of equal length are processed as one matrix. Each word merges its lowest-ranked pair and moves
        to the batch of words that are one symbol shorter. A word with no mergeable pair is written to the output.
        """
        lengths = np.diff(offsets)
        ids = np.empty(len(data), np.int32)
        n_ids = np.zeros(len(lengths), np.int64)
        max_length = lengths.max(initial=1)
        words, symbols, ranks = np.empty(0, np.int64), *np.empty(
            (2, 0, max_length), np.int32
        )
        for length in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == length)
            word_bytes = data[offsets[new_words, None] + np.arange(length)]
            new_ids = self._byte_ids[word_bytes]
            new_ids[:, -1] = self._last_byte_ids[word_bytes[:, -1]]
            new_ranks = np.full_like(new_ids, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks.of(new_ids[:, :-1], new_ids[:, 1:])
            words, symbols, ranks = map(
                np.concatenate,
                zip((words, symbols, ranks), (new_words, new_ids, new_ranks)),
            )

            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(words)), merge_pos]
            done = best_ranks == _NO_MERGE
            ids[offsets[words[done], None] + np.arange(length)] = symbols[done]
            n_ids[words[done]] = length

            keep_mask = ~done[:, None] & (np.arange(length) != merge_pos[:, None] + 1)
            words = words[~done]
            merge_pos = merge_pos[~done]
            merged_ids = self._merged_ids[best_ranks[~done]]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            flat_indices = np.arange(len(words)) * (length - 1) + merge_pos
            symbols[flat_indices], ranks[flat_indices] = merged_ids, _NO_MERGE
            stale_indices = np.concatenate(
                [flat_indices[merge_pos > 0] - 1, flat_indices[merge_pos < length - 2]]
            )
            ranks[stale_indices] = self._ranks.of(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
            symbols = symbols.reshape(len(words), length - 1)
            ranks = ranks.reshape(len(words), length - 1)
        return to_binary_array(
            ids[ranges(offsets[:-1], n_ids)], lengths_to_offsets(n_ids)
        )


class _PairRanks:
    """Linear-probing hash table from token id pairs to merge ranks, with vectorized lookup."""

    def __init__(self, ranks: dict[tuple[int, int], int]):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1)
        self._values = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys = np.array([left << 32 | right for left, right in ranks], np.int64)
        for key, slot, rank in zip(
            keys.tolist(), self._home(keys).tolist(), ranks.values()
        ):
            while self._keys[slot] >= 0:
                slot -= 1
            self._keys[slot], self._values[slot] = key, rank

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] -= 1
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return self._values[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)


class SharedCodec:
    """A codec loaded from a tokenizer file on the driver and broadcast to executors (a few megabytes each)."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        codec = BytePairCodec(Path(tokenizer_path).read_text("utf-8"))
        # A plain broadcast would pickle the class by reference, and executors may not have this library installed.
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(codec)}
        )

    def get(self) -> BytePairCodec:
        """Return the codec inside a task, deserializing it only once per Python worker."""
        cache = self._broadcast.value
        if "codec" not in cache:
            cache["codec"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["codec"]


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their token ids.

    These are the text boundaries themselves, the start of whitespace that follows non-whitespace, and the
    start of closing punctuation that follows an ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_punctuation = np.zeros(256, bool)
    is_punctuation[list(_CLOSING_MARKS)] = True
    after_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = (is_space(data[1:]) & (data[:-1] > 0x20)) | (
        is_punctuation.take(data[1:]) & after_letter
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[
        multibyte_ends[np.isin(data[multibyte_ends - 1], list(_WIDE_SPACE_BYTES))] + 1
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _marks_word_ends(config: dict) -> bool:
    """Return whether the vocabulary uses end-of-word markers. Raise if its tokens could span word boundaries."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    added_tokens = [
        np.frombuffer(token["content"].encode(), np.uint8)
        for token in config["added_tokens"]
    ]
    is_standard_bpe = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and all(
            len(find_word_boundaries(token, np.array([0, len(token)]))) == 2
            and token[0] in b"<["
            for token in added_tokens
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if (
        is_standard_bpe
        and not splits
        and not config["normalizer"]
        and byte_level.get("use_regex", True)
    ):
        return False
    normalizers = (config["normalizer"] or {}).get("normalizers")
    if (
        is_standard_bpe
        and splits == [_WORD_END_SPLIT]
        and normalizers == _WORD_END_NORMALIZERS
    ):
        return True
    raise GradeworksError(
        "Only byte-level BPE vocabularies are supported, plain or with word ends."
    )
