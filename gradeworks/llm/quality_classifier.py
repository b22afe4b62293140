"""Quality classifier: a conditional random field (CRF) scores each line, and scores are averaged by line length.

Each line uses its own features and those of the previous and next lines. Labels exist only for documents,
so in training each line inherits its document's label. Such chains contain no label transitions, so they
are concatenated in pairs, which lets the CRF learn transitions between good and bad lines.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks.llm import text
from gradeworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    flag_run_starts,
    from_binary_array,
    list_sums,
    get_parent_indices,
    run_offsets,
)
from gradeworks.llm.crf import ChainModel, fit_chain_model
from gradeworks.llm.frames import (
    Columns,
    sample_labelled_docs,
    iter_bounded_batches,
    with_text_columns,
)

_CHAIN_LINES = 24
_REPEAT_WINDOW_WORDS = 4
_CHARACTER_SHARES = (
    "upper",
    "digit",
    "symbol",
    "stop",
    "exclamation",
    "pause",
    "other",
)
_N_FEATURES = len(_CHARACTER_SHARES) + 9


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_chains: int = 6_000
) -> ChainModel:
    """Fit the CRF on the documents labelled in ``labels`` (``doc_id``, ``label``; 1 is good).

    Documents are split into chains of up to 24 lines, and at most ``max_chains`` chains are sampled by
    hash. If there are no labelled documents, every non-blank text scores 0.5.
    """
    chains = sample_labelled_docs(docs, labels, max_chains).mapInArrow(
        _build_training_chains,
        "doc_id long, label int, first_line long, features binary",
    )
    sample = (
        chains.orderBy(F.xxhash64("doc_id", "first_line"), "features")
        .limit(max_chains)
        .toArrow()
    )
    values, offsets = from_binary_array(sample["features"], np.float32)
    offsets = offsets // _N_FEATURES
    line_labels = np.repeat(sample["label"].to_numpy(), np.diff(offsets))
    features = _add_neighbour_features(values.reshape(-1, _N_FEATURES), offsets).astype(
        float
    )
    return fit_chain_model(
        features, np.union1d(offsets[::2], offsets[-1:]), line_labels
    )


def score_quality(
    docs: DataFrame, model: ChainModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``line_scores``, their length-weighted mean ``score``, and ``predicted`` (1 if ``score >= threshold``, else 0).

    ``line_scores`` holds the probability that each line of the full text is good. Lines are weighted by their
    non-whitespace character count, and null, empty or blank text scores 0. Rows, including duplicates, are
    scored independently without a shuffle. Input columns are preserved unless an output column has the same name.
    """

    def score_batch(texts: pa.Array) -> Columns:
        features, lengths, offsets = _extract_line_features(texts)
        probs = model.marginals(_add_neighbour_features(features, offsets), offsets)
        mean = np.minimum(
            np.add.reduceat(probs * lengths, offsets[:-1])
            / np.maximum(list_sums(lengths, offsets), 1),
            1,
        )
        return {
            "score": mean,
            "predicted": mean >= threshold,
            "line_scores": to_list_array(probs, offsets),
        }

    return with_text_columns(
        docs, score_batch, "score double, predicted int, line_scores array<double>"
    )


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches):
        features, _, offsets = _extract_line_features(batch["text"])
        doc_indices = get_parent_indices(offsets)
        line_numbers = np.arange(len(doc_indices)) - offsets[doc_indices]
        chain_offsets = run_offsets(line_numbers % _CHAIN_LINES == 0)
        rows = batch.select(["doc_id", "label"]).take(doc_indices[chain_offsets[:-1]])
        rows = rows.append_column(
            "first_line", pa.array(line_numbers[chain_offsets[:-1]])
        )
        yield rows.append_column(
            "features", to_binary_array(features.ravel(), chain_offsets * _N_FEATURES)
        )


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of each line, and the offsets that group lines by text."""
    data, offsets = from_binary_array(texts)
    words = text.words(data, offsets)
    lines = text.lines(data, offsets)
    line_byte_offsets = np.append(lines.starts, len(data))
    line_word_offsets = np.searchsorted(words.starts, line_byte_offsets)
    class_counts = text.byte_class_counts(data, line_byte_offsets)
    hashes = text.span_hashes(data, words.starts, words.ends)
    n_words = np.maximum(np.diff(line_word_offsets), 1)
    n_chars = np.maximum(class_counts["visible"], 1)
    last_byte = np.append(0, data[words.ends - 1])[line_word_offsets[1:]] * (
        class_counts["visible"] > 0
    )
    word_flags = (
        ~flag_run_starts(hashes, get_parent_indices(line_word_offsets)),
        text.in_repeated_windows(hashes, words.offsets, _REPEAT_WINDOW_WORDS),
        words.ends - words.starts <= 3,
    )
    features = [
        np.ones(len(n_words)),
        np.log1p(class_counts["visible"]) / 2,
        np.log1p(class_counts["visible"] / n_words),
        np.isin(last_byte, list(b".?")),
        class_counts["lower"] == 0,
        text.flag_duplicates(
            text.span_hashes(data, lines.starts, lines.ends),
            get_parent_indices(lines.offsets),
        )[1],
        *(4 * list_sums(flags, line_word_offsets) / n_words for flags in word_flags),
        *(4 * np.sqrt(class_counts[name] / n_chars) for name in _CHARACTER_SHARES),
    ]
    return (
        np.stack(features, axis=1, dtype=np.float32),
        class_counts["visible"],
        lines.offsets,
    )


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each line, padding with zeros at sequence boundaries."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[offsets[:-1]] = 0
    next_features[offsets[1:] - 1] = 0
    return np.hstack([features, prev_features, next_features])
