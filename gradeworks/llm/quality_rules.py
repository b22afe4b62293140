"""Quality rules: two fixed rules, then gradient-boosted trees over a document's statistics.

Monotonic constraints ensure that more symbols, uppercase letters, exclamation marks or repetition never
raise a score, regardless of the labels. Scoring a corpus takes one pass without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks.llm import text
from gradeworks.llm.arrays import (
    flag_run_starts,
    from_binary_array,
    list_sums,
    get_parent_indices,
)
from gradeworks.llm.frames import Columns, sample_labelled_docs, with_text_columns
from gradeworks.llm.trees import BoostingParams, Forest, fit_forest

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Model features and their monotonic constraints: 1 is non-decreasing, -1 non-increasing, 0 unconstrained.
FEATURE_DIRECTIONS = {
    "n_words": 0,
    "mean_word_length": 0,
    "words_per_line": 0,
    "stops_per_word": 0,
    "digit_share": 0,
    "letter_share": 1,
    "symbol_share": -1,
    "upper_share": -1,
    "exclamation_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "stutter_share": -1,
}

BASE_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split
), windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS w
    FROM placed QUALIFY place + 7 <= n
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1),
        unnest(range(place, place + 8)) AS t(covered)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit the trees on at most ``max_docs`` documents labelled in ``labels`` (``doc_id``, ``label``; 1 is good).

    If there are no labelled documents, the trees accept everything and only the fixed rules reject rows.
    """
    schema = ", ".join(f"{name} double" for name in FEATURE_DIRECTIONS)
    features = with_text_columns(
        sample_labelled_docs(docs, labels, max_docs), _compute_text_statistics, schema
    ).drop("text")
    sample = (
        features.orderBy(F.xxhash64("doc_id"), *FEATURE_DIRECTIONS)
        .limit(max_docs)
        .toArrow()
    )
    return fit_forest(
        _to_feature_matrix(sample),
        sample["label"].to_numpy(),
        list(FEATURE_DIRECTIONS.values()),
        boosting,
    )


def apply_quality_rules(
    docs: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add each text's counts, ``base_failed``, the model's ``tree_score`` and the pass/fail flag ``kept``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one) and ``n_repeat_words`` (words in a repeated eight-word window).
    A text with fewer than 20 words, or with over 30% of them in such windows, fails regardless of its score.

    Null and empty texts have zero counts and fail. Texts are not truncated, and rows, including duplicates, are
    evaluated independently. A score equal to ``min_score`` passes. Input columns are preserved unless an output
    column has the same name.
    """

    def evaluate_batch(texts: pa.Array) -> Columns:
        stats = _compute_text_statistics(texts)
        n_words = stats["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        score = forest.probability(_to_feature_matrix(stats))
        return stats | {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "tree_score": score,
        }

    counts_schema = ", ".join(f"{name} long" for name in COUNTS)
    return with_text_columns(
        docs,
        evaluate_batch,
        f"{counts_schema}, base_failed boolean, kept boolean, tree_score double",
    )


def _to_feature_matrix(columns: Columns | pa.Table) -> np.ndarray:
    return np.column_stack(
        [np.asarray(columns[name], float) for name in FEATURE_DIRECTIONS]
    )


def _compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = from_binary_array(texts)
    words = text.words(data, offsets)
    lines = text.lines(data, offsets)
    class_counts = text.byte_class_counts(data, offsets)
    hashes = text.span_hashes(data, words.starts, words.ends)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_dup_line, _ = text.flag_duplicates(
        text.span_hashes(data, lines.starts, lines.ends),
        get_parent_indices(lines.offsets),
    )
    is_repeated = text.in_repeated_windows(hashes, words.offsets, REPEAT_WINDOW_WORDS)

    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": class_counts["visible"],
        "n_symbols": class_counts["symbol"],
        "n_dup_lines": list_sums(is_dup_line & has_word, lines.offsets),
        "n_repeat_words": list_sums(is_repeated, words.offsets),
    }
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(class_counts["visible"], 1)
    n_lines = np.maximum(list_sums(has_word, lines.offsets), 1)
    return counts | {
        "mean_word_length": class_counts["visible"] / n_words,
        "words_per_line": counts["n_words"] / n_lines,
        "stops_per_word": class_counts["stop"] / n_words,
        "letter_share": (
            class_counts["lower"] + class_counts["upper"] + class_counts["non_ascii"]
        )
        / n_chars,
        **{
            f"{name}_share": class_counts[name] / n_chars
            for name in ("digit", "symbol", "upper", "exclamation")
        },
        "dup_line_share": counts["n_dup_lines"] / n_lines,
        "repeat_word_share": counts["n_repeat_words"] / n_words,
        "stutter_share": list_sums(
            ~flag_run_starts(hashes, get_parent_indices(words.offsets)), words.offsets
        )
        / n_words,
    }
