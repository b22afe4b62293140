"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share one table, with one bit per language in each slot. A bitwise AND of an n-gram's slots
therefore tests membership for every language in a single lookup. A text's hits are counted per language and
corrected for that filter's false-positive rate, and the highest-scoring language is predicted.

Training counts n-grams across all input texts. An n-gram is added to a language's filter only if its relative
frequency there reaches a minimum fraction of its highest relative frequency in any language. Otherwise, in a
large corpus, quotations and mislabelled texts would add every n-gram to every filter.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeworks.errors import GradeworksError
from gradeworks.llm.arrays import (
    HASH_MULTIPLIER,
    mix,
    lengths_to_offsets,
    get_parent_indices,
)
from gradeworks.llm.frames import (
    Columns,
    settle,
    iter_bounded_batches,
    with_text_columns,
)
from gradeworks.storage import create_small_table

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_PROBES = 2
_SLOTS_PER_NGRAM = 16
_PAGE_BYTES = 1 << 14
_MAX_PENDING_COUNTS = 1 << 20
_PORTION_NGRAMS = 1 << 19


class LanguageFilters(NamedTuple):
    """Fitted Bloom filters, with languages in descending order of training data size.

    Bit ``i % 8`` of ``slices[i // 8, slot]`` belongs to ``languages[i]``.
    """

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    orders: Sequence[int]


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (3, 5),
    min_freq_ratio: float = 0.3,
    max_bytes: int = 1 << 25,
) -> LanguageFilters:
    """Fit the filters on the ``text`` and ``lang`` columns, skipping rows where either is null.

    ``orders`` are the n-gram lengths. The table size is capped at ``max_bytes``. Exceeding its n-gram capacity
    raises the false-positive rates, which are measured here and corrected for at prediction time.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, orders=orders), "lang string, gram long, n long"
    )
    counts = settle(partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    lang_totals = counts.groupBy("lang").agg(
        F.sum("n").alias("total"), F.count("*").alias("grams")
    )
    lang_stats = lang_totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise GradeworksError(
            f"lang has over {MAX_LANGUAGES} different values, so it cannot be a language."
        )
    if not lang_stats:
        return LanguageFilters([], np.zeros((0, 1), np.uint8), np.zeros(0), orders)

    n_slices = -(-len(lang_stats) // 8)
    target_slots = 2 * _SLOTS_PER_NGRAM * max(row.grams for row in lang_stats)
    n_slots = 1 << max(1, min(target_slots, max_bytes // n_slices).bit_length() - 1)
    lang_lookup = [
        {"lang": row.lang, "bit": bit, "total": row.total}
        for bit, row in enumerate(lang_stats)
    ]
    relative_freq = F.col("n") / F.col("total")
    members = (
        counts.join(
            F.broadcast(
                create_small_table(
                    docs.sparkSession, lang_lookup, "lang string, bit long, total long"
                )
            ),
            "lang",
        )
        .select(
            "gram",
            "bit",
            (
                relative_freq / F.max(relative_freq).over(Window.partitionBy("gram"))
            ).alias("rate_share"),
        )
        .filter(F.col("rate_share") >= min_freq_ratio)
    )
    slices = _build_filter_table(members, n_slices, n_slots)
    fill_ratios = (
        np.array(
            [
                np.count_nonzero(slices[bit // 8] & (1 << bit % 8))
                for bit in range(len(lang_stats))
            ]
        )
        / n_slots
    )
    return LanguageFilters(
        [row.lang for row in lang_stats], slices, fill_ratios**_PROBES, orders
    )


def identify_languages(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of the full text's n-grams found in that language.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model is empty.
    Ties are broken by most training text, then by language name. Each row is scored on its text alone, so no
    shuffle is needed. Existing columns are preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return with_text_columns(
        docs,
        lambda texts: _predict(texts, LanguageFilters(*broadcast_model.value)),
        "lang_pred string, score double",
    )


def _predict(texts: pa.Array, model: LanguageFilters) -> Columns:
    if not model.languages:
        return {
            "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
            "score": np.zeros(len(texts)),
        }
    letters, offsets = _normalise_letters(texts)
    mask_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    hits = np.zeros((len(model.slices), len(texts), 8))
    ngram_counts = np.zeros(len(texts))
    for ngrams, text_idx in _iter_ngrams(letters, offsets, model.orders):
        ngram_counts += np.bincount(text_idx, minlength=len(texts))
        slots = _hash_to_slots(ngrams, model.slices.shape[1])
        for slice_hits, table in zip(hits, model.slices):
            # A per-text histogram of the language bitmasks counts hits for eight languages at once.
            bins = text_idx * 256 + np.bitwise_and.reduce(table.take(slots))
            slice_hits += (
                np.bincount(bins, minlength=len(texts) * 256).reshape(-1, 256)
                @ mask_bits
            )
    hit_rates = (
        np.hstack(hits)[:, : len(model.languages)]
        / np.maximum(ngram_counts, 1)[:, None]
    )
    fp_rates = model.false_positive_rates
    scores = np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)
    has_letter = np.diff(offsets) > 1
    labels = pa.array([*model.languages, UNDETERMINED])
    predicted_idx = np.where(has_letter, scores.argmax(axis=1), len(model.languages))
    return {
        "lang_pred": labels.take(predicted_idx),
        "score": scores.max(axis=1) * has_letter,
    }


def _normalise_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points and per-text offsets, with one 0 before, between and after letter runs."""
    padded = [f" {value.lower()} " for value in texts.fill_null("").to_pylist()]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64, len(padded)))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32)
    code_points = (alphabet * np.char.isalpha(alphabet.view("U1"))).take(code_points)
    keep_mask = code_points > 0
    keep_mask[1:] |= code_points[:-1] > 0
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )


def _iter_ngrams(
    letters: np.ndarray, offsets: np.ndarray, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their text indices in chunks of bounded size, regardless of text length."""
    for chunk_start in range(0, len(letters), _PORTION_NGRAMS):
        chunk = letters[chunk_start : chunk_start + _PORTION_NGRAMS + max(orders) - 1]
        text_idx = get_parent_indices(np.clip(offsets - chunk_start, 0, len(chunk)))
        ngrams = chunk.astype(np.uint64)
        for order in range(1, max(orders) + 1):
            if order > 1:
                ngrams = ngrams[:-1] * HASH_MULTIPLIER
                ngrams += chunk[order - 1 :]
            if order in orders:
                ngram_count = min(len(ngrams), _PORTION_NGRAMS)
                within_text = (
                    text_idx[:ngram_count] == text_idx[order - 1 :][:ngram_count]
                )
                yield ngrams[:ngram_count][within_text], text_idx[:ngram_count][
                    within_text
                ]


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> np.ndarray:
    """Return one row of slot indices per probe, derived from the two 32-bit halves of each n-gram's hash."""
    return np.bitwise_and(
        mix(ngrams).view(np.uint32).reshape(-1, _PROBES).T,
        n_slots - 1,
        order="C",
        dtype=np.int64,
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts per language within a task, flushing as needed to bound memory use."""
    pending = []
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for rows in iter_bounded_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                for ngrams, _ in _iter_ngrams(
                    *_normalise_letters(rows["text"]), orders
                ):
                    keys, counts = np.unique(ngrams.view(np.int64), return_counts=True)
                    pending.append(
                        pa.table(
                            {
                                "lang": pa.repeat(language, len(keys)),
                                "gram": keys,
                                "n": counts,
                            }
                        )
                    )
                if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                    pending = [_merge_ngram_counts(pending)]
                    if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                        yield from pending.pop().to_batches()
    if pending:
        yield from _merge_ngram_counts(pending).to_batches()


def _merge_ngram_counts(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.select(["lang", "gram", "n_sum"]).rename_columns(["lang", "gram", "n"])


def _build_filter_table(members: DataFrame, n_slices: int, n_slots: int) -> np.ndarray:
    """Build the filter table page by page on the executors, collecting only the finished pages to the driver."""

    def emit_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            for slots in _hash_to_slots(
                batch["gram"].to_numpy().view(np.uint64), n_slots
            ):
                page, offset = np.divmod(bit // 8 * n_slots + slots, _PAGE_BYTES)
                yield pa.record_batch(
                    {"page": page, "place": offset, "mask": 1 << bit % 8}
                )

    def build_page(page_masks: pa.Table) -> pa.Table:
        content = np.zeros(_PAGE_BYTES, np.uint8)
        content[page_masks["place"].to_numpy()] = page_masks["mask"].to_numpy()
        return pa.table(
            {"page": page_masks["page"][:1], "content": [content.tobytes()]}
        )

    masks = members.mapInArrow(emit_bitmasks, "page long, place long, mask long")
    merged_masks = masks.groupBy("page", "place").agg(F.bit_or("mask").alias("mask"))
    pages = np.zeros((-(-n_slices * n_slots // _PAGE_BYTES), _PAGE_BYTES), np.uint8)
    for row in (
        merged_masks.groupBy("page")
        .applyInArrow(build_page, "page long, content binary")
        .collect()
    ):
        pages[row.page] = np.frombuffer(row.content, np.uint8)
    return pages.ravel()[: n_slices * n_slots].reshape(n_slices, n_slots)
