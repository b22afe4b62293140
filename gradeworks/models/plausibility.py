"""Detect anomalous records that pass every quality rule but have an unlikely combination of values.

The joint distribution is modelled as a dependency tree (Chow and Liu, 1968): each column is conditioned
on one parent column, chosen by mutual information. A record's surprisal is its negative log-likelihood in
bits, so a final grade of 19 after a second-period 3 stands out although both values are valid.

Frequencies alone would treat a common error as normal. So where a numeric column is strongly correlated with
its parent, a robust regression line is fitted and values far from it are penalised however often they occur.
Records are flagged by how far their surprisal exceeds the median, so the flagged fraction depends on the data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeworks import pupils
from gradeworks.models.training import level_count, encode_levels
from gradeworks.plans.rules import check_rows
from gradeworks.storage import materialize

COLUMNS = ("subject", *(name for name in pupils.COLUMNS if name != "school"))
# A record is flagged if its surprisal exceeds the median by this many robust standard deviations.
MAX_DEVIATIONS = 6.0

# The levels of all columns are concatenated along both axes of one co-occurrence matrix of a few hundred rows.
_OFFSETS = np.cumsum([0, *map(level_count, COLUMNS)]).tolist()
_SPANS = {
    name: slice(start, end) for name, (start, end) in zip(COLUMNS, pairwise(_OFFSETS))
}
_LEVELS = _OFFSETS[-1]
# Each conditional distribution is smoothed with this many pseudo-counts from the column's marginal distribution.
_PRIOR_ROWS = 2.0
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# A column is strongly correlated with its parent if the fit leaves less than this fraction of variance unexplained.
_CLOSE_VARIANCE = 0.5
# Beyond this many robust standard deviations from the line, observed counts are replaced by a Gaussian tail.
_OUTLIER_DEVIATIONS = 4.5
_LINE_FIT_ITERATIONS = 20


@dataclass(frozen=True)
class DependencyTree:
    """Chow-Liu tree holding each column's parent and its surprisal in bits per (parent level, column level).

    The first column is the root and is its own parent.
    """

    parents: dict[str, str]
    bits: dict[str, np.ndarray]

    @classmethod
    def fit(cls, encoded_df: DataFrame) -> "DependencyTree":
        """Fit the tree on level-encoded rows, counting all pairwise co-occurrences in a single scan."""
        partial_counts = encoded_df.select(*COLUMNS).mapInArrow(
            _count_cooccurrences, "cell int, n bigint"
        )
        counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        cooccurrences = np.zeros((_LEVELS, _LEVELS))
        cooccurrences.flat[counts["cell"].to_numpy()] = counts["n"].to_numpy()
        cooccurrences = cooccurrences + cooccurrences.T
        tables = {
            (a, b): cooccurrences[_SPANS[a], _SPANS[b]]
            for a in COLUMNS
            for b in COLUMNS
        }

        parents = _build_maximum_spanning_tree(
            {pair: _mutual_information(table) for pair, table in tables.items()}
        )
        root, other = COLUMNS[:2]
        tables[root, root] = np.tile(
            tables[other, root].sum(axis=0), (level_count(root), 1)
        )
        bits = {}
        for name, parent in parents.items():
            penalty = _outlier_penalty_bits(tables[parent, name], parent, name)
            bits[name] = (
                _conditional_surprisal(tables[parent, name] * (penalty == 0)) + penalty
            )
        return cls(parents, bits)

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the encoded columns with ``surprise_bits``, ``oddest_column`` and its parent ``given_column``."""
        score_fields = StructType.fromDDL(
            "surprise_bits double, oddest_column string, given_column string"
        )
        schema = StructType([*encoded_df.drop(*COLUMNS).schema, *score_fields])
        parents = [self.parents[name] for name in COLUMNS]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                level = {name: batch[name].to_numpy() for name in COLUMNS}
                bits = np.array(
                    [
                        self.bits[name][level[parent], level[name]]
                        for name, parent in zip(COLUMNS, parents)
                    ]
                )
                max_index = bits.argmax(axis=0)
                scores = [
                    bits.sum(axis=0),
                    pa.array(COLUMNS).take(max_index),
                    pa.array(parents).take(max_index),
                ]
                yield pa.record_batch(
                    [*batch.drop_columns(COLUMNS).columns, *scores], names=schema.names
                )

        return encoded_df.mapInArrow(score_batches, schema)


def score_plausibility(
    gold: DataFrame, max_deviations: float = MAX_DEVIATIONS
) -> DataFrame:
    """Score each row that passes all rules, and flag those with unusually high surprisal as ``is_implausible``.

    ``oddest_column`` names the column with the highest surprisal and ``given_column`` names its parent.
    """
    checked = check_rows(gold)
    record = F.struct("row_id", "school", "subject").alias("record")
    encoded_df = encode_levels(
        checked.frame.filter(checked.passed).select(record, *COLUMNS), COLUMNS
    )
    scored = materialize(DependencyTree.fit(encoded_df).score(encoded_df))
    q1, median, q3 = scored.agg(
        F.percentile_approx("surprise_bits", [0.25, 0.5, 0.75])
    ).first()[0] or (0, 0, 0)
    threshold = median + max_deviations * max((q3 - q1) / _NORMAL_IQR, 1)
    is_implausible = (F.col("surprise_bits") > threshold).alias("is_implausible")
    return scored.select(
        "record.*", "surprise_bits", "oddest_column", "given_column", is_implausible
    )


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences for all 528 column pairs within a partition, to avoid exploding each row 528-fold."""
    cooccurrences = np.zeros((_LEVELS, _LEVELS), np.int64)
    for batch in batches:
        level = {name: batch[name].to_numpy().astype(np.int16) for name in COLUMNS}
        for first, second in combinations(COLUMNS, 2):
            table = cooccurrences[_SPANS[first], _SPANS[second]]
            cells = level[first] * table.shape[1] + level[second]
            table += np.bincount(cells, minlength=table.size).reshape(table.shape)
    nonzero_cells = np.flatnonzero(cooccurrences)
    yield pa.record_batch(
        {"cell": nonzero_cells.astype(np.int32), "n": cooccurrences.flat[nonzero_cells]}
    )


def _mutual_information(counts: np.ndarray) -> float:
    """Return the mutual information of a contingency table in nats, corrected for finite-sample bias."""
    n_rows, nonzero = counts.sum(), counts > 0
    if not n_rows:
        return 0.0
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / n_rows
    dof = (nonzero.any(axis=1).sum() - 1) * (nonzero.any(axis=0).sum() - 1)
    return float(
        (counts[nonzero] @ np.log(counts[nonzero] / expected[nonzero]) - dof / 2)
        / n_rows
    )


def _build_maximum_spanning_tree(
    edge_weights: dict[tuple[str, str], float],
) -> dict[str, str]:
    """Return each column's parent in the maximum spanning tree, using Prim's algorithm from the first column."""
    parents = {COLUMNS[0]: COLUMNS[0]}
    while len(parents) < len(COLUMNS):
        edges = (
            (parent, child)
            for parent in parents
            for child in COLUMNS
            if child not in parents
        )
        parent, child = max(edges, key=edge_weights.get)
        parents[child] = parent
    return parents


def _outlier_penalty_bits(counts: np.ndarray, parent: str, child: str) -> np.ndarray:
    """Return the penalty in bits for level pairs far from the robust regression line of child on parent.

    All penalties are zero unless both columns are numeric and strongly correlated. Level 0 (missing or invalid)
    and a child grade of 0 (no grade given) are excluded from the fit and never penalised.
    """
    penalty = np.zeros(counts.shape)
    first_level = 1 + (child in pupils.GRADES)
    freqs = counts[1:, first_level:].ravel()
    if parent not in pupils.RANGES or child not in pupils.RANGES or not freqs.any():
        return penalty
    x, y = np.indices(counts[1:, first_level:].shape).reshape(2, -1)

    def weighted_median(values: np.ndarray) -> float:
        order = np.argsort(values)
        return values[order][np.searchsorted(np.cumsum(freqs[order]), freqs.sum() / 2)]

    def robust_stddev(residuals: np.ndarray) -> float:
        return max(2 * weighted_median(np.abs(residuals)) / _NORMAL_IQR, 1)

    # Initialise with least absolute deviations, then switch to Tukey's biweight, which gives outliers zero weight.
    residuals = y - weighted_median(y)
    for step in range(2 * _LINE_FIT_ITERATIONS):
        z_score = np.abs(residuals) / robust_stddev(residuals)
        biweight = np.maximum(1 - (z_score / _OUTLIER_DEVIATIONS) ** 2, 0) ** 2
        sqrt_w = np.sqrt(
            freqs / np.maximum(z_score, 0.5)
            if step < _LINE_FIT_ITERATIONS
            else freqs * biweight
        )
        slope, intercept = np.linalg.lstsq(
            np.column_stack([x * sqrt_w, sqrt_w]), y * sqrt_w, rcond=None
        )[0]
        residuals = y - slope * x - intercept
    weights = sqrt_w**2
    if (
        weights @ residuals**2
        < _CLOSE_VARIANCE * weights @ (y - np.average(y, weights=weights)) ** 2
    ):
        z_score = np.abs(residuals) / robust_stddev(residuals)
        penalty[1:, first_level:].flat = np.where(
            z_score > _OUTLIER_DEVIATIONS, z_score**2 / (2 * np.log(2)), 0
        )
    return penalty


def _conditional_surprisal(counts: np.ndarray) -> np.ndarray:
    """Return smoothed surprisal in bits, using leave-one-out counts so a record cannot lower its own score."""
    marginal = counts.sum(axis=0) + 0.5
    smoothed = np.maximum(counts - 1, 0) + _PRIOR_ROWS * marginal / marginal.sum()
    return -np.log2(
        smoothed / (np.maximum(counts.sum(axis=1, keepdims=True) - 1, 0) + _PRIOR_ROWS)
    )
