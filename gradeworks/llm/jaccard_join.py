"""Exact near-duplicate detection by Jaccard similarity of word shingles, using adaptive prefix filtering.

Each document's shingles are sorted by ascending document frequency. Two sets of sizes ``a`` and ``b`` with an
overlap of ``o`` then share at least ``m`` of their first ``a - o + m`` and ``b - o + m`` shingles, for any ``m``.
A longer prefix costs more lookups but yields fewer candidates, so ``m`` is chosen per document to minimise the
estimated cost (Wang, Li and Feng, 2012). Pairs with enough prefix matches are verified against their full sets.

Only the connected components are needed, so pairs that are already connected are skipped, which keeps the cost
linear for very large duplicate groups. Identical sets are deduplicated up front. The rest are first compared with
one representative per prefix shingle, and a final exhaustive join considers only pairs from different components.
"""

import itertools
import uuid
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeworks.llm import text
from gradeworks.llm.arrays import (
    flag_run_starts,
    from_binary_array,
    list_sums,
    lengths_to_offsets,
    get_parent_indices,
)
from gradeworks.llm.frames import select_id_and_text, settle
from gradeworks.llm.shards import KeyStats, ShardKeys, map_with_key_stats
from gradeworks.operators.components import connected_components
from gradeworks.operators.joins import (
    join_lookup,
    shuffle_join_lookup,
    join_many_to_many,
)

_BYTES_PER_WORD = 6
_MAX_MATCHES = 8
# Cost of verifying one shingle of a candidate, relative to reading one posting from the inverted index.
_VERIFY_COST = 0.25
# Run the final join once there are at most this many candidate pairs per posting.
_CLOSING_PAIRS_PER_ENTRY = 16

_ENTRY = ("node", "size", "n_shared", "matches", "place", "component")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the group) for each input row.

    A document is represented by the distinct ``shingle_words``-word shingles of its full, ASCII-lowercased text;
    a shorter text forms a single shingle. Two documents are connected if their similarity is at least
    ``threshold``, compared as exact fractions. Shingles are compared by their 64-bit hashes.

    Null, empty and blank texts have no shingles and match nothing. Each row is treated as a separate document,
    even if its id is duplicated or null; ``component_id`` is null only if every id in the group is null. Other
    columns are ignored.
    """
    return _assign_groups(docs, shingle_words, threshold).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id per group from :func:`find_near_duplicate_groups`, preserving all columns."""
    doc_col, variant_col, group_col, first_col = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("doc", "variant", "group", "first")
    )
    members = _assign_groups(docs, shingle_words, threshold).filter(
        F.col("component").isNotNull()
    )
    keep_flags = members.select(
        "doc_id",
        "variant",
        "component",
        F.col("doc_id").eqNullSafe(F.col("component_id")),
    )
    keyed = docs.withColumns(
        {doc_col: F.col("doc_id").cast("long"), variant_col: F.xxhash64("text")}
    )
    flagged = join_lookup(
        keyed,
        settle(keep_flags.toDF(doc_col, variant_col, group_col, first_col).distinct()),
        [doc_col, variant_col],
    )
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(variant_col))
    representatives = (
        flagged.filter(first_col)
        .withColumn(first_col, row_number)
        .filter(F.col(first_col) == 1)
    )
    return (
        flagged.filter(F.col(group_col).isNull())
        .drop(first_col)
        .union(representatives.drop(first_col))
        .drop(doc_col, variant_col, group_col)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Assign each row to a group. ``component`` is null if a row shares too few shingles to match any other."""
    min_similarity = Fraction(str(threshold)).limit_denominator(1_000_000)
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1."
        )
    profiles = map_with_key_stats(
        select_id_and_text(docs).withColumn("variant", F.xxhash64("text")),
        partial(_extract_shingles, width=shingle_words),
        _BYTES_PER_WORD,
        partial(_build_shingle_prefixes, least=min_similarity),
        "doc_id long, variant long, size long, digest binary, shared array<long>, prefix array<long>, "
        "matches long, commonness double",
    )
    profiles = settle(profiles)
    profile_aggs = [
        F.first(name).alias(name)
        for name in ("size", "shared", "prefix", "matches", "commonness")
    ]
    shingle_sets = (
        profiles.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *profile_aggs)
    )
    shingle_sets = settle(
        shingle_sets.withColumn("node", F.monotonically_increasing_id())
    )

    labelled = settle(
        _with_components(
            shingle_sets.select("node", "digest", "doc_id"),
            _find_components(shingle_sets, min_similarity),
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    groups = shuffle_join_lookup(
        labelled.select("digest", "component"), component_ids, ["component"]
    )
    rows = profiles.select(
        "doc_id", "variant", F.col("size").alias("n_shingles"), "digest"
    )
    singletons = rows.filter(F.col("digest").isNull()).withColumn(
        "component_id", F.col("doc_id")
    )
    grouped = shuffle_join_lookup(rows.dropna(subset="digest"), groups, ["digest"])
    return grouped.unionByName(singletons, allowMissingColumns=True)


def _extract_shingles(rows: pa.RecordBatch, width: int) -> ShardKeys:
    """Return the sorted, distinct shingle hashes of each text, with the per-text offsets as the layout."""
    data, offsets = from_binary_array(rows["text"])
    words = text.words(data, offsets)
    word_hashes = text.span_hashes(text.ascii_lower(data), words.starts, words.ends)
    hashes, is_shingle = text.window_hashes(word_hashes, words.offsets, width)
    is_shingle[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    hashes = hashes[is_shingle]
    offsets = lengths_to_offsets(is_shingle)[words.offsets]
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = flag_run_starts(hashes, get_parent_indices(offsets))
    return ShardKeys(hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets])


def _build_shingle_prefixes(
    rows: pa.RecordBatch, shingles: ShardKeys, census: KeyStats, least: Fraction
) -> pa.Table:
    """Compute each document's set size, plus its shared shingles and prefix if it can reach the threshold.

    Shingles that occur in only one document sort first and can never match, so they are omitted.
    """
    hashes = shingles.hashes.view(np.int64)
    offsets = shingles.layout
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * least.numerator // least.denominator)
    spare = list_sums(census.totals > 1, offsets) - min_overlap
    profiles = [{}] * len(rows)
    for row in np.flatnonzero((spare >= 0) & (sizes > 0)):
        doc_slice = slice(offsets[row], offsets[row + 1])
        is_shared = census.totals[doc_slice] > 1
        shared = hashes[doc_slice][is_shared]
        doc_freqs = census.totals[doc_slice][is_shared]
        rarest_idx = np.argsort(doc_freqs, kind="stable")[: spare[row] + _MAX_MATCHES]
        matches = choose_required_matches(
            doc_freqs[rarest_idx] - 1, spare[row], len(shared)
        )
        profiles[row] = {
            "digest": xxhash.xxh3_128_digest(hashes[doc_slice]),
            "shared": shared,
            "prefix": shared[rarest_idx[: spare[row] + matches]],
            "matches": matches,
            "commonness": np.log(census.totals[doc_slice]).mean(),
        }
    int64_list = pa.list_(pa.int64())
    dtypes = {
        "digest": pa.binary(),
        "shared": int64_list,
        "prefix": int64_list,
        "matches": pa.int64(),
        "commonness": pa.float64(),
    }
    columns = {
        name: pa.array([profile.get(name) for profile in profiles], dtype)
        for name, dtype in dtypes.items()
    }
    return pa.table(
        {"doc_id": rows["doc_id"], "variant": rows["variant"], "size": sizes, **columns}
    )


def choose_required_matches(
    posting_counts: np.ndarray, spare: int, set_size: int
) -> int:
    """Return the required match count ``m`` that minimises the estimated cost of a ``spare + m`` shingle prefix.

    ``posting_counts`` is the number of other documents containing each shingle, rarest first. Every posting in
    the prefix is read, and a candidate needs ``m`` postings, one of them within the shortest prefix.
    """
    n_postings = np.cumsum(posting_counts)[spare:]
    n_candidates = np.minimum(
        n_postings[0], n_postings / np.arange(1, len(n_postings) + 1)
    )
    return int(np.argmin(n_postings + _VERIFY_COST * set_size * n_candidates)) + 1


def _find_components(shingle_sets: DataFrame, least: Fraction) -> DataFrame:
    """Return ``node`` and ``component`` for every shingle set that has a near duplicate."""
    postings = shingle_sets.withColumn(
        "n_shared", F.size("shared").cast("long")
    ).select(
        "node",
        "size",
        "n_shared",
        "matches",
        "commonness",
        F.posexplode("prefix").alias("place", "shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("size").alias("least_size"), F.count("*").alias("n")
    )
    postings = shuffle_join_lookup(
        postings, shingle_stats.filter("n > 1").drop("n"), ["shingle"], "inner"
    )
    min_overlap = _min_overlap(F.col("size") + F.col("least_size"), least)
    postings = postings.filter(_may_match("", min_overlap, F.col("matches")))
    postings = settle(
        postings.withColumn("may_be_first", _may_match("", min_overlap, F.lit(1)))
    )
    max_pairs = _CLOSING_PAIRS_PER_ENTRY * postings.count()
    prev_n_pairs = float("inf")

    edges = None
    unresolved = postings.withColumn("component", F.col("node"))
    for iteration in itertools.count():
        # The document with the most common shingles is the most likely to match the rest of its duplicate group.
        priority = (
            F.xxhash64("node", F.lit(iteration)) if iteration else F.col("commonness")
        )
        new_edges = _verify_candidates(
            _join_to_representatives(unresolved, priority), shingle_sets, least
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        components = settle(connected_components(edges))
        unresolved, n_pairs = _filter_unresolved_entries(
            settle(_with_components(postings, components))
        )
        if not n_pairs:
            return components
        if n_pairs <= max_pairs or n_pairs > prev_n_pairs / 2:
            new_edges = _verify_candidates(
                _find_remaining_candidates(unresolved, least), shingle_sets, least
            )
            return settle(connected_components(edges.union(new_edges)))
        prev_n_pairs = n_pairs


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return shuffle_join_lookup(rows, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


def _filter_unresolved_entries(postings: DataFrame) -> tuple[DataFrame, float]:
    """Return the postings of shingles that span multiple components, and an upper bound on shortest-prefix matches.

    The added ``main`` column holds the component with the most postings for that shingle.
    """
    count_aggs = F.count("*").alias("n"), F.count_if("may_be_first").alias("firsts")
    component_counts = postings.groupBy("shingle", "component").agg(*count_aggs)
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.count("*").alias("groups"),
        F.sum("firsts").alias("firsts"),
        F.max(F.struct("n", "component", "firsts")).alias("main"),
    )
    pairs_expr = "double(firsts - main.firsts) * firsts AS pairs"
    shingle_stats = settle(
        shingle_stats.filter("groups > 1").selectExpr(
            "shingle", "main.component AS main", pairs_expr
        )
    )
    n_pairs = shingle_stats.agg(F.sum("pairs")).first()[0] or 0
    return (
        settle(
            shuffle_join_lookup(
                postings, shingle_stats.drop("pairs"), ["shingle"], "inner"
            )
        ),
        n_pairs,
    )


def _suffix_entry_columns(suffix: str) -> list[Column]:
    return [F.col(name).alias(name + suffix) for name in _ENTRY]


def _join_to_representatives(postings: DataFrame, priority: Column) -> DataFrame:
    """Join each posting to the highest-priority posting for the same shingle."""
    representative = F.max(
        F.struct(priority.alias("preference"), *_suffix_entry_columns("_y"))
    )
    representatives = (
        postings.groupBy("shingle")
        .agg(representative.alias("leader"))
        .select("shingle", "leader.*")
    )
    return shuffle_join_lookup(
        postings.select("shingle", *_suffix_entry_columns("_x")),
        representatives,
        ["shingle"],
        "inner",
    )


def _find_remaining_candidates(postings: DataFrame, least: Fraction) -> DataFrame:
    """Return all shingle matches for cross-component pairs whose shortest prefixes overlap.

    Every near-duplicate pair has such an overlap, so further matches are looked up only for those pairs. Otherwise
    a document just below the threshold for a large component would join to every member via its extended prefix.
    """
    prefix_postings = postings.filter("may_be_first").selectExpr(
        "shingle", *_ENTRY, "component = main AS main"
    )
    shingle_matches = join_many_to_many(
        prefix_postings.filter("not main"), prefix_postings, ["shingle"]
    ).filter("main_y or node_x < node_y")
    pair_exprs = "least(node_x, node_y) AS node", "greatest(node_x, node_y) AS partner"
    pairs = settle(
        _apply_prefix_filter(shingle_matches, least, F.lit(1))
        .selectExpr(*pair_exprs)
        .distinct()
    )
    probes = join_many_to_many(postings.select("shingle", *_ENTRY), pairs, ["node"])
    probes = settle(
        probes.withColumnsRenamed(
            {"node": "node_x", "shingle_x": "shingle", "partner_y": "node_y"}
        )
    )
    return shuffle_join_lookup(
        probes,
        postings.select("shingle", *_suffix_entry_columns("_y")),
        ["node_y", "shingle"],
        "inner",
    )


def _apply_prefix_filter(
    shingle_matches: DataFrame, least: Fraction, matches: Column
) -> DataFrame:
    """Keep cross-component matches within both prefixes, given the pair's set sizes and required match count."""
    overlap = _min_overlap(F.col("size_x") + F.col("size_y"), least)
    cross_component = shingle_matches.filter(
        F.col("component_x") != F.col("component_y")
    )
    return cross_component.filter(
        _may_match("_x", overlap, matches) & _may_match("_y", overlap, matches)
    )


def _verify_candidates(
    shingle_matches: DataFrame, shingle_sets: DataFrame, least: Fraction
) -> DataFrame:
    """Return an edge for each cross-component pair that has enough prefix matches and meets the threshold."""
    overlap = _min_overlap(F.col("size_x") + F.col("size_y"), least)
    matches = F.least("matches_x", "matches_y")
    pair_keys = [
        F.least("node_x", "node_y").alias("node_x"),
        F.greatest("node_x", "node_y").alias("node_y"),
    ]
    by_pair = _apply_prefix_filter(shingle_matches, least, matches).groupBy(
        *pair_keys, overlap.alias("overlap"), matches.alias("m")
    )
    candidates = settle(by_pair.count().filter("count >= m"))
    for suffix in ("_x", "_y"):
        full_sets = shingle_sets.select(
            F.col("node").alias("node" + suffix),
            F.col("shared").alias("shared" + suffix),
        )
        candidates = shuffle_join_lookup(
            candidates, full_sets, ["node" + suffix], "inner"
        )
    edges = candidates.filter(
        F.size(F.array_intersect("shared_x", "shared_y")) >= F.col("overlap")
    )
    return settle(
        edges.select(
            F.lit(0).alias("block"),
            F.col("node_x").alias("node"),
            F.col("node_y").alias("other"),
        )
    )


def _min_overlap(total_size: Column, least: Fraction) -> Column:
    """Return the minimum number of shingles two sets must share to meet the similarity threshold."""
    divisor = least.numerator + least.denominator
    return F.call_function(
        "div", total_size * least.numerator + (divisor - 1), F.lit(divisor)
    )


def _may_match(suffix: str, overlap: Column, matches: Column) -> Column:
    """Check that the set can reach ``overlap`` and that the posting falls within the corresponding prefix."""
    spare = F.col("n_shared" + suffix) - overlap
    return (spare >= 0) & (F.col("place" + suffix) < spare + matches)
