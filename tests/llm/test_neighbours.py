"""Tests for Hilbert keys, and for nearest neighbour search against a brute-force reference."""

import logging
import math
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from gradeworks.llm import neighbours, queries
from gradeworks.llm.hilbert import hilbert_keys
from gradeworks.llm.neighbours import find_nearest_neighbours, merge_candidates
from tests.llm.samples import with_conflicting_columns
from tests.support.frames import assert_rows, read_table_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>"),
        "score",
        "vector",
    )


def compute_recall(neighbours_df, vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    rows = np.array(neighbours_df.orderBy("query_id", "rank").collect()).reshape(
        len(query_ids), k, 4
    )
    ids = rows[:, :, 2].astype(int)
    assert (rows[:, :, 1] == np.arange(1, k + 1)).all() and (
        np.diff(rows[:, :, 3]) <= 0
    ).all()
    np.testing.assert_allclose(
        rows[:, :, 3], np.take_along_axis(scores, ids, 1), rtol=1e-12
    )
    ground_truth = np.argsort(-scores.round(11), axis=1, kind="stable")[:, :k]
    return np.mean(
        [
            np.isin(true_ids, retrieved_ids).mean()
            for true_ids, retrieved_ids in zip(ground_truth, ids)
        ]
    )


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(keys)].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


def test_recall_on_sample_data(spark, medium_dir):
    rows = sorted(
        read_table_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            queries.hilbert_neighbours(spark, medium_dir),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )


def test_clustered_vectors_need_only_narrow_windows(spark, caplog):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(100, 32))[
        random.integers(100, size=8000)
    ] + 0.1 * random.normal(size=(8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    with caplog.at_level(logging.INFO, "gradeworks"):
        result = find_nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), k=10, sample_rows=100
        )
    window_radius, n_indexed = map(
        int, re.search(r"reach (\d+) of (\d+)", caplog.text).groups()
    )
    assert (
        n_indexed == 8000
        and window_radius <= 100
        and compute_recall(result, vectors, range(0, 8000, 20), 10) >= 0.9
    )


def test_recall_with_unequal_norms_and_many_duplicate_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 16)) * random.lognormal(0, 0.3, (3000, 1))
    vectors[::3] = 2 * vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = find_nearest_neighbours(
        df, df.filter("vec_id % 4 = 0"), k=10, sample_rows=200, block_values=1600
    )
    assert compute_recall(result, vectors, range(0, 3000, 4), 10) >= 0.9


@pytest.mark.parametrize("max_entries, most_lists", [(1000, 10), (60, 10), (20, 500)])
def test_merge_candidates_preserves_top_k(max_entries, most_lists):
    scores = np.random.default_rng(2).integers(20, size=500).astype(float)
    rows = [
        {
            "query_id": n % 10,
            "ids": np.int64(n).tobytes(),
            "scores": scores[n].tobytes(),
        }
        for n in range(500)
    ]
    batches = (pa.RecordBatch.from_pylist([row]) for row in rows)
    merged = pa.Table.from_batches(merge_candidates(batches, 3, max_entries))
    merged_ids = set(np.frombuffer(b"".join(merged["ids"].to_pylist()), np.int64))
    top_k_ids = {
        n
        for query_id in range(10)
        for n in sorted(range(query_id, 500, 10), key=lambda n: -scores[n])[:3]
    }
    assert top_k_ids <= merged_ids and len(merged) <= most_lists


def test_candidate_merge_across_task_groups_is_exact(spark, tiny_limits, monkeypatch):
    monkeypatch.setattr(neighbours, "_TASKS_PER_MERGE", 1)
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = find_nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), k=5, recall=1.0, block_values=160
    )
    assert compute_recall(result, vectors, range(0, 300, 10), 5) == 1


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0]),
        (4, [0.5, 0.0]),
    ]
    df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors, 10), (None, [9.0, 9.0]), *valid_rows]
    )
    result = find_nearest_neighbours(
        df, df.filter("vec_id IS NULL OR vec_id = 1 OR vec_id >= 10")
    )
    assert_rows(result, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 0.5)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    result = find_nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
    )
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )
