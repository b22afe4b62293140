"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from gradeworks.llm import jaccard_join, queries
from gradeworks.llm.jaccard_join import (
    choose_required_matches,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_rows, prose
from tests.support.frames import assert_rows, read_table_rows


def apply_random_edits(random, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = random.randrange(len(words))
        words[pos : pos + random.randint(0, 2)] = random.choices(
            "abcdefghijklmnop", k=random.randint(1, 2)
        )
    return words


def test_query_matches_reference_on_sample_data(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert_rows(
        queries.jaccard_join(spark, small_dir),
        brute_force.find_near_duplicate_clusters(rows, 3, 0.9),
    )


@pytest.mark.parametrize("width, threshold", [(1, 0.85), (2, 0.6), (3, 0.9), (5, 0.8)])
def test_clusters_chained_edits_with_small_vocabulary(spark, width, threshold):
    random = Random(width)
    texts = [
        random.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=random.randint(1, 90))
        for _ in range(15)
    ]
    while len(texts) < 350:
        texts.append(
            apply_random_edits(
                random, random.choice(texts[-40:]), random.choice([0, 1, 1, 1, 2, 6])
            )
        )
    rows = list(zip(random.sample(range(10_000), len(texts)), map(" ".join, texts)))
    expected = brute_force.find_near_duplicate_clusters(rows, width, threshold)
    assert 10 < len({component_id for _, _, component_id in expected}) < 300
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows), width, threshold), expected
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark, tiny_limits):
    words = [f"w{i}" for i in range(12)]
    rows = make_edge_case_rows()
    rows += [
        (100, " ".join(words)),
        (101, " ".join(words[:11]).upper()),
        (102, "É b"),
        (103, "é b"),
        (104, "é\tB "),
    ]
    rows += [
        (105, None),
        (106, ""),
        (107, max((text or "" for _, text in rows), key=len) + " more"),
        (None, "X"),
    ]
    expected = brute_force.find_near_duplicate_clusters(rows, 3, 0.9)
    assert {(101, 9, 100), (103, 1, 103), (104, 1, 103), (106, 0, 106)} < set(expected)
    assert_rows(
        find_near_duplicate_groups(
            documents(spark, rows, "component_id", "digest"), 3, 0.9
        ),
        expected,
    )


def test_large_cluster_verifies_about_one_pair_per_document(spark, monkeypatch):
    random, counts = Random(0), Counter()
    base_words = prose(random, 200).split()
    rows = [
        (i, " ".join(apply_random_edits(random, base_words, min(i, 2))))
        for i in range(1500)
    ]
    original_settle = jaccard_join.settle

    def settle_spy(df):
        materialized_df = original_settle(df)
        counts["pairs"] += materialized_df.count() if "overlap" in df.columns else 0
        return materialized_df

    monkeypatch.setattr(jaccard_join, "settle", settle_spy)
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows))
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert 1000 < counts["pairs"] < 3000


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(Random(0), 100)
    rows = [
        (3, text + " end"),
        (2, text),
        (2, text),
        (None, text),
        (2, "other words"),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), [(2, text), *rows[4:]])


def test_extends_prefix_only_while_cheaper_than_verification():
    assert (
        choose_required_matches(np.array([50, 50, 50, 50, 50]), spare=1, set_size=1000)
        == 4
    )
    assert (
        choose_required_matches(
            np.array([50, 50, 50, 10**6, 10**6]), spare=1, set_size=1000
        )
        == 2
    )
    assert (
        choose_required_matches(np.array([50, 50, 50, 50, 50]), spare=1, set_size=5)
        == 1
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
