"""Test the CRF against brute-force enumeration, and the classifier on held-out and edge-case documents."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from gradeworks.llm import queries
from gradeworks.llm.crf import ChainModel, fit_chain_model
from gradeworks.llm.quality_classifier import fit_quality_classifier, score_quality
from gradeworks.sources.parquet import load_table
from tests.llm.brute_force import WORD
from tests.llm.samples import (
    DOCS_SCHEMA,
    documents,
    junk,
    make_labelled_corpus,
    make_edge_case_rows,
    prose,
)
from tests.support.frames import make_df

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, label int"


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = make_df(
        spark,
        [*make_labelled_corpus(400, seed=0), (900, None, 1), (None, "x", 0)],
        LABELLED_SCHEMA,
    )
    return fit_quality_classifier(labelled_df, labelled_df)


def compute_path_probabilities(model, features):
    """Return all label sequences for one chain and their probabilities."""
    paths = np.array(list(product((0, 1), repeat=len(features))))
    weights = np.exp(
        paths @ features @ model.weights
        + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    return paths, weights / weights.sum()


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 1, 7, 2, 7, 4])
    features = rng.normal(size=(offsets[-1], 3))
    crf = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    enumerated = [
        compute_path_probabilities(crf, features[start:end])
        for start, end in pairwise(offsets)
    ]
    expected = np.concatenate([probs @ paths for paths, probs in enumerated])
    np.testing.assert_allclose(crf.marginals(features, offsets), expected)


def test_fit_maximises_penalised_likelihood():
    rng = np.random.default_rng(1)
    offsets = np.arange(0, 121, 6)
    states = np.repeat(rng.integers(0, 2, 40), 3)
    features = np.column_stack([np.ones(120), states + rng.normal(size=120)])

    def objective(params):
        total = -params @ params / 2
        for start, end in pairwise(offsets):
            paths, probs = compute_path_probabilities(
                ChainModel(params[:2], params[2:].reshape(2, 2)), features[start:end]
            )
            total += np.log(probs[(paths == states[start:end]).all(axis=1)].item())
        return total

    optimum = np.append(*fit_chain_model(features, offsets, states))
    assert all(
        objective(optimum + step) < objective(optimum)
        for step in 0.05 * np.vstack([np.eye(6), -np.eye(6)])
    )


def test_held_out_accuracy_on_sample_table(spark, medium_dir):
    predictions_df = queries.quality_classifier(spark, medium_dir).join(
        load_table(spark, medium_dir, "labels"), "doc_id"
    )
    by_class = (
        predictions_df.filter("held_out")
        .selectExpr("quality", "int(predicted = quality) AS right")
        .groupBy("quality")
    )
    assert [row[1] >= 0.9 for row in by_class.avg("right").collect()] == [True, True]


def test_scores_mixed_quality_document_per_line(spark, model):
    rng = Random(2)
    lines = [
        make_text(rng, 40).replace("\n", " ") + "."
        for make_text in [prose] * 6 + [junk] * 4 + [prose] * 6
    ]
    result = score_quality(documents(spark, [(1, "\n".join(lines))]), model).first()
    assert [result.line_scores[index] > 0.5 for index in (0, 3, 7, 8, 12, 15)] == [
        True,
        True,
        False,
        False,
        True,
        True,
    ]
    lengths = [len("".join(WORD.findall(line))) for line in lines]
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=lengths)
    )


def test_scores_edge_case_rows(spark, model):
    scored_rows = score_quality(
        documents(spark, make_edge_case_rows(), "score", "predicted"), model
    ).collect()
    assert (
        len(scored_rows)
        == len(make_edge_case_rows())
        == len({(row.text, row.score) for row in scored_rows}) + 1
    )
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert len(row.line_scores) == (row.text or "").count("\n") + 1
        assert WORD.search(row.text or "") or row.score == 0


def test_empty_tables(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    untrained_model = fit_quality_classifier(empty_df, empty_df)
    assert score_quality(empty_df, untrained_model).isEmpty()
    assert (
        score_quality(documents(spark, [(1, "some words")]), untrained_model)
        .first()
        .score
        == 0.5
    )


def test_long_chain_marginals_match_sequential_forward_backward():
    rng = np.random.default_rng(4)
    offsets = np.cumsum([0, 1, 255, 256, 257, 3, 512, 1500])
    # Use weak emissions and strong self-transitions so that messages propagate across many segments.
    emissions = rng.normal(0, 0.05, offsets[-1])
    transitions = np.array([[9.0, 0.5], [-0.5, 9.0]])

    def compute_messages(chain, transition_scores):
        messages = [0.0]
        for emission in chain[:-1]:
            outgoing = np.logaddexp(
                transition_scores[0], transition_scores[1] + emission + messages[-1]
            )
            messages.append(outgoing[1] - outgoing[0])
        return np.array(messages)

    chains = np.split(emissions, offsets[1:-1])
    log_odds = [
        chain
        + compute_messages(chain, transitions)
        + compute_messages(chain[::-1], transitions.T)[::-1]
        for chain in chains
    ]
    actual = ChainModel(np.ones(1), transitions).marginals(emissions[:, None], offsets)
    np.testing.assert_allclose(
        actual, 1 / (1 + np.exp(-np.concatenate(log_odds))), rtol=1e-8
    )
