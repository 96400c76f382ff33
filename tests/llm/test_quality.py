"""Tests for the quality classifier: accuracy on held-out labels and numerical checks against NumPy."""

import math
import random

import numpy as np
import pytest

from tallymart.llm import jobs
from tallymart.llm.quality import Gaussian, fit_quality_model, extract_text_features
from tallymart.sources.literals import create_literal_df
from tests.llm.corpus import make_documents, generate_words, with_conflicting_columns


def make_labels(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, quality int")
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir).join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert len(held_out) > 50
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95


def test_cholesky_log_density_matches_gaussian_formula():
    points = np.random.default_rng(12).normal(size=(50, 4)) @ np.triu(np.ones((4, 4)))
    centred = points - points.mean(0)
    covariance = np.cov(points.T)
    expected = (
        -(
            np.linalg.slogdet(covariance)[1]
            + np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
        )
        / 2
    )
    assert Gaussian.of(points.mean(0), covariance).log_density(points) == pytest.approx(
        expected
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(13)
    good_texts = [
        " ".join(generate_words(rng, rng.randint(30, 300))) for _ in range(20)
    ]
    texts = [*good_texts, *(text.upper().replace(" ", "$$$ ") for text in good_texts)]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(40)]
    edge_cases = [
        (50, None),
        (50, ""),
        (None, texts[0]),
        (51, f"{texts[0]} {texts[20] * 2000}"),
    ]
    docs_df = make_documents(spark, [*enumerate(texts), *edge_cases])
    model = fit_quality_model(
        docs_df,
        make_labels(spark, [*labels, *labels[:5], (None, 0), (50, None), (51, 7)]),
    )
    assert model.good.mean == pytest.approx(
        np.mean([extract_text_features(text) for text in good_texts], axis=0)
    )

    scores = {
        (row.doc_id, row.text): row.score for row in model.score(docs_df).collect()
    }
    assert all(
        round(scores[doc_id, texts[doc_id]]) == quality for doc_id, quality in labels
    )
    assert 0 <= scores[edge_cases[0]] == scores[edge_cases[1]] <= 1
    assert (
        scores[edge_cases[2]] == pytest.approx(scores[0, texts[0]])
        and scores[edge_cases[3]] < 0.3
    )


@pytest.mark.parametrize(("known", "expected"), [([], 1 / 2), ([(1, 1)], 2 / 3)])
def test_scores_are_constant_when_a_class_is_missing(spark, known, expected):
    docs_df = make_documents(spark, [(1, "some words"), (2, "$$$")])
    model = fit_quality_model(docs_df, make_labels(spark, known))
    assert all(
        math.isclose(row.score, expected) for row in model.score(docs_df).collect()
    )
