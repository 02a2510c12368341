"""Test the quality classifier on held-out synthetic texts, and its scores against the textbook formula."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm.quality import (
    ClassDensity,
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from shelfwatch.llm.text_statistics import STATISTICS, text_statistics
from shelfwatch.session import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    debris,
    make_docs_df,
    prose,
    with_conflicting_columns,
)
from tests.support import sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def corpus():
    random = Random(12)
    return [
        (n, (prose if n % 4 else debris)(random, random.randint(30, 600)))
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*corpus, (None, "no id")]), "quality", "statistics"
    )
    return fit_quality_model(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))


def test_drops_only_low_quality_held_out_texts(spark, corpus, model):
    filtered_df = drop_low_quality(make_docs_df(spark, corpus[200:]), model)
    assert sorted_tuples(filtered_df) == [row for row in corpus[200:] if row[0] % 4]


def test_each_labelled_text_is_counted_once(corpus, model):
    statistics = text_statistics(pa.array([text for n, text in corpus[:200] if n % 4]))
    np.testing.assert_allclose(model.good.mean, statistics.mean(axis=0), atol=1e-12)


def test_scores_match_two_class_gaussian_posterior():
    random = np.random.default_rng(13)
    points = random.normal(size=(20, 3))
    means = random.normal(size=(2, 3))
    covariance_factors = random.normal(size=(2, 3, 5))
    class_params = [
        (mean, factor @ factor.T, prior)
        for mean, factor, prior in zip(means, covariance_factors, (0.3, 0.7))
    ]

    def compute_weighted_density(mean, covariance, prior):
        squared_distances = np.diag(
            (points - mean) @ np.linalg.inv(covariance) @ (points - mean).T
        )
        return (
            prior * np.exp(-squared_distances / 2) / np.sqrt(np.linalg.det(covariance))
        )

    poor_density, good_density = (
        compute_weighted_density(*params) for params in class_params
    )
    np.testing.assert_allclose(
        QualityModel(*(ClassDensity.of(*params) for params in class_params)).scores(
            points
        ),
        good_density / (poor_density + good_density),
    )


def test_text_statistics_match_hand_computed_values():
    statistics = dict(
        zip(STATISTICS, text_statistics(pa.array(["go", "go go go go\nSTOP! 12."]))[1])
    )
    assert np.expm1([statistics["words"], statistics["line_length"]]) == pytest.approx(
        [6, 3]
    )
    expected_ratios = {
        "capitals": 4 / 17,
        "digits": 2 / 17,
        "symbols": 1 / 17,
        "doubled_words": 3 / 7,
        "repeated_trigrams": 1 / 7,
    }
    assert {
        name: np.sin(statistics[name]) ** 2 for name in expected_ratios
    } == pytest.approx(expected_ratios)


def test_scores_edge_case_texts(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "x" * 300_000),
        (3, "x" * 300_000),
        (4, "\x00"),
    ]
    scored_df = score_quality(
        with_conflicting_columns(make_docs_df(spark, rows), "score"), model
    )
    actual = sorted_tuples(scored_df.select("doc_id", "score", "predicted"))
    assert len(actual) == 6 and actual[1][1:] == actual[2][1:]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 0), (1, 1)], 0.5)]
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    docs_df = make_docs_df(spark, [(1, "a text"), (2, None)])
    model = fit_quality_model(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))
    assert (
        sorted_tuples(score_quality(docs_df, model).select("score", "predicted"))
        == [(pytest.approx(score), 1)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_docs_df(spark, [])
    assert (
        score_quality(
            docs_df,
            fit_quality_model(docs_df, create_small_df(spark, [(1, 1)], LABELS_SCHEMA)),
        ).collect()
        == []
    )
