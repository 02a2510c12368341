"""Check reported metrics against values recomputed from the stored rows with plain Python and NumPy, without SQL."""

import hashlib
import math
from collections import Counter, defaultdict
from itertools import combinations, product
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwatch.plans import books, evaluation, sites
from shelfwatch.sources.tables import table_path
from tests.support import assert_same_rows, number_lines, write_tables


def read_rows(data_dir, name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def all_finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, column) for column in key_columns)].append(row)
    return dict(groups)


def rating_values(rows):
    return np.array([row.rating for row in rows], float)


@pytest.fixture(scope="module")
def ratings(awkward_dir):
    return [
        row
        for row in read_rows(awkward_dir, "rating_events")
        if all_finite(row.item_id, row.user_id, row.rating)
    ]


@pytest.fixture(scope="module")
def by_pair(ratings):
    return defaultdict(list, group_rows(ratings, "item_id", "user_id"))


@pytest.fixture(scope="module")
def logged(awkward_dir):
    return read_rows(awkward_dir, "rating_predictions")


@pytest.fixture(scope="module")
def predictions(logged):
    return [
        row for row in logged if all_finite(row.item_id, row.user_id, row.prediction)
    ]


@pytest.fixture(scope="module")
def latest(predictions):
    groups = group_rows(predictions, "model_name", "item_id", "user_id").values()
    return [
        max(group, key=lambda row: (row.predicted_at, row.prediction_id))
        for group in groups
    ]


@pytest.fixture(scope="module")
def scored(awkward_dir):
    rows = (
        row
        for row in read_rows(awkward_dir, "site_verdicts")
        if row.actual in (0, 1) and all_finite(row.score)
    )
    by_model = group_rows(rows, "model_name")
    return {
        model: np.array([(row.score, row.actual) for row in group]).T
        for (model,), group in by_model.items()
    }


@pytest.fixture(scope="module")
def decided(awkward_dir):
    return [
        row
        for row in read_rows(awkward_dir, "site_verdicts")
        if all_finite(row.actual, row.predicted)
    ]


@pytest.fixture(scope="module")
def usable(awkward_dir):
    checks = read_rows(awkward_dir, "site_checks")
    return [
        row
        for row in checks
        if len(row.features or []) == 30 and all_finite(*row.features)
    ]


@pytest.fixture(scope="module")
def categories(usable):
    distinct_values = (
        sorted(
            {row.features[feature] for row in usable},
            key=lambda value: (value != 0, value),
        )
        for feature in range(30)
    )
    return {
        feature: values
        for feature, values in enumerate(distinct_values)
        if len(values) <= 4
    }


def test_ranking_quality(spark, awkward_dir, latest, by_pair):
    def dcg_at_10(gains):
        return sum(gain / math.log2(rank + 2) for rank, gain in enumerate(gains[:10]))

    ndcg_by_model = defaultdict(list)
    for (model, user), rows in group_rows(latest, "model_name", "user_id").items():
        ranked = (
            by_pair[row.item_id, user]
            for row in sorted(rows, key=lambda row: (-row.prediction, row.item_id))
        )
        gains = [
            rating_values(item_ratings).max(initial=0)
            for item_ratings in ranked
            if item_ratings
        ]
        if len(gains) > 1 and any(gains):
            ndcg_by_model[model].append(
                dcg_at_10(gains) / dcg_at_10(sorted(gains, reverse=True))
            )
    expected = [
        (model, len(scores), np.mean(scores)) for model, scores in ndcg_by_model.items()
    ]
    assert_same_rows(evaluation.ranking_quality(spark, awkward_dir), expected)


def test_roc_auc_matches_pairwise_comparison(spark, awkward_dir, scored):
    expected = []
    for model, (score, actual) in scored.items():
        concordance = (np.sign(score[actual == 1, None] - score[actual == 0]) + 1) / 2
        expected.append(
            (
                model,
                *concordance.shape,
                concordance.mean() if concordance.size else None,
            )
        )
    assert_same_rows(evaluation.roc_auc(spark, awkward_dir), expected)


def test_threshold_curve(spark, awkward_dir, scored):
    expected = []
    for model, (score, actual) in scored.items():
        for threshold in set(score):
            positive_masks = [score[actual == label] >= threshold for label in (1, 0)]
            tp, fp = (int(mask.sum()) for mask in positive_masks)
            expected.append(
                (
                    model,
                    threshold,
                    tp,
                    fp,
                    *(mask.mean() if mask.size else None for mask in positive_masks),
                    tp / (tp + fp),
                )
            )
    assert_same_rows(evaluation.threshold_curve(spark, awkward_dir), expected)


def test_calibration(spark, awkward_dir, scored):
    expected = []
    for model, rows in scored.items():
        bins = np.clip(rows[0] * 10, 0, 9).astype(int)
        for bin_id in set(bins):
            score, actual = rows[:, bins == bin_id]
            expected.append(
                (
                    model,
                    bin_id,
                    len(score),
                    score.mean(),
                    actual.mean(),
                    np.square(score - actual).mean(),
                )
            )
    assert_same_rows(evaluation.score_calibration(spark, awkward_dir), expected)


def test_model_disagreement(spark, awkward_dir, decided):
    latest_verdicts = {
        (row.model_name, row.site_id): row
        for row in sorted(decided, key=lambda row: (row.scored_at, row.verdict_id))
    }
    counts = defaultdict(Counter)
    for verdicts in group_rows(latest_verdicts.values(), "site_id").values():
        for a, b in combinations(sorted(verdicts, key=lambda row: row.model_name), 2):
            outcome = a.predicted == a.actual, b.predicted == b.actual
            counts[a.model_name, b.model_name].update(
                {"sites": 1, outcome: 1, "differ": int(a.predicted != b.predicted)}
            )
    columns = ["sites", *product([True, False], repeat=2), "differ"]
    expected = [
        (*models, *(pair_counts[column] for column in columns))
        for models, pair_counts in counts.items()
    ]
    assert_same_rows(evaluation.model_disagreement(spark, awkward_dir), expected)


def test_errors_by_feature(spark, awkward_dir, decided, usable, categories):
    features = {row.site_id: row.features for row in usable}
    errors = defaultdict(list)
    for row, feature in product(decided, categories):
        if row.site_id in features:
            errors[row.model_name, feature, features[row.site_id][feature]].append(
                row.predicted != row.actual
            )
    expected = [
        (*key, len(flags), sum(flags), np.mean(flags)) for key, flags in errors.items()
    ]
    assert_same_rows(evaluation.errors_by_feature(spark, awkward_dir), expected)


def test_feature_categories_and_their_indexes(spark, awkward_dir, usable, categories):
    expected_categories = [
        (feature, index, value, sum(row.features[feature] == value for row in usable))
        for feature, values in categories.items()
        for index, value in enumerate(values)
    ]
    assert_same_rows(sites.feature_categories(spark, awkward_dir), expected_categories)

    def encode_value(feature, value):
        return (
            float(categories[feature].index(value)) if feature in categories else value
        )

    expected = [
        (row.site_id, [encode_value(*entry) for entry in enumerate(row.features)])
        for row in usable
    ]
    assert_same_rows(sites.index_features(spark, awkward_dir), expected)


def test_gini_gain_matches_exhaustive_split_search(spark, awkward_dir, usable):
    *features, labels = np.array(
        [[*row.features, row.label] for row in usable if row.label in (0, 1)]
    ).T

    def weighted_impurity(node_labels):
        return 2 * node_labels.sum() * (1 - node_labels.mean()) / len(labels)

    expected = []
    for feature, column in enumerate(features):
        values = np.unique(column)
        sizes = range(1, len(values))
        groups = (
            group
            for n in sizes
            for group in (combinations(values, n) if len(values) <= 4 else [values[:n]])
        )
        left_masks = (np.isin(column, group) for group in groups)
        impurities = [
            weighted_impurity(labels[left]) + weighted_impurity(labels[~left])
            for left in left_masks
        ]
        expected.append(
            (
                feature,
                len(values),
                max([0.0, *(weighted_impurity(labels) - gini for gini in impurities)]),
            )
        )
    assert_same_rows(sites.feature_gini_gain(spark, awkward_dir), expected)


def test_feature_correlations(spark, awkward_dir, usable):
    features = np.array([row.features for row in usable]).T
    covariance = np.cov(features)
    has_variance = np.ptp(features, axis=1) > 0
    expected = [
        (
            a,
            b,
            covariance[a, b],
            (
                np.corrcoef(features[[a, b]])[0, 1]
                if has_variance[a] and has_variance[b]
                else None
            ),
        )
        for a, b in combinations(range(30), 2)
    ]
    assert_same_rows(sites.feature_correlations(spark, awkward_dir), expected)


def test_rating_biases(spark, awkward_dir, ratings):
    mean = rating_values(ratings).mean()
    biases = defaultdict(float)
    counts = {}
    for side, other in [("item", "user"), ("user", "item")] * 10:
        for (entity_id,), rows in group_rows(ratings, f"{side}_id").items():
            residual_sum = sum(
                row.rating - mean - biases[other, getattr(row, f"{other}_id")]
                for row in rows
            )
            biases[side, entity_id], counts[side, entity_id] = residual_sum / (
                1.1 * len(rows)
            ), len(rows)
    assert_same_rows(
        books.rating_biases(spark, awkward_dir),
        [(*key, n, biases[key]) for key, n in counts.items()],
        1e-6,
    )


def test_supported_book_spread(spark, awkward_dir, ratings):
    expected = []
    for (item,), rows in group_rows(ratings, "item_id").items():
        if len(scores := rating_values(rows)) > 100:
            quartiles = np.quantile(scores, [0.25, 0.5, 0.75], method="inverted_cdf")
            values, counts = np.unique(scores, return_counts=True)
            expected.append(
                (
                    item,
                    len(scores),
                    scores.mean(),
                    scores.std(ddof=1),
                    (scores == 0).mean(),
                    *quartiles,
                    values[counts.argmax()],
                )
            )
    assert_same_rows(books.supported_book_spread(spark, awkward_dir), expected)


def test_user_rating_stats(spark, awkward_dir, ratings):
    book_means = {
        item: rating_values(rows).mean()
        for (item,), rows in group_rows(ratings, "item_id").items()
    }
    expected = []
    for (user,), rows in group_rows(ratings, "user_id").items():
        scores, items = rating_values(rows), [row.item_id for row in rows]
        means = (
            scores.mean(),
            scores[scores != 0].mean() if scores.any() else None,
            np.mean([book_means[item] for item in items]),
        )
        expected.append(
            (user, len(scores), len(set(items)), (scores == 0).sum(), *means)
        )
    assert_same_rows(books.user_rating_stats(spark, awkward_dir), expected)


def test_weighted_leaderboard_matches_known_values(spark, tmp_path):
    # The mean of the nonzero ratings is 6, and book 3 is not in the catalogue.
    lines = ["1;1;10", "1;1;0", *["1;2;7"] * 100, *["1;3;2"] * 26]
    data_dir = write_tables(
        tmp_path,
        rating_lines=number_lines(lines),
        book_lines=number_lines(["1;Old", "1;Rare", "2;Liked"]),
    )
    expected = [
        (1, 2, "Liked", 100, 7.0, 1_300 / 200),
        (2, 1, "Rare", 1, 10.0, 610 / 101),
    ]
    assert_same_rows(books.top_rated_weighted(spark, data_dir), expected)
