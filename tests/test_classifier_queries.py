"""Test tree classifier queries against holdout labels and a reference tree traversal."""

import numpy as np
import pandas as pd
import pytest

from shelfwatch.plans import sites
from shelfwatch.plans.inputs_sql import (
    PARSED_EXAMPLES_CTE,
    VALID_SITES_CTE,
    md5_hash_sql,
)
from tests.support import assert_same_rows, frame, sorted_tuples

# Holdout queries and their minimum required accuracy on the sample tables.
HOLDOUT_QUERIES = {
    "tree": (sites.phishing_tree, 0.83),
    "forest": (sites.phishing_forest, 0.83),
    "pca_tree": (sites.phishing_pca_tree, 0.73),
    "pca_forest": (sites.phishing_pca_forest, 0.76),
}


@pytest.fixture(scope="module")
def examples(tables):
    holdout_condition = f"{md5_hash_sql('line_id')} % 10 >= 8"
    return tables.frame(
        f"WITH {PARSED_EXAMPLES_CTE} SELECT *, {holdout_condition} AS held_out FROM examples"
    )


@pytest.fixture(scope="module")
def usable(tables):
    return tables.frame(
        f"WITH {VALID_SITES_CTE} SELECT *, {md5_hash_sql('site_id')} % 3 AS fold FROM sites"
    )


@pytest.fixture(scope="module")
def reviewed(usable):
    return usable[usable.label.isin([0, 1])]


@pytest.fixture(scope="module")
def holdouts(spark, tables):
    return {
        name: frame(query(spark, tables.path))
        for name, (query, _) in HOLDOUT_QUERIES.items()
    }


@pytest.fixture(scope="module")
def classified(spark, tables):
    return frame(sites.classify_sites(spark, tables.path))


def assert_consistent_predictions(predictions):
    assert predictions.probability.between(0, 1).all()
    non_ties = predictions[predictions.probability != 0.5]
    assert (non_ties.predicted_label == (non_ties.probability > 0.5)).all()
    assert (
        predictions.groupby(predictions.features.map(tuple)).probability.nunique() == 1
    ).all()


def route_rows_to_nodes(nodes, features):
    """Return the row indices that reach each node of a tree, validating the structure of each split."""
    rows_by_node = {1: np.arange(len(features))}
    for node in nodes.sort_values("node_id").itertuples():
        rows = rows_by_node[node.node_id]
        if pd.isna(node.slot):
            assert pd.isna(node.threshold) and node.left_values is None
            continue
        column = features[:, int(node.slot)]
        if len(np.unique(column)) <= 4:
            assert pd.isna(node.threshold) and list(node.left_values) == sorted(
                node.left_values
            )
            left_mask = np.isin(column[rows], node.left_values)
        else:
            assert node.left_values is None
            left_mask = column[rows] <= node.threshold
        rows_by_node[2 * node.node_id], rows_by_node[2 * node.node_id + 1] = (
            rows[left_mask],
            rows[~left_mask],
        )
    assert sorted(rows_by_node) == sorted(nodes.node_id) and max(rows_by_node) < 64
    return rows_by_node


def impurity(labels):
    return 2 * labels.sum() * (1 - labels.mean()) if len(labels) else 0.0


@pytest.mark.parametrize("name", HOLDOUT_QUERIES)
def test_classifies_all_holdout_examples(tables, examples, holdouts, name):
    predictions = holdouts[name]
    expected = examples[examples.held_out]
    assert_same_rows(
        zip(predictions.line_id, predictions.label),
        zip(expected.line_id, expected.label),
    )
    assert_consistent_predictions(predictions.merge(expected, on="line_id"))
    if name.endswith("tree"):
        assert predictions.probability.nunique() <= 32
    if tables.is_sample:
        assert (
            predictions.label == predictions.predicted_label
        ).mean() >= HOLDOUT_QUERIES[name][1]


def test_phishing_run_metrics_match_individual_models(spark, tables, holdouts):
    expected = []
    for name, predictions in holdouts.items():
        n = len(predictions)
        accuracy = (predictions.label == predictions.predicted_label).mean()
        for label in (0.0, 1.0):
            is_actual = predictions.label == label
            is_predicted = predictions.predicted_label == label
            n_actual = is_actual.sum()
            n_predicted = is_predicted.sum()
            n_correct = (is_actual & is_predicted).sum()
            metrics = (
                n_correct / max(1, n_predicted),
                (n_predicted - n_correct) / (n - n_actual),
                accuracy,
                1 - accuracy,
            )
            expected.append(
                (name, label, n, n_actual, n_predicted, n_correct, *metrics)
            )
    assert_same_rows(sites.phishing_run(spark, tables.path), expected)


def test_saved_forest_classifies_all_valid_sites(tables, usable, classified):
    assert sorted(classified.site_id) == sorted(usable.site_id)
    predictions = classified.merge(usable, on="site_id")
    assert_consistent_predictions(predictions)
    if tables.is_sample:
        labeled = predictions.dropna(subset="label")
        assert (labeled.label == labeled.predicted_label).mean() >= 0.83


def test_tree_nodes_match_training_data(spark, tables, reviewed):
    nodes = frame(sites.tree_nodes(spark, tables.path))
    features = np.stack(reviewed.features)
    labels = reviewed.label.to_numpy()
    rows_by_node = route_rows_to_nodes(nodes, features)
    n_correct = 0
    binary_feature_masks = [
        column == column[0] for column in features.T if len(np.unique(column)) == 2
    ]
    for node in nodes.itertuples():
        rows = rows_by_node[node.node_id]
        assert (node.n_rows, node.n_legitimate) == (
            len(rows),
            labels[rows].sum(),
        ) and node.n_rows > 0
        assert (labels[rows] == node.predicted_label).mean() >= 0.5
        if pd.isna(node.slot):
            n_correct += (labels[rows] == node.predicted_label).sum()
            continue
        split_impurity = impurity(labels[rows_by_node[2 * node.node_id]]) + impurity(
            labels[rows_by_node[2 * node.node_id + 1]]
        )
        assert split_impurity < impurity(labels[rows])
        for left_mask in binary_feature_masks:
            assert (
                split_impurity
                <= impurity(labels[rows[left_mask[rows]]])
                + impurity(labels[rows[~left_mask[rows]]])
                + 1e-9
            )
    assert n_correct / len(labels) >= 0.85


def test_traversing_forest_nodes_gives_accurate_predictions(spark, tables, reviewed):
    nodes = frame(sites.forest_nodes(spark, tables.path))
    features = np.stack(reviewed.features)
    probabilities = np.zeros(len(reviewed))
    assert sorted(nodes.tree_id.unique()) == list(range(10))
    assert nodes[nodes.node_id == 1].probability.nunique() > 1
    for _, tree in nodes.groupby("tree_id"):
        rows_by_node = route_rows_to_nodes(tree, features)
        for leaf in tree[tree.slot.isna()].itertuples():
            probabilities[rows_by_node[leaf.node_id]] += leaf.probability / 10
    assert (probabilities.round() == reviewed.label).mean() >= 0.83


def test_importances_sum_to_one_and_identify_informative_features(spark, tables):
    result = frame(sites.forest_feature_importance(spark, tables.path))
    assert sorted(result.slot) == list(range(30)) and result.n_splits.sum() <= 310
    assert result.importance.sum() == pytest.approx(1)
    assert ((result.importance > 0) == (result.n_splits > 0)).all()
    assert ({7, 13} if tables.is_sample else {0, 24}) <= set(
        result.nlargest(4, "importance").slot
    )


def test_tuning_selects_most_accurate_depth(spark, tables, reviewed):
    result = frame(sites.forest_tuning(spark, tables.path))
    expected = [
        (depth, *fold)
        for depth in (3, 5, 8)
        for fold in reviewed.fold.value_counts().items()
    ]
    assert_same_rows(zip(result.max_depth, result.fold, result.n_test), expected)
    assert (result.accuracy == result.n_correct / result.n_test).all()
    assert (
        result.is_best
        == (result.max_depth == result.groupby("max_depth").n_correct.sum().idxmax())
    ).all()
    if tables.is_sample:
        assert result.accuracy.min() >= 0.79


def test_pca_sweep_explained_variance_matches_numpy(spark, tables, examples):
    result = frame(sites.pca_size_sweep(spark, tables.path))
    variances = np.linalg.eigvalsh(np.cov(np.stack(examples.features).T))[::-1]
    expected = [
        (k, variances[:k].sum() / variances.sum(), examples.held_out.sum())
        for k in (2, 4, 8, 16, 30)
    ]
    assert_same_rows(zip(result.k, result.explained_share, result.n_test), expected)
    assert (result.accuracy == result.n_correct / result.n_test).all()
    if tables.is_sample:
        assert (
            result.accuracy.min() >= 0.67
            and result[result.k >= 16].accuracy.min() >= 0.73
        )


def test_random_split_approximates_weights_in_each_subset(spark, tables):
    split = frame(sites.random_split_sites(spark, tables.path)).sort_values("site_id")
    all_sites = tables.frame("SELECT site_id, label FROM site_checks")
    assert_same_rows(zip(split.site_id, split.label), all_sites.itertuples(index=False))
    for subset in (
        split,
        split[split.label == 0],
        split[split.label == 1],
        split[: len(split) // 2],
    ):
        assert abs(subset.is_train.sum() - 0.8 * len(subset)) <= 2 * np.sqrt(
            len(subset)
        )


def test_empty_input_reports_zero_counts_and_null_rates(spark, empty_dir):
    results = sorted_tuples(sites.phishing_run(spark, empty_dir))
    assert [row[2:] for row in results] == [(0, 0, 0, 0, 0.0, None, None, None)] * 8
    assert [
        row[1:] for row in sorted_tuples(sites.pca_size_sweep(spark, empty_dir))
    ] == [(None, 0, 0, None)] * 5
    assert [
        row[1:]
        for row in sorted_tuples(sites.forest_feature_importance(spark, empty_dir))
    ] == [(0, 0.0)] * 30
    expected = [
        (depth, fold, 0, 0, None, depth == 3)
        for depth in (3, 5, 8)
        for fold in range(3)
    ]
    assert sorted_tuples(sites.forest_tuning(spark, empty_dir)) == expected
