"""Hyperparameter tuning for tree-based classifiers."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfwatch.functions.hashing import md5_bucket
from shelfwatch.operators.class_metrics import accuracy, to_label_pairs
from shelfwatch.operators.classifiers import (
    DECISION_TREE,
    RANDOM_FOREST,
    Coding,
    TreeSettings,
    classify,
    fit_pipeline,
)
from shelfwatch.operators.features import VECTOR, index_labels
from shelfwatch.operators.pca import PROJECTED, can_compute_covariance, pca_fit
from shelfwatch.operators.splits import train_test_split
from shelfwatch.session import run_concurrently, create_small_df
from shelfwatch.sources.scratch import checkpoint_rows

DEPTHS = (3, 5, 8)
COMPONENT_COUNTS = (2, 4, 8, 16, 30)

_SCORE_SCHEMA = "n_test bigint, n_correct bigint, accuracy double"


def cross_validate_depth(
    examples: DataFrame,
    id_col: str,
    settings: TreeSettings = RANDOM_FOREST,
    depths: Sequence[int] = DEPTHS,
    n_folds: int = 3,
) -> DataFrame:
    """Run k-fold cross-validation and return the accuracy for each depth and fold.

    The best depth has the most correct predictions, with ties going to the smallest depth.
    """
    coding = Coding.fit(examples, settings.pca_k)
    # Assign folds and encode features once, so each trial only needs to encode the labels.
    encoded_df = (
        PipelineModel(coding.features).transform(examples).drop(VECTOR, PROJECTED)
    )
    encoded_df = checkpoint_rows(
        encoded_df.withColumn("fold", md5_bucket([id_col], n_folds))
    )
    trials = [(depth, fold) for depth in depths for fold in range(n_folds)]

    def run_trial(depth: int, fold: int) -> Row:
        train = encoded_df.filter(F.col("fold") != fold)
        test = encoded_df.filter(F.col("fold") == fold)
        return _fit_and_evaluate(
            train,
            test,
            replace(settings, max_depth=depth),
            replace(coding, features=[]),
        )

    results = run_concurrently(
        examples.sparkSession,
        (partial(run_trial, *key) for key in trials),
        over=examples,
    )
    scores = dict(zip(trials, results))
    best_depth = max(
        sorted(depths),
        key=lambda depth: sum(scores[depth, fold].n_correct for fold in range(n_folds)),
    )
    rows = [(*key, *score) for key, score in scores.items()]
    report_df = create_small_df(
        examples.sparkSession, rows, f"max_depth int, fold int, {_SCORE_SCHEMA}"
    )
    return report_df.withColumn("is_best", F.col("max_depth") == best_depth)


def pca_size_sweep(
    examples: DataFrame, id_col: str, k_values: Sequence[int] = COMPONENT_COUNTS
) -> DataFrame:
    """Return the explained variance ratio and decision tree holdout accuracy for each PCA component count.

    The leading components do not depend on k, so the examples are projected once and then sliced.
    """
    spark = examples.sparkSession
    if can_compute_covariance(examples):
        fit_tasks = [
            lambda: index_labels(examples),
            lambda: pca_fit(examples, max(k_values)),
        ]
        labels, pca = run_concurrently(spark, fit_tasks)
        slicers = (
            VectorSlicer(
                inputCol=PROJECTED, outputCol="indexed", indices=list(range(k))
            )
            for k in k_values
        )
        codings = [Coding(labels, [slicer]) for slicer in slicers]
        examples = checkpoint_rows(pca.transform(examples).drop(VECTOR))
        ratios = [pca.explainedVariance.toArray()[:k].sum() for k in k_values]
    else:
        codings, ratios = [Coding.fit(examples)] * len(k_values), [math.nan] * len(
            k_values
        )
    train, test = train_test_split(examples, [id_col])
    trials = (
        partial(_fit_and_evaluate, train, test, DECISION_TREE, coding)
        for coding in codings
    )
    scores = run_concurrently(spark, trials, over=examples)
    rows = [
        (k, None if math.isnan(ratio) else ratio, *score)
        for k, ratio, score in zip(k_values, ratios, scores)
    ]
    return create_small_df(
        spark, rows, f"k int, explained_share double, {_SCORE_SCHEMA}"
    )


def _fit_and_evaluate(
    train: DataFrame, test: DataFrame, settings: TreeSettings, coding: Coding
) -> Row:
    predictions_df = classify(fit_pipeline(train, settings, coding), test)
    return (
        accuracy(to_label_pairs(predictions_df))
        .select("n", "n_correct", "accuracy")
        .first()
    )
