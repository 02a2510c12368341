"""Queries that prepare site features and train phishing classifiers."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs.phishing import run_phishing
from shelfwatch.jobs.site_models import train_classifier, tune_forest
from shelfwatch.operators import classifiers, features, pca, tree_tables, tree_tuning
from shelfwatch.operators.classifiers import TreeSettings, prepare_examples
from shelfwatch.operators.splits import random_split
from shelfwatch.plans.inputs import (
    load_parsed_examples,
    new_output_path,
    load_labelled_sites,
    load_valid_sites,
)
from shelfwatch.sources.layout import repartition_deterministically
from shelfwatch.sources.tables import read_table


def phishing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full phishing job and return metrics for its four classifiers on their shared holdout set."""
    return run_phishing(
        read_table(spark, data_dir, "site_lines"), new_output_path(spark)
    )


def phishing_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the held-out examples with one decision tree on the 30 features."""
    return _score_holdout(spark, data_dir, classifiers.DECISION_TREE)


def phishing_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the held-out examples with a random forest of ten trees on the 30 features."""
    return _score_holdout(spark, data_dir, classifiers.RANDOM_FOREST)


def phishing_pca_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the held-out examples with one decision tree on 16 principal components."""
    return _score_holdout(spark, data_dir, classifiers.PCA_DECISION_TREE)


def phishing_pca_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the held-out examples with a random forest of twelve trees on 16 principal components."""
    return _score_holdout(spark, data_dir, classifiers.PCA_RANDOM_FOREST)


def classify_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on the parsed examples, reload it, and classify every valid site."""
    model = PipelineModel.load(
        train_classifier(load_parsed_examples(spark, data_dir), new_output_path(spark))
    )
    sites = features.assemble_features(load_valid_sites(spark, data_dir))
    return classifiers.classify(model, sites).select(
        "site_id", "predicted_label", "probability"
    )


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a decision tree fitted on the labelled sites, using original feature values and labels."""
    model = _fit_on_labelled_sites(spark, data_dir, classifiers.DECISION_TREE)
    columns = (
        "node_id",
        "slot",
        "threshold",
        "left_values",
        "n_rows",
        "n_legitimate",
        "predicted_label",
    )
    return tree_tables.tree_nodes(spark, model).select(*columns)


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nodes of a random forest fitted on the labelled sites, using original feature values."""
    model = _fit_on_labelled_sites(spark, data_dir, classifiers.RANDOM_FOREST)
    columns = "tree_id", "node_id", "slot", "threshold", "left_values", "probability"
    return tree_tables.tree_nodes(spark, model).select(*columns)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of a random forest fitted on the labelled sites."""
    model = _fit_on_labelled_sites(spark, data_dir, classifiers.RANDOM_FOREST)
    return tree_tables.feature_importance(spark, model)


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's depth with three-fold cross-validation, then train and save the best model."""
    examples = repartition_deterministically(
        load_labelled_sites(spark, data_dir), "site_id"
    )
    return tune_forest(examples, "site_id", new_output_path(spark))


def pca_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance and decision tree accuracy for each number of principal components."""
    return tree_tuning.pca_size_sweep(
        prepare_examples(load_parsed_examples(spark, data_dir)), "line_id"
    )


def random_split_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of all scanned sites."""
    return random_split(
        read_table(spark, data_dir, "site_checks").select("site_id", "label"), "site_id"
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the site labels by descending frequency and decode the indices back to labels."""
    labels = features.filter_binary_labels(
        read_table(spark, data_dir, "site_checks")
    ).select("site_id", "label")
    return features.with_label_index(labels)


def feature_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category index for each value of every categorical feature."""
    return features.feature_categories(load_valid_sites(spark, data_dir))


def index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid site's features, with categorical values encoded as category indices."""
    return features.with_indexed_features(load_valid_sites(spark, data_dir)).select(
        "site_id", "indexed_features"
    )


def feature_gini_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's Gini gain for separating phishing from legitimate sites."""
    return features.gini_gains(load_labelled_sites(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise feature correlations, which indicate how much redundancy PCA can remove."""
    return pca.feature_correlations(load_valid_sites(spark, data_dir))


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 principal components of the site features and their explained variance."""
    return pca.pca_components(load_valid_sites(spark, data_dir))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid site's 30 features onto the 16 principal components."""
    return pca.pca_project(load_valid_sites(spark, data_dir)).select(
        "site_id", "label", "pca_features"
    )


def pca_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid site's reconstruction error with 16 principal components, for outlier detection."""
    return pca.pca_residuals(load_valid_sites(spark, data_dir)).select(
        "site_id", "total", "residual"
    )


def _fit_on_labelled_sites(
    spark: SparkSession, data_dir: str, settings: TreeSettings
) -> PipelineModel:
    examples = repartition_deterministically(
        load_labelled_sites(spark, data_dir), "site_id"
    )
    return classifiers.fit_pipeline(prepare_examples(examples), settings)


def _score_holdout(
    spark: SparkSession, data_dir: str, settings: TreeSettings
) -> DataFrame:
    _, scored = classifiers.classify_holdout(
        prepare_examples(load_parsed_examples(spark, data_dir)), "line_id", settings
    )
    return scored.drop(features.VECTOR)
