"""Queries that evaluate external recommenders and classifiers from their prediction logs."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import class_metrics, rating_errors, sketches, verdicts
from shelfwatch.plans.inputs import load_feed_ratings, load_valid_sites
from shelfwatch.sources.tables import read_table

_MODEL_GROUP_COLUMNS = ["model_name"]


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to ratings on book and reader, and return the squared error of each match."""
    joined_df = rating_errors.join_predictions(
        *_load_predictions_and_ratings(spark, data_dir)
    )
    columns = (
        "prediction_id",
        "event_id",
        "model_name",
        "item_id",
        "user_id",
        "prediction",
        "rating",
    )
    return joined_df.select(*columns, "squared_error")


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommender's RMSE, both over all matches and with each rating counted once."""
    return rating_errors.logged_rmse(*_load_predictions_and_ratings(spark, data_dir))


def rmse_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommender's RMSE, bucketed by the rating counts of the book and the reader."""
    return rating_errors.rmse_by_support(
        *_load_predictions_and_ratings(spark, data_dir)
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommender's NDCG@10, averaged over readers."""
    return rating_errors.ranking_quality(
        *_load_predictions_and_ratings(spark, data_dir)
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each recommender's absolute error, which a mean alone hides."""
    errors_df = rating_errors.absolute_errors(
        *_load_predictions_and_ratings(spark, data_dir)
    )
    return sketches.approx_quantiles(
        errors_df, "model_name", "abs_error", "matches", [50, 90, 95, 99]
    )


def verdict_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's accuracy and error rate."""
    return class_metrics.accuracy(_load_verdicts(spark, data_dir), _MODEL_GROUP_COLUMNS)


def class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's distinct actual and predicted labels, exposing predictions of unknown classes."""
    return class_metrics.class_labels(
        _load_verdicts(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's confusion matrix, including zero-count cells."""
    return class_metrics.confusion_matrix(
        _load_verdicts(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and false-positive rate for each classifier and class."""
    return class_metrics.class_report(
        _load_verdicts(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def class_report_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class report with actual and predicted labels swapped, to reconcile metrics computed that way."""
    return class_metrics.swapped_class_report(
        _load_verdicts(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def preview_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's five latest verdicts joined with their site features."""
    return verdicts.latest_verdicts(
        _load_verdicts(spark, data_dir), read_table(spark, data_dir, "site_checks")
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's TPR, FPR and precision at every score, for choosing a decision threshold."""
    return verdicts.threshold_curve(_load_verdicts(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's ROC AUC, which is independent of the decision threshold."""
    return verdicts.roc_auc(_load_verdicts(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's probability calibration metrics over ten score bins."""
    return verdicts.calibration(_load_verdicts(spark, data_dir))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the correctness of each pair of classifiers on the sites both scored."""
    return verdicts.model_disagreement(_load_verdicts(spark, data_dir))


def errors_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's error rate by categorical feature value."""
    return verdicts.errors_by_feature(
        _load_verdicts(spark, data_dir), load_valid_sites(spark, data_dir)
    )


def _load_predictions_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "rating_predictions"), load_feed_ratings(
        spark, data_dir
    )


def _load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_verdicts")
