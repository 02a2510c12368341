"""Classifier comparisons based on logged predictions (verdicts), extending the counts in ``class_metrics``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.numeric import is_finite, squared, total
from shelfwatch.operators.class_metrics import is_correct, has_finite_labels
from shelfwatch.operators.features import feature_categories, explode_features
from shelfwatch.operators.ordering import preview, with_running_totals


def latest_verdicts(
    verdicts: DataFrame, site_checks: DataFrame, n: int = 5
) -> DataFrame:
    """Return each model's ``n`` latest verdicts joined with their site features, including invalid ones."""
    order_by = [F.desc("scored_at"), F.desc("verdict_id")]
    latest_df = preview(
        verdicts,
        ["verdict_id", "site_id", "actual", "predicted"],
        order_by,
        n,
        by=["model_name"],
    )
    # ``latest_df`` has n rows per model. An outer join cannot broadcast its preserved side, so semi-join sites first.
    sites_df = site_checks.select("site_id", "features").join(
        F.broadcast(latest_df), "site_id", "left_semi"
    )
    return latest_df.join(sites_df, "site_id", "left").select(
        *latest_df.columns, "features"
    )


def threshold_curve(verdicts: DataFrame) -> DataFrame:
    """Return each model's TPR, FPR and precision at every distinct score, without binning. Label 1 is positive."""
    curve_df = _cumulative_counts(verdicts)
    # Safe to broadcast: one row per model, and the number of models does not grow with the log.
    totals_df = (
        _filter_scored_verdicts(verdicts)
        .groupBy("model_name")
        .agg(*_class_counts("n_positive", "n_negative"))
    )
    return curve_df.join(F.broadcast(totals_df), "model_name").select(
        "model_name",
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "n_positive").alias("tpr"),
        F.try_divide("fp", "n_negative").alias("fpr"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )


def roc_auc(verdicts: DataFrame) -> DataFrame:
    """Return each model's exact ROC AUC, or null if a class is missing. Tied pairs count as 0.5."""
    concordant_pairs = F.col("negatives") * (F.col("tp") - F.col("positives") / 2)
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    auc = F.try_divide(F.sum(concordant_pairs), positives.cast("double") * negatives)
    metrics = (
        positives.alias("n_positive"),
        negatives.alias("n_negative"),
        auc.alias("auc"),
    )
    return _cumulative_counts(verdicts).groupBy("model_name").agg(*metrics)


def calibration(verdicts: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return the mean score, observed fraction of label 1 and Brier score for each model and score bin.

    Bins have equal width over [0, 1] and are numbered from 0. Out-of-range scores go into the nearest bin.
    """
    score = F.col("score")
    bin_index = F.least(
        F.greatest(score * n_bins, F.lit(0.0)), F.lit(n_bins - 1.0)
    ).cast("int")
    return (
        _filter_scored_verdicts(verdicts)
        .groupBy("model_name", bin_index.alias("band"))
        .agg(
            F.count("*").alias("n"),
            F.avg(score).alias("mean_score"),
            F.avg("actual").alias("positive_share"),
            F.avg(squared(score - F.col("actual"))).alias("brier"),
        )
    )


def model_disagreement(verdicts: DataFrame) -> DataFrame:
    """Compare the correctness of each pair of models on the sites both scored, using their latest verdicts.

    Verdicts are deduplicated to one per site and model. Sites with identical results are aggregated first,
    so model pairs are only generated for the few distinct result patterns.
    """
    prediction = F.struct("model_name", "predicted", is_correct().alias("right"))
    patterns_df = (
        verdicts.filter(has_finite_labels())
        .groupBy("site_id", "model_name")
        .agg(F.max_by(prediction, F.struct("scored_at", "verdict_id")).alias("answer"))
        .groupBy("site_id")
        .agg(F.sort_array(F.collect_list("answer")).alias("answers"))
        .groupBy("answers")
        .agg(F.count("*").alias("sites"))
    )
    a, b = F.col("a"), F.col("b")
    conditions = {
        "n_sites": F.lit(True),
        "both_right": a["right"] & b["right"],
        "only_a_right": a["right"] & ~b["right"],
        "only_b_right": ~a["right"] & b["right"],
        "both_wrong": ~a["right"] & ~b["right"],
        "n_differ": a["predicted"] != b["predicted"],
    }
    return (
        patterns_df.withColumn("a", F.explode("answers"))
        .withColumn(
            "b",
            F.explode(
                F.filter("answers", lambda other: other["model_name"] > a["model_name"])
            ),
        )
        .groupBy(a["model_name"].alias("model_a"), b["model_name"].alias("model_b"))
        .agg(
            *(
                total(F.when(condition, F.col("sites"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def errors_by_feature(verdicts: DataFrame, valid_sites: DataFrame) -> DataFrame:
    """Return each model's error rate for every value of each categorical feature in ``valid_sites``."""
    by_site = verdicts.filter(has_finite_labels()).groupBy("site_id", "model_name")
    error_counts_df = by_site.agg(
        F.count("*").alias("n"), F.count_if(~is_correct()).alias("n_wrong")
    )
    categorical_slots = sorted(
        {row.slot for row in feature_categories(valid_sites).collect()}
    )
    return (
        explode_features(
            error_counts_df.join(valid_sites, "site_id"), "model_name", "n", "n_wrong"
        )
        .filter(F.col("slot").isin(categorical_slots))
        .groupBy("model_name", "slot", "value")
        .agg(F.sum("n").alias("n"), F.sum("n_wrong").alias("n_wrong"))
        .withColumn("error_rate", F.col("n_wrong") / F.col("n"))
    )


def _filter_scored_verdicts(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(
        ((F.col("actual") == 0) | (F.col("actual") == 1)) & is_finite("score")
    )


def _class_counts(pos_alias: str, neg_alias: str) -> tuple:
    return F.count_if(F.col("actual") == 1).alias(pos_alias), F.count_if(
        F.col("actual") == 0
    ).alias(neg_alias)


def _cumulative_counts(verdicts: DataFrame) -> DataFrame:
    """Return class counts per model and score, plus cumulative ``tp`` and ``fp`` at or above that score."""
    by_score = _filter_scored_verdicts(verdicts).groupBy(
        "model_name", F.col("score").alias("threshold")
    )
    counts_df = by_score.agg(*_class_counts("positives", "negatives"))
    totals = {"tp": F.col("positives"), "fp": F.col("negatives")}
    return with_running_totals(
        counts_df, [F.desc("threshold")], totals, by=["model_name"]
    )
