"""End-to-end phishing job: load site data, train four classifiers, and write their tree nodes and metrics."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import cache, partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.jobs.load import folder_for_deliveries, load_into
from shelfwatch.operators import classifiers
from shelfwatch.operators.class_metrics import (
    OUTCOMES,
    class_report,
    confusion_matrix,
    to_label_pairs,
    swapped_class_report,
)
from shelfwatch.operators.classifiers import (
    Coding,
    TreeSettings,
    classify,
    fit_pipeline,
    prepare_examples,
)
from shelfwatch.operators.features import VECTOR
from shelfwatch.operators.ingest import CLASS_LABELS
from shelfwatch.operators.splits import train_test_split
from shelfwatch.operators.tree_tables import tree_nodes
from shelfwatch.session import run_concurrently
from shelfwatch.sources.layout import repartition_deterministically

STANDARD_MODELS = {
    "tree": classifiers.DECISION_TREE,
    "forest": classifiers.RANDOM_FOREST,
    "pca_tree": classifiers.PCA_DECISION_TREE,
    "pca_forest": classifiers.PCA_RANDOM_FOREST,
}

_LABELS = tuple(CLASS_LABELS.values())


def run_phishing(
    site_lines: DataFrame,
    output_dir: str,
    models: Mapping[str, TreeSettings] = STANDARD_MODELS,
    strict: bool = False,
) -> DataFrame:
    """Train the models and return each one's metrics for both labels on a shared holdout set.

    Writes the parsed and rejected lines and ``results`` to ``output_dir``, plus a subfolder per model with ``model``,
    ``nodes``, the scored ``holdout``, ``confusion_matrix``, ``class_report`` and ``swapped_class_report``. On
    restart, the job computes only the missing outputs and never retrains a saved model.
    """
    model_configs = {name: asdict(settings) for name, settings in models.items()}
    folder = folder_for_deliveries(
        output_dir, {"site_lines": site_lines}, models=model_configs, strict=strict
    )
    spark = folder.spark
    sites_df, _ = load_into(folder, "site_lines", site_lines, strict)
    has_pending_models = any(not folder.has(f"{name}/holdout") for name in models)
    examples = (
        prepare_examples(repartition_deterministically(sites_df, "line_id"))
        if has_pending_models
        else sites_df
    )
    train_df, test_df = train_test_split(examples, ["line_id"])
    # Models with the same number of PCA components share one encoder, fitted on all examples.
    pca_dims = list(
        {
            settings.pca_k
            for name, settings in models.items()
            if not folder.has(f"{name}/model")
        }
    )
    encoders = dict(
        zip(
            pca_dims,
            run_concurrently(
                spark, (partial(Coding.fit, examples, k) for k in pca_dims)
            ),
        )
    )

    def train_and_evaluate(name: str, settings: TreeSettings) -> DataFrame:
        @cache
        def get_model() -> PipelineModel:
            return folder.model(
                f"{name}/model",
                lambda: fit_pipeline(train_df, settings, encoders[settings.pca_k]),
            )

        folder.table(f"{name}/nodes", lambda: tree_nodes(spark, get_model()))
        pairs_df = to_label_pairs(
            folder.table(
                f"{name}/holdout", lambda: classify(get_model(), test_df).drop(VECTOR)
            )
        )
        tables = {
            "class_report": partial(class_report, pairs_df, labels=_LABELS),
            "swapped_class_report": partial(swapped_class_report, pairs_df),
            "confusion_matrix": partial(confusion_matrix, pairs_df, labels=_LABELS),
        }
        report_df, *_ = run_concurrently(
            spark,
            (partial(folder.table, f"{name}/{key}", tables[key]) for key in tables),
        )
        return report_df.withColumn("model", F.lit(name))

    reports = run_concurrently(
        spark,
        (partial(train_and_evaluate, *spec) for spec in models.items()),
        over=examples,
    )
    return folder.table(
        "results", lambda: _summarize_reports(reduce(DataFrame.union, reports))
    )


def _summarize_reports(reports_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(name) for name in OUTCOMES)
    accuracy = F.try_divide(
        F.sum(tp).over(Window.partitionBy("model")), tp + fp + fn + tn
    )
    return reports_df.select(
        "model",
        "label",
        (tp + fp + fn + tn).alias("n_test"),
        (tp + fn).alias("n_actual"),
        (tp + fp).alias("n_predicted"),
        tp.alias("n_correct"),
        "precision",
        "fpr",
        accuracy.alias("accuracy"),
        (1.0 - accuracy).alias("test_error"),
    )
